"""Fiscal calendar and period-close status."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_STATUSES = ("open", "closing", "closed", "locked")


def _periods(fiscal_years: Sequence[int]):
    return F.array(*[
        F.struct(F.lit(int(y)).alias("fiscal_year"), F.lit(p).alias("fiscal_period"))
        for y in fiscal_years for p in range(1, 13)
    ])


def fiscal_calendar(tenants: DataFrame, fiscal_years: Sequence[int], fye_month: int = 12) -> DataFrame:
    """Twelve periods per tenant and fiscal year with name, first and last day."""
    if not 1 <= int(fye_month) <= 12:
        raise ValueError("fye_month must be 1..12")
    grid = tenants.select("tenant_id", F.inline(_periods(fiscal_years)))
    first_year = F.col("fiscal_year") - (0 if fye_month == 12 else 1)
    year_start = F.make_date(first_year, F.lit(fye_month % 12 + 1), F.lit(1))
    start = F.add_months(year_start, F.col("fiscal_period") - 1)
    return grid.select(
        "tenant_id", "fiscal_year", "fiscal_period",
        F.format_string("P%d - %s %d", F.col("fiscal_period"), F.date_format(start, "MMMM"), F.year(start))
        .alias("period_name"),
        start.alias("start_date"),
        F.last_day(start).alias("end_date"),
    )


def _one_per_period(status: DataFrame) -> DataFrame:
    """Period status rows, one per (tenant, year, period) (stored copies collapse)."""
    return status.dropDuplicates(["tenant_id", "fiscal_year", "fiscal_period"])


def period_status_lookup(tenants: DataFrame, status: DataFrame, fiscal_years: Sequence[int]) -> DataFrame:
    """Status of every tenant's periods in the given years; open where none was ever set."""
    grid = tenants.select("tenant_id", F.inline(_periods(fiscal_years)))
    j = grid.join(_one_per_period(status), ["tenant_id", "fiscal_year", "fiscal_period"], "left")
    return j.select(
        "tenant_id", "fiscal_year", "fiscal_period", F.coalesce("status", F.lit("open")).alias("status"),
        "closed_by", "closed_at",
    )


def apply_period_changes(status: DataFrame, changes: DataFrame, actor: str, change_time: dt.datetime) -> DataFrame:
    """Upsert status changes (tenant, year, period, status, seq); the latest ``seq`` per period wins."""
    key = ["tenant_id", "fiscal_year", "fiscal_period"]
    checked = changes.withColumn(
        "status",
        F.when(F.col("status").isin(*PERIOD_STATUSES), F.col("status"))
        .otherwise(F.raise_error(F.concat(F.lit("invalid period status: "), F.coalesce("status", F.lit("NULL"))))),
    )
    last = checked.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*key).orderBy(F.col("seq").desc()))
    ).filter(F.col("_r") == 1)
    updated = last.select(
        *key, F.col("status").cast("string"), F.lit(actor).alias("closed_by"),
        F.lit(change_time).cast("timestamp").alias("closed_at"),
    )
    kept = _one_per_period(status).join(last.select(*key), key, "left_anti").select(
        *key, "status", "closed_by", "closed_at")
    return kept.unionByName(updated)


def period_events(changes: DataFrame, change_time: dt.datetime) -> DataFrame:
    """Workflow events for periods moved to closing or closed."""
    moved = changes.filter(F.col("status").isin("closing", "closed"))
    return moved.select(
        F.concat(F.lit("period."), F.col("status")).alias("event_type"),
        F.lit("period_close").alias("source"),
        F.to_json(F.struct("tenant_id", "fiscal_year", "fiscal_period", "status")).alias("payload"),
        F.lit(change_time).cast("timestamp").alias("created_at"),
    )


def period_listing(status: DataFrame, fiscal_year: int | None = None) -> DataFrame:
    """Stored period statuses per tenant, newest period first, ranked."""
    s = _one_per_period(status)
    if fiscal_year is not None:
        s = s.filter(F.col("fiscal_year") == int(fiscal_year))
    w = Window.partitionBy("tenant_id").orderBy(F.col("fiscal_year").desc(), F.col("fiscal_period").desc())
    return s.select(
        "tenant_id", F.row_number().over(w).cast("int").alias("rank"), "fiscal_year", "fiscal_period", "status",
        "closed_by", "closed_at",
    )
