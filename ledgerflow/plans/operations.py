"""Operations queries: runs, cursors, freshness, events, periods, browsing and counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import browse as B
from ledgerflow.operators import periods as P
from ledgerflow.operators import platform as PL
from ledgerflow.plans import defaults as D
from ledgerflow.plans.context import Warehouse
from ledgerflow.session import cut_lineage, scratch_path
from ledgerflow.sinks import changes, store
from ledgerflow.sources.catalog import OBJECTS, RAW_TABLES


def run_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sync runs per tenant and status."""
    return PL.run_status_counts(Warehouse(spark, root).sync_run)


def object_freshness(spark: SparkSession, root: str, as_of: dt.datetime = D.AS_OF) -> DataFrame:
    """Hours since each object was last synced per tenant, and whether it is stale."""
    return PL.object_freshness(Warehouse(spark, root).sync_cursor, as_of)


def _stored_state(spark: SparkSession, root: str, target: str | None) -> Warehouse:
    """The tables under ``root`` with the state kept under ``target``, by default a new folder beside the checkpoints."""
    return Warehouse(spark, root, state=target or scratch_path(spark, "state"))


def stale_data_alert(spark: SparkSession, root: str, as_of: dt.datetime = D.AS_OF, target: str | None = None) -> DataFrame:
    """Raise an alert per tenant whose last completed sync is over eight hours old, and add it to the event log."""
    w = _stored_state(spark, root, target)
    alerts = cut_lineage(PL.stale_data_alerts(w.sync_run, as_of))
    events = PL.with_event_ids(PL.alert_events(alerts, as_of))
    changes.record(events.withColumn("changed_at", F.col("created_at")), w.state, changes.EVENTS)
    return alerts


def stale_run_cleanup(spark: SparkSession, root: str, as_of: dt.datetime = D.AS_OF, target: str | None = None) -> DataFrame:
    """Fail runs stuck for more than two hours; the result is the whole run table, ``changed`` tells which."""
    w = _stored_state(spark, root, target)
    runs = cut_lineage(PL.stale_run_cleanup(w.sync_run, as_of))
    failed = runs.filter("changed").withColumn("changed_at", F.col("completed_at"))
    changes.record(failed, w.state, changes.RUNS)
    return runs


def event_log_query(spark: SparkSession, root: str, event_type: str | None = None, limit: int = 50) -> DataFrame:
    """Latest workflow events, optionally of one type, with the payload's run id."""
    return PL.event_log(Warehouse(spark, root).platform_event, event_type, limit)


def run_listing(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Most recent runs per tenant with duration."""
    return PL.run_listing(Warehouse(spark, root).sync_run, limit)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Contract-table row counts per tenant plus a total."""
    w = Warehouse(spark, root)
    tables = {o.target_table: w.contract(o.target_table) for o in OBJECTS}
    order = ("gl_entry", "trial_balance", "chart_of_accounts", "ap_invoice", "ar_invoice", "vendor", "customer")
    return PL.row_counts(w.tenants, {t: tables[t] for t in order})


def source_schema_listing(spark: SparkSession, root: str) -> DataFrame:
    """Source objects with target tables, landed rows and distinct records per tenant."""
    w = Warehouse(spark, root)
    return PL.source_listing(w.tenants, {t: w.raw(t) for t in RAW_TABLES})


def cursor_read(spark: SparkSession, root: str) -> DataFrame:
    """The sync cursor in force per tenant, connection and object."""
    return PL.cursor_read(Warehouse(spark, root).sync_cursor)


def cursor_advance(spark: SparkSession, root: str) -> DataFrame:
    """The cursor table after loading: each cursor at the newest record loaded."""
    w = Warehouse(spark, root)
    return PL.cursor_advance({t: w.raw(t) for t in RAW_TABLES}, w.sync_run, w.sync_cursor)


def windowed_gl_extract(spark: SparkSession, root: str, start_date: dt.date | None = None, windows: int = 12,
                        width_days: int = 30) -> DataFrame:
    """The ledger split into consecutive half-open date windows (by default the ones ending at the report date)."""
    if start_date is None:
        start_date = D.AS_OF_DATE - dt.timedelta(days=windows * width_days)
    return PL.windowed_extract(Warehouse(spark, root).gl_entry, start_date, windows, width_days)


def fiscal_calendar(spark: SparkSession, root: str, fiscal_years: Sequence[int] = D.FISCAL_YEARS,
                    fye_month: int = 12) -> DataFrame:
    """Twelve fiscal periods per tenant and fiscal year."""
    return P.fiscal_calendar(Warehouse(spark, root).tenants, fiscal_years, fye_month)


def period_status_lookup(spark: SparkSession, root: str, fiscal_years: Sequence[int] = D.FISCAL_YEARS) -> DataFrame:
    """Close status of every tenant's periods, open by default."""
    w = Warehouse(spark, root)
    return P.period_status_lookup(w.tenants, w.period_status, fiscal_years)


def period_close_update(spark: SparkSession, root: str, updates: DataFrame, actor: str, change_time: dt.datetime,
                        target: str | None = None) -> DataFrame:
    """Set the close status of periods, log the closing events, and return the whole period status table."""
    w = _stored_state(spark, root, target)
    key = list(changes.PERIODS.key)
    after = cut_lineage(P.apply_period_changes(w.period_status, updates, actor, change_time))
    named = after.join(updates.select(*key).distinct(), key, "left_semi")
    changes.record(named.withColumn("changed_at", F.lit(change_time).cast("timestamp")), w.state, changes.PERIODS)
    events = PL.with_event_ids(P.period_events(updates, change_time))
    changes.record(events.withColumn("changed_at", F.col("created_at")), w.state, changes.EVENTS)
    return after


def period_listing(spark: SparkSession, root: str, fiscal_year: int | None = None) -> DataFrame:
    """Stored period statuses per tenant, newest first."""
    return P.period_listing(Warehouse(spark, root).period_status, fiscal_year)


def gl_drilldown_page(spark: SparkSession, root: str, limit: int = 100, offset: int = 0, **filters) -> DataFrame:
    """One page of ledger lines behind a number, with the total match count."""
    return B.gl_page(Warehouse(spark, root).gl_entry, limit, offset, **filters)


def invoice_browse(spark: SparkSession, root: str, kind: str = "ap", limit: int = 100, offset: int = 0,
                   **filters) -> DataFrame:
    """One page of payables ('ap') or receivables ('ar') invoices."""
    w = Warehouse(spark, root)
    if kind == "ap":
        return B.invoice_page(w.ap_invoice, "vendor", limit=limit, offset=offset, **filters)
    if kind == "ar":
        return B.invoice_page(w.ar_invoice, "customer", limit=limit, offset=offset, **filters)
    raise ValueError("kind must be 'ap' or 'ar'")


def chart_browse(spark: SparkSession, root: str, limit: int = 500, offset: int = 0, **filters) -> DataFrame:
    """One page of the chart of accounts, optionally of one tenant or account type."""
    return B.chart_page(Warehouse(spark, root).chart_of_accounts, limit=limit, offset=offset, **filters)


def trial_balance_browse(spark: SparkSession, root: str, limit: int = 100, offset: int = 0, **filters) -> DataFrame:
    """One page of trial-balance rows, optionally of one tenant or date."""
    return B.trial_balance_page(Warehouse(spark, root).trial_balance, limit=limit, offset=offset, **filters)


def party_browse(spark: SparkSession, root: str, kind: str = "vendor", **options) -> DataFrame:
    """One page of the vendor or customer master, sorted by any column."""
    if kind not in ("vendor", "customer"):
        raise ValueError("kind must be 'vendor' or 'customer'")
    return B.party_page(getattr(Warehouse(spark, root), kind), kind, **options)


def gl_csv_export(spark: SparkSession, root: str, limit: int = 5000, offset: int = 0, **filters) -> DataFrame:
    """CSV lines of filtered ledger lines with a header."""
    return B.gl_csv_lines(Warehouse(spark, root).gl_entry, limit, offset, **filters)


def write_gl_csv_export(spark: SparkSession, root: str, path: str, limit: int = 5000, offset: int = 0,
                        **filters) -> str:
    """Write one CSV file for a ledger export (a bounded page of at most 5000 lines plus the header)."""
    return store.write_text_file(gl_csv_export(spark, root, limit, offset, **filters), path)
