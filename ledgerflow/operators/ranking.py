"""Ranking helpers that keep hot groups spread over many tasks.

``top_k`` ranks within a group in two stages: first inside (group, bucket)
where the bucket is a hash of the row's unique key, then across the at most
``buckets * k`` survivors of each group.  A row of the global top k is always
in the top k of its bucket, so the result is exact, while a tenant holding a
third of all rows is ranked by ``buckets`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    unique: Sequence[str],
    k: int,
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order), ranked 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    bucket = F.pmod(F.xxhash64(*unique), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = staged.withColumn("_local", F.row_number().over(local)).filter(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
        .filter(F.col(rank_col) <= k)
        .drop("_bucket", "_local")
    )


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0, max_limit: int = 5000) -> DataFrame:
    """Rows offset+1 .. offset+limit of a total order, numbered by their position in it.

    Spark plans ``orderBy().offset().limit()`` as a bounded top-N per
    partition, so only offset+limit rows per task ever reach the merge.
    """
    if not 1 <= int(limit) <= max_limit:
        raise ValueError(f"limit must be 1..{max_limit}")
    if int(offset) < 0:
        raise ValueError("offset must be >= 0")
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(int(offset))
    rows = ordered.limit(int(limit))
    return rows.withColumn(
        "row_number", (F.row_number().over(Window.orderBy(*order)) + F.lit(int(offset))).cast("bigint")
    )
