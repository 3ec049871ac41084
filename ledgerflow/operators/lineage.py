"""Lineage and audit: landing checksums, evidence links, transformation log, dedup log.

Row numbering within a run never ranks a whole run in one task: rows are
range-partitioned on the sort key, numbered inside each partition, and each
partition's first number comes from a small per-(partition, run) count
table.  The numbered frame is checkpointed so both passes see the same
partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import UNIT_SEPARATOR, content_hash
from ledgerflow.functions.parse import field, money_or_zero, parse_date, raw_field
from ledgerflow.operators import normalise as N
from ledgerflow.session import cut_lineage
from ledgerflow.sources.catalog import OBJECTS
from ledgerflow.sources.schemas import RAW_FIELDS

CHECKSUM = N.PASSTHROUGH + "checksum"


def source_checksum(table: str) -> Column:
    """Checksum of a landed row: SHA-256 over all its source fields in landing order."""
    return content_hash(list(RAW_FIELDS[table]))


def with_checksum(raw: DataFrame, table: str) -> DataFrame:
    return raw.withColumn(CHECKSUM, source_checksum(table))


def number_within(df: DataFrame, group: list[str], order: list[str], num_partitions: int | None = None,
                  row_col: str = "row_number", size_col: str = "batch_rows") -> DataFrame:
    """Number rows 1..n within each group in ``order``, plus the group size, without one task per group.

    Rows are range-partitioned on (group, order), so a big group spans many
    partitions; each row's number is its position inside its partition plus
    the number of rows of its group in earlier partitions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    placed = cut_lineage(placed)
    counts = placed.groupBy("_part", *group).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = counts.select(
        "_part", *group, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias(size_col),
    )
    return placed.join(offsets, ["_part", *group]).select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias(row_col),
        F.col(size_col).cast("bigint").alias(size_col),
    )


def _source_id(table: str) -> Column:
    o = {x.raw_table: x for x in OBJECTS}[table]
    return field(o.id_primary, o.id_alternate)


def landing_checksums(raw: dict[str, DataFrame]) -> DataFrame:
    """Every landed row of every raw table with its source id, checksum, number within run and batch size."""
    parts = [
        df.select(F.lit(t).alias("object_name"), "run_id", _source_id(t).alias("source_id"),
                  source_checksum(t).alias("source_checksum"))
        for t, df in raw.items()
    ]
    rows = reduce(DataFrame.unionByName, parts)
    numbered = number_within(rows, ["object_name", "run_id"], ["source_id", "source_checksum"])
    return numbered.select("object_name", "run_id", "row_number", "source_id", "source_checksum", "batch_rows")


def contract_checksum() -> Column:
    """SHA-256 of the ledger row's identity and money: tenant, id, date, account, amount."""
    parts = [
        F.col("tenant_id"), F.col("external_id"),
        F.coalesce(F.date_format("posting_date", "yyyy-MM-dd"), F.lit("")),
        F.col("account_number"), F.col("amount").cast("decimal(18,2)").cast("string"),
    ]
    return F.sha2(F.concat_ws(UNIT_SEPARATOR, *parts), 256)


def evidence_links(raw_gl: DataFrame, runs: DataFrame) -> DataFrame:
    """Each current ledger row with the checksum of the landed row it came from and its own checksum."""
    gl = gl_with_checksum(raw_gl, runs)
    return gl.select(
        "tenant_id", "connection_id", "external_id", "run_id",
        F.col(CHECKSUM).alias("source_checksum"), contract_checksum().alias("contract_checksum"),
    )


def gl_with_checksum(raw_gl: DataFrame, runs: DataFrame) -> DataFrame:
    """The current ledger with the source checksum of the landed row each line was taken from.

    Only the rows that stay are hashed, so no checksum goes through the shuffle.
    """
    latest = N.GL.latest_raw(N.only_complete(raw_gl, runs), N.GL.key)
    return N.GL.project(with_checksum(latest, "raw_gl_detail"))


def transformation_log(raw_gl: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landed ledger row and field, the raw text and normalised value wherever they differ."""
    rows = N.only_complete(raw_gl, runs).withColumn("external_id", field("RECORDNO", "RECORDID")).filter(
        F.col("external_id") != "")
    date_text = raw_field("BATCH_DATE", "ENTRY_DATE")
    amount = money_or_zero(field("AMOUNT"))
    fields = [
        ("posting_date", date_text, F.date_format(parse_date(field("BATCH_DATE", "ENTRY_DATE")), "yyyy-MM-dd")),
        ("amount", F.col("AMOUNT"), amount.cast("string")),
        ("description", raw_field("DESCRIPTION", "MEMO"), field("DESCRIPTION", "MEMO")),
        ("account_number", F.col("ACCOUNTNO"), field("ACCOUNTNO")),
        ("currency_code", F.col("CURRENCY"), field("CURRENCY", empty="USD")),
    ]
    changes = F.array(*[
        F.struct(F.lit(name).alias("field_name"), before.cast("string").alias("before_value"),
                 after.cast("string").alias("after_value"))
        for name, before, after in fields
    ])
    return (
        rows.select("tenant_id", "run_id", "external_id", F.inline(changes))
        .filter(~F.col("before_value").eqNullSafe(F.col("after_value")))
    )


def dedup_log(raw_gl: DataFrame) -> DataFrame:
    """Landed ledger rows grouped by content hash: one kept per group, the rest removed, rate per run."""
    hashed = raw_gl.select("tenant_id", "connection_id", "run_id", "extracted_at",
                           content_hash(list(RAW_FIELDS["raw_gl_detail"])).alias("content_hash"))
    w = Window.partitionBy("tenant_id", "connection_id", "content_hash").orderBy(
        F.col("extracted_at").asc_nulls_last(), F.col("run_id").asc())
    marked = hashed.withColumn("is_kept", F.row_number().over(w) == 1)
    rates = marked.groupBy("run_id").agg(
        (F.count_if(~F.col("is_kept")).cast("double") / F.count("*")).alias("dup_rate"))
    return marked.join(rates, "run_id").select(
        "tenant_id", "connection_id", "run_id", "content_hash", "is_kept",
        F.when(~F.col("is_kept"), F.lit("same_content")).alias("reason"), "dup_rate",
    )
