"""Table store on plain Parquet: versioned tables, per-run appends and a publish manifest.

There is no MERGE on plain Parquet, so every table change writes a new
version folder and becomes visible only when a row naming it is appended
to the manifest.  A manifest row is one small file written in one task, so
a job that dies before publishing leaves nothing visible; readers always
see whole versions.  Version folders are never rewritten in place, so a
reader is never reading what a writer is replacing.

A load keeps a list of the tables that it has written so far, so that a
stopped load goes on behind its last finished table.

Per-run tables (ledger, trial balance, invoices, audit logs) are partitioned
by a hash of the run, so a run's rows lie in one partition and the number of
files follows the size of the data, not the number of runs.  A run counts as written once the table's run log names
it, and runs in the log are skipped, so a replayed load writes nothing twice
and an interrupted append is done again as a whole.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerflow.session import cut_lineage, side_by_side

#: Partitions of the rows that one append adds to a per-run table, and the column that names them.
RUN_PARTITIONS = 32
RUN_PARTITION = "run_partition"
#: How folders of appended rows begin; others hold one partition per run.
HASHED = "runs-"

MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("version_path", StringType()),
    StructField("publish_id", StringType()),
    StructField("fingerprint", StringType()),
    StructField("published_at", TimestampType()),
])

RUN_LOG_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("rows_written", LongType()),
    StructField("path", StringType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` (local, HDFS or object store alike)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def manifest_path(target: str) -> str:
    return os.path.join(target, "_manifest")


def read_manifest(spark: SparkSession, target: str) -> DataFrame | None:
    path = manifest_path(target)
    if not _exists(spark, path):
        return None
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def current_versions(spark: SparkSession, target: str) -> dict[str, str]:
    """The published version folder of every table (one small row per table reaches the driver)."""
    m = read_manifest(spark, target)
    if m is None:
        return {}
    latest = m.groupBy("table_name").agg(F.max_by("version_path", "published_at").alias("version_path"))
    return {r["table_name"]: r["version_path"] for r in latest.collect()}


def latest_fingerprint(spark: SparkSession, target: str, table: str) -> str | None:
    """The fingerprint with which ``table`` was last published."""
    m = read_manifest(spark, target)
    if m is None:
        return None
    return m.filter(F.col("table_name") == table).agg(F.max_by("fingerprint", "published_at")).first()[0]


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    path = current_versions(spark, target).get(table)
    return None if path is None else spark.read.parquet(path)


def latest_publish(spark: SparkSession, target: str) -> str | None:
    """The id of the latest publication, or None before the first."""
    m = read_manifest(spark, target)
    return None if m is None else m.agg(F.max_by("publish_id", "published_at")).first()[0]


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    """Write ``df`` to the new folder ``path``.

    Rows of partitioned tables are first brought together by partition, so the
    number of files follows the size of the data: small partitions share a
    task and hot ones are split over several.
    """
    if partition_by:
        df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)


def write_version(df: DataFrame, target: str, table: str, partition_by: list[str] | None = None) -> str:
    """Write a new, unpublished version folder of ``table`` and return its path."""
    path = os.path.join(target, table, f"v-{uuid.uuid4().hex}")
    _write(df, path, partition_by)
    return path


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a finished table is there; tells whether it was written."""
    if _exists(df.sparkSession, path):
        return False
    df.write.mode("append").parquet(path)  # an unfinished write leaves nothing that can be read
    return True


class Paused(Exception):
    """A load has written as many tables as it was allowed to; the next call goes on from there."""


class LoadProgress:
    """The tables that one load has written and not yet published.

    ``load_id`` names the load's input, parameters and the publication that it
    builds on.  Started again with the same id, a load finds its finished
    tables in ``versions`` and writes only the others.
    """

    def __init__(self, spark: SparkSession, target: str, load_id: str, max_writes: int | None = None):
        self.spark, self.target, self.load_id, self.left = spark, target, load_id, max_writes
        self.path = os.path.join(target, "_progress")
        self.versions: dict[str, str] = {}
        if _exists(spark, self.path):
            done = spark.read.schema(MANIFEST_SCHEMA).parquet(self.path).filter(F.col("publish_id") == load_id)
            self.versions = {r["table_name"]: r["version_path"] for r in done.collect()}

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as the new version of ``table`` unless this load has done so before."""
        self.write_all({table: lambda: df}, {table: partition_by})

    def write_all(self, tables: Mapping[str, Callable[[], DataFrame]],
                  partition_by: Mapping[str, list[str] | None] | None = None,
                  meanwhile: Mapping[str, Callable[[], object]] | None = None) -> None:
        """Write the new versions of independent tables side by side, without those that this load has written.

        Each table counts as finished once it is written, whatever happens to
        the others.  ``meanwhile`` are jobs that run beside the tables and can
        be repeated; a load that pauses here leaves them to the next call.
        """
        missing = [t for t in tables if t not in self.versions]
        now = missing[:self.left]

        def version(table: str) -> str:
            return write_version(tables[table](), self.target, table, (partition_by or {}).get(table))

        jobs = dict(meanwhile or {}) if now == missing else {}
        for table, path in side_by_side(self.spark, jobs | {t: partial(version, t) for t in now}):
            if table in jobs:
                continue
            _append_versions(self.spark, self.path, {table: path}, self.load_id)
            self.versions[table] = path
            self.left = None if self.left is None else self.left - 1
        if now != missing:
            raise Paused(missing[len(now)])


def _append_versions(spark: SparkSession, path: str, versions: dict[str, str], publish_id: str,
                     fingerprint: str | None = None, when: dt.datetime | None = None) -> None:
    when = when or dt.datetime.now(dt.timezone.utc)
    rows = [(t, p, publish_id, fingerprint, when) for t, p in versions.items()]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def publish(spark: SparkSession, target: str, versions: dict[str, str], fingerprint: str | None = None,
            when: dt.datetime | None = None) -> str:
    """Make written versions visible together by appending their rows to the manifest in one file."""
    publish_id = uuid.uuid4().hex
    _append_versions(spark, manifest_path(target), versions, publish_id, fingerprint, when)
    return publish_id


def _run_log(spark: SparkSession, target: str, table: str) -> DataFrame:
    """(run_id, rows_written, path) of every run that a per-run table holds."""
    path = os.path.join(target, f"{table}_log")
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path) if _exists(spark, path) else spark.createDataFrame(
        [], RUN_LOG_SCHEMA)


def append_runs(df: DataFrame, target: str, table: str) -> DataFrame:
    """Append each run's rows once: runs already in the target are skipped.

    Returns (run_id, rows_written) for every run in the target, 0 for those
    written before.
    """
    spark = df.sparkSession
    present = cut_lineage(_run_log(spark, target, table).select("run_id"))
    path = os.path.join(target, table, f"{HASHED}{uuid.uuid4().hex}")
    part = F.pmod(F.xxhash64("run_id"), F.lit(RUN_PARTITIONS)).cast("int")
    _write(df.join(present, "run_id", "left_anti").withColumn(RUN_PARTITION, part), path, [RUN_PARTITION])
    written = cut_lineage(spark.read.schema(df.schema).parquet(path).groupBy("run_id").agg(
        F.count("*").alias("rows_written")))
    if not written.isEmpty():
        written.withColumn("path", F.lit(path)).coalesce(1).write.mode("append").parquet(
            os.path.join(target, f"{table}_log"))
    return written.unionByName(present.withColumn("rows_written", F.lit(0).cast("bigint")))


def read_runs(spark: SparkSession, target: str, table: str, schema: StructType) -> DataFrame:
    """The per-run table written by ``append_runs`` (one path per append reaches the driver)."""
    paths = [r["path"] for r in _run_log(spark, target, table).select("path").distinct().collect()]
    hashed = [p for p in paths if os.path.basename(p).startswith(HASHED)]
    found = [spark.read.schema(schema).parquet(*same).select(*schema.names)
             for same in (hashed, [*set(paths).difference(hashed)]) if same]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def write_text_file(lines: DataFrame, path: str, order: str = "line_number", column: str = "line") -> str:
    """Write an ordered, bounded set of text lines (a page export) as one text file."""
    lines.orderBy(order).select(column).coalesce(1).write.mode("errorifexists").text(path)
    return path
