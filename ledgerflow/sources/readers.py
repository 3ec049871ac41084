"""Readers for landed raw objects and platform tables.

All reads use explicit schemas; Parquet column pruning and filter pushdown
then apply to whatever the downstream plan selects.  Timestamps in the data
are UTC instants, so the session time zone is pinned to UTC before reading.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.session import cut_lineage
from ledgerflow.sources.schemas import LANDING, PLATFORM_SCHEMAS, RAW_FIELDS, XML_PARENTS, raw_schema


def ensure_utc(spark: SparkSession) -> None:
    """Dates derived from instants (UTC date of a landing time) assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(root: str, name: str) -> str:
    """Location of a table under a data root: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    p = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(p):
        return p
    return os.path.join(root, name)


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed raw object with its explicit all-string source schema."""
    ensure_utc(spark)
    return spark.read.schema(raw_schema(table)).parquet(table_path(root, table))


def read_platform(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A platform table (runs, cursors, events, budgets, period status) with its schema."""
    ensure_utc(spark)
    return spark.read.schema(PLATFORM_SCHEMAS[table]).parquet(table_path(root, table))


def read_raw_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed raw object as a file stream, in arrival order, with the explicit schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_xml_records(spark: SparkSession, path: str, table: str, row_tag: str) -> DataFrame:
    """Records of a source system's XML responses in the raw shape, text unchanged.

    Every ``row_tag`` element is one record, whatever control elements stand
    beside it.  A field inside a parent element is named ``PARENT_FIELD``, an
    empty element reads as '' and a missing one as NULL.  The landing columns
    come from folder names (``tenant_id=.../connection_id=.../run_id=.../
    extracted_at=...``); where a folder does not name one it is NULL.  The
    schema is explicit, so the files are read once.
    """
    ensure_utc(spark)
    inner: dict[str, list[StructField]] = {}
    columns, outer = [], []
    for name in RAW_FIELDS[table]:
        parent = next((p for p in XML_PARENTS if name.startswith(p + "_")), None)
        if parent is None:
            outer.append(StructField(name, StringType()))
            columns.append(F.col(name))
        else:
            child = name[len(parent) + 1:]
            inner.setdefault(parent, []).append(StructField(child, StringType()))
            columns.append(F.col(parent)[child].alias(name))
    parents = [StructField(parent, StructType(children)) for parent, children in inner.items()]
    records = (
        spark.read.format("xml")
        .schema(StructType([*outer, *parents, *LANDING]))
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .load(path)
    )
    return records.select(*(field.name for field in LANDING), *columns)


def read_text_records(spark: SparkSession, path: str, table: str, file_format: str = "json") -> DataFrame:
    """Records of exported JSON-lines or CSV files in the raw shape, with the text of unreadable lines as ``malformed``.

    The landing columns come from folder names as for XML responses, so a
    broken line still belongs to its run; its fields are NULL.  CSV files have
    a header with the fields in landing order; an empty field is NULL and a
    quoted empty one ''.  The files are parsed once, into the checkpoint folder.
    """
    if file_format not in ("json", "csv"):
        raise ValueError("file_format must be 'json' or 'csv'")
    ensure_utc(spark)
    fields = [StructField(name, StringType()) for name in RAW_FIELDS[table]]
    reader = spark.read.schema(StructType([*fields, StructField("malformed", StringType()), *LANDING])).option(
        "mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "malformed")
    if file_format == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("nullValue", "\u0000")  # so that "" stays ''
    good = F.col("malformed").isNull()
    records = reader.format(file_format).load(path).select(
        *(field.name for field in LANDING), *(F.when(good, F.col(f.name)).alias(f.name) for f in fields), "malformed")
    # A query that needs few columns would parse only those and miss broken lines.
    return cut_lineage(records)
