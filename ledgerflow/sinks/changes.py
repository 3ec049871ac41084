"""State that people and jobs change: runs, quarantines, close periods and events.

A change is never made in place.  It is appended to the table of its kind, and
the current state of a key is its latest change.  A change has an id made from
its content, so applying it again adds nothing, and a job that was stopped may
simply be run again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import cut_lineage


@dataclass(frozen=True)
class Kind:
    """One kind of change: its table, the key that it changes, and the values it sets."""

    name: str
    key: tuple[str, ...]
    values: str

    @property
    def schema(self) -> StructType:
        keys = ", ".join(f"{k} {'int' if k.startswith('fiscal') else 'bigint' if k == 'event_id' else 'string'}" for k in self.key)
        return StructType.fromDDL(f"{keys}, {self.values}, changed_at timestamp, change_id string")

    @property
    def columns(self) -> list[str]:
        return [c for c in self.schema.names if c not in (*self.key, "changed_at", "change_id")]


RUNS = Kind("run_status", ("run_id",), "status string, completed_at timestamp, error_message string")
RELEASES = Kind("quarantine_release", ("run_id",),
                "tenant_id string, resolved_by string, resolved_at timestamp, resolution_note string")
PERIODS = Kind("period_status", ("tenant_id", "fiscal_year", "fiscal_period"),
               "status string, closed_by string, closed_at timestamp")
EVENTS = Kind("event", ("event_id",), "event_type string, source string, payload string, created_at timestamp")


def _path(target: str, kind: Kind) -> str:
    return os.path.join(target, "_changes", kind.name)


def recorded(spark: SparkSession, target: str, kind: Kind) -> DataFrame:
    """Every change of one kind that was recorded under ``target``."""
    try:
        spark.read.parquet(_path(target, kind)).schema
    except AnalysisException:
        return spark.createDataFrame([], kind.schema)
    return spark.read.schema(kind.schema).parquet(_path(target, kind))


def record(changes: DataFrame, target: str, kind: Kind) -> int:
    """Append the changes that are not recorded yet, and return how many they were.

    ``changes`` has the key and values of its kind and the time ``changed_at``.
    """
    known = recorded(changes.sparkSession, target, kind)
    columns = kind.schema.names[:-1]
    typed = changes.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in kind.schema.fields[:-1]))
    # to_json leaves nulls out by name, so two changes have one id only if all their values are equal.
    named = typed.withColumn("change_id", F.sha2(F.to_json(F.struct(*columns)), 256)).dropDuplicates(["change_id"])
    new = cut_lineage(named.join(known.select("change_id"), "change_id", "left_anti").select(*columns, "change_id"))
    count = new.count()
    if count:
        new.write.mode("append").parquet(_path(target, kind))
    return count


def latest(spark: SparkSession, target: str, kind: Kind) -> DataFrame:
    """The values that the latest change of every key set; of changes at one time, the greater id counts."""
    return recorded(spark, target, kind).groupBy(*kind.key).agg(
        F.max_by(F.struct(*kind.columns), F.struct("changed_at", "change_id")).alias("_new")).select(*kind.key, "_new.*")


def apply(table: DataFrame, target: str, kind: Kind, insert: bool = False) -> DataFrame:
    """``table`` with the latest recorded values; a null among them leaves the value that is there.

    Keys that the table lacks are added if ``insert`` is set.
    """
    changed = latest(table.sparkSession, target, kind)
    joined = table.alias("t").join(changed.alias("c"), list(kind.key), "full" if insert else "left")
    return joined.select(*(
        F.coalesce(f"c.{c}", f"t.{c}").alias(c) if c in kind.columns else F.col(c)
        for c in table.columns))
