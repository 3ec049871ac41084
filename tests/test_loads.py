"""Loading jobs: stops at any point, incremental loads, and the files they write."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F
from ledgerflow.session import scratch_path
from ledgerflow.sinks import store


def test_stopped_load_writes_only_what_is_missing(spark):
    df = spark.range(3)
    target = scratch_path(spark, "stopped-load")
    load = store.LoadProgress(spark, target, "one", max_writes=1)
    load.write(df, "a")
    with pytest.raises(store.Paused):
        load.write(df, "b")
    again = store.LoadProgress(spark, target, "one")
    again.write(df, "a")
    again.write(df, "b")
    assert again.versions["a"] == load.versions["a"] and set(again.versions) == {"a", "b"}
    assert store.LoadProgress(spark, target, "another").versions == {}


def test_interrupted_append_is_done_again(spark, monkeypatch):
    rows = spark.createDataFrame([("007", 1), ("007", 2), ("8", 3)], "run_id string, v int")
    target = scratch_path(spark, "interrupted-append")

    def stop(df):
        raise RuntimeError("stopped behind the write")

    with monkeypatch.context() as m:
        m.setattr(store.F, "count", stop)
        with pytest.raises(RuntimeError):
            store.append_runs(rows, target, "t")
    assert store.read_runs(spark, target, "t", rows.schema).isEmpty()
    assert {tuple(r) for r in store.append_runs(rows, target, "t").collect()} == {("007", 2), ("8", 1)}
    assert {tuple(r) for r in store.append_runs(rows, target, "t").collect()} == {("007", 0), ("8", 0)}
    assert {(r["run_id"], r["v"]) for r in store.read_runs(spark, target, "t", rows.schema).collect()} == {
        ("007", 1), ("007", 2), ("8", 3)}


def test_partitioned_tables_have_few_files(spark):
    df = spark.range(0, 4000, 1, 16).select((F.col("id") % 4).alias("part"), "id")
    path = store.write_version(df, scratch_path(spark, "few-files"), "t", ["part"])
    assert len(spark.read.parquet(path).inputFiles()) == 4


def test_independent_jobs_run_at_once_and_finished_tables_stay(spark):
    both = threading.Barrier(2)  # no one passes before two jobs wait

    def table():
        both.wait(60)
        return spark.range(3)

    def broken():
        both.wait(60)
        raise ValueError("no such table")

    target = scratch_path(spark, "side-by-side")
    load = store.LoadProgress(spark, target, "one")
    with pytest.raises(ValueError):
        load.write_all({"a": table, "b": broken})
    again = store.LoadProgress(spark, target, "one")
    assert again.versions == load.versions and set(again.versions) == {"a"}


def test_a_paused_load_leaves_other_jobs_to_the_next_call(spark):
    ran, target = [], scratch_path(spark, "paused-load")
    tables = {name: lambda: spark.range(3) for name in "abc"}
    with pytest.raises(store.Paused):
        store.LoadProgress(spark, target, "one", max_writes=2).write_all(tables, meanwhile={"log": lambda: ran.append(1)})
    load = store.LoadProgress(spark, target, "one", max_writes=1)
    assert set(load.versions) == {"a", "b"} and not ran
    load.write_all(tables, meanwhile={"log": lambda: ran.append(1)})
    assert set(load.versions) == {"a", "b", "c"} and ran == [1]


def test_many_runs_share_files(spark):
    rows = spark.range(0, 400, 1, 8).select(F.col("id").cast("string").alias("run_id"), "id")
    target = scratch_path(spark, "many-runs")
    assert store.append_runs(rows, target, "t").count() == 400
    stored = store.read_runs(spark, target, "t", rows.schema)
    assert len(stored.inputFiles()) <= store.RUN_PARTITIONS
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 400


def test_runs_in_folders_of_their_own_can_still_be_read(spark):
    rows = spark.createDataFrame([("007", 1), ("8", 3)], "run_id string, v int")
    target = scratch_path(spark, "own-folders")
    rows.write.partitionBy("run_id").parquet(f"{target}/t/v-1")
    rows.groupBy("run_id").count().select("run_id", F.col("count").alias("rows_written"), F.lit(f"{target}/t/v-1").alias(
        "path")).write.parquet(f"{target}/t_log")
    store.append_runs(rows.union(spark.createDataFrame([("9", 4)], rows.schema)), target, "t")
    assert {tuple(r) for r in store.read_runs(spark, target, "t", rows.schema).collect()} == {
        ("007", 1), ("8", 3), ("9", 4)}
