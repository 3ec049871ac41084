"""State changes last: what one job changes, the next one finds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerflow.plans import  operations
from ledgerflow.plans.context import Warehouse
from ledgerflow.session import scratch_path
from ledgerflow.sinks import changes

AT = dt.datetime(2026, 1, 8, 18, tzinfo=dt.timezone.utc)


def test_latest_change_counts_and_repeats_add_nothing(spark):
    target = scratch_path(spark, "changes")
    kinds = "run_id string, status string, completed_at timestamp, error_message string, changed_at timestamp"
    first = spark.createDataFrame([("a", "failed", AT, "stuck", AT), ("a", "failed", AT, "stuck", AT), ("b", "failed", AT, None, AT)], kinds)
    later = spark.createDataFrame([("a", "complete", None, None, AT + dt.timedelta(hours=1))], kinds)
    assert [changes.record(df, target, changes.RUNS) for df in (first, later, first, later)] == [2, 1, 0, 0]
    runs = spark.createDataFrame([("a", "staging", "x"), ("c", "staging", "y")], "run_id string, status string, mode string")
    assert {tuple(r) for r in changes.apply(runs, target, changes.RUNS).collect()} == {("a", "complete", "x"), ("c", "staging", "y")}
    assert {r["run_id"] for r in changes.apply(runs, target, changes.RUNS, insert=True).collect()} == {"a", "b", "c"}
    assert changes.latest(spark, target, changes.PERIODS).isEmpty()


def test_failed_runs_and_alerts_are_kept(spark, data_dir):
    root, target = os.path.join(data_dir, "sf0.01"), scratch_path(spark, "operations")
    stuck = {r["run_id"] for r in operations.stale_run_cleanup(spark, root, AT, target).filter("changed").collect()}
    after = Warehouse(spark, root, state=target)
    failed = after.sync_run.filter(F.col("run_id").isin(*stuck)).collect()
    assert stuck and all(r["status"] == "failed" and r["completed_at"] and r["error_message"] for r in failed)
    assert after.sync_run.count() == Warehouse(spark, root).sync_run.count()
    assert operations.stale_run_cleanup(spark, root, AT, target).filter("changed").isEmpty()
    alerts = [operations.stale_data_alert(spark, root, AT, target).count() for _ in range(2)]
    raised = changes.recorded(spark, target, changes.EVENTS)
    assert alerts == [raised.count()] * 2 and alerts[0] > 0
    assert Warehouse(spark, root, state=target).platform_event.count() == Warehouse(spark, root).platform_event.count() + alerts[0]


def test_closed_periods_and_their_events_are_kept(spark, data_dir):
    root, target = os.path.join(data_dir, "sf0.001"), scratch_path(spark, "periods")
    tenant = Warehouse(spark, root).tenants.first()[0]
    kinds = "tenant_id string, fiscal_year int, fiscal_period int, status string, seq int"
    closing = spark.createDataFrame([(tenant, 2031, 1, "closing", 1), (tenant, 2031, 1, "closed", 2)], kinds)
    opened = spark.createDataFrame([(tenant, 2031, 1, "open", 1)], kinds)
    operations.period_close_update(spark, root, closing, "a", AT, target)
    operations.period_close_update(spark, root, closing, "a", AT, target)
    kept = Warehouse(spark, root, state=target)
    assert [r["status"] for r in kept.period_status.filter("fiscal_year = 2031").collect()] == ["closed"]
    assert {r["event_type"] for r in changes.recorded(spark, target, changes.EVENTS).collect()} == {"period.closing", "period.closed"}
    table = operations.period_close_update(spark, root, opened, "b", AT + dt.timedelta(days=1), target)
    assert [(r["status"], r["closed_by"]) for r in table.filter("fiscal_year = 2031").collect()] == [("open", "b")]
