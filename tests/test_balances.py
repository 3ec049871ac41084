"""Balances, forecasts, outliers and drift on small made-up tables, and their laws on the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerflow.operators import balances, trust
from ledgerflow.plans import reports
from ledgerflow.plans.context import Warehouse

DAY = dt.date


def rows(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def trial_balance(spark):
    return spark.createDataFrame(
        [("t", "a", DAY(2025, 1, 31), "1", Decimal(10)), ("t", "a", DAY(2025, 3, 31), "1", Decimal(30)),
         ("t", "a", DAY(2025, 1, 31), "2", Decimal(5)), ("t", "b", DAY(2025, 2, 15), "1", Decimal(7)),
         ("t", None, DAY(2025, 2, 15), "2", Decimal(1)), ("u", "c", DAY(2025, 2, 1), "1", Decimal(4))],
        "tenant_id string, connection_id string, as_of_date date, account_number string, ending_balance decimal(18,2)")


@pytest.fixture(scope="module")
def chart(spark):
    return spark.createDataFrame(
        [("t", "1", "Cash", "Asset"), ("t", "2", "Inventory", "Asset"), ("t", "3", "Sales", "Revenue"),
         ("t", "4", "Accounts Receivable", "Asset")],
        "tenant_id string, account_number string, account_name string, account_type string")


def test_consolidation_carries_each_connections_latest_snapshot(trial_balance):
    found = rows(balances.consolidated_trial_balance(trial_balance), "tenant_id", "as_of_date", "account_number",
                 "ending_balance", "connections", "oldest_snapshot")
    january, february, march = DAY(2025, 1, 31), DAY(2025, 2, 15), DAY(2025, 3, 31)
    assert found == {
        ("t", january, "1", 10, 1, january), ("t", january, "2", 5, 1, january),
        ("t", february, "1", 17, 2, january), ("t", february, "2", 6, 2, january),
        ("t", march, "1", 37, 2, february), ("t", march, "2", 1, 1, february),
        ("u", DAY(2025, 2, 1), "1", 4, 1, DAY(2025, 2, 1))}


def test_forecast_opens_with_the_last_closing_cash(spark, trial_balance, chart):
    invoice = "tenant_id string, status string, due_date date, balance decimal(18,2)"
    start = DAY(2025, 3, 1)
    ar = spark.createDataFrame([("t", "open", DAY(2020, 1, 1), Decimal(3)), ("t", "partial", DAY(2025, 3, 8), Decimal(2)),
                                ("t", "paid", DAY(2025, 3, 8), Decimal(99)), ("t", "open", None, Decimal(99)),
                                ("t", "open", DAY(2025, 5, 31), Decimal(99))], invoice)
    ap = spark.createDataFrame([("t", "open", DAY(2025, 3, 7), Decimal(1)), ("t", "open", DAY(2025, 5, 30), Decimal(4))], invoice)
    tenants = spark.createDataFrame([("t",), ("empty",)], "tenant_id string")
    found = {(r["tenant_id"], r["week"]): r for r in
             balances.cash_forecast(tenants, ar, ap, trial_balance, chart, start).collect()}
    assert len(found) == 26
    assert [found["t", w]["opening_cash"] for w in (1, 2, 3, 13)] == [17, 19, 21, 21]
    assert found["t", 13]["closing_cash"] == 17 and found["t", 13]["week_start"] == DAY(2025, 5, 24)
    assert all(found["empty", w]["closing_cash"] == 0 for w in range(1, 14))
    days = {r["tenant_id"]: r for r in balances.days_outstanding(tenants, ar, ap, start).collect()}
    assert days["t"]["ap_days"] == pytest.approx((-6 * 1 - 90 * 4) / 5) and days["empty"]["ar_days"] is None


def test_cash_flow_adds_up(spark, odd):
    parts = ("net_income", "operating_changes", "investing", "financing", "unmapped", "imbalance")
    years, periods = {}, defaultdict(Decimal)
    for r in reports.cash_flow_statement(spark, odd).collect():
        assert sum(r[p] for p in parts) == r["cash_change"]
        if r["fiscal_period"] is None:
            years[r["tenant_id"], r["fiscal_year"]] = r["cash_change"]
        else:
            periods[r["tenant_id"], r["fiscal_year"]] += r["cash_change"]
    assert years and years == dict(periods)


def test_anomalies_equal_plain_z_scores(spark, odd):
    groups = defaultdict(list)
    for r in Warehouse(spark, odd).gl_entry.collect():
        groups[r["tenant_id"], r["account_number"]].append(r)
    expected = {}
    for lines in groups.values():
        amounts = [float(r["amount"]) for r in lines]
        if len(set(amounts)) > 1:
            mean, deviation = statistics.fmean(amounts), statistics.stdev(amounts)
            expected |= {(r["tenant_id"], r["connection_id"], r["external_id"]): (float(r["amount"]) - mean) / deviation
                         for r in lines if abs(float(r["amount"]) - mean) > 2 * deviation}
    found = {(r["tenant_id"], r["connection_id"], r["external_id"]): r["z_score"]
             for r in reports.ledger_anomalies(spark, odd, threshold=2).collect()}
    assert found and found == pytest.approx(expected)


def test_subledger_sides_are_complete(spark, chart):
    gl = spark.createDataFrame([("t", "a", "4", Decimal(9), Decimal(2)), ("t", "a", "1", Decimal(5), Decimal(0))],
                               "tenant_id string, connection_id string, account_number string, "
                               "debit_amount decimal(18,2), credit_amount decimal(18,2)")
    invoice = "tenant_id string, connection_id string, status string, balance decimal(18,2)"
    ar = spark.createDataFrame([("t", "a", "open", Decimal(7)), ("t", "a", "voided", Decimal(1))], invoice)
    ap = spark.createDataFrame([("t", "b", "partial", Decimal(-3))], invoice)
    found = rows(balances.subledger_reconciliation(gl, chart, ar, ap), "connection_id", "subledger", "ledger_balance",
                 "invoice_balance", "difference", "reconciled")
    assert found == {("a", "receivable", 7, 7, 0, True), ("b", "payable", 0, -3, 3, False)}


def test_turnover_averages_the_balance_dates(spark, trial_balance):
    chart = spark.createDataFrame([("t", "2", "Inventory", "Asset"), ("t", "5", "Cost of goods sold", "Expense")],
                                  "tenant_id string, account_number string, account_name string, account_type string")
    gl = spark.createDataFrame([("t", "5", 2025, 1, Decimal(8), Decimal(0)), ("t", "5", 2024, 1, Decimal(2), Decimal(0))],
                               "tenant_id string, account_number string, fiscal_year int, fiscal_period int, "
                               "debit_amount decimal(18,2), credit_amount decimal(18,2)")
    found = {r["fiscal_year"]: r for r in balances.inventory_turnover(gl, trial_balance, chart).collect()}
    assert found[2025]["average_inventory"] == pytest.approx((5 + 6 + 1) / 3)
    assert found[2025]["turnover"] == pytest.approx(float(found[2025]["cogs"]) / 4)
    assert found[2024]["average_inventory"] is None and found[2024]["turnover"] is None


def test_quality_report_lists_latest_runs_and_warnings_first(spark):
    outcome = spark.createDataFrame([(r, "t", 90.0, "certified") for r in ("r1", "r2", "r3")],
                                    "run_id string, tenant_id string, composite double, gate_status string")
    runs = spark.createDataFrame([("r1", dt.datetime(2025, 1, 1)), ("r2", dt.datetime(2025, 1, 2)),
                                  ("r3", dt.datetime(2025, 1, 2))], "run_id string, started_at timestamp")
    results = spark.createDataFrame(
        [("r3", "critical", "a", "c1", False), ("r3", "warning", "b", "w2", False), ("r3", "warning", "a", "w3", False),
         ("r3", "warning", "a", "w1", True)],
        "run_id string, severity string, object_name string, check_name string, passed boolean")
    found = trust.latest_gated_runs(outcome, results, runs, 2).orderBy("rank").collect()
    assert [(r["rank"], r["run_id"], r["failed_checks"]) for r in found] == [(1, "r3", ["w3", "w2", "c1"]), (2, "r2", [])]
