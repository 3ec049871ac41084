"""Laws the queries must keep, checked on the smallest tables and on the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerflow.plans import operations, reports
from ledgerflow.plans.context import Warehouse

ROOTS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=ROOTS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_aging_buckets_add_up(spark, root):
    for fn, inv in ((reports.ar_aging, "ar_invoice"), (reports.ap_aging, "ap_invoice")):
        aging = {r["tenant_id"]: r for r in fn(spark, root).collect()}
        w = Warehouse(spark, root)
        open_inv = getattr(w, inv).filter(F.col("status").isin("open", "partial"))
        for r in open_inv.groupBy("tenant_id").agg(F.count("*").alias("n"), F.sum("balance").alias("b"),
                                                   F.count_if(F.col("due_date").isNull()).alias("nd"),
                                                   F.sum(F.when(F.col("due_date").isNull(), F.col("balance")))
                                                   .alias("bd")).collect():
            a = aging[r["tenant_id"]]
            buckets = ("current", "d31_60", "d61_90", "d90_plus")
            assert sum(a[f"{b}_count"] for b in buckets) + r["nd"] == a["total_count"] == r["n"]
            assert sum(a[f"{b}_amount"] for b in buckets) + (r["bd"] or 0) == a["total_amount"] == r["b"]


def test_variance_summary_equals_detail_sums(spark, root):
    detail = reports.budget_variance(spark, root)
    summary = {r["tenant_id"]: r for r in reports.budget_variance_summary(spark, root).collect()}
    for r in detail.groupBy("tenant_id").agg(F.sum("budget").alias("b"), F.sum("actual").alias("a"),
                                             F.count("*").alias("n")).collect():
        s = summary[r["tenant_id"]]
        assert (s["total_budget"], s["total_actual"], s["accounts_analyzed"]) == (r["b"], r["a"], r["n"])
        assert s["total_variance"] == r["a"] - r["b"]


def test_income_statement_net_income_is_sum_of_lines(spark, root):
    stmt = reports.income_statement(spark, root)
    wide = stmt.groupBy("tenant_id", "fiscal_year", "fiscal_period").pivot("line_key").agg(F.first("amount"))
    for r in wide.collect():
        assert r["net_income"] == r["operating_income"] + r["other_income_expense"]
        assert r["gross_profit"] == r["revenue"] - r["cogs"]


def test_hierarchy_roots_sum_to_tenant_total(spark, root):
    roll = reports.account_hierarchy_rollup(spark, root)
    totals = roll.groupBy("tenant_id").agg(F.sum("own_net").alias("own"),
                                           F.sum(F.when(F.col("depth") == 0, F.col("rollup_net"))).alias("roots"))
    for r in totals.collect():
        assert r["own"] == (r["roots"] or 0)


def test_top_customers_equal_brute_force(spark, root):
    got = reports.ar_top_customers(spark, root, k=5)
    w = Warehouse(spark, root)
    groups = w.ar_invoice.filter(F.col("status").isin("open", "partial")).groupBy("tenant_id", "customer_code").agg(
        F.sum("balance").alias("total_balance"))
    brute = groups.withColumn("rank", F.row_number().over(
        Window.partitionBy("tenant_id").orderBy(F.desc("total_balance"), "customer_code"))).filter("rank <= 5")
    key = ["tenant_id", "rank", "customer_code", "total_balance"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, brute.select(*key).collect()))


def test_windows_cover_each_day_once(spark, root):
    df = operations.windowed_gl_extract(spark, root)
    assert df.groupBy("tenant_id", "connection_id", "external_id").count().filter("count > 1").isEmpty()
    bad = df.filter((F.col("window_index") < 0) | (F.col("window_index") > 11))
    assert bad.isEmpty()


def test_cursor_never_moves_backwards(spark, root):
    adv = operations.cursor_advance(spark, root)
    old = operations.cursor_read(spark, root)
    parsed = F.coalesce(F.try_to_timestamp("last_value", F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
                        F.try_to_timestamp("last_value", F.lit("yyyy-MM-dd")))
    j = adv.withColumn("_new", parsed).join(old, ["tenant_id", "connection_id", "object_name"])
    assert j.filter(F.col("cursor_value").isNotNull() & F.col("_new").isNotNull()
                    & (F.col("_new") < F.col("cursor_value"))).isEmpty()


def test_csv_export_shape(spark, root):
    lines = operations.gl_csv_export(spark, root).orderBy("line_number").collect()
    assert lines[0]["line"].startswith("posting_date,document_number") or lines[0]["line"] == "No data"
    assert [r["line_number"] for r in lines] == list(range(1, len(lines) + 1))
