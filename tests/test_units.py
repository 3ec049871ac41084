"""Example-based tests of the column functions and small operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import fiscal_period, fiscal_year
from ledgerflow.functions.classify import bs_line_key, pl_line_key
from ledgerflow.functions.hashing import hmac_sha256_hex, json_double, json_string, sorted_json
from ledgerflow.functions.parse import invoice_status, money_or_zero, parse_date
from ledgerflow.operators import periods, quality, trust
from ledgerflow.operators.normalise import GL
from ledgerflow.sources.schemas import raw_schema

UTC = dt.timezone.utc


def _classify(spark, rows, fn):
    df = spark.createDataFrame(rows, "account_type string, account_name string")
    return [r[0] for r in df.select(fn("account_type", "account_name")).collect()]


def test_balance_sheet_lines(spark):
    rows = [
        ("Asset", "Cash in Bank - Operating"), ("Asset", "Petty Cash"), ("Asset", "Checking Account"),
        ("Asset", "Accounts Receivable - Trade"), ("Asset", "A/R - Retainage"), ("Asset", "Raw Materials Inventory"),
        ("Asset", "Office Equipment"), ("Asset", "Accumulated Depreciation - Equipment"),
        ("Asset", "Accum. Depreciation - Hardware"), ("Asset", "Something Unknown"),
        ("Liability", "Accounts Payable"), ("Liability", "Trade Payables"), ("Liability", "Accrued Liabilities"),
        ("Liability", "Long-Term Debt"), ("Liability", "Current Portion of Loan"),
        ("Equity", "Common Stock"), ("Equity", "Retained Earnings"),
    ]
    assert _classify(spark, rows, bs_line_key) == [
        "cash", "cash", "cash", "accounts_receivable", "accounts_receivable", "inventory", "property_equipment",
        "accumulated_depreciation", "accumulated_depreciation", "other_current_assets",
        "accounts_payable", "accounts_payable", "accrued_liabilities", "long_term_debt", "current_debt",
        "common_stock", "retained_earnings",
    ]


def test_income_statement_lines(spark):
    rows = [
        ("Revenue", "Service Revenue"), ("Revenue", "Interest Income"), ("Revenue", "Other Income"),
        ("Expense", "Payroll Expense"), ("Expense", "Salaries and Wages"), ("Expense", "Rent Expense"),
        ("Expense", "Depreciation Expense"), ("Expense", "Interest Expense"), ("Expense", "Advertising Expense"),
        ("Expense", "Office Supplies"), ("Expense", "Cost of Goods Sold"), ("Expense", "Cost of Sales - Materials"),
        ("Expense", "Income Tax Expense"), ("Other", "Weird Thing"), ("Asset", "Cash"),
    ]
    assert _classify(spark, rows, pl_line_key) == [
        "operating_revenue", "interest_income", "other_income", "payroll", "payroll", "rent_facilities",
        "depreciation", "interest_expense", "sales_marketing", "general_admin", "direct_costs", "direct_costs",
        "general_admin", "other_opex", None,
    ]


def test_fiscal_year_and_period(spark):
    dates = [dt.date(2026, 3, 15), dt.date(2026, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 6, 30),
             dt.date(2026, 7, 1), dt.date(2026, 1, 15), dt.date(2026, 12, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = df.select(fiscal_year("d", 12), fiscal_year("d", 6), fiscal_period("d", 12), fiscal_period("d", 6)).collect()
    assert [tuple(r) for r in got] == [
        (2026, 2026, 3, 9), (2026, 2027, 12, 6), (2026, 2026, 1, 7), (2026, 2026, 6, 12),
        (2026, 2027, 7, 1), (2026, 2026, 1, 7), (2026, 2027, 12, 6),
    ]


def test_fiscal_calendar_year_end_june(spark):
    tenants = spark.createDataFrame([("t1",)], "tenant_id string")
    cal = periods.fiscal_calendar(tenants, [2027], fye_month=6).orderBy("fiscal_period").collect()
    assert len(cal) == 12
    assert cal[0]["start_date"] == dt.date(2026, 7, 1) and cal[0]["period_name"] == "P1 - July 2026"
    assert cal[-1]["end_date"] == dt.date(2027, 6, 30)
    cal12 = periods.fiscal_calendar(tenants, [2026]).orderBy("fiscal_period").collect()
    assert (cal12[0]["start_date"], cal12[-1]["end_date"]) == (dt.date(2026, 1, 1), dt.date(2026, 12, 31))


def test_dates_amounts_and_status(spark):
    # Made-up raw texts covering every accepted layout and typical junk.
    texts = [("07/29/2024", "1500.00", "Paid"), ("2023-4-1", "-2500.005", "partiallypaid"),
             ("03/19/2024 19:52:00", "12,107.86", "Partially Paid"), ("2024-03-22T02:01:22Z", " 42.10 ", "Voided"),
             ("TBD", "N/A", "closed"), ("29/07/2024", "", "Reversed"), (None, None, None)]
    df = spark.createDataFrame(texts, "d string, a string, s string")
    got = df.select(parse_date("d"), money_or_zero("a").cast("string"), invoice_status("s")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2024, 7, 29), "1500.00", "paid"), (dt.date(2023, 4, 1), "-2500.01", "partial"),
        (dt.date(2024, 3, 19), "0.00", "open"), (dt.date(2024, 3, 22), "42.10", "void"),
        (None, "0.00", "paid"), (None, "0.00", "void"), (None, "0.00", "open"),
    ]


def test_ledger_line_debit_credit_and_dimensions(spark):
    # Made-up ledger lines: a debit, a credit, and one without a source id (dropped).
    base = dict.fromkeys(raw_schema("raw_gl_detail").fieldNames())
    rows = []
    for rec, amount in (("1", "1500.00"), ("2", "-2500.00"), ("", "10.00")):
        r = dict(base, tenant_id="t", connection_id="c", run_id="r", extracted_at=dt.datetime(2024, 1, 2, tzinfo=UTC),
                 RECORDNO=rec, AMOUNT=amount, BATCH_DATE="01/15/2024", DEPARTMENTID="ADMIN", LOCATIONID="HQ",
                 CLASSID="OVERHEAD", WHENMODIFIED="2024-01-15T00:00:00Z")
        rows.append(r)
    raw = spark.createDataFrame(rows, raw_schema("raw_gl_detail"))
    runs = spark.createDataFrame([("r", "complete")], "run_id string, status string")
    got = {r["external_id"]: r for r in GL.current(raw, runs).collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"]["debit_amount"], got["1"]["credit_amount"]) == (1500, 0)
    assert (got["2"]["debit_amount"], got["2"]["credit_amount"]) == (0, 2500)
    assert (got["1"]["dimension_1"], got["1"]["dimension_2"], got["1"]["dimension_3"]) == ("ADMIN", "HQ", "OVERHEAD")
    assert (got["1"]["fiscal_year"], got["1"]["fiscal_period"]) == (2024, 1)


def test_quarantine_rule(spark):
    cases = [(1, 0.95, True), (0, 0.85, True), (0, 0.95, False), (0, 0.90, False), (0, 0.899, True), (0, None, False)]
    df = spark.createDataFrame([(f"r{i}", "t", c, p) for i, (c, p, _) in enumerate(cases)],
                               "run_id string, tenant_id string, critical_failures int, pass_rate double")
    got = {r["run_id"]: r for r in trust.quarantine_decision(df).collect()}
    assert [got[f"r{i}"]["quarantined"] for i in range(len(cases))] == [c[2] for c in cases]
    assert got["r1"]["reason"] == "pass rate 85.0% below 90% threshold"
    assert got["r0"]["reason"] == "1 critical quality failure(s)"
    assert got["r2"]["reason"] is None


def test_trust_levels(spark):
    rows = [("a", 0.50, "low"), ("b", 0.51, "low"), ("c", 0.69, "low"), ("d", 0.70, "low"), ("e", 0.84, "low"),
            ("f", 0.85, "low"), ("g", 0.55, "low"), ("h", 0.90, "high")]
    df = spark.createDataFrame(rows, "run_id string, confidence double, risk_level string")
    got = {r["run_id"]: r for r in trust.trust_columns(df).collect()}
    assert [got[k]["confidence_level"] for k in "abcdef"] == ["critical", "low", "low", "medium", "medium", "high"]
    assert (got["g"]["review_required"], got["g"]["review_reason"]) == (True, "low_confidence")
    assert (got["h"]["review_required"], got["h"]["review_reason"]) == (True, "high_risk")
    assert (got["f"]["review_required"], got["f"]["review_reason"]) == (False, "")
    bad = spark.createDataFrame([("x", 1.5, "low")], "run_id string, confidence double, risk_level string")
    with pytest.raises(PySparkException):
        trust.trust_columns(bad).collect()


def test_hmac_and_evidence_hash_match_python(spark):
    key = b"made-up key for the test"
    df = spark.createDataFrame([("run-1", 98.7, 0.9333)], "run_id string, composite double, pass_rate double")
    payload = sorted_json([("run_id", json_string("run_id")), ("composite", json_double("composite")),
                           ("pass_rate", json_double("pass_rate"))])
    row = df.select(payload.alias("p"), hmac_sha256_hex(payload, key).alias("h")).first()
    expected = json.dumps({"run_id": "run-1", "composite": 98.7, "pass_rate": 0.9333}, sort_keys=True)
    assert row["p"] == expected
    assert row["h"] == hmac.new(key, expected.encode(), hashlib.sha256).hexdigest()


def test_certificates_verify_and_detect_tampering(spark):
    key, other = b"made-up key one", b"made-up key two"
    gate = spark.createDataFrame(
        [("r1", "t", 100.0, "CERTIFIED", "certified", "h1"), ("r2", "t", 99.0, "CONDITIONAL", "conditional", "h2"),
         ("r3", "t", 50.0, "FAILED", "quarantined", "h3")],
        "run_id string, tenant_id string, composite double, verdict string, gate_status string, evidence_hash string")
    certs = trust.sign_certificates(gate, key)
    assert sorted(r["run_id"] for r in certs.collect()) == ["r1", "r2"]
    assert all(len(r["signature"]) == 64 for r in certs.collect())
    assert all(r["is_valid"] for r in trust.verify_certificates(certs, key).collect())
    assert not any(r["is_valid"] for r in trust.verify_certificates(certs, other).collect())
    tampered = certs.withColumn("composite_score", F.col("composite_score") + 0.01)
    assert not any(r["is_valid"] for r in trust.verify_certificates(tampered, key).collect())


def test_scorecard_all_checks_pass(spark):
    at = dt.datetime(2026, 1, 1, 12, tzinfo=UTC)
    checks = [("r", "t", "gl_entry", f"c{i}", "critical", True) for i in range(3)] + [
        ("r", "t", "vendor", "vendor_name_completeness", "warning", True),
        ("r", "t", "ap_invoice", "ap_valid_status_enum", "warning", True)]
    results = spark.createDataFrame(
        checks, "run_id string, tenant_id string, object_name string, check_name string, severity string, passed boolean")
    landed = spark.createDataFrame([("r", "t")], "run_id string, tenant_id string")
    runs = spark.createDataFrame([("r", at)], "run_id string, started_at timestamp")
    row = trust.scorecard(quality.run_stats(landed, results), runs, at).first()
    assert (row["composite"], row["verdict"]) == (100.0, "CERTIFIED")
    failing = results.withColumn("passed", F.col("check_name") != "c0")
    row = trust.scorecard(quality.run_stats(landed, failing), runs, at).first()
    assert row["verdict"] == "FAILED" and row["accuracy"] == 66.67


def test_timeliness_curve(spark):
    df = spark.createDataFrame([(h,) for h in (0.5, 1.0, 24.0, 48.0, 500.0)], "h double")
    got = [round(r[0], 4) for r in df.select(trust.timeliness(F.col("h"))).collect()]
    assert got == [100.0, 100.0, 80.0, 75.0, 50.0]


def test_period_changes_last_wins_and_reapply(spark):
    status = spark.createDataFrame([("t", 2025, 1, "closed", "a@x", None)],
                                   "tenant_id string, fiscal_year int, fiscal_period int, status string, "
                                   "closed_by string, closed_at timestamp")
    changes = spark.createDataFrame([("t", 2025, 2, "closing", 1), ("t", 2025, 2, "closed", 2)],
                                    "tenant_id string, fiscal_year int, fiscal_period int, status string, seq int")
    at = dt.datetime(2026, 1, 1, tzinfo=UTC)
    once = periods.apply_period_changes(status, changes, "me", at)
    twice = periods.apply_period_changes(once, changes, "me", at)
    rows = sorted((r["fiscal_period"], r["status"]) for r in once.collect())
    assert rows == [(1, "closed"), (2, "closed")]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    bad = spark.createDataFrame([("t", 2025, 3, "archived", 1)],
                                "tenant_id string, fiscal_year int, fiscal_period int, status string, seq int")
    with pytest.raises(PySparkException):
        periods.apply_period_changes(status, bad, "me", at).collect()


def test_csv_file_written(spark, data_dir, tmp_path):
    import os

    from ledgerflow.plans import operations

    out = operations.write_gl_csv_export(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "export"), limit=10)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    lines = text.splitlines()
    assert lines[0] == "posting_date,document_number,description,account_number,debit_amount,credit_amount,dimension_1"
    assert len(lines) >= 2


def test_accounts_on_a_cycle_roll_up_to_one_root(spark):
    import decimal

    from ledgerflow.operators.accounts import hierarchy_rollup

    coa = spark.createDataFrame([("t", "A", "B"), ("t", "B", "A"), ("t", "C", "B"), ("t", "D", None)],
                                "tenant_id string, account_number string, parent_account string")
    gl = spark.createDataFrame([("t", a, 2025, decimal.Decimal(10), decimal.Decimal(0)) for a in "ABCD"],
                               "tenant_id string, account_number string, fiscal_year int, debit_amount decimal(18,2), "
                               "credit_amount decimal(18,2)")
    rows = {r["account_number"]: r for r in hierarchy_rollup(coa, gl, 2025).collect()}
    assert {a for a, r in rows.items() if r["depth"] == 0} == {"A", "D"}
    assert (int(rows["A"]["rollup_net"]), int(rows["B"]["rollup_net"]), rows["C"]["root_account"]) == (30, 20, "A")


def test_lines_without_a_document_are_no_journal(spark):
    import decimal

    from ledgerflow.operators.analysis import unbalanced_journals

    gl = spark.createDataFrame([("t", "c", d, decimal.Decimal(5), decimal.Decimal(0)) for d in ("J1", "", None)],
                               "tenant_id string, connection_id string, document_number string, "
                               "debit_amount decimal(18,2), credit_amount decimal(18,2)")
    assert [r["document_number"] for r in unbalanced_journals(gl).collect()] == ["J1"]
