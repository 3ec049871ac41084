"""Balances over time: consolidated trial balances, cash flow and forecast, subledger tie-out, turnover, outliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.classify import BS_TYPES, PL_TYPES, bs_line_key
from ledgerflow.operators.accounts import classify_bs
from ledgerflow.operators.analysis import AMOUNT, open_invoices
from ledgerflow.operators.statements import income_statement_wide

WEEKS = 13
SNAPSHOT = ("tenant_id", "connection_id", "as_of_date")


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT)


def _accounts_on(coa: DataFrame, *lines: str) -> DataFrame:
    """(tenant_id, account_number, line_key) of the accounts on the given balance-sheet lines."""
    return classify_bs(coa).filter(F.col("line_key").isin(*lines)).select("tenant_id", "account_number", "line_key")


def at_every_date(snapshots: DataFrame) -> DataFrame:
    """Repeat each snapshot's rows for every date of its tenant on which it is its connection's latest.

    Adds ``date``.  Only the short list of snapshots is compared by date; the
    rows then join it on equal keys.
    """
    listed = snapshots.select(*SNAPSHOT).filter(F.col("as_of_date").isNotNull()).distinct()
    following = F.lead("as_of_date").over(Window.partitionBy("tenant_id", "connection_id").orderBy("as_of_date"))
    dates = listed.select("tenant_id", F.col("as_of_date").alias("date")).distinct()
    valid = listed.withColumn("following", following).join(dates, "tenant_id").filter(
        (F.col("date") >= F.col("as_of_date")) & (F.col("following").isNull() | (F.col("date") < F.col("following"))))
    valid = valid.select(*[F.col(c).alias(f"_{c}") for c in SNAPSHOT], "date")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SNAPSHOT]
    return snapshots.join(valid, same).drop(*[f"_{c}" for c in SNAPSHOT])


def consolidated_trial_balance(tb: DataFrame) -> DataFrame:
    """One balance per tenant, date and account from the latest snapshot of each of the tenant's connections."""
    rows = tb.select(*SNAPSHOT, "account_number", "ending_balance")
    return at_every_date(rows).groupBy("tenant_id", F.col("date").alias("as_of_date"), "account_number").agg(
        F.sum("ending_balance").cast(AMOUNT).alias("ending_balance"),
        F.count_distinct(F.struct("connection_id")).cast("int").alias("connections"),
        F.min("as_of_date").alias("oldest_snapshot"))


def _snapshot_totals(tb: DataFrame, coa: DataFrame, line: str) -> DataFrame:
    """(tenant_id, connection_id, as_of_date, amount): each snapshot's balance on one balance-sheet line, 0 if none."""
    on_line = _accounts_on(coa, line)
    return tb.join(on_line, ["tenant_id", "account_number"], "left").groupBy(*SNAPSHOT).agg(
        _total(F.when(F.col("line_key").isNotNull(), F.col("ending_balance"))).alias("amount"))


def inventory_turnover(gl: DataFrame, tb: DataFrame, coa: DataFrame) -> DataFrame:
    """Cost of goods sold over the mean inventory of the year's balance dates, per tenant and fiscal year."""
    cogs = income_statement_wide(gl, coa).filter(F.col("fiscal_period").isNull()).select("tenant_id", "fiscal_year", "cogs")
    by_date = at_every_date(_snapshot_totals(tb, coa, "inventory")).groupBy("tenant_id", "date").agg(
        F.sum("amount").alias("amount"))
    average = by_date.groupBy("tenant_id", F.year("date").alias("fiscal_year")).agg(
        (F.sum("amount").cast("double") / F.count("*")).alias("average_inventory"))
    return cogs.join(average, ["tenant_id", "fiscal_year"], "left").select(
        "tenant_id", "fiscal_year", "cogs", "average_inventory",
        F.when(F.col("average_inventory") > 0, F.col("cogs").cast("double") / F.col("average_inventory")).alias("turnover"))


def cash_flow(gl: DataFrame, coa: DataFrame) -> DataFrame:
    """What changed each tenant's cash, per fiscal period and full year (NULL period).

    Every amount but ``cash_change`` is the effect on cash of the accounts it
    covers; with the ledger's own imbalance they add up to ``cash_change``.
    """
    net = gl.filter(F.col("fiscal_year").isNotNull()).groupBy(
        "tenant_id", "account_number", "fiscal_year", "fiscal_period").agg(
        F.sum(F.col("credit_amount") - F.col("debit_amount")).alias("net"))
    kinds = coa.select(
        "tenant_id", "account_number", "account_type",
        F.when(F.col("account_type").isin(*BS_TYPES), bs_line_key("account_type", "account_name")).alias("line"))
    line, kind = F.coalesce("line", F.lit("")), F.col("account_type")
    section = (F.when(kind.isNull(), "unmapped").when(kind.isin(*PL_TYPES), "net_income").when(line == "cash", "cash")
               .when(line == "property_equipment", "investing")
               .when(line.isin("current_debt", "long_term_debt") | (kind == "Equity"), "financing")
               .otherwise("operating_changes"))
    rows = net.join(kinds, ["tenant_id", "account_number"], "left").withColumn("section", section)
    group = ["tenant_id", "fiscal_year", "fiscal_period"]
    sections = ("net_income", "operating_changes", "investing", "financing", "unmapped")
    return rows.groupingSets([group, group[:2]], *group).agg(
        *[_total(F.when(F.col("section") == s, F.col("net"))).alias(s) for s in sections],
        _total(-F.col("net")).alias("imbalance"),
        _total(F.when(F.col("section") == "cash", -F.col("net"))).alias("cash_change"))


def cash_forecast(tenants: DataFrame, ar: DataFrame, ap: DataFrame, tb: DataFrame, coa: DataFrame,
                  as_of: dt.date) -> DataFrame:
    """Cash of every tenant over the thirteen weeks from ``as_of``: latest balance, open receivables and payables.

    Overdue invoices fall in the first week; those without a due date or due later are left out.
    """
    start = F.lit(as_of).cast("date")
    latest = _snapshot_totals(tb.filter(F.col("as_of_date") <= start), coa, "cash").groupBy(
        "tenant_id", "connection_id").agg(F.max_by("amount", "as_of_date").alias("amount"))
    opening = latest.groupBy("tenant_id").agg(F.sum("amount").alias("first_cash"))

    def due(invoices: DataFrame, sign: int) -> DataFrame:
        week = F.greatest(F.floor(F.datediff("due_date", start) / 7), F.lit(0)).cast("int") + 1
        return open_invoices(invoices).filter(F.col("due_date").isNotNull()).select(
            "tenant_id", week.alias("week"), "balance", F.lit(sign).alias("sign")).filter(F.col("week") <= WEEKS)

    flows = due(ar, 1).unionByName(due(ap, -1)).groupBy("tenant_id", "week").agg(
        _total(F.when(F.col("sign") > 0, F.col("balance"))).alias("receipts"),
        _total(F.when(F.col("sign") < 0, F.col("balance"))).alias("payments"))
    weeks = tenants.select("tenant_id", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week"))
    rows = weeks.join(flows, ["tenant_id", "week"], "left").join(opening, "tenant_id", "left").fillna(
        0, ["receipts", "payments", "first_cash"])
    change = F.col("receipts") - F.col("payments")
    closing = F.col("first_cash") + F.sum(change).over(Window.partitionBy("tenant_id").orderBy("week"))
    return rows.withColumn("closing", closing).select(
        "tenant_id", "week", F.date_add(start, (F.col("week") - 1) * 7).alias("week_start"),
        (F.col("closing") - change).cast(AMOUNT).alias("opening_cash"), F.col("receipts").cast(AMOUNT).alias("receipts"),
        F.col("payments").cast(AMOUNT).alias("payments"), F.col("closing").cast(AMOUNT).alias("closing_cash"))


def days_outstanding(tenants: DataFrame, ar: DataFrame, ap: DataFrame, as_of: dt.date) -> DataFrame:
    """Days past due of open receivables and payables, weighted by balance; NULL where nothing is open."""

    def weighted(invoices: DataFrame, name: str) -> DataFrame:
        days = F.datediff(F.lit(as_of).cast("date"), "due_date")
        counted = open_invoices(invoices).filter(F.col("due_date").isNotNull() & (F.col("balance") > 0))
        return counted.groupBy("tenant_id").agg(
            (F.sum(F.col("balance") * days).cast("double") / F.sum("balance").cast("double")).alias(name))

    return tenants.join(weighted(ar, "ar_days"), "tenant_id", "left").join(
        weighted(ap, "ap_days"), "tenant_id", "left").select("tenant_id", "ar_days", "ap_days")


def subledger_reconciliation(gl: DataFrame, coa: DataFrame, ar: DataFrame, ap: DataFrame) -> DataFrame:
    """Control accounts of receivables and payables against the open invoices, per connection."""
    control = _accounts_on(coa, "accounts_receivable", "accounts_payable")
    net = gl.groupBy("tenant_id", "connection_id", "account_number").agg(
        F.sum(F.col("debit_amount") - F.col("credit_amount")).alias("net"))
    receivable = F.col("line_key") == "accounts_receivable"
    ledger = net.join(control, ["tenant_id", "account_number"]).select(
        "tenant_id", "connection_id", F.when(receivable, "receivable").otherwise("payable").alias("subledger"),
        F.when(receivable, F.col("net")).otherwise(-F.col("net")).alias("ledger"), F.lit(None).alias("invoices"))
    sides = [open_invoices(invoices).select("tenant_id", "connection_id", F.lit(name).alias("subledger"),
                                            F.lit(None).alias("ledger"), F.col("balance").alias("invoices"))
             for invoices, name in ((ar, "receivable"), (ap, "payable"))]
    both = ledger.unionByName(sides[0]).unionByName(sides[1]).groupBy("tenant_id", "connection_id", "subledger").agg(
        _total(F.col("ledger")).alias("ledger_balance"), _total(F.col("invoices")).alias("invoice_balance"))
    difference = (F.col("ledger_balance") - F.col("invoice_balance")).cast(AMOUNT)
    return both.withColumn("difference", difference).withColumn("reconciled", F.abs("difference") < 0.01)


def ledger_anomalies(gl: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Ledger lines more than ``threshold`` standard deviations from their account's mean amount.

    The statistics are aggregated before they meet the lines, so a busy account is never gathered in one task.
    """
    amount = F.col("amount").cast("double")
    stats = gl.groupBy("tenant_id", "account_number").agg(
        F.count("*").alias("account_lines"), F.avg(amount).alias("mean"), F.stddev_samp(amount).alias("deviation"),
        F.min("amount").alias("least"), F.max("amount").alias("most")).filter("least < most").drop("least", "most")
    lines = gl.select("tenant_id", "connection_id", "external_id", "account_number", "posting_date", "amount")
    scored = lines.join(stats, ["tenant_id", "account_number"]).withColumn(
        "z_score", (amount - F.col("mean")) / F.col("deviation"))
    return scored.filter(F.abs("z_score") > threshold).select(*lines.columns, "account_lines", "z_score")
