"""Finance analysis: aging, top customers, budget variance, profitability, close readiness.

All operators take contract DataFrames and compute every tenant at once.
Reports with a reporting date take it as an explicit ``as_of`` argument.
Aggregations are partial (map-side) hash aggregates, so a hot tenant, party
or control account only grows one partial buffer per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import top_k

AMOUNT = "decimal(28,2)"
OPEN_STATUSES = ("open", "partial")
DIMENSIONS = ("dimension_1", "dimension_2", "dimension_3")


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT)


def open_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("status").isin(*OPEN_STATUSES))


def aging(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Open invoices per tenant in four due-date buckets (counts and balances) plus totals.

    current: due on or after as_of - 30 days (not yet due included);
    d31_60, d61_90: the next two 30-day bands; d90_plus: older.  NULL due
    dates count only in the totals.
    """
    asof = F.lit(as_of).cast("date")
    due = F.col("due_date")
    buckets = {
        "current": due >= F.date_sub(asof, 30),
        "d31_60": (due >= F.date_sub(asof, 60)) & (due < F.date_sub(asof, 30)),
        "d61_90": (due >= F.date_sub(asof, 90)) & (due < F.date_sub(asof, 60)),
        "d90_plus": due < F.date_sub(asof, 90),
    }
    aggs = []
    for name, cond in buckets.items():
        aggs.append(F.count_if(cond).cast("bigint").alias(f"{name}_count"))
        aggs.append(_zero_sum(F.when(cond, F.col("balance"))).alias(f"{name}_amount"))
    aggs += [F.count("*").cast("bigint").alias("total_count"), _zero_sum(F.col("balance")).alias("total_amount")]
    return open_invoices(invoices).groupBy("tenant_id").agg(*aggs)


def top_customers(ar: DataFrame, customers: DataFrame, as_of: dt.date, k: int = 20) -> DataFrame:
    """The k customers per tenant with the highest open receivable balance."""
    if not 1 <= int(k) <= 100:
        raise ValueError("k must be 1..100")
    asof = F.lit(as_of).cast("date")
    groups = (
        open_invoices(ar)
        .groupBy("tenant_id", "customer_code")
        .agg(
            F.count("*").cast("bigint").alias("invoice_count"),
            F.sum("balance").cast(AMOUNT).alias("total_balance"),
            F.min("due_date").alias("oldest_due_date"),
            F.max(F.datediff(asof, F.col("due_date"))).cast("int").alias("max_days_outstanding"),
        )
    )
    names = customers.groupBy("tenant_id", "customer_code").agg(F.max("customer_name").alias("_name"))
    named = groups.join(names, ["tenant_id", "customer_code"], "left").withColumn(
        "customer_name", F.coalesce(F.col("_name"), F.col("customer_code"))
    )
    ranked = top_k(
        named, ["tenant_id"], [F.col("total_balance").desc(), F.col("customer_code").asc()],
        ["customer_code"], int(k),
    )
    return ranked.select(
        "tenant_id", "rank", "customer_code", "customer_name", "invoice_count", "total_balance",
        "oldest_due_date", "max_days_outstanding",
    )


def _period_filter(df: DataFrame, fiscal_year: int, fiscal_period: int | None) -> DataFrame:
    out = df.filter(F.col("fiscal_year") == F.lit(int(fiscal_year)))
    if fiscal_period is not None:
        out = out.filter(F.col("fiscal_period") == F.lit(int(fiscal_period)))
    return out


def budget_variance(
    gl: DataFrame,
    coa: DataFrame,
    budget: DataFrame,
    fiscal_year: int,
    fiscal_period: int | None = None,
    threshold_pct: float = 10.0,
    scenario: str | None = None,
) -> DataFrame:
    """Budget versus actual per tenant and account with variance %, flag and direction.

    Accounts appear when they have ledger lines in the period (budget-only
    accounts do not).  The ledger is reduced per account before the chart
    join; budgets are reduced per account before the left join.
    """
    per_account = (
        _period_filter(gl, fiscal_year, fiscal_period)
        .groupBy("tenant_id", "account_number")
        .agg(F.sum(F.col("credit_amount") - F.col("debit_amount")).alias("_cr_net"))
    )
    actuals = per_account.join(
        coa.select("tenant_id", "account_number", "account_name", "account_type"), ["tenant_id", "account_number"]
    )
    b = _period_filter(budget, fiscal_year, fiscal_period)
    if scenario is not None:
        b = b.filter(F.col("scenario") == F.lit(scenario))
    budgets = b.groupBy("tenant_id", "account_number").agg(F.sum("budget_amount").alias("_budget"))
    joined = actuals.join(budgets, ["tenant_id", "account_number"], "left")
    actual = F.when(F.col("account_type") == "Revenue", F.col("_cr_net")).otherwise(-F.col("_cr_net")).cast(AMOUNT)
    bud = F.coalesce(F.col("_budget"), F.lit(0)).cast(AMOUNT)
    out = joined.select("tenant_id", "account_number", "account_name", "account_type",
                        bud.alias("budget"), actual.alias("actual"))
    out = out.withColumn("variance", (F.col("actual") - F.col("budget")).cast(AMOUNT))
    exact_pct = F.col("variance") / F.col("budget") * 100
    pct = (
        F.when(F.col("budget") != 0, F.round(exact_pct, 2).cast("double"))
        .when(F.col("actual") != 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )
    flagged = (F.col("budget") != 0) & (F.abs(exact_pct) > F.lit(float(threshold_pct)))
    direction = (
        F.when(
            ((F.col("account_type") == "Revenue") & (F.col("variance") > 0))
            | ((F.col("account_type") == "Expense") & (F.col("variance") < 0)),
            "favorable",
        )
        .when(F.col("variance") != 0, "unfavorable")
        .otherwise("on_budget")
    )
    return out.select(
        "tenant_id", "account_number", "account_name", "account_type", "budget", "actual", "variance",
        pct.alias("variance_pct"), F.coalesce(flagged, F.lit(False)).alias("is_flagged"), direction.alias("direction"),
    )


def variance_summary(variance: DataFrame) -> DataFrame:
    """Per-tenant totals of a variance report."""
    return variance.groupBy("tenant_id").agg(
        F.sum("budget").cast(AMOUNT).alias("total_budget"),
        F.sum("actual").cast(AMOUNT).alias("total_actual"),
        (F.sum("actual") - F.sum("budget")).cast(AMOUNT).alias("total_variance"),
        F.count("*").cast("bigint").alias("accounts_analyzed"),
        F.count_if(F.col("is_flagged")).cast("bigint").alias("accounts_flagged"),
    )


def top_flagged(variance: DataFrame, n: int = 15) -> DataFrame:
    """The n flagged variances per tenant with the largest absolute variance."""
    ranked = top_k(
        variance.filter(F.col("is_flagged")),
        ["tenant_id"],
        [F.abs(F.col("variance")).desc(), F.col("account_number").asc()],
        ["account_number"],
        int(n),
    )
    return ranked.select(
        "tenant_id", "rank", "account_number", "variance", "variance_pct",
        (F.col("direction") == "favorable").alias("is_favorable"),
    )


def profitability(
    gl: DataFrame, coa: DataFrame, fiscal_year: int, dimension: str, fiscal_period: int | None = None
) -> DataFrame:
    """Revenue, expenses, net income and margin per tenant and value of one ledger dimension."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}, got {dimension!r}")
    per_account = (
        _period_filter(gl, fiscal_year, fiscal_period)
        .withColumn("dimension_value", F.coalesce(F.col(dimension), F.lit("(unassigned)")))
        .groupBy("tenant_id", "account_number", "dimension_value")
        .agg(F.sum(F.col("credit_amount") - F.col("debit_amount")).alias("_cr_net"))
    )
    typed = per_account.join(
        coa.filter(F.col("account_type").isin("Revenue", "Expense")).select("tenant_id", "account_number",
                                                                          "account_type"),
        ["tenant_id", "account_number"],
    )
    seg = typed.groupBy("tenant_id", "dimension_value").agg(
        _zero_sum(F.when(F.col("account_type") == "Revenue", F.col("_cr_net"))).alias("revenue"),
        _zero_sum(F.when(F.col("account_type") == "Expense", -F.col("_cr_net"))).alias("expenses"),
    )
    net = (F.col("revenue") - F.col("expenses")).cast(AMOUNT)
    return seg.select(
        "tenant_id", "dimension_value", "revenue", "expenses", net.alias("net_income"),
        F.when(F.col("revenue") > 0, F.round(net / F.col("revenue") * 100, 2).cast("double"))
        .otherwise(F.lit(0.0)).alias("margin_pct"),
    )


def profitability_totals(segments: DataFrame) -> DataFrame:
    """Per-tenant totals across the dimension segments of a profitability report."""
    t = segments.groupBy("tenant_id").agg(
        F.sum("revenue").cast(AMOUNT).alias("total_revenue"),
        F.sum("expenses").cast(AMOUNT).alias("total_expenses"),
        F.count("*").cast("bigint").alias("segment_count"),
    )
    net = (F.col("total_revenue") - F.col("total_expenses")).cast(AMOUNT)
    return t.select(
        "tenant_id", "total_revenue", "total_expenses", net.alias("total_net_income"),
        F.when(F.col("total_revenue") > 0, F.round(net / F.col("total_revenue") * 100, 2).cast("double"))
        .otherwise(F.lit(0.0)).alias("total_margin_pct"),
        "segment_count",
    )


CLOSE_CHECKS = (
    "gl_entries_exist", "gl_balanced", "no_overdue_ap", "no_overdue_ar", "data_fresh", "period_open", "budget_exists",
)


def close_checklist(
    tenants: DataFrame,
    gl: DataFrame,
    ap: DataFrame,
    ar: DataFrame,
    runs: DataFrame,
    period_status: DataFrame,
    budget: DataFrame,
    fiscal_year: int,
    fiscal_period: int,
    as_of: dt.datetime,
) -> DataFrame:
    """Seven close-readiness checks per tenant for one fiscal period, with a ready flag.

    Each input is reduced to one row per tenant and left-joined to the tenant
    list, so a tenant with no rows in a table still gets its default.
    """
    asof_ts = F.lit(as_of).cast("timestamp")
    asof_date = F.to_date(asof_ts)
    ledger = _period_filter(gl, fiscal_year, fiscal_period).groupBy("tenant_id").agg(
        F.count("*").alias("_gl_rows"),
        (F.sum("debit_amount") - F.sum("credit_amount")).alias("_gl_diff"),
    )

    def overdue(inv: DataFrame, name: str) -> DataFrame:
        return (
            open_invoices(inv).filter(F.col("due_date") < asof_date)
            .groupBy("tenant_id").agg(F.count("*").alias(name))
        )

    fresh = runs.filter(F.col("status") == "complete").groupBy("tenant_id").agg(
        F.max("completed_at").alias("_last_complete")
    )
    status = (
        period_status.filter(
            (F.col("fiscal_year") == F.lit(int(fiscal_year))) & (F.col("fiscal_period") == F.lit(int(fiscal_period)))
        )
        .groupBy("tenant_id").agg(F.max("status").alias("_status"))
    )
    budgets = _period_filter(budget, fiscal_year, fiscal_period).groupBy("tenant_id").agg(
        F.count("*").alias("_budget_rows")
    )
    j = (
        tenants.join(ledger, "tenant_id", "left")
        .join(overdue(ap, "_ap_overdue"), "tenant_id", "left")
        .join(overdue(ar, "_ar_overdue"), "tenant_id", "left")
        .join(fresh, "tenant_id", "left")
        .join(status, "tenant_id", "left")
        .join(budgets, "tenant_id", "left")
    )
    age_seconds = F.unix_micros(asof_ts) - F.unix_micros(F.col("_last_complete"))
    checks = {
        "gl_entries_exist": F.coalesce(F.col("_gl_rows"), F.lit(0)) > 0,
        "gl_balanced": F.coalesce(F.abs(F.col("_gl_diff")) < F.lit(0.01), F.lit(True)),
        "no_overdue_ap": F.coalesce(F.col("_ap_overdue"), F.lit(0)) == 0,
        "no_overdue_ar": F.coalesce(F.col("_ar_overdue"), F.lit(0)) == 0,
        "data_fresh": F.coalesce(age_seconds < F.lit(24 * 3600 * 1_000_000), F.lit(False)),
        "period_open": F.coalesce(F.col("_status"), F.lit("open")) == "open",
        "budget_exists": F.coalesce(F.col("_budget_rows"), F.lit(0)) > 0,
    }
    out = j.select("tenant_id", *[c.alias(k) for k, c in checks.items()])
    passed = sum((F.col(k).cast("int") for k in CLOSE_CHECKS[1:]), F.col(CLOSE_CHECKS[0]).cast("int"))
    return out.select(
        "tenant_id", *CLOSE_CHECKS,
        passed.cast("int").alias("passed"),
        (passed == len(CLOSE_CHECKS)).alias("ready_to_close"),
        F.round(passed.cast("decimal(10,0)") * 100 / len(CLOSE_CHECKS), 1).cast("double").alias("readiness_pct"),
    )


def unbalanced_journals(gl: DataFrame) -> DataFrame:
    """Journals (connection and document number) whose debits and credits do not net to zero.

    Lines without a document number belong to no journal and are left out.
    """
    j = gl.filter(F.col("document_number") != "").groupBy("tenant_id", "connection_id", "document_number").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.sum("debit_amount").cast(AMOUNT).alias("total_debit"),
        F.sum("credit_amount").cast(AMOUNT).alias("total_credit"),
    )
    diff = (F.col("total_debit") - F.col("total_credit")).cast(AMOUNT)
    return j.withColumn("difference", diff).filter(F.abs(F.col("difference")) >= F.lit(0.01))


def backdated_postings(gl_versions: DataFrame, period_status: DataFrame) -> DataFrame:
    """Ledger lines last modified after their fiscal period was closed or locked, per tenant and period.

    ``gl_versions`` is the current ledger with each line's modification
    instant in ``_modified``; period statuses are one small row per period.
    """
    closed = (
        period_status.filter(F.col("status").isin("closed", "locked") & F.col("closed_at").isNotNull())
        .dropDuplicates(["tenant_id", "fiscal_year", "fiscal_period"])
        .select("tenant_id", "fiscal_year", "fiscal_period", "status", "closed_at")
    )
    late = gl_versions.join(closed, ["tenant_id", "fiscal_year", "fiscal_period"]).filter(
        F.col("_modified") > F.col("closed_at"))
    return late.groupBy("tenant_id", "fiscal_year", "fiscal_period", "status", "closed_at").agg(
        F.count("*").cast("bigint").alias("backdated_lines"),
        F.sum(F.col("debit_amount") - F.col("credit_amount")).cast(AMOUNT).alias("net_amount"),
        F.max("_modified").alias("latest_modified"),
    )
