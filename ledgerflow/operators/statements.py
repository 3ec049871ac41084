"""Financial statements from the ledger and trial balance.

Statements are computed in two steps: a partial-aggregated sum per
(group, account) joined to the classified chart (small, so the join
broadcasts), then one conditional aggregate that lays out one row per group
with a column per detail line.  Subtotals are column expressions over those
columns, and the final layout stacks the template's lines back to rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.accounts import classify_bs, classify_pl

AMOUNT = "decimal(28,2)"


@dataclass(frozen=True)
class Line:
    key: str
    sort_order: int
    detail: bool          # detail lines sum accounts; the others are formulas
    sign: int = 1         # shown amount = sign * raw net for detail lines


# Income-statement template: line, sort order, detail or formula, display sign.
INCOME_STATEMENT = (
    Line("revenue", 10, False),
    Line("operating_revenue", 11, True),
    Line("cogs", 20, False),
    Line("direct_costs", 21, True, -1),
    Line("gross_profit", 30, False),
    Line("operating_expenses", 40, False),
    Line("payroll", 41, True, -1),
    Line("rent_facilities", 42, True, -1),
    Line("general_admin", 43, True, -1),
    Line("sales_marketing", 44, True, -1),
    Line("depreciation", 45, True, -1),
    Line("other_opex", 49, True, -1),
    Line("operating_income", 50, False),
    Line("other_income_expense", 60, False),
    Line("interest_income", 61, True),
    Line("interest_expense", 62, True, -1),
    Line("other_income", 63, True),
    Line("net_income", 90, False),
)

# Balance-sheet detail lines (debit-positive sums of ending balances).
BALANCE_SHEET_DETAIL = (
    "cash", "accounts_receivable", "inventory", "prepaid_expenses", "other_current_assets",
    "property_equipment", "accumulated_depreciation", "other_fixed_assets",
    "accounts_payable", "accrued_liabilities", "current_debt", "other_current_liabilities",
    "long_term_debt", "other_lt_liabilities",
    "common_stock", "retained_earnings", "other_equity",
)
# Subtotals: each is the sum of the listed lines (earlier subtotals may be used).
BALANCE_SHEET_TOTALS = (
    ("total_current_assets", ("cash", "accounts_receivable", "inventory", "prepaid_expenses", "other_current_assets")),
    ("total_assets", ("total_current_assets", "property_equipment", "accumulated_depreciation", "other_fixed_assets")),
    ("total_current_liabilities", ("accounts_payable", "accrued_liabilities", "current_debt",
                                   "other_current_liabilities")),
    ("total_liabilities", ("total_current_liabilities", "long_term_debt", "other_lt_liabilities")),
    ("total_equity", ("common_stock", "retained_earnings", "other_equity")),
    ("total_liabilities_equity", ("total_liabilities", "total_equity")),
)
# Lines shown with the opposite sign of their raw balance (contra accounts).
BALANCE_SHEET_NEGATED = ("accumulated_depreciation",)

TEMPLATES = {
    "income_statement": INCOME_STATEMENT,
    "balance_sheet": tuple(
        Line(key, order, key in BALANCE_SHEET_DETAIL, -1 if key in BALANCE_SHEET_NEGATED else 1)
        for order, key in enumerate((*BALANCE_SHEET_DETAIL, *(total for total, _ in BALANCE_SHEET_TOTALS)), 1)),
}


def template(name: str, details_only: bool = False) -> tuple[Line, ...]:
    """The lines of a statement in their order; with ``details_only`` those that sum accounts."""
    if name not in TEMPLATES:
        raise ValueError(f"no statement template {name!r}; there are {', '.join(sorted(TEMPLATES))}")
    return tuple(line for line in TEMPLATES[name] if line.detail or not details_only)


def _wide(sums: DataFrame, group: Sequence[str], keys: Sequence[str], value: str) -> DataFrame:
    """One row per group, one decimal column per line key (0 when the line has no accounts)."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col("line_key") == k, F.col(value))), F.lit(0)).cast(AMOUNT).alias(k)
        for k in keys
    ]
    return sums.groupBy(*group).agg(*aggs)


def _stack(wide: DataFrame, group: Sequence[str], rows: Sequence[tuple[str, int | None, Column, Column | None]]) -> DataFrame:
    """Back from one row per group to one row per (group, line)."""
    structs = []
    for key, sort_order, amount, display in rows:
        fields = [F.lit(key).alias("line_key")]
        if sort_order is not None:
            fields.append(F.lit(sort_order).alias("sort_order"))
        fields.append(amount.cast(AMOUNT).alias("amount"))
        if display is not None:
            fields.append(display.cast(AMOUNT).alias("display_amount"))
        structs.append(F.struct(*fields))
    return wide.select(*group, F.inline(F.array(*structs)))


def ledger_net_by_line(gl: DataFrame, coa: DataFrame) -> DataFrame:
    """Raw net (credit - debit) per (tenant, fiscal year, period, P&L line).

    Lines of accounts outside the P&L keep a NULL line so that their periods
    still form statement groups.  The ledger is reduced per account before
    the join, so the join sees one row per account and period.
    """
    per_account = (
        gl.filter(F.col("fiscal_year").isNotNull())
        .groupBy("tenant_id", "account_number", "fiscal_year", "fiscal_period")
        .agg(F.sum(F.col("credit_amount") - F.col("debit_amount")).alias("net"))
    )
    lines = coa.select("tenant_id", "account_number").join(
        classify_pl(coa).select("tenant_id", "account_number", "line_key"), ["tenant_id", "account_number"], "left"
    )
    return per_account.join(lines, ["tenant_id", "account_number"])


def income_statement_wide(gl: DataFrame, coa: DataFrame) -> DataFrame:
    """One row per (tenant, fiscal year, period) and per (tenant, fiscal year) with every line as a column."""
    joined = ledger_net_by_line(gl, coa)
    detail = [ln.key for ln in INCOME_STATEMENT if ln.detail]
    group_cols = ["tenant_id", "fiscal_year", "fiscal_period"]
    aggs = [
        F.coalesce(F.sum(F.when(F.col("line_key") == k, F.col("net"))), F.lit(0)).cast(AMOUNT).alias("net_" + k)
        for k in detail
    ]
    wide = joined.groupingSets(
        [["tenant_id", "fiscal_year", "fiscal_period"], ["tenant_id", "fiscal_year"]], *group_cols
    ).agg(*aggs)
    net = {k: F.col("net_" + k) for k in detail}
    shown = {ln.key: net[ln.key] * ln.sign for ln in INCOME_STATEMENT if ln.detail}
    opex = ("payroll", "rent_facilities", "general_admin", "sales_marketing", "depreciation", "other_opex")
    revenue = net["operating_revenue"]
    cogs = -net["direct_costs"]
    operating_expenses = -sum((net[k] for k in opex[1:]), net[opex[0]])
    other = net["interest_income"] + net["interest_expense"] + net["other_income"]
    gross_profit = revenue - cogs
    operating_income = gross_profit - operating_expenses
    formulas = {
        "revenue": revenue,
        "cogs": cogs,
        "gross_profit": gross_profit,
        "operating_expenses": operating_expenses,
        "operating_income": operating_income,
        "other_income_expense": other,
        "net_income": operating_income + other,
    }
    amounts = {**shown, **formulas}
    return wide.select(*group_cols, *[amounts[ln.key].cast(AMOUNT).alias(ln.key) for ln in INCOME_STATEMENT])


def income_statement(gl: DataFrame, coa: DataFrame) -> DataFrame:
    """Eighteen template lines per (tenant, fiscal year, period) and per full fiscal year."""
    wide = income_statement_wide(gl, coa)
    group_cols = ["tenant_id", "fiscal_year", "fiscal_period"]
    rows = [(ln.key, ln.sort_order, F.col(ln.key), None) for ln in INCOME_STATEMENT]
    return _stack(wide, group_cols, rows).select(*group_cols, "line_key", "sort_order", "amount")


def pl_ratios(gl: DataFrame, coa: DataFrame) -> DataFrame:
    """Gross and operating margin and interest coverage from the statement's line amounts."""
    w = income_statement_wide(gl, coa)
    rev = F.col("revenue").cast("double")
    ie = F.col("interest_expense").cast("double")
    return w.select(
        "tenant_id", "fiscal_year", "fiscal_period",
        F.when(rev > 0, F.col("gross_profit").cast("double") / rev * 100).alias("gross_margin_pct"),
        F.when(rev > 0, F.col("operating_income").cast("double") / rev * 100).alias("operating_margin_pct"),
        F.when(ie != 0, F.col("operating_income").cast("double") / ie).alias("interest_coverage"),
    )


def _tb_with_types(tb: DataFrame, coa: DataFrame) -> DataFrame:
    return tb.join(
        coa.select("tenant_id", "account_number", "account_type", F.col("account_name").alias("coa_name")),
        ["tenant_id", "account_number"],
    )


def balance_by_type(tb: DataFrame, coa: DataFrame, as_of_date=None) -> DataFrame:
    """Sum of ending balances per tenant and account type, for one as-of date or all snapshots."""
    rows = tb if as_of_date is None else tb.filter(F.col("as_of_date") == F.lit(as_of_date).cast("date"))
    return (
        _tb_with_types(rows, coa)
        .groupBy("tenant_id", "account_type")
        .agg(F.sum("ending_balance").cast(AMOUNT).alias("balance"))
    )


def balance_sheet_wide(tb: DataFrame, coa: DataFrame) -> DataFrame:
    """One row per (tenant, as-of date) with each detail line and subtotal as a column."""
    lines = coa.select("tenant_id", "account_number").join(
        classify_bs(coa).select("tenant_id", "account_number", "line_key"), ["tenant_id", "account_number"], "left"
    )
    per_line = (
        tb.groupBy("tenant_id", "as_of_date", "account_number")
        .agg(F.sum("ending_balance").alias("bal"))
        .join(lines, ["tenant_id", "account_number"])
    )
    wide = _wide(per_line, ["tenant_id", "as_of_date"], BALANCE_SHEET_DETAIL, "bal")
    cols = {k: F.col(k) for k in BALANCE_SHEET_DETAIL}
    for total, parts in BALANCE_SHEET_TOTALS:
        cols[total] = sum((cols[p] for p in parts[1:]), cols[parts[0]]).cast(AMOUNT)
    order = list(BALANCE_SHEET_DETAIL) + [t for t, _ in BALANCE_SHEET_TOTALS]
    return wide.select("tenant_id", "as_of_date", *[cols[k].cast(AMOUNT).alias(k) for k in order])


def balance_sheet(tb: DataFrame, coa: DataFrame) -> DataFrame:
    """Twenty-three template lines per (tenant, as-of date): details, subtotals and totals."""
    wide = balance_sheet_wide(tb, coa)
    order = list(BALANCE_SHEET_DETAIL) + [t for t, _ in BALANCE_SHEET_TOTALS]
    rows = [
        (k, None, F.col(k), -F.col(k) if k in BALANCE_SHEET_NEGATED else F.col(k))
        for k in order
    ]
    return _stack(wide, ["tenant_id", "as_of_date"], rows)


def balance_ratios(tb: DataFrame, coa: DataFrame) -> DataFrame:
    """Current, quick and cash ratio, working capital and debt to equity per (tenant, as-of date)."""
    w = balance_sheet_wide(tb, coa)
    cl = -F.col("total_current_liabilities")
    equity = -F.col("total_equity")
    def d(c: Column) -> Column:
        return c.cast("double")

    return w.select(
        "tenant_id", "as_of_date",
        F.when(cl != 0, d(F.col("total_current_assets")) / d(cl)).alias("current_ratio"),
        F.when(cl != 0, d(F.col("cash") + F.col("accounts_receivable")) / d(cl)).alias("quick_ratio"),
        F.when(cl != 0, d(F.col("cash")) / d(cl)).alias("cash_ratio"),
        (F.col("total_current_assets") - cl).cast(AMOUNT).alias("working_capital"),
        F.when(equity != 0, -d(F.col("current_debt") + F.col("long_term_debt")) / d(equity)).alias("debt_to_equity"),
    )
