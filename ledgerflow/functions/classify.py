"""Keyword rules that place accounts on statement lines.

Each account type has an ordered list of (line_key, pattern); the first
pattern found anywhere in the account name (case ignored, regular-expression
search) wins, else the type's fallback line.  The rules compile to one
``CASE WHEN`` expression, so classification is a projection in codegen.
Patterns use only syntax shared by Java and Python regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.parse import col_or

# Income-statement lines: ordered (line_key, pattern) per account type, then
# the fallback line of that type.
PL_RULES: dict[str, tuple[tuple[tuple[str, str], ...], str]] = {
    "Revenue": (
        (
            ("interest_income", r"interest.*(income|earn|rev)"),
            ("other_income", r"other.*(income|rev)|gain|miscell.*income"),
        ),
        "operating_revenue",
    ),
    "Expense": (
        (
            ("direct_costs", r"cost.*(goods|sales|service|revenue)|cogs|direct.*cost|material"),
            ("payroll", r"payroll|salary|salaries|wages|benefit|compensation|bonus|401k|health.*ins"),
            ("rent_facilities", r"rent|lease|facilit|utilit|electric|water|gas\b|telecom|internet"),
            ("depreciation", r"deprec|amortiz"),
            ("interest_expense", r"interest.*(expense|paid|cost)"),
            ("sales_marketing", r"sales|marketing|advertis|promotion|trade\s*show"),
            ("general_admin", r"admin|office|legal|accounting|audit|insur|tax|license|permit|profess.*fee"),
        ),
        "other_opex",
    ),
    "Other": ((), "other_opex"),
}

# Balance-sheet lines, same shape.
BS_RULES: dict[str, tuple[tuple[tuple[str, str], ...], str]] = {
    "Asset": (
        (
            ("cash", r"cash|bank|checking|savings|money market"),
            ("accounts_receivable", r"accounts?\s*receivable|a/?r\b|trade\s*receiv"),
            ("inventory", r"inventor"),
            ("prepaid_expenses", r"prepaid|prepay"),
            ("accumulated_depreciation", r"accum.*deprec|accum.*amort"),
            ("property_equipment", r"property|equipment|furniture|vehicle|machine|computer|leasehold"),
        ),
        "other_current_assets",
    ),
    "Liability": (
        (
            ("accounts_payable", r"accounts?\s*payable|a/?p\b|trade\s*payable"),
            ("accrued_liabilities", r"accru"),
            ("current_debt", r"current.*(debt|loan|note|line.*credit)|short.*term.*(debt|loan)"),
            ("long_term_debt", r"long.*term.*(debt|loan|note|mortgage)|(debt|loan|note|mortgage).*long"),
        ),
        "other_current_liabilities",
    ),
    "Equity": (
        (
            ("common_stock", r"common.*stock|capital.*stock|paid.*in.*capital|contributed"),
            ("retained_earnings", r"retain.*earn|net.*income.*(loss|summary)|undistrib"),
        ),
        "other_equity",
    ),
}

PL_TYPES = tuple(PL_RULES)
BS_TYPES = tuple(BS_RULES)


def line_key(account_type: str | Column, account_name: str | Column, rules: dict) -> Column:
    """First matching line for the account's type; NULL for types the rules do not cover."""
    t = col_or(account_type)
    name = F.coalesce(col_or(account_name), F.lit(""))
    out = None
    for typ, (ordered, fallback) in rules.items():
        for key, pattern in ordered:
            cond = (t == typ) & name.rlike("(?i)" + pattern)
            out = F.when(cond, key) if out is None else out.when(cond, key)
        out = F.when(t == typ, fallback) if out is None else out.when(t == typ, fallback)
    return out


def pl_line_key(account_type: str | Column, account_name: str | Column) -> Column:
    return line_key(account_type, account_name, PL_RULES)


def bs_line_key(account_type: str | Column, account_name: str | Column) -> Column:
    return line_key(account_type, account_name, BS_RULES)


def statement_line_key(account_type: str | Column, account_name: str | Column) -> Column:
    """Line of either statement: P&L rules for Revenue/Expense/Other, balance sheet otherwise."""
    return line_key(account_type, account_name, {**PL_RULES, **BS_RULES})
