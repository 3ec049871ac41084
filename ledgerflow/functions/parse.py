"""Column builders that turn raw ERP text into typed values.

Every function returns a ``Column`` built from Spark's native expressions, so
parsing stays inside whole-stage codegen; nothing here runs Python per row.
ANSI mode is on in Spark 4, so every cast that may fail is a ``try_*`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns tried in order on the first 19 characters of a date field: US
# date, ISO date, US date-time, ISO date-time.  ``M``/``d`` also accept two
# digits, so 07/09/2024 and 7/9/2024 both parse.
DATE_PATTERNS = ("M/d/yyyy", "yyyy-M-d", "M/d/yyyy H:m:s", "yyyy-M-d'T'H:m:s")

# Source modification stamps look like 2024-07-29T10:10:14Z.  ``X`` reads the
# trailing Z as UTC, so the instant is right whatever the session time zone.
MODIFIED_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

MONEY = "decimal(18,2)"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(primary: str, alternate: str | None = None, empty: str = "") -> Column:
    """Primary source column, else the alternate when the primary is NULL.

    Absent (NULL) after the fallback becomes ``empty``; the text is trimmed and
    its case kept.  An empty string sent by the source is not absent, so it
    does not fall back to the alternate.
    """
    c = F.col(primary)
    if alternate is not None:
        c = F.coalesce(c, F.col(alternate))
    return F.trim(F.coalesce(c, F.lit(empty)))


def raw_field(primary: str, alternate: str | None = None) -> Column:
    """Primary, else alternate, untrimmed and NULL kept (the text as sent)."""
    c = F.col(primary)
    return F.coalesce(c, F.col(alternate)) if alternate is not None else c


def parse_date(text: str | Column) -> Column:
    """Date from the first 19 characters by the first pattern that fits, else NULL."""
    head = F.substring(F.trim(col_or(text)), 1, 19)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(head, F.lit(p))) for p in DATE_PATTERNS])


def parse_modified(text: str | Column) -> Column:
    """Instant of a ``yyyy-MM-ddTHH:mm:ssZ`` stamp, NULL when it does not parse."""
    return F.try_to_timestamp(F.trim(col_or(text)), F.lit(MODIFIED_PATTERN))


def parse_money(text: str | Column) -> Column:
    """Decimal(18,2) rounded half away from zero; NULL for '', words, commas or overflow."""
    wide = F.trim(col_or(text)).try_cast("decimal(38,10)")
    return F.round(wide, 2).try_cast(MONEY)


def money_or_zero(text: str | Column) -> Column:
    """Amount rule of the ledger: unparsable or missing money counts as 0."""
    return F.coalesce(parse_money(text), F.lit(0).cast(MONEY))


def debit_of(amount: Column) -> Column:
    return F.when(amount >= 0, amount).otherwise(F.lit(0).cast(MONEY))


def credit_of(amount: Column) -> Column:
    return F.when(amount < 0, -amount).otherwise(F.lit(0).cast(MONEY))


def invoice_status(text: str | Column) -> Column:
    """Canonical invoice status from source text; anything unknown is open.

    'partially paid' (with a space) is not a known spelling and stays open.
    """
    s = F.lower(F.trim(F.coalesce(col_or(text), F.lit(""))))
    return (
        F.when(s.isin("paid", "closed"), "paid")
        .when(s.isin("partial", "partiallypaid"), "partial")
        .when(s.isin("void", "voided", "reversed"), "void")
        .otherwise("open")
    )


# Canonical account types of the chart of accounts.
ACCOUNT_TYPES = ("Asset", "Liability", "Equity", "Revenue", "Expense", "Other")


def account_type(text: str | Column) -> Column:
    """Canonical account type; statement-level words map to Revenue / Asset."""
    s = F.lower(F.trim(F.coalesce(col_or(text), F.lit(""))))
    out = None
    for t in ACCOUNT_TYPES:
        out = (F.when if out is None else out.when)(s == t.lower(), t)
    return (
        out.when(s.isin("incomestatement", "income statement"), "Revenue")
        .when(s.isin("balancesheet", "balance sheet"), "Asset")
        .otherwise("Other")
    )


def is_active_status(raw_status: str | Column) -> Column:
    """Active when the source sent no status at all or sent 'active' in any case."""
    c = col_or(raw_status)
    return c.isNull() | (F.lower(F.trim(c)) == "active")


def round_half_away(c: Column, scale: int) -> Column:
    """Round a decimal half away from zero (Spark ``round`` on decimals is HALF_UP)."""
    return F.round(c, scale)


def ratio(num: Column, den: Column, scale: int | None = None) -> Column:
    """num / den as a double, computed in exact decimal arithmetic when both are decimals.

    With ``scale`` the exact quotient is rounded half away from zero first, so
    a .xx5 boundary is decided on the decimal value, not on a binary double.
    """
    q = num / den
    if scale is not None:
        q = F.round(q, scale)
    return q.cast("double")
