"""Fiscal-calendar column builders (fiscal year and period for a year-end month)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.parse import col_or


def _check_fye(fye_month: int) -> None:
    if not 1 <= int(fye_month) <= 12:
        raise ValueError(f"fiscal year-end month must be 1..12, got {fye_month}")


def fiscal_year(d: str | Column, fye_month: int = 12) -> Column:
    """A date after the year-end month belongs to the next fiscal year."""
    _check_fye(fye_month)
    d = col_or(d)
    return (F.year(d) + (F.month(d) > F.lit(fye_month)).cast("int")).cast("int")


def fiscal_period(d: str | Column, fye_month: int = 12) -> Column:
    """Period 1 is the month after the year-end month; periods run 1..12."""
    _check_fye(fye_month)
    d = col_or(d)
    return (F.pmod(F.month(d) - F.lit(fye_month) - 1, F.lit(12)) + 1).cast("int")
