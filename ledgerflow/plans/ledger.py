"""Contract tables from landed raw objects: the normalisation queries.

Each function takes a session and a data root and returns the lazy contract
DataFrame; jobs in ``ledgerflow.plans.loads`` write them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import normalise as N
from ledgerflow.plans.context import Warehouse


def gl_entry_normalise(spark: SparkSession, root: str) -> DataFrame:
    """One current, typed ledger row per source line (complete runs, latest version)."""
    return Warehouse(spark, root).gl_entry


def coa_normalise(spark: SparkSession, root: str) -> DataFrame:
    """The current chart of accounts per tenant, one row per account number."""
    return Warehouse(spark, root).chart_of_accounts


def trial_balance_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Typed trial-balance snapshots per tenant, connection, as-of date and account."""
    return Warehouse(spark, root).trial_balance


def ap_invoice_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every payables bill with balance and canonical status."""
    return Warehouse(spark, root).ap_invoice


def ar_invoice_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every receivables invoice with balance and canonical status."""
    return Warehouse(spark, root).ar_invoice


def vendor_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Current vendor master per tenant and vendor code."""
    return Warehouse(spark, root).vendor


def customer_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Current customer master per tenant and customer code, with credit limit."""
    return Warehouse(spark, root).customer


def bad_record_quarantine(spark: SparkSession, root: str, text_records: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every landed row that normalisation rejects, with its reason, over all runs.

    ``text_records`` are records read from text files, by raw table; their
    unreadable lines count too.
    """
    w, further = Warehouse(spark, root), text_records or {}
    parts = [N.rejected_rows(w.raw(t), t) for t in N.REJECTABLE]
    return reduce(DataFrame.unionByName, [*parts, *(N.rejected_rows(records, t) for t, records in further.items())])
