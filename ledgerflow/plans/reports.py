"""Finance reports over a data root: classification, statements, analysis.

Every function takes (spark, root, ...parameters) and returns a lazy
DataFrame computed for all tenants at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import accounts as A
from ledgerflow.operators import analysis as AN
from ledgerflow.operators import balances as BL
from ledgerflow.operators import normalise as N
from ledgerflow.operators import statements as S
from ledgerflow.plans import defaults as D
from ledgerflow.plans.context import Warehouse


def account_classification_pl(spark: SparkSession, root: str) -> DataFrame:
    """Income-statement line of each Revenue, Expense or Other account."""
    return A.classify_pl(Warehouse(spark, root).chart_of_accounts)


def account_classification_bs(spark: SparkSession, root: str) -> DataFrame:
    """Balance-sheet line of each Asset, Liability or Equity account."""
    return A.classify_bs(Warehouse(spark, root).chart_of_accounts)


def account_line_override(spark: SparkSession, root: str, overrides: DataFrame) -> DataFrame:
    """Statement line per account, manual overrides (tenant, account, line) first."""
    return A.apply_line_overrides(Warehouse(spark, root).chart_of_accounts, overrides)


def account_hierarchy_rollup(spark: SparkSession, root: str, fiscal_year: int = D.FISCAL_YEAR) -> DataFrame:
    """Each account's own ledger net for a year plus that of all accounts below it."""
    w = Warehouse(spark, root)
    return A.hierarchy_rollup(w.chart_of_accounts, w.gl_entry, fiscal_year)


def income_statement(spark: SparkSession, root: str) -> DataFrame:
    """Template income statement per tenant, fiscal period and full fiscal year."""
    w = Warehouse(spark, root)
    return S.income_statement(w.gl_entry, w.chart_of_accounts)


def balance_sheet_by_type(spark: SparkSession, root: str, as_of_date: dt.date | None = None) -> DataFrame:
    """Ending balances per tenant and account type (all snapshots unless a date is given)."""
    w = Warehouse(spark, root)
    return S.balance_by_type(w.trial_balance, w.chart_of_accounts, as_of_date)


def balance_sheet_statement(spark: SparkSession, root: str) -> DataFrame:
    """Template balance sheet per tenant and as-of date."""
    w = Warehouse(spark, root)
    return S.balance_sheet(w.trial_balance, w.chart_of_accounts)


def pl_ratio_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin, operating margin and interest coverage per statement group."""
    w = Warehouse(spark, root)
    return S.pl_ratios(w.gl_entry, w.chart_of_accounts)


def balance_ratio_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Current, quick and cash ratio, working capital and debt to equity per as-of date."""
    w = Warehouse(spark, root)
    return S.balance_ratios(w.trial_balance, w.chart_of_accounts)


def ar_aging(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF_DATE) -> DataFrame:
    """Open receivables per tenant in four due-date buckets."""
    return AN.aging(Warehouse(spark, root).ar_invoice, as_of)


def ap_aging(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF_DATE) -> DataFrame:
    """Open payables per tenant in four due-date buckets."""
    return AN.aging(Warehouse(spark, root).ap_invoice, as_of)


def ar_top_customers(spark: SparkSession, root: str, as_of: dt.date = D.AS_OF_DATE, k: int = 20) -> DataFrame:
    """Top k customers per tenant by open receivable balance."""
    w = Warehouse(spark, root)
    return AN.top_customers(w.ar_invoice, w.customer, as_of, k)


def _variance(w: Warehouse, fiscal_year, fiscal_period, threshold_pct, scenario) -> DataFrame:
    return AN.budget_variance(w.gl_entry, w.chart_of_accounts, w.budget_line, fiscal_year, fiscal_period,
                              threshold_pct, scenario)


def budget_variance(spark: SparkSession, root: str, fiscal_year: int = D.FISCAL_YEAR, fiscal_period: int | None = None,
                    threshold_pct: float = 10.0, scenario: str | None = None) -> DataFrame:
    """Budget versus actual per tenant and account; flagged accounts first, then the largest variances."""
    return _variance(Warehouse(spark, root), fiscal_year, fiscal_period, threshold_pct, scenario).orderBy(
        F.desc("is_flagged"), F.desc(F.abs("variance")), "tenant_id", "account_number")


def budget_variance_summary(spark: SparkSession, root: str, fiscal_year: int = D.FISCAL_YEAR,
                            fiscal_period: int | None = None, threshold_pct: float = 10.0,
                            scenario: str | None = None) -> DataFrame:
    """Per-tenant totals of the variance report."""
    return AN.variance_summary(_variance(Warehouse(spark, root), fiscal_year, fiscal_period, threshold_pct, scenario))


def top_flagged_variances(spark: SparkSession, root: str, fiscal_year: int = D.FISCAL_YEAR,
                          fiscal_period: int | None = None, threshold_pct: float = 10.0,
                          scenario: str | None = None, n: int = 15) -> DataFrame:
    """The n largest flagged variances per tenant, favourable or not."""
    v = _variance(Warehouse(spark, root), fiscal_year, fiscal_period, threshold_pct, scenario)
    return AN.top_flagged(v, n)


def profitability_by_dimension(spark: SparkSession, root: str, fiscal_year: int = D.FISCAL_YEAR,
                               dimension: str = "dimension_1", fiscal_period: int | None = None) -> DataFrame:
    """Revenue, expenses, net income and margin per tenant and dimension value."""
    w = Warehouse(spark, root)
    return AN.profitability(w.gl_entry, w.chart_of_accounts, fiscal_year, dimension, fiscal_period)


def profitability_summary(spark: SparkSession, root: str, fiscal_year: int = D.FISCAL_YEAR,
                          dimension: str = "dimension_1", fiscal_period: int | None = None) -> DataFrame:
    """Per-tenant totals across the profitability segments."""
    w = Warehouse(spark, root)
    return AN.profitability_totals(AN.profitability(w.gl_entry, w.chart_of_accounts, fiscal_year, dimension,
                                                    fiscal_period))


def close_checklist(spark: SparkSession, root: str, fiscal_year: int = D.FISCAL_YEAR,
                    fiscal_period: int = D.CLOSE_PERIOD, as_of: dt.datetime = D.AS_OF) -> DataFrame:
    """Seven close-readiness checks per tenant for one fiscal period."""
    w = Warehouse(spark, root)
    return AN.close_checklist(w.tenants, w.gl_entry, w.ap_invoice, w.ar_invoice, w.sync_run, w.period_status,
                              w.budget_line, fiscal_year, fiscal_period, as_of)


def unbalanced_journals(spark: SparkSession, root: str) -> DataFrame:
    """Journals of the current ledger whose debits and credits do not net to zero."""
    return AN.unbalanced_journals(Warehouse(spark, root).gl_entry)


def backdated_postings(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines modified after their period was closed, per tenant and period."""
    w = Warehouse(spark, root)
    versions = N.GL.project(N.GL.latest_raw(N.only_complete(w.raw("raw_gl_detail"), w.sync_run), N.GL.key))
    return AN.backdated_postings(versions, w.period_status)


def consolidated_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """One balance per tenant, date and account over all of the tenant's connections."""
    return BL.consolidated_trial_balance(Warehouse(spark, root).trial_balance)


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """How often each tenant's inventory was sold per fiscal year."""
    w = Warehouse(spark, root)
    return BL.inventory_turnover(w.gl_entry, w.trial_balance, w.chart_of_accounts)


def cash_flow_statement(spark: SparkSession, root: str) -> DataFrame:
    """Change in cash per tenant, fiscal period and full year, by cause."""
    w = Warehouse(spark, root)
    return BL.cash_flow(w.gl_entry, w.chart_of_accounts)


def cash_forecast(spark: SparkSession, root: str, as_of: dt.date = D.FORECAST_DATE) -> DataFrame:
    """Thirteen-week cash forecast per tenant."""
    w = Warehouse(spark, root)
    return BL.cash_forecast(w.tenants, w.ar_invoice, w.ap_invoice, w.trial_balance, w.chart_of_accounts, as_of)


def invoice_days_outstanding(spark: SparkSession, root: str, as_of: dt.date = D.FORECAST_DATE) -> DataFrame:
    """Balance-weighted days past due of open receivables and payables per tenant."""
    w = Warehouse(spark, root)
    return BL.days_outstanding(w.tenants, w.ar_invoice, w.ap_invoice, as_of)


def subledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Receivable and payable control accounts against open invoices, per connection."""
    w = Warehouse(spark, root)
    return BL.subledger_reconciliation(w.gl_entry, w.chart_of_accounts, w.ar_invoice, w.ap_invoice)


def ledger_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Ledger lines whose amount is far out of the ordinary for their account."""
    return BL.ledger_anomalies(Warehouse(spark, root).gl_entry, threshold)
