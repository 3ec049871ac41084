"""The seven source objects: raw landing table, contract table and source id.

This catalog drives loading, cursors, row counts and lineage so that every
job treats the objects alike.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceObject:
    name: str            # source object name, as in the cursor table
    raw_table: str       # landed raw table
    target_table: str    # canonical contract table
    description: str
    id_primary: str      # source id field
    id_alternate: str | None = None
    cursor_field: str | None = "WHENMODIFIED"


OBJECTS: tuple[SourceObject, ...] = (
    SourceObject("GLDETAIL", "raw_gl_detail", "gl_entry", "General-ledger detail lines", "RECORDNO", "RECORDID"),
    SourceObject("GLACCOUNT", "raw_gl_account", "chart_of_accounts", "Chart of accounts", "ACCOUNTNO"),
    SourceObject("TRIALBALANCE", "raw_trial_balance", "trial_balance", "Month trial-balance snapshots", "ACCOUNTNO",
                 cursor_field=None),
    SourceObject("APBILL", "raw_ap_bill", "ap_invoice", "Payables bills", "RECORDNO"),
    SourceObject("ARINVOICE", "raw_ar_invoice", "ar_invoice", "Receivables invoices", "RECORDNO"),
    SourceObject("VENDOR", "raw_vendor", "vendor", "Vendor master", "VENDORID"),
    SourceObject("CUSTOMER", "raw_customer", "customer", "Customer master", "CUSTOMERID"),
)

BY_NAME = {o.name: o for o in OBJECTS}
BY_RAW_TABLE = {o.raw_table: o for o in OBJECTS}
RAW_TABLES = tuple(o.raw_table for o in OBJECTS)
PLATFORM_TABLES = ("sync_run", "budget_line", "period_status", "sync_cursor", "platform_event")
