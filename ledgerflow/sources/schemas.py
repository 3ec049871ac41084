"""Explicit schemas of the landed raw objects and platform tables.

Raw objects are read with these schemas, never inferred: every source field
is a nullable string exactly as the ERP sent it, after four landing columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LANDING = (
    StructField("tenant_id", StringType()),
    StructField("connection_id", StringType()),
    StructField("run_id", StringType()),
    StructField("extracted_at", TimestampType()),
)

# Source fields of each landed object, in landing order.
RAW_FIELDS: dict[str, tuple[str, ...]] = {
    "raw_gl_detail": (
        "RECORDNO", "RECORDID", "AMOUNT", "BATCH_DATE", "ENTRY_DATE", "DOCNUMBER", "DOCUMENT",
        "DESCRIPTION", "MEMO", "ACCOUNTNO", "ACCOUNTTITLE", "CURRENCY", "DEPARTMENTID",
        "LOCATIONID", "CLASSID", "BOOKID", "MODULE", "WHENMODIFIED",
    ),
    "raw_gl_account": (
        "RECORDNO", "ACCOUNTNO", "TITLE", "DESCRIPTION", "ACCOUNTTYPE", "NORMALBALANCE", "STATUS",
        "PARENTID", "WHENMODIFIED",
    ),
    "raw_trial_balance": (
        "ACCOUNTNO", "ACCOUNTTITLE", "TITLE", "ASOFDATE", "BEGINBALANCE", "BEGINBAL", "ENDBALANCE",
        "ENDBAL", "TOTALDEBIT", "DEBIT", "TOTALCREDIT", "CREDIT",
    ),
    "raw_ap_bill": (
        "RECORDNO", "VENDORID", "VENDORNAME", "RECORDID", "DOCNUMBER", "WHENCREATED", "WHENPOSTED",
        "WHENDUE", "TOTALDUE", "TOTALPAID", "DESCRIPTION", "CURRENCY", "STATE", "STATUS",
        "WHENMODIFIED",
    ),
    "raw_ar_invoice": (
        "RECORDNO", "CUSTOMERID", "CUSTOMERNAME", "RECORDID", "DOCNUMBER", "WHENCREATED",
        "WHENPOSTED", "WHENDUE", "TOTALDUE", "TOTALPAID", "TOTALCOLLECTED", "DESCRIPTION",
        "CURRENCY", "STATE", "STATUS", "WHENMODIFIED",
    ),
    "raw_vendor": (
        "RECORDNO", "VENDORID", "NAME", "DISPLAYCONTACT_COMPANYNAME", "STATUS", "TERMNAME",
        "DISPLAYCONTACT_EMAIL1", "EMAIL1", "DISPLAYCONTACT_MAILADDRESS_ADDRESS1",
        "DISPLAYCONTACT_MAILADDRESS_CITY", "DISPLAYCONTACT_MAILADDRESS_STATE",
        "DISPLAYCONTACT_MAILADDRESS_ZIP", "DISPLAYCONTACT_MAILADDRESS_COUNTRY", "WHENMODIFIED",
    ),
    "raw_customer": (
        "RECORDNO", "CUSTOMERID", "NAME", "DISPLAYCONTACT_COMPANYNAME", "STATUS", "TERMNAME",
        "DISPLAYCONTACT_EMAIL1", "EMAIL1", "DISPLAYCONTACT_MAILADDRESS_ADDRESS1",
        "DISPLAYCONTACT_MAILADDRESS_CITY", "DISPLAYCONTACT_MAILADDRESS_STATE",
        "DISPLAYCONTACT_MAILADDRESS_ZIP", "DISPLAYCONTACT_MAILADDRESS_COUNTRY", "CREDITLIMIT",
        "WHENMODIFIED",
    ),
}

#: Elements of XML responses that hold fields of their own.
XML_PARENTS = ("DISPLAYCONTACT",)


def raw_schema(table: str) -> StructType:
    """Landing columns then every source field as a nullable string."""
    return StructType(list(LANDING) + [StructField(f, StringType()) for f in RAW_FIELDS[table]])


PLATFORM_SCHEMAS: dict[str, StructType] = {
    "sync_run": StructType([
        StructField("run_id", StringType()),
        StructField("tenant_id", StringType()),
        StructField("connection_id", StringType()),
        StructField("source_type", StringType()),
        StructField("mode", StringType()),
        StructField("status", StringType()),
        StructField("started_at", TimestampType()),
        StructField("completed_at", TimestampType()),
        StructField("summary", StringType()),
        StructField("error_message", StringType()),
    ]),
    "sync_cursor": StructType([
        StructField("tenant_id", StringType()),
        StructField("connection_id", StringType()),
        StructField("object_name", StringType()),
        StructField("last_value", StringType()),
        StructField("last_sync_at", TimestampType()),
        StructField("row_count", IntegerType()),
    ]),
    "platform_event": StructType([
        StructField("event_id", LongType()),
        StructField("event_type", StringType()),
        StructField("source", StringType()),
        StructField("payload", StringType()),
        StructField("created_at", TimestampType()),
    ]),
    "budget_line": StructType([
        StructField("tenant_id", StringType()),
        StructField("department_code", StringType()),
        StructField("account_number", StringType()),
        StructField("fiscal_year", IntegerType()),
        StructField("fiscal_period", IntegerType()),
        StructField("budget_amount", DecimalType(18, 2)),
        StructField("scenario", StringType()),
        StructField("created_at", TimestampType()),
    ]),
    "period_status": StructType([
        StructField("tenant_id", StringType()),
        StructField("fiscal_year", IntegerType()),
        StructField("fiscal_period", IntegerType()),
        StructField("status", StringType()),
        StructField("closed_by", StringType()),
        StructField("closed_at", TimestampType()),
    ]),
}

ADDRESS = StructType([
    StructField("address1", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("zip", StringType()),
    StructField("country", StringType()),
])

__all__ = [
    "ADDRESS", "BooleanType", "DateType", "LANDING", "PLATFORM_SCHEMAS", "RAW_FIELDS", "XML_PARENTS",
    "raw_schema",
]
