"""Normalisation of landed raw objects into canonical contract tables.

Each object has one ``Normaliser``: a typed projection of the raw row, the
column that carries its source id, the natural key and the output columns.
The same spec builds

* the current contract table (rows of complete runs, latest version per key),
* a run's batch (any run status, versions collapsed only within the run),
* the rejected rows (no source id, or for ledger lines an unusable date/amount).

Latest version = greatest WHENMODIFIED (an unparsable stamp counts oldest),
then latest landing time.  Picking it is one shuffle on the natural key; key
groups are versions of one record, so they stay small even when a tenant or
account is hot.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.calendar import fiscal_period, fiscal_year
from ledgerflow.functions.packing import pack, unpack
from ledgerflow.functions.parse import (
    account_type,
    credit_of,
    debit_of,
    field,
    invoice_status,
    is_active_status,
    money_or_zero,
    parse_date,
    parse_modified,
    parse_money,
)
from ledgerflow.sources.schemas import ADDRESS, RAW_FIELDS, raw_schema

_LANDING = ("tenant_id", "connection_id", "run_id", "extracted_at")


def complete_runs(sync_run: DataFrame) -> DataFrame:
    """Run ids whose sync finished with status 'complete'."""
    return sync_run.filter(F.col("status") == "complete").select("run_id")


def only_complete(raw: DataFrame, sync_run: DataFrame) -> DataFrame:
    """Landed rows of complete runs (semi join: the run list is tiny next to the rows)."""
    return raw.join(complete_runs(sync_run), "run_id", "left_semi")


# Columns with this prefix ride along through projection and deduplication
# (lineage checksums computed on the raw row, for example).
PASSTHROUGH = "_lineage_"


def _landing(raw: DataFrame) -> list[Column]:
    return [F.col(c) for c in _LANDING] + [F.col(c) for c in raw.columns if c.startswith(PASSTHROUGH)]


def _modified() -> Column:
    return parse_modified(F.col("WHENMODIFIED")).alias("_modified")


def _project_gl(raw: DataFrame) -> DataFrame:
    amount = money_or_zero(field("AMOUNT"))
    posting = parse_date(field("BATCH_DATE", "ENTRY_DATE"))
    return raw.select(
        *_landing(raw),
        field("RECORDNO", "RECORDID").alias("external_id"),
        posting.alias("posting_date"),
        field("DOCNUMBER", "DOCUMENT").alias("document_number"),
        field("DESCRIPTION", "MEMO").alias("description"),
        field("ACCOUNTNO").alias("account_number"),
        field("ACCOUNTTITLE").alias("account_name"),
        amount.alias("amount"),
        debit_of(amount).alias("debit_amount"),
        credit_of(amount).alias("credit_amount"),
        field("CURRENCY", empty="USD").alias("currency_code"),
        field("DEPARTMENTID").alias("dimension_1"),
        field("LOCATIONID").alias("dimension_2"),
        field("CLASSID").alias("dimension_3"),
        field("BOOKID", "MODULE").alias("source_module"),
        fiscal_year(posting).alias("fiscal_year"),
        fiscal_period(posting).alias("fiscal_period"),
        _modified(),
    )


def _project_coa(raw: DataFrame) -> DataFrame:
    parent = field("PARENTID")
    return raw.select(
        *_landing(raw),
        field("ACCOUNTNO").alias("account_number"),
        field("TITLE", "DESCRIPTION").alias("account_name"),
        account_type(field("ACCOUNTTYPE")).alias("account_type"),
        F.lower(field("NORMALBALANCE")).alias("normal_balance"),
        is_active_status(F.col("STATUS")).alias("is_active"),
        F.when(parent != "", parent).alias("parent_account"),
        _modified(),
    )


def _project_tb(raw: DataFrame) -> DataFrame:
    as_of = F.coalesce(parse_date(field("ASOFDATE")), F.to_date(F.col("extracted_at")))
    return raw.select(
        *_landing(raw),
        as_of.alias("as_of_date"),
        field("ACCOUNTNO").alias("account_number"),
        field("ACCOUNTTITLE", "TITLE").alias("account_name"),
        money_or_zero(field("BEGINBALANCE", "BEGINBAL")).alias("beginning_balance"),
        money_or_zero(field("TOTALDEBIT", "DEBIT")).alias("total_debits"),
        money_or_zero(field("TOTALCREDIT", "CREDIT")).alias("total_credits"),
        money_or_zero(field("ENDBALANCE", "ENDBAL")).alias("ending_balance"),
        F.lit(None).cast("timestamp").alias("_modified"),
    )


def _project_invoice(raw: DataFrame, party: str, party_id: str, party_name: str, paid_alt: str | None) -> DataFrame:
    total = money_or_zero(field("TOTALDUE"))
    paid = money_or_zero(field("TOTALPAID", paid_alt))
    return raw.select(
        *_landing(raw),
        field("RECORDNO").alias("external_id"),
        field(party_id).alias(f"{party}_code"),
        field(party_name).alias(f"{party}_name"),
        field("RECORDID", "DOCNUMBER").alias("invoice_number"),
        parse_date(field("WHENCREATED", "WHENPOSTED")).alias("invoice_date"),
        parse_date(field("WHENDUE")).alias("due_date"),
        total.alias("total_amount"),
        paid.alias("paid_amount"),
        (total - paid).cast("decimal(18,2)").alias("balance"),
        field("CURRENCY", empty="USD").alias("currency_code"),
        invoice_status(field("STATE", "STATUS")).alias("status"),
        field("DESCRIPTION").alias("description"),
        _modified(),
    )


def _project_ap(raw: DataFrame) -> DataFrame:
    return _project_invoice(raw, "vendor", "VENDORID", "VENDORNAME", None)


def _project_ar(raw: DataFrame) -> DataFrame:
    return _project_invoice(raw, "customer", "CUSTOMERID", "CUSTOMERNAME", "TOTALCOLLECTED")


def _address() -> Column:
    p = "DISPLAYCONTACT_MAILADDRESS_"
    return F.struct(*[field(p + f.name.upper()).alias(f.name) for f in ADDRESS.fields]).cast(ADDRESS)


def _project_party(raw: DataFrame, party: str, party_id: str, with_credit: bool) -> DataFrame:
    extra = [parse_money(field("CREDITLIMIT")).alias("credit_limit")] if with_credit else []
    return raw.select(
        *_landing(raw),
        field(party_id).alias(f"{party}_code"),
        field("NAME", "DISPLAYCONTACT_COMPANYNAME").alias(f"{party}_name"),
        F.when(is_active_status(F.col("STATUS")), "active").otherwise("inactive").alias("status"),
        field("TERMNAME").alias("payment_terms"),
        field("DISPLAYCONTACT_EMAIL1", "EMAIL1").alias("contact_email"),
        _address().alias("address"),
        *extra,
        _modified(),
    )


def _project_vendor(raw: DataFrame) -> DataFrame:
    return _project_party(raw, "vendor", "VENDORID", False)


def _project_customer(raw: DataFrame) -> DataFrame:
    return _project_party(raw, "customer", "CUSTOMERID", True)


@dataclass(frozen=True)
class Normaliser:
    raw_table: str
    target_table: str
    project: Callable[[DataFrame], DataFrame]
    id_col: str                      # '' in this column means the record has no source id
    key: tuple[str, ...]             # natural key of the contract table
    columns: tuple[str, ...]         # output columns, in order
    key_exprs: Callable[[], dict[str, Column]]  # how to derive the key columns from raw fields
    drop_missing_id: bool = True

    def typed(self, raw: DataFrame) -> DataFrame:
        """Typed projection of every landed row, with ``_modified`` for versioning."""
        return self.project(raw)

    def accepted(self, typed: DataFrame) -> DataFrame:
        return typed.filter(F.col(self.id_col) != "") if self.drop_missing_id else typed

    def latest_raw(self, raw: DataFrame, key: tuple[str, ...]) -> DataFrame:
        """Latest raw version per key, choosing on cheaply derived keys before any parsing.

        Only the key, the modification stamp and the landing time are derived
        before the shuffle; the full typed projection then runs after it, in
        parallel tasks and only on the surviving versions.  All source fields
        decide between versions that tie, so they travel packed into one string.
        """
        keyed = raw.withColumns({**self.key_exprs(), "_modified": parse_modified(F.col("WHENMODIFIED"))
                                 if "WHENMODIFIED" in raw.columns else F.lit(None).cast("timestamp")})
        if self.drop_missing_id:
            keyed = keyed.filter(F.col(self.id_col) != "")
        fields = [c for c in RAW_FIELDS[self.raw_table] if c in raw.columns]
        return unpack(latest_version(pack(keyed, fields, "_fields"), key, ("_fields",)), fields, "_fields")

    def schema(self, spark: SparkSession) -> StructType:
        """Schema of the contract table, for reading it without guessing the types of partition values."""
        empty = spark.createDataFrame([], raw_schema(self.raw_table))
        return self.project(self.latest_raw(empty, self.key)).select(*self.columns).schema

    def current(self, raw: DataFrame, sync_run: DataFrame) -> DataFrame:
        """The contract table: complete runs only, latest version per natural key."""
        return self.project(self.latest_raw(only_complete(raw, sync_run), self.key)).select(*self.columns)

    def batches(self, raw: DataFrame) -> DataFrame:
        """Every run's batch: all runs, versions collapsed only within a run."""
        key = tuple(dict.fromkeys(("run_id",) + self.key))
        return self.project(self.latest_raw(raw, key)).select(*self.columns)


def latest_version(typed: DataFrame, key: tuple[str, ...] | list[str], tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per key: latest ``_modified`` (NULL oldest), then latest landing.

    Run and connection ids, then the ``tiebreak`` columns (the raw source
    fields, in binary string order) make the pick deterministic when two
    different versions share stamp and landing time; the extra sort keys are
    only compared between rows that tie.

    Rows are sorted once, behind the shuffle: filtering on a rank would make
    Spark sort every scanned file as well, which spills whole files to disk
    and drops few rows, since versions of a record land in different loads.
    """
    order = [
        F.col("_modified").desc_nulls_last(),
        F.col("extracted_at").desc_nulls_last(),
        F.col("run_id").desc(),
        F.col("connection_id").desc(),
    ] + [F.col(c).desc_nulls_last() for c in tiebreak if c in typed.columns]
    w = Window.partitionBy(*key).orderBy(*order)
    return typed.withColumn("_newer", F.lag(F.lit(True)).over(w)).filter(F.col("_newer").isNull()).drop("_newer")


GL_COLUMNS = (
    "tenant_id", "connection_id", "external_id", "run_id", "posting_date", "document_number", "description",
    "account_number", "account_name", "amount", "debit_amount", "credit_amount", "currency_code",
    "dimension_1", "dimension_2", "dimension_3", "source_module", "fiscal_year", "fiscal_period",
)
COA_COLUMNS = (
    "tenant_id", "account_number", "run_id", "account_name", "account_type", "normal_balance", "is_active",
    "parent_account",
)
TB_COLUMNS = (
    "tenant_id", "connection_id", "as_of_date", "account_number", "run_id", "account_name",
    "beginning_balance", "total_debits", "total_credits", "ending_balance",
)


def _invoice_columns(party: str) -> tuple[str, ...]:
    return (
        "tenant_id", "connection_id", "external_id", "run_id", f"{party}_code", f"{party}_name", "invoice_number",
        "invoice_date", "due_date", "total_amount", "paid_amount", "balance", "currency_code", "status",
        "description",
    )


def _party_columns(party: str, extra: tuple[str, ...] = ()) -> tuple[str, ...]:
    return (
        "tenant_id", f"{party}_code", "run_id", f"{party}_name", "status", "payment_terms", "contact_email",
        "address",
    ) + extra


def _tb_key() -> dict[str, Column]:
    return {
        "as_of_date": F.coalesce(parse_date(field("ASOFDATE")), F.to_date(F.col("extracted_at"))),
        "account_number": field("ACCOUNTNO"),
    }


GL = Normaliser("raw_gl_detail", "gl_entry", _project_gl, "external_id",
                ("tenant_id", "connection_id", "external_id"), GL_COLUMNS,
                lambda: {"external_id": field("RECORDNO", "RECORDID")})
COA = Normaliser("raw_gl_account", "chart_of_accounts", _project_coa, "account_number",
                 ("tenant_id", "account_number"), COA_COLUMNS, lambda: {"account_number": field("ACCOUNTNO")})
TB = Normaliser("raw_trial_balance", "trial_balance", _project_tb, "account_number",
                ("tenant_id", "connection_id", "as_of_date", "account_number"), TB_COLUMNS, _tb_key,
                drop_missing_id=False)
AP = Normaliser("raw_ap_bill", "ap_invoice", _project_ap, "external_id",
                ("tenant_id", "connection_id", "external_id"), _invoice_columns("vendor"),
                lambda: {"external_id": field("RECORDNO")})
AR = Normaliser("raw_ar_invoice", "ar_invoice", _project_ar, "external_id",
                ("tenant_id", "connection_id", "external_id"), _invoice_columns("customer"),
                lambda: {"external_id": field("RECORDNO")})
VENDOR = Normaliser("raw_vendor", "vendor", _project_vendor, "vendor_code",
                    ("tenant_id", "vendor_code"), _party_columns("vendor"), lambda: {"vendor_code": field("VENDORID")})
CUSTOMER = Normaliser("raw_customer", "customer", _project_customer, "customer_code",
                      ("tenant_id", "customer_code"), _party_columns("customer", ("credit_limit",)),
                      lambda: {"customer_code": field("CUSTOMERID")})

NORMALISERS: dict[str, Normaliser] = {n.raw_table: n for n in (GL, COA, TB, AP, AR, VENDOR, CUSTOMER)}
BY_TARGET: dict[str, Normaliser] = {n.target_table: n for n in NORMALISERS.values()}

# Raw tables whose rows can be rejected, with the reason rules of each.
REJECTABLE = ("raw_gl_detail", "raw_ap_bill", "raw_ar_invoice", "raw_vendor", "raw_customer", "raw_gl_account")


def readable(raw: DataFrame) -> DataFrame:
    """Landed rows of text files without the lines that could not be read."""
    return raw.filter(F.col("malformed").isNull()).drop("malformed") if "malformed" in raw.columns else raw


def rejected_rows(raw: DataFrame, raw_table: str) -> DataFrame:
    """Landed rows that normalisation cannot accept, with the first reason that applies.

    All runs count, whatever their status.  No source id gives 'missing_id';
    ledger lines with an id but no parsable posting date give 'bad_date', else
    an amount sent but unparsable gives 'bad_amount'.  Lines of text files that
    could not be read (``malformed``) give 'malformed_record'.
    """
    if "malformed" in raw.columns:
        broken = raw.filter(F.col("malformed").isNotNull()).select(
            F.lit(raw_table).alias("object_name"), "tenant_id", "run_id", F.lit("").alias("source_id"),
            F.lit("malformed_record").alias("reason"))
        good = readable(raw)
        return broken.unionByName(rejected_rows(good, raw_table)) if raw_table in REJECTABLE else broken
    n = NORMALISERS[raw_table]
    if raw_table == "raw_gl_detail":
        amount_text = field("AMOUNT")
        typed = raw.select(
            "tenant_id", "run_id",
            field("RECORDNO", "RECORDID").alias("source_id"),
            parse_date(field("BATCH_DATE", "ENTRY_DATE")).alias("_date"),
            ((amount_text != "") & parse_money(amount_text).isNull()).alias("_bad_amount"),
        )
        reason = (
            F.when(F.col("source_id") == "", "missing_id")
            .when(F.col("_date").isNull(), "bad_date")
            .when(F.col("_bad_amount"), "bad_amount")
        )
    else:
        typed = n.typed(raw).select("tenant_id", "run_id", F.col(n.id_col).alias("source_id"))
        reason = F.when(F.col("source_id") == "", "missing_id")
    return (
        typed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(F.lit(raw_table).alias("object_name"), "tenant_id", "run_id", "source_id", "reason")
    )
