"""Reference SQL (DuckDB dialect) stating what the queries return, used as independent tests.

Each constant is one query over the landed tables registered as views under
their own names.  The contract-table views are shared CTE bodies, so every
query reads the raw data the same way the Spark plans do.  Report defaults
come from ``ledgerflow.plans.defaults`` so both sides use the same instants.
"""

from __future__ import annotations

from ledgerflow.functions.classify import BS_RULES, PL_RULES
from ledgerflow.plans import defaults as D
from ledgerflow.sources.schemas import RAW_FIELDS

_DATE_FORMATS = "['%m/%d/%Y', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%Y-%m-%dT%H:%M:%S']"
_MODIFIED = "try_strptime(trim(WHENMODIFIED), '%Y-%m-%dT%H:%M:%SZ')"
_COMPLETE = "run_id IN (SELECT run_id FROM sync_run WHERE status = 'complete')"
_LATEST = "_modified DESC NULLS LAST, extracted_at DESC NULLS LAST, run_id DESC, connection_id DESC"
AS_OF_TS = f"TIMESTAMPTZ '{D.AS_OF.strftime('%Y-%m-%d %H:%M:%S')}+00'"
AS_OF_DATE = f"DATE '{D.AS_OF_DATE.isoformat()}'"
FY = D.FISCAL_YEAR


def _f(primary: str, alternate: str | None = None, empty: str = "''") -> str:
    inner = f"{primary}, {alternate}" if alternate else primary
    return f"trim(coalesce({inner}, {empty}))"


def _date(text: str) -> str:
    return f"CAST(try_strptime(substr(trim({text}), 1, 19), {_DATE_FORMATS}) AS DATE)"


def _money(text: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(trim({text}) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


def _money0(text: str) -> str:
    return f"coalesce({_money(text)}, CAST(0 AS DECIMAL(18,2)))"


def _status(text: str) -> str:
    s = f"lower(trim(coalesce({text}, '')))"
    return (f"CASE WHEN {s} IN ('paid', 'closed') THEN 'paid' WHEN {s} IN ('partial', 'partiallypaid') THEN 'partial' "
            f"WHEN {s} IN ('void', 'voided', 'reversed') THEN 'void' ELSE 'open' END")


def _line_case(rules: dict) -> str:
    parts = []
    for typ, (ordered, fallback) in rules.items():
        for key, pattern in ordered:
            parts.append(f"WHEN account_type = '{typ}' AND regexp_matches(account_name, '{pattern}', 'i') THEN '{key}'")
        parts.append(f"WHEN account_type = '{typ}' THEN '{fallback}'")
    return "CASE " + " ".join(parts) + " END"


def _with_ties(sql: str, table: str) -> str:
    """Order versions that tie on stamp, landing, run and connection by their raw fields (NULLs last)."""
    fields = RAW_FIELDS[table]
    ties = ", ".join(f"{c} AS _t{i}" for i, c in enumerate(fields))
    order = ", ".join(f"_t{i} DESC NULLS LAST" for i in range(len(fields)))
    return sql.replace(" AS _modified", f" AS _modified, {ties}", 1).replace(_LATEST, f"{_LATEST}, {order}")


GL_ENTRY_SQL = f"""
SELECT tenant_id, connection_id, external_id, run_id, posting_date, document_number, description, account_number,
       account_name, amount,
       CAST(CASE WHEN amount >= 0 THEN amount ELSE 0 END AS DECIMAL(18,2)) AS debit_amount,
       CAST(CASE WHEN amount < 0 THEN -amount ELSE 0 END AS DECIMAL(18,2)) AS credit_amount,
       currency_code, dimension_1, dimension_2, dimension_3, source_module,
       CAST(year(posting_date) AS INTEGER) AS fiscal_year, CAST(month(posting_date) AS INTEGER) AS fiscal_period
FROM (
  SELECT tenant_id, connection_id, run_id, extracted_at,
         {_f('RECORDNO', 'RECORDID')} AS external_id,
         {_date(_f('BATCH_DATE', 'ENTRY_DATE'))} AS posting_date,
         {_f('DOCNUMBER', 'DOCUMENT')} AS document_number,
         {_f('DESCRIPTION', 'MEMO')} AS description,
         {_f('ACCOUNTNO')} AS account_number,
         {_f('ACCOUNTTITLE')} AS account_name,
         {_money0(_f('AMOUNT'))} AS amount,
         {_f('CURRENCY', empty="'USD'")} AS currency_code,
         {_f('DEPARTMENTID')} AS dimension_1, {_f('LOCATIONID')} AS dimension_2, {_f('CLASSID')} AS dimension_3,
         {_f('BOOKID', 'MODULE')} AS source_module,
         {_MODIFIED} AS _modified
  FROM raw_gl_detail WHERE {_COMPLETE}
) t
WHERE external_id <> ''
QUALIFY row_number() OVER (PARTITION BY tenant_id, connection_id, external_id ORDER BY {_LATEST}) = 1
"""

_TYPE_CASE = (
    "CASE lower(trim(coalesce(ACCOUNTTYPE, ''))) WHEN 'asset' THEN 'Asset' WHEN 'liability' THEN 'Liability' "
    "WHEN 'equity' THEN 'Equity' WHEN 'revenue' THEN 'Revenue' WHEN 'expense' THEN 'Expense' WHEN 'other' THEN 'Other' "
    "WHEN 'incomestatement' THEN 'Revenue' WHEN 'income statement' THEN 'Revenue' "
    "WHEN 'balancesheet' THEN 'Asset' WHEN 'balance sheet' THEN 'Asset' ELSE 'Other' END"
)

COA_SQL = f"""
SELECT tenant_id, account_number, run_id, account_name, account_type, normal_balance, is_active, parent_account
FROM (
  SELECT tenant_id, connection_id, run_id, extracted_at,
         {_f('ACCOUNTNO')} AS account_number,
         {_f('TITLE', 'DESCRIPTION')} AS account_name,
         {_TYPE_CASE} AS account_type,
         lower({_f('NORMALBALANCE')}) AS normal_balance,
         (STATUS IS NULL OR lower(trim(STATUS)) = 'active') AS is_active,
         NULLIF({_f('PARENTID')}, '') AS parent_account,
         {_MODIFIED} AS _modified
  FROM raw_gl_account WHERE {_COMPLETE}
) t
WHERE account_number <> ''
QUALIFY row_number() OVER (PARTITION BY tenant_id, account_number ORDER BY {_LATEST}) = 1
"""

TRIAL_BALANCE_SQL = f"""
SELECT tenant_id, connection_id, as_of_date, account_number, run_id, account_name, beginning_balance, total_debits,
       total_credits, ending_balance
FROM (
  SELECT tenant_id, connection_id, run_id, extracted_at, NULL::TIMESTAMP AS _modified,
         coalesce({_date(_f('ASOFDATE'))}, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)) AS as_of_date,
         {_f('ACCOUNTNO')} AS account_number,
         {_f('ACCOUNTTITLE', 'TITLE')} AS account_name,
         {_money0(_f('BEGINBALANCE', 'BEGINBAL'))} AS beginning_balance,
         {_money0(_f('TOTALDEBIT', 'DEBIT'))} AS total_debits,
         {_money0(_f('TOTALCREDIT', 'CREDIT'))} AS total_credits,
         {_money0(_f('ENDBALANCE', 'ENDBAL'))} AS ending_balance
  FROM raw_trial_balance WHERE {_COMPLETE}
) t
QUALIFY row_number() OVER (PARTITION BY tenant_id, connection_id, as_of_date, account_number ORDER BY {_LATEST}) = 1
"""


def _invoice_sql(table: str, party: str, party_id: str, party_name: str, paid_alt: str | None) -> str:
    return f"""
SELECT tenant_id, connection_id, external_id, run_id, {party}_code, {party}_name, invoice_number, invoice_date,
       due_date, total_amount, paid_amount, CAST(total_amount - paid_amount AS DECIMAL(18,2)) AS balance,
       currency_code, status, description
FROM (
  SELECT tenant_id, connection_id, run_id, extracted_at,
         {_f('RECORDNO')} AS external_id,
         {_f(party_id)} AS {party}_code, {_f(party_name)} AS {party}_name,
         {_f('RECORDID', 'DOCNUMBER')} AS invoice_number,
         {_date(_f('WHENCREATED', 'WHENPOSTED'))} AS invoice_date,
         {_date(_f('WHENDUE'))} AS due_date,
         {_money0(_f('TOTALDUE'))} AS total_amount,
         {_money0(_f('TOTALPAID', paid_alt))} AS paid_amount,
         {_f('CURRENCY', empty="'USD'")} AS currency_code,
         {_status(_f('STATE', 'STATUS'))} AS status,
         {_f('DESCRIPTION')} AS description,
         {_MODIFIED} AS _modified
  FROM {table} WHERE {_COMPLETE}
) t
WHERE external_id <> ''
QUALIFY row_number() OVER (PARTITION BY tenant_id, connection_id, external_id ORDER BY {_LATEST}) = 1
"""


AP_INVOICE_SQL = _invoice_sql("raw_ap_bill", "vendor", "VENDORID", "VENDORNAME", None)
AR_INVOICE_SQL = _invoice_sql("raw_ar_invoice", "customer", "CUSTOMERID", "CUSTOMERNAME", "TOTALCOLLECTED")


def _party_sql(table: str, party: str, party_id: str, credit: bool) -> str:
    p = "DISPLAYCONTACT_MAILADDRESS_"
    extra = f", {_money(_f('CREDITLIMIT'))} AS credit_limit" if credit else ""
    extra_out = ", credit_limit" if credit else ""
    return f"""
SELECT tenant_id, {party}_code, run_id, {party}_name, status, payment_terms, contact_email, address{extra_out}
FROM (
  SELECT tenant_id, connection_id, run_id, extracted_at,
         {_f(party_id)} AS {party}_code,
         {_f('NAME', 'DISPLAYCONTACT_COMPANYNAME')} AS {party}_name,
         CASE WHEN STATUS IS NULL OR lower(trim(STATUS)) = 'active' THEN 'active' ELSE 'inactive' END AS status,
         {_f('TERMNAME')} AS payment_terms,
         {_f('DISPLAYCONTACT_EMAIL1', 'EMAIL1')} AS contact_email,
         struct_pack(address1 := {_f(p + 'ADDRESS1')}, city := {_f(p + 'CITY')}, state := {_f(p + 'STATE')},
                     zip := {_f(p + 'ZIP')}, country := {_f(p + 'COUNTRY')}) AS address
         {extra},
         {_MODIFIED} AS _modified
  FROM {table} WHERE {_COMPLETE}
) t
WHERE {party}_code <> ''
QUALIFY row_number() OVER (PARTITION BY tenant_id, {party}_code ORDER BY {_LATEST}) = 1
"""


VENDOR_SQL = _party_sql("raw_vendor", "vendor", "VENDORID", False)
CUSTOMER_SQL = _party_sql("raw_customer", "customer", "CUSTOMERID", True)

GL_ENTRY_SQL = _with_ties(GL_ENTRY_SQL, "raw_gl_detail")
COA_SQL = _with_ties(COA_SQL, "raw_gl_account")
TRIAL_BALANCE_SQL = _with_ties(TRIAL_BALANCE_SQL, "raw_trial_balance")
AP_INVOICE_SQL = _with_ties(AP_INVOICE_SQL, "raw_ap_bill")
AR_INVOICE_SQL = _with_ties(AR_INVOICE_SQL, "raw_ar_invoice")
VENDOR_SQL = _with_ties(VENDOR_SQL, "raw_vendor")
CUSTOMER_SQL = _with_ties(CUSTOMER_SQL, "raw_customer")

_VIEWS = {
    "gl": GL_ENTRY_SQL, "coa": COA_SQL, "tb": TRIAL_BALANCE_SQL, "ap": AP_INVOICE_SQL, "ar": AR_INVOICE_SQL,
    "vendor": VENDOR_SQL, "customer": CUSTOMER_SQL,
}


def _with(body: str, *views: str) -> str:
    ctes = ",\n".join(f"{v} AS ({_VIEWS[v]})" for v in views)
    return f"WITH {ctes}\n{body}"


ACCOUNT_CLASSIFICATION_PL_SQL = _with(f"""
SELECT tenant_id, account_number, account_type, account_name, {_line_case(PL_RULES)} AS line_key
FROM coa WHERE account_type IN ('Revenue', 'Expense', 'Other')
""", "coa")

ACCOUNT_CLASSIFICATION_BS_SQL = _with(f"""
SELECT tenant_id, account_number, account_type, account_name, {_line_case(BS_RULES)} AS line_key
FROM coa WHERE account_type IN ('Asset', 'Liability', 'Equity')
""", "coa")


def _aging_sql(view: str) -> str:
    d = AS_OF_DATE
    b = {
        "current": f"due_date >= {d} - 30",
        "d31_60": f"due_date >= {d} - 60 AND due_date < {d} - 30",
        "d61_90": f"due_date >= {d} - 90 AND due_date < {d} - 60",
        "d90_plus": f"due_date < {d} - 90",
    }
    cols = ",\n".join(
        f"CAST(count(*) FILTER (WHERE {c}) AS BIGINT) AS {k}_count, "
        f"CAST(coalesce(sum(balance) FILTER (WHERE {c}), 0) AS DECIMAL(28,2)) AS {k}_amount"
        for k, c in b.items()
    )
    return _with(f"""
SELECT tenant_id, {cols},
       CAST(count(*) AS BIGINT) AS total_count, CAST(coalesce(sum(balance), 0) AS DECIMAL(28,2)) AS total_amount
FROM {view} WHERE status IN ('open', 'partial') GROUP BY tenant_id
""", view)


AR_AGING_SQL = _aging_sql("ar")
AP_AGING_SQL = _aging_sql("ap")

AR_TOP_CUSTOMERS_SQL = _with(f"""
SELECT * FROM (
  SELECT g.tenant_id,
         CAST(row_number() OVER (PARTITION BY g.tenant_id ORDER BY total_balance DESC, g.customer_code) AS INTEGER) AS rank,
         g.customer_code, coalesce(n.name, g.customer_code) AS customer_name, invoice_count, total_balance,
         oldest_due_date, max_days_outstanding
  FROM (
    SELECT tenant_id, customer_code, CAST(count(*) AS BIGINT) AS invoice_count,
           CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance, min(due_date) AS oldest_due_date,
           CAST(max({AS_OF_DATE} - due_date) AS INTEGER) AS max_days_outstanding
    FROM ar WHERE status IN ('open', 'partial') GROUP BY tenant_id, customer_code
  ) g
  LEFT JOIN (SELECT tenant_id, customer_code, max(customer_name) AS name FROM customer GROUP BY 1, 2) n
    ON g.tenant_id = n.tenant_id AND g.customer_code = n.customer_code
) WHERE rank <= 20
""", "ar", "customer")

_VARIANCE_BODY = f"""
variance AS (
  SELECT a.tenant_id, a.account_number, c.account_name, c.account_type,
         CAST(coalesce(b.budget, 0) AS DECIMAL(28,2)) AS budget,
         CAST(CASE WHEN c.account_type = 'Revenue' THEN a.cr_net ELSE -a.cr_net END AS DECIMAL(28,2)) AS actual
  FROM (SELECT tenant_id, account_number, sum(credit_amount - debit_amount) AS cr_net
        FROM gl WHERE fiscal_year = {FY} GROUP BY 1, 2) a
  JOIN coa c ON a.tenant_id = c.tenant_id AND a.account_number = c.account_number
  LEFT JOIN (SELECT tenant_id, account_number, sum(budget_amount) AS budget FROM budget_line
             WHERE fiscal_year = {FY} GROUP BY 1, 2) b
    ON a.tenant_id = b.tenant_id AND a.account_number = b.account_number
),
report AS (
  SELECT tenant_id, account_number, account_name, account_type, budget, actual,
         CAST(actual - budget AS DECIMAL(28,2)) AS variance,
         CASE WHEN budget <> 0 THEN round((actual - budget)::DECIMAL(38,10) / budget * 100, 2)::DOUBLE
              WHEN actual <> 0 THEN 100.0 ELSE 0.0 END AS variance_pct,
         (budget <> 0 AND abs((actual - budget)::DECIMAL(38,10) / budget * 100) > 10) AS is_flagged,
         CASE WHEN (account_type = 'Revenue' AND actual - budget > 0) OR (account_type = 'Expense' AND actual - budget < 0)
              THEN 'favorable' WHEN actual - budget <> 0 THEN 'unfavorable' ELSE 'on_budget' END AS direction
  FROM variance
)"""


def _with_variance(body: str) -> str:
    ctes = ",\n".join(f"{v} AS ({_VIEWS[v]})" for v in ("gl", "coa"))
    return f"WITH {ctes},\n{_VARIANCE_BODY}\n{body}"


BUDGET_VARIANCE_SQL = _with_variance("SELECT * FROM report")
BUDGET_VARIANCE_SUMMARY_SQL = _with_variance("""
SELECT tenant_id, CAST(sum(budget) AS DECIMAL(28,2)) AS total_budget, CAST(sum(actual) AS DECIMAL(28,2)) AS total_actual,
       CAST(sum(actual) - sum(budget) AS DECIMAL(28,2)) AS total_variance, CAST(count(*) AS BIGINT) AS accounts_analyzed,
       CAST(count(*) FILTER (WHERE is_flagged) AS BIGINT) AS accounts_flagged
FROM report GROUP BY tenant_id
""")
TOP_FLAGGED_VARIANCES_SQL = _with_variance("""
SELECT * FROM (
  SELECT tenant_id, CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY abs(variance) DESC, account_number) AS INTEGER)
         AS rank, account_number, variance, variance_pct, direction = 'favorable' AS is_favorable
  FROM report WHERE is_flagged
) WHERE rank <= 15
""")

_PROFIT_SEGMENTS = f"""
seg AS (
  SELECT g.tenant_id, coalesce(g.dimension_1, '(unassigned)') AS dimension_value,
         CAST(coalesce(sum(credit_amount - debit_amount) FILTER (WHERE c.account_type = 'Revenue'), 0) AS DECIMAL(28,2))
           AS revenue,
         CAST(coalesce(sum(debit_amount - credit_amount) FILTER (WHERE c.account_type = 'Expense'), 0) AS DECIMAL(28,2))
           AS expenses
  FROM gl g JOIN coa c ON g.tenant_id = c.tenant_id AND g.account_number = c.account_number
  WHERE g.fiscal_year = {FY} AND c.account_type IN ('Revenue', 'Expense')
  GROUP BY 1, 2
)"""


def _with_segments(body: str) -> str:
    ctes = ",\n".join(f"{v} AS ({_VIEWS[v]})" for v in ("gl", "coa"))
    return f"WITH {ctes},\n{_PROFIT_SEGMENTS}\n{body}"


PROFITABILITY_BY_DIMENSION_SQL = _with_segments("""
SELECT tenant_id, dimension_value, revenue, expenses, CAST(revenue - expenses AS DECIMAL(28,2)) AS net_income,
       CASE WHEN revenue > 0 THEN round((revenue - expenses)::DECIMAL(38,10) / revenue * 100, 2)::DOUBLE ELSE 0.0 END
         AS margin_pct
FROM seg
""")
PROFITABILITY_SUMMARY_SQL = _with_segments("""
SELECT tenant_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(expenses) AS DECIMAL(28,2)) AS total_expenses,
       CAST(sum(revenue) - sum(expenses) AS DECIMAL(28,2)) AS total_net_income,
       CASE WHEN sum(revenue) > 0 THEN round((sum(revenue) - sum(expenses))::DECIMAL(38,10) / sum(revenue) * 100, 2)::DOUBLE
            ELSE 0.0 END AS total_margin_pct,
       CAST(count(*) AS BIGINT) AS segment_count
FROM seg GROUP BY tenant_id
""")

_IS_DETAIL = (
    ("operating_revenue", 11, 1), ("direct_costs", 21, -1), ("payroll", 41, -1), ("rent_facilities", 42, -1),
    ("general_admin", 43, -1), ("sales_marketing", 44, -1), ("depreciation", 45, -1), ("other_opex", 49, -1),
    ("interest_income", 61, 1), ("interest_expense", 62, -1), ("other_income", 63, 1),
)
_IS_NETS = ", ".join(
    f"CAST(coalesce(sum(net) FILTER (WHERE line_key = '{k}'), 0) AS DECIMAL(28,2)) AS n_{k}" for k, _, _ in _IS_DETAIL
)
_OPEX = "(n_payroll + n_rent_facilities + n_general_admin + n_sales_marketing + n_depreciation + n_other_opex)"
_OTHER = "(n_interest_income + n_interest_expense + n_other_income)"
_IS_LINES = [
    ("revenue", 10, "n_operating_revenue"),
    ("operating_revenue", 11, "n_operating_revenue"),
    ("cogs", 20, "-n_direct_costs"),
    ("direct_costs", 21, "-n_direct_costs"),
    ("gross_profit", 30, "n_operating_revenue + n_direct_costs"),
    ("operating_expenses", 40, f"-{_OPEX}"),
    ("payroll", 41, "-n_payroll"), ("rent_facilities", 42, "-n_rent_facilities"),
    ("general_admin", 43, "-n_general_admin"), ("sales_marketing", 44, "-n_sales_marketing"),
    ("depreciation", 45, "-n_depreciation"), ("other_opex", 49, "-n_other_opex"),
    ("operating_income", 50, f"n_operating_revenue + n_direct_costs + {_OPEX}"),
    ("other_income_expense", 60, _OTHER),
    ("interest_income", 61, "n_interest_income"), ("interest_expense", 62, "-n_interest_expense"),
    ("other_income", 63, "n_other_income"),
    ("net_income", 90, f"n_operating_revenue + n_direct_costs + {_OPEX} + {_OTHER}"),
]
INCOME_STATEMENT_SQL = _with(f"""
, pl AS (
  SELECT tenant_id, account_number, {_line_case(PL_RULES)} AS line_key FROM coa
  WHERE account_type IN ('Revenue', 'Expense', 'Other')
), per AS (
  SELECT g.tenant_id, g.fiscal_year, g.fiscal_period, pl.line_key, sum(g.credit_amount - g.debit_amount) AS net
  FROM gl g JOIN coa c ON g.tenant_id = c.tenant_id AND g.account_number = c.account_number
  LEFT JOIN pl ON g.tenant_id = pl.tenant_id AND g.account_number = pl.account_number
  WHERE g.fiscal_year IS NOT NULL GROUP BY ALL
), wide AS (
  SELECT tenant_id, fiscal_year, fiscal_period, {_IS_NETS} FROM per
  GROUP BY GROUPING SETS ((tenant_id, fiscal_year, fiscal_period), (tenant_id, fiscal_year))
)
SELECT tenant_id, fiscal_year, fiscal_period, line_key, sort_order, amount FROM wide,
LATERAL (VALUES {", ".join(f"('{k}', {s}, CAST({e} AS DECIMAL(28,2)))" for k, s, e in _IS_LINES)})
  AS l(line_key, sort_order, amount)
""", "gl", "coa").replace("\n, pl AS", ", pl AS", 1)

BALANCE_SHEET_BY_TYPE_SQL = _with("""
SELECT tb.tenant_id, c.account_type, CAST(sum(tb.ending_balance) AS DECIMAL(28,2)) AS balance
FROM tb JOIN coa c ON tb.tenant_id = c.tenant_id AND tb.account_number = c.account_number
GROUP BY 1, 2
""", "tb", "coa")

KPI_INCOME_METRICS_SQL = _with("""
SELECT tenant_id, fiscal_year, fiscal_period, total_revenue, total_expenses,
       CAST(CASE WHEN rev_lines > 0 AND exp_lines > 0 THEN total_revenue - total_expenses ELSE 0 END AS DECIMAL(28,2))
         AS net_income,
       CASE WHEN total_revenue > 0 THEN round(
            (CASE WHEN rev_lines > 0 AND exp_lines > 0 THEN total_revenue - total_expenses ELSE 0 END)::DECIMAL(38,10)
            / total_revenue * 100, 2)::DOUBLE END AS net_margin_pct
FROM (
  SELECT g.tenant_id, g.fiscal_year, g.fiscal_period,
         CAST(coalesce(sum(credit_amount - debit_amount) FILTER (WHERE c.account_type = 'Revenue'), 0) AS DECIMAL(28,2))
           AS total_revenue,
         CAST(coalesce(sum(debit_amount - credit_amount) FILTER (WHERE c.account_type = 'Expense'), 0) AS DECIMAL(28,2))
           AS total_expenses,
         count(*) FILTER (WHERE c.account_type = 'Revenue') AS rev_lines,
         count(*) FILTER (WHERE c.account_type = 'Expense') AS exp_lines
  FROM gl g LEFT JOIN coa c ON g.tenant_id = c.tenant_id AND g.account_number = c.account_number
  WHERE g.fiscal_year IS NOT NULL
  GROUP BY GROUPING SETS ((g.tenant_id, g.fiscal_year, g.fiscal_period), (g.tenant_id, g.fiscal_year))
)
""", "gl", "coa")

_TENANTS = "(SELECT DISTINCT tenant_id FROM sync_run)"

KPI_BALANCE_TOTALS_SQL = _with(f"""
SELECT t.tenant_id,
       CAST(coalesce(s.total_cash, 0) AS DECIMAL(28,2)) AS total_cash,
       CAST(coalesce(s.total_assets, 0) AS DECIMAL(28,2)) AS total_assets,
       CAST(coalesce(s.total_liabilities, 0) AS DECIMAL(28,2)) AS total_liabilities,
       CAST(coalesce(s.total_equity, 0) AS DECIMAL(28,2)) AS total_equity
FROM {_TENANTS} t LEFT JOIN (
  SELECT tb.tenant_id,
         sum(ending_balance) FILTER (WHERE c.account_type = 'Asset'
             AND regexp_matches(c.account_name, 'cash|bank|checking', 'i')) AS total_cash,
         sum(ending_balance) FILTER (WHERE c.account_type = 'Asset') AS total_assets,
         sum(ending_balance) FILTER (WHERE c.account_type = 'Liability') AS total_liabilities,
         sum(ending_balance) FILTER (WHERE c.account_type = 'Equity') AS total_equity
  FROM tb JOIN coa c ON tb.tenant_id = c.tenant_id AND tb.account_number = c.account_number GROUP BY 1
) s ON t.tenant_id = s.tenant_id
""", "tb", "coa")

KPI_RECEIVABLE_PAYABLE_SQL = _with(f"""
SELECT t.tenant_id,
       CAST(coalesce(r.bal, 0) AS DECIMAL(28,2)) AS ar_balance, CAST(coalesce(p.bal, 0) AS DECIMAL(28,2)) AS ap_balance,
       CAST(coalesce(r.n, 0) AS BIGINT) AS open_ar_count, CAST(coalesce(p.n, 0) AS BIGINT) AS open_ap_count,
       CAST(coalesce(r.c, 0) AS DECIMAL(28,2)) AS ar_aging_current, CAST(coalesce(r.b1, 0) AS DECIMAL(28,2)) AS ar_aging_31_60,
       CAST(coalesce(r.b2, 0) AS DECIMAL(28,2)) AS ar_aging_61_90, CAST(coalesce(r.b3, 0) AS DECIMAL(28,2)) AS ar_aging_over_90,
       CAST(coalesce(p.c, 0) AS DECIMAL(28,2)) AS ap_aging_current, CAST(coalesce(p.b1, 0) AS DECIMAL(28,2)) AS ap_aging_31_60,
       CAST(coalesce(p.b2, 0) AS DECIMAL(28,2)) AS ap_aging_over_60
FROM {_TENANTS} t
LEFT JOIN (
  SELECT tenant_id, sum(balance) AS bal, count(*) AS n,
         sum(balance) FILTER (WHERE due_date >= {AS_OF_DATE} - 30) AS c,
         sum(balance) FILTER (WHERE due_date >= {AS_OF_DATE} - 60 AND due_date < {AS_OF_DATE} - 30) AS b1,
         sum(balance) FILTER (WHERE due_date >= {AS_OF_DATE} - 90 AND due_date < {AS_OF_DATE} - 60) AS b2,
         sum(balance) FILTER (WHERE due_date < {AS_OF_DATE} - 90) AS b3
  FROM ar WHERE status IN ('open', 'partial') GROUP BY 1) r ON t.tenant_id = r.tenant_id
LEFT JOIN (
  SELECT tenant_id, sum(balance) AS bal, count(*) AS n,
         sum(balance) FILTER (WHERE due_date >= {AS_OF_DATE} - 30) AS c,
         sum(balance) FILTER (WHERE due_date >= {AS_OF_DATE} - 60 AND due_date < {AS_OF_DATE} - 30) AS b1,
         sum(balance) FILTER (WHERE due_date < {AS_OF_DATE} - 60) AS b2
  FROM ap WHERE status IN ('open', 'partial') GROUP BY 1) p ON t.tenant_id = p.tenant_id
""", "ar", "ap")

KPI_ENTITY_COUNTS_SQL = _with("""
SELECT g.tenant_id, g.fiscal_year, CAST(g.n AS BIGINT) AS gl_entry_count,
       CAST(coalesce(v.n, 0) AS BIGINT) AS vendor_count, CAST(coalesce(c.n, 0) AS BIGINT) AS customer_count
FROM (SELECT tenant_id, fiscal_year, count(*) AS n FROM gl WHERE fiscal_year IS NOT NULL GROUP BY 1, 2) g
LEFT JOIN (SELECT tenant_id, count(*) AS n FROM vendor WHERE status = 'active' GROUP BY 1) v ON g.tenant_id = v.tenant_id
LEFT JOIN (SELECT tenant_id, count(*) AS n FROM customer WHERE status = 'active' GROUP BY 1) c ON g.tenant_id = c.tenant_id
""", "gl", "vendor", "customer")

RUN_STATUS_COUNTS_SQL = "SELECT tenant_id, status, CAST(count(*) AS BIGINT) AS runs FROM sync_run GROUP BY 1, 2"

STALE_RUN_CLEANUP_SQL = f"""
SELECT run_id,
       CASE WHEN stale THEN 'failed' ELSE status END AS status,
       CASE WHEN stale THEN {AS_OF_TS} ELSE completed_at END AS completed_at,
       CASE WHEN stale THEN 'Marked as failed by stale run cleanup (stuck >2 hours)' ELSE error_message END AS error_message,
       coalesce(stale, false) AS changed
FROM (SELECT *, status IN ('extracting', 'staging', 'validating')
                AND started_at < {AS_OF_TS} - INTERVAL 2 HOUR AS stale FROM sync_run)
"""

RUN_LISTING_SQL = """
SELECT * FROM (
  SELECT tenant_id, CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS rank,
         run_id, started_at, status, mode, epoch(completed_at) - epoch(started_at) AS elapsed_seconds, error_message
  FROM sync_run
) WHERE rank <= 20
"""

EVENT_LOG_QUERY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, event_id DESC) AS INTEGER) AS rank, event_id, event_type, source,
       created_at, CASE WHEN json_valid(payload) AND json_type(payload, '$.run_id') = 'VARCHAR'
                        THEN json_extract_string(payload, '$.run_id') END AS run_id
FROM (SELECT DISTINCT ON (event_id) * FROM platform_event ORDER BY event_id)
ORDER BY created_at DESC, event_id DESC LIMIT 50
"""

STALE_DATA_ALERT_SQL = f"""
SELECT tenant_id, last_sync, round((epoch({AS_OF_TS}) - epoch(last_sync))::DECIMAL(30,10) / 3600, 1)::DOUBLE AS hours_since,
       'alert.data_stale' AS event_type
FROM (SELECT tenant_id, max(completed_at) AS last_sync FROM sync_run
      WHERE status = 'complete' AND completed_at <= {AS_OF_TS} GROUP BY 1)
WHERE (epoch({AS_OF_TS}) - epoch(last_sync)) / 3600 > 8
"""

OBJECT_FRESHNESS_SQL = f"""
SELECT tenant_id, object_name, last_sync_at, hours_since,
       hours_since IS NULL OR hours_since > 8 OR hours_since = 0.0 AS is_stale
FROM (
  SELECT tenant_id, object_name, max(last_sync_at) AS last_sync_at,
         round((epoch({AS_OF_TS}) - epoch(max(last_sync_at)))::DECIMAL(30,10) / 3600, 1)::DOUBLE AS hours_since
  FROM sync_cursor GROUP BY 1, 2
)
"""

_YEARS = ", ".join(str(y) for y in D.FISCAL_YEARS)

FISCAL_CALENDAR_SQL = f"""
SELECT tenant_id, fiscal_year, fiscal_period,
       'P' || fiscal_period || ' - ' || strftime(start_date, '%B') || ' ' || year(start_date) AS period_name,
       start_date, CAST(last_day(start_date) AS DATE) AS end_date
FROM (
  SELECT t.tenant_id, CAST(y AS INTEGER) AS fiscal_year, CAST(p AS INTEGER) AS fiscal_period,
         CAST(make_date(y, 1, 1) + to_months(p - 1) AS DATE) AS start_date
  FROM {_TENANTS} t, unnest([{_YEARS}]) u(y), range(1, 13) r(p)
)
"""

PERIOD_STATUS_LOOKUP_SQL = f"""
SELECT t.tenant_id, CAST(y AS INTEGER) AS fiscal_year, CAST(p AS INTEGER) AS fiscal_period,
       coalesce(s.status, 'open') AS status, s.closed_by, s.closed_at
FROM {_TENANTS} t CROSS JOIN unnest([{_YEARS}]) u(y) CROSS JOIN range(1, 13) r(p)
LEFT JOIN (SELECT DISTINCT * FROM period_status) s
  ON s.tenant_id = t.tenant_id AND s.fiscal_year = y AND s.fiscal_period = p
"""

PERIOD_LISTING_SQL = """
SELECT tenant_id, CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY fiscal_year DESC, fiscal_period DESC) AS INTEGER)
         AS rank, fiscal_year, fiscal_period, status, closed_by, closed_at
FROM (SELECT DISTINCT ON (tenant_id, fiscal_year, fiscal_period) * FROM period_status)
"""

TABLE_ROW_COUNTS_SQL = _with(f"""
, counts AS (
  SELECT tenant_id, 'gl_entry' AS table_name, count(*) AS n FROM gl GROUP BY 1
  UNION ALL SELECT tenant_id, 'trial_balance', count(*) FROM tb GROUP BY 1
  UNION ALL SELECT tenant_id, 'chart_of_accounts', count(*) FROM coa GROUP BY 1
  UNION ALL SELECT tenant_id, 'ap_invoice', count(*) FROM ap GROUP BY 1
  UNION ALL SELECT tenant_id, 'ar_invoice', count(*) FROM ar GROUP BY 1
  UNION ALL SELECT tenant_id, 'vendor', count(*) FROM vendor GROUP BY 1
  UNION ALL SELECT tenant_id, 'customer', count(*) FROM customer GROUP BY 1
), full_grid AS (
  SELECT t.tenant_id, n.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
  FROM {_TENANTS} t
  CROSS JOIN (VALUES ('gl_entry'), ('trial_balance'), ('chart_of_accounts'), ('ap_invoice'), ('ar_invoice'), ('vendor'),
                     ('customer')) n(table_name)
  LEFT JOIN counts c ON c.tenant_id = t.tenant_id AND c.table_name = n.table_name
)
SELECT * FROM full_grid
UNION ALL SELECT tenant_id, 'total', CAST(sum(rows) AS BIGINT) FROM full_grid GROUP BY tenant_id
""", "gl", "tb", "coa", "ap", "ar", "vendor", "customer").replace("\n, counts AS", ", counts AS", 1)

WINDOWED_GL_EXTRACT_SQL = _with(f"""
SELECT tenant_id, connection_id, external_id, CAST(floor((posting_date - ({AS_OF_DATE} - 360)) / 30) AS INTEGER)
         AS window_index, posting_date
FROM gl WHERE posting_date >= {AS_OF_DATE} - 360 AND posting_date < {AS_OF_DATE}
""", "gl")

GL_DRILLDOWN_PAGE_SQL = _with("""
SELECT row_number, tenant_id, connection_id, external_id, posting_date, document_number, description, account_number,
       debit_amount, credit_amount, dimension_1, total_count
FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY posting_date DESC NULLS LAST, tenant_id, connection_id, external_id) AS BIGINT)
           AS row_number, CAST(count(*) OVER () AS BIGINT) AS total_count
  FROM gl
) WHERE row_number <= 100
""", "gl")

INVOICE_BROWSE_SQL = _with("""
SELECT row_number, tenant_id, connection_id, external_id, vendor_code AS party_code, invoice_number, due_date, balance,
       status, total_count
FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY due_date DESC NULLS LAST, tenant_id, connection_id, external_id) AS BIGINT)
           AS row_number, CAST(count(*) OVER () AS BIGINT) AS total_count
  FROM ap
) WHERE row_number <= 100
""", "ap")

UNBALANCED_JOURNALS_SQL = _with("""
SELECT tenant_id, connection_id, document_number, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(debit_amount) AS DECIMAL(28,2)) AS total_debit, CAST(sum(credit_amount) AS DECIMAL(28,2)) AS total_credit,
       CAST(sum(debit_amount) - sum(credit_amount) AS DECIMAL(28,2)) AS difference
FROM gl WHERE document_number <> '' GROUP BY 1, 2, 3 HAVING abs(sum(debit_amount) - sum(credit_amount)) >= 0.01
""", "gl")

KPI_DSO_DPO_SQL = _with(f"""
SELECT y.tenant_id, y.fiscal_year,
       CASE WHEN y.rev / greatest(y.rev_days, 1) > 0
            THEN round(coalesce(r.bal, 0)::DECIMAL(38,10) / (y.rev / greatest(y.rev_days, 1)), 1)::DOUBLE ELSE 0.0 END AS dso,
       CASE WHEN y.exp / greatest(y.exp_days, 1) > 0
            THEN round(coalesce(p.bal, 0)::DECIMAL(38,10) / (y.exp / greatest(y.exp_days, 1)), 1)::DOUBLE ELSE 0.0 END AS dpo
FROM (
  SELECT g.tenant_id, g.fiscal_year,
         sum(credit_amount - debit_amount) FILTER (WHERE c.account_type = 'Revenue')::DECIMAL(38,10) AS rev,
         count(DISTINCT posting_date) FILTER (WHERE c.account_type = 'Revenue') AS rev_days,
         sum(debit_amount - credit_amount) FILTER (WHERE c.account_type = 'Expense')::DECIMAL(38,10) AS exp,
         count(DISTINCT posting_date) FILTER (WHERE c.account_type = 'Expense') AS exp_days
  FROM gl g LEFT JOIN coa c ON g.tenant_id = c.tenant_id AND g.account_number = c.account_number
  WHERE g.fiscal_year IS NOT NULL GROUP BY 1, 2
) y
LEFT JOIN (SELECT tenant_id, sum(balance) AS bal FROM ar WHERE status IN ('open', 'partial') GROUP BY 1) r
  ON y.tenant_id = r.tenant_id
LEFT JOIN (SELECT tenant_id, sum(balance) AS bal FROM ap WHERE status IN ('open', 'partial') GROUP BY 1) p
  ON y.tenant_id = p.tenant_id
""", "gl", "coa", "ar", "ap")

KPI_CURRENT_RATIO_WORKING_CAPITAL_SQL = _with(f"""
SELECT t.tenant_id, CAST(coalesce(s.ca, 0) AS DECIMAL(28,2)) AS current_assets,
       CAST(-coalesce(s.cl, 0) AS DECIMAL(28,2)) AS current_liabilities,
       CAST(coalesce(s.ca, 0) + coalesce(s.cl, 0) AS DECIMAL(28,2)) AS working_capital,
       CASE WHEN coalesce(s.cl, 0) <> 0 THEN round(coalesce(s.ca, 0)::DECIMAL(38,10) / -s.cl, 2)::DOUBLE END AS current_ratio
FROM {_TENANTS} t LEFT JOIN (
  SELECT tb.tenant_id,
         sum(ending_balance) FILTER (WHERE l.line_key IN ('cash', 'accounts_receivable', 'inventory', 'prepaid_expenses',
                                                          'other_current_assets')) AS ca,
         sum(ending_balance) FILTER (WHERE l.line_key IN ('accounts_payable', 'accrued_liabilities', 'current_debt',
                                                          'other_current_liabilities')) AS cl
  FROM tb JOIN (SELECT tenant_id, account_number, {_line_case(BS_RULES)} AS line_key FROM coa
                WHERE account_type IN ('Asset', 'Liability', 'Equity')) l
    ON tb.tenant_id = l.tenant_id AND tb.account_number = l.account_number
  GROUP BY 1
) s ON t.tenant_id = s.tenant_id
""", "tb", "coa")

CLOSE_CHECKLIST_SQL = _with(f"""
SELECT *, passed = 7 AS ready_to_close, round(passed * 100.0 / 7, 1)::DOUBLE AS readiness_pct FROM (
  SELECT *, CAST(gl_entries_exist::INT + gl_balanced::INT + no_overdue_ap::INT + no_overdue_ar::INT + data_fresh::INT
                 + period_open::INT + budget_exists::INT AS INTEGER) AS passed
  FROM (
    SELECT t.tenant_id,
           coalesce(g.n, 0) > 0 AS gl_entries_exist,
           coalesce(abs(g.diff) < 0.01, true) AS gl_balanced,
           coalesce(apo.n, 0) = 0 AS no_overdue_ap,
           coalesce(aro.n, 0) = 0 AS no_overdue_ar,
           coalesce(epoch({AS_OF_TS}) - epoch(f.last) < 86400, false) AS data_fresh,
           coalesce(ps.status, 'open') = 'open' AS period_open,
           coalesce(b.n, 0) > 0 AS budget_exists
    FROM {_TENANTS} t
    LEFT JOIN (SELECT tenant_id, count(*) AS n, sum(debit_amount) - sum(credit_amount) AS diff FROM gl
               WHERE fiscal_year = {FY} AND fiscal_period = {D.CLOSE_PERIOD} GROUP BY 1) g ON g.tenant_id = t.tenant_id
    LEFT JOIN (SELECT tenant_id, count(*) AS n FROM ap WHERE status IN ('open', 'partial') AND due_date < {AS_OF_DATE}
               GROUP BY 1) apo ON apo.tenant_id = t.tenant_id
    LEFT JOIN (SELECT tenant_id, count(*) AS n FROM ar WHERE status IN ('open', 'partial') AND due_date < {AS_OF_DATE}
               GROUP BY 1) aro ON aro.tenant_id = t.tenant_id
    LEFT JOIN (SELECT tenant_id, max(completed_at) AS last FROM sync_run WHERE status = 'complete' GROUP BY 1) f
      ON f.tenant_id = t.tenant_id
    LEFT JOIN (SELECT tenant_id, max(status) AS status FROM period_status
               WHERE fiscal_year = {FY} AND fiscal_period = {D.CLOSE_PERIOD} GROUP BY 1) ps ON ps.tenant_id = t.tenant_id
    LEFT JOIN (SELECT tenant_id, count(*) AS n FROM budget_line
               WHERE fiscal_year = {FY} AND fiscal_period = {D.CLOSE_PERIOD} GROUP BY 1) b ON b.tenant_id = t.tenant_id
  )
)
""", "gl", "ap", "ar")

GL_TB_TIEOUT_SQL = _with("""
, tb_side AS (
  SELECT tenant_id, connection_id, as_of_date, account_number, sum(total_debits) AS tb_debits,
         sum(total_credits) AS tb_credits FROM tb GROUP BY ALL
), snaps AS (SELECT DISTINCT tenant_id, connection_id, as_of_date, date_trunc('month', as_of_date) AS m FROM tb),
gl_side AS (
  SELECT s.tenant_id, s.connection_id, s.as_of_date, g.account_number, sum(g.debit_amount) AS gl_debits,
         sum(g.credit_amount) AS gl_credits
  FROM snaps s JOIN gl g ON g.tenant_id = s.tenant_id AND g.connection_id = s.connection_id
   AND date_trunc('month', g.posting_date) = s.m
  GROUP BY ALL
)
SELECT coalesce(t.tenant_id, g.tenant_id) AS tenant_id, coalesce(t.connection_id, g.connection_id) AS connection_id,
       coalesce(t.as_of_date, g.as_of_date) AS as_of_date, coalesce(t.account_number, g.account_number) AS account_number,
       CAST(coalesce(tb_debits, 0) AS DECIMAL(28,2)) AS tb_debits, CAST(coalesce(tb_credits, 0) AS DECIMAL(28,2)) AS tb_credits,
       CAST(coalesce(gl_debits, 0) AS DECIMAL(28,2)) AS gl_debits, CAST(coalesce(gl_credits, 0) AS DECIMAL(28,2)) AS gl_credits,
       CAST((coalesce(tb_debits, 0) - coalesce(tb_credits, 0)) - (coalesce(gl_debits, 0) - coalesce(gl_credits, 0))
            AS DECIMAL(28,2)) AS difference,
       abs((coalesce(tb_debits, 0) - coalesce(tb_credits, 0)) - (coalesce(gl_debits, 0) - coalesce(gl_credits, 0))) < 0.01
         AS tied
FROM tb_side t FULL JOIN gl_side g ON t.tenant_id = g.tenant_id AND t.connection_id = g.connection_id
 AND t.as_of_date = g.as_of_date AND t.account_number = g.account_number
""", "gl", "tb").replace("\n, tb_side AS", ", tb_side AS", 1)


def _reject_sql(table: str, id_expr: str) -> str:
    return f"SELECT '{table}' AS object_name, tenant_id, run_id, {id_expr} AS source_id, 'missing_id' AS reason " \
           f"FROM {table} WHERE {id_expr} = ''"


BAD_RECORD_QUARANTINE_SQL = f"""
SELECT 'raw_gl_detail' AS object_name, tenant_id, run_id, sid AS source_id,
       CASE WHEN sid = '' THEN 'missing_id' WHEN d IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM (SELECT tenant_id, run_id, {_f('RECORDNO', 'RECORDID')} AS sid, {_date(_f('BATCH_DATE', 'ENTRY_DATE'))} AS d,
             {_f('AMOUNT')} <> '' AND {_money(_f('AMOUNT'))} IS NULL AS bad_amount FROM raw_gl_detail)
WHERE sid = '' OR d IS NULL OR bad_amount
UNION ALL {_reject_sql('raw_ap_bill', _f('RECORDNO'))}
UNION ALL {_reject_sql('raw_ar_invoice', _f('RECORDNO'))}
UNION ALL {_reject_sql('raw_vendor', _f('VENDORID'))}
UNION ALL {_reject_sql('raw_customer', _f('CUSTOMERID'))}
UNION ALL {_reject_sql('raw_gl_account', _f('ACCOUNTNO'))}
"""


def _source_counts(name: str, table: str, id_expr: str | None) -> str:
    distinct = f"count(DISTINCT CASE WHEN {id_expr} <> '' THEN {id_expr} END)" if id_expr else "NULL"
    return f"SELECT tenant_id, '{name}' AS object_name, count(*) AS n, {distinct} AS d FROM {table} GROUP BY 1"


SOURCE_SCHEMA_LISTING_SQL = f"""
WITH counts AS (
  {_source_counts('GLDETAIL', 'raw_gl_detail', _f('RECORDNO', 'RECORDID'))}
  UNION ALL {_source_counts('GLACCOUNT', 'raw_gl_account', _f('ACCOUNTNO'))}
  UNION ALL {_source_counts('TRIALBALANCE', 'raw_trial_balance', None)}
  UNION ALL {_source_counts('APBILL', 'raw_ap_bill', _f('RECORDNO'))}
  UNION ALL {_source_counts('ARINVOICE', 'raw_ar_invoice', _f('RECORDNO'))}
  UNION ALL {_source_counts('VENDOR', 'raw_vendor', _f('VENDORID'))}
  UNION ALL {_source_counts('CUSTOMER', 'raw_customer', _f('CUSTOMERID'))}
)
SELECT t.tenant_id, o.object_name, o.target_table, CAST(coalesce(c.n, 0) AS BIGINT) AS landed_rows,
       CASE WHEN o.object_name = 'TRIALBALANCE' THEN NULL ELSE CAST(coalesce(c.d, 0) AS BIGINT) END AS distinct_records
FROM {_TENANTS} t
CROSS JOIN (VALUES ('GLDETAIL', 'gl_entry'), ('GLACCOUNT', 'chart_of_accounts'), ('TRIALBALANCE', 'trial_balance'),
                   ('APBILL', 'ap_invoice'), ('ARINVOICE', 'ar_invoice'), ('VENDOR', 'vendor'),
                   ('CUSTOMER', 'customer')) o(object_name, target_table)
LEFT JOIN counts c ON c.tenant_id = t.tenant_id AND c.object_name = o.object_name
"""

_CURSOR_TS = ("coalesce(try_strptime(trim({v}), '%Y-%m-%dT%H:%M:%SZ'), "
              "CASE WHEN length(trim({v})) = 10 THEN try_strptime(trim({v}), '%Y-%m-%d') END)")

CURSOR_READ_SQL = f"""
WITH own AS (
  SELECT * FROM sync_cursor WHERE connection_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant_id, connection_id, object_name
                             ORDER BY last_sync_at DESC NULLS LAST, last_value DESC NULLS LAST) = 1
), legacy AS (
  SELECT * FROM sync_cursor WHERE connection_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY tenant_id, object_name
                             ORDER BY last_sync_at DESC NULLS LAST, last_value DESC NULLS LAST) = 1
), chosen AS (
  SELECT o.tenant_id, o.connection_id, o.object_name,
         coalesce(l.last_sync_at IS NOT NULL AND (o.last_sync_at IS NULL OR l.last_sync_at > o.last_sync_at), false)
           AS from_legacy, o.last_value AS own_value, l.last_value AS legacy_value
  FROM own o LEFT JOIN legacy l ON o.tenant_id = l.tenant_id AND o.object_name = l.object_name
)
SELECT tenant_id, connection_id, object_name,
       {_CURSOR_TS.format(v="CASE WHEN from_legacy THEN legacy_value ELSE own_value END")} AS cursor_value, from_legacy
FROM chosen
"""

CONTENT_HASH_DEDUP_SQL = f"""
WITH h AS (
  SELECT tenant_id, connection_id, run_id, extracted_at,
         sha256(concat_ws(chr(31), {", ".join(f"coalesce({c}, chr(0))" for c in (
             "RECORDNO", "RECORDID", "AMOUNT", "BATCH_DATE", "ENTRY_DATE", "DOCNUMBER", "DOCUMENT", "DESCRIPTION",
             "MEMO", "ACCOUNTNO", "ACCOUNTTITLE", "CURRENCY", "DEPARTMENTID", "LOCATIONID", "CLASSID", "BOOKID",
             "MODULE", "WHENMODIFIED"))})) AS content_hash
  FROM raw_gl_detail
), m AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, connection_id, content_hash
                               ORDER BY extracted_at NULLS LAST, run_id) = 1 AS is_kept FROM h
)
SELECT tenant_id, connection_id, run_id, content_hash, is_kept,
       CASE WHEN NOT is_kept THEN 'same_content' END AS reason,
       (count(*) FILTER (WHERE NOT is_kept) OVER (PARTITION BY run_id))::DOUBLE
         / count(*) OVER (PARTITION BY run_id) AS dup_rate
FROM m
"""


_BS_DETAIL = (
    "cash", "accounts_receivable", "inventory", "prepaid_expenses", "other_current_assets",
    "property_equipment", "accumulated_depreciation", "other_fixed_assets",
    "accounts_payable", "accrued_liabilities", "current_debt", "other_current_liabilities",
    "long_term_debt", "other_lt_liabilities", "common_stock", "retained_earnings", "other_equity",
)
_TCA = "(cash + accounts_receivable + inventory + prepaid_expenses + other_current_assets)"
_TCL = "(accounts_payable + accrued_liabilities + current_debt + other_current_liabilities)"
_TL = f"({_TCL} + long_term_debt + other_lt_liabilities)"
_TE = "(common_stock + retained_earnings + other_equity)"
_BS_TOTALS = (
    ("total_current_assets", _TCA),
    ("total_assets", f"({_TCA} + property_equipment + accumulated_depreciation + other_fixed_assets)"),
    ("total_current_liabilities", _TCL),
    ("total_liabilities", _TL),
    ("total_equity", _TE),
    ("total_liabilities_equity", f"({_TL} + {_TE})"),
)
_BS_WIDE = f"""
, bsl AS (
  SELECT tenant_id, account_number, {_line_case(BS_RULES)} AS line_key FROM coa
  WHERE account_type IN ('Asset', 'Liability', 'Equity')
), per AS (
  SELECT tb.tenant_id, tb.as_of_date, bsl.line_key, sum(tb.ending_balance) AS bal
  FROM tb JOIN coa c ON tb.tenant_id = c.tenant_id AND tb.account_number = c.account_number
  LEFT JOIN bsl ON tb.tenant_id = bsl.tenant_id AND tb.account_number = bsl.account_number
  GROUP BY ALL
), wide AS (
  SELECT tenant_id, as_of_date,
         {", ".join(f"CAST(coalesce(sum(bal) FILTER (WHERE line_key = '{k}'), 0) AS DECIMAL(28,2)) AS {k}"
                    for k in _BS_DETAIL)}
  FROM per GROUP BY 1, 2
)"""

BALANCE_SHEET_STATEMENT_SQL = _with(_BS_WIDE + f"""
SELECT tenant_id, as_of_date, line_key, amount, display_amount FROM wide,
LATERAL (VALUES {", ".join(
    [f"('{k}', CAST({k} AS DECIMAL(28,2)), CAST({'-' if k == 'accumulated_depreciation' else ''}{k} AS DECIMAL(28,2)))"
     for k in _BS_DETAIL]
    + [f"('{k}', CAST({e} AS DECIMAL(28,2)), CAST({e} AS DECIMAL(28,2)))" for k, e in _BS_TOTALS])})
  AS l(line_key, amount, display_amount)
""", "tb", "coa")

BALANCE_RATIO_METRICS_SQL = _with(_BS_WIDE + f"""
SELECT tenant_id, as_of_date,
       CASE WHEN -{_TCL} <> 0 THEN {_TCA}::DOUBLE / (-{_TCL})::DOUBLE END AS current_ratio,
       CASE WHEN -{_TCL} <> 0 THEN (cash + accounts_receivable)::DOUBLE / (-{_TCL})::DOUBLE END AS quick_ratio,
       CASE WHEN -{_TCL} <> 0 THEN cash::DOUBLE / (-{_TCL})::DOUBLE END AS cash_ratio,
       CAST({_TCA} + {_TCL} AS DECIMAL(28,2)) AS working_capital,
       CASE WHEN -{_TE} <> 0 THEN -(current_debt + long_term_debt)::DOUBLE / (-{_TE})::DOUBLE END AS debt_to_equity
FROM wide
""", "tb", "coa")

_IS_WIDE = INCOME_STATEMENT_SQL.split("\nSELECT tenant_id, fiscal_year, fiscal_period, line_key, sort_order, amount FROM wide,")[0]
_IS_AMOUNT = {k: e for k, _, e in _IS_LINES}
PL_RATIO_METRICS_SQL = _IS_WIDE + f"""
SELECT tenant_id, fiscal_year, fiscal_period,
       CASE WHEN rev > 0 THEN gp::DOUBLE / rev::DOUBLE * 100 END AS gross_margin_pct,
       CASE WHEN rev > 0 THEN oi::DOUBLE / rev::DOUBLE * 100 END AS operating_margin_pct,
       CASE WHEN ie <> 0 THEN oi::DOUBLE / ie::DOUBLE END AS interest_coverage
FROM (SELECT tenant_id, fiscal_year, fiscal_period,
             CAST({_IS_AMOUNT['revenue']} AS DECIMAL(28,2)) AS rev,
             CAST({_IS_AMOUNT['gross_profit']} AS DECIMAL(28,2)) AS gp,
             CAST({_IS_AMOUNT['operating_income']} AS DECIMAL(28,2)) AS oi,
             CAST({_IS_AMOUNT['interest_expense']} AS DECIMAL(28,2)) AS ie FROM wide)
"""

_GL_RAW_FIELDS = ("RECORDNO", "RECORDID", "AMOUNT", "BATCH_DATE", "ENTRY_DATE", "DOCNUMBER", "DOCUMENT", "DESCRIPTION",
                  "MEMO", "ACCOUNTNO", "ACCOUNTTITLE", "CURRENCY", "DEPARTMENTID", "LOCATIONID", "CLASSID", "BOOKID",
                  "MODULE", "WHENMODIFIED")
_SOURCE_CHECKSUM = "sha256(concat_ws(chr(31), " + ", ".join(f"coalesce({c}, chr(0))" for c in _GL_RAW_FIELDS) + "))"

EVIDENCE_LINKS_SQL = f"""
SELECT tenant_id, connection_id, external_id, run_id, source_checksum,
       sha256(concat_ws(chr(31), tenant_id, external_id, coalesce(strftime(posting_date, '%Y-%m-%d'), ''), account_number,
                        CAST(amount AS VARCHAR))) AS contract_checksum
FROM (
  SELECT tenant_id, connection_id, run_id, extracted_at, {_SOURCE_CHECKSUM} AS source_checksum,
         {_f('RECORDNO', 'RECORDID')} AS external_id,
         {_date(_f('BATCH_DATE', 'ENTRY_DATE'))} AS posting_date,
         {_f('ACCOUNTNO')} AS account_number,
         {_money0(_f('AMOUNT'))} AS amount,
         {_MODIFIED} AS _modified
  FROM raw_gl_detail WHERE {_COMPLETE}
) t
WHERE external_id <> ''
QUALIFY row_number() OVER (PARTITION BY tenant_id, connection_id, external_id ORDER BY {_LATEST}) = 1
"""


def _change(name: str, before: str, after: str) -> str:
    return (f"SELECT tenant_id, run_id, external_id, '{name}' AS field_name, {before} AS before_value, "
            f"{after} AS after_value FROM landed WHERE ({before}) IS DISTINCT FROM ({after})")


TRANSFORMATION_LOG_SQL = f"""
WITH landed AS (
  SELECT *, {_f('RECORDNO', 'RECORDID')} AS external_id FROM raw_gl_detail
  WHERE {_COMPLETE} AND {_f('RECORDNO', 'RECORDID')} <> ''
)
{_change('posting_date', 'coalesce(BATCH_DATE, ENTRY_DATE)', "strftime(" + _date(_f('BATCH_DATE', 'ENTRY_DATE')) + ", '%Y-%m-%d')")}
UNION ALL {_change('amount', 'AMOUNT', f"CAST({_money0(_f('AMOUNT'))} AS VARCHAR)")}
UNION ALL {_change('description', 'coalesce(DESCRIPTION, MEMO)', _f('DESCRIPTION', 'MEMO'))}
UNION ALL {_change('account_number', 'ACCOUNTNO', _f('ACCOUNTNO'))}
UNION ALL {_change('currency_code', 'CURRENCY', _f('CURRENCY', empty="'USD'"))}
"""


def _batch(sql: str) -> str:
    """A contract view turned into per-run batches: all runs, versions collapsed only within a run."""
    return sql.replace(f"WHERE {_COMPLETE}", "WHERE true").replace("PARTITION BY tenant_id", "PARTITION BY run_id, tenant_id")


_CHECK_ROWS = {
    "gl_entry": ("glb", _batch(GL_ENTRY_SQL), """count(*) FILTER (WHERE posting_date IS NULL) AS nd,
        count(*) FILTER (WHERE account_number = '') AS ea, sum(debit_amount) AS d, sum(credit_amount) AS c,
        count(*) AS n, count(*) FILTER (WHERE description = '') AS ed""",
        "('gl_posting_date_not_null', 'critical', nd = 0), ('gl_account_number_not_null', 'critical', ea = 0), "
        "('gl_debit_credit_balance', 'warning', abs(d - c) < 0.01), ('gl_row_count_positive', 'critical', n > 0), "
        "('gl_description_completeness', 'warning', round((n - ed) * 100.0 / n, 1) >= 50)"),
    "trial_balance": ("tbb", _batch(TRIAL_BALANCE_SQL), """sum(total_debits) AS d, sum(total_credits) AS c,
        count(*) FILTER (WHERE account_number = '') AS ea""",
        "('tb_debit_credit_balance', 'critical', abs(d - c) < 0.01), ('tb_account_number_not_null', 'critical', ea = 0)"),
    "ap_invoice": ("apb", _batch(AP_INVOICE_SQL), """count(*) FILTER (WHERE vendor_code = '') AS ep,
        count(*) FILTER (WHERE status NOT IN ('open', 'partial', 'paid', 'void')) AS bs,
        count(*) FILTER (WHERE abs(balance - (total_amount - paid_amount)) > 0.01) AS inc""",
        "('ap_vendor_code_not_null', 'critical', ep = 0), ('ap_valid_status_enum', 'warning', bs = 0), "
        "('ap_balance_consistency', 'warning', inc = 0)"),
    "ar_invoice": ("arb", _batch(AR_INVOICE_SQL), """count(*) FILTER (WHERE customer_code = '') AS ep,
        count(*) FILTER (WHERE status NOT IN ('open', 'partial', 'paid', 'void')) AS bs""",
        "('ar_customer_code_not_null', 'critical', ep = 0), ('ar_valid_status_enum', 'warning', bs = 0)"),
    "chart_of_accounts": ("coab", _batch(COA_SQL), "count(*) FILTER (WHERE account_type = '') AS et",
                          "('coa_account_type_not_null', 'critical', et = 0)"),
    "vendor": ("vb", _batch(VENDOR_SQL), "count(*) FILTER (WHERE vendor_name = '') AS en",
               "('vendor_name_completeness', 'warning', en = 0)"),
    "customer": ("cb", _batch(CUSTOMER_SQL), "count(*) FILTER (WHERE customer_name = '') AS en",
                 "('customer_name_completeness', 'warning', en = 0)"),
}

_CHECKS_CTE = "WITH " + ",\n".join(f"{alias} AS ({sql})" for alias, sql, _, _ in _CHECK_ROWS.values()) + ",\n" + \
    "results AS (\n" + "\nUNION ALL\n".join(
        f"SELECT run_id, tenant_id, '{obj}' AS object_name, check_name, severity, coalesce(passed, false) AS passed "
        f"FROM (SELECT run_id, tenant_id, {aggs} FROM {alias} GROUP BY 1, 2) a, "
        f"LATERAL (VALUES {rows}) v(check_name, severity, passed)"
        for obj, (alias, _, aggs, rows) in _CHECK_ROWS.items()) + "\n)"

_LANDED_RUNS = " UNION ".join(
    f"SELECT run_id, tenant_id FROM {t}" for t in (
        "raw_gl_detail", "raw_gl_account", "raw_trial_balance", "raw_ap_bill", "raw_ar_invoice", "raw_vendor",
        "raw_customer"))

RUN_QUALITY_CHECKS_SQL = _CHECKS_CTE + "\nSELECT run_id, tenant_id, object_name, check_name, severity, passed FROM results"

_SUMMARY = f"""
, summary AS (
  SELECT l.run_id, l.tenant_id, CAST(coalesce(r.total, 0) AS INTEGER) AS total_checks,
         CAST(coalesce(r.passed, 0) AS INTEGER) AS passed,
         CAST(coalesce(r.total, 0) - coalesce(r.passed, 0) AS INTEGER) AS failed,
         CAST(coalesce(r.crit, 0) AS INTEGER) AS critical_failures,
         CASE WHEN coalesce(r.total, 0) > 0 THEN round(r.passed::DECIMAL(20,0) / r.total::DECIMAL(20,0), 4)::DOUBLE
              ELSE 1.0 END AS pass_rate
  FROM ({_LANDED_RUNS}) l
  LEFT JOIN (SELECT run_id, count(*) AS total, count(*) FILTER (WHERE passed) AS passed,
                    count(*) FILTER (WHERE NOT passed AND severity = 'critical') AS crit
             FROM results GROUP BY 1) r ON l.run_id = r.run_id
)"""

RUN_CHECK_SUMMARY_SQL = _CHECKS_CTE + _SUMMARY + "\nSELECT * FROM summary"

QUARANTINE_DECISION_SQL = _CHECKS_CTE + _SUMMARY + """
SELECT run_id, tenant_id, critical_failures > 0 OR pass_rate < 0.90 AS quarantined,
       CASE WHEN critical_failures > 0 OR pass_rate < 0.90 THEN concat_ws('; ',
         CASE WHEN critical_failures > 0 THEN critical_failures || ' critical quality failure(s)' END,
         CASE WHEN pass_rate < 0.90 THEN 'pass rate ' || printf('%.1f', round(pass_rate * 100, 1)) || '% below 90% threshold' END)
       END AS reason
FROM summary
"""


REFERENCE_SQL: dict[str, str] = {
    "gl_entry_normalise": GL_ENTRY_SQL,
    "coa_normalise": COA_SQL,
    "trial_balance_normalise": TRIAL_BALANCE_SQL,
    "ap_invoice_normalise": AP_INVOICE_SQL,
    "ar_invoice_normalise": AR_INVOICE_SQL,
    "vendor_normalise": VENDOR_SQL,
    "customer_normalise": CUSTOMER_SQL,
    "account_classification_pl": ACCOUNT_CLASSIFICATION_PL_SQL,
    "account_classification_bs": ACCOUNT_CLASSIFICATION_BS_SQL,
    "ar_aging": AR_AGING_SQL,
    "ap_aging": AP_AGING_SQL,
    "ar_top_customers": AR_TOP_CUSTOMERS_SQL,
    "budget_variance": BUDGET_VARIANCE_SQL,
    "budget_variance_summary": BUDGET_VARIANCE_SUMMARY_SQL,
    "top_flagged_variances": TOP_FLAGGED_VARIANCES_SQL,
    "profitability_by_dimension": PROFITABILITY_BY_DIMENSION_SQL,
    "profitability_summary": PROFITABILITY_SUMMARY_SQL,
    "income_statement": INCOME_STATEMENT_SQL,
    "balance_sheet_by_type": BALANCE_SHEET_BY_TYPE_SQL,
    "run_status_counts": RUN_STATUS_COUNTS_SQL,
    "stale_run_cleanup": STALE_RUN_CLEANUP_SQL,
    "run_listing": RUN_LISTING_SQL,
    "event_log_query": EVENT_LOG_QUERY_SQL,
    "stale_data_alert": STALE_DATA_ALERT_SQL,
    "object_freshness": OBJECT_FRESHNESS_SQL,
    "fiscal_calendar": FISCAL_CALENDAR_SQL,
    "period_status_lookup": PERIOD_STATUS_LOOKUP_SQL,
    "period_listing": PERIOD_LISTING_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "windowed_gl_extract": WINDOWED_GL_EXTRACT_SQL,
    "gl_drilldown_page": GL_DRILLDOWN_PAGE_SQL,
    "invoice_browse": INVOICE_BROWSE_SQL,
    "unbalanced_journals": UNBALANCED_JOURNALS_SQL,
    "close_checklist": CLOSE_CHECKLIST_SQL,
    "bad_record_quarantine": BAD_RECORD_QUARANTINE_SQL,
    "source_schema_listing": SOURCE_SCHEMA_LISTING_SQL,
    "cursor_read": CURSOR_READ_SQL,
    "balance_sheet_statement": BALANCE_SHEET_STATEMENT_SQL,
    "balance_ratio_metrics": BALANCE_RATIO_METRICS_SQL,
    "pl_ratio_metrics": PL_RATIO_METRICS_SQL,
}
