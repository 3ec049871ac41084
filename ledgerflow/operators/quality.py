"""Data-quality checks of every run's batch, all runs at once.

A run's batch of an object is its landed rows normalised and collapsed only
within the run.  Each object's checks are one grouped aggregate by run over
its batch (a partial hash aggregate, whatever the run's size); the results
are stacked into one long table of (run, object, check, severity, passed).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import normalise as N

VALID_STATUSES = ("open", "partial", "paid", "void")


def _rounded_share(part: Column, total: Column, scale: int) -> Column:
    return F.round(part.cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), scale)


def _one_if(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def _checks_gl() -> tuple[dict[str, Column], list]:
    return {
        "null_dates": _one_if(F.col("posting_date").isNull()),
        "empty_accounts": _one_if(F.col("account_number") == ""),
        "debits": F.col("debit_amount"),
        "credits": F.col("credit_amount"),
        "empty_desc": _one_if(F.col("description") == ""),
    }, [
        ("gl_posting_date_not_null", "critical", F.col("null_dates") == 0),
        ("gl_account_number_not_null", "critical", F.col("empty_accounts") == 0),
        ("gl_debit_credit_balance", "warning", F.abs(F.col("debits") - F.col("credits")) < F.lit(0.01)),
        ("gl_row_count_positive", "critical", F.col("rows") > 0),
        ("gl_description_completeness", "warning",
         _rounded_share(F.col("rows") - F.col("empty_desc"), F.col("rows"), 1) >= 50),
    ]


def _checks_tb() -> tuple[dict[str, Column], list]:
    return {
        "debits": F.col("total_debits"),
        "credits": F.col("total_credits"),
        "empty_accounts": _one_if(F.col("account_number") == ""),
    }, [
        ("tb_debit_credit_balance", "critical", F.abs(F.col("debits") - F.col("credits")) < F.lit(0.01)),
        ("tb_account_number_not_null", "critical", F.col("empty_accounts") == 0),
    ]


def _checks_invoice(prefix: str, party: str) -> tuple[dict[str, Column], list]:
    measures = {
        "empty_party": _one_if(F.col(f"{party}_code") == ""),
        "bad_status": _one_if(~F.col("status").isin(*VALID_STATUSES)),
    }
    checks = [
        (f"{prefix}_{party}_code_not_null", "critical", F.col("empty_party") == 0),
        (f"{prefix}_valid_status_enum", "warning", F.col("bad_status") == 0),
    ]
    if prefix == "ap":
        measures["inconsistent"] = _one_if(
            F.abs(F.col("balance") - (F.col("total_amount") - F.col("paid_amount"))) > F.lit(0.01))
        checks.append(("ap_balance_consistency", "warning", F.col("inconsistent") == 0))
    return measures, checks


def _checks_coa() -> tuple[dict[str, Column], list]:
    return {"empty_type": _one_if(F.col("account_type") == "")}, [
        ("coa_account_type_not_null", "critical", F.col("empty_type") == 0)]


def _checks_party(party: str) -> tuple[dict[str, Column], list]:
    return {"empty_name": _one_if(F.col(f"{party}_name") == "")}, [
        (f"{party}_name_completeness", "warning", F.col("empty_name") == 0)]


# Contract table -> its raw table and its checks: what each record adds to its run's sums, and conditions on the sums.
CHECKS = {
    "gl_entry": ("raw_gl_detail", _checks_gl),
    "trial_balance": ("raw_trial_balance", _checks_tb),
    "ap_invoice": ("raw_ap_bill", lambda: _checks_invoice("ap", "vendor")),
    "ar_invoice": ("raw_ar_invoice", lambda: _checks_invoice("ar", "customer")),
    "chart_of_accounts": ("raw_gl_account", _checks_coa),
    "vendor": ("raw_vendor", lambda: _checks_party("vendor")),
    "customer": ("raw_customer", lambda: _checks_party("customer")),
}


def measures(obj: str) -> dict[str, Column]:
    """What one normalised record of ``obj`` adds to the sums of its run, by name; ``rows`` comes first."""
    return {"rows": F.lit(1), **CHECKS[obj][1]()[0]}


def judge(sums: DataFrame, obj: str) -> DataFrame:
    """One row per (run, check) from the summed measures of every run's batch of ``obj``."""
    rows = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                 F.coalesce(cond, F.lit(False)).alias("passed"))
        for name, sev, cond in CHECKS[obj][1]()[1]
    ])
    return sums.select("run_id", "tenant_id", F.lit(obj).alias("object_name"), F.inline(rows))


def run_checks(raw: dict[str, DataFrame], batches: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per (run, check) over every run with a non-empty batch of the check's object.

    ``raw`` maps raw table names to landed rows; ``batches`` may pass already
    normalised batches by contract table name instead.
    """
    parts = []
    for obj, (raw_table, _) in CHECKS.items():
        batch = (batches or {}).get(obj)
        if batch is None:
            batch = N.NORMALISERS[raw_table].batches(raw[raw_table])
        sums = batch.groupBy("run_id", "tenant_id").agg(*[F.sum(c).alias(name) for name, c in measures(obj).items()])
        parts.append(judge(sums, obj))
    return reduce(DataFrame.unionByName, parts)


def landed_runs(raw: dict[str, DataFrame]) -> DataFrame:
    """Every (run_id, tenant_id) that landed at least one raw row."""
    parts = [df.select("run_id", "tenant_id") for df in raw.values()]
    return reduce(DataFrame.unionByName, parts).distinct()


def _share(cond: Column) -> Column:
    """Percent of the run's checks under ``cond`` that passed; 100 when there are none."""
    n = F.count_if(cond)
    p = F.count_if(cond & F.col("passed"))
    return F.when(n > 0, p.cast("double") / n * 100).otherwise(F.lit(100.0))


def run_stats(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Per landed run, in one aggregate over the check results: the summary and the score inputs.

    Summary: totals, failures, critical failures and pass rate (1.0 for a run
    without checks).  Score inputs: critical checks run and passed, and the
    pass shares of completeness, consistency and non-critical checks.
    """
    name = F.col("check_name")
    crit = F.col("severity") == "critical"
    per = results.groupBy("run_id").agg(
        F.count("*").alias("_total"),
        F.count_if(F.col("passed")).alias("_passed"),
        F.count_if(~F.col("passed") & crit).alias("_crit_fail"),
        F.count_if(crit).alias("_crit_n"),
        F.count_if(crit & F.col("passed")).alias("_crit_p"),
        _share(name.contains("completeness")).alias("_completeness"),
        _share(name.rlike("fk|foreign_key|enum|valid_values")).alias("_consistency"),
        _share(~crit).alias("_validity"),
    )
    j = runs.join(per, "run_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0))
    passed = F.coalesce(F.col("_passed"), F.lit(0))
    return j.select(
        "run_id", "tenant_id",
        total.cast("int").alias("total_checks"),
        passed.cast("int").alias("passed"),
        (total - passed).cast("int").alias("failed"),
        F.coalesce(F.col("_crit_fail"), F.lit(0)).cast("int").alias("critical_failures"),
        F.when(total > 0, F.round(passed.cast("decimal(20,0)") / total.cast("decimal(20,0)"), 4).cast("double"))
        .otherwise(F.lit(1.0)).alias("pass_rate"),
        F.coalesce(F.col("_crit_n"), F.lit(0)).alias("_crit_n"),
        F.coalesce(F.col("_crit_p"), F.lit(0)).alias("_crit_p"),
        F.coalesce(F.col("_completeness"), F.lit(100.0)).alias("_completeness"),
        F.coalesce(F.col("_consistency"), F.lit(100.0)).alias("_consistency"),
        F.coalesce(F.col("_validity"), F.lit(100.0)).alias("_validity"),
    )


SUMMARY_COLUMNS = ("run_id", "tenant_id", "total_checks", "passed", "failed", "critical_failures", "pass_rate")


def check_summary(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Totals, failures, critical failures and pass rate per run (1.0 for a run without checks)."""
    return run_stats(runs, results).select(*SUMMARY_COLUMNS)
