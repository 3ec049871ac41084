"""Scorecards, evidence hashes, quarantine, gate outcome, certificates and trust columns.

Everything here works on small per-run tables (one row per run), derived
from the check results; all of it stays in Spark expressions so whole
scorecard and certificate tables are scored, signed and audited in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import hmac_sha256_hex, json_double, json_string, sorted_json
from ledgerflow.operators.ranking import top_k

# Weights of the six score dimensions, in composite order.
WEIGHTS = (
    ("accuracy", 0.35),
    ("completeness", 0.20),
    ("consistency", 0.15),
    ("validity", 0.10),
    ("uniqueness", 0.10),
    ("timeliness", 0.10),
)
CERTIFY_AT = 98.0
QUARANTINE_PASS_RATE = 0.90


def timeliness(hours: Column) -> Column:
    """100 within an hour, linear down to 80 at a day, then -5 per day to a floor of 50."""
    h = F.greatest(hours, F.lit(0.0))
    return (
        F.when(h <= 1, F.lit(100.0))
        .when(h <= 24, 100 - (h - 1) * 20.0 / 23.0)
        .otherwise(F.greatest(80 - 5 * F.least((h - 24) / 24.0, F.lit(6.0)), F.lit(50.0)))
    )


SCORE_COLUMNS = ("run_id", "tenant_id", "accuracy", "completeness", "consistency", "validity", "uniqueness",
                 "timeliness", "composite", "verdict")


def scorecard(stats: DataFrame, runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Six-dimension score per run with weighted composite and verdict, added to the run statistics.

    ``stats`` comes from ``quality.run_stats``; the result keeps its summary
    columns so that the quarantine decision, gate status and evidence hash
    are further columns of the same per-run frame.
    """
    j = stats.join(runs.select("run_id", "started_at"), "run_id", "left")
    hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("started_at"))) / 3.6e9
    accuracy = (
        F.when(F.col("_crit_n") > 0, F.col("_crit_p").cast("double") / F.col("_crit_n") * 100)
        .when(F.col("pass_rate") == 0, F.lit(100.0))
        .otherwise(F.col("pass_rate") * 100)
    )
    raw = {
        "accuracy": accuracy,
        "completeness": F.col("_completeness"),
        "consistency": F.col("_consistency"),
        "validity": F.col("_validity"),
        "uniqueness": F.lit(100.0),
        "timeliness": F.coalesce(timeliness(hours), F.lit(100.0)),
    }
    scored = j.withColumns({k: F.round(c, 2) for k, c in raw.items()})
    weighted = [F.round(F.col(k) * w, 2) for k, w in WEIGHTS]
    total = weighted[0]
    for c in weighted[1:]:
        total = total + c
    scored = scored.withColumn("composite", F.round(F.least(total, F.lit(100.0)), 2))
    verdict = (
        F.when((F.col("composite") >= CERTIFY_AT) & (F.col("accuracy") >= 100), "CERTIFIED")
        .when(F.col("composite") >= CERTIFY_AT, "CONDITIONAL")
        .otherwise("FAILED")
    )
    return scored.withColumn("verdict", verdict)


def evidence_hash(scored: DataFrame) -> DataFrame:
    """SHA-256 of the canonical JSON {"composite", "pass_rate", "run_id"} per run."""
    payload = sorted_json([
        ("composite", json_double("composite")),
        ("pass_rate", json_double("pass_rate")),
        ("run_id", json_string("run_id")),
    ])
    return scored.withColumn("evidence_hash", F.sha2(payload, 256))


def quarantine_decision(summary: DataFrame) -> DataFrame:
    """Quarantine on any critical failure or a pass rate below 90 percent, with the reasons."""
    return quarantine_columns(summary).select("run_id", "tenant_id", "quarantined", "reason")


def quarantine_columns(stats: DataFrame) -> DataFrame:
    """The quarantine decision and its reason as columns of a per-run frame."""
    crit = F.col("critical_failures") > 0
    low = F.col("pass_rate") < QUARANTINE_PASS_RATE
    reasons = F.concat_ws(
        "; ",
        F.when(crit, F.format_string("%d critical quality failure(s)", F.col("critical_failures"))),
        F.when(low, F.format_string("pass rate %.1f%% below 90%% threshold", F.round(F.col("pass_rate") * 100, 1))),
    )
    q = F.coalesce(crit | low, F.lit(False))
    return stats.withColumns({"quarantined": q, "reason": F.when(q, reasons)})


def gate_outcome(scored: DataFrame) -> DataFrame:
    """Gate status per run: quarantined, certified, or conditional (which includes FAILED verdicts)."""
    s = quarantine_columns(scored) if "quarantined" not in scored.columns else scored
    status = (
        F.when(F.col("quarantined"), "quarantined")
        .when(F.col("verdict") == "CERTIFIED", "certified")
        .otherwise("conditional")
    )
    return s.withColumn("gate_status", status)


def certificate_payload() -> Column:
    return sorted_json([
        ("certificate_id", json_string("certificate_id")),
        ("composite_score", json_double("composite_score")),
        ("evidence_hash", json_string("evidence_hash")),
        ("run_id", json_string("run_id")),
        ("tenant_id", json_string("tenant_id")),
        ("verdict", json_string("verdict")),
    ])


def sign_certificates(gate: DataFrame, key: bytes) -> DataFrame:
    """A signed certificate for every run the gate did not quarantine.

    ``gate`` carries gate_status, composite, verdict and evidence_hash per
    run.  The certificate id is derived from the run and its evidence hash,
    so re-issuing for unchanged evidence gives the same certificate.
    """
    base = gate.filter(F.col("gate_status") != "quarantined")
    base = base.select(
        F.concat(F.lit("cert-"), F.substring(F.sha2(F.concat_ws(":", "run_id", "evidence_hash"), 256), 1, 32))
        .alias("certificate_id"),
        "run_id", "tenant_id", F.col("composite").alias("composite_score"), "verdict", "evidence_hash",
    )
    return base.withColumn("signature", hmac_sha256_hex(certificate_payload(), key))


def verify_certificates(certificates: DataFrame, key: bytes) -> DataFrame:
    """Recompute every stored certificate's signature under ``key`` and compare."""
    return certificates.select(
        "certificate_id", "run_id",
        F.coalesce(hmac_sha256_hex(certificate_payload(), key) == F.col("signature"), F.lit(False)).alias("is_valid"),
    )


def with_released_runs(scored: DataFrame, releases: DataFrame) -> DataFrame:
    """Gate results in which the runs of ``releases`` are no longer quarantined."""
    released = releases.select("run_id", F.lit(True).alias("_released"))
    held = F.col("quarantined") & F.col("_released").isNull()
    return gate_outcome(scored.join(released, "run_id", "left").withColumn("quarantined", held).drop("_released"))


def release_quarantine(log: DataFrame, release_ids: DataFrame, approver: str, note: str,
                       release_time: dt.datetime) -> DataFrame:
    """Resolve the quarantine entries of chosen runs; other entries stay open.

    Entries already resolved keep their resolution, so releasing twice is a no-op.
    """
    chosen = release_ids.select("run_id").distinct().withColumn("_chosen", F.lit(True))
    j = log.join(chosen, "run_id", "left")
    already = F.col("resolved_at").isNotNull() if "resolved_at" in log.columns else F.lit(False)
    newly = F.coalesce(F.col("_chosen"), F.lit(False)) & ~already
    released = newly | already

    def keep(col: str, value: Column) -> Column:
        prev = F.col(col) if col in log.columns else F.lit(None)
        return F.when(newly, value).otherwise(prev)

    return j.select(
        "run_id", "tenant_id", released.alias("released"),
        keep("resolved_by", F.lit(approver)).cast("string").alias("resolved_by"),
        keep("resolved_at", F.lit(release_time).cast("timestamp")).cast("timestamp").alias("resolved_at"),
        keep("resolution_note", F.lit(note)).cast("string").alias("resolution_note"),
        F.when(released, "complete").otherwise("quarantined").alias("run_status"),
    )


def trust_columns(df: DataFrame, confidence: str = "confidence", risk: str = "risk_level") -> DataFrame:
    """Confidence level, review flag and reason; a confidence outside [0, 1] fails the job."""
    c = F.col(confidence)
    checked = F.when((c < 0) | (c > 1), F.raise_error(F.lit("confidence must be within [0, 1]"))).otherwise(c)
    level = (
        F.when(checked < 0.51, "critical").when(checked < 0.70, "low").when(checked < 0.85, "medium")
        .otherwise("high")
    )
    high_risk = F.col(risk).isin("high", "critical")
    return df.withColumns({
        "confidence_level": level,
        "review_required": (checked < 0.70) | high_risk,
        "review_reason": F.when(checked < 0.70, "low_confidence").when(high_risk, "high_risk").otherwise(""),
    })


def latest_gated_runs(outcome: DataFrame, results: DataFrame, sync_run: DataFrame, limit: int = 20) -> DataFrame:
    """Each tenant's latest gated runs with score, gate status and failed checks (warnings first)."""
    if not 1 <= int(limit) <= 100:
        raise ValueError("limit must be 1..100")
    started = sync_run.select("run_id", "started_at")
    order = (F.col("started_at").desc_nulls_last(), F.col("run_id").desc())
    latest = top_k(outcome.join(started, "run_id", "left"), ["tenant_id"], order, ["run_id"], limit)
    failed = results.filter(~F.col("passed")).groupBy("run_id").agg(
        F.collect_list(F.struct("severity", "object_name", "check_name")).alias("failed"))

    def compare(a: Column, b: Column) -> Column:
        before = (a["severity"] > b["severity"]) | ((a["severity"] == b["severity"]) & (a < b))
        return F.when(before, -1).when(a == b, 0).otherwise(1)

    names = F.transform(F.array_sort("failed", compare), lambda c: c["check_name"])
    return latest.join(failed, "run_id", "left").select(
        "tenant_id", "rank", "run_id", "started_at", "composite", "gate_status",
        F.coalesce(names, F.array().cast("array<string>")).alias("failed_checks"))
