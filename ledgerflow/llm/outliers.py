"""Quality rules: fixed limits first, then robust outlier detection on text statistics.

Documents are vectors of transformed statistics.  For every language and
source, the centre and covariance of the most compact part of the documents
are found by repeated concentration steps (minimum covariance determinant).
Documents far from the centre in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import saved

SPACE = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
FEATURES = ("word_length", "symbols", "capitals", "repeats")
#: Spread below which differences in a feature mean nothing; also keeps every covariance invertible.
FLOOR = {"word_length": 0.05, "symbols": 0.05, "capitals": 0.04, "repeats": 0.08}
#: Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.357


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol, duplicate-line and repeated-window counts of every whole text.

    Words are separated by ASCII white space.  A null text has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(F.translate(body, SPACE, " " * len(SPACE)), " "), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, " " + SPACE, "") != "")
    out = docs.withColumns({"_words": words, "_lines": lines})
    n = F.size("_words")
    windows = F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
                           i.alias("at"))))
    out = out.withColumn("_windows", F.sort_array(windows))
    # Sorted by content, a repeated window stands beside its like; its words count once however windows overlap.
    repeated = F.filter("_windows", lambda w, k: (w["h"] == F.get("_windows", k + 1)["h"])
                        | (w["h"] == F.get("_windows", k - 1)["h"]))
    out = out.withColumn("_starts", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])

    def count(characters: str) -> Column:
        return (F.length(body) - F.length(F.translate(body, characters, ""))).cast("long")

    return out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.translate(body, " " + SPACE, "")).cast("long"),
        "n_symbols": count(SYMBOLS),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_capitals": count("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    }).drop("_words", "_lines", "_windows", "_starts")


def _features(statistics: DataFrame) -> DataFrame:
    chars = F.greatest("word_chars", F.lit(1))
    words = F.greatest("n_words", F.lit(1))
    return statistics.withColumns({
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    })


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor of the covariance."""
    lower: dict[tuple[int, int], Column] = {}
    solved: list[Column] = []
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES[:i + 1]):
            rest = F.col(f"c_{b}_{a}")
            for k in range(j):
                rest = rest - lower[i, k] * lower[j, k]
            lower[i, j] = F.sqrt(rest) if i == j else rest / lower[j, j]
        rest = F.col(a) - F.col(f"m_{a}")
        for k in range(i):
            rest = rest - lower[i, k] * solved[k]
        solved.append(rest / lower[i, i])
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame, group: list[str]) -> DataFrame:
    pairs = [(b, a) for i, a in enumerate(FEATURES) for b in FEATURES[:i + 1]]
    return rows.groupBy(*group).agg(
        *[F.avg(a).alias(f"m_{a}") for a in FEATURES],
        *[(F.covar_pop(b, a) + (FLOOR[a] ** 2 if a == b else 0)).alias(f"c_{b}_{a}") for b, a in pairs])


def reject_outliers(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    min_words: int = 50, most_repeated: float = 0.5, core: float = 0.75, steps: int = 3,
                    furthest: float = 45.0, min_group: int = 200) -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than the share
    ``most_repeated`` of them in repeated windows.  Other documents are kept
    when their squared distance, scaled so that its median is that of normal
    data, is at most ``furthest``.  Sources with fewer than ``min_group`` such
    documents in a language are estimated together, and so are languages; null
    is a language or source of its own.  Statistics columns replace columns of
    ``docs`` that have their names.
    """
    group = ["_lang", "_source"]
    rows = _features(text_statistics(docs, text)).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * most_repeated))
    rows = saved(rows.withColumns({"_lang": F.coalesce(F.col(lang), F.lit("")),
                                   "_source": F.coalesce(F.col(source), F.lit(""))}).drop(text), "text-statistics")
    for level in (["_lang", "_source"], ["_lang"]):
        sizes = rows.filter("not base_failed").groupBy(*level).agg(F.count("*").alias("_n"))
        small = F.coalesce("_n", F.lit(0)) < min_group
        rows = rows.join(sizes, level, "left").withColumn(
            level[-1], F.when(small, F.lit("*")).otherwise(F.col(level[-1]))).drop("_n")
    good = rows.filter("not base_failed")
    # The first centre and spread are medians and quartile ranges, which outliers hardly move.
    quartiles = good.groupBy(*group).agg(*[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(a) for a in FEATURES])
    estimates = quartiles.select(
        *group, *[F.get(a, F.lit(1)).alias(f"m_{a}") for a in FEATURES],
        *[((F.pow((F.get(a, F.lit(2)) - F.get(a, F.lit(0))) / 1.349, F.lit(2)) + FLOOR[a] ** 2) if a == b
           else F.lit(0.0)).alias(f"c_{b}_{a}") for i, a in enumerate(FEATURES) for b in FEATURES[:i + 1]])
    for _ in range(steps):
        near = good.join(saved(estimates, "centres"), group).withColumn("_d", _distance())
        limits = near.groupBy(*group).agg(F.percentile_approx("_d", core, 1000).alias("_limit"))
        estimates = _estimates(near.join(limits, group).filter("_d <= _limit"), group)
    estimates = saved(estimates, "centres")
    medians = good.join(estimates, group).withColumn("_d", _distance()).groupBy(*group).agg(
        F.greatest(F.percentile_approx("_d", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("_scale"))
    judged = rows.join(estimates.join(medians, group), group, "left").withColumn("distance", _distance() / F.col("_scale"))
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance"]
    return judged.select(
        *[c for c in docs.columns if c not in (text, *made, "kept")], *made,
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= furthest, F.lit(False))).alias("kept"))
