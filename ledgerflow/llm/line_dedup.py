"""Remove lines that many sites share, such as notices, menus and licence texts.

The spread of a line is the number of distinct sites it appears on.  It is
estimated with one HyperLogLog sketch per line hash; sketches merge in the
aggregation.  Lines whose estimate lies near the threshold are counted exactly.
Long lines hardly agree by chance, so few sites are enough for them; very
short lines often do and need more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import saved

SPACE = "\t\n\x0b\f\r"
#: log2 of a sketch's registers, and three standard errors of its estimate.
SKETCH_BITS = 12
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: UTF-8 bytes from which a line is long, and below which it is very short.
LONG_LINE = 100
SHORT_LINE = 12


def _lines(docs: DataFrame, doc_id: str, text: str, site: str, min_sites: int, min_sites_long: int) -> DataFrame:
    """(id, site, place, line, enough) for every line that is not blank.

    ``line`` hashes the trimmed lower-case text; ``enough`` is the number of sites that make it widespread.
    """
    # A sketch ignores empty strings, so every name gets a first character.
    named = F.concat(F.lit("="), F.coalesce(F.col(site), F.lit("")))
    # Replacing in the whole text costs one search per character of white space; translate looks up every letter.
    plain = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SPACE.replace("\n", ""), F.lower(text))
    lines = docs.select(F.col(doc_id).alias("id"), named.alias("site"),
                        F.posexplode(F.split(plain, "\n")).alias("place", "line"))
    line = F.trim("line")
    size = F.octet_length(line)
    enough = F.when(size >= LONG_LINE, min_sites_long).when(size < SHORT_LINE, 2 * min_sites).otherwise(min_sites)
    return lines.filter(size > 0).select(
        "id", "site", "place", F.xxhash64(line).alias("line"), enough.alias("enough"))


def widespread_lines(lines: DataFrame) -> DataFrame:
    """(line, id, place): hash and first place of every line found on ``enough`` distinct sites.

    ``lines`` has columns line, site, id, place and enough, which is equal for equal lines.
    """
    spread = saved(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
            F.min(F.struct("id", "place")).alias("first"), F.min("enough").alias("enough"))
        .filter(F.col("sites") >= F.col("enough") * (1 - SKETCH_ERROR) - 0.5), "line-spread")
    near = F.col("sites") <= F.col("enough") * (1 + SKETCH_ERROR) + 0.5
    exact = (lines.join(spread.filter(near).select("line"), "line", "left_semi")
             .groupBy("line").agg(F.count_distinct("site").alias("exact"), F.min("enough").alias("enough"))
             .filter("exact >= enough"))
    sure = spread.filter(~near).unionByName(spread.join(exact, "line", "left_semi"))
    return sure.select("line", "first.id", "first.place")


def remove_widespread_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                            min_sites: int = 10, min_sites_long: int = 3, removed: str = "lines_removed") -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share, and the number removed from each.

    For lines of at least ``LONG_LINE`` bytes ``min_sites_long`` sites are
    enough, and lines under ``SHORT_LINE`` bytes need twice ``min_sites``.
    Blank lines stay.  The first occurrence of a line (smallest id, then place)
    stays, so no text vanishes from the corpus.  Lines are compared trimmed and
    in lower case.  Rows without a site count as one site.  A null text stays
    null; a text of which every line goes is empty.  Ids must be distinct.
    """
    lines = saved(_lines(docs, doc_id, text, site, min_sites, min_sites_long), "lines")
    wide = saved(widespread_lines(lines), "widespread-lines")
    # A line that very many documents share is a hot key on one side only, which adaptive skew joins split.
    places = (lines.join(wide.select("line", F.col("id").alias("first_id"), F.col("place").alias("first_place")), "line")
              .filter("id != first_id or place != first_place")
              .groupBy("id").agg(F.collect_list("place").alias("_places")))
    places = places.withColumnRenamed("id", "_id")
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_places", i))
    whole = docs.drop(removed).join(places, F.col(doc_id) == F.col("_id"), "left")
    return whole.select(
        *[F.when(F.col("_places").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text)
          if c == text else F.col(c) for c in docs.columns if c != removed],
        F.coalesce(F.size("_places"), F.lit(0)).alias(removed))


def without_widespread_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             site: str = "source") -> DataFrame:
    """``docs`` with widespread lines removed; documents of which nothing is left are dropped."""
    cleaned = remove_widespread_lines(docs, doc_id, text, site, removed="_removed")
    blank = F.length(F.trim(F.translate(text, SPACE, " " * len(SPACE)))) == 0
    return cleaned.filter(~((F.col("_removed") > 0) & blank)).drop("_removed")
