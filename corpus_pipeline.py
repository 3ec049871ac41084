"""Pipeline from raw documents to token ids for training a language model.

Each stage takes (spark, docs, data_root) and returns a DataFrame; its result
is written as Parquet and read again as the input of the next stage.  All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontaminate, language_id, line_dedup, ngram_join
from ledgerflow.llm.queries import PIECE_VOCABULARY, WORD_VOCABULARY, table, vocabulary
from ledgerflow.llm.tables import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Set each document's language from its text; documents without letters go."""
    model = language_id.fit(docs, language_id.sentencepiece_pieces(vocabulary(PIECE_VOCABULARY)))
    found = language_id.identify(docs, model, language="_lang", score="_score")
    known = found.filter(F.col("_lang") != language_id.UNDETERMINED)
    return known.withColumn("lang", F.col("_lang")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Remove lines that many sites share; documents made of nothing else go."""
    return line_dedup.without_widespread_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each(docs).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents that mostly consist of them go."""
    found = decontaminate.find_passages(docs, table(spark, data_root, "benchmark"), passages="_passages")
    return decontaminate.remove_passages(found, passages="_passages").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Token ids of every remaining document."""
    encoded = bpe.encode(docs.select("doc_id", "text"), vocabulary(WORD_VOCABULARY))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_passages),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_root), name.replace(" ", "-"))
    return docs
