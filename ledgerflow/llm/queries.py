"""The corpus operators applied to whole tables: one function of (spark, data_root) for each.

``data_root`` holds documents, labels, pages, benchmark and conversations as
Parquet tables.  Tokenizer files are read from ``tokenizers``, which defaults
to the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (alignment, bpe, byte_bpe, chat_format, decontaminate, html_text, language_id,
                            lexical_search, line_dedup, outliers, quality, sharding)
from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.tables import saved

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 24


def table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_root, f"{name}.parquet"))


def vocabulary(file: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], file)


def _sha256(text) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def document_languages(spark: SparkSession, data_root: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_root, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", language_id.held_out("doc_id", 5, 0))
    pieces = language_id.sentencepiece_pieces(vocabulary(PIECE_VOCABULARY, tokenizers))
    model = language_id.fit(docs.filter("not held_out"), pieces)
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_shared_lines(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document's text without the lines that many sites share, and how many lines went."""
    docs = table(spark, data_root, "documents").select("doc_id", "text", "source")
    return line_dedup.remove_widespread_lines(docs).select("doc_id", "text", "lines_removed")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted training examples of each conversation hold, read back from them.

    Digests of all turns and of the text to train on, to verify a formatted corpus against its source.
    """
    examples = chat_format.prefix_examples(turns)
    formatted = F.concat("context", F.coalesce("reply", F.lit("")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by(formatted, "example").alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
        F.sum(F.length(formatted)).cast("long").alias("formatted_chars"))
    read = whole.select("conv_id", "formatted_chars", chat_format.read_turns(F.col("whole")).alias("turns"),
                        F.array_join(F.transform("replies", lambda r: chat_format.read_reply(r["reply"])), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), _sha256(F.col("loss")).alias("loss_sha256"), "formatted_chars")


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_root, "documents").select("doc_id", "text").withColumn(
        "held_out", language_id.held_out("doc_id", 4, 2))
    labels = table(spark, data_root, "labels").select("doc_id", "quality")
    model = quality.fit(docs.filter("not held_out"), labels)
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_outliers(spark: SparkSession, data_root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = table(spark, data_root, "documents").select("doc_id", "text", "lang", "source")
    return outliers.reject_outliers(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, data_root: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(table(spark, data_root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_overlap(spark: SparkSession, data_root: str) -> DataFrame:
    """How much of every document are passages of benchmark items, and of which items."""
    found = decontaminate.find_passages(table(spark, data_root, "documents").select("doc_id", "text"),
                                        table(spark, data_root, "benchmark"))
    hit = decontaminate.covered_words()
    return found.select(
        "doc_id", "passages.n_words", hit.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
        _sha256(F.array_join("passages.items", ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_shards(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(table(spark, data_root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = vocabulary(WORD_VOCABULARY, tokenizers)
    encoded = bpe.encode(table(spark, data_root, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def _id_digests() -> Callable[[pa.RecordBatch], list]:
    """SHA-256 of each id array as little-endian unsigned 32-bit integers."""
    return lambda batch: [[sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest()
                           for row in batch.column("token_ids")]]


def best_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(table(spark, data_root, "documents"), table(spark, data_root, "benchmark"), k=50)


def document_byte_tokens(spark: SparkSession, data_root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text that they decode to."""
    path = vocabulary(BYTE_RANKS, tokenizers)
    encoded = byte_bpe.encode(table(spark, data_root, "documents").select("doc_id", "text"), path).drop("text")
    decoded = byte_bpe.decode(encoded, path).select("doc_id", "token_ids", _sha256(F.col("decoded")).alias("decoded_sha256"))
    return add_columns(decoded, "ids_sha256 string", _id_digests).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def token_alignment(spark: SparkSession, data_root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual its pairs of tokens are."""
    aligned = alignment.align(table(spark, data_root, "documents").select("doc_id", "text"),
                              vocabulary(BYTE_VOCABULARY, tokenizers), vocabulary(PIECE_VOCABULARY, tokenizers))
    aligned = saved(aligned.select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "links",
        F.when(F.col("n_left") > 0, _sha256(F.col("groups"))).otherwise("").alias("groups_sha256")), "aligned-tokens")
    counts = saved(alignment.link_counts(aligned), "token-links")
    n_links = F.size("links").cast("long")  # every group ends in the one pair of tokens that end together
    return alignment.weigh_links(aligned, counts).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "groups_sha256")
