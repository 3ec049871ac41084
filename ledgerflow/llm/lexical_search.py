"""Ranked full-text search of a set of queries over all documents.

Every document is folded into a short sketch: each of its terms has a cell, and
a cell keeps the highest impact of its terms.  One matrix product of sketches
and query weights bounds the scores of many documents for many queries from
above.  Documents are then scored exactly in descending order of their bound,
until no bound reaches the score of the last hit that a query keeps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.llm.words import ALNUM, text_blocks, word_hashes
from ledgerflow.operators.ranking import top_k

#: Queries that are sent to the tasks at once, and terms in them (a longer query goes alone).
QUERIES_AT_ONCE = 2000
TERMS_AT_ONCE = 1_000_000
#: Cells of a sketch.
CELLS = 1024
#: Documents whose sketches are held at once, and documents scored before the threshold is looked at again.
BLOCK = 1024
SCORED_AT_ONCE = 64
#: Sketch products are in single precision; bounds are raised by more than their error.
MARGIN = 1.0001


@dataclass
class Queries:
    """Queries over one ascending array of term hashes; ``of_query`` holds each query's places in it."""

    ids: list
    terms: np.ndarray
    of_query: list[np.ndarray]
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place among the terms, and whether it is one of them."""
        if not len(self.terms):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return place, self.terms[place] == hashes


def _blocks(queries: DataFrame, query_id: str, text: str, queries_at_once: int) -> Iterator[Queries]:
    ids, hashes, size = [], [], 0
    for row in queries.select(query_id, text).distinct().toLocalIterator():
        found = np.unique(word_hashes(pa.array([row[1]], pa.string()), ALNUM)[0])
        if ids and (len(ids) == queries_at_once or size + len(found) > TERMS_AT_ONCE):
            yield _numbered(ids, hashes)
            ids, hashes, size = [], [], 0
        ids.append(row[0])
        hashes.append(found)
        size += len(found)
    yield _numbered(ids, hashes)


def _numbered(ids: list, hashes: list[np.ndarray]) -> Queries:
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    return Queries(ids, terms, [np.searchsorted(terms, h) for h in hashes])


def _text_slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, last text + 1, term hashes, term offsets of the texts) for slices of bounded size."""
    column = batch.column(text)
    for first, last in text_blocks(column):
        for start in range(first, last, BLOCK):
            end = min(start + BLOCK, last)
            yield start, end, *word_hashes(column[start:end], ALNUM)


def _count(docs: DataFrame, text: str, queries: Queries) -> None:
    """Set the number of documents with a term, of all their terms, and the weights of the query terms."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)  # bounded by queries_at_once and TERMS_AT_ONCE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = shared.value
        size = len(current.terms)
        totals = np.zeros(size + 2, np.int64)  # documents by term, then all documents and all words
        for batch in batches:
            for _, _, hashes, bounds in _text_slices(batch, text):
                place, hit = current.known(hashes)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                pairs = np.unique(owner[hit] * max(size, 1) + place[hit])
                totals[:size] += np.bincount(pairs % max(size, 1), minlength=size)[:size]
                totals[size:] += np.count_nonzero(np.diff(bounds)), len(hashes)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["term", "n"])

    totals = np.zeros(len(queries.terms) + 2, np.int64)
    for row in docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    queries.documents, queries.words = int(totals[-2]), int(totals[-1])
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * int(n) + 1)))
                                for n in totals[:-2]], np.int64)


class Ranking:
    """The best documents so far of every query, within one task."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]  # scores, document ids
        self.least = np.ones(len(queries.ids), np.int64)
        self.weights = np.zeros((CELLS, len(queries.ids)), np.float32)
        for query, terms in enumerate(queries.of_query):
            np.add.at(self.weights[:, query], queries.terms[terms] % CELLS, queries.weights[terms])

    def add(self, ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> None:
        """Rank documents given by their ids, term hashes and term offsets."""
        queries = self.queries
        counted = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        terms, times = (np.concatenate(x) for x in zip(*counted))
        owner = np.repeat(np.arange(len(ids)), [len(t) for t, _ in counted])
        length = [50 + 50 * n * queries.documents // max(queries.words, 1) for n in np.diff(bounds).tolist()]
        impact = 1_000_000_000 * times // (1000 * times + 20 * np.array(length, np.int64)[owner])

        sketches = np.zeros(len(ids) * CELLS, np.float32)
        np.maximum.at(sketches, owner * CELLS + (terms % CELLS).astype(np.int64), impact.astype(np.float32))
        most = sketches.reshape(-1, CELLS) @ self.weights * np.float32(MARGIN)

        place, hit = queries.known(terms)
        size = len(queries.terms)
        keys, impact = owner[hit] * size + place[hit], impact[hit]
        for query in np.flatnonzero((most >= self.least).any(axis=0)).tolist():
            bound = most[:, query]
            order = np.flatnonzero(bound >= self.least[query])
            order = order[np.argsort(-bound[order])]
            for start in range(0, len(order), SCORED_AT_ONCE):
                if bound[order[start]] < self.least[query]:
                    break
                docs, wanted = order[start:start + SCORED_AT_ONCE], queries.of_query[query]
                pairs = docs[:, None] * size + wanted
                at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                found = np.where(keys[at] == pairs, impact[at], 0) if len(keys) else np.zeros_like(pairs)
                self._keep(query, found @ queries.weights[wanted], ids[docs])

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[query]
        scores, ids = (np.concatenate([old, new[good]]) for old, new in zip(self.best[query], (scores, ids)))
        first = np.lexsort((ids, -scores))[:self.k]
        self.best[query] = scores[first], ids[first]
        if len(first) == self.k:
            self.least[query] = scores[first[-1]]


def search(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text", queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` best documents of every query: (query id, ``rank``, document id, ``score``).

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  A term weighs more the fewer documents hold it, and counts
    less in long documents; equal scores rank by ascending id.  A query
    without terms, or whose terms are nowhere, has no hits.  Equal rows of
    ``queries`` are one query; different texts under one id are ranked each by
    itself.  Repeated documents are ranked each; one whose id is null counts
    in the statistics but is no hit.  Document ids are long.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))
    kind = queries.schema[query_id].dataType
    schema = StructType([StructField("_query", LongType()), StructField(query_id, kind), StructField(doc_id, LongType()),
                         StructField("score", LongType())])
    hits, number = None, 0
    for block in _blocks(queries, query_id, query_text, queries_at_once):
        _count(docs, "_text", block)
        shared = context.broadcast(block)  # bounded by queries_at_once and TERMS_AT_ONCE

        def rank(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            ranking = Ranking(shared.value, k)
            for batch in batches:
                batch = batch.filter(batch.column("_id").is_valid())
                ids = batch.column("_id").to_numpy()
                for first, last, hashes, bounds in _text_slices(batch, "_text"):
                    ranking.add(ids[first:last], hashes, bounds)
            for query, (scores, found) in enumerate(ranking.best):
                if len(found):
                    same = pa.array([shared.value.ids[query]] * len(found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), number + query)), same, pa.array(found), pa.array(scores)], schema.names)

        part = docs.mapInArrow(rank, schema)
        hits = part if hits is None else hits.unionByName(part)
        number += len(block.ids)
    best = top_k(hits, ["_query"], [F.desc("score"), F.asc(doc_id)], [doc_id], k)
    return best.select(query_id, "rank", doc_id, "score")
