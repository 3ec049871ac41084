"""Text quality by nearest-neighbour voting in a latent-semantic space.

Terms are runs of character shapes: letters, capitals and digits are folded
into one sign each, so the terms tell prose from tables, code and noise in any
language.  Labelled texts become vectors by a singular value decomposition of
their weighted term counts.  Every document is compared with all of them by
exact cosine products in blocks, and its nearest labelled texts vote.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.tables import saved
from ledgerflow.llm.words import text_blocks, utf8

TERMS = 4096
#: Documents in one block of cosine products.
BLOCK = 256

#: Sign of each byte: lower-case letters and bytes beyond ASCII, capitals, digits, blanks; others are themselves.
SHAPE = np.arange(256, dtype=np.uint64)
SHAPE[97:123] = SHAPE[128:] = 97
SHAPE[65:91] = 65
SHAPE[48:58] = 48
SHAPE[[9, 11, 12, 13]] = 32


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed three-sign terms by (text, term)."""
    data, bounds = utf8(column)
    count = len(bounds) - 1
    signs = SHAPE[data]
    if len(signs) < 3:
        return np.zeros((count, TERMS), np.float32)
    terms = (signs[:-2] * np.uint64(65537) + signs[1:-1] * np.uint64(257) + signs[2:]) * np.uint64(0x9E3779B97F4A7C15)
    owner = np.repeat(np.arange(count), np.diff(bounds))
    inside = owner[:-2] == owner[2:]
    cell = owner[:-2][inside] * TERMS + (terms[inside] >> np.uint64(52)).astype(np.int64)
    return np.bincount(cell, minlength=count * TERMS).reshape(count, TERMS).astype(np.float32)


@dataclass
class QualityModel:
    """Term weights, the latent directions, and the labelled vectors with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        latent = (np.sqrt(share) * self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Mean label of the nearest labelled texts, weighted by their similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(float) ** 8
        share = np.clip((weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1), 0, 1)
        return np.where(counts.any(axis=1), share, self.labels.mean())


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        most_texts: int = 3000, dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """Learn from at most ``most_texts`` labelled texts, drawn evenly by a hash; null labels are left out.

    ``labels`` marks documents by their ``key``.  Copies of a text with one
    label count once, so that none fills the sample.  Term counts are made on
    the executors; what reaches the driver is bounded by ``most_texts`` times
    the number of terms.
    """

    def count(batches):
        for batch in batches:
            for first, last in text_blocks(batch.column("text")):
                counts = term_counts(batch.column("text")[first:last])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.astype(np.float32).tobytes() for c in counts], pa.binary()),
                     batch.column("label")[first:last]], ["counts", "label"])

    # Labels meet hashes; whole texts move only once they are drawn.
    hashed = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("place", F.xxhash64("text"))
    marks = labels.filter(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("label"))
    places = saved(hashed.drop("text").join(marks, key).select("place", "label").distinct().orderBy("place", "label").limit(
        most_texts), "labelled-texts")
    texts = hashed.join(F.broadcast(places.select("place").distinct()), "place").groupBy("place").agg(
        F.first("text").alias("text"))
    drawn = texts.join(places, "place").orderBy("place", "label").select("text", "label")
    found = drawn.mapInArrow(count, "counts binary, label double").collect()
    counts = np.frombuffer(b"".join(r["counts"] for r in found), np.float32).reshape(-1, TERMS)
    labels = np.array([r["label"] for r in found])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = QualityModel(weights.astype(np.float32), np.eye(TERMS, 1, dtype=np.float32),
                         np.zeros((0, 1), np.float32), labels, neighbours)
    if len(counts):
        share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * model.weights
        _, vectors = np.linalg.eigh(share.T @ share if len(share) > TERMS else share @ share.T)
        top = vectors[:, ::-1][:, :dimensions]
        if len(share) <= TERMS:  # from directions over texts to directions over terms
            top = share.T @ top
            top /= np.maximum(np.linalg.norm(top, axis=0), 1e-12)
        model.directions = top.astype(np.float32)
        model.vectors = model.embed(counts)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the quality of every whole text, from 0 to 1.

    Null texts and those under three bytes have no terms and get the mean label.
    Without any labelled text every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the labelled texts that fit() takes

    def start():
        current = shared.value

        def compute(batch: pa.RecordBatch) -> list:
            column = batch.column(text)
            scores = [np.zeros(0)]
            for first, last in text_blocks(column):
                for at in range(first, last, BLOCK):
                    scores.append(current.vote(term_counts(column[at:min(at + BLOCK, last)])))
            return [pa.array(np.concatenate(scores).astype(float))]

        return compute

    return add_columns(docs, f"`{score}` double", start)
