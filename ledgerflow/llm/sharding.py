"""Shards of nearly equal size by best-fit-decreasing bin packing.

Documents of one text form a group that is never divided.  A group that is
large beside a shard is packed by itself; the others are first bundled by a
hash of their text.  So the number of things to pack is bounded by the number
of shards, however many documents there are.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import saved
from ledgerflow.operators.lineage import number_within

#: Bundles for each shard; a group above this fraction of a shard is packed by itself.
BUNDLES = 256


class CapacityTree:
    """Bins ordered by remaining capacity in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self.root: list | None = None  # [key, priority, left, right]
        self.random = random.Random(11)

    def _split(self, node, key):
        """(keys below ``key``, the rest)."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            node[3] = low
            return node, high
        low, high = self._split(node[2], key)
        node[2] = high
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high

    def add(self, remaining: int, number: int) -> None:
        low, high = self._split(self.root, (remaining, number))
        node = [(remaining, number), self.random.random(), None, None]
        self.root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin of the least remaining capacity that still holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._merge(low, rest)
        return node[0]


def pack(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, largest first into the tightest bin that holds it; larger ones get bins of their own."""
    tree, bins, count = CapacityTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        remaining, number = found or (max(capacity, sizes[i]), count)
        count += found is None
        bins[i] = number
        tree.add(remaining - sizes[i], number)
    return bins


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """The packing of the smallest capacity found that needs at most ``shards`` bins."""
    low, high = max(-(-sum(sizes) // shards), 1), 2 * max(-(-sum(sizes) // shards), *sizes, 1)
    best = pack(sizes, high)
    while low < high:
        middle = (low + high) // 2
        bins = pack(sizes, middle)
        if max(bins, default=0) < shards:
            best, high = bins, middle
        else:
            low = middle + 1
    return best


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  overhead: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; null counts as an
    empty text.  Sizes of shards are nearly equal unless one group of equal
    texts is larger than a shard's share; it then fills a shard alone.
    ``slot`` numbers the documents of a shard from 0 in the order of their ids.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(
        F.col(doc_id), (F.octet_length(body) + overhead).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("_text")), "text-sizes")
    whole = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("_text").agg(F.sum("size").alias("size"))
    alone = F.col("size") * shards * BUNDLES >= whole
    bundle = F.pmod("_text", F.lit(shards * BUNDLES))
    # At most shards * BUNDLES groups are that large, and there are as many bundles: a bounded list.
    items = groups.groupBy(
        F.when(alone, F.col("_text")).alias("_large"), F.when(~alone, bundle).alias("_bundle")
    ).agg(F.sum("size").alias("size")).orderBy("_large", "_bundle").collect()
    places = list(zip(items, pack_into([r["size"] for r in items], shards)))
    spark = docs.sparkSession
    large = spark.createDataFrame([(r["_large"], b) for r, b in places if r["_large"] is not None], "_text long, _own int")
    small = spark.createDataFrame([(r["_bundle"], b) for r, b in places if r["_bundle"] is not None], "_bundle long, _shared int")
    placed = rows.withColumn("_bundle", bundle).join(F.broadcast(large), "_text", "left").join(
        F.broadcast(small), "_bundle", "left").select(
        doc_id, "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    return number_within(placed, ["shard"], [doc_id], row_col="slot", size_col="_rows").select(
        doc_id, "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
