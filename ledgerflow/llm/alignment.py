"""Alignment of a byte-level BPE vocabulary with a vocabulary of pieces over whole texts.

Both tokenizers cut the same bytes.  Where a token of each ends at one byte,
the texts' tokens fall into groups that cover equal bytes, and the two tokens
that end there are linked.  Counting the links over a corpus shows which tokens
of the vocabularies stand for each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns, list_array
from ledgerflow.llm.byte_bpe import Transducer, read_merges, split_at_spaces
from ledgerflow.llm.words import BLOCK_BYTES

#: Tokens on the left and on the right, groups, each followed by a semicolon within words, and links as 64-bit integers.
Aligned = tuple[int, int, str, bytes]
#: Characters of aligned words that a worker remembers before it starts anew.
CHARACTERS_KEPT = 1 << 20
#: Token pairs whose counts are looked up at once; more are looked up in several passes.
PAIRS_AT_ONCE = 4_000_000


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for: U+2581 is a space, ``<0xHH>`` the byte HH."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]


class Aligner:
    """Aligns texts, and remembers the words between two spaces that it has aligned."""

    def __init__(self, left: Transducer, piece_model: bytes):
        self.left = left
        self.right = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.right_bytes = piece_bytes(self.right)
        self.space = [self.right.piece_to_id("▁")]
        #: Pieces with a space behind another character may join two words; texts are then aligned whole.
        self.split = (lambda text: [text]) if any(re.search(rb"\S ", p) for p in self.right_bytes) else split_at_spaces
        #: Ids as text, followed by what comes after them: another one, the right side, the next group.
        self.size = max(*left.bytes_of, len(self.right_bytes)) + 1
        self.names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)])
        self.left_length, self.right_length = np.zeros(self.size, np.int64), np.array([*map(len, self.right_bytes)])
        self.left_length[[*left.bytes_of]] = [*map(len, left.bytes_of.values())]
        self.known: dict[str, Aligned | None] = {}
        self.characters = 0

    def _align(self, words: list[str], pieces: list[list[int]]) -> Iterator[Aligned]:
        """Align words that begin with a space and whose ``pieces`` give their bytes back."""
        left, n_left = self.left.encode_parts(words)
        right, n_right = np.fromiter(chain.from_iterable(pieces), np.int64), np.array([*map(len, pieces)], np.int64)
        # Both sides cover the same bytes, so one count of bytes runs through all words.
        _, i, j = np.intersect1d(np.cumsum(self.left_length[left]), np.cumsum(self.right_length[right]),
                                 assume_unique=True, return_indices=True)
        links = (left[i] << 32 | right[j]).tobytes()
        # A group's tokens on the left stand behind the right ones of earlier groups, and those on the right behind both.
        left_place = np.arange(len(left)) + np.repeat(np.append(0, j + 1)[:-1], np.diff(i, prepend=-1))
        right_place = np.arange(len(right)) + np.repeat(i + 1, np.diff(j, prepend=-1))
        named = np.zeros(len(left) + len(right), np.int64)
        named[left_place], named[right_place] = left, right
        named[left_place[i]] += self.size
        named[right_place[j]] += 2 * self.size
        ends = np.cumsum(np.append(0, n_left + n_right))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.names.take(pa.array(named))), "")
        link_ends = 8 * np.searchsorted(i, np.cumsum(np.append(0, n_left)))
        return zip(n_left.tolist(), n_right.tolist(), groups.to_pylist(),
                   (links[a:b] for a, b in pairwise(link_ends.tolist())))

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """Numbers of tokens, groups and links of whole texts."""
        split = [self.split(" " + text) if text else [] for text in texts]
        if self.characters > CHARACTERS_KEPT:
            self.known.clear()
            self.characters = 0
        new = [*set().union(*split).difference(self.known)]
        self.characters += sum(map(len, new))
        # The piece tokenizer puts the leading space back, but for an empty text.
        pieces = [ids or self.space for ids in self.right.encode([word[1:] for word in new], num_threads=1)]
        same = [b"".join(map(self.right_bytes.__getitem__, ids)) == word.encode("utf-8", "replace")
                for word, ids in zip(new, pieces)]
        self.known.update(dict.fromkeys(new))
        kept = [*compress(new, same)]
        self.known.update(zip(kept, self._align(kept, [*compress(pieces, same)])))
        return [self._joined([*map(self.known.__getitem__, words)]) for words in split]

    @staticmethod
    def _joined(found: list[Aligned | None]) -> Aligned:
        if not found or None in found:
            return 0, 0, "", b""
        left, right, groups, links = zip(*found)
        return sum(left), sum(right), "".join(groups)[:-1], b"".join(links)


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, text: str = "text") -> DataFrame:
    """Encode every whole text with both tokenizers and align the tokens.

    Adds ``n_left`` and ``n_right`` tokens, ``groups`` as text (``1,2|3;4|5,6``:
    ids of both sides in order) and ``links``, one array<long> value
    ``left id << 32 | right id`` for every pair of tokens that end together;
    columns of these names are replaced.  The piece tokenizer puts a space
    before a text, so the byte tokenizer gets one too.  A text that is null,
    empty, or not given back by one of the tokenizers has no tokens: zeros,
    an empty string and an empty array.
    """
    context = docs.sparkSession.sparkContext
    encoder = context.broadcast(Transducer(*read_merges(byte_vocabulary)))  # bounded by the vocabulary
    with open(piece_model, "rb") as file:
        pieces = context.broadcast(file.read())  # likewise

    def start():
        aligner = Aligner(encoder.value, pieces.value)

        def compute(batch: pa.RecordBatch) -> list:
            left, right, groups, links = zip(*aligner.align(batch.column(text).to_pylist()))
            return [[*left], [*right], [*groups], list_array([np.frombuffer(x, np.int64) for x in links])]

        return compute

    return add_columns(docs, "n_left long, n_right long, groups string, links array<long>", start,
                       batch_bytes=BLOCK_BYTES)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, count, best) over all texts; ``best`` marks the highest count of a right id, ties included."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    right = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))  # at most one row for each left id
    return counts.select("link", "count", (F.col("count") == F.max("count").over(right)).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Add to every text the sum of its links' counts (``count_sum``) and how many are a best one (``n_best``).

    ``counts`` is a stored result of ``link_counts``.  About ``pairs_at_once``
    of its rows are sent to the tasks at a time, in further passes beyond that.
    """
    context = aligned.sparkSession.sparkContext
    blocks = max(1, -(-counts.count() // pairs_at_once))
    weighed = aligned.withColumns({"count_sum": F.lit(0).cast("long"), "n_best": F.lit(0).cast("long")})
    for block in range(blocks):
        part = counts.filter(F.pmod(F.xxhash64("link"), F.lit(blocks)) == block).toArrow().sort_by("link")
        shared = context.broadcast([part[c].to_numpy() for c in ("link", "count", "best")])  # bounded by pairs_at_once

        def start(shared=shared):
            known, count, best = shared.value

            def compute(batch: pa.RecordBatch) -> list:
                links = batch.column("links")
                found = links.flatten().to_numpy()
                place = np.searchsorted(known, found)
                place[place == len(known)] = 0
                hit = known[place] == found if len(known) else np.zeros(len(found), bool)
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
                sums = []
                for name, values in (("count_sum", count), ("n_best", best)):
                    total = np.concatenate([[0], np.cumsum(np.where(hit, values[place], 0) if len(known) else hit)])
                    sums.append(batch.column(name).to_numpy() + total[ends[1:]] - total[ends[:-1]])
                return sums

            return compute

        weighed = add_columns(weighed, "count_sum long, n_best long", start, batch_bytes=BLOCK_BYTES)
    return weighed
