"""Byte-pair encoding and decoding with a public vocabulary file.

The words of a batch are merged together, as arrays.  Rounds of merges grow with
a word's length, so long words go another way: an index maps every pair that the
vocabulary can merge to all its positions; the pair of the lowest rank is taken
from a heap, merged at all its positions, and the neighbouring pairs that this
creates enter the index.  What stood between two spaces before is remembered.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ledgerflow.llm.arrow import add_columns, list_array
from ledgerflow.llm.byte_bpe import CHARACTERS_KEPT, SHORT_WORD, PairRanks, byte_characters
from ledgerflow.llm.words import BLOCK_BYTES

WORD_END = "</w>"


class Vocabulary:
    """Tokens, merges and split pattern of a tokenizer file whose words end in ``</w>``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (max(chain(ids.values(), special.values())) + 1)
        for name, number in chain(ids.items(), special.items()):
            self.names[number] = name
        characters = byte_characters()
        self.inner = [ids[characters[b]] for b in range(256)]
        self.final = [ids[characters[b] + WORD_END] for b in range(256)]
        self.merges = []
        for pair in spec["model"]["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.append((ids[left], ids[right], ids[left + right]))
        self.rank_of = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        self.special = special
        self.pattern = next(t["pattern"]["Regex"] for t in spec["pre_tokenizer"]["pretokenizers"]
                            if t["type"] == "Split")

    def encode_long_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word, in a time that hardly depends on how the bytes are spread over words."""
        rank_of = self.rank_of
        symbols: list[int] = []
        starts = []
        for data in words:
            starts.append(len(symbols))
            symbols.extend([self.inner[b] for b in data[:-1]])
            symbols.append(self.final[data[-1]])
        end = len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end))
        positions: dict[int, list[int]] = {}
        # No merge has a word end on its left, so pairs across two words are never found.
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            rank = rank_of.get(pair)
            if rank is not None:
                positions.setdefault(rank, []).append(at)
        active = list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            for at in sorted(positions.pop(rank)):
                second = after[at]
                if symbols[at] != left or second == end or symbols[second] != right:
                    continue
                symbols[at], symbols[second] = merged, -1
                third = after[at] = after[second]
                before[third] = at
                neighbours = []
                if before[at] >= 0:
                    neighbours.append((before[at], (symbols[before[at]], merged)))
                if third < end:
                    neighbours.append((at, (merged, symbols[third])))
                for place, pair in neighbours:
                    new = rank_of.get(pair)
                    if new is None:
                        continue
                    if new in positions:
                        positions[new].append(place)
                    else:
                        positions[new] = [place]
                        heapq.heappush(active, new)
        return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(starts, starts[1:] + [end])]


def normalise(text: str) -> str:
    """Composed characters in lower case, each character by itself (a final sigma is a sigma)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Encoder:
    """Encodes texts, and remembers what it has met between two spaces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pairs = PairRanks([(a, b, rank, vocabulary.merges[rank][2]) for (a, b), rank in vocabulary.rank_of.items()])
        self.inner, self.final = np.array(vocabulary.inner), np.array(vocabulary.final)
        self.find = regex.compile(vocabulary.pattern).findall
        self.split = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def words_of(self, part: str) -> list[str]:
        """The words and special tokens of a part of a text."""
        if not any(mark in part for mark in self.vocabulary.special):
            return self.find(normalise(part))
        parts = self.split(part)  # every second one is a special token
        return [w for i, own in enumerate(parts) for w in ([own] if i % 2 else self.find(normalise(own)))]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, one after another, and the number of each id's word."""
        special = self.vocabulary.special
        data = [b"" if word in special else word.encode("utf-8", "replace") for word in words]
        long = [i for i, word in enumerate(data) if len(word) > SHORT_WORD]
        ready = dict(zip(long, self.vocabulary.encode_long_words([data[i] for i in long])))
        ready |= {i: [special[word]] for i, word in enumerate(words) if word in special}
        short = [b"" if i in ready else word for i, word in enumerate(data)]
        sizes = np.array([*map(len, short)], np.int64)
        letters = np.frombuffer(b"".join(short), np.uint8)
        tokens = self.inner[letters]
        last = np.cumsum(sizes)[sizes > 0] - 1
        tokens[last] = self.final[letters[last]]
        done = [self.pairs.merge(tokens, np.repeat(np.arange(len(words)), sizes)),
                *((np.full(len(ids), i), np.array(ids, np.int64)) for i, ids in ready.items())]
        owner, tokens = map(np.concatenate, zip(*done))
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def encode_texts(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of whole texts; null is an empty text."""
        split = [text.split(" ") if text else [] for text in texts]  # no word or special token has a space
        if self.characters > CHARACTERS_KEPT:
            self.known.clear()
            self.characters = 0
        new = [*set().union(*split).difference(self.known)]
        self.characters += sum(map(len, new))
        words = [self.words_of(part) for part in new]
        distinct = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        ids, owner = self.encode_words([*distinct])
        data = ids.astype(np.int32).tobytes()
        ends = (4 * np.searchsorted(owner, np.arange(len(distinct) + 1))).tolist()
        tokens = [data[a:b] for a, b in pairwise(ends)]
        self.known.update(zip(new, (b"".join([tokens[distinct[word]] for word in own]) for own in words)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in split]


def encode(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as array<int> column ``ids``.

    A null or empty text, or one of white space only, has an empty array.
    Strings of special tokens inside a text become those tokens.  No start or
    end token is added, and nothing is cut or padded.
    """
    shared = df.sparkSession.sparkContext.broadcast(Encoder(Vocabulary(vocabulary_path)))  # bounded by the vocabulary

    def start():
        encoder = shared.value  # the tasks of a worker share what it remembers

        def compute(batch: pa.RecordBatch) -> list:
            return [list_array(encoder.encode_texts(batch.column(text).to_pylist()))]

        return compute

    return add_columns(df, f"`{ids}` array<int>", start, batch_bytes=BLOCK_BYTES)


def decode(df: DataFrame, vocabulary_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text of every id array: its tokens as the vocabulary writes them, joined by one space.

    A null or empty array decodes to an empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path).names)  # bounded by the vocabulary

    def start():
        names = pa.array(shared.value)

        def compute(batch: pa.RecordBatch) -> list:
            column = batch.column(ids)
            tokens = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))]).astype(np.int32)),
                names.take(column.flatten()))
            return [pc.binary_join(tokens, " ")]

        return compute

    return add_columns(df, f"`{decoded}` string", start)
