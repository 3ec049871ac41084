"""Byte-level BPE encoding and decoding with a public file of ranked byte strings.

The words of a batch are merged together, as arrays: in each round every word
merges its neighbours of the lowest rank, until none of them can merge.

The rounds of a word grow with its length, so long words go another way.  A
word's tokens are those in which every two neighbours would also stay as they
are if they stood alone.  That makes encoding a finite-state task: a transducer
reads one byte at a time and holds every token sequence that may still turn out
right, each with its unfinished last token.  Its states and moves are made when
first met.  Tokens on which all sequences agree are final and leave at once, so
a word is read once from left to right, however long it is.
"""

from __future__ import annotations

import base64
import codecs
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ledgerflow.llm.arrow import add_columns, list_array
from ledgerflow.llm.words import BLOCK_BYTES

#: The published pattern that splits a text into words, each of which is encoded by itself.
WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Splits texts before the spaces that follow other characters; no word goes on beyond such a place.
split_at_spaces = re.compile(r"(?<=\S)(?= )").split
#: Characters of encoded words, and moves and token pairs, that a worker remembers before it starts anew.
CHARACTERS_KEPT = 1 << 21
MOVES_KEPT = 1 << 18
#: Rank of neighbours that do not merge.
NEVER = float("inf")
UNMERGED = (1 << 31) - 1
#: Bytes up to which words are merged in rounds.
SHORT_WORD = 64


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by byte string from a file of lines ``<base64> <id>``."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(number) for token, number in (line.split() for line in file if line.strip())}


def read_merges(path: str) -> tuple[dict[bytes, int], dict[tuple[bytes, bytes], int]]:
    """Token ids by byte string, and the rank of every merge, from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {character: byte for byte, character in byte_characters().items()}
    special = {token["content"] for token in spec["added_tokens"]}
    own = {name: bytes(map(byte_of.get, name)) for name in spec["model"]["vocab"] if name not in special}
    pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"])
    merges = {(own[left], own[right]): rank for rank, (left, right) in enumerate(pairs)}
    return {token: spec["model"]["vocab"][name] for name, token in own.items()}, merges


class PairRanks:
    """The rank of every pair of tokens that merges, and the token that it becomes."""

    def __init__(self, pairs: list[tuple[int, int, int, int]]):
        """``pairs`` are (left token, right token, rank, merged token)."""
        left, right, self.rank, merged = np.array(pairs, np.int64).reshape(-1, 4).T
        self.places = pd.Index(left << 32 | right)
        self.rank = np.append(self.rank, UNMERGED)  # found at -1, the place of unknown pairs
        self.merged = np.zeros(self.rank[:-1].max(initial=-1) + 1, np.int64)
        self.merged[self.rank[:-1]] = merged

    def of(self, tokens: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the tokens ``at`` some places with the next ones of the same word."""
        after = np.minimum(at + 1, len(tokens) - 1)
        found = self.rank[self.places.get_indexer(tokens[at] << 32 | tokens[after])]
        return np.where((after > at) & (words[after] == words[at]), found, UNMERGED)

    def merge(self, tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of many words until none can merge, and return each one's word number and itself.

        The tokens of a word stay in order, but words may change places.
        """
        done = [(owner[:0], tokens[:0])]
        ranks = self.of(tokens, owner, np.arange(len(tokens)))
        while len(tokens):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            # The lowest rank of each word and its place; of equal ranks the leftmost.
            least = np.minimum.reduceat(ranks << 32 | np.arange(len(tokens)), first)
            merging = least >> 32 != UNMERGED
            at = least[merging] & 0xFFFFFFFF
            tokens[at] = self.merged[least[merging] >> 32]
            stay = np.repeat(merging, np.diff(np.append(first, len(tokens))))
            done.append((owner[~stay], tokens[~stay]))
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            tokens, owner, ranks = tokens[stay], owner[stay], ranks[stay]
            for changed in (at, np.maximum(at - 1, 0)):
                ranks[changed] = self.of(tokens, owner, changed)
        owner, tokens = map(np.concatenate, zip(*done))
        return owner, tokens


class Transducer:
    """Encodes words and texts, and remembers the words.

    With ``merges``, two parts join by the rank of their pair.  Without, they
    join by the rank of the token that they make up, and a word that is a
    token needs no merges.
    """

    def __init__(self, ranks: dict[bytes, int], merges: dict[tuple[bytes, bytes], int] | None = None):
        self.ranks = ranks
        self.merges = merges
        if merges is None:
            pairs = [(ranks[token[:i]], ranks[token[i:]], number, number) for token, number in ranks.items()
                     for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        else:
            pairs = [(ranks[a], ranks[b], rank, ranks[a + b]) for (a, b), rank in merges.items()]
        self.pairs = PairRanks(pairs)
        self.of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        self.bytes_of = {number: token for token, number in ranks.items()}
        #: The tree of all tokens' bytes: child node by 256 * node + byte, and the token that ends in a node.
        self.children: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        for token, number in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(256 * node + byte, len(self.children) + 1)
            self.ends[node] = number
        self.inner = {key >> 8 for key in self.children}
        self.steps: dict[int, list[tuple[float, bytes, bytes]]] = {}
        self.known: dict[str, bytes] = {}
        self.characters = 0
        self._restart()

    def _joint_rank(self, left: bytes, right: bytes) -> float:
        found = self.ranks.get(left + right) if self.merges is None else self.merges.get((left, right))
        return NEVER if found is None else found

    def _restart(self) -> None:
        #: Whether a token may follow another, by both ids.
        self.neighbours: dict[int, bool] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        #: Next state and final tokens by 256 * state + byte.
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.start = self._number((-1, (((), 0),)))

    def _number(self, state: tuple) -> int:
        """A state is the last final token if it still matters, or -1, and every (tokens since then, node of the unfinished one)."""
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _merges(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """How a token comes about: the rank of each merge, and the first and last part before it.

        The neighbours of the lowest joint rank merge first, the leftmost of equal ones.
        """
        steps = self.steps.get(token)
        if steps is None:
            data = self.bytes_of[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            steps = self.steps[token] = []
            while len(parts) > 1:
                ranks = [self._joint_rank(a, b) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                if ranks[at] == NEVER:
                    break
                steps.append((ranks[at], parts[0], parts[-1]))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            steps.append((NEVER, parts[0], parts[-1]))
        return steps

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` comes about, and no merge joins a part of it with a part of the token before."""
        may = self._merges(token)[-1][1] == self.bytes_of[token] and (
            before < 0 or self._stay_apart(self._merges(before), self._merges(token)))
        self.neighbours[before << 32 | token] = may
        return may

    def _stay_apart(self, left: list[tuple[float, bytes, bytes]], right: list[tuple[float, bytes, bytes]]) -> bool:
        i = j = 0
        while True:
            next_left, _, last = left[i]
            next_right, first, _ = right[j]
            joint = self._joint_rank(last, first)
            if joint < next_left and joint <= next_right and joint != NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        last, sequences = self.states[state]
        grown = []
        for tokens, node in sequences:
            node = self.children.get(256 * node + byte)
            if node is None:
                continue
            if node in self.inner:
                grown.append((tokens, node))
            token = self.ends.get(node)
            if token is not None:
                before = tokens[-1] if tokens else last
                may = self.neighbours.get(before << 32 | token)
                if self._may_follow(before, token) if may is None else may:
                    grown.append(((*tokens, token), 0))
        final = grown[0][0]
        for tokens, _ in grown:
            while final != tokens[:len(final)]:
                final = final[:-1]
        if final:
            last, agreed = final[-1], len(final)
            grown = [(tokens[agreed:], node) for tokens, node in grown]
        if all(tokens for tokens, _ in grown):
            last = -1  # no longer a neighbour of what follows
        move = self.moves[256 * state + byte] = self._number((last, tuple(grown))), final
        return move

    def encode_word(self, word: bytes) -> list[int]:
        whole = self.ranks.get(word) if self.merges is None else None
        if whole is not None:
            return [whole]
        if len(self.moves) + len(self.neighbours) > MOVES_KEPT:
            self._restart()
        state, ids, moves = self.start, [], self.moves
        for byte in word:
            state, final = moves.get(256 * state + byte) or self._move(state, byte)
            if final:
                ids += final
        return ids + next([*tokens] for tokens, node in self.states[state][1] if not node)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, one after another, and the number of each id's word."""
        ready = {i: self.encode_word(word) for i, word in enumerate(words)
                 if len(word) > SHORT_WORD or self.merges is None and word in self.ranks}
        done = [(np.full(len(ids), i), np.array(ids, np.int64)) for i, ids in ready.items() if len(ids) != 1]
        single = {i: ids[0] for i, ids in ready.items() if len(ids) == 1}
        done.append((np.array([*single], np.int64), np.array([*single.values()], np.int64)))
        short = [b"" if i in ready else word for i, word in enumerate(words)]
        tokens = self.of_byte[np.frombuffer(b"".join(short), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [*map(len, short)])
        done.append(self.pairs.merge(tokens, owner))
        owner, tokens = map(np.concatenate, zip(*done))
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of parts of texts, one after another, and how many ids each part has."""
        words = [WORD_PATTERN.findall(part) for part in parts]
        ids, word = self.encode_words([w.encode("utf-8", "replace") for found in words for w in found])
        part = np.repeat(np.arange(len(parts)), [*map(len, words)])
        return ids, np.bincount(part[word], minlength=len(parts))

    def encode_texts(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of whole texts; null is an empty text."""
        split = [split_at_spaces(text) if text else [] for text in texts]
        if self.characters > CHARACTERS_KEPT:
            self.known.clear()
            self.characters = 0
        new = [*set().union(*split).difference(self.known)]
        ids, sizes = self.encode_parts(new)
        data, ends = ids.astype(np.int32).tobytes(), [0, *(4 * np.cumsum(sizes)).tolist()]
        self.known.update(zip(new, (data[a:b] for a, b in zip(ends, ends[1:]))))
        self.characters += sum(map(len, new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in split]


def text_pieces(ids: Iterable[int], bytes_of: list[bytes]) -> Iterator[str]:
    """The text of a stream of token ids, in pieces.

    A character whose bytes lie in several tokens appears once its last byte
    is there; bytes that form no character become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for number in ids:
        piece = decoder.decode(bytes_of[number])
        if piece:
            yield piece
    yield decoder.decode(b"", final=True)


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as array<int> column ``ids``, which replaces one of that name.

    A null or empty text has an empty array.  There are no special tokens:
    their strings are ordinary text.
    """
    shared = df.sparkSession.sparkContext.broadcast(Transducer(read_ranks(ranks_path)))  # bounded by the vocabulary

    def start():
        transducer = shared.value  # the tasks of a worker share what it remembers

        def compute(batch: pa.RecordBatch) -> list:
            return [list_array(transducer.encode_texts(batch.column(text).to_pylist()))]

        return compute

    return add_columns(df, f"`{ids}` array<int>", start, batch_bytes=BLOCK_BYTES)


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text of every id array as column ``decoded``, which replaces one of that name.

    A null or empty array decodes to an empty text.
    """
    ranks = read_ranks(ranks_path)
    bytes_of = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, number in ranks.items():
        bytes_of[number] = token
    shared = df.sparkSession.sparkContext.broadcast(bytes_of)  # bounded by the vocabulary

    def start():
        tokens = pa.array(shared.value, pa.binary())

        def compute(batch: pa.RecordBatch) -> list:
            rows = batch.column(ids)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
            parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(rows.flatten()))
            return [[joined.decode("utf-8", "replace") for joined in pc.binary_join(parts, b"").to_pylist()]]

        return compute

    return add_columns(df, f"`{decoded}` string", start, batch_bytes=BLOCK_BYTES)
