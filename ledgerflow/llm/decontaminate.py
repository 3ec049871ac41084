"""Find and remove benchmark passages in documents with a generalised suffix automaton.

The automaton is built over the words of all test items.  A document's words
stream through it; wherever the longest match reaches the window length, the
last words are a passage of some item.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.words import ALNUM, LOWER

#: Words of test items in one automaton; more items are matched in several passes.
WORDS_AT_ONCE = 1_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPACED = bytes(int(LOWER[b]) if ALNUM[LOWER[b]] else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_SPACED).split() if text else []


class SuffixAutomaton:
    """All word sequences of the given items, with the items in which each window occurs."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        found: list[set[str]] = [set()]
        short: list[tuple[str | None, list[bytes]]] = []
        for item, words in items:
            if 0 < len(words) < window:
                short.append((item, words))
            state = 0
            for word in words:
                state = self._extend(state, word)
                found += [set() for _ in range(len(self.next) - len(found))]
                if item is not None:
                    found[state].add(item)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in order:
            if self.length[self.link[state]] >= window:
                found[self.link[state]] |= found[state]
        #: The state of a match's last ``window`` words, and the items that contain them.
        self.last = list(range(len(self.next)))
        #: Items below the window length that end a match in this state: (words, item).
        self.short: list[list[tuple[int, str | None]]] = [[] for _ in self.next]
        for item, words in short:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.short[state].append((len(words), item))
        for state in reversed(order):
            if self.length[self.link[state]] >= window:
                self.last[state] = self.last[self.link[state]]
            self.short[state] = self.short[state] + self.short[self.link[state]]
        self.items = [found[s] if self.length[s] >= window else set() for s in range(len(found))]
        self.shortest = min([window, *(len(w) for _, w in short)])
        self.known = {word: word for words in self.next for word in words}

    def _extend(self, last: int, word: bytes) -> int:
        old = self.next[last].get(word)
        if old is not None and self.length[old] == self.length[last] + 1:
            return old
        if old is not None:
            return self._split(last, old, word)
        state = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            fits = self.length[old] == self.length[last] + 1
            self.link[state] = old if fits else self._split(last, old, word)
        return state

    def _add(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, old: int, word: bytes) -> int:
        """Give the sequences of ``old`` that are no longer than the match at ``last`` a state of their own."""
        state = self._add(self.length[last] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = state
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges [start, end) that items cover, joined where they touch, and those items."""
        known = np.fromiter(map(self.known.__contains__, words), bool, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                self._run(words, start, end, spans, items)
        return spans, items

    def _run(self, words, start, end, spans, items) -> None:
        state = size = 0
        for at in range(start, end):
            word = words[at]
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            size += 1
            longest = 0
            if size >= self.window:
                longest = self.window
                items |= self.items[self.last[state]]
            for words_in, item in self.short[state]:
                if words_in <= size:
                    longest = max(longest, words_in)
                    items |= {item} - {None}
            if longest:
                first = at + 1 - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))


def _blocks(items: DataFrame, item_id: str, text: str, most_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        words = words_of(row[1])
        if block and size + len(words) > most_words:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, words_at_once: int = WORDS_AT_ONCE,
                  passages: str = "passages") -> DataFrame:
    """Add a struct of ``n_words``, the covered word ranges ``spans`` and the ids ``items`` found in every whole text.

    A passage is ``window`` consecutive words of an item, or a whole item that
    is shorter.  Null or wordless texts have no words and no spans; wordless
    items never match; an item without an id covers words but is not listed.
    Each automaton holds at most ``words_at_once`` words (or one longer item);
    further items are matched in further passes over the documents.  A column
    that is named like ``passages`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    found = docs
    for number, block in enumerate(_blocks(items, item_id, item_text, words_at_once)):
        shared = context.broadcast(SuffixAutomaton(block, window))  # bounded by words_at_once

        def start(shared=shared, number=number):
            automaton = shared.value

            def compute(batch: pa.RecordBatch) -> list:
                out = []
                earlier = batch.column(passages).to_pylist() if number else None
                column = batch.column(text)
                for i in range(len(column)):
                    words = words_of(column[i].as_py())
                    spans, items = automaton.match(words)
                    if earlier:
                        spans = join_spans(spans + [(s["start"], s["end"]) for s in earlier[i]["spans"]])
                        items |= {*earlier[i]["items"]}
                    out.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans],
                                "items": sorted(items)})
                return [out]

            return compute

        found = add_columns(found, f"`{passages}` struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>",
                            start)
    return found


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and joined[-1][1] >= start:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def covered_words(passages: str = "passages") -> Column:
    """Number of words in the spans of a ``passages`` column."""
    return F.aggregate(F.col(passages)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def remove_passages(found: DataFrame, text: str = "text", most_covered: float = 0.5,
                    passages: str = "passages") -> DataFrame:
    """Cut the found passages out of the texts and drop documents that mostly consist of them.

    A document goes when more than the share ``most_covered`` of its words is
    covered.  Texts without a passage stay as they are, null texts included.
    """
    kept = found.filter(covered_words(passages) <= F.col(passages)["n_words"] * most_covered)

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            texts = batch.column(text).to_pylist()
            for i, spans in enumerate(pc.struct_field(batch.column(passages), "spans").to_pylist()):
                if spans:
                    places = [m.span() for m in _WORD.finditer(texts[i])]
                    for span in reversed(spans):
                        texts[i] = texts[i][:places[span["start"]][0]] + texts[i][places[span["end"] - 1][1]:]
            return [texts]

        return compute

    columns = [f"`{c}`" for c in found.columns if c != passages]
    return add_columns(kept, f"`{text}` string", start).select(*columns)
