"""Language identification with unigram pieces summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
by a forward pass; a text's is the product over its words.  The piece
probabilities come from labelled texts by expectation maximisation.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow import add_columns
from ledgerflow.llm.words import mix, text_blocks

UNDETERMINED = "und"
WORD_START = "▁"
#: Runs of letters; a longer run is scored in parts of this length.
WORD = regex.compile(r"\p{L}{1,32}")
LONGEST_PIECE = 16
#: Probability of a character, in any language, that the vocabulary lacks.
UNKNOWN = 1e-7
#: Expected uses that every piece has in every language before any text is seen.
PRIOR_USES = 0.05
#: Scored words that a worker process keeps, across its tasks, before it forgets them.
CACHED_WORDS = 200_000
#: Bytes of texts whose words are scored at once.
BLOCK_BYTES = 1 << 20


def sentencepiece_pieces(path: str) -> list[str]:
    """The lower-case pieces of a public SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE)


class PieceIndex:
    """Finds the numbers (from 1) of many pieces at once, by a 64-bit hash of their characters."""

    SLOT_BITS = 20

    def __init__(self, pieces: list[str]):
        self.count = len(pieces)
        hashes = np.zeros(self.count, np.uint64)
        for length in {len(p) for p in pieces}:
            own = [i for i, p in enumerate(pieces) if len(p) == length]
            for letter in _letters([pieces[i] for i in own], length).T:
                hashes[own] = self.extend(hashes[own], letter)
        self.numbers = np.argsort(hashes) + 1
        self.hashes = hashes[self.numbers - 1]
        self.taken = np.zeros(1 << self.SLOT_BITS, bool)
        self.taken[self._slot(self.hashes)] = True

    @staticmethod
    def extend(hashes: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Hashes of strings made one character longer; the empty string has hash 0."""
        return mix(hashes + letter + np.uint64(1))

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.SLOT_BITS)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece number of every hash, 0 where there is none.  Most strings fail at the small table of taken slots."""
        found = np.zeros(len(hashes), np.int32)
        likely = np.flatnonzero(self.taken[self._slot(hashes)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), self.count - 1)
        right = self.hashes[at] == hashes[likely]
        found[likely[right]] = self.numbers[at[right]]
        return found


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points by (word, place) of words of one length."""
    return np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)


def _lattices(words: list[str], index: PieceIndex):
    """For words of each length: their places in ``words`` and piece numbers by (word, start, length - 1).

    Piece 0 is "no piece"; the number after the last piece is an unknown character.
    """
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    for length, places in by_length.items():
        letters = _letters([words[i] for i in places], length)
        pieces = np.zeros((len(places), length, LONGEST_PIECE), np.int32)
        for start in range(length):
            hashes = np.zeros(len(places), np.uint64)
            for end in range(start, min(length, start + LONGEST_PIECE)):
                hashes = index.extend(hashes, letters[:, end])
                pieces[:, start, end - start] = index.find(hashes)
        pieces[:, :, 0][pieces[:, :, 0] == 0] = index.count + 1
        yield np.array(places), pieces


def _forward(pieces: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of each prefix, by (word, prefix length, language)."""
    count, length, _ = pieces.shape
    total = np.zeros((count, length + 1, chance.shape[1]))
    total[:, 0] = 1
    for end in range(1, length + 1):
        for start in range(max(0, end - LONGEST_PIECE), end):
            piece = pieces[:, start, end - start - 1]
            used = np.flatnonzero(piece)
            total[used, end] += total[used, start] * chance[piece[used]]
    return total


def word_scores(words: list[str], index: PieceIndex, chance: np.ndarray) -> np.ndarray:
    """Log probability of every word in every language."""
    scores = np.zeros((len(words), chance.shape[1]))
    for places, pieces in _lattices(words, index):
        scores[places] = np.log(_forward(pieces, chance)[:, -1] + 1e-300)
    return scores


def expected_uses(words: list[str], weights: np.ndarray, index: PieceIndex, chance: np.ndarray) -> np.ndarray:
    """Expected uses of every piece in ``words`` (one language), each segmentation weighted by its probability."""
    uses = np.zeros(len(chance))
    for places, pieces in _lattices(words, index):
        before = _forward(pieces, chance)[:, :, 0]
        length = pieces.shape[1]
        behind = np.zeros_like(before)
        behind[:, length] = 1
        for start in range(length - 1, -1, -1):
            for end in range(start + 1, min(length, start + LONGEST_PIECE) + 1):
                behind[:, start] += behind[:, end] * chance[pieces[:, start, end - start - 1], 0]
        weight = weights[places] / (before[:, length] + 1e-300)
        for start in range(length):
            for end in range(start + 1, min(length, start + LONGEST_PIECE) + 1):
                piece = pieces[:, start, end - start - 1]
                share = before[:, start] * chance[piece, 0] * behind[:, end] * weight
                uses += np.bincount(piece, share, len(uses))
    return uses


class LanguageModel:
    """Piece index, language names and piece probabilities by (piece, language)."""

    def __init__(self, pieces: list[str], languages: list[str], uses: np.ndarray | None = None):
        self.pieces = PieceIndex(pieces)
        self.languages = languages
        uses = np.zeros((len(pieces) + 2, len(languages))) if uses is None else uses
        self.chance = uses + PRIOR_USES
        self.chance[[0, -1]] = 0
        self.chance /= self.chance.sum(axis=0)
        self.chance[-1] = UNKNOWN
        self.index: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def known(self, words: set[str]) -> tuple[dict[str, int], np.ndarray]:
        """Row of each scored word, and the scores by (row, language), with all of ``words`` among them."""
        if len(self.index) > CACHED_WORDS:
            self.index.clear()
            self.scores = self.scores[:0]
        new = [w for w in words if w not in self.index]
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.scores = np.concatenate([self.scores, word_scores(new, self.pieces, self.chance)])
        return self.index, self.scores


def words_of(text: str | None) -> list[str]:
    return [WORD_START + w for w in WORD.findall(text.lower())] if text else []


def fit(labelled: DataFrame, pieces: list[str], text: str = "text", label: str = "lang",
        most_texts: int = 20_000, least_texts: int = 200, rounds: int = 2) -> LanguageModel:
    """Learn the piece probabilities of every language in ``label``.

    About ``most_texts`` labelled texts, drawn evenly, are used, and more of
    rare languages: about ``least_texts`` of each, or all that it has.  Rows
    without a text or label are left out.  What reaches the driver is bounded
    by pieces times languages.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("lang")).dropna()
    texts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    total = sum(texts.values())
    shares = {lang: min(1.0, max(most_texts / total, least_texts / count)) for lang, count in texts.items()}
    sample = rows if total <= most_texts else rows.sampleBy("lang", shares, seed=7)

    def split(batches):
        for batch in batches:
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            langs = np.repeat(np.array(batch.column("lang").to_pylist(), object), [len(w) for w in words])
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(list(chain.from_iterable(words)), pa.string())], ["lang", "word"])

    counts = sample.mapInArrow(split, "lang string, word string").groupBy("lang", "word").count().persist()
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    model = LanguageModel(pieces, languages)
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches):
            current = shared.value
            total = np.zeros_like(current.chance)
            for batch in batches:
                langs = np.array(batch.column("lang").to_pylist(), object)
                words = np.array(batch.column("word").to_pylist(), object)
                weights = batch.column("count").to_numpy().astype(float)
                for k, language in enumerate(current.languages):
                    own = np.flatnonzero(langs == language)
                    total[:, k] += expected_uses(words[own].tolist(), weights[own], current.pieces,
                                                 current.chance[:, k:k + 1])
            piece, k = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(total[piece, k])],
                                             ["piece", "k", "uses"])

        found = (counts.mapInArrow(expect, "piece long, k long, uses double")
                 .groupBy("piece", "k").agg(F.sum("uses").alias("uses")).toPandas())
        uses = np.zeros_like(model.chance)
        uses[found["piece"], found["k"]] = found["uses"]
        model = LanguageModel(pieces, languages, uses)
    counts.unpersist()
    return model


def identify(df: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the likeliest language of every whole text and its share of the total probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when the model has no language.  Ties go to the first name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # bounded by pieces times languages

    def start():
        current = shared.value
        names = np.array([*current.languages, UNDETERMINED], object)

        def compute(batch: pa.RecordBatch) -> list:
            best, shares = [], []
            column = batch.column(text)
            for first, last in text_blocks(column, BLOCK_BYTES):
                texts = [words_of(t) for t in column[first:last].to_pylist()]
                index, table = current.known(set(chain.from_iterable(texts)))
                for words in texts:
                    if not words or not current.languages:
                        best.append(len(names) - 1)
                        shares.append(0.0)
                        continue
                    total = table[np.fromiter(map(index.__getitem__, words), np.int64)].sum(axis=0)
                    best.append(int(total.argmax()))
                    shares.append(float(1 / np.exp(total - total.max()).sum()))
            return [pa.array(names[best], pa.string()), shares]

        return compute

    return add_columns(df, f"`{language}` string, `{score}` double", start)


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """Whether a document is in the given part of ``parts`` equal parts, by the CRC-32 of its id's digits."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(key.cast("string").cast("binary")) % parts == part
