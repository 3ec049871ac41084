"""Search, byte-level tokens and token alignment against brute force and the public libraries.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import pytest

from ledgerflow.llm import alignment, byte_bpe, lexical_search, queries

ODD = [None, "", "  \n\t", "a", "A b", "½ ² ßx", "a" * 70000, "x <|endoftext|> y</s>", "tab\there  two \n\n end ", "▁ marks ▁",
       "日本語のテキスト 123", "don't we'll I'M", "nul\0 ✌🏽 é é", "​", "x " * 3000]


def frame(spark, texts, name="doc_id"):
    return spark.createDataFrame([*enumerate(texts)], f"{name} long, text string")


def mixed_texts(count=80):
    rnd = random.Random(4)
    parts = ["the", "The", " ", " ", "  ", "\n", "ing", "über", "é", "12", "!", "--", "…", "日本", "ab", "q", "ization", "'s"]
    return ["".join(rnd.choices(parts, k=rnd.randrange(1, 60))) for _ in range(count)] + ODD


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_by_definition(texts, item, k):
    terms = [*map(terms_of, texts)]
    documents, words = sum(map(bool, terms)), sum(map(len, terms))
    holding = collections.Counter(t for d in terms for t in set(d))
    scores = []
    for number, found in enumerate(terms):
        m, score = 50 + 50 * len(found) * documents // max(words, 1), 0
        for term in set(terms_of(item)):
            tf = found.count(term)
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
            score += weight * (10**9 * tf // (1000 * tf + 20 * m)) if tf else 0
        scores.append((-score, number))
    return [(rank, number, -score) for rank, (score, number) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]


@pytest.mark.parametrize("at_once,cells", [(2000, 1024), (3, 4)])
def test_hits_equal_scoring_every_document(spark, monkeypatch, at_once, cells):
    monkeypatch.setattr(lexical_search, "SCORED_AT_ONCE", 4)
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Über"]
    texts = [" ".join(rnd.choices(words, weights=range(1, 62), k=rnd.choice([1, 5, 30, 200]))) for _ in range(300)]
    texts += texts[:20] + ODD
    items = [" ".join(rnd.choices(words, k=n)) for n in (1, 2, 5, 20, 20, 40)] + ["nowhere", "", None]
    docs = frame(spark, texts).unionByName(spark.createDataFrame([(None, "!")], "doc_id long, text string")).repartition(5)
    wanted = frame(spark, items, "item_id")
    found = collections.defaultdict(list)
    for r in lexical_search.search(docs, wanted.unionByName(wanted), k=7, queries_at_once=at_once).collect():
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    expected = {i: best_by_definition(texts, item, 7) for i, item in enumerate(items)}
    assert {i: sorted(f) for i, f in found.items()} == {i: e for i, e in expected.items() if e}


def test_search_without_documents_or_queries(spark):
    docs, none = frame(spark, ["a"]), frame(spark, ["a"]).limit(0)
    assert lexical_search.search(none, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.search(docs, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_byte_tokens_equal_the_public_library(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.WORD_PATTERN.pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    docs = frame(spark, mixed_texts()).selectExpr("*", "'old' as token_ids")
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        assert r["token_ids"] == library.encode_ordinary(r["text"] or "")
        assert r["decoded"] == (r["text"] or "")


def test_tokens_follow_merges_by_definition():
    rnd = random.Random(7)
    for _ in range(60):
        ranks = {bytes([c]): i for i, c in enumerate(b"abc")}
        while len(ranks) < 20:
            ranks.setdefault(b"".join(rnd.choices([*ranks], k=2)), len(ranks))
        transducer = byte_bpe.Transducer(ranks)
        for _ in range(40):
            word = bytes(rnd.choices(b"abc", k=rnd.randrange(1, 30)))
            parts = [word[i:i + 1] for i in range(len(word))]
            while joint := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
                at = min(joint)[1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            assert transducer.encode_word(word) == ([ranks[word]] if word in ranks else [ranks[p] for p in parts])


def test_characters_cut_between_tokens_are_joined():
    bytes_of = [bytes([b]) for b in range(256)]
    assert [*byte_bpe.text_pieces("é日".encode(), bytes_of)] == ["é", "日", ""]
    assert "".join(byte_bpe.text_pieces([0xE6, 65, 0xC3], bytes_of)) == "�A�"


def test_aligned_tokens_equal_the_public_libraries(spark, tmp_path):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, queries.BYTE_VOCABULARY))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, queries.PIECE_VOCABULARY))
    shown = {c: b for b, c in byte_bpe.byte_characters().items()}
    texts, expected, pairs = mixed_texts(), {}, collections.Counter()
    for number, text in enumerate(texts):
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids
        b = right.encode(text or "")
        a_bytes = [bytes(shown[c] for c in left.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, right.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            expected[number] = (0, 0, "", [])
            continue
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            i0, j0, ends = i, j, [len(a_bytes[i]), len(b_bytes[j])]
            i, j = i + 1, j + 1
            while ends[0] != ends[1]:
                if ends[0] < ends[1]:
                    ends[0], i = ends[0] + len(a_bytes[i]), i + 1
                else:
                    ends[1], j = ends[1] + len(b_bytes[j]), j + 1
            groups.append(",".join(map(str, a[i0:i])) + "|" + ",".join(map(str, b[j0:j])))
            links.append((a[i - 1], b[j - 1]))
        pairs.update(links)
        expected[number] = (len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest(), links)
    assert expected[texts.index("▁ marks ▁")] == (0, 0, "", [])  # the piece tokenizer reads this mark as a space
    most = collections.Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.token_alignment(spark, str(tmp_path)).collect():
        n_a, n_b, digest, links = expected[r["doc_id"]]
        counts = [(pairs[link], pairs[link] == most[link[1]]) for link in links]
        assert tuple(r)[1:] == (n_a, n_b, len(links), len(links), sum(b for _, b in counts), sum(n for n, _ in counts), digest)


def test_link_counts_are_looked_up_in_parts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(frame(spark, mixed_texts(20)), *(os.path.join(folder, f) for f in (queries.BYTE_VOCABULARY, queries.PIECE_VOCABULARY)))
    counts = alignment.link_counts(aligned).cache()
    whole, parts = (sorted(alignment.weigh_links(aligned, counts, n).select("doc_id", "count_sum", "n_best").collect())
                    for n in (10**6, 30))
    assert whole == parts and sum(r["count_sum"] for r in whole) > 0
    assert alignment.weigh_links(aligned.limit(0), counts.limit(0)).count() == 0


def test_links_are_weighed_in_bounded_batches(spark, monkeypatch):
    sizes = []

    def add_columns(df, columns, start, batch_bytes=None):
        sizes.append(batch_bytes)
        return df

    monkeypatch.setattr(alignment, "add_columns", add_columns)
    counts = spark.createDataFrame([(1, 2, True)], "link long, count long, best boolean")
    alignment.weigh_links(spark.range(1), counts)
    assert sizes == [alignment.BLOCK_BYTES]


def test_digests_of_byte_tokens(spark, tmp_path):
    frame(spark, ["Hello world", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in queries.document_byte_tokens(spark, str(tmp_path)).collect()}
    ids = [15496, 995]
    assert rows[0]["ids_sha256"] == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
    assert rows[0]["decoded_sha256"] == hashlib.sha256(b"Hello world").hexdigest()
    assert (rows[1]["n_tokens"], rows[1]["ids_sha256"]) == (0, hashlib.sha256(b"").hexdigest())


def test_words_are_encoded_together():
    ranks = {bytes([c]): i for i, c in enumerate(b"abc")} | {b"ab": 3, b"bc": 4, b"abc": 5, b"aa": 6, b"aab": 7}
    transducer = byte_bpe.Transducer(ranks)
    words = [b"abcab", b"aaab", b"c", b"", b"aab", b"ab" * 50, b"bcbca"]
    ids, owner = transducer.encode_words(words)
    assert [ids[owner == i].tolist() for i in range(len(words))] == [
        [5, 3], [6, 3], [2], [], [7], [3] * 50, [4, 4, 0]]
    assert len(transducer.states) < 10  # only the long word is read byte by byte
