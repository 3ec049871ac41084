"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import urllib.parse

import numpy as np
import pytest

from ledgerflow.llm import (bpe, chat_format, decontaminate, html_text, language_id, line_dedup, outliers,
                            quality, sharding)

ODD = [None, "", "  \n\t", "a", "A b", "a B", "x " * 3000]


def frame(spark, texts, **columns):
    rows = [(i, t, *(v[i % len(v)] for v in columns.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in columns))


def edited_texts(count=300):
    rnd = random.Random(5)
    bases = [[rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)] for n in (3, 5, 9, 20, 60, 200)]
    texts = []
    for _ in range(count):
        words = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 0, 1, 2, 3])):
            words[rnd.randrange(len(words))] = rnd.choice("abcXYZ")
        texts.append(" ".join(words))
    return texts + ODD


def test_tokens_equal_the_public_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    texts = [*ODD, "Hello  world's 123 ΑΣ İx <|endoftext|>a\n\n b", "日本 é é __a--!! a</w>", "aaaaaaa <|ENDOFTEXT|>"]
    for r in bpe.decode(bpe.encode(frame(spark, texts), path), path).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_tokens_between_spaces_are_remembered(monkeypatch):
    encoder = bpe.Encoder(bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    texts = ["hello  world's <|endoftext|>x " + "ab" * 50, None, "", "World hello"]
    first = [ids.tolist() for ids in encoder.encode_texts(texts)]
    asked = []
    monkeypatch.setattr(encoder, "words_of", lambda part: asked.append(part) or [])
    assert [ids.tolist() for ids in encoder.encode_texts(texts)] == first and first[1:3] == [[], []]
    assert asked == []


def test_scored_words_are_forgotten_in_time():
    model = language_id.LanguageModel(["a", "b"], ["x"])
    model.known({f"{i:b}".translate({48: "a", 49: "b"}) for i in range(250_000)})
    assert len(model.known({"ab"})[0]) == 1


@pytest.mark.parametrize("words_at_once", [10**6, 20])
def test_passages_equal_window_search(spark, words_at_once):
    rnd = random.Random(3)
    items = ["a b a b a b a b a b a b a", "a b", "b a b c", "a " * 12, "", None, "c c c"]
    texts = [" ".join(rnd.choices("aabc", k=50)) for _ in range(60)] + ODD
    windows = collections.defaultdict(set)
    for i, item in enumerate(items):
        w = (item or "").split()
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    found = decontaminate.find_passages(
        frame(spark, texts), frame(spark, items).withColumnRenamed("doc_id", "item_id"), words_at_once=words_at_once)
    for r in found.select("text", "passages.*", decontaminate.covered_words().alias("hit")).collect():
        w = (r["text"] or "").lower().split()
        hit, ids = set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids |= windows[tuple(w[k:k + size])]
        assert (r["n_words"], r["hit"], r["items"]) == (len(w), len(hit), sorted(ids))


def test_passages_are_cut_and_mostly_covered_documents_dropped(spark):
    item = " ".join(f"w{i}" for i in range(12))
    texts = [f"Before, {item}! " + "own words " * 20, item, None, "clean"]
    found = decontaminate.find_passages(frame(spark, texts), frame(spark, [item]).withColumnRenamed("doc_id", "item_id"))
    kept = {r["doc_id"]: r["text"] for r in decontaminate.remove_passages(found).collect()}
    assert kept == {0: "Before, ! " + "own words " * 20, 2: None, 3: "clean"}


def test_cut_passages_equal_window_search_in_any_case(spark):
    rnd = random.Random(8)
    items = [" ".join(rnd.choice(["alpha", "Beta", "GAMMA", "δelta", "e5"]) for _ in range(n)) for n in (12, 15, 3)]
    texts = []
    for i in range(60):
        words = [rnd.choice(["The", "USA", "team", "of", "IBM", "wrote", "Élan", "x"]) for _ in range(40)]
        at = rnd.randrange(30)
        words[at:at] = rnd.choice(items).swapcase().replace("Δ", "δ").split() if i % 4 else []
        texts.append(rnd.choice([" ", ", ", "--"]).join(words) + "!" * (i % 3))
    lower = {c: c + 32 for c in range(65, 91)}
    windows = {tuple(w[i:i + 10]) for w in (item.translate(lower).split() for item in items) for i in range(max(1, len(w) - 9))}
    expected = {}
    for i, text in enumerate(texts):
        places = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
        words = [text[a:b].translate(lower) for a, b in places]
        hit = {k for w in windows for s in range(len(words)) if tuple(words[s:s + len(w)]) == w for k in range(s, s + len(w))}
        gone = {c for k in hit for c in range(*places[k])}
        gone |= {c for k in hit if k + 1 in hit for c in range(places[k][1], places[k + 1][0])}
        expected[i] = "".join(c for n, c in enumerate(text) if n not in gone)
    docs = frame(spark, texts, items=["own"], spans=["own"])
    found = decontaminate.find_passages(docs, frame(spark, items).withColumnRenamed("doc_id", "item_id"))
    rows = decontaminate.remove_passages(found, most_covered=1).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == expected
    assert all(r["items"] == r["spans"] == "own" for r in rows)


def test_lines_shared_by_sites_stay_once(spark):
    notice = "All rights are reserved here"
    texts = [f"own line number {i} here\n{notice}\nshort" for i in range(6)] + [None, ""]
    docs = frame(spark, texts, source=["s0", "s1", None, "s3"], lines_removed=["clash"])
    rows = {r["doc_id"]: r for r in line_dedup.remove_widespread_lines(docs, min_sites=4).collect()}
    assert rows[0]["text"] == texts[0] and rows[6]["text"] is None and rows[7]["text"] == ""
    assert all(rows[i]["text"] == f"own line number {i} here\nshort" and rows[i]["lines_removed"] == 1 for i in range(1, 6))


def test_long_lines_need_few_sites(spark):
    passage, other = "a passage of many words that three sites share " * 3, "another long passage of only two sites " * 3
    texts = [f"{passage}\nPlease read on below"] * 3 + [other] * 2
    docs = frame(spark, texts, source=["s0", "s1", "s2"])
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_widespread_lines(docs).collect()}
    assert rows == {0: texts[0], 1: "Please read on below", 2: "Please read on below", 3: other, 4: other}


def test_lines_of_few_words_are_counted(spark):
    texts = [f"own{i}\nAll rights reserved.\n\n版权所有，请勿转载\nHome" for i in range(12)]
    docs = frame(spark, texts, source=[f"s{i}" for i in range(12)])
    rows = {r["doc_id"]: r for r in line_dedup.remove_widespread_lines(docs).collect()}
    assert rows[0]["text"] == texts[0]
    assert all((rows[i]["text"], rows[i]["lines_removed"]) == (f"own{i}\n\nHome", 2) for i in range(1, 12))
    widest = {r["text"] for r in line_dedup.remove_widespread_lines(docs, min_sites=6).collect()}
    assert widest == {texts[0], *(f"own{i}\n" for i in range(1, 12))}


def test_examples_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "\\ \\< <|end|>\n<\\|end|>", None, "<|turn|>user<|text|>"]
    turns = spark.createDataFrame(
        [(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant", "assistant", None], texts))],
        "conv_id long, turn int, role string, text string")
    rows = chat_format.prefix_examples(turns).select(
        "example", "reply", "context").orderBy("example").collect()
    assert [r["example"] for r in rows] == [2, 3, 4] and rows[-1]["reply"] is None
    read = spark.createDataFrame([(rows[-1]["context"],)], "x string").select(chat_format.read_turns("x").alias("t")).first()["t"]
    assert [(t["role"], t["text"]) for t in read] == [
        ("user", texts[0]), ("assistant", texts[1]), ("assistant", ""), ("", texts[3])]


def test_statistics_equal_counting_and_noise_is_rejected(spark):
    rnd = random.Random(2)
    clean = [" ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(3, 8))) for _ in range(90)) for _ in range(60)]
    texts = clean + [" ".join(w + "###" for w in clean[0].split())] + ODD + ["one two three four\none two three four\n\n\n"]
    rows = {r["doc_id"]: r for r in outliers.reject_outliers(frame(spark, texts, lang=["en"], source=["a", None])).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_symbols"], rows[i]["n_dup_lines"],
                rows[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), (text or "").count("#"),
                                               len(lines) - len(set(lines)), len(covered))
    assert sum(rows[i]["kept"] for i in range(60)) >= 59 and not rows[60]["kept"] and not rows[61]["kept"]


def test_main_text_leaves_everything_else_out():
    page = ('<body><header>Site</header><div class="cookie-notice">We use cookies, accept them</div><div id=menu>'
            '<a href=x>Home</a></div><main><header><h1>Title &eacute;</h1></header><p>One <b>two</b>&nbsp;three<br>four'
            '<div class="ad">Buy this now</div><script>"<p>no</p>"</script><p>Five</main>'
            '<section class="comments"><p>Nice article, thank you very much</section><form><p>Subscribe<input></form>')
    assert html_text.main_text(page) == "Title é\nOne two three four\nFive"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<nav>a</nav>")] == [""] * 4


def test_article_is_kept_whole():
    long = "A long paragraph of the article. " * 20
    advert = '<div class="ad"><p>Buy<p>this<ul><li>now</ul></div>'
    article = f"<article><h1>Title</h1>{advert}<p>{long}</p>{advert}" + "<p><a href=x>Link</a>" * 4 + "<p>End"
    text = ["Title", long.strip(), "End"]
    aside = "<aside class=sidebar><p>Other news of the day</aside>"
    for page in (f"{article}</article>", f'<div class="has-sidebar">{article}</article>{aside}</div>',
                 f'<form id=page><div class="content-sidebar-wrap">{article}</article>{aside}</div></form><p>',
                 f'<main><div class="sidebar-right">{article}</article></div></main>{aside}'):
        assert [line for line in html_text.main_text(page).split("\n") if line != "Link"] == text
    assert html_text.main_text(f"<div class=has-sidebar><p>{long}</p>{aside}</div>") == long.strip()
    assert html_text.main_text(f"<div><p>{long}</div><aside><article><p>Teaser</article></aside>") == long.strip()


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [("word " * (i % 40 + 1)) + str(i % 150) for i in range(600)] + ODD
    rows = sharding.assign_shards(frame(spark, texts), 6).collect()
    sizes, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
    assert len(rows) == len(texts) and max(sizes.values()) <= 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())


def test_packing_fills_the_tightest_bin():
    assert sharding.pack([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert sharding.pack([], 5) == [] and sharding.pack([9, 1], 5) == [0, 1]


def test_held_out_languages_and_quality(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = language_id.sentencepiece_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = language_id.fit(docs.filter(~language_id.held_out("doc_id", 5, 0)), pieces)
    found = language_id.identify(docs.filter(language_id.held_out("doc_id", 5, 0)), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(frame(spark, [None, "", "1 2", "½ ² ①"]), model).collect()} == {("und", 0.0)}

    labels = spark.read.parquet(f"{root}/labels.parquet")
    scorer = quality.fit(docs.filter(~language_id.held_out("doc_id", 4, 2)), labels)
    found = quality.score_quality(docs.filter(language_id.held_out("doc_id", 4, 2)).join(labels, "doc_id"), scorer).collect()
    assert sum((r["score"] >= 0.7) == (r["quality"] == 1) for r in found) >= 0.95 * len(found)
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(frame(spark, ODD), scorer).collect())


def test_rare_languages_are_learned(spark):
    docs = frame(spark, ["abab ab"] * 3000 + ["cdcd cd"] * 3).selectExpr("text", "if(text like 'a%', 'often', 'rare') as lang")
    model = language_id.fit(docs, ["a", "b", "c", "d", "ab", "cd"], most_texts=30)
    assert model.languages == ["often", "rare"]
    found = language_id.identify(frame(spark, ["ab", "cd"]), model).collect()
    assert {r["text"]: r["lang_pred"] for r in found} == {"ab": "often", "cd": "rare"}


def test_copies_count_once_for_quality(spark):
    texts = [f"Copied text {'#' * i} here" for i in range(10)] * 100 + [f"single {'-+' * i} 12" for i in range(10)]
    docs = frame(spark, texts)
    model = quality.fit(docs, docs.selectExpr("doc_id", "int(text like 'Copied%') as quality"), most_texts=20)
    assert sorted(model.labels) == [0] * 10 + [1] * 10
    assert quality.fit(docs, docs.selectExpr("doc_id", "int(null) as quality")).labels.size == 0


def test_votes_equal_comparing_all_pairs():
    rnd = np.random.default_rng(1)
    terms = rnd.integers(0, 5, (40, quality.TERMS)).astype(np.float32)
    model = quality.QualityModel(np.ones(quality.TERMS, np.float32), rnd.normal(size=(quality.TERMS, 6)).astype(np.float32),
                                 np.zeros((0, 6), np.float32), rnd.integers(0, 2, 30).astype(float), 5)
    model.vectors = model.embed(terms[:30])
    for counts, score in zip(terms[30:], model.vote(terms[30:])):
        near = sorted(((float(model.embed(counts[None])[0] @ v), l) for v, l in zip(model.vectors, model.labels)), reverse=True)[:5]
        weights = [max(cosine, 1e-6) ** 8 for cosine, _ in near]
        assert score == pytest.approx(sum(w * l for w, (_, l) in zip(weights, near)) / sum(weights), rel=1e-3)


def test_word_probability_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "\u2581", "\u2581a", "c" * language_id.LONGEST_PIECE]
    chance = np.random.default_rng(3).random((len(pieces) + 2, 2))
    chance[0] = 0

    def total(word: str) -> np.ndarray:
        if not word:
            return np.ones(2)
        result = np.zeros(2)
        for end in range(1, min(len(word), language_id.LONGEST_PIECE) + 1):
            if word[:end] in pieces:
                result += chance[pieces.index(word[:end]) + 1] * total(word[end:])
            elif end == 1:
                result += chance[-1] * total(word[1:])
        return result

    words = ["\u2581abab", "\u2581b", "\u2581\u8a9e\U0001d4b3a", "\u2581aba", "\u2581" + "c" * 17]
    scores = language_id.word_scores(words, language_id.PieceIndex(pieces), chance)
    np.testing.assert_allclose(scores, np.log([total(w) for w in words]))
