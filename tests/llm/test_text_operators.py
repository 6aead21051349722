"""Each text operator against a plain version on small rows, odd ones included.

All texts, pages and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from closebook.llm import (decontamination, exact_dedup, main_text, packing, quality, simhash, token_counts,
                           token_files, toxicity, url_rules)
from closebook.llm.word_ids import WordEncoder
from closebook.sources.scratch import new_folder
from pyspark.sql import functions as F

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", ".", ",", "!"]) for _ in range(n))


TEXTS = [None, "", "  \n ", "One", "one", prose(1), prose(1).upper(), prose(1) + " extra", prose(2), prose(3, 3000),
         "x" * 20_000, "été naïve İstanbul ẞ 中文 \u2003 wide", "a\t\tb \n c  <|endoftext|> d", "it's we'll 12,5 e\u0301."]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one row twice, and columns that clash with the results' names."""
    rows = [(i, t, 7, "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, score int, component_id string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("short_id", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_exact_duplicates(docs, empty, short_id):
    """Also with identifiers that clash, which verification must notice."""
    normal = [(t or "").encode().lower() for t in TEXTS]
    for row in exact_dedup.exact_duplicates(docs, short_id).collect():
        same = [i for i, t in enumerate(normal) if t == normal[row.doc_id]]
        assert row.keep_id == max(same) and row.kept == (row.doc_id == max(same))
        assert row.group_size == len(same) + (5 in same)
        assert row.text_sha256 == hashlib.sha256(normal[row.doc_id]).hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_pieces_give_the_same_ids(name):
    texts = [t or "" for t in TEXTS] + ["a \n\n b", "\u2003\u2003x", "THE The the", " lead", "trail ", "a\x1cb!\x1c?"]
    plain = Tokenizer.from_file(tokenizer_path(name))
    for remembered in (1_000_000, 3):
        encoder = WordEncoder(tokenizer_path(name), remembered)
        for text, ids in zip(texts * 2, encoder.encode_all(texts) + encoder.encode_all(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_counts(docs, empty):
    plain = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for row in token_counts.token_counts(docs, tokenizer_path("word_bpe_49k.json"), 100).collect():
        text = TEXTS[row.doc_id] or ""
        n = len(plain.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100)
    assert token_counts.token_counts(empty, tokenizer_path("word_bpe_49k.json"), 100).count() == 0


def test_packing_is_gapless_and_complete(docs, empty, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 50)
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack_documents(docs.repartition(3), path, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for row in rows:
        assert row.sequence_id * 64 + row.offset == at and len(row.ids) == 4 * row.length
        at += row.length
    plain = Tokenizer.from_file(path)
    documents = []
    for row in rows:
        if row.start == 0:
            documents.append((row.doc_id, b""))
        assert documents[-1][0] == row.doc_id and len(documents[-1][1]) == 4 * row.start
        documents[-1] = row.doc_id, documents[-1][1] + row.ids
    assert sorted(i for i, _ in documents) == sorted([*range(len(TEXTS)), 5])
    for i, found in documents:
        ids = np.array([*plain.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert found == ids
    packed = packing.sequences(pieces, 64).collect()
    assert sum(len(r.ids) for r in packed) == 4 * at
    assert all(r.padded_tokens in (64, r.n_tokens) for r in packed)
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    files = token_files.write_token_files(docs, new_folder(spark), path, 2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    plain, at = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 5])
    for row in rows:
        ids = np.array([*plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        at += row.n_tokens
    assert any(token_files.find_document(f.path, 8) for f in files.collect())
    assert token_files.read_token_files(token_files.write_token_files(empty, new_folder(spark), path, 2)).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    pick, base = random.Random(5), prose(9, 400).split()
    edited = [(100 + k, " ".join(base[:k] + ["edit"] + base[k + 1:]), 0, "") for k in pick.sample(range(400), 40)]
    more = docs.union(spark.createDataFrame(edited, docs.schema))
    rows = simhash.near_duplicates(more).collect()
    prints, label = {r.doc_id: int(r.fingerprint, 16) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    while True:
        moved = {a: min(label[b] for b in label if (prints[a] ^ prints[b]).bit_count() <= 2) for a in label}
        if moved == label:
            break
        label = moved
    assert {r.doc_id: r.component_id for r in rows} == label
    assert simhash.near_duplicates(empty).count() == 0


def test_maximal_segments_match_the_recursive_definition():
    def segments(scores, at=0):
        """The best segment, then those left and right of it."""
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        total, _, i, j = best
        return [*segments(scores[:i], at), (at + i, at + j, total), *segments(scores[j:], at + j)]

    pick = random.Random(3)
    for _ in range(200):
        scores = [round(pick.uniform(-3, 3), 6) for _ in range(12)]
        found = [(s.start, s.end, pytest.approx(s.score, abs=1e-6)) for s in toxicity.maximal_segments(np.array(scores))]
        assert segments(scores) == found


def test_classifiers_learn_from_labels(spark, docs, empty):
    rows = [(1000 + i, prose(i) + (" vile rotten fool" if i % 2 else " kind warm friend"), 0, "") for i in range(300)]
    known = spark.createDataFrame(rows, docs.schema)
    toxic = spark.createDataFrame([(r[0], r[0] % 2) for r in rows] + [(5, None)], "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(known.union(docs), toxicity.train_toxicity(known.union(docs), toxic)).collect()
    assert len(scored) == len(rows) + len(TEXTS) + 1 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == r.doc_id % 2 for r in scored if r.doc_id >= 1000 and r.held_out]) > 0.95

    shouted = spark.createDataFrame([(i, t.upper() if i % 2 else t, s, c) for i, t, s, c in rows], docs.schema)
    good = spark.createDataFrame([(r[0], 1 - r[0] % 2) for r in rows], "doc_id long, quality int")
    model = quality.train_quality(shouted, good)
    votes = quality.quality_verdicts(shouted.union(docs), model).collect()
    assert np.mean([r.predicted != r.doc_id % 2 for r in votes if r.doc_id >= 1000 and r.held_out]) > 0.95
    assert quality.quality_verdicts(empty, quality.train_quality(empty, good)).count() == 0
    assert toxicity.toxicity_scores(empty, toxicity.train_toxicity(empty, toxic)).count() == 0


def test_quality_votes_match_a_plain_count():
    """Equal vectors must not push a score above 1."""
    made = np.random.default_rng(1)
    vectors = quality.unit(np.concatenate([made.standard_normal((60, 8)), np.ones((40, 8))]))
    labels = np.array([k % 3 > 0 for k in range(60)] + [True] * 40, dtype=float)
    model = quality.QualityModel(np.ones(1), np.ones((1, 1)), vectors, labels)
    for vector, score in zip(vectors, model.vote(vectors)):
        near = sorted(((float(np.dot(v, vector)), label) for v, label in zip(vectors, labels)), reverse=True)[:quality.NEIGHBOURS]
        weights = [min(1.0, max(1e-6, s)) ** 8 for s, _ in near]
        assert score == pytest.approx(sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights), abs=1e-4)
        assert 0 <= score <= 1


def test_fingerprints_match_a_plain_version():
    for text in [t or "" for t in TEXTS]:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = [2 * sum(h >> k & 1 for h in hashes) > len(hashes) for k in range(64)]
        assert simhash.fingerprint(text, 3) == sum(bit << k for k, bit in enumerate(bits))


def test_whole_pipeline_on_odd_rows(spark, docs, tmp_path):
    """Columns of any name go through unchanged, and each text is packed once."""
    rows = docs.selectExpr("*", "'mine' as label", "7.5 as quality_score", "0 as row", "'q' as quality", "'t' as toxic")
    labels = spark.createDataFrame([(i, i % 2, i % 3) for i in range(20)], "doc_id long, quality int, label int")
    item = " ".join(f"item{k}" for k in range(20))
    leak = spark.createDataFrame([(500, f"{prose(2)} {item}", 0, "", "mine", 7.5, 0, "q", "t")],
                                 rows.schema.simpleString()[7:-1].replace(":", " ").replace("decimal(2,1)", "double"))
    rows.withColumn("quality_score", F.col("quality_score").cast("double")).union(leak).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == before.columns and kept.exceptAll(before).count() == 0, name
    assert kept.count() > 3 and kept.where("doc_id = 500").count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_dedup_stages_keep_one_row_of_each_text(spark):
    """Also of rows without a doc_id, and of rows that repeat one."""
    a, b, c, d = (prose(seed, 200) for seed in (11, 12, 13, 14))
    rows = [(None, a), (1, b), (1, b), (None, b), (None, c), (None, c), (2, d), (3, d), (3, d), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert Counter(map(tuple, exact.collect())) == Counter([(None, a), (1, b), (None, c), (3, d), (3, "")])
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter(map(tuple, near.collect())) == Counter([(None, a), (1, b), (None, c), (2, d), (3, "")])
    assert exact.columns == near.columns == docs.columns


def test_quality_terms_cover_texts_without_spaces():
    """The made-up texts are equal in length and in their first 40 characters."""
    start = "中" * 40
    prose, codes = start + "文字。" * 40, start + "A1#" * 40
    assert not np.array_equal(quality.weights(prose, {}), quality.weights(codes, {}))
    assert quality.weights(codes, {})[quality.term(f"shape {quality.shape(codes[40:80])}")] > 0
    assert quality.weights(codes + "!", {})[quality.term("shape !")] > 0


def test_benchmark_matches_find_edited_copies(spark, docs, empty):
    item = "why does the quick brown fox jump over the lazy dog near the old stone bridge at dawn".split()
    edited = [w for k, w in enumerate(item) if k != 9]
    edited[3] = "slow"
    texts = {201: prose(4) + " " + " ".join(item).upper() + "! " + prose(5), 202: prose(6) + " " + " ".join(edited),
             203: prose(7) + " over the lazy dog " + prose(8)}
    more = docs.union(spark.createDataFrame([(i, t, 0, "") for i, t in texts.items()], docs.schema))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "no")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_matches(more, benchmark).collect()}
    assert set(found) == {201, 202}
    assert found[201].score == 1 and found[201].passage == " ".join(item)
    kept = decontamination.without_benchmark(more, benchmark)
    assert kept.columns == docs.columns and kept.count() == more.count() - 2
    assert decontamination.benchmark_matches(more, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0


@pytest.mark.parametrize("every", [5, 6])
@pytest.mark.parametrize("verbatim", [0, 3])
def test_copies_with_many_changed_words_are_found(spark, every, verbatim):
    """Made-up items and copies: one word in every few is changed, with and without true copies beside them."""
    items = [[f"word{i}x{k}" for k in range(n)] for i, n in enumerate((15, 40, 59))]
    edited = [" ".join("changed" if k % every == every - 1 else w for k, w in enumerate(item)) for item in items]
    texts = [f"{prose(i)} {text} {prose(i + 9)}" for i, text in enumerate(edited + verbatim * [" ".join(items[1])])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2)} | {(3 + k, 1) for k in range(verbatim)}
    assert decontamination.without_benchmark(docs, benchmark).count() == 0


def test_short_items_and_texts_without_spaces(spark):
    """Made-up items: a Chinese one, one of two words and one of a single word."""
    items = {1: "为什么天空是蓝色的而不是绿色的", 2: "Quick brown", 3: "fox"}
    texts = {1: "他问为什么天空是蓝色的，而不是绿色的？没有人知道", 2: "天空 是 绿色", 3: "the quick, brown fox. Quick brown", 4: "quick fox brown"}
    docs, benchmark = (spark.createDataFrame(list(rows.items()), f"{key} long, text string")
                       for key, rows in (("doc_id", texts), ("item_id", items)))
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.score, r.start_word) for r in found) == [(1, 1, 1.0, 2), (3, 2, 1.0, 1)]


def test_copies_keep_more_triples_than_an_item_can_spare():
    """Changed, missing and cut-off words, as many as the wanted score allows, leave one seed whole."""
    rng, spared = np.random.default_rng(5), 0
    for _ in range(3000):
        size = int(rng.integers(3, 70))
        item, low = np.arange(1, size + 1), int(rng.integers(0, 4))
        copy, edited = item[low:].copy(), rng.random(size - low) < rng.random() / 3
        copy[edited] = 0
        copy = copy[~edited | (rng.random(size - low) < 0.5)]
        spare = decontamination.spare_triples(size, 0.5)
        if spare and decontamination.smith_waterman(item, copy)[0] >= size / 2:
            whole = sum(a > 0 and b == a + 1 and c == b + 1 for a, b, c in zip(copy, copy[1:], copy[2:]))
            assert whole > spare
            spared += 1
    assert spared > 500


def test_a_phrase_common_to_many_items_joins_none_by_itself(spark):
    """Made-up items that all begin alike, and texts that repeat only that beginning."""
    items = [(i, "which of the following is " + " ".join(f"w{i}x{k}" for k in range(19))) for i in range(50)]
    texts = [(i, "which of the following is " * 20) for i in range(30)] + [(99, f"so {items[7][1]} then")]
    docs, benchmark = (spark.createDataFrame(rows, f"{key} long, text string")
                       for key, rows in (("doc_id", texts), ("item_id", items)))
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.score, r.start_word) for r in found] == [(99, 7, 1.0, 1)]


def test_smith_waterman():
    def score(a, b):
        return decontamination.smith_waterman(np.array(a), np.array(b))
    assert score([1, 2, 3, 4], [9, 1, 2, 3, 4, 9]) == (4, 5)
    assert score([1, 2, 3, 4], [1, 2, 9, 3, 4]) == (3, 5)
    assert score([1, 2, 3, 4, 5], [1, 2, 4, 5]) == (3, 4)
    assert score([1], []) == (0, 0)


def test_url_verdicts(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"),
                                   ("net", "/es/", "block")], "host string, path string, verdict string")
    urls = {"http://A.com/en/x?q=/": ("a.com/en/", "block"), "https://www.a.com/en/": ("www.a.com/en/", "allow"),
            "http://b.a.com/en": ("com/", "allow"), "http://x.net/es/1#top": ("net/es/", "block"),
            "http://x.net": (None, "deny"), "http://com?x": (None, "deny"), "no address": (None, "deny"),
            None: (None, "deny"), "http://notcom/en/": (None, "deny"), "u://x.com//en/": ("com/", "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, None])], "page_id long, url string, rule string")
    rows = url_rules.url_verdicts(pages, rules, default="deny").collect()
    assert len(rows) == len(urls) + 1
    for row in rows:
        assert (row.rule, row.verdict) == urls[[*urls, None][row.page_id]]
    assert url_rules.url_verdicts(pages.limit(0), rules).count() == 0
    assert url_rules.url_verdicts(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(rows)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, as you know.</div>
<div id="content"><h1>A  headline</h1><p>First &amp; longest <b>para</b>graph, with marks; and words.<p>Second one,
which is long enough too.<script>var t = "</p>";</script><p>Short.</div>
<aside>Read more, a lot more, here.</aside><div class="comments"><p>I, a reader, disagree with all of this.</p></div>
<form>Sign up</form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_out_unnamed_menus_without_an_article():
    long = "A long sentence, with a few marks, that tells what happened on that day; and why it did."
    menu, links = "<div>Home News Contact</div>", "<ul><li>Home<li>News<li>Contact</ul>"
    for other in (menu, links):
        assert main_text.main_text(f"<body>{other}<p>{long}</p></body>") == long
        assert main_text.main_text(f"<body>{other}<p>{long}</p><p>Short.</p>{other}</body>") == f"{long}\n\nShort."
        page = f"<h1>Site</h1>{other}<h1>Title</h1><div>By me</div><h2>Part</h2><p>{long}</p><h2>Next</h2><p>{long}</p>{other}"
        assert main_text.main_text(page).split("\n\n") == ["Title", "Part", long, "Next", long]
    assert main_text.main_text(f"<main>{menu}<p>{long}</p></main>") == f"Home News Contact\n\n{long}"
    assert main_text.main_text("<div>Home</div>") == "Home"


def test_main_text_keeps_untidy_articles():
    """Stray quotes, ambiguous names and deep nesting lose no text."""
    assert main_text.main_text("<article><p title=it's>First.</p><p>Second isn't here.</p></article>") == "First.\n\nSecond isn't here."
    assert main_text.main_text('<main><p title="a > b" x=\'1>2\'>One.</p><p title="open>Two.</p></main>') == "One.\n\nTwo."
    told = "The share rose, to the joy of many, by ten percent in a day."
    page = f'<article><p>{told}</p><div class="share-price"><p>{told}</p></div><div class="share">Post</div></article>'
    assert main_text.main_text(page) == f"{told}\n\n{told}"
    start = time.monotonic()
    deep = "".join(f"<div>Level {k}, and on." for k in range(20_000))
    assert main_text.main_text(deep).count("Level") == 20_000
    assert main_text.main_text("<div>" * 20_000 + told) == told
    assert time.monotonic() - start < 10


def test_main_text(spark):
    expected = "A headline\n\nFirst & longest paragraph, with marks; and words.\n\nSecond one, which is long enough too.\n\nShort."
    assert main_text.main_text(PAGE) == expected
    assert main_text.main_text("<article><p>Cut off in a tag <a hre") == "Cut off in a tag"
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<nav>x</nav>", 0)],
                                  "page_id long, url string, html string, n_chars int")
    rows = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert rows[1].n_chars == len(expected)
    assert [rows[i].text for i in (2, 3, 4)] == ["", "", ""]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
