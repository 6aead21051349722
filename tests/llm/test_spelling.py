"""Spelling variants against all pairs of words; all words are made up."""

from __future__ import annotations

import random

from closebook.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def test_variants_match_all_pairs(spark):
    """Few letters make many near words, repeated bigrams and ties."""
    pick = random.Random(4)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(6, 9))) for _ in range(900)}
    words |= {"a" * n for n in range(6, 12)} | {"ab" * n for n in range(3, 7)} | {"x" * 3000, "x" * 3001, "alonelyword"}
    n = {word: pick.choice([5, 6, 7, 25, 26, 150, 900, 6000]) for word in words}
    rows = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    near = {a: [b for b in n if abs(len(a) - len(b)) < 2 and one_edit(a, b)] for a in n}
    form = {a: min(near[a], key=lambda b: (-n[b], b), default=None) for a in n}
    form = {a: b if b and n[b] >= 5 * n[a] else None for a, b in form.items()}
    assert len(rows) == len(n)
    for row in rows:
        root = row.word
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
            form[row.word], root, n[row.word], len(near[row.word]), n.get(form[row.word]))
    assert any(form[b] for b in form.values() if b)


def test_word_counts_cover_whole_texts(spark):
    texts = [None, "", "Straße STRASSE straßen-Straße", "ÉCOLE école " * 3000, "x" * 9, "no long ones"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert {r.word: r.n for r in spelling.word_counts(docs, 6, 1).collect()} == {
        "straße": 2, "strasse": 1, "straßen": 1, "x" * 9: 1}
    # Only A-Z is lower-cased.
    assert {r.word: r.n for r in spelling.word_counts(docs, 5, 3000).collect()} == {"école": 3000, "École": 3000}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).count() == 0
