"""Personal data against Python's own patterns; all names, addresses and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest

from closebook.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 12 <= len(number) <= 19 and luhn(number)
                    or kind == "phone" and 9 <= len(number) <= 15):
                found.append((match.start(), order, kind, match.end()))
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


PARTS = ["a@b.c", "@d.e", "_x", ".", "..", "1.2.3.4", "255", "256", "0007", " ", "  ", "-", "+", "+1 (555) 010-2030", "(", ")",
         "4111 1111 1111 1111", "4111111111111111", "12", "7", "é", "😀", "\n", "jo.doe+x%1@mail-1.example.com", "000000000000"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(6)
    made = ["".join(pick.choice(PARTS) for _ in range(pick.randint(1, 12))) for _ in range(1500)]
    return [None, "", "no data", "x" * 300_000, "1 " * 100_000, "9" * 200_000, "a@b." * 50_000, "a@b.cc " * 20_000, *made]


def test_certain_spans_match_plain_patterns(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = {row.doc_id: row for row in pd.personal_data(docs.repartition(4)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        # The plain patterns take too long for runs of one letter or digit, which hold nothing.
        wanted = [] if text in ("x" * 300_000, "9" * 200_000) else expected(text or "")
        assert [tuple(s) for s in rows[i].certain] == wanted, text[:100]
        assert set(rows[i].certain) <= set(rows[i].spans)


def test_other_forms_are_added_if_the_votes_agree(spark):
    texts = [f"mail me at user{i}@example.com or call the phone +1 (555) 010-{2000 + i}." for i in range(200)]
    texts += [f"the order {200 + i}-300-4000 came" for i in range(100)]
    texts += ["Please call my phone (555) 010-2345 today", "e-mail: jo.doe (at) example (dot) com", "order 4111111111111112"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: row for row in pd.personal_data(docs).collect()}
    added = {i: [texts[i][s.start:s.end] for s in row.spans if s not in row.certain] for i, row in rows.items()}
    assert {i: found for i, found in added.items() if found} == {
        300: ["(555) 010-2345"], 301: ["jo.doe (at) example (dot) com"]}


def test_votes_are_weighed_by_reliability():
    """The check and the context agree; whether a find stands alone tells nothing here."""
    truth = pd.estimate_truth({(1, 1, 1, 1, 0): 500, (1, 1, 1, 1, 1): 500, (1, 0, 1, 0, 1): 300, (1, 0, 1, 0, 0): 300,
                               (-1, 1, 1, -1, 0): 5})
    assert truth[1, 1, 1, 1, 0] > 0.9 and truth[1, 0, 1, 0, 1] < 0.1 and truth[-1, 1, 1, -1, 0] > 0.5
    assert pd.estimate_truth({}) == {}


def test_no_documents(spark):
    assert pd.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
