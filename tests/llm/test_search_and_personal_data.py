"""Personal data, lexical search and hard negatives against plain definitions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives, lexical_search, personal_data

# All addresses and numbers are made up for the tests.
PERSONAL = [
    "x@y.z_a@b.cc  a@b.c.d. a@b no@@a@@b.c a@b.c-d@e.f", "1.2.3.4.5.6.7.8 999.1.2.3.4 0001.2.3.0255 1.2.3",
    "é😀 4111-1111-1111-1111 4111 1111 1111 1111 2024 4111111111111111", "+1 (377) 555-0271, +44 20 7946 0958. +1 +12 +1234567890123456",
    "tel (377) 555-0271; my SSN 123-45-6789", "(377) 555-0271 123-45-6789", "DE89 3704 0044 0532 0130 00 GB82WEST12345698765432 GB83WEST12345698765432",
    None, "", "1.2.3.4 " * 700, "0" * 3000, "0 " * 1000, "a.b@" * 300, "+1" + " " * 1000,
]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def test_personal_data_equals_a_plain_search(spark):
    rows = [(i, text, "kept", "kept") for i, text in enumerate([*PERSONAL, PERSONAL[0]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, email_matches string, document string")
    found = personal_data.find_personal_data(frame)
    assert found.columns == [*frame.columns, "personal_data"]
    got = found.orderBy("doc_id").collect()
    for row, (_, text, *_) in zip(got, rows, strict=True):
        expected = sorted((m.start(), order, m.end(), kind) for order, (kind, (pattern, valid)) in enumerate(PLAIN.items())
                          for m in re.finditer(pattern, text or "") if valid(m[0]))
        assert [(s.start, s.end, s.kind) for s in row.personal_data if s.kind in PLAIN] == [(s, e, k) for s, _, e, k in expected]
        assert (row.email_matches, row.document) == ("kept", "kept")
    added = [[(s.kind, s.start) for s in row.personal_data if s.kind not in PLAIN] for row in got]
    assert added[4:7] == [[("local_phone", 4), ("ssn", 27)], [], [("iban", 0), ("iban", 28)]]
    assert personal_data.find_personal_data(frame.limit(0)).isEmpty()


def test_long_runs_of_characters_take_time_in_proportion(spark):
    texts = ["0" * 200_000, "0 " * 100_000, "a.b@" * 20_000, "1.2.3.4 " * 20_000]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sizes = [len(r.personal_data) for r in personal_data.find_personal_data(frame).orderBy("doc_id").collect()]
    assert sizes == [0, 0, 10_000, 20_000]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, items, k):
    bags = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    n_documents, all_terms = sum(1 for _, bag in bags if bag), sum(bag.total() for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            damping = 10 + 90 * bag.total() * n_documents // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * bag[term] // (1000 * bag[term] + 8 * damping)) for term in set(terms_of(text)) if bag[term])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.fixture(scope="module")
def searched():
    pick = random.Random(5)
    word = lambda: pick.choice(["the", "of", "É", "zaÉ", f"w{int(pick.paretovariate(0.7))}", "Mixed"])
    texts = [" ".join(word() for _ in range(pick.randrange(1, 120))) for _ in range(150)]
    documents = [*enumerate(texts), (900, texts[3]), (800, texts[3]), (800, texts[3]), (901, None), (902, " .. "), (None, texts[3]), (903, texts[0] * 50)]
    items = [(f"i{n}", " ".join(word() for _ in range(pick.randrange(1, 30)))) for n in range(70)]
    return documents, [*items, ("none", None), ("empty", ""), ("copy", texts[3]), ("unknown", "nowhere")]


def test_ranking_equals_scores_of_all_documents(spark, searched, monkeypatch):
    documents, items = searched
    frame = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    wanted = spark.createDataFrame([(*item, "x") for item in items], "item_id string, text string, item string")
    expected = sorted(plain_ranking(documents, items, 10))
    assert sorted(map(tuple, lexical_search.rank_documents(frame, wanted).collect())) == expected
    for name, value in (("TERMS_PER_BLOCK", 400), ("DOCUMENT_TILE", 7), ("TERM_TILE", 13), ("ITEM_TILE", 9)):
        monkeypatch.setattr(lexical_search, name, value)
    assert sorted(map(tuple, lexical_search.rank_documents(frame, wanted).collect())) == expected
    assert lexical_search.rank_documents(frame.limit(0), wanted).isEmpty()
    assert lexical_search.rank_documents(frame, wanted.limit(0)).isEmpty()


def test_inner_products_by_lookup_are_exact():
    made = np.random.default_rng(3)
    for width in (1, 8, 13):
        anchors, rows = (made.integers(-10 ** 6, 10 ** 6, (n, width)) for n in (5, 40))
        found = hard_negatives.inner_products(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
        assert (found == rows @ anchors.T).all()


def plain_negatives(rows, is_anchor):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor_id, own, vector in {row[0]: row for row in whole if is_anchor(row[0])}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in whole)
        for positive, positive_id, _ in [s for s in scored if s[2] == own and s[1] != anchor_id][:5]:
            near = [s for s in scored if s[2] != own and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            yield from ((anchor_id, positive_id, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(near, 1))


def test_hard_negatives_equal_a_comparison_of_all_vectors(spark, monkeypatch):
    pick = random.Random(8)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(10)], pick.randrange(3)) for i in range(200)]
    rows += [(200, None, 1), (201, [0.1] * 9 + [None], 1), (202, [0.1] * 9 + [math.nan], 1), (203, [math.inf] * 10, 1), (204, rows[4][1], None),
             (205, *rows[5][1:]), (206, *rows[5][1:]), rows[10], rows[11], (None, *rows[5][1:])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS anchors", "1 AS part").repartition(3)
    rounded = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    expected = sorted(plain_negatives(rounded, lambda i: i % 10 == 0))
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == expected != []
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 4)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_CELL", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CELL", 8)
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == expected
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).isEmpty()
