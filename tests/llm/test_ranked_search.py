"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from clickwise.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, k):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    n_all = sum(sum(counts.values()) for _, counts in counted)
    n_documents = len(counted)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in counted:
            m = 10 + 90 * sum(counts.values()) * n_documents // n_all
            score = 0
            for term in set(terms_of(text)):
                df = sum(term in other for _, other in counted)
                w = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
                score += w * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def searched(spark, documents, items, k):
    texts = spark.createDataFrame(documents, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, ranked_search.ranked_documents(texts, asked, k).collect()), key=str)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of very different lengths over few words, so that scores tie and strata hold several texts."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("Rain", "été", "中", "x9", "the") for b in range(12)]
    lengths = [rng.choice([1, 2, 3, 8, 8, 8, 40, 40, 300]) for _ in range(400)]
    return [(i, " -".join(rng.choices(words, range(len(words), 0, -1), k=n))) for i, n in enumerate(lengths)]


def test_equals_plain_search(spark, texts):
    rng = random.Random(4)
    items = [(i, rng.choice(texts)[1] + " unknown") for i in range(12)]
    assert searched(spark, texts, items, 7) == plain_search(texts, items, 7)


def test_strata_and_queries_in_several_pieces(spark, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 300)
    items = [(i, text) for i, text in texts[:9]]
    assert searched(spark, texts, items, 3) == plain_search(texts, items, 3)


def test_odd_documents_and_items(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    rows += [(None, "word1x1 line"), (5, rows[5][1]), (5, rows[5][1])]
    items = [(1, None), (2, ""), (3, "LINE line, second!"), (None, "中文 straße Straße"), (4, "word5x5"), (5, "?! -")]
    assert searched(spark, rows, items, 10) == plain_search(rows, items, 10)
    assert searched(spark, rows, items + items[2:3], 10) == plain_search(rows, items, 10)
    assert searched(spark, rows, [], 10) == [] and searched(spark, [], items, 10) == []


def test_best_lists_keep_ties_and_shorten():
    import numpy as np

    block = ranked_search.QueryBlock([(0, np.array([0])), (3, np.array([1]))], np.array([2.0, 3.0]), 2)
    block.add(np.array([1]), np.array([9, 8, 7]), np.array([[5.0], [5.0], [5.0]]))
    block.add(np.array([0, 1]), np.array([6]), np.array([[0.0, 6.0]]))
    assert block.shorten().tolist() == [[1, 1], [6, 7], [6, 5]]
