"""Ranked search against plain counting of every document for every query, and what the trees save."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from onomast.llm import lexical_search as module
from onomast.llm.lexical_search import BallTree, Vectors, lexical_search, search_tree
from tests.llm.support import frame, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def expected(documents, queries, k=10):
    counts = [(i, terms(text)) for i, text in documents]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n_docs // max(length, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, n in terms(text).items() if t in c
            )
            scores += [(-score, i)] if score and i is not None else []
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("max_terms", [16_000, 20])
def test_equals_scoring_every_document(spark, monkeypatch, max_terms):
    monkeypatch.setattr(module, "PIECE_BYTES", 50)
    rng = random.Random(1)
    vocabulary = [f"Wört{i}" if i % 3 else f"w{i}" for i in range(60)]
    texts = odd_texts() + [", ".join(rng.choices(vocabulary, range(60, 0, -1), k=rng.randint(1, 40))) for _ in range(300)]
    texts += texts[20:40] * 3
    documents = frame(spark, texts).withColumn("terms", F.lit("x")).withColumn("rank", F.lit(0))
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(30)]
    queries += [(30, None), (31, "!?"), (32, "nowhere"), (33, queries[0][1]), (None, "word two Ünï 漢字"), (34, "w0 " * 30)]
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search(documents, items, max_terms=max_terms).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(list(enumerate(texts)), queries), key=str)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search(frame(spark, ["some"]).limit(0), items).count() == 0
    assert lexical_search(frame(spark, ["some"]), items.limit(0)).count() == 0
    assert lexical_search(frame(spark, [None, "other"]), items).count() == 0


def test_trees_leave_most_rows_unscored_without_missing_any():
    rng = np.random.default_rng(2)
    group = np.repeat(np.arange(20), 10)
    rows = [np.unique(np.append(rng.choice(10, 6) + 10 * (i % 20), rng.choice(200, 3))) for i in range(2000)]
    values = [rng.integers(1, 1_000_000, len(row)) for row in rows]
    tree = BallTree(Vectors(np.append(0, np.cumsum([len(r) for r in rows])), np.concatenate(rows), np.concatenate(values)), group)
    scored = 0
    for g in range(20):
        own, query, best = np.arange(10 * g, 10 * g + 10), np.zeros(200, np.int64), []
        query[own] = rng.integers(1, 20_000, 10)
        scored += search_tree(tree, list(range(2000)), query, own, 5, best)
        every = sorted(((int(query[r] @ v), -i) for i, (r, v) in enumerate(zip(rows, values, strict=True))), reverse=True)
        assert sorted(best, reverse=True) == every[:5]
    assert scored < 0.4 * 20 * 2000
