"""The manifest against a tree built by a plain loop, with small blocks so that every kind of node is met."""

import hashlib

import pytest
from pyspark.sql import functions as F

from onomast.llm.merkle_manifest import merkle_manifest
from tests.llm.support import SCHEMA, odd_texts


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """Root of a list of digests, and for each of them its siblings level by level."""
    above, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(above):
            run = at - at % 8
            siblings[i].append((nodes[run:at], nodes[at + 1 : run + 8]))
        nodes, above = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [at // 8 for at in above]
    return nodes[0], siblings


def expected(rows, received):
    trees = {}
    for row, other in zip(rows, received, strict=True):
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row), leaf_of(other)))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    inner = {lang: climb([leaf for *_, leaf, _ in sorted(trees[lang])]) for lang in langs}
    root, outer = climb([inner[lang][0] for lang in langs])
    for lang, way_up in zip(langs, outer, strict=True):
        for (known, doc_id, leaf, other), siblings in zip(sorted(trees[lang]), inner[lang][1], strict=True):
            folded = other
            for before, after in siblings + way_up:
                folded = sha(*before, folded, *after)
            proof = sha(*(s for step in siblings + way_up for side in step for s in side))
            yield doc_id if known else None, leaf, inner[lang][0], root, proof, folded, folded == root


def table(n_by_lang):
    rows = [(7 * i % 1009 + 2000 * k, f"Text {i} of {lang}", lang, "made up", i) for k, (lang, n) in enumerate(n_by_lang.items()) for i in range(n)]
    return rows + [(9000 + i, text, "odd", None, None) for i, text in enumerate(odd_texts())]


@pytest.mark.parametrize("levels", [1, 5])
def test_equals_a_plain_tree(spark, levels):
    langs = {None: 9, "": 1, "é": 64, "z": 65, "en": 300, **{f"l{i:02}": 1 for i in range(9)}}
    rows = table(langs) + [(None, "no id", "en", "x", 1), (None, None, None, None, None), (5, "same", "en", "x", 4), (5, "same", "en", "x", 4)]
    received = [(i, text.lower() if text and (i or 0) % 3 == 0 else text, *rest) for i, text, *rest in rows]
    documents = spark.createDataFrame([(*row, other[1]) for row, other in zip(rows, received, strict=True)], SCHEMA + ", copy string")
    documents = documents.withColumn("tree", F.lit(1)).withColumn("leaf", F.lit("x"))  # clash with columns used inside
    found = merkle_manifest(documents, received={"text": "copy"}, levels=levels).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, received), key=str)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "only", "en", "x", 4)], SCHEMA)
    row = merkle_manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of((1, "only", "en", "x", 4))
    assert row.proof_sha256 == sha() and row.verified
    assert merkle_manifest(one.limit(0)).count() == 0
