"""Groups of equal texts against a plain dictionary, also with a weak fingerprint and very small chunks."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from onomast.llm import exact_duplicates as module
from onomast.llm.exact_duplicates import document_copies, exact_duplicates

LONG = "many words of one long text " * 400
ROWS = [
    (1, "a b", "x"), (2, "a  b", "x"), (3, "a\n\tb", None), (4, None, "x"), (5, "", "y"), (6, " ", "y"), (7, "  \r", "y"),
    (8, LONG, "z"), (9, LONG.replace(" ", "\n", 5), "z"), (10, LONG + "!", "z"), (11, "b a", "z"), (12, "ünï", "z"), (13, "a b", "x"),
    (14, LONG[:-2] + "x ", "z"), (None, "a b", "x"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {(i, min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}


def weak(texts, _):
    """A fingerprint that many different texts share."""
    return texts.select("id", F.lit(0).cast("long").alias("n_bytes"), (F.col("id") * 0).alias("lane_a"), (F.col("id") * 0).alias("lane_b"))


@pytest.mark.parametrize("options", [{}, {"chunk_chars": 7}, {"chunk_chars": 7, "fingerprints": weak}])
def test_groups_equal_texts(spark, options):
    # "keep_id" and "text_sha256" are columns of the input here, to clash with those of the result.
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string").withColumn("text_sha256", F.lit(1))
    assert {tuple(r) for r in exact_duplicates(documents, **options).collect()} == expected(ROWS)


def test_long_texts_are_compared_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(module, "COMPARED_BYTES", 2 * len(LONG))
    texts = [LONG, *[LONG.replace(" ", "\t")] * 6, LONG[::-1], *["short"] * 6]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in exact_duplicates(documents).collect()} == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    documents = spark.createDataFrame(ROWS[:3] + ROWS[:2], "doc_id long, text string, lang string")
    assert {tuple(r) for r in exact_duplicates(documents).collect()} == expected(ROWS[:3])
    assert exact_duplicates(documents.limit(0)).count() == 0


def test_documents_of_a_folder(spark, tmp_path):
    rows = [r for r in ROWS if r[0] is not None]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    digests = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t, _ in rows}
    found = document_copies(spark, str(tmp_path)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == {(*r, digests[r[0]]) for r in expected(rows)}
