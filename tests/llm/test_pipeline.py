"""All stages in a row on made-up documents: clean ones stay, and each stage's own cases go."""

import random

import corpus_pipeline
from tests.llm.support import frame, odd_texts


def test_empty_and_unlabelled_documents(spark, tmp_path):
    documents = frame(spark, ["some words of a text", None, "other words of a text"])
    for name, rows, left in (("empty", documents.limit(0), 0), ("unlabelled", documents.selectExpr("doc_id", "text", "string(null) AS lang", "source", "n_chars"), 2)):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert corpus_pipeline.run(spark, f"{tmp_path}/{name}").count() == left


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    prose = [" ".join(rng.choices([f"wo{chr(97 + i % 26)}rd{chr(97 + i // 26)}" for i in range(500)], k=200)) for _ in range(20)]
    passage = prose[0].split()[50:110]
    texts = [*prose, prose[3], prose[4].replace(" ", "\n", 9), prose[5] + " end", " ".join(["Fresh", *passage, "start"]), "123 !!", *odd_texts()]
    documents = frame(spark, texts)
    documents = documents.unionAll(documents.where("doc_id = 1"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, documents, str(tmp_path))
        if name != "pack sequences":
            assert result.schema.names == documents.schema.names
        result.write.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        documents = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        seen[name] = sorted(r.doc_id for r in documents.select("doc_id").collect())
    assert 24 not in seen["identify language"] and set(range(24)) <= set(seen["identify language"])
    assert not {20, 21} & set(seen["drop exact duplicates"]) and seen["drop exact duplicates"].count(1) == 1
    assert 22 not in seen["drop near-duplicates"] and set(range(20)) <= set(seen["drop near-duplicates"])
    kept = {r.doc_id: r.text for r in spark.read.parquet(f"{tmp_path}/cut-repeated-passages").collect()}
    assert kept[23] == "Fresh start" and all(kept[i] == prose[i] for i in range(20))
    assert set(seen["pack sequences"]) == set(kept)


def test_passages_stage_keeps_the_number_of_rows_that_share_an_id(spark, tmp_path):
    documents = frame(spark, ["some words of a text", "other words of a text"])
    stage = dict(corpus_pipeline.STAGES)["cut repeated passages"]
    assert sorted(r.doc_id for r in stage(spark, documents.unionAll(documents), str(tmp_path)).collect()) == [0, 0, 1, 1]
