"""Quartile digests, licence scans and sequence packing on small tables."""

import random
import textwrap
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from onomast.llm.licence_scan import canonical_text, known_licences, scan_licences
from onomast.llm.licence_texts import KNOWN_LICENCES, LICENCE_MARKS, MIT
from onomast.llm.quartile_digest import BUCKETS, SPAN, TRIPLETS, bucket_counts, document_fingerprints, fingerprint_likeness, fingerprints, likeness, with_fingerprints
from onomast.llm.sequence_packing import SEQUENCE_LENGTHS, pack, pack_documents, sequence_cost
from onomast.llm.textblocks import text_blocks
from tests.llm.support import frame, odd_texts


def test_fingerprints_stay_alike_under_edits(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices([f"term{i}é" for i in range(400)], k=rng.randint(40, 300))) for _ in range(40)] + odd_texts()
    changed = [None if t is None else t[len(t) // 5 :] for t in texts]
    rows = [(i, t, c, texts[i - 1]) for i, (t, c) in enumerate(zip(texts, changed, strict=True))]
    pairs = spark.createDataFrame(rows, "doc_id long, text string, changed string, other string").selectExpr("*", "array(1, NULL) AS extra")
    marked = with_fingerprints(pairs, {"text": "own", "changed": "of_changed", "other": "of_other"})
    assert marked.columns == ["doc_id", "own", "of_changed", "of_other", "extra"]
    found = marked.select("*", fingerprint_likeness("own", "of_changed").alias("near_changed"), fingerprint_likeness("own", "of_other").alias("near_other")).collect()
    assert len(found) == len(texts) and all(r.extra == [1, None] for r in found)
    for r in found:
        assert r.own == fingerprints(next(text_blocks(pa.array([texts[r.doc_id] or ""]))))[0].tobytes().hex()
        assert 0 <= r.near_changed <= 1 and 0 <= r.near_other <= 1
    assert np.mean([r.near_changed > r.near_other for r in found if r.doc_id < 40]) > 0.95
    alone = document_fingerprints(frame(spark, texts + texts[:9]))
    assert {(r.doc_id % len(texts), r.fingerprint) for r in alone.collect()} == {(r.doc_id, r.own) for r in found}
    assert document_fingerprints(frame(spark, ["a"]).limit(0)).count() == 0
    assert marked.select(fingerprint_likeness("own", F.lit(None).cast("string")).alias("near")).where("near IS NOT NULL").count() == 0


def test_likeness_of_equal_and_empty_texts():
    prints = fingerprints(next(text_blocks(pa.array(["some text of some words", "some text of some words", "", ""]))))
    assert likeness(prints[[0, 2]], prints[[1, 3]]).tolist() == [1, 1]


def test_different_short_texts_differ():
    texts = ["Die tz.", "Thtion.", "a", "b", "ab", "ba", "abcdefghi", "abcdefgxi", "abcdefghijk", "abcdefghixk", ""]
    prints = fingerprints(next(text_blocks(pa.array(texts))))
    assert len({p.tobytes() for p in prints}) == len(texts)
    assert likeness(prints[:1], prints[1:2])[0] < 0.9 and likeness(prints[:1], prints[:1])[0] == 1


def test_licences_in_any_spelling(spark):
    changed = MIT.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2021 Someone").replace("SUBLICENSE", "sub-licence").replace(",", " ,")
    texts = [changed, "Some prose.\n  released under the MIT Licence \nMore prose.", "Released under the MIT License today.", MIT + " But not really.", *odd_texts()]
    documents = frame(spark, texts).selectExpr("*", "'clash' AS licence", "1 AS digest")
    for marks in (LICENCE_MARKS, []):
        found = {tuple(r) for r in scan_licences(documents, known_licences(spark), marks=marks).collect()}
        assert found == {(0, "MIT", True, 0), (1, "MIT", False, 1)}
    assert all(any(mark in wording.lower() for mark in LICENCE_MARKS) for _, wording in KNOWN_LICENCES)
    assert scan_licences(documents.limit(0), known_licences(spark)).count() == 0


def test_licences_wrapped_at_any_width(spark):
    dated = MIT.replace("<year> <copyright holders>", "2021 Someone")
    texts = ["\n".join(textwrap.fill(line, width) for line in dated.split("\n")) for width in range(30, 121)]
    assert any("\nCOPYRIGHT HOLDERS BE" in t for t in texts)
    found = scan_licences(frame(spark, texts), known_licences(spark)).where("whole_text")
    assert sorted(r.doc_id for r in found.collect()) == list(range(len(texts)))


def test_whole_licences_under_usual_titles_and_names(spark):
    # holders made up for the test
    stated = "Copyright (c) 2021, Some University\nAll rights reserved.\n\n"
    texts = {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in files("onomast.llm").joinpath("licences").iterdir()}
    mit = MIT.partition("<copyright holders>")[2]
    bsd = texts["BSD-3-Clause"].replace("the copyright holder nor", "Some University nor").replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    header = texts["Apache-2.0"][texts["Apache-2.0"].rindex("Copyright [yyyy]") :].replace("[yyyy] [name of copyright owner]", "2021 Someone")
    cases = [(name, stated + text if name.startswith("BSD") else text) for name, text in texts.items()]
    cases += [("MIT", stated + mit), ("MIT", f"The MIT License (MIT)\n\n{stated}{mit}"), ("BSD-3-Clause", stated + bsd), ("Apache-2.0", header)]
    cases += [(name, texts[name].partition("END OF TERMS")[0]) for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only")]
    found = scan_licences(frame(spark, [text for _, text in cases]), known_licences(spark)).where("whole_text")
    assert sorted((r.doc_id, r.licence) for r in found.collect()) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_only_copyright_statements_are_left_out(spark):
    # statements made up for the test
    statements = ["Copyright (c) 2021 Someone", "(C) Copyright 1999 Someone", "# Copyright: The Some Authors", "© Someone", "(c) 2020 Someone", "copyright <year> <owner>", "Copyright 2020", "All rights reserved."]
    sentences = ["copyright owner that is granting", "Copyright and Related Rights", "(c) You must retain", "copyrighted works", "copyright, patent", "copyright"]
    rows = frame(spark, statements + sentences).select("doc_id", canonical_text(F.col("text")).alias("words"))
    assert {r.doc_id for r in rows.where("words = ''").collect()} == set(range(len(statements)))


def test_packing_is_whole_and_fits(spark):
    rng = random.Random(5)
    lengths = [None, 0, 1, 64, 65, 1000, 64, *(rng.randint(1, 90) for _ in range(500))]
    documents = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, tokens int").selectExpr("*", "1 AS start", "2 AS shard")
    for shard_pieces in (50_000, 60):
        rows = pack_documents(documents, "tokens", permitted=(16, 32, 64), shard_pieces=shard_pieces).collect()
        placed, sequences = {}, {}
        for r in rows:
            placed.setdefault(r.doc_id, []).append((r.start, r.length))
            if r.sequence_id is not None:
                sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.position, r.length))
        for i, length in enumerate(lengths):
            assert sorted(placed[i]) == [(s, min(64, (length or 0) - s)) for s in range(0, max(length or 0, 1), 64)]
        for (_, size), pieces in sequences.items():
            ends = np.cumsum([n for _, n in sorted(pieces)])
            assert [p for p, _ in sorted(pieces)] == [0, *ends[:-1]]
            assert size == min(s for s in (16, 32, 64) if s >= ends[-1])
        assert sum(n or 0 for n in lengths) > 0.9 * sum(size for _, size in sequences)


def test_fullest_open_sequence_is_taken():
    sequence, offset, size = pack(np.array([60, 50, 14, 4]), (64,))
    assert sequence.tolist() == [0, 1, 1, 0] and offset.tolist() == [0, 0, 50, 60] and size.tolist() == [64, 64]


def test_sequence_length_suits_what_is_still_to_come():
    halves = np.full(700, 1100)
    _, _, size = pack(halves, SEQUENCE_LENGTHS)
    assert size.tolist() == [8192] * 100
    # too few short pieces to fill a short sequence for every long one
    mixed = np.concatenate([halves, np.full(70, 900)])
    _, _, size = pack(mixed, SEQUENCE_LENGTHS)
    assert sum(sequence_cost(n) for n in size.tolist()) < 1.4 * mixed.sum()
    _, _, size = pack(np.repeat([1100, 940], 100), SEQUENCE_LENGTHS)
    assert size.tolist() == [2048] * 100


def test_fingerprints_equal_counting_one_by_one():
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcdé 漢\n", k=rng.randrange(SPAN, 400))) for _ in range(12)]
    for block in text_blocks(pa.array(texts)):
        counts = [[0] * BUCKETS for _ in texts]
        for row, text in enumerate(t.encode() for t in texts):
            for kind, (second, third) in enumerate(TRIPLETS):
                for at in range(len(text) - third):
                    value = text[at] + (text[at + second] << 8) + (text[at + third] << 16) + (kind << 24)
                    counts[row][value * 0x9E3779B1 % 2**32 >> 24] += 1
        assert all(np.array_equal(bucket_counts(block, size), counts) for size in (5, 64, 1 << 20))
        for found, count in zip(fingerprints(block), counts, strict=True):
            quartiles = [sorted(count)[q * BUCKETS // 4 - 1] for q in (1, 2, 3)]
            codes = [sum(c > limit for limit in quartiles) for c in count]
            assert found[1:].tolist() == [sum(codes[i + k] << 2 * k for k in range(4)) for i in range(0, BUCKETS, 4)]


def test_packing_equals_looking_at_every_open_sequence():
    rng = np.random.default_rng(3)
    lengths = -np.sort(-rng.integers(1, 65, 400))
    held = []
    for length in lengths.tolist():
        fitting = [i for i, used in enumerate(held) if used + length <= 64]
        if fitting:
            held[max(fitting, key=lambda i: held[i])] += length
        else:
            held.append(length)
    sequence, _, _ = pack(lengths, (64,))
    assert sorted(np.bincount(sequence, lengths).tolist()) == sorted(held)
