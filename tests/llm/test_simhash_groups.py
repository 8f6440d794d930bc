"""Fingerprints and groups against a plain loop over all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from onomast.llm import simhash_groups as module
from onomast.llm.link_groups import link_groups
from onomast.llm.simhash_groups import fingerprint_links, groups_per_grid, near_duplicate_documents, simhash_groups
from onomast.llm.textblocks import text_blocks
from tests.llm.support import frame, odd_texts


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id in reach over links of at most four bits."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    label[a], changed = label[b], True
    return label


def test_groups_near_copies(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices([f"t{i}" for i in range(900)], k=250)) for _ in range(25)]
    near = [t.replace(" ", "  ", 3).rsplit(" ", 1)[0] + " End" for t in texts[:15]]
    texts = [*texts, *near, *odd_texts(), *near[:4]]
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(frame(spark, texts)).collect()}
    label = groups(prints)
    assert len(set(label.values())) < len(texts)
    assert got == {i: (prints[i], label[i]) for i in prints}
    assert simhash_groups(frame(spark, ["a"]).limit(0)).count() == 0


def test_finer_grids_for_more_fingerprints():
    assert [groups_per_grid(n, 4) for n in (0, 10**6, 10**8, 10**10)] == [2, 2, 3, 5]


@pytest.mark.parametrize(("cell_block", "equal"), [(8192, None), (16, None), (8192, 3), (16, 5)])
def test_links_of_a_dense_cloud_and_a_chain(spark, cell_block, equal):
    rng = np.random.default_rng(4)
    centre, chain = int(rng.integers(1 << 62)), int(rng.integers(1 << 62))
    prints = {centre ^ sum(1 << int(b) for b in rng.choice(62, 3, replace=False)) for _ in range(150)} | {centre}
    for step in range(1, 16):
        chain ^= 15 << 4 * (step % 15)
        prints.add(chain)
    prints |= {int(x) for x in rng.integers(0, 1 << 62, 200)}
    numbered = dict(enumerate(sorted(prints)))
    links = fingerprint_links(spark.createDataFrame(list(numbered.items()), "node long, fingerprint long"), cell_block=cell_block, equal=equal)
    got = {r.node: r.to for r in link_groups(links).collect()}
    assert {i: got.get(i, i) for i in numbered} == groups(numbered)


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_long_texts_are_hashed_in_slices(shingle_words):
    rng = random.Random(7)
    texts = [" ".join("x" * rng.choice([1, 2, 3, 90]) + str(rng.randrange(9)) for _ in range(n)) + end for n in (1, 3, 4, 5, 200) for end in ("", "  \n" * 40)]
    for text in [*texts, " " * 300, "y" * 300, " " * 100 + "a b c d e f"]:
        block = next(text_blocks(pa.array([text])))
        prints = {int(module._block_fingerprints(block, shingle_words, size)[0]) for size in (8, 33, 64, 1 << 20)}
        assert len(prints) == 1, text


def test_documents_of_a_folder(spark, tmp_path):
    # repeated rows, and columns named like those of the result
    texts = [*odd_texts(), "zero"]
    documents = frame(spark, texts).selectExpr("*", "1 AS fingerprint", "'x' AS id", "2 AS component_id")
    documents.unionAll(documents.limit(4)).write.parquet(f"{tmp_path}/documents.parquet")
    found = near_duplicate_documents(spark, str(tmp_path)).select("doc_id", "fingerprint").collect()
    assert {tuple(r) for r in found} == {(i, f"{fingerprint(t):016x}") for i, t in enumerate(texts)}
    assert len(found) == len(texts) + 4
