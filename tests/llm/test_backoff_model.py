"""The backoff automaton against n-gram counts in a dictionary, with lists that end inside texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from onomast.llm import backoff_model as module
from onomast.llm.backoff_model import score_texts
from onomast.llm.textblocks import WHITE_SPACE, SpanHasher, byte_set
from tests.llm.support import frame, odd_texts


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", lowered), "<end>"]


class Model:
    """Probabilities of a word after others, by the recursion over ever shorter contexts."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for t in map(split, texts):
            self.counts.update(tuple(t[i : i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1))
        words = {g[0]: c for g, c in self.counts.items() if len(g) == 1 and g != ("<start>",)}
        self.n, self.words = sum(words.values()), list(words)

    def probability(self, word, before):
        if not before:
            return (self.counts[word,] + 0.5) / (self.n + 0.5 * (len(self.words) + 1))
        shorter, seen = self.probability(word, before[1:]), self.counts[before]
        return (self.counts[*before, word] + seen**0.9 * shorter) / (seen + seen**0.9) if seen else shorter

    def score(self, text):
        t = split(text)
        steps = [(t[i], tuple(t[max(0, i - self.order + 1) : i])) for i in range(1, len(t))]
        known = sum(self.counts[w,] > 0 for w, _ in steps)
        return len(steps), self.n, known, *(sum(math.log10(self.probability(w, b if own else ())) for w, b in steps) for own in (False, True))


def some_texts():
    rng = random.Random(4)
    vocabulary = ["The", "a", "Cat", "sat", "on", "mat", "été", "ran", "far"]
    return [" ".join(rng.choices(vocabulary, range(9, 0, -1), k=rng.randint(1, 30))) for _ in range(80)] + odd_texts()


@pytest.mark.parametrize("order", [1, 3])
def test_equals_counting_in_a_dictionary(spark, order):
    texts = some_texts()
    documents = frame(spark, texts + texts[:2]).withColumn("score", F.lit("x")).withColumn("block", F.lit(1))
    model = Model([t for i, t in enumerate(texts + texts[:2]) if i % 3], order)
    found = {r[0]: r[1:] for r in score_texts(documents, F.col("doc_id") % 3 != 0, order=order).collect()}
    assert len(found) == len(texts) + 2
    for i, text in enumerate(texts + texts[:2]):
        assert found[i] == pytest.approx(model.score(text), rel=1e-9), text
    assert sum(model.probability(w, ("the", "a")[: order - 1]) for w in [*model.words, "<new>"]) == pytest.approx(1)


def test_lists_may_end_inside_texts_and_be_cut_by_hash(monkeypatch):
    monkeypatch.setattr(module, "LIST_TOKENS", 7)
    texts = some_texts()[:80]
    halves = [pa.table({"id": ids, "text": [texts[i] for i in ids], "learned": [i % 4 > 0 for i in ids], "block": [b] * 40, "place": ids}) for b, ids in enumerate((range(40), range(40, 80)))]
    lists = pa.concat_tables([module._lists(half, 3, 5) for half in halves])
    answers = pa.concat_tables([module._answers(lists.filter(pc.equal(lists["share"], share))) for share in range(5)])
    model = Model([t for i, t in enumerate(texts) if i % 4], 3)
    for b, half in enumerate(halves):
        own = answers.filter(pc.equal(answers["block"], b))
        for row in module._scores(half, own, 3, model.n, len(model.words)).to_pylist():
            assert tuple(row.values())[1:] == pytest.approx(model.score(texts[row["id"]]), rel=1e-9)


def test_without_texts_to_learn_from(spark):
    row = score_texts(frame(spark, ["a b"]), F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.train_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert score_texts(frame(spark, ["a b"]).limit(0), F.lit(True)).count() == 0


def test_word_hashes_do_not_depend_on_how_a_text_is_cut():
    hasher, separators = SpanHasher(1), byte_set(WHITE_SPACE)
    texts = pa.array([None, "", "one two", "a" * 100 + " b " + "cd" * 60 + "  ", " x", "y" * 64, "tail"])
    codes, first = hasher.words(texts, separators, 1 << 20)
    assert list(np.diff(first)) == [0, 0, 2, 3, 1, 1, 1]
    for size in (1, 2, 7, 8, 64):
        other, begins = hasher.words(texts, separators, size)
        assert (other == codes).all() and (begins == first).all()
