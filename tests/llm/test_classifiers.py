"""Held-out accuracy of the classifiers on labelled documents, and defined results on odd texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from onomast.llm import byte_conv_language, line_quality, toxicity
from onomast.llm.textblocks import text_blocks
from tests.llm.support import data_folder, frame, odd_texts


def held_out(spark, result, scale, label):
    """Held-out rows of a result with their label, as (label, row)."""
    table, column = ("documents", "lang") if label == "lang" else ("labels", label)
    labels = spark.read.parquet(f"{data_folder(scale)}/{table}.parquet").select("doc_id", F.col(column).alias("label"))
    return result.where("held_out").join(labels.where("label IS NOT NULL"), "doc_id").collect()


def ranking(rows):
    """Share of (label 1, label 0) pairs that the score puts in order."""
    one, zero = (np.array([r.score for r in rows if r.label == v]) for v in (1, 0))
    return (one[:, None] > zero).mean() + (one[:, None] == zero).mean() / 2


def test_languages(spark):
    rows = held_out(spark, byte_conv_language.document_languages(spark, data_folder("sf0.1")), "sf0.1", "lang")
    assert np.mean([r.label == r.lang_pred for r in rows]) > 0.97


def test_toxicity(spark):
    rows = held_out(spark, toxicity.document_toxicity(spark, data_folder("sf0.1")), "sf0.1", "toxic")
    assert ranking(rows) > 0.95
    assert np.mean([r.predicted for r in rows if r.label == 0]) < 0.01


def test_quality(spark):
    rows = held_out(spark, line_quality.document_quality(spark, data_folder("sf0.1")), "sf0.1", "quality")
    assert ranking(rows) > 0.98
    assert np.mean([r.predicted for r in rows if r.label == 1]) > 0.98


@pytest.fixture(scope="module")
def odd(spark):
    rows = frame(spark, odd_texts()).withColumn("score", F.lit("clash")).withColumn("id", F.lit("clash"))
    return rows.unionAll(rows.limit(3))


def test_odd_texts_have_a_language_or_none(spark, odd):
    windows = np.zeros((40, byte_conv_language.WINDOW), np.uint8)
    windows[:20, :50], windows[20:, :50] = ord("a"), ord("b")
    net = byte_conv_language.train(windows, np.repeat([0, 1], 20), ["xa", "xb"])
    rows = byte_conv_language.identify_languages(odd, net).collect()
    assert len(rows) == odd.count()
    silent = {i for i, t in enumerate(odd_texts()) if not any(c.isalpha() for c in t or "")}
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == silent
    assert all(0 <= r.score <= 1 for r in rows)
    assert byte_conv_language.identify_languages(odd.limit(0), net).count() == 0


def test_odd_texts_have_scores(spark, odd):
    labelled = spark.createDataFrame([(i, i % 2, ["calm words\nin lines", "RUDE!! ###\n$$$ WORDS"][i % 2]) for i in range(60)], "id long, label int, text string")
    for scored in (toxicity.score_toxicity(odd, toxicity.fit_toxicity(labelled)), line_quality.score_quality(odd, line_quality.fit_line_quality(labelled))):
        rows = scored.collect()
        assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
        assert len({round(r.score, 9) for r in rows if r.doc_id in (3, 10)}) == 1


def test_results_without_any_labelled_text(spark, odd):
    net = byte_conv_language.fit_languages(odd.withColumn("lang", F.lit(None).cast("string")))
    found = byte_conv_language.identify_languages(odd, net).collect()
    assert {(r.lang_pred, r.score) for r in found} == {(None, 0.0), ("und", 0.0)}
    nothing = spark.createDataFrame([], "id long, label int, text string")
    for scored in (toxicity.score_toxicity(odd, toxicity.fit_toxicity(nothing)), line_quality.score_quality(odd, line_quality.fit_line_quality(nothing))):
        assert {round(r.score, 9) for r in scored.collect()} == {0.5}


def test_quality_learns_from_all_lines_of_long_texts(spark):
    # texts made up for the test; what tells them apart comes after more lines than one chain has
    texts = [(i, i % 2, "\n".join(["top"] * 1500 + [["RUDE!! ###", "calm words in lines"][i % 2]] * 1500)) for i in range(20)]
    labelled = spark.createDataFrame(texts, "id int, label int, text string")
    new = spark.createDataFrame([(0, "\n".join(["RUDE!! ###"] * 9)), (1, "\n".join(["calm words in lines"] * 9))], "doc_id int, text string")
    scores = dict(line_quality.score_quality(new, line_quality.fit_line_quality(labelled)).select("doc_id", "score").collect())
    assert scores[0] < 0.2 and scores[1] > 0.8


def test_long_texts_are_scored_in_slices_like_short_ones():
    rng = np.random.default_rng(3)
    score, steps = rng.normal(0, 3, 5000), rng.normal(size=(2, 2))
    chain = np.stack([np.zeros((1, 5000)), score[None]], axis=2)
    assert np.allclose(line_quality._marginals(chain, steps, np.ones((1, 5000), bool))[0][0], line_quality._long_marginals(score, steps))
    model = line_quality.LineModel(rng.normal(size=49), steps)
    block = next(text_blocks(pa.array(["\n".join(["Some, words!", "", "1 2 3", "x" * 30][i % 4] for i in rng.integers(0, 4, 400)) + "\n"])))
    whole, parts = (model.line_scores(map(line_quality.describe_lines, line_quality.whole_lines(block, size))) for size in (1 << 20, 64))
    assert all(np.allclose(a, b) for a, b in zip(whole, parts, strict=True)) and len(whole[0]) == 401


def test_forward_backward_matches_all_labelings():
    """Marginals of a short chain, against the sum over every sequence of labels."""
    rng = np.random.default_rng(8)
    scores, steps = rng.normal(size=(1, 5, 2)), rng.normal(size=(2, 2))
    good, total = np.zeros(5), 0.0
    for labels in np.ndindex(*[2] * 5):
        weight = np.exp(sum(scores[0, t, x] for t, x in enumerate(labels)) + sum(steps[a, b] for a, b in zip(labels, labels[1:], strict=False)))
        good, total = good + weight * np.array(labels), total + weight
    assert np.allclose(line_quality._marginals(scores, steps, np.ones((1, 5), bool))[0][0], good / total)


def window_loss(net, windows, targets):
    """Mean loss over windows, with every filter applied at every place by loops."""
    total, scores = 0.0, []
    for window, target in zip(windows, targets, strict=True):
        embedded, pooled = net.embedding[window], []
        for bank in net.filters:
            responses = [sum(embedded[at + k] @ bank[k] for k in range(len(bank))) for at in range(len(window) - len(bank) + 1)]
            pooled += np.max(responses, axis=0).tolist()
        out = np.maximum(pooled, 0) @ net.weights + net.bias
        scores.append(np.exp(out) / np.exp(out).sum())
        total -= np.log(scores[-1][target])
    return total / len(windows), np.array(scores)


def test_network_equals_a_plain_convolution_and_learns_down_its_slope():
    rng = np.random.default_rng(4)
    windows, targets = rng.integers(97, 105, (6, byte_conv_language.WINDOW)).astype(np.uint8), np.arange(6) % 3
    names, rate = ["xa", "xb", "xc"], 1e-3
    net, after = (byte_conv_language.train(windows, targets, names, epochs=n, rate=rate) for n in (0, 1))
    loss, scores = window_loss(net, windows, targets)
    assert np.allclose(byte_conv_language.window_probabilities(net, net.tables(), windows), scores, atol=1e-5)
    # The first step of Adam moves every parameter by the learning rate, against the sign of its slope.
    for now, moved in ((net.embedding, after.embedding), (net.filters[1], after.filters[1]), (net.weights, after.weights), (net.bias, after.bias)):
        for at in {tuple(rng.integers(0, s) if s != 256 else int(rng.integers(97, 105)) for s in now.shape) for _ in range(6)}:
            kept = now[at]
            now[at] = kept + 1e-5
            slope = (window_loss(net, windows, targets)[0] - loss) / 1e-5
            now[at] = kept
            if abs(slope) > 1e-3:
                assert np.isclose(moved[at] - kept, -rate * np.sign(slope), rtol=0.01), (at, slope)


def test_languages_are_learned_from_all_parts_of_very_long_texts(spark):
    # texts made up for the test: what tells them apart comes after the first megabyte
    texts = [(1, "12 34\n" * 200_000 + "abc bca " * 100_000, "xa"), (2, "12 34\n" * 200_000 + "xyz zyx " * 100_000, "xb"), (3, None, "xa"), (4, "", None)]
    net = byte_conv_language.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"), max_windows=600)
    new = spark.createDataFrame([(5, "bca abc abc"), (6, "zyx xyz xyz " * 100_000)], "doc_id long, text string")
    assert {tuple(r)[:2] for r in byte_conv_language.identify_languages(new, net).collect()} == {(5, "xa"), (6, "xb")}


def test_toxicity_training_equals_a_plain_loop():
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice([["kind", "calm", "word"], ["rude", "foul", "word"]][i % 2], 12)) for i in range(80)]
    shard = pa.table({"id": range(80), "label": [i % 2 for i in range(80)], "text": texts})
    examples = []
    for text in texts:
        _, feature = toxicity.features(next(text_blocks(pa.array([text]))))
        examples.append([0, *sorted({int(f) % 2**toxicity.FEATURE_BITS for f in feature})])
    z, n = {}, {}

    def weight(f):
        if abs(z.get(f, 0)) <= toxicity.L1:
            return 0.0
        return (np.sign(z[f]) * toxicity.L1 - z[f]) / ((toxicity.BETA + n[f] ** 0.5) / toxicity.ALPHA + toxicity.L2)

    order = np.random.default_rng(5)
    for _ in range(toxicity.EPOCHS):
        for i in order.permutation(80):
            weights = {f: weight(f) for f in examples[i]}
            slope = 1 / (1 + np.exp(-sum(weights.values()))) - i % 2
            for f, w in weights.items():
                grown = n.get(f, 0) + slope**2
                z[f] = z.get(f, 0) + slope - (grown**0.5 - n.get(f, 0) ** 0.5) / toxicity.ALPHA * w
                n[f] = grown
    found = dict(zip(*toxicity._train_shard(shard).to_pydict().values(), strict=True))
    want = {f: weight(f) for f in z if weight(f)}
    assert want and found.keys() == want.keys() and all(np.isclose(found[f], w) for f, w in want.items())
