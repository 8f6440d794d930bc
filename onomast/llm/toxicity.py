"""Toxicity scores by logistic regression on hashed word n-grams and skip-grams, trained with FTRL-proximal.

Every feature has its own learning rate, and the L1 term keeps most weights at exactly zero, so the model is a
short list of weights that is sent to every task. Labelled texts are dealt to shards of bounded size; each
shard trains by itself, and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm.labelled_sample import labelled_texts, not_held_out
from onomast.llm.textblocks import SpanHasher, TextBlock, byte_set, mix, text_blocks
from onomast.sources.tables import read_table

FEATURE_BITS = 20
TRAINING_TEXTS = 20_000
#: A shard holds up to about this many bytes of text; there are at least ``SHARDS``.
SHARDS, SHARD_BYTES = 4, 32 << 20
EPOCHS = 4
ALPHA, BETA, L1, L2 = 3.0, 1.0, 5.0, 1.0
THRESHOLD = 0.3

#: Words are runs of letters: ASCII letters and all bytes of other characters.
_SEPARATORS = byte_set(bytes(b for b in range(128) if not chr(b).isalpha()))
_HASHER = SpanHasher(31, fold_case=True)


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the texts as (row, feature): words, pairs of neighbours, and pairs with one word between.

    Feature 0 is not used by any of them. Repeats are kept.
    """
    hashes, first = _HASHER.block_words(block, _SEPARATORS)
    row = np.repeat(np.arange(block.rows), np.diff(first))
    rows, values = [row], [hashes]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        values.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:] + np.uint64(gap))[same])
        rows.append(row[gap:][same])
    size = np.uint64((1 << FEATURE_BITS) - 1)
    return np.concatenate(rows), (np.concatenate(values) % size).astype(np.int64) + 1


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)


def _train_shard(texts: pa.Table) -> pa.Table:
    """FTRL-proximal over one shard's texts, in order of the hashed id, with feature 0 as the intercept."""
    texts = texts.sort_by("id")
    labels = texts["label"].to_numpy()
    examples: list[np.ndarray] = []
    for block in text_blocks(texts["text"].combine_chunks()):
        row, feature = features(block)
        pairs = np.unique(row * (1 << FEATURE_BITS) + feature)
        bounds = np.searchsorted(pairs, np.arange(block.rows + 1) << FEATURE_BITS)
        examples += [np.append(0, pairs[a:b] & ((1 << FEATURE_BITS) - 1)).astype(np.int32) for a, b in zip(bounds, bounds[1:], strict=False)]
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    rng = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            seen = examples[i]
            weights = _weights(z[seen], n[seen])
            slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - labels[i]
            grown = n[seen] + slope * slope
            z[seen] += slope - (np.sqrt(grown) - np.sqrt(n[seen])) / ALPHA * weights
            n[seen] = grown
    weights = _weights(z, n)
    used = np.flatnonzero(weights)
    return pa.table({"feature": pa.array(used, pa.int32()), "weight": weights[used]})


def fit_toxicity(labelled: DataFrame) -> np.ndarray:
    """Weights by feature from the rows (id, label, text), averaged over the shards.

    At most ``2 ** FEATURE_BITS`` weights reach the driver, and most are zero and stay out. Without any row all are
    zero, so every score is 0.5.
    """
    size = labelled.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(SHARDS, -(-size // SHARD_BYTES))
    dealt = labelled.withColumn("shard", F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards)))
    parts = dealt.groupBy("shard").applyInArrow(_train_shard, "feature int, weight double")
    mean = parts.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toPandas()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[mean["feature"]] = mean["weight"]
    return weights


def _score(batches: Iterable[pa.RecordBatch], used: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(1 << FEATURE_BITS)
    weights[used] = values
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            row, feature = features(block)
            weighty = np.flatnonzero(weights[feature])
            pairs = np.unique(row[weighty] * (1 << FEATURE_BITS) + feature[weighty])
            sums = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], block.rows) + weights[0]
            ids = batch.column(0)[block.first_row : block.first_row + block.rows]
            yield pa.RecordBatch.from_arrays([ids, pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], ["id", "score"])


def score_toxicity(documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability that each whole text is toxic: id, score. A null text counts as empty. Every row gives one row."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    used = np.flatnonzero(weights)
    run = partial(_score, used=used, values=weights[used])
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learned = not_held_out("doc_id", 4, 2)
    weights = fit_toxicity(labelled_texts(documents, labels.where(learned), "toxic", TRAINING_TEXTS))
    scored = score_toxicity(documents, weights)
    return scored.select("doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
