"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's features describe its own characters and words and those of the lines next to it;
the chain adds how good and bad lines follow each other. The forward-backward pass gives each line's probability of
being good, and the mean of these, weighted by line length, is the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm.labelled_sample import labelled_texts, not_held_out
from onomast.llm.staging import staged
from onomast.llm.textblocks import BLOCK_BYTES, WHITE_SPACE, SpanHasher, TextBlock, byte_set, text_blocks, words
from onomast.sources.tables import read_table

TRAINING_TEXTS = 5000
#: Lines that are learned from as one chain; a text with more gives several. And lines that one task trains on, about.
CHAIN_LINES = 1000
SHARD_LINES = 200_000
#: Texts with more lines than this are scored in slices side by side.
LONG_CHAIN = 4096
THRESHOLD = 0.3

_SEPARATORS = byte_set(WHITE_SPACE)
_HASHER = SpanHasher(41, fold_case=True)
_KINDS = np.full(256, 1, np.uint8)  # lower case and bytes of other characters
_KINDS[65:91] = 2
_KINDS[48:58] = 3
_KINDS[[b for b in range(128) if not chr(b).isalnum()]] = 4
_KINDS[[ord(c) for c in ".,;:!?'-\""]] = 5
_KINDS[_SEPARATORS] = 0


@dataclass
class Lines:
    """Lines of a block of texts: each line's own features, its length in bytes, and the first line of each row."""

    own: np.ndarray
    length: np.ndarray
    first: np.ndarray

    def features(self) -> np.ndarray:
        """Own features, their squares, those of the lines before and after in the same text, and a constant."""
        before, after = np.zeros_like(self.own), np.zeros_like(self.own)
        before[1:], after[:-1] = self.own[:-1], self.own[1:]
        before[self.first[:-1]] = 0
        after[self.first[1:] - 1] = 0
        return np.concatenate([self.own, self.own**2, before, after, np.ones((len(self.own), 1))], axis=1)


def whole_lines(block: TextBlock, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """A block as it is, or one long text in slices that end with a line.

    A line of more than ``max_bytes`` counts as several.
    """
    start, size = 0, len(block.data)
    while size - start > max_bytes:
        breaks = np.flatnonzero(block.data[start : start + max_bytes] == 10)
        end = start + (int(breaks[-1]) if len(breaks) else max_bytes)
        yield TextBlock(block.first_row, block.data[start:end], np.array([0, end - start]))
        start = end + bool(len(breaks))
    yield TextBlock(block.first_row, block.data[start:], block.offsets if not start else np.array([0, size - start]))


def describe_lines(block: TextBlock) -> Lines:
    """Describe every line; a text has one line more than line feeds, and an empty text one empty line."""
    breaks = np.flatnonzero(block.data == 10)
    row_of_break = np.searchsorted(block.offsets, breaks, "right") - 1
    first = np.arange(block.rows + 1) + np.searchsorted(breaks, block.offsets)
    count = int(first[-1])
    starts = np.empty(count, np.int64)
    starts[first[:-1]] = block.offsets[:-1]
    starts[np.arange(len(breaks)) + row_of_break + 1] = breaks + 1
    ends = np.empty(count, np.int64)
    ends[first[1:] - 1] = block.offsets[1:]
    ends[np.arange(len(breaks)) + row_of_break] = breaks
    kinds = _KINDS[block.data]
    counts = []
    for kind in range(1, 6):
        running = np.concatenate([[0], np.cumsum(kinds == kind)])
        counts.append(running[ends] - running[starts])
    lower, upper, digits, symbols, marks = counts
    length = np.maximum(ends - starts, 1)
    found = words(block, _SEPARATORS)
    hashes = _HASHER.bytes(block.data, found.starts, found.ends)
    line = np.searchsorted(starts, found.starts, "right") - 1
    order = np.lexsort((hashes, line))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (line[order][1:] != line[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    total = np.bincount(line, minlength=count)
    distinct = np.bincount(line[order][fresh], minlength=count)
    again = np.zeros(len(line), bool)
    again[1:] = (line[1:] == line[:-1]) & (hashes[1:] == hashes[:-1])
    echoes = np.bincount(line, again, count)
    closed = np.bincount(line, np.isin(kinds[found.ends - 1], (4, 5)), count)
    some = np.maximum(total, 1)
    own = np.stack(
        [
            lower / length, upper / length, digits / length, symbols / length, marks / length,
            np.log1p(total) / 5, distinct / some, echoes / some, np.log1p(distinct) / 5, closed / some,
            np.minimum((lower + upper + digits + symbols + marks) / some, 20) / 10, total == 0,
        ],
        axis=1,
    ).astype(np.float64)
    return Lines(own, ends - starts, first)


def _chains(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of similar numbers of lines together: line numbers (texts, places) and which places are filled."""
    counts = np.diff(first)
    order = np.argsort(counts, kind="stable")
    start = 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and counts[order[stop]] <= 1.5 * counts[order[start]] + 2:
            stop += 1
        rows = order[start:stop]
        place = np.arange(counts[rows[-1]])
        filled = place < counts[rows][:, None]
        yield np.where(filled, first[rows][:, None] + place, 0), filled
        start = stop


def _marginals(scores: np.ndarray, steps: np.ndarray, filled: np.ndarray, weight: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of (bad, good) scores: P(good) by line, and the expected transitions, by chain weight."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(steps)
    n, length, _ = emit.shape
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] = np.where(filled[:, t, None], now / now.sum(axis=1, keepdims=True), forward[:, t - 1])
    pairs = np.zeros((2, 2))
    for t in range(length - 2, -1, -1):
        ahead = emit[:, t + 1] * backward[:, t + 1]
        now = ahead @ step.T
        both = forward[:, t, :, None] * step * ahead[:, None, :]
        both = both / both.sum(axis=(1, 2), keepdims=True)
        pairs += np.einsum("nab,n->ab", both, filled[:, t + 1] * weight)
        backward[:, t] = np.where(filled[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    good = forward * backward
    return good[:, :, 1] / good.sum(axis=2), pairs


def _long_marginals(score: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """P(good) of every line of one long chain.

    The chain is cut into slices that advance side by side. A first pass multiplies each slice's transitions, which gives
    the messages that arrive at its ends; a second one takes them through the slice.
    """
    size = int(np.ceil(np.sqrt(len(score))))
    slices = -(-len(score) // size)
    emit = np.ones((slices * size, 2))
    emit[: len(score), 0], emit[: len(score), 1] = np.exp(-np.maximum(score, 0)), np.exp(np.minimum(score, 0))
    move = np.exp(steps)[None] * emit[:, None, :]
    move[0] = emit[0] / 2
    move[len(score) :] = np.eye(2)
    move = move.reshape(slices, size, 2, 2).transpose(1, 0, 2, 3)
    whole = np.broadcast_to(np.eye(2), (slices, 2, 2))
    for now in move:
        whole = whole @ now
        whole = whole / whole.sum(axis=(1, 2), keepdims=True)
    forward, backward = np.ones((slices, 2)), np.ones((slices, 2))
    for i in range(1, slices):
        forward[i] = forward[i - 1] @ whole[i - 1]
        forward[i] /= forward[i].sum()
        backward[-i - 1] = whole[-i] @ backward[-i]
        backward[-i - 1] /= backward[-i - 1].sum()
    reached = np.empty((size, slices, 2))
    for t, now in enumerate(move):
        forward = np.einsum("na,nab->nb", forward, now)
        forward = reached[t] = forward / forward.sum(axis=1, keepdims=True)
    for t in range(size - 1, -1, -1):
        reached[t] *= backward
        backward = np.einsum("nab,nb->na", move[t], backward)
        backward = backward / backward.sum(axis=1, keepdims=True)
    good = reached[:, :, 1] / reached.sum(axis=2)
    return good.T.ravel()[: len(score)]


@dataclass
class LineModel:
    """Weights of the features for a good line, and scores of the transitions between bad (0) and good (1) lines."""

    weights: np.ndarray
    steps: np.ndarray

    def line_scores(self, parts: Iterable[Lines]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score and length of every line of a block's parts, and the first line of each text.

        Only these numbers are kept of a part. What a line adds to its neighbours' scores is worked out with its own, so it
        also reaches over the end of a part.
        """
        own, squares, before, after = self.weights[:-1].reshape(4, -1)
        kept = [
            (lines.own @ own + lines.own**2 @ squares + self.weights[-1], lines.own @ before, lines.own @ after, lines.length, lines.first)
            for lines in parts
        ]
        scores, to_next, to_previous, length = (np.concatenate([part[i] for part in kept]) for i in range(4))
        first = kept[0][4] if len(kept) == 1 else np.array([0, len(scores)])
        to_next[first[1:] - 1] = 0
        to_previous[first[:-1]] = 0
        scores[1:] += to_next[:-1]
        scores[:-1] += to_previous[1:]
        return scores, length, first

    def good_lines(self, score: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of being good for every line, by its score and the first line of each text."""
        out = np.empty(len(score))
        for place, filled in _chains(first):
            if place.shape[1] > LONG_CHAIN:
                for lines, own in zip(place, filled, strict=True):
                    out[lines[own]] = _long_marginals(score[lines[own]], self.steps)
            else:
                scores = np.stack([np.zeros(place.shape), score[place]], axis=2)
                out[place[filled]] = _marginals(scores, self.steps, filled)[0][filled]
        return out


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent (Adam) on the weighted likelihood of the lines' labels.

    Chain ``i`` has the lines from ``first[i]`` on; all of them have its label and its weight.
    """
    counts = np.diff(first)
    label, weight = np.repeat(labels, counts).astype(float), np.repeat(weights, counts)
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    # Chains come in groups of similar length; the line in their first place tells which ones they are.
    chains = [(place, filled, weight[place[:, 0]]) for place, filled in _chains(first)]
    seen = np.diag([((counts - 1) * weights)[labels == v].sum() for v in (0, 1)])
    parameters = [model.weights, model.steps]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, rounds + 1):
        score = features @ model.weights
        good, pairs = np.empty(len(score)), np.zeros((2, 2))
        for place, filled, own in chains:
            scores = np.stack([np.zeros(place.shape), score[place]], axis=2)
            marginal, expected = _marginals(scores, model.steps, filled, own)
            good[place[filled]] = marginal[filled]
            pairs += expected
        gradients = [
            features.T @ ((label - good) * weight) / weight.sum() - decay * model.weights,
            (seen - pairs) / weight.sum() - 0.1 * model.steps,
        ]
        for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _line_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of all lines of the texts, in chains of up to ``CHAIN_LINES``."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            chains = []
            for part in whole_lines(block):
                lines = describe_lines(part)
                features = lines.features().astype(np.float32)
                for row, (a, b) in enumerate(zip(lines.first, lines.first[1:], strict=False)):
                    chains += [(row, features[i : min(i + CHAIN_LINES, b)]) for i in range(a, b, CHAIN_LINES)]
            row, sizes = np.array([row for row, _ in chains]), np.array([len(f) for _, f in chains])
            weights = 1 / np.bincount(row, sizes)[row]
            known = [batch.column(name).take(pa.array(row + block.first_row)) for name in ("id", "label")]
            packed = pa.array([f.tobytes() for _, f in chains], pa.binary())
            yield pa.RecordBatch.from_arrays([*known, pa.array(weights), pa.array(sizes), packed], ["id", "label", "weight", "n_lines", "lines"])


def _train_shard(chains: pa.Table) -> pa.Table:
    chains = chains.sort_by([("id", "ascending"), ("lines", "ascending")])
    features = np.frombuffer(b"".join(chains["lines"].to_pylist()), np.float32).reshape(chains["n_lines"].to_numpy().sum(), -1)
    first = np.append(0, np.cumsum(chains["n_lines"].to_numpy()))
    model = train(features.astype(np.float64), first, chains["label"].to_numpy(), chains["weight"].to_numpy())
    return pa.table({"weights": [model.weights], "steps": [model.steps.ravel()]})


def fit_line_quality(labelled: DataFrame) -> LineModel:
    """Train on all lines of the rows (id, label, text), every text counting alike.

    The lines' features are dealt to shards of about ``SHARD_LINES`` lines. Each trains by itself, and the models are
    averaged; the driver only gets these. Without any row, every line is as likely good as bad, so every score is 0.5.
    """
    kind = labelled.schema["id"].dataType.simpleString()
    schema = f"id {kind}, label int, weight double, n_lines long, lines binary"
    chains = staged(labelled.select("id", "label", "text").mapInArrow(_line_chains, schema), "line-features")
    shards = (chains.agg(F.sum("n_lines")).first()[0] or 0) // SHARD_LINES + 1
    dealt = chains.groupBy(F.pmod(F.xxhash64("id", "lines"), F.lit(shards)).alias("shard"))
    models = dealt.applyInArrow(_train_shard, "weights array<double>, steps array<double>").collect()
    if not models:
        width = describe_lines(next(text_blocks(pa.array(["x"])))).features().shape[1]
        return LineModel(np.zeros(width), np.zeros((2, 2)))
    return LineModel(np.mean([m.weights for m in models], axis=0), np.mean([m.steps for m in models], axis=0).reshape(2, 2))


def score_quality(documents: DataFrame, model: LineModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Quality of every whole text: id, score (0 to 1), good_lines (probability of each line).

    A null text counts as empty: one empty line, judged as such. Every row gives one row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                scores, length, first = model.line_scores(map(describe_lines, whole_lines(block)))
                good, length = model.good_lines(scores, first), np.maximum(length, 1)
                score = np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])
                by_line = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(good.astype(np.float32)))
                ids = batch.column(0)[block.first_row : block.first_row + block.rows]
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.clip(score, 0, 1)), by_line], ["id", "score", "good_lines"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, good_lines array<float>").withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learned = not_held_out("doc_id", 5, 0)
    model = fit_line_quality(labelled_texts(documents, labels.where(learned), "quality", TRAINING_TEXTS))
    scored = score_quality(documents, model)
    return scored.select("doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
