"""Language identification with a small byte convolutional network in numpy.

Texts are cut into windows of fixed length. A window's bytes are embedded, filters of several widths run over them, each
filter keeps its largest response, and a softmax over these gives the language. A text's prediction
is the mean over all of its windows. For scoring, embedding and filters are folded into one table per filter place, so
that a response is a sum of looked-up rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm.labelled_sample import not_held_out
from onomast.llm.textblocks import TextBlock, mix, text_blocks
from onomast.sources.tables import read_table

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
TRAINING_WINDOWS = 6000
UNDETERMINED = "und"


@dataclass
class ByteConvNet:
    """Parameters: byte embedding, one filter bank for each width, and the softmax layer. Byte 0 is padding."""

    languages: list[str | None]
    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def tables(self) -> list[np.ndarray]:
        """For each width, the responses that a byte adds at each place of the filter: (width, 256, filters)."""
        return [np.einsum("be,wef->wbf", self.embedding, bank).astype(np.float32) for bank in self.filters]


def _responses(windows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Filter responses at every place of the windows: (places, windows, filters)."""
    places = windows.shape[1] - len(table) + 1
    columns = windows.T
    out = table[0].take(columns[:places], axis=0)
    for offset in range(1, len(table)):
        out += table[offset].take(columns[offset : offset + places], axis=0)
    return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def window_probabilities(net: ByteConvNet, tables: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Language probabilities of byte windows (windows, WINDOW)."""
    pooled = np.concatenate([_responses(windows, t).max(axis=0) for t in tables], axis=1)
    return _softmax(np.maximum(pooled, 0) @ net.weights + net.bias)


def train(windows: np.ndarray, targets: np.ndarray, languages: list[str | None], epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit the network to byte windows by Adam; the gradient of a pooled response goes to the place that gave it."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet(
        languages,
        rng.normal(0, 0.5, (256, EMBEDDING)),
        [rng.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, FILTERS)) for w in WIDTHS],
        rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))),
        np.zeros(len(languages)),
    )
    net.embedding[0] = 0
    parameters = [net.embedding, *net.filters, net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            x, n = windows[rows], len(rows)
            maps = [_responses(x, t) for t in net.tables()]
            peaks = [m.argmax(axis=0) for m in maps]
            pooled = np.concatenate([np.take_along_axis(m, p[None], axis=0)[0] for m, p in zip(maps, peaks, strict=True)], axis=1)
            active = np.maximum(pooled, 0)
            slope = _softmax(active @ net.weights + net.bias)
            slope[np.arange(n), targets[rows]] -= 1
            slope /= n
            back = (slope @ net.weights.T) * (pooled > 0)
            gradients = [np.zeros_like(net.embedding)]
            for k, (bank, peak) in enumerate(zip(net.filters, peaks, strict=True)):
                pushed = back[:, k * FILTERS : (k + 1) * FILTERS]
                gradient = np.zeros_like(bank)
                for offset in range(len(bank)):
                    seen = x[np.arange(n)[:, None], peak + offset]
                    gradient[offset] = np.einsum("nfe,nf->ef", net.embedding[seen], pushed)
                    np.add.at(gradients[0], seen, pushed[:, :, None] * bank[offset].T)
                gradients.append(gradient)
            gradients += [active.T @ slope, slope.sum(axis=0)]
            gradients[0][0] = 0
            step += 1
            for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def window_places(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows begin that cover every byte of the texts, the row of each and its number there, from 0 on.

    The last window of a text ends with it. An empty text has no window.
    """
    lengths = np.diff(block.offsets)
    counts = -(-lengths // WINDOW)
    row = np.repeat(np.arange(block.rows), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return block.offsets[row] + np.minimum(number * WINDOW, np.maximum(lengths[row] - WINDOW, 0)), row, number


def read_windows(block: TextBlock, start: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Bytes of the windows (windows, WINDOW); a text shorter than a window is padded with zeros."""
    place = start[:, None] + np.arange(WINDOW)
    inside = place < block.offsets[row + 1][:, None]
    return np.where(inside, block.data[np.minimum(place, len(block.data) - 1)], 0).astype(np.uint8)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def _without_letters(block: TextBlock) -> np.ndarray:
    """Which texts have no letter of any script."""
    plain = np.zeros(block.rows, bool)
    filled = np.diff(block.offsets) > 0
    if filled.any():
        folded = block.data | 0x20
        plain[filled] = np.logical_or.reduceat((folded >= 97) & (folded <= 122), block.offsets[:-1][filled])
    return np.array([not found and not _has_letter(block.text(i)) for i, found in enumerate(plain)], bool)


def _draw_windows(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Rows (seed, language, text) to the windows with a letter whose hash is below ``limit``: draw, language, window."""
    for batch in batches:
        seeds = batch.column(0).to_numpy().view(np.uint64)
        for block in text_blocks(batch.column(2)):
            start, row, number = window_places(block)
            draw = mix(seeds[block.first_row + row] + mix(number.astype(np.uint64) + np.uint64(1))) >> np.uint64(32)
            drawn = np.flatnonzero(draw < limit)
            windows = [w.tobytes().rstrip(b"\0") for w in read_windows(block, start[drawn], row[drawn])]
            lettered = np.array([_has_letter(w) for w in windows], bool)
            languages = batch.column(1).take(pa.array(block.first_row + row[drawn[lettered]]))
            found = pa.array([w for w, kept in zip(windows, lettered, strict=True) if kept], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(draw[drawn[lettered]].astype(np.int64)), languages, found], ["draw", "language", "window"])


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", max_windows: int = TRAINING_WINDOWS) -> ByteConvNet:
    """Train on up to ``max_windows`` windows of the labelled texts.

    The sample is drawn from the windows of all these texts, by a hash of the id and the window's number, so any part of any
    text can be in it. Only windows are put in order, never texts. Some are shortened, so that short texts are known too.
    Without any labelled text the network knows no language: it answers null.
    """
    texts = labelled.where(F.col(language_column).isNotNull() & (F.length(text_column) > 0))
    texts = texts.select(F.xxhash64(id_column).alias("seed"), F.col(language_column).alias("language"), F.col(text_column).alias("text"))
    total = texts.agg(F.sum(F.ceil(F.octet_length("text") / WINDOW))).first()[0] or 1
    limit = int(min(1.5 * max_windows / total, 1) * (1 << 32))
    sample = texts.mapInArrow(lambda batches: _draw_windows(batches, limit), "draw long, language string, window binary")
    rows = sample.orderBy("draw", "language", "window").limit(max_windows).collect()
    languages = sorted({r.language for r in rows}) or [None]
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for i, r in enumerate(rows):
        taken = r.window[: WINDOW if i % 4 else 8 + i % 64]
        windows[i, : len(taken)] = np.frombuffer(taken, np.uint8)
    return train(windows, np.array([languages.index(r.language) for r in rows]), languages)


def identify_languages(documents: DataFrame, net: ByteConvNet, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text: id, lang_pred, score (the mean probability of that language over all windows).

    A text that is null or has no letter gets ``und`` and score 0. Other texts get null and score 0 if the network knows no
    language. Every row gives one row, repeated ones too.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.tables()
        names = np.array([*net.languages, UNDETERMINED], object)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                start, row, _ = window_places(block)
                sums = np.zeros((block.rows, len(net.languages)))
                for first in range(0, len(row), 256):
                    part = slice(first, first + 256)
                    np.add.at(sums, row[part], window_probabilities(net, tables, read_windows(block, start[part], row[part])))
                means = sums / np.maximum(np.bincount(row, minlength=block.rows), 1)[:, None]
                blank = _without_letters(block)
                best = np.where(blank, len(net.languages), means.argmax(axis=1))
                score = np.where(blank | (net.languages == [None]), 0.0, means.max(axis=1))
                ids = batch.column(0)[block.first_row : block.first_row + block.rows]
                yield pa.RecordBatch.from_arrays([ids, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))], ["id", "lang_pred", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    documents = read_table(spark, data_dir, "documents")
    learned = not_held_out("doc_id", 3, 1)
    found = identify_languages(documents, fit_languages(documents.where(learned)))
    return found.select("doc_id", (~learned).alias("held_out"), "lang_pred", "score")
