"""Document fingerprints from bucket quartiles of byte triplets.

Byte triplets taken from a sliding window are hashed to buckets and counted. A fingerprint says for each bucket in which
quarter of all bucket counts its own count lies, and it has a code for the length. Small edits move few buckets to another
quarter, so fingerprints can be compared without the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onomast.llm.textblocks import BLOCK_BYTES, TextBlock, text_blocks
from onomast.sources.tables import read_table

BUCKETS = 256
#: Places of the second and third byte of a triplet after its first. Wide triplets say more about a text and less about
#: its language than neighbouring bytes do.
TRIPLETS = ((3, 8), (5, 11))
#: Mean distance of two unrelated quartile codes: at this difference and above, likeness is 0.
UNRELATED = 1.25
LENGTH_STEPS = 8
#: Bytes that the widest triplet spans. In shorter texts, neighbouring bytes are counted too.
SPAN = 1 + max(third for _, third in TRIPLETS)

_MULTIPLIER = np.uint32(0x9E3779B1)


def _buckets(first: np.ndarray, second: np.ndarray, third: np.ndarray, kind: int) -> np.ndarray:
    triplet = first | second << np.uint32(8) | third << np.uint32(16)
    return ((triplet + np.uint32(kind << 24)) * _MULTIPLIER) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _short_text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places in the flat table of counts, one for each triplet of neighbours in texts shorter than SPAN, with blank bytes around them."""
    lengths = np.diff(offsets)
    short = np.flatnonzero((lengths > 0) & (lengths < SPAN))
    inside = np.arange(SPAN - 1) < lengths[short, None]
    padded = np.zeros((len(short), SPAN + 3), np.uint32)
    padded[:, 2 : SPAN + 1][inside] = data[(offsets[short, None] + np.arange(SPAN - 1))[inside]]
    bucket = _buckets(padded[:, :-2], padded[:, 1:-1], padded[:, 2:], len(TRIPLETS))
    return (short[:, None] * BUCKETS + bucket)[np.arange(SPAN + 1) < lengths[short, None] + 2]


def bucket_counts(block: TextBlock, max_bytes: int = BLOCK_BYTES) -> np.ndarray:
    """Counts of hashed triplets: (rows, BUCKETS). A triplet never crosses the end of its text.

    Triplets are hashed ``max_bytes`` of text at a time, so a very long text takes no more memory than others.
    """
    counts = np.zeros(block.rows * BUCKETS, np.int64)
    for start in range(0, len(block.data), max_bytes):
        data = block.data[start : start + max_bytes + SPAN - 1].astype(np.uint32)
        row = np.repeat(np.arange(block.rows), np.diff(np.clip(block.offsets - start, 0, len(data))))
        for kind, (second, third) in enumerate(TRIPLETS):
            n = min(len(data) - third, max_bytes)
            if n <= 0:
                continue
            bucket = _buckets(data[:n], data[second : second + n], data[third : third + n], kind)
            inside = row[:n] == row[third : third + n]
            counts += np.bincount((row[:n] * BUCKETS + bucket)[inside], minlength=len(counts))
    np.add.at(counts, _short_text_counts(block.data, block.offsets), 1)
    return counts.reshape(block.rows, BUCKETS)


def fingerprints(block: TextBlock) -> np.ndarray:
    """One fingerprint per text: a length byte, then two bits for each bucket."""
    counts = bucket_counts(block)
    ordered = np.sort(counts, axis=1)
    codes = sum((counts > ordered[:, q * BUCKETS // 4 - 1][:, None]).astype(np.uint8) for q in (1, 2, 3))
    four = codes.reshape(block.rows, -1, 4)
    packed = four[:, :, 0] | four[:, :, 1] << 2 | four[:, :, 2] << 4 | four[:, :, 3] << 6
    length = np.minimum(np.round(LENGTH_STEPS * np.log2(1 + np.diff(block.offsets))), 255).astype(np.uint8)
    return np.concatenate([length[:, None], packed], axis=1)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Likeness (0 to 1) of fingerprints, row by row: 1 minus the bounded difference score."""

    def codes(prints: np.ndarray) -> np.ndarray:
        return np.stack([prints[:, 1:] >> shift & 3 for shift in (0, 2, 4, 6)], axis=2).astype(np.int16)

    apart = np.abs(codes(left) - codes(right)).sum(axis=(1, 2)) / (BUCKETS * UNRELATED)
    length = np.abs(left[:, 0].astype(np.int16) - right[:, 0]) / (16 * LENGTH_STEPS)
    return 1 - np.minimum(apart + length, 1)


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([p.tobytes().hex() for p in prints], pa.string())


def _column_fingerprints(texts: pa.Array) -> pa.Array:
    parts = [_hex(fingerprints(block)) for block in text_blocks(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def with_fingerprints(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """The rows with a fingerprint (hexadecimal) in place of each text column that ``names`` gives a new name.

    A null text counts as empty. Every row gives one row, and all other columns stay as they are.
    """
    fields = [T.StructField(names.get(f.name, f.name), T.StringType() if f.name in names else f.dataType) for f in rows.schema]
    replaced, columns = [f.name in names for f in rows.schema], [f.name for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_column_fingerprints(c) if text else c for c, text in zip(batch.columns, replaced, strict=True)]
            yield pa.RecordBatch.from_arrays(values, columns)

    return rows.mapInArrow(run, T.StructType(fields))


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness (0 to 1) of two fingerprint columns; null if either is null."""
    known = (left.notna() & right.notna()).to_numpy()
    out = pd.Series(np.nan, left.index)
    if known.any():
        prints = [np.frombuffer(bytes.fromhex("".join(c[known])), np.uint8).reshape(known.sum(), -1) for c in (left, right)]
        out[known] = likeness(*prints)
    return out


def document_fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every whole text: id, fingerprint (hexadecimal). A null text counts as empty."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return with_fingerprints(rows, {"text": "fingerprint"}).withColumnRenamed("id", id_column)


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return document_fingerprints(read_table(spark, data_dir, "documents"))
