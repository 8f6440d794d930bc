"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 32


def smallest_hashes(rows: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` rows, those with the smallest hash of ``key``: the same ones on every run.

    Only hashes below a bound that leaves somewhat more rows than wanted are put in order, so what is gathered to pick
    the rows does not grow with the table.
    """
    number = F.pmod(F.xxhash64(key), F.lit(_HASHES))
    share = 1.5 * max_rows / max(rows.count(), 1)
    return rows.where(number < min(int(share * _HASHES) + 1, _HASHES)).orderBy(number, key).limit(max_rows)


def labelled_texts(documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int, id_column: str = "doc_id") -> DataFrame:
    """Texts of up to ``max_rows`` labelled documents: id, label, text.

    The sample holds the labels with the smallest hash of the id, so it is the same on every run. It is broadcast: its
    size is bounded by ``max_rows`` small rows. Rows without an id, a label or a text are not used.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    sample = smallest_hashes(known.where("id IS NOT NULL AND label IS NOT NULL"), F.col("id"), max_rows).dropDuplicates(["id"])
    texts = documents.select(F.col(id_column).alias("id"), "text").where("text IS NOT NULL")
    return texts.join(F.broadcast(sample), "id").select("id", "label", "text")


def not_held_out(id_column: str, folds: int, held_out: int) -> Column:
    """True for rows outside the held-out fold, by the checksum of the id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds != held_out
