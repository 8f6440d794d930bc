"""Exact duplicates of whole texts, found by composable polynomial fingerprints and confirmed chunk by chunk.

The fingerprint of a text is a polynomial in its bytes modulo 2**64, in two independent lanes. Fingerprints of chunks
add up to the fingerprint of the whole once each is multiplied by the base to the power of the bytes before it. So a
huge text is hashed in many tasks, and the order in which the parts arrive does not matter. Texts with equal fingerprints
are then compared as they are, chunk by chunk, with the text that stays; a text that only shares the fingerprint
is grouped by its content instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.llm.staging import staged
from onomast.llm.textblocks import SpanHasher, text_blocks
from onomast.sources.tables import read_table

CHUNK_CHARS = 1 << 20
#: Members of a group that are compared with one copy of the text that stays, and bytes of chunks that meet in one place.
MEMBERS_PER_COPY = 500
COMPARED_BYTES = 64 << 20

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
LANES = ("lane_a", "lane_b")


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; a null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")


def _hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, start, chunk) to rows (id, n_bytes, and the high and low half of each shifted lane)."""
    hashers = [SpanHasher(seed) for seed in (11, 12)]
    for batch in batches:
        starts = batch.column(1).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(2)):
            begin, end = block.offsets[:-1], block.offsets[1:]
            rows = slice(block.first_row, block.first_row + block.rows)
            columns = [batch.column(0)[rows], batch.column(1)[rows], pa.array(end - begin, pa.int64())]
            for hasher in hashers:
                lane = hasher.symbols(hasher.codes[block.data], begin, end)
                for i in np.flatnonzero(starts[rows]):
                    lane[i] = int(lane[i]) * pow(hasher.base, int(starts[rows][i]), 1 << 64) % (1 << 64)
                columns.append(pa.array((lane >> np.uint64(32)).astype(np.int64)))
                columns.append(pa.array((lane & np.uint64(0xFFFFFFFF)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_bytes", "a_high", "a_low", "b_high", "b_low"])


def _sum_modulo(high: str, low: str) -> Column:
    """The sum of 64-bit numbers modulo 2**64, given as halves so that no sum overflows."""
    mask = F.lit(0xFFFFFFFF)
    lows = F.sum(low)
    return F.shiftleft((F.sum(high) + F.shiftright(lows, 32)).bitwiseAND(mask), 32).bitwiseOR(lows.bitwiseAND(mask))


def text_fingerprints(texts: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Fingerprints of the rows (id, raw_chars, text): id, n_bytes, lane_a, lane_b.

    Texts of more than ``chunk_chars`` characters are cut into chunks that are spread over the tasks.
    """
    long_text = F.col("raw_chars") > chunk_chars
    whole = texts.where(~long_text).select("id", F.lit(0).cast("long").alias("start"), F.col("text").alias("chunk"))
    chunks = (
        texts.where(long_text)
        .select("id", "text", F.explode(_places(chunk_chars)).alias("place"))
        .select(
            "id",
            F.octet_length(F.substring("text", F.lit(1), F.col("place") * chunk_chars)).cast("long").alias("start"),
            _chunk(chunk_chars).alias("chunk"),
        )
        .repartition("id", "start")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    hashed = whole.unionAll(chunks).mapInArrow(
        _hash_chunks, f"id {id_type}, start long, n_bytes long, a_high long, a_low long, b_high long, b_low long"
    )
    return (
        hashed.repartition("id")
        .dropDuplicates(["id", "start"])
        .groupBy("id")
        .agg(F.sum("n_bytes").alias("n_bytes"), _sum_modulo("a_high", "a_low").alias("lane_a"), _sum_modulo("b_high", "b_low").alias("lane_b"))
    )


def _places(chunk_chars: int) -> Column:
    """Numbers of the chunks of ``text``; an empty text has one empty chunk."""
    return F.sequence(F.lit(0), F.floor(F.greatest(F.length("text") - 1, F.lit(0)) / chunk_chars).cast("int"))


def _chunk(chunk_chars: int) -> Column:
    return F.substring("text", F.col("place") * chunk_chars + 1, F.lit(chunk_chars))


def _differing(texts: DataFrame, members: DataFrame, chunk_chars: int) -> DataFrame:
    """Ids of members (id, n_bytes, keep_id, group_size) whose text is not that of the text that stays.

    Chunks meet by (keep_id, place, copy): the text that stays is laid out once for every ``MEMBERS_PER_COPY``
    members, or fewer if their chunks are long, so that a very large group is compared in many tasks.
    """
    by_size = F.floor(F.lit(COMPARED_BYTES) / F.greatest(F.least("n_bytes", F.lit(chunk_chars)), F.lit(1)))
    copies = F.ceil(F.col("group_size") / F.greatest(F.least(by_size, F.lit(MEMBERS_PER_COPY)), F.lit(1))).cast("int")
    stays = F.col("id") == F.col("keep_id")
    own_copy = F.array(F.pmod(F.xxhash64("id"), copies).cast("int"))
    chunks = (
        texts.join(members, "id")
        .withColumn("copy", F.explode(F.when(stays, F.sequence(F.lit(0), copies - 1)).otherwise(own_copy)))
        .withColumn("place", F.explode(_places(chunk_chars)))
        .select("id", "keep_id", "copy", "place", stays.alias("stays"), _chunk(chunk_chars).alias("chunk"))
    )
    same_place = Window.partitionBy("keep_id", "copy", "place").orderBy(F.desc("stays"))
    kept_chunk = F.first(F.when(F.col("stays"), F.col("chunk"))).over(same_place)
    return chunks.withColumn("same", F.col("chunk").eqNullSafe(kept_chunk)).where(~F.col("same")).select("id").distinct()


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    fingerprints: Callable[[DataFrame, int], DataFrame] = text_fingerprints,
) -> DataFrame:
    """Group documents whose texts are equal after single-spacing: id, keep_id, group_size, kept.

    The smallest id of a group stays. A null text counts as empty, and all empty texts are one group. Ids are expected
    to be unique: rows that repeat an id with the same text count as one document. Rows without an id are left out.
    ``fingerprints`` can be replaced, for example by a weak one in a test.
    """
    text = F.col(text_column)
    texts = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.coalesce(F.length(text), F.lit(0)).alias("raw_chars"), single_spaced(text).alias("text")
    )
    marks = staged(fingerprints(texts, chunk_chars), "text-fingerprints")
    # The groups are written before they are joined, so that Spark can split a group that holds very many documents.
    groups = marks.groupBy("n_bytes", *LANES).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = staged(groups.where("group_size > 1"), "copy-groups")
    members = marks.join(groups, ["n_bytes", *LANES]).select("id", "n_bytes", "keep_id", "group_size")
    strays = staged(_differing(texts, members, chunk_chars), "fingerprint-collisions")
    placed = marks.join(groups, ["n_bytes", *LANES], "left").select(
        "id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
    if not strays.isEmpty():
        # Equal fingerprints of different texts: these few are grouped by their content, and all groups are counted again.
        contents = texts.join(strays, "id", "left_semi")
        moved = contents.join(contents.groupBy("text").agg(F.min("id").alias("moved_to")), "text").select("id", "moved_to")
        placed = placed.join(moved, "id", "left").select("id", F.coalesce("moved_to", "keep_id").alias("keep_id"))
        sizes = staged(placed.groupBy("keep_id").agg(F.count(F.lit(1)).alias("group_size")), "copy-groups")
        placed = placed.join(sizes, "keep_id")
    return placed.select(F.col("id").alias(id_column), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays, with the digest of the single-spaced text."""
    documents = read_table(spark, data_dir, "documents")
    digests = documents.select("doc_id", F.sha2(single_spaced(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(documents).join(digests, "doc_id")
