"""Near-duplicate documents by SimHash, searched through an embedding of fingerprints as segment bit counts.

A fingerprint of 64 bits is cut into 32 segments of two bits, and each segment is mapped to its number of set bits.
The Manhattan distance of two such count vectors is never more than the number of differing bits, so it rules out pairs
cheaply. The count vectors are laid on grids: with at most ``max_bits`` differences over ``max_bits + 2`` groups of
segments, two groups at least have equal counts, hence each pair of groups spans one grid, and any two
close fingerprints share a cell in one of them. The same holds for three groups out of ``max_bits + 3``, and so on: a larger
corpus gets more grids with finer cells, so that cells stay small. Within a cell, the count distance is tested first and
the fingerprints themselves next. Cells hand on a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations
from math import comb
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm.link_groups import link_groups
from onomast.llm.staging import staged
from onomast.llm.textblocks import BLOCK_BYTES, WHITE_SPACE, TextBlock, byte_set, text_blocks, words
from onomast.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Members of a cell that are compared in one task; a larger cell is dealt out as pairs of blocks.
CELL_BLOCK = 8192
#: Comparisons within a cell that take as long as bringing one more row to its cell.
COMPARISONS_PER_ROW = 1000
#: Chance that a segment of two random fingerprints has the same count: (1/4)**2 + (1/2)**2 + (1/4)**2.
EQUAL_SEGMENT = 0.375

_SEPARATORS = byte_set(WHITE_SPACE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[_SEPARATORS] = 32
_LOW_BITS = np.uint64(0x5555555555555555)
_ONE = np.uint64(1)


def _slices(block: TextBlock, shingle_words: int, max_bytes: int) -> Iterator[TextBlock]:
    """A block as it is, or one long text in slices that each begin with the last words of the one before.

    So every shingle lies within exactly one slice. A slice grows until it has a shingle to spare.
    """
    start, size, reach, cut = 0, len(block.data), max_bytes, False
    while size - start > reach:
        part = block.data[start : start + reach]
        found = words(TextBlock(0, part, np.array([0, len(part)])), _SEPARATORS)
        whole = found.ends < len(part)  # the last word may go on
        if whole.sum() > shingle_words:
            yield TextBlock(0, part[: found.ends[whole][-1]], np.array([0, found.ends[whole][-1]]))
            start += int(found.starts[whole][1 - shingle_words]) if shingle_words > 1 else int(found.ends[whole][-1])
            reach, cut = max_bytes, True
        elif whole.any() or len(found.starts):
            reach *= 2
        else:
            start += reach
    last = TextBlock(0, block.data[start:], np.array([0, size - start]) if start else block.offsets)
    if not cut or len(words(last, _SEPARATORS).starts) >= shingle_words:
        yield last


def _block_fingerprints(block: TextBlock, shingle_words: int, max_bytes: int = BLOCK_BYTES) -> np.ndarray:
    """One fingerprint per row: a bit is set if it is set in more than half of the shingle hashes."""
    bits, shingles = np.zeros((block.rows, 64), np.int64), np.zeros(block.rows, np.int64)
    for part in _slices(block, shingle_words, max_bytes):
        rows, part_bits, part_shingles = _bit_counts(part, shingle_words)
        bits[rows] += part_bits
        shingles[rows] += part_shingles
    return np.packbits(2 * bits > shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _bit_counts(block: TextBlock, shingle_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that have words, how often each bit is set in their shingle hashes, and the number of shingles."""
    found = words(block, _SEPARATORS)
    counts = np.diff(found.first)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return filled, np.zeros((0, 64), np.int64), filled
    # Keep the words and one space after each, so that a shingle is a slice.
    inside = ~_SEPARATORS[block.data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    place = np.cumsum(keep) - 1
    text = _LOWER[block.data][keep].tobytes()
    shingles = np.maximum(counts[filled] - shingle_words + 1, 1)
    first = np.concatenate([[0], np.cumsum(shingles)[:-1]])
    heads = np.arange(shingles.sum()) + np.repeat(found.first[filled] - first, shingles)
    tails = np.minimum(heads + shingle_words, np.repeat(found.first[filled + 1], shingles)) - 1
    begins, ends = place[found.starts[heads]].tolist(), (place[found.ends[tails] - 1] + 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in zip(begins, ends, strict=True)), np.uint64, len(heads))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return filled, np.add.reduceat(bits, first, axis=0, dtype=np.int64), shingles


def simhash_fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """SimHash of every whole text: id, fingerprint (64 bits as a signed long; zero without a word)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                prints = pa.array(_block_fingerprints(block, shingle_words).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.first_row : block.first_row + block.rows], prints], ["id", "fingerprint"])

    rows = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 segments in unary (00, 01, 11), so that a Manhattan distance is a count of differing bits."""
    low, high = prints & _LOW_BITS, (prints >> _ONE) & _LOW_BITS
    return (low | high) | ((low & high) << _ONE)


def grid_masks(max_bits: int, equal: int = 2) -> list[np.uint64]:
    """Segments that each grid looks at: every choice of ``equal`` out of ``max_bits + equal`` groups of segments."""
    groups = [sum(3 << 2 * int(i) for i in part) for part in np.array_split(np.arange(32), max_bits + equal)]
    return [np.uint64(reduce(or_, chosen)) for chosen in combinations(groups, equal)]


def groups_per_grid(count: int, max_bits: int) -> int:
    """How many groups of segments a grid should look at, for the least work over ``count`` fingerprints.

    More groups mean more grids to bring every fingerprint to, and fewer members to compare it with in each. Any number
    finds the same links.
    """

    def work(equal: int) -> float:
        members = count * EQUAL_SEGMENT ** (32 * equal / (max_bits + equal))
        return comb(max_bits + equal, equal) * (COMPARISONS_PER_ROW + members)

    return min(range(2, 7), key=work)


def _grid_cells(masks: list[np.uint64]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            counts = segment_counts(prints)
            for grid, mask in enumerate(masks):
                columns = [pa.array(np.full(len(prints), grid, np.int32)), pa.array((counts & mask).view(np.int64)), batch.column(0), batch.column(1)]
                yield pa.RecordBatch.from_arrays(columns, ["grid", "cell", "node", "fingerprint"])

    return run


def _join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels of a forest after linking the given members; every label is the lowest member of its tree."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            onward = labels[labels]
            if (onward == labels).all():
                break
            labels = onward


def link_within_cells(cell_ends: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For members sorted by cell, the lowest member that each is linked to, over any number of links in its cell.

    ``cell_ends[i]`` is the end of the cell of member ``i``. Members are compared at growing distances in the order, all
    cells at once.
    """
    counts, labels = segment_counts(prints), np.arange(len(prints))
    at, step = np.arange(len(prints)), 1
    while len(at := at[at + step < cell_ends[at]]):
        near = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if len(near):
            labels = _join_labels(labels, near, near + step)
        step += 1
    return labels


def _cell_links(max_bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(keys: np.ndarray, nodes: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        bounds = np.concatenate([edges, [len(keys)]])
        ends = np.repeat(bounds, np.diff(np.concatenate([[0], bounds])))
        labels = link_within_cells(ends, prints, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        a, b = nodes[linked], nodes[labels[linked]]
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["node", "to"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            part = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            part = [np.stack(part[:4], axis=1).astype(np.int64), part[4], part[5].view(np.uint64)]
            cut = np.flatnonzero((part[0] != part[0][-1]).any(axis=1))
            cut = int(cut[-1]) + 1 if len(cut) else 0  # the last cell may go on in the next batch
            if not cut and held and (held[-1][0][-1] == part[0][0]).all():
                held.append(part)
                continue
            held.append([x[:cut] for x in part])
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held = [[x[cut:] for x in part]]
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return run


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, cell_block: int = CELL_BLOCK, equal: int | None = None) -> DataFrame:
    """Links that connect all fingerprints with up to ``max_bits`` differing bits, for distinct rows (node, fingerprint).

    Returns node and to, node > to. Two close fingerprints are always connected, if not always by a link of their own.
    ``equal`` is the number of groups of segments that a grid looks at, by default the one with the least work.
    """
    masks = grid_masks(max_bits, equal or groups_per_grid(nodes.count(), max_bits))
    cells = nodes.mapInArrow(_grid_cells(masks), "grid int, cell long, node long, fingerprint long")
    large = staged(cells.groupBy("grid", "cell").count().where(F.col("count") > cell_block), "large-cells")
    dealt = cells.withColumn("low", F.lit(0)).withColumn("high", F.lit(0))
    if not large.isEmpty():
        blocks = F.ceil(F.coalesce("count", F.lit(1)) / cell_block).cast("int")
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        dealt = (
            cells.join(large, ["grid", "cell"], "left")
            .withColumn("blocks", blocks)
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("grid", "cell", "node", "fingerprint", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        )
    key = ["grid", "cell", "low", "high"]
    return dealt.select(*key, "node", "fingerprint").repartition(*key).sortWithinPartitions(*key).mapInArrow(_cell_links(max_bits), "node long, to long")


def simhash_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Connected groups of near-duplicate documents: id, fingerprint (long), component_id (smallest id in reach).

    Ids are whole numbers. Texts without a word, nulls among them, have fingerprint zero and are linked like any other. A
    repeated row gives a repeated result row; rows without an id are left out.
    """
    marks = staged(simhash_fingerprints(documents, id_column, text_column, shingle_words), "simhash-fingerprints")
    nodes = staged(marks.groupBy("fingerprint").agg(F.min(F.col("id").cast("long")).alias("node")).select("node", "fingerprint"), "distinct-fingerprints")
    groups = link_groups(fingerprint_links(nodes, max_bits))
    placed = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("to", "node").alias("component_id"))
    return marks.join(placed, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
