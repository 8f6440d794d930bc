"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are packed in order of falling length. A piece goes to the fullest open sequence that can still take it. If
there is none, a sequence opens with the permitted length that costs least for what it is likely to hold: the piece, and those of
the pieces still to come that fit and that no other open sequence counts on. In the end every sequence shrinks to the smallest permitted length that holds
its pieces. Documents are dealt to shards of a bounded number of pieces; each shard wastes a few sequences at most.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.sources.tables import read_table

#: Permitted sequence lengths in bytes, for byte-level models.
SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
#: Cost of one sequence besides its length, in tokens, and the length at which attention costs as much as all else.
SEQUENCE_COST = 64
ATTENTION_LENGTH = 32768
SHARD_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Cost of computing one sequence, padding included."""
    return SEQUENCE_COST + length * (1 + length / ATTENTION_LENGTH)


class _Expected:
    """Pieces still to come, counted by length: those that an open sequence counts on, and those that are free."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.free = np.bincount(lengths, minlength=1).tolist()
        self.claimed = [0] * len(self.free)
        self.any_free = sum(1 << int(n) for n in np.unique(lengths))  # bit n is set while a piece of length n is free

    def _take_free(self, length: int, count: int) -> None:
        self.free[length] -= count
        if not self.free[length]:
            self.any_free ^= 1 << length

    def arrive(self, length: int, joins: bool) -> None:
        """A piece has come. One that joins an open sequence is most likely one that was counted on."""
        if self.claimed[length] and (joins or not self.free[length]):
            self.claimed[length] -= 1
        else:
            self._take_free(length, 1)

    def filling(self, room: int) -> list[tuple[int, int]]:
        """Free pieces that would fill the room, longest first: (length, count)."""
        found = []
        free = self.any_free & ((2 << room) - 1)
        while free:
            length = free.bit_length() - 1
            count = min(self.free[length], room // length)
            found.append((length, count))
            room -= length * count
            free &= (1 << min(length, room + 1)) - 1
        return found

    def claim(self, pieces: list[tuple[int, int]]) -> None:
        for length, count in pieces:
            self._take_free(length, count)
            self.claimed[length] += count


def pack(lengths: np.ndarray, permitted: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit for pieces (of length 1 or more) in falling order of length: sequence and offset of each piece, and length of each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used: list[int] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence with room r is open
    expected = _Expected(lengths)
    sizes = sorted(permitted)
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        expected.arrive(length, joins=bool(fitting))
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            choices = []
            for size in sizes[bisect_left(sizes, length) :]:
                filling = expected.filling(size - length)
                held = length + sum(n * count for n, count in filling)
                choices.append((sequence_cost(sizes[bisect_left(sizes, held)]) / held, size, filling))
            _, room, filling = min(choices)
            expected.claim(filling)
            at = len(used)
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += length
        if left := room - length:
            open_by_room.setdefault(left, []).append(at)
            rooms |= 1 << left
    fit = np.array(sizes)
    return sequence, offset, fit[np.searchsorted(fit, np.array(used, np.int64))]


def _pack_shard(pieces: pa.Table, permitted: tuple[int, ...]) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
    sequence, offset, size = pack(pieces["length"].to_numpy(), permitted)
    numbers = pieces["shard"].to_numpy() * (1 << 32) + sequence
    return pieces.select(["id", "start", "length"]).append_column("sequence_id", pa.array(numbers)).append_column("sequence_length", pa.array(size[sequence])).append_column("position", pa.array(offset))


def pack_documents(documents: DataFrame, length_column: str, id_column: str = "doc_id", permitted: tuple[int, ...] = SEQUENCE_LENGTHS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Place every document in sequences: id, start, length, sequence_id, sequence_length, position.

    ``length_column`` has the length in tokens. A document longer than the longest permitted sequence is cut into pieces of
    that length and a rest; ``start`` is where a piece begins in its document, ``position`` where it begins in its
    sequence. Documents with no length (null or 0) get one row without a sequence.
    """
    longest = max(permitted)
    total = F.coalesce(F.col(length_column).cast("long"), F.lit(0))
    rows = documents.select(F.col(id_column).alias("id"), F.greatest(total, F.lit(0)).alias("total"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(longest).cast("long"))
    pieces = rows.where("total > 0").select("id", F.explode(starts).alias("start"), "total")
    pieces = pieces.select("id", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("length"))
    count = rows.agg(F.sum(F.ceil(F.col("total") / longest))).first()[0] or 0
    shard = F.pmod(F.xxhash64("id", "start"), F.lit(int(count) // shard_pieces + 1)).alias("shard")
    kind = rows.schema["id"].dataType.simpleString()
    packed = pieces.select(shard, "*").groupBy("shard").applyInArrow(
        lambda shard_rows: _pack_shard(shard_rows, permitted), f"id {kind}, start long, length long, sequence_id long, sequence_length long, position long"
    )
    blank = F.lit(None).cast("long")
    empty = rows.where("total = 0").select("id", F.lit(0).cast("long"), F.lit(0).cast("long"), blank, blank, blank)
    return packed.unionAll(empty).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences for a byte-level model over all documents."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents.select("doc_id", F.octet_length("text").alias("n_bytes")), "n_bytes")
