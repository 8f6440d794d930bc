"""Column-wise text work on Arrow batches: blocks of whole texts, word spans and span hashes.

The operators of this package read many short words out of very large amounts of text. Instead of a Python loop per
word, a block of whole texts is viewed as one byte array, word limits are found by comparing neighbouring bytes, and
every word is hashed at once from a running sum. A block holds about ``max_bytes`` of text (a longer text makes a block
of its own), so memory does not follow the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


@dataclass
class TextBlock:
    """Whole texts side by side: row ``i`` holds ``data[offsets[i]:offsets[i + 1]]`` (UTF-8; empty for a null)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; every row is in exactly one block."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(n, max(end, row + 1))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table over byte values: true for the members."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


@dataclass
class Words:
    """Word limits of a block; the words of row ``i`` are numbers ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: TextBlock, separators: np.ndarray) -> Words:
    """Find the longest runs of bytes that are no separators; a word never crosses the end of its text."""
    inside = ~separators[block.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = np.diff(block.offsets) > 0
    heads, tails = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.offsets))


@cache
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0, kept for reuse at the next power-of-two length."""
    size = 1 << max(16, int(length - 1).bit_length() if length > 1 else 0)
    return _powers(base, size)[:length] if size <= 1 << 22 else _powers.__wrapped__(base, length)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class SpanHasher:
    """Polynomial hashes modulo 2**64 of many spans of one sequence, each independent of where the span lies.

    With running sums S over ``code[i] * base**i``, the hash of a span is ``(S[end] - S[start]) * base**-start``.
    """

    def __init__(self, seed: int, fold_case: bool = False):
        rng = np.random.default_rng(seed)
        self.codes = rng.integers(1, 1 << 64, 256, np.uint64, endpoint=False)
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.base = int(rng.integers(1 << 62, 1 << 63)) * 2 + 1
        self.inverse = pow(self.base, -1, 1 << 64)

    def bytes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans, mixed."""
        return mix(self.symbols(self.codes[data], starts, ends))

    def symbols(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of spans of 64-bit symbols."""
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers(self.base, len(symbols)), out=sums[1:])
        return (sums[ends] - sums[starts]) * powers(self.inverse, len(symbols) + 1)[starts]

    def words(self, column: pa.Array, separators: np.ndarray, max_bytes: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
        """Mixed hashes of all words of a string column, in order, and per row the number of its first word (one more at the end).

        Texts are read ``max_bytes`` at a time, so a very long one costs no more than its hashes, also without any separator.
        """
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for block in text_blocks(column, max_bytes):
            found, first = self.block_words(block, separators, max_bytes)
            hashes.append(found)
            counts.append(np.diff(first))
        return np.concatenate(hashes), np.cumsum(np.concatenate(counts))

    def block_words(self, block: TextBlock, separators: np.ndarray, max_bytes: int = BLOCK_BYTES) -> tuple[np.ndarray, np.ndarray]:
        """The same for one block."""
        if len(block.data) <= max_bytes:
            found = words(block, separators)
            return self.bytes(block.data, found.starts, found.ends), found.first
        hashes = mix(np.concatenate(list(self._word_slices(block.data, separators, max_bytes))))
        return hashes, np.array([0, len(hashes)])

    def _word_slices(self, data: np.ndarray, separators: np.ndarray, max_bytes: int) -> Iterator[np.ndarray]:
        """Hashes of the words of one long text; a word that goes on in the next slice is carried over."""
        begun, length = np.zeros(0, np.uint64), 0
        for start in range(0, len(data), max_bytes):
            part = data[start : start + max_bytes]
            found = words(TextBlock(0, part, np.array([0, len(part)])), separators)
            hashes, sizes = self.symbols(self.codes[part], found.starts, found.ends), found.ends - found.starts
            if length and not separators[part[0]]:
                hashes[:1] = begun + hashes[:1] * np.uint64(pow(self.base, length, 1 << 64))
                sizes[0] += length
            elif length:
                yield begun
            begun, length = hashes[:0], 0
            if not separators[part[-1]]:
                hashes, begun, length = hashes[:-1], hashes[-1:], int(sizes[-1])
            yield hashes
        yield begun
