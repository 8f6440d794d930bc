"""Byte-level BPE encoding and decoding of whole texts with the tokenizers library.

A rank file (one base64 token and its rank a line) is turned into a tokenizers model: every byte gets a visible
character, and each way to build a token from two shorter ones becomes a merge of the token's rank. The split pattern
never joins anything across a single space that a visible character follows, except that this space opens the next
piece. So texts are cut there, and each distinct chunk is encoded once and kept for later texts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from onomast.llm.textblocks import text_blocks
from onomast.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct chunks kept by a worker, and the longest one worth keeping.
KEPT_CHUNKS = 300_000
KEPT_CHARS = 48

_CUT = re.compile(r" (?=\S)")


@cache
def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if visible in Latin-1, else the next one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizers model of a rank file; kept for the life of the process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    ranks, characters = read_ranks(path), byte_characters()
    spelled = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:i]], spelled[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=merges))
    split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


@cache
def token_bytes(path: str) -> list[bytes]:
    """Bytes of every token id: its characters through the byte table in reverse."""
    back = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = load_tokenizer(path).get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(back[c] for c in token)
    return table


class ChunkEncoder:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.known: dict[str, bytes] = {}

    def _encode(self, chunks: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_CUT.split(text) for text in texts]
        new = {chunk for first, *rest in split for chunk in rest if chunk not in self.known}
        if len(self.known) + len(new) > KEPT_CHUNKS:
            self.known, new = {}, {chunk for _, *rest in split for chunk in rest}
        order = list(new)
        ids = self.known | dict(zip(order, self._encode([" " + chunk for chunk in order]), strict=True))
        heads = self._encode([first for first, *_ in split])
        out = [b"".join([head, *map(ids.__getitem__, rest)]) for head, (_, *rest) in zip(heads, split, strict=True)]
        self.known = ids if all(len(c) <= KEPT_CHARS for c in order) else {c: i for c, i in ids.items() if len(c) <= KEPT_CHARS}
        return out


def token_starts(text: bytes, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Character offset at which each token starts; a token that starts inside a character has that character's."""
    begins = np.cumsum(lengths[ids]) - lengths[ids]
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    return character[begins]


def encode_texts(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text", with_starts: bool = False) -> DataFrame:
    """Token ids of every whole text: id, token_ids (little-endian unsigned 32-bit integers), and token_starts if asked.

    A null text counts as empty and has no tokens. Strings of special tokens are ordinary text. Every row gives one row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(rank_file)
        lengths = np.array([len(t) for t in token_bytes(rank_file)]) if with_starts else None
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                texts = [block.text(row) for row in range(block.rows)]
                ids = encoder.encode([text.decode() for text in texts])
                columns = {"id": batch.column(0)[block.first_row : block.first_row + block.rows], "token_ids": pa.array(ids, pa.binary())}
                if with_starts:
                    starts = [token_starts(t, np.frombuffer(i, "<u4"), lengths) for t, i in zip(texts, ids, strict=True)]
                    columns["token_starts"] = pa.array(starts, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    starts = ", token_starts array<int>" if with_starts else ""
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, token_ids binary{starts}").withColumnRenamed("id", id_column)


def decode_tokens(tokens: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """Texts of packed token ids: id, token_ids, text.

    The bytes of all tokens are joined before they are read as UTF-8, so a character that is split over tokens comes out
    whole. Bytes that are no UTF-8, as in a cut sequence, become U+FFFD.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [b"".join([table[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]).decode("utf-8", "replace") for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "token_ids", "text"])

    rows = tokens.select(F.col(id_column).alias("id"), "token_ids")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids binary, text string").withColumnRenamed("id", id_column)


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to.

    ``rank_file`` is readable on every worker; by default it is the one in the folder that TOKENIZER_DIR names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    decoded = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
