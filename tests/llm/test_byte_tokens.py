"""Token ids against the tiktoken library on the same ranks, and the way back to the text."""

import hashlib
import os
import random

import numpy as np
import tiktoken

from onomast.llm.byte_tokens import RANK_FILE, SPLIT_PATTERN, decode_tokens, document_tokens, encode_texts, read_ranks
from tests.llm.support import frame, odd_texts


def test_same_ids_as_tiktoken_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(6)
    pieces = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "it's", "we'LL", "abc", "Don't", "42", "é", "é", "漢字", "😀", "👩‍🚀", "<|endoftext|>", "!?", "_x"]
    texts = [*odd_texts(), *("".join(rng.choices(pieces, k=60)) for _ in range(300))]
    tokens = encode_texts(frame(spark, texts), path, with_starts=True)
    for r in tokens.collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        text = texts[r.doc_id] or ""
        assert ids == reference.encode_ordinary(text), repr(text[:80])
        if len(text) < 1000:
            assert r.token_starts == reference.decode_with_offsets(ids)[1]
    assert {r.doc_id: r.text for r in decode_tokens(tokens, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(frame(spark, ["a"]).limit(0), path).count() == 0


def test_documents_of_a_folder(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    texts = [*odd_texts(), "word"]
    frame(spark, texts).withColumnRenamed("source", "token_ids").write.parquet(f"{tmp_path}/documents.parquet")
    want = set()
    for i, text in enumerate(t or "" for t in texts):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        want.add((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert {tuple(r) for r in document_tokens(spark, str(tmp_path)).collect()} == want
