"""Log-probabilities of texts under an n-gram model of the corpus, by a weighted backoff automaton.

A state of the automaton is a sequence of up to ``ORDER - 1`` words that the training texts hold. It has an arc for every
word that follows it there, and a failure arc to the sequence without its first word for all others. A text is walked once
from left to right: the walk carries its state, follows failure arcs until the next word has an arc, and adds up the weights.

The model is as large as the corpus, so no task holds it. Texts are dealt to blocks. A block lists its different n-grams and
how often its training texts hold them; these lists meet, by ranges of the n-grams' hashes, in tasks that add up the counts
and answer every list in its own order. So each block gets exactly the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm.labelled_sample import not_held_out
from onomast.llm.textblocks import WHITE_SPACE, SpanHasher, byte_set, mix
from onomast.sources.tables import read_table

ORDER = 2
#: A context seen c times is taken to have been followed by ``c ** NEW_WORDS`` different words: its weight for words not seen there.
NEW_WORDS = 0.9
#: Tokens of the texts of one block, n-grams of one list, and n-grams that one task adds up, all approximate.
BLOCK_TOKENS = 1 << 20
LIST_TOKENS = 1 << 20
SHARE_NGRAMS = 1 << 20
#: Tokens whose weights are laid out for the walk at a time.
WALKED_TOKENS = 1 << 14

START, END = 1, 2
_SEPARATORS = byte_set(WHITE_SPACE)
_HASHER = SpanHasher(43, fold_case=True)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts as 64-bit tokens, each a start, its words and an end; and where each begins (one more at the end)."""
    words, first = _HASHER.words(texts, _SEPARATORS)
    begins = first + 2 * np.arange(len(first))
    sequence = np.full(begins[-1], END, np.uint64)
    sequence[begins[:-1]] = START
    sequence[np.arange(len(words)) + 2 * np.repeat(np.arange(len(texts)), np.diff(first)) + 1] = words
    return sequence, begins


def ngrams(sequence: np.ndarray, begins: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the n-grams that end at each token, list by list: the first token and an array of one row per length.

    An n-gram that would begin before its text is the text's part of it, so it adds nothing new.
    """
    place = np.arange(len(sequence)) - np.repeat(begins[:-1], np.diff(begins))
    for start in range(0, len(sequence), LIST_TOKENS):
        end = min(start + LIST_TOKENS, len(sequence))
        hashes = [sequence[start:end]]
        for length in range(2, order + 1):
            longer = hashes[0].copy()
            for back in range(1, length):
                earlier = sequence[np.arange(start - back, end - back)]
                longer = np.where(place[start:end] >= back, mix(longer * np.uint64(2 * length + 1) + earlier), longer)
            hashes.append(np.where(place[start:end] >= length - 1, longer, hashes[-1]))
        yield start, np.array(hashes)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all lowest bytes first, so that the zeros of small ones lie together and compress well."""
    return np.ascontiguousarray(numbers.astype("<u8")).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _vocabulary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different training tokens with their counts, and under null the number of all tokens."""
    for batch in batches:
        sequence, begins = tokens(batch.column("text"))
        learned = np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), np.diff(begins))
        found, counts = np.unique(sequence[learned & (sequence != START)], return_counts=True)
        codes = pa.array([*found.astype(np.int64), None], pa.int64())
        yield pa.RecordBatch.from_arrays([codes, pa.array([*counts, len(sequence)], pa.int64())], ["token", "n"])


LIST_SCHEMA = "share long, block long, part long, ngrams binary, counts binary"
ANSWER_SCHEMA = "share long, block long, part long, counts binary"


def _lists(texts: pa.Table, order: int, shares: int) -> pa.Table:
    """The different n-grams of a block with their counts in training texts, cut by ranges of their hashes."""
    texts = texts.sort_by("place")
    sequence, begins = tokens(texts["text"].combine_chunks())
    learned = np.repeat(texts["learned"].to_numpy(), np.diff(begins))
    rows = []
    for part, (start, hashes) in enumerate(ngrams(sequence, begins, order)):
        # Hashes of texts that are not learned from, and repeats of shorter n-grams, are listed but not counted.
        counted = np.tile(learned[start : start + hashes.shape[1]], (order, 1))
        counted[1:] &= hashes[1:] != hashes[:-1]
        found, inverse = np.unique(hashes, return_inverse=True)
        counts = np.bincount(inverse.ravel(), counted.ravel(), len(found))
        share, cuts = np.unique((found >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32), return_index=True)
        for own, a, b in zip(share.tolist(), cuts, [*cuts[1:], len(found)], strict=True):
            rows.append((own, texts["block"][0].as_py(), part, pack(np.diff(found[a:b], prepend=np.uint64(0))), pack(counts[a:b])))
    names = ("share", "block", "part", "ngrams", "counts")
    return pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)})


def _answers(lists: pa.Table) -> pa.Table:
    """For every list of one range of hashes, the counts over all lists, in the list's order."""
    found = [np.cumsum(unpack(data.as_py()), dtype=np.uint64) for data in lists["ngrams"]]
    _, inverse = np.unique(np.concatenate(found), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate([unpack(data.as_py()) for data in lists["counts"]]))[inverse]
    answers = np.split(totals, np.cumsum([len(f) for f in found])[:-1])
    return lists.select(["share", "block", "part"]).append_column("counts", pa.array([pack(a) for a in answers], pa.binary()))


def automaton(counts: np.ndarray, contexts: np.ndarray, unseen: float, total: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 weights, for each token, of its arc from the state of every length, and of that state's failure arc.

    ``counts`` has a row per length of the n-grams that end at the tokens, ``contexts`` one per length of those that end
    before them. Without an arc the weight is not a number. A state that training texts don't hold fails at no cost.
    Seen or not, the probabilities of all words after a state add up to 1: an arc's weight holds its share of the shorter
    state's, and any word not seen after a state takes the way over the shorter one.
    """
    chance = (counts[0] + unseen) / total
    arcs, failures = [np.log10(chance)], [np.zeros(len(chance))]
    for seen, context in zip(counts[1:], contexts, strict=False):
        new = np.where(context > 0, context**NEW_WORDS, 1.0)
        chance = (seen + new * chance) / (context + new)
        arcs.append(np.where(seen > 0, np.log10(chance), np.nan))
        failures.append(np.log10(new / (context + new)))
    return np.array(arcs), np.array(failures)


def walk(begins: np.ndarray, arcs: np.ndarray, failures: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """Log10 probability of each token, carrying the state: how many words of the text so far it stands for."""
    steps, longest = np.zeros(len(begins)), len(arcs) - 1
    for start in range(0, len(begins), WALKED_TOKENS):
        part = slice(start, start + WALKED_TOKENS)
        for i, (begin, arc, failure) in enumerate(zip(begins[part].tolist(), arcs[:, part].T.tolist(), failures[:, part].T.tolist(), strict=True), start):
            if begin:
                state = min(1, longest)
                continue
            weight = 0.0
            while arc[state] != arc[state]:
                weight += failure[state]
                state -= 1
            steps[i] = weight + arc[state]
            state = min(state + 1, longest)
    return steps, state


def _scores(texts: pa.Table, answers: pa.Table, order: int, n_tokens: int, n_different: int) -> pa.Table:
    texts = texts.sort_by("place")
    sequence, begins = tokens(texts["text"].combine_chunks())
    by_part: dict[int, list[tuple[int, bytes]]] = {}
    for row in answers.select(["part", "share", "counts"]).to_pylist():
        by_part.setdefault(row["part"], []).append((row["share"], row["counts"]))
    total = n_tokens + 0.5 * (n_different + 1)
    before, state = np.zeros((order, 1)), 0
    score, base, known = (np.zeros(len(sequence)) for _ in range(3))
    for part, (start, hashes) in enumerate(ngrams(sequence, begins, order)):
        found = np.concatenate([unpack(counts) for _, counts in sorted(by_part[part])]).astype(float)
        counts = found[np.unique(hashes, return_inverse=True)[1].reshape(hashes.shape)]
        contexts = np.concatenate([before, counts[:, :-1]], axis=1)
        arcs, failures = automaton(counts, contexts, 0.5, total)
        here = slice(start, start + hashes.shape[1])
        is_start = sequence[here] == START
        score[here], state = walk(is_start, arcs, failures, state)
        base[here], known[here] = np.where(is_start, 0, arcs[0]), ~is_start & (counts[0] > 0)
        before = counts[:, -1:]
    sums = {name: np.add.reduceat(values, begins[:-1]) for name, values in (("n_known", known), ("base_score", base), ("score", score))}
    sums["n_known"] = sums["n_known"].astype(np.int64)
    size = {"n_tokens": np.diff(begins) - 1, "train_tokens": np.full(len(texts), n_tokens)}
    return pa.table({"id": texts["id"], **size, **sums})


def score_texts(
    documents: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER
) -> DataFrame:
    """Score every whole text by a model of those where ``learned`` is true.

    Returns id, n_tokens, train_tokens, n_known, base_score, score. Tokens are the words between white space, A-Z in lower
    case, and one end of each text; n_known of them occur in the train_tokens tokens of the training texts. ``score`` is the
    log10 probability under the model, ``base_score`` that of the tokens by themselves. A null text counts as empty; every
    row gives one row, also a repeated one, which also counts again in training. Without training texts, all tokens are
    equally unknown. An empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text_column).alias("text"))
    vocabulary = texts.select("text", "learned").mapInArrow(_vocabulary, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    known = F.col("token").isNotNull()
    sizes = vocabulary.agg(F.count("token"), F.sum(F.when(known, F.col("n"))), F.sum(F.when(~known, F.col("n")))).first()
    n_different, n_tokens, n_all = (size or 0 for size in sizes)
    blocks, shares = n_all // BLOCK_TOKENS + 1, order * n_all // SHARE_NGRAMS + 1

    # A block is read twice, in any order of arrival; the hash puts its rows in the same order both times.
    dealt = texts.withColumn("place", F.xxhash64("id", "text")).withColumn("block", F.pmod("place", F.lit(blocks)))
    lists = dealt.groupBy("block").applyInArrow(lambda block: _lists(block, order, shares), LIST_SCHEMA)
    answers = lists.groupBy("share").applyInArrow(_answers, ANSWER_SCHEMA)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, train_tokens long, n_known long, base_score double, score double"
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda t, a: _scores(t, a, order, n_tokens, n_different), schema)
    return scored.withColumnRenamed("id", id_column)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents is held out from training."""
    learned = not_held_out("doc_id", 5, 1)
    scored = score_texts(read_table(spark, data_dir, "documents"), learned)
    return scored.select("doc_id", (~learned).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
