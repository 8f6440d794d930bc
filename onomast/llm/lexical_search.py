"""Ranked lexical search: the documents with the largest inner product with each query, exactly, by ball trees.

A document is a sparse vector over terms, a query another, and a score their inner product in whole numbers. The documents
are read once into vectors over the terms that the queries hold. Each task then puts its vectors into ball trees: a node
has the mean of its vectors, and the radius around it within each group of terms. No vector below a node can score more
than the mean does plus the query's length times the radius, group by group. The nodes are searched in order of this bound,
and a query leaves a tree as soon as the bound falls below its current k-th score. Radii by group of terms, each holding
the terms that one query brings in, follow a query far more closely than one radius over all terms would.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.llm.staging import staged
from onomast.sources.tables import read_table

#: Terms are the longest runs of ASCII digits and letters and of all other characters' bytes, A-Z in lower case.
SEPARATOR = re.compile(rb"[\x00-/:-@\[-`{-\x7f]")
TERM_BYTES = SEPARATOR.sub(b" ", bytes(range(256))).lower()

#: A text is read in pieces of about this many bytes, so a very long one needs no more memory than others.
PIECE_BYTES = 1 << 20

#: Queries searched together: as many as bring in this number of different terms, but at least one.
TERMS_PER_PASS = 16_000

LEAF_ROWS = 32
#: Numbers that the means of a tree may take; with more terms, trees hold fewer documents.
TREE_CELLS = 4_000_000


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in order, in lists that cover a piece of it each."""
    start = 0
    while start < len(text):
        cut = SEPARATOR.search(text, start + PIECE_BYTES)
        end = cut.end() if cut else len(text)
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


@dataclass
class QuerySet:
    """Queries searched in one pass: per query its id and how often it has each term, terms by number."""

    terms: dict[bytes, int] = field(default_factory=dict)
    #: The query that brought a term in.
    group: list[int] = field(default_factory=list)
    ids: list = field(default_factory=list)
    counts: list[Counter] = field(default_factory=list)

    def add(self, query_id, counts: Counter) -> None:
        for term in counts:
            if self.terms.setdefault(term, len(self.terms)) == len(self.group):
                self.group.append(len(self.ids))
        self.ids.append(query_id)
        self.counts.append(Counter({self.terms[t]: n for t, n in counts.items()}))


def query_sets(queries: DataFrame, id_column: str, text_column: str, max_terms: int = TERMS_PER_PASS) -> Iterator[QuerySet]:
    """Deal the queries to passes; the driver holds the terms of one pass at a time."""
    current = QuerySet()
    for query_id, text in queries.select(id_column, text_column).orderBy(id_column, text_column).toLocalIterator():
        counts = Counter(t for terms in term_lists((text or "").encode()) for t in terms)
        if current.ids and len(current.terms) + len(counts.keys() - current.terms.keys()) > max_terms:
            yield current
            current = QuerySet()
        current.add(query_id, counts)
    if current.ids:
        yield current


def _count_terms(batches: Iterable[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, offsets, found, counts = [], [0], [], []
        for text in batch.column(1).cast(pa.large_binary()):
            size, known = 0, Counter()
            for words in term_lists(text.as_py() or b""):
                size += len(words)
                known.update(map(terms.get, words))
            known.pop(None, None)
            sizes.append(size)
            found += known.keys()
            counts += known.values()
            offsets.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, t)) for v, t in ((found, pa.int32()), (counts, pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n_terms", "terms", "counts"])


@dataclass
class Vectors:
    """Sparse rows: row ``i`` has ``values[k]`` at ``terms[k]`` for k from ``first[i]`` to ``first[i + 1] - 1``; none is empty."""

    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def rows(self, order: np.ndarray) -> Vectors:
        sizes = np.diff(self.first)[order]
        first = np.append(0, np.cumsum(sizes))
        at = np.arange(first[-1]) + np.repeat(self.first[order] - first[:-1], sizes)
        return Vectors(first, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
        """Inner product of each row from ``start`` to before ``end`` with a dense vector."""
        first = self.first[start : None if end is None else end + 1]
        inside = slice(first[0], first[-1])
        return np.add.reduceat(self.values[inside] * dense[self.terms[inside]], first[:-1] - first[0])


class BallTree:
    """Halves its rows again and again between two far-off ones, down to ``LEAF_ROWS``; rows are kept in leaf order."""

    def __init__(self, vectors: Vectors, group: np.ndarray):
        self.n_terms, self.group = len(group), group
        self.order = np.arange(len(vectors.first) - 1)
        self.vectors = vectors
        self.spans, self.children = [(0, len(self.order))], []
        for node, (start, end) in enumerate(self.spans):  # grows while it is read
            if end - start <= LEAF_ROWS:
                self.children.append(())
                continue
            self._halve(start, end)
            middle = (start + end) // 2
            self.children.append((len(self.spans), len(self.spans) + 1))
            self.spans += [(start, middle), (middle, end)]
        self.vectors = vectors.rows(self.order)
        self.means = np.zeros((len(self.spans), self.n_terms))
        self.radii = np.zeros((len(self.spans), int(group.max()) + 1))
        for node, (start, end) in enumerate(self.spans):
            self._measure(node, start, end)

    def _dense(self, vectors: Vectors, row: int) -> np.ndarray:
        dense = np.zeros(self.n_terms)
        inside = slice(vectors.first[row], vectors.first[row + 1])
        dense[vectors.terms[inside]] = vectors.values[inside]
        return dense

    def _halve(self, start: int, end: int) -> None:
        part = self.vectors.rows(self.order[start:end])
        lengths = np.add.reduceat(part.values.astype(float) ** 2, part.first[:-1])
        one = self._dense(part, int(np.argmax(lengths)))
        other = self._dense(part, int(np.argmax(lengths - 2 * part.dot(one))))
        side = np.argsort(part.dot(other - one), kind="stable")
        self.order[start:end] = self.order[start:end][side]

    def _measure(self, node: int, start: int, end: int) -> None:
        first = self.vectors.first[start : end + 1]
        inside = slice(first[0], first[-1])
        terms, values = self.vectors.terms[inside], self.vectors.values[inside].astype(float)
        mean = np.bincount(terms, values, self.n_terms) / (end - start)
        row, groups = np.repeat(np.arange(end - start), np.diff(first)), self.radii.shape[1]
        apart = np.bincount(row * groups + self.group[terms], values * (values - 2 * mean[terms]), (end - start) * groups)
        apart = apart.reshape(-1, groups).max(0) + np.bincount(self.group, mean**2, groups)
        rounding = 1e-12 * values.max() ** 2 * np.diff(first).max()
        self.means[node], self.radii[node] = mean, np.sqrt(np.maximum(apart, 0) + rounding)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For every node, a number that no row below it exceeds; rounding can only raise it."""
        groups, place = np.unique(self.group[terms], return_inverse=True)
        lengths = np.sqrt(np.bincount(place, weights.astype(float) ** 2))
        centre, spread = self.means[:, terms] @ weights, self.radii[:, groups] @ lengths
        return (centre + spread) * (1 + 1e-9) + 1


def search_tree(tree: BallTree, ids: list, query: np.ndarray, terms: np.ndarray, k: int, best: list) -> int:
    """Bring the heap ``best`` of up to k (score, -id) up to date with the tree's rows; returns the number of rows scored."""
    bounds, scored = tree.bounds(terms, query[terms]), 0
    open_nodes = [(-bounds[0], 0)]
    while open_nodes:
        bound, node = heapq.heappop(open_nodes)
        if len(best) == k and -bound < best[0][0]:
            break
        for child in tree.children[node]:
            heapq.heappush(open_nodes, (-bounds[child], child))
        if not tree.children[node]:
            start, end = tree.spans[node]
            scores = tree.vectors.dot(query, start, end)
            scored += end - start
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                entry = (int(scores[i]), -ids[tree.order[start + i]])
                heapq.heappush(best, entry) if len(best) < k else heapq.heappushpop(best, entry)
    return scored


def term_values(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """How much a term counts in a document that holds it ``counts`` times: it grows ever more slowly, up to a million."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * damping)


def _search(
    batches: Iterable[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], group: np.ndarray, documents: int, length: int, k: int
) -> Iterator[pa.RecordBatch]:
    best: list[list] = [[] for _ in queries]
    tree_rows = max(LEAF_ROWS, TREE_CELLS // len(group) * LEAF_ROWS // 2)
    dense = np.zeros(len(group), np.int64)
    for batch in batches:
        damping = np.array([25 + 75 * n * documents // length for n in batch.column("n_terms").to_pylist()], np.int64)
        for start in range(0, batch.num_rows, tree_rows):
            rows = batch.slice(start, tree_rows)
            ids, terms = rows.column("id").to_pylist(), rows.column("terms")
            sizes = np.diff(terms.offsets.to_numpy())
            values = term_values(rows.column("counts").flatten().to_numpy(), np.repeat(damping[start : start + tree_rows], sizes))
            tree = BallTree(Vectors(np.append(0, np.cumsum(sizes)), terms.flatten().to_numpy(), values), group)
            for heap, (own, weights) in zip(best, queries, strict=True):
                if len(own):
                    dense[own] = weights
                    search_tree(tree, ids, dense, own, k, heap)
                    dense[own] = 0
    found = [{"query": query, "id": -doc_id, "score": score} for query, heap in enumerate(best) for score, doc_id in heap]
    yield pa.RecordBatch.from_pylist(found, pa.schema({"query": pa.int32(), "id": pa.int64(), "score": pa.int64()}))


def _search_pass(vectors: DataFrame, queries: QuerySet, k: int) -> DataFrame:
    total = vectors.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("length")).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for t, n in holders.items()}
    known = [sorted(t for t in counts if t in weight) for counts in queries.counts]
    weighted = [(np.array(own, np.int64), np.array([counts[t] * weight[t] for t in own], np.int64)) for own, counts in zip(known, queries.counts, strict=True)]
    run = partial(_search, queries=weighted, group=np.array(queries.group), documents=total.documents, length=total.length, k=k)
    held = vectors.where("id IS NOT NULL AND size(terms) > 0")
    return staged(held.mapInArrow(run, "query int, id long, score long"), "search-hits")


def lexical_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
    max_terms: int = TERMS_PER_PASS,
) -> DataFrame:
    """The ``k`` best documents for each query: query id, rank (from 1), document id, score.

    Rare terms count more, and so do terms that are frequent in a document that is not long. Only scores above 0 are
    returned; equal scores are ranked by ascending id. Terms, document frequencies and lengths cover all whole texts.
    A null text has no terms; a document without an id counts in the statistics but is not returned. Repeated rows are
    documents of their own, also in the ranking. Repeated queries are ranked each by itself. Without any query, or with
    queries that share no term with a document, there are no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    query_id_type = queries.schema[query_id_column].dataType.simpleString()
    results = []
    for number, chosen in enumerate(query_sets(queries, query_id_column, query_text_column, max_terms)):
        count = partial(_count_terms, terms=chosen.terms)
        vectors = staged(texts.mapInArrow(count, "id long, n_terms long, terms array<int>, counts array<long>"), "term-vectors")
        hits = _search_pass(vectors, chosen, k).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
        for keys in (("query", "part"), ("query",)):  # first among a part of the hits, so that no task gets all hits of a query
            rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
            hits = hits.withColumn("rank", rank).where(F.col("rank") <= k)
        ids = hits.sparkSession.createDataFrame(list(enumerate(chosen.ids)), f"query int, query_id {query_id_type}")
        results.append(hits.join(F.broadcast(ids), "query").select(F.col("query_id").alias(query_id_column), "rank", F.col("id").alias(id_column), "score"))
    if not results:
        return documents.sparkSession.createDataFrame([], f"{query_id_column} {query_id_type}, rank int, {id_column} long, score long")
    found = results[0]
    for other in results[1:]:
        found = found.unionAll(other)
    return found


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see where its text may come from."""
    return lexical_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
