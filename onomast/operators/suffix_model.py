"""A smoothed suffix-backoff classifier over name keys, fitted with aggregations.

The model is a set of weighted label counts: overall, and per name suffix of
1, 2 and 3 characters. A label's score for a key interpolates from the
longest suffix towards shorter ones and finally the overall label shares:

    P0(l)     = n(l) / N
    Pk(l | s) = (n(s, l) + a * P(k-1)(l | shorter s)) / (n(s) + a)

so a suffix seen rarely falls back to shorter suffixes and, with no evidence
at all, to the overall label shares (the popularity baseline). Fitting is one
partial aggregation per level; scoring runs once per distinct suffix triple
(a small vocabulary) and is joined back to the keys. Count tables are saved
as Parquet so the model can score new names later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.sources.workspace import fresh_path

LEVELS = (1, 2, 3)
SMOOTHING = 5.0


def with_suffixes(df: DataFrame, key: str = "key") -> DataFrame:
    return df.select("*", *[F.right(F.col(key), F.lit(k)).alias(f"s{k}") for k in LEVELS])


@dataclass
class SuffixModel:
    prior: DataFrame  # label, n
    levels: dict[int, DataFrame]  # k -> (s, label, n)

    def save(self, path: str) -> None:
        self.prior.write.parquet(f"{path}/prior")
        for k, counts in self.levels.items():
            counts.write.parquet(f"{path}/suffix{k}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> SuffixModel:
        return SuffixModel(
            spark.read.parquet(f"{path}/prior"), {k: spark.read.parquet(f"{path}/suffix{k}") for k in LEVELS}
        )


def fit(labelled: DataFrame) -> SuffixModel:
    """Fit on (key, label, weight) rows."""
    rows = with_suffixes(labelled)
    prior = rows.groupBy("label").agg(F.sum("weight").cast("double").alias("n"))
    levels = {
        k: rows.groupBy(F.col(f"s{k}").alias("s"), "label").agg(F.sum("weight").cast("double").alias("n"))
        for k in LEVELS
    }
    return SuffixModel(prior, levels)


def score_suffixes(
    model: SuffixModel, keys: DataFrame, candidates: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """(s1, s2, s3, label, score) for every suffix triple of ``keys`` and candidate label.

    ``candidates`` has columns s1 and label: the few labels worth scoring for a
    last character.
    """
    triples = with_suffixes(keys).select("s1", "s2", "s3").distinct()
    total = model.prior.select(F.sum("n")).scalar()
    prior = model.prior.select("label", (F.col("n") / total).alias("p0"))
    cand = triples.join(candidates, "s1").join(prior, "label", "left").fillna(0.0, ["p0"])
    p = F.col("p0")
    for k in LEVELS:
        counts = model.levels[k].select(F.col("s").alias(f"s{k}"), "label", F.col("n").alias(f"n{k}"))
        totals = model.levels[k].groupBy(F.col("s").alias(f"s{k}")).agg(F.sum("n").alias(f"t{k}"))
        cand = cand.join(counts, [f"s{k}", "label"], "left").join(totals, f"s{k}", "left")
        p = (F.coalesce(F.col(f"n{k}"), F.lit(0.0)) + F.lit(smoothing) * p) / (
            F.coalesce(F.col(f"t{k}"), F.lit(0.0)) + F.lit(smoothing)
        )
    return cand.select("s1", "s2", "s3", "label", p.alias("score"))


def _best(scores: DataFrame, k: int) -> DataFrame:
    """The k best labels of every suffix, with their rank (ties by label)."""
    w = Window.partitionBy("s").orderBy(F.col("score").desc(), F.col("label"))
    return scores.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)


def _staged(df: DataFrame, label: str) -> DataFrame:
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def top_labels(model: SuffixModel, keys: DataFrame, k: int, smoothing: float | None = SMOOTHING) -> DataFrame:
    """(key, labels): the k best labels per key, best first (ties by label).

    A label that was never seen with a suffix ranks by its score for the next shorter one. So the k best of a suffix
    lie among the labels seen with it and the k best of the shorter suffix, and only these are scored.
    ``smoothing=None`` ranks by the overall label shares alone.
    """
    total = model.prior.select(F.sum("n")).scalar()
    scores = model.prior.select(F.lit("").alias("s"), "label", (F.col("n") / total).alias("score"))
    levels = () if smoothing is None else LEVELS
    for level in levels:
        suffixes = with_suffixes(keys).select(F.col(f"s{level}").alias("s")).distinct()
        suffixes = suffixes.withColumn("shorter", F.right("s", F.lit(level - 1)))
        handed = _best(scores, k).select(F.col("s").alias("shorter"), "label", F.lit(0.0).alias("n"))
        candidates = suffixes.join(model.levels[level], "s").select("s", "shorter", "label", "n")
        candidates = candidates.unionByName(suffixes.join(handed, "shorter")).groupBy("s", "shorter", "label").agg(F.max("n").alias("n"))
        sizes = model.levels[level].groupBy("s").agg(F.sum("n").alias("size"))
        before = scores.select(F.col("s").alias("shorter"), "label", F.col("score").alias("before"))
        score = (F.col("n") + smoothing * F.col("before")) / (F.coalesce("size", F.lit(0.0)) + smoothing)
        scored = candidates.join(before, ["shorter", "label"]).join(sizes, "s", "left").select("s", "label", score.alias("score"))
        scores = _staged(scored, f"suffix-scores-{level}")
    best = _best(scores, k).groupBy("s").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "label"))), lambda x: x["label"]).alias("labels")
    )
    suffix = F.right("key", F.lit(LEVELS[-1] if levels else 0))
    return keys.select("key", suffix.alias("s")).join(best, "s").select("key", "labels")


def label_probability(suffix_scores: DataFrame, keys: DataFrame, label: str) -> DataFrame:
    """(key, p): the score of one label, normalized over the scored candidates; 0.5 without any evidence."""
    own = F.sum(F.when(F.col("label") == label, F.col("score")).otherwise(0.0))
    per_triple = suffix_scores.groupBy("s1", "s2", "s3").agg(
        F.coalesce(F.try_divide(own, F.sum("score")), F.lit(0.5)).alias("p")
    )
    return with_suffixes(keys).join(per_triple, ["s1", "s2", "s3"]).select("key", "p")
