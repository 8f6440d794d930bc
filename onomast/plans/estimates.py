"""Estimates and quantiles: distinct counts, heavy hitters, list-size quantiles, samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) whose per-group
buffers have a fixed size, so a hot origin or name costs no more memory than
a rare one. Quantiles use Spark's mergeable percentile summary. Exact list
size quantiles need only the histogram of sizes, which is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.operators.counting import element_counts, with_share
from onomast.plans.clean_reports import origin_carriers
from onomast.sources.tables import name_clean, name_fields

# Relative standard deviation of the distinct-count sketches (about 16 KB per group).
DISTINCT_RSD = 0.01
# Buckets (as a power of two) of the per-origin sketches, which start small and grow with their origin.
SKETCH_BITS = 13
# Accuracy parameter of the percentile summary: rank error about 1/accuracy.
PERCENTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_origins(clean: DataFrame) -> DataFrame:
    elems = clean.select(F.explode("origin").alias("origin"))
    return elems.agg(F.approx_count_distinct("origin", DISTINCT_RSD).cast("double").alias("distinct_origins"))


def approx_distinct_names(fields: DataFrame) -> DataFrame:
    return fields.agg(F.approx_count_distinct("firstname", DISTINCT_RSD).cast("double").alias("distinct_names"))


def approx_distinct_names_per_origin(clean: DataFrame) -> DataFrame:
    return origin_carriers(clean).groupBy("origin").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("firstname", F.lit(SKETCH_BITS))).cast("double").alias("names")
    )


def heavy_origins(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Origins holding at least ``min_share`` of all non-null origin elements, with counts.

    Counting is a partial aggregation per task, so the shuffle carries at
    most one row per distinct origin per task; the threshold is applied
    against the grand total as a scalar subquery.
    """
    counts = element_counts(clean, "origin", "origin", "n").where(F.col("origin").isNotNull())
    total = counts.select(F.sum("n")).scalar()
    heavy = counts.where(F.col("n") >= total * F.lit(min_share))
    return heavy.select("origin", F.col("n").cast("double").alias("est_count"))


def approx_origin_length_quantiles(clean: DataFrame) -> DataFrame:
    sizes = clean.where(F.col("origin").isNotNull()).select(F.array_size("origin").alias("n"))
    q = F.percentile_approx("n", QUANTILES, PERCENTILE_ACCURACY)
    return sizes.agg(F.count(F.lit(1)).alias("lists"), q.alias("q")).select(
        "lists",
        F.col("q")[0].cast("int").alias("median_len"),
        F.col("q")[1].cast("int").alias("p90_len"),
        F.col("q")[2].cast("int").alias("p99_len"),
    )


def origin_length_quantiles(clean: DataFrame) -> DataFrame:
    """Exact quantiles of origin list sizes: the smallest n with at least q of the lists at or below it.

    The size histogram has one row per distinct size, so the cumulative
    window runs over a handful of rows. Comparisons use whole percents to
    stay exact.
    """
    hist = clean.where(F.col("origin").isNotNull()).groupBy(F.array_size("origin").alias("n")).agg(
        F.count(F.lit(1)).alias("c")
    )
    cum = hist.select(
        "n",
        "c",
        F.sum("c").over(Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(Window.partitionBy()).alias("total"),
    )

    def at(pct: int) -> F.Column:
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * pct, F.col("n")))

    return cum.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("lists"),
        F.min("n").alias("min_len"),
        at(50).alias("median_len"),
        at(90).alias("p90_len"),
        at(99).alias("p99_len"),
        F.max("n").alias("max_len"),
    )


def sampled_gender_share(clean: DataFrame, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """Gender percentages over a sample of the rows of a clean table's files, each kept with ``fraction``.

    A row is chosen by a hash of the seed, its file's name and its place in the file, so the same seed gives the same
    sample however the files are split.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000))
    sample = clean.where(chance < round(fraction * 1_000_000))
    counts = element_counts(sample, "gender", "gender", "n").where(F.col("gender").isNotNull())
    return with_share(counts, "gender", "n")


# ---------------------------------------------------------------------------
# Entry points over a data folder
# ---------------------------------------------------------------------------


def approx_distinct_origins_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct origin values in the clean table."""
    return approx_distinct_origins(name_clean(spark, data_dir))


def approx_distinct_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct first names in the typed feed."""
    return approx_distinct_names(name_fields(spark, data_dir))


def approx_distinct_names_per_origin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per origin in the clean table."""
    return approx_distinct_names_per_origin(name_clean(spark, data_dir))


def approx_top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins holding at least 1% of all origin elements of the clean table, with counts."""
    return heavy_origins(name_clean(spark, data_dir))


def approx_origin_length_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile origin list sizes."""
    return approx_origin_length_quantiles(name_clean(spark, data_dir))


def origin_length_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of origin list sizes in the clean table."""
    return origin_length_quantiles(name_clean(spark, data_dir))


def sampled_gender_share_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Gender percentages from a seeded 10% sample of clean-table rows."""
    return sampled_gender_share(name_clean(spark, data_dir), seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

ORIGIN_LENGTH_QUANTILES_SQL = """
WITH h AS (SELECT len(origin) AS n, count(*) AS c FROM name_clean WHERE origin IS NOT NULL GROUP BY 1),
cum AS (SELECT n, c, sum(c) OVER (ORDER BY n) AS cum, sum(c) OVER () AS total FROM h)
SELECT coalesce(sum(c), 0)::BIGINT AS lists, CAST(min(n) AS INTEGER) AS min_len,
       CAST(min(n) FILTER (WHERE cum * 100 >= total * 50) AS INTEGER) AS median_len,
       CAST(min(n) FILTER (WHERE cum * 100 >= total * 90) AS INTEGER) AS p90_len,
       CAST(min(n) FILTER (WHERE cum * 100 >= total * 99) AS INTEGER) AS p99_len,
       CAST(max(n) AS INTEGER) AS max_len
FROM cum
"""
