"""Combinations of origins that many clean-table rows list together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.plans.cooccurrence import distinct_sorted_origins
from onomast.sources.tables import name_clean

MIN_ROWS = 5
MIN_SHARE = 0.001


def frequent_sets(clean: DataFrame, min_rows: int = MIN_ROWS, min_share: float = MIN_SHARE) -> DataFrame:
    """All sets of origins listed by at least ``min_rows`` rows and ``min_share`` of all rows: origins, rows.

    Spark's frequent-pattern trees find sets of any size: rows are dealt by their frequent values, so each task grows the
    patterns of its own values, and sets that are too rare are never formed.
    """
    lists = clean.select(distinct_sorted_origins("origin").alias("items"))
    counts = lists.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.size("items") > 0).alias("listing")).first()
    needed = max(min_rows, -(-counts.rows * round(min_share * 1_000_000) // 1_000_000))
    # The tree takes a share of the rows it gets and rounds it up; half a row less gives exactly the number needed.
    support = min(1.0, (needed - 0.5) / max(counts.listing, 1))
    rows = lists.where(F.size("items") > 0)
    found = FPGrowth(itemsCol="items", minSupport=support).fit(rows).freqItemsets
    return found.select(F.array_sort("items").alias("origins"), F.col("freq").alias("rows")).where(F.col("freq") >= needed)


def frequent_origin_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin combinations supported by at least 5 rows and one in a thousand of the clean table."""
    return frequent_sets(name_clean(spark, data_dir))
