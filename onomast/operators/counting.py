"""Frequency, histogram and share operators for multi-valued columns.

All aggregations are hash aggregations with a partial (map-side) step, so a
hot value costs one row per task before the shuffle, however many input rows
carry it. Grand totals are computed from the already aggregated counts and
attached as a scalar subquery: no single-partition window and no join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.common import col_of, percent_double, prefix_label


def element_counts(df: DataFrame, array_col, value_name: str, count_name: str) -> DataFrame:
    """One row per distinct element of an array column with its number of non-null occurrences.

    Null and empty arrays add nothing; a null element forms its own group
    with count 0 (``count`` skips nulls).
    """
    exploded = df.select(F.explode(col_of(array_col)).alias(value_name))
    return exploded.groupBy(value_name).agg(F.count(value_name).alias(count_name))


def token_counts(tokens: DataFrame, token_col: str, count_name: str) -> DataFrame:
    """One row per distinct token of a single-token column, counting every row."""
    return tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias(count_name))


def size_histogram(df: DataFrame, size_expr: Column, bucket: str = "bucket", count_name: str = "nb_name") -> DataFrame:
    """Rows per size, labelled ``x=N``; a null size forms its own (null) bucket."""
    return df.groupBy(prefix_label(size_expr).alias(bucket)).agg(F.count(F.lit(1)).alias(count_name))


def grand_total(counts: DataFrame, count_name: str) -> Column:
    """The sum of a count column as a scalar subquery over the aggregated rows."""
    return counts.select(F.sum(count_name)).scalar()


def with_share(
    counts: DataFrame,
    key: str,
    count_name: str,
    share_name: str = "p",
    percent: Callable[[Column, Column], Column] = percent_double,
    keep_count: bool = False,
) -> DataFrame:
    """Attach each group's percentage of the grand total of ``count_name``."""
    total = grand_total(counts, count_name)
    cols = [F.col(key), percent(F.col(count_name), total).alias(share_name)]
    if keep_count:
        cols.insert(1, F.col(count_name))
    return counts.select(*cols)


def element_shares(df: DataFrame, array_col, value_name: str, share_name: str = "p") -> DataFrame:
    """Each distinct element's percentage of all non-null elements, in double."""
    counts = element_counts(df, array_col, value_name, "_n")
    return with_share(counts, value_name, "_n", share_name)
