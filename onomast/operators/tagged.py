"""Stacking several multi-valued columns into one tagged element stream.

Aggregating per key over more than one array column (for example the genders
and origins seen for a name, plus its row count) would otherwise need one
aggregation per column and joins between them. Tagging each element with its
source lets one aggregation pipeline compute all of them without joins. The
tagging uses two generators (over the sources, then over each source's
values), which stay inside whole-stage codegen, unlike per-element lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.common import col_of

ROW_TAG = "row"


def explode_sides(df: DataFrame, keep: list[str], sides: dict[str, Column]) -> DataFrame:
    """One row per element of each array, tagged with its key in ``sides``: ``keep`` + ``tag`` + ``v``.

    Two generators (over the sides, then over each side's values) do the
    tagging, so no per-element lambda runs outside whole-stage codegen. A
    null array contributes nothing.
    """
    empty = F.array().cast("array<string>")
    stacked = F.array(
        *[F.struct(F.lit(tag).alias("tag"), F.coalesce(arr, empty).alias("vals")) for tag, arr in sides.items()]
    )
    per_side = df.select(*keep, F.explode(stacked).alias("_side"))
    return per_side.select(*keep, F.col("_side.tag").alias("tag"), F.explode("_side.vals").alias("v"))


def explode_tagged(df: DataFrame, keep: list[str], arrays: dict[str, str], with_row: bool = True) -> DataFrame:
    """One row per element of each array (tag = the dict key), plus one ``row`` marker per input row.

    Output columns: ``keep`` + ``tag`` + ``v``. The marker has ``v`` null.
    """
    sides: dict[str, Column] = {}
    if with_row:
        sides[ROW_TAG] = F.array(F.lit(None).cast("string"))
    sides.update({tag: col_of(c) for tag, c in arrays.items()})
    return explode_sides(df, keep, sides)


def is_row(tag: str = "tag") -> Column:
    return F.col(tag) == ROW_TAG


def values_of(tag_value: str) -> Column:
    """The element value where the tag matches, else null (so aggregates skip it)."""
    return F.when(F.col("tag") == tag_value, F.col("v"))
