"""Check a clean table against the raw lines it should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onomast.functions import sql_rules as S
from onomast.functions.tables import clean_columns, clean_rows, pieces
from onomast.sources.tables import CLEAN_SCHEMA, name_clean, name_lines

#: Name, genders and origins: the clean columns that are text or lists of it.
TEXT_FIELDS = T.StructType(CLEAN_SCHEMA.fields[:3])


def _line_text() -> Column:
    """Name, genders and origins as a line holds them: ';' between the fields, ',' between the pieces of a list."""
    fields = F.col("firstname"), F.array_join("gender", ","), F.array_join("origin", ",")
    return F.concat_ws(";", *(F.coalesce(field, F.lit("")) for field in fields))


def _read_back(fields: str) -> list[Column]:
    """Name, genders and origins from the split text of a line."""
    return clean_columns(*(F.get(fields, F.lit(i)) for i in range(3)), F.lit(None))[:3]


def load_reconciliation(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct clean rows that the table holds more or less often than the lines give them.

    Both sides are stacked and counted in one aggregation, so a row that is missing, extra or loaded too often needs no
    join. Nulls equal nulls, and lists are equal with the same elements in the same order.

    Rows are counted by the text of their line, which takes about half the space of their lists in a shuffle. A table row
    that no line gives, for example one with a null in a list, is not what its text reads as, and is counted as it is.
    """
    wanted = clean_rows(lines).select(
        _line_text().alias("line"),
        F.lit(None).cast(TEXT_FIELDS).alias("unreadable"),
        "version",
        F.lit(1).alias("expected"),
        F.lit(0).alias("found"),
    )
    held = clean.select(F.struct(*TEXT_FIELDS.names).alias("row"), _line_text().alias("line"), "version").withColumn("fields", pieces("line"))
    held = held.withColumn("readable", F.struct(*_read_back("fields")).eqNullSafe(F.col("row"))).select(
        F.when(F.col("readable"), F.col("line")).alias("line"),
        F.when(~F.col("readable"), F.col("row")).alias("unreadable"),
        "version",
        F.lit(0).alias("expected"),
        F.lit(1).alias("found"),
    )
    counts = wanted.unionAll(held).groupBy("line", "unreadable", "version").agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    differing = counts.where("expected != found").withColumn("fields", pieces("line"))
    columns = [
        F.when(F.col("unreadable").isNull(), read).otherwise(F.col("unreadable")[name]).alias(name)
        for name, read in zip(TEXT_FIELDS.names, _read_back("fields"), strict=True)
    ]
    return differing.select(*columns, "version", "expected", "found")


def load_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which the clean table differs from the landed lines."""
    return load_reconciliation(name_lines(spark, data_dir), name_clean(spark, data_dir))


LOAD_RECONCILIATION_SQL = f"""
WITH both_sides AS (
  SELECT {S.clean_row('value')}, 1 AS e, 0 AS f FROM name_lines
  UNION ALL SELECT firstname, gender, origin, version, 0, 1 FROM name_clean)
SELECT firstname, gender, origin, version, sum(e)::BIGINT AS expected, sum(f)::BIGINT AS found
FROM both_sides GROUP BY 1, 2, 3, 4 HAVING sum(e) != sum(f)
"""
