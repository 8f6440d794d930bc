"""Which first names are typical of which origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.sources.tables import name_clean


def name_origin_association(clean: DataFrame) -> DataFrame:
    """How often each name and origin share a row, against what chance would give.

    Only rows with a name and at least one origin count, and an origin counts once per row. ``expected_rows`` is rows of
    the name times rows of the origin over all rows; ``lift`` is rows over expected_rows.
    """
    origins = F.array_compact(F.array_distinct("origin")).alias("origins")
    rows = clean.where(F.col("firstname").isNotNull()).select("firstname", origins).where(F.array_size("origins") > 0)
    by_name = rows.groupBy("firstname").agg(F.count(F.lit(1)).alias("name_rows"))
    total = by_name.select(F.sum("name_rows")).scalar()
    pairs = rows.select("firstname", F.explode("origins").alias("origin")).groupBy("firstname", "origin").agg(F.count(F.lit(1)).alias("rows"))
    by_origin = pairs.groupBy("origin").agg(F.sum("rows").alias("origin_rows"))
    expected = F.col("name_rows").cast("double") * F.col("origin_rows") / total
    counted = pairs.join(by_name, "firstname").join(by_origin, "origin").withColumn("expected_rows", expected)
    return counted.select("firstname", "origin", "rows", "expected_rows", (F.col("rows") / F.col("expected_rows")).alias("lift"))


def name_origin_association_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and origins of the clean table that occur together, with their lift over chance."""
    return name_origin_association(name_clean(spark, data_dir))


NAME_ORIGIN_ASSOCIATION_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, firstname, list_filter(list_distinct(origin), lambda o: o IS NOT NULL) AS origins
           FROM name_clean WHERE firstname IS NOT NULL),
u AS (SELECT * FROM r WHERE len(origins) > 0),
e AS (SELECT firstname, unnest(origins) AS origin FROM u),
names AS (SELECT firstname, count(*) AS n FROM u GROUP BY 1),
places AS (SELECT origin, count(*) AS n FROM e GROUP BY 1),
pairs AS (SELECT firstname, origin, count(*) AS rows FROM e GROUP BY 1, 2)
SELECT p.firstname, p.origin, p.rows,
       names.n::DOUBLE * places.n / (SELECT count(*) FROM u) AS expected_rows,
       p.rows / (names.n::DOUBLE * places.n / (SELECT count(*) FROM u)) AS lift
FROM pairs p JOIN names USING (firstname) JOIN places USING (origin)
"""
