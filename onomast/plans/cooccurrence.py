"""Co-occurrence reports: values listed together in one clean row.

* origin pairs — rows listing two different origins together;
* gender x origin matrix — pairs of a gender and an origin element in a row;
* gender share within each origin;
* origin clusters — connected groups of origins linked through shared rows.

Pairs are formed inside one row's list only (bounded by the list length),
never across rows, and are counted with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.functions import sql_rules as S
from onomast.functions.common import percent_double
from onomast.operators.components import connected_components
from onomast.sources.tables import name_clean


def distinct_sorted_origins(origin) -> F.Column:
    """Distinct non-null origin elements of a row, sorted in byte order."""
    return F.array_sort(F.array_compact(F.array_distinct(origin)))


def origin_pair_counts(clean: DataFrame) -> DataFrame:
    """(origin_a, origin_b, rows): rows listing both, with origin_a < origin_b.

    Rows are first collapsed by their distinct origin set, so repeated rows
    and popular lists generate their pairs once, weighted by their count.
    """
    sets = clean.select(distinct_sorted_origins("origin").alias("s")).where(F.size("s") >= 2)
    weighted = sets.groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    pairs = F.flatten(
        F.transform(
            "s",
            lambda x, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda y: F.struct(x.alias("a"), y.alias("b"))),
        )
    )
    exploded = weighted.select(F.explode(pairs).alias("p"), "w")
    return exploded.groupBy(F.col("p.a").alias("origin_a"), F.col("p.b").alias("origin_b")).agg(
        F.sum("w").alias("rows")
    )


def origin_gender_matrix(clean: DataFrame) -> DataFrame:
    """(gender, origin, pairs): every non-null gender element times every non-null origin element of a row."""
    g = clean.select(F.explode(F.array_compact("gender")).alias("gender"), "origin")
    go = g.select("gender", F.explode(F.array_compact("origin")).alias("origin"))
    return go.groupBy("gender", "origin").agg(F.count(F.lit(1)).alias("pairs"))


def gender_share_by_origin(clean: DataFrame) -> DataFrame:
    """(origin, gender, pairs, p): each gender's percentage of the pairs of its origin."""
    m = origin_gender_matrix(clean)
    per_origin = F.sum("pairs").over(Window.partitionBy("origin"))
    return m.select("origin", "gender", "pairs", percent_double(F.col("pairs"), per_origin).alias("p"))


def origin_components(clean: DataFrame) -> DataFrame:
    """(origin, component, size): origins grouped into clusters linked by shared lists.

    Each distinct origin set links its members to the set's smallest member
    (a star, not all pairs); components are then found by label propagation.
    """
    sets = clean.select(distinct_sorted_origins("origin").alias("s")).where(F.size("s") >= 1).distinct()
    nodes = sets.select(F.explode("s").alias("v")).distinct()
    edges = sets.where(F.size("s") >= 2).select(
        F.col("s")[0].alias("a"), F.explode(F.slice("s", 2, F.size("s"))).alias("b")
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("v").alias("origin"), "component", "size")


# ---------------------------------------------------------------------------
# Entry points over a data folder
# ---------------------------------------------------------------------------


def origin_pair_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows listing each pair of different origins together."""
    return origin_pair_counts(name_clean(spark, data_dir))


def origin_gender_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and origin element pairs occurring in the same clean-table row."""
    return origin_gender_matrix(name_clean(spark, data_dir))


def gender_share_by_origin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gender's percentage of the gender-origin pairs within each origin."""
    return gender_share_by_origin(name_clean(spark, data_dir))


def origin_components_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins grouped into clusters of values listed together."""
    return origin_components(name_clean(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

ORIGIN_PAIR_COUNTS_SQL = """
WITH s AS (SELECT list_sort(list_distinct(origin)) AS s FROM name_clean),
e AS (SELECT a.x AS origin_a, b.x AS origin_b
      FROM (SELECT row_number() OVER () AS id, s FROM s) r,
           LATERAL (SELECT unnest(r.s) AS x) a,
           LATERAL (SELECT unnest(r.s) AS x) b
      WHERE a.x < b.x)
SELECT origin_a, origin_b, count(*) AS rows FROM e GROUP BY origin_a, origin_b
"""

ORIGIN_GENDER_MATRIX_SQL = """
WITH g AS (SELECT unnest(gender) AS gender, origin FROM name_clean),
go AS (SELECT gender, unnest(origin) AS origin FROM g)
SELECT gender, origin, count(*) AS pairs FROM go
WHERE gender IS NOT NULL AND origin IS NOT NULL GROUP BY gender, origin
"""

GENDER_SHARE_BY_ORIGIN_SQL = f"""
WITH m AS ({ORIGIN_GENDER_MATRIX_SQL})
SELECT origin, gender, pairs, {S.percent_double('pairs', 'sum(pairs) OVER (PARTITION BY origin)')} AS p FROM m
"""

ORIGIN_COMPONENTS_SQL = """
WITH RECURSIVE
sets AS (SELECT list_distinct(origin) AS s FROM name_clean WHERE len(list_distinct(origin)) > 0),
nodes AS (SELECT DISTINCT unnest(s) AS v FROM sets),
star AS (SELECT DISTINCT list_min(s) AS a, unnest(s) AS b FROM sets),
edges AS (SELECT a, b FROM star WHERE a <> b UNION SELECT b, a FROM star WHERE a <> b),
reach(v, w) AS (
  SELECT v, v FROM nodes
  UNION
  SELECT r.v, e.b FROM reach r JOIN edges e ON r.w = e.a
),
labelled AS (SELECT v, min(w) AS component FROM reach GROUP BY v)
SELECT v AS origin, component, count(*) OVER (PARTITION BY component) AS size FROM labelled
"""
