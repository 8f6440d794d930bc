"""Repairs to the clean table: likely misspelled first names, and missing genders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions import sql_rules as S
from onomast.functions.common import strip_unicode_whitespace
from onomast.functions.unicode import name_key
from onomast.sources.clean_table import CLEAN_TABLE_DDL, append_rows, create_clean_table, scan_clean_table
from onomast.sources.tables import name_clean
from onomast.sources.workspace import fresh_table_name, written


def similar_names(clean: DataFrame) -> DataFrame:
    """Pairs of normalized first names one letter apart, with their rows: name_a, name_b, rows_a, rows_b.

    Two names that differ in one letter are equal once that letter is left out of both, and a name with a letter more is
    the other one once it is left out. So names meet by equality of these shortened forms, of which a name has as many as
    letters. Every meeting is a pair of the result, so no group of names is ever compared in vain.
    """
    spellings = clean.where("firstname IS NOT NULL").groupBy("firstname").agg(F.count(F.lit(1)).alias("rows"))
    names = spellings.select(name_key("firstname").alias("name"), "rows").where("name IS NOT NULL")
    names = written(names.groupBy("name").agg(F.sum("rows").alias("rows")), "name-rows")
    forms = names.select(
        "name", "rows", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("place")
    ).withColumn("form", F.expr("concat(left(name, place - 1), substring(name, place + 1))"))

    def side(df: DataFrame, letter: str, *keep: str) -> DataFrame:
        return df.select(*keep, F.struct("name", "rows").alias(letter))

    replaced = side(forms, "a", "place", "form").join(side(forms, "b", "place", "form"), ["place", "form"]).where("a.name < b.name")
    longer = side(forms.dropDuplicates(["name", "form"]), "x", "form")
    added = longer.join(names.select(F.col("name").alias("form"), F.struct("name", "rows").alias("y")), "form")
    pairs = replaced.select("a", "b").unionAll(added.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    return pairs.select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b")
    )


def usual_genders(clean: DataFrame) -> DataFrame:
    """The most frequent normalized gender of each name, by every spelling of the name: firstname, usual.

    Names with a tie for the first place are left out. Counts are made by spelling and value first, so the normalizing in
    Python sees each of them once.
    """
    values = clean.where("firstname IS NOT NULL").select("firstname", F.explode("gender").alias("gender"))
    counts = values.where("gender IS NOT NULL").groupBy("firstname", "gender").agg(F.count(F.lit(1)).alias("n"))
    keyed = written(counts.select("firstname", name_key("firstname").alias("name"), name_key("gender").alias("gender"), "n"), "name-genders")
    by_gender = keyed.where("name IS NOT NULL AND gender IS NOT NULL").groupBy("name", "gender").agg(F.sum("n").alias("n"))
    by_count = by_gender.groupBy("name", "n").agg(F.min("gender").alias("gender"), F.count(F.lit(1)).alias("ties"))
    usual = by_count.groupBy("name").agg(F.max(F.struct("n", "ties", "gender")).alias("first")).where("first.ties = 1")
    spellings = clean.where("firstname IS NOT NULL").select("firstname").distinct().withColumn("name", name_key("firstname"))
    return spellings.join(usual, "name").select("firstname", F.col("first.gender").alias("usual"))


def with_missing_genders(clean: DataFrame) -> DataFrame:
    """Rows without a gender get the usual one of their name; ``filled`` says where. Every row is kept.

    A row lacks a gender if its list is null or holds nothing but nulls and white space. Only such rows are joined, with a
    table that is written first, so Spark can split a name that many of them share.
    """
    has_value = F.exists("gender", lambda g: F.coalesce(strip_unicode_whitespace(g) != "", F.lit(False)))
    rows = clean.select("firstname", "gender", "origin", "version", F.coalesce(~has_value, F.lit(True)).alias("lacks"))
    found = rows.where("lacks").join(written(usual_genders(clean), "usual-genders"), "firstname", "left")
    gender = F.when(F.col("usual").isNotNull(), F.array("usual")).otherwise(F.col("gender")).alias("gender")
    completed = found.select("firstname", gender, "origin", "version", F.col("usual").isNotNull().alias("filled"))
    return rows.where("NOT lacks").select("firstname", "gender", "origin", "version", F.lit(False).alias("filled")).unionAll(completed)


def similar_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names of the clean table that are one letter apart."""
    return similar_names(name_clean(spark, data_dir))


def complete_missing_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table with missing genders filled in as a new table, and return its rows."""
    table = create_clean_table(spark, fresh_table_name("name_clean_completed"), ddl=f"{CLEAN_TABLE_DDL}, filled BOOLEAN")
    append_rows(with_missing_genders(name_clean(spark, data_dir)), table)
    return scan_clean_table(spark, table)


#: Names of equal length are compared letter by letter, others by leaving out each letter of the longer one.
SIMILAR_NAMES_SQL = f"""
WITH n AS (SELECT {S.name_key('firstname')} AS name, count(*) AS rows FROM name_clean GROUP BY 1 HAVING name IS NOT NULL),
m AS (SELECT *, length(name) AS size FROM n)
SELECT a.name AS name_a, b.name AS name_b, a.rows AS rows_a, b.rows AS rows_b
FROM m a JOIN m b ON a.name < b.name AND abs(a.size - b.size) <= 1
WHERE CASE WHEN a.size = b.size
  THEN len(list_filter(range(1, a.size + 1), lambda i: substring(a.name, i, 1) <> substring(b.name, i, 1))) = 1
  WHEN a.size > b.size THEN len(list_filter(range(1, a.size + 1), lambda i: a.name[:i-1] || a.name[i+1:] = b.name)) > 0
  ELSE len(list_filter(range(1, b.size + 1), lambda i: b.name[:i-1] || b.name[i+1:] = a.name)) > 0 END
"""

COMPLETED_GENDERS_SQL = f"""
WITH r AS (SELECT *, {S.name_key('firstname')} AS name,
                  list_filter(list_transform(gender, lambda g: {S.name_key('g')}), lambda g: g IS NOT NULL) AS known FROM name_clean),
c AS (SELECT name, g, count(*) AS n FROM (SELECT name, unnest(known) AS g FROM r WHERE name IS NOT NULL) GROUP BY 1, 2),
u AS (SELECT name, min(g) AS g FROM (SELECT *, max(n) OVER (PARTITION BY name) AS top FROM c) WHERE n = top GROUP BY 1 HAVING count(*) = 1)
SELECT firstname, CASE WHEN coalesce(len(known), 0) = 0 AND u.g IS NOT NULL THEN [u.g] ELSE gender END AS gender, origin, version,
       coalesce(len(known), 0) = 0 AND u.g IS NOT NULL AS filled
FROM r LEFT JOIN u USING (name)
"""
