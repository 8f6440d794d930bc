"""Table rules: load raw lines into the clean table, then report from its arrays.

This is the SQL side of the application: the raw lines are declared as a
typed delimited table, cleaned into array columns and appended to a columnar
table, and three reports run over that table: origin counts, a histogram of
origin list sizes and gender percentages. The reports are also offered for
the gender column and as percentages.

Each report is a scan, an ``explode`` or ``array_size``, and one partial plus
final hash aggregation. The scans read only the array column they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions import sql_rules as S
from onomast.functions.tables import array_size_nullable, clean_columns
from onomast.operators.counting import element_counts, element_shares, size_histogram
from onomast.sources.clean_table import append_rows, create_clean_table, register_delimited_lines, scan_clean_table
from onomast.sources.tables import name_clean, name_fields, name_lines
from onomast.sources.workspace import fresh_table_name

# ---------------------------------------------------------------------------
# Reports over a clean table (DataFrame in, DataFrame out)
# ---------------------------------------------------------------------------


def origin_counts(clean: DataFrame) -> DataFrame:
    """Occurrences of each origin element as written (origin, quantity_origin)."""
    return element_counts(clean, "origin", "origin", "quantity_origin")


def gender_counts(clean: DataFrame) -> DataFrame:
    """Occurrences of each gender element as written (gender, nb_gender)."""
    return element_counts(clean, "gender", "gender", "nb_gender")


def origin_size_histogram(clean: DataFrame) -> DataFrame:
    """Rows per origin list size, labelled x=N, with a null bucket for null lists."""
    return size_histogram(clean, array_size_nullable("origin"), "bucket", "nb_name")


def gender_size_histogram(clean: DataFrame) -> DataFrame:
    """Rows per gender list size, labelled x=N, with a null bucket for null lists."""
    return size_histogram(clean, array_size_nullable("gender"), "bucket", "nb_name")


def gender_shares(clean: DataFrame) -> DataFrame:
    """Each gender element's percentage of all non-null gender elements (double)."""
    return element_shares(clean, "gender", "gender", "p")


def origin_shares(clean: DataFrame) -> DataFrame:
    """Each origin element's percentage of all non-null origin elements (double)."""
    return element_shares(clean, "origin", "origin", "p")


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def clean_rows_from_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Declare the lines as a delimited table in place and clean it into list columns."""
    view = fresh_table_name("raw_lines")
    register_delimited_lines(spark, lines.select("value"), view)
    return scan_clean_table(spark, view).select(*clean_columns("firstname", "gender", "origin", "version"))


def clean_rows_from_fields(fields: DataFrame) -> DataFrame:
    """Clean the typed feed: '' to null for the name, comma lists to arrays."""
    return fields.select(*clean_columns("firstname", "gender", "origin", "version"))


def load_lines(spark: SparkSession, lines: DataFrame, table: str | None = None, location: str | None = None) -> str:
    """Append one clean row per line to ``table`` (created if absent) and return its name.

    A second load of the same lines appends again.
    """
    table = create_clean_table(spark, table or fresh_table_name("name_clean"), location)
    append_rows(clean_rows_from_lines(spark, lines), table)
    return table


def load_fields(spark: SparkSession, fields: DataFrame, table: str | None = None) -> str:
    """Append the cleaned typed feed to ``table`` (created if absent) and return its name."""
    table = create_clean_table(spark, table or fresh_table_name("name_clean"))
    append_rows(clean_rows_from_fields(fields), table)
    return table


def append_lines_and_count_origins(spark: SparkSession, table: str, lines: DataFrame) -> DataFrame:
    """Append newly landed lines to an existing clean table, then count origins over all of it."""
    load_lines(spark, lines, table)
    return origin_counts(scan_clean_table(spark, table))


# ---------------------------------------------------------------------------
# Entry points over a data folder
# ---------------------------------------------------------------------------


def table_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines into a new clean table; return the rows it holds."""
    return scan_clean_table(spark, load_lines(spark, name_lines(spark, data_dir)))


def fields_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed feed and append it to a new clean table; return the rows it holds."""
    return scan_clean_table(spark, load_fields(spark, name_fields(spark, data_dir)))


def table_origin_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin element counts of the clean table, as written."""
    return origin_counts(name_clean(spark, data_dir))


def table_origin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-table rows per origin list size, with a null bucket for missing lists."""
    return origin_size_histogram(name_clean(spark, data_dir))


def table_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gender element's percentage of all gender elements of the clean table."""
    return gender_shares(name_clean(spark, data_dir))


def table_gender_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender element counts of the clean table, as written."""
    return gender_counts(name_clean(spark, data_dir))


def table_gender_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-table rows per gender list size, with a null bucket for missing lists."""
    return gender_size_histogram(name_clean(spark, data_dir))


def table_origin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin element's percentage of all origin elements of the clean table."""
    return origin_shares(name_clean(spark, data_dir))


def script_origin_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rules end to end: load the lines into a clean table, count origins over it."""
    table = load_lines(spark, name_lines(spark, data_dir))
    return origin_counts(scan_clean_table(spark, table))


def script_origin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rules end to end: load the lines, then rows per origin list size."""
    table = load_lines(spark, name_lines(spark, data_dir))
    return origin_size_histogram(scan_clean_table(spark, table))


def script_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table rules end to end: load the lines, then gender percentages."""
    table = load_lines(spark, name_lines(spark, data_dir))
    return gender_shares(scan_clean_table(spark, table))


def script_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole script as one run: declare tables, load the lines, produce the three reports.

    The three reports are returned stacked as (report, key, value) rows, with
    each value cast to double.
    """
    table = load_lines(spark, name_lines(spark, data_dir))
    clean = scan_clean_table(spark, table)
    counts = origin_counts(clean).select(
        F.lit("origin_count").alias("report"),
        F.col("origin").alias("key"),
        F.col("quantity_origin").cast("double").alias("value"),
    )
    hist = origin_size_histogram(clean).select(
        F.lit("origin_histogram").alias("report"),
        F.col("bucket").alias("key"),
        F.col("nb_name").cast("double").alias("value"),
    )
    shares = gender_shares(clean).select(
        F.lit("gender_share").alias("report"), F.col("gender").alias("key"), F.col("p").alias("value")
    )
    return counts.unionByName(hist).unionByName(shares)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# ---------------------------------------------------------------------------

_LINES_AS_CLEAN = f"(SELECT {S.clean_row('value')} FROM name_lines)"

CLEAN_ROWS_FROM_LINES_SQL = f"SELECT {S.clean_row('value')} FROM name_lines"

CLEAN_ROWS_FROM_FIELDS_SQL = """
SELECT nullif(firstname, '') AS firstname,
       CASE WHEN gender = '' THEN NULL ELSE string_split(gender, ',') END AS gender,
       CASE WHEN origin = '' THEN NULL ELSE string_split(origin, ',') END AS origin,
       version
FROM name_fields
"""


def _origin_count_sql(src: str) -> str:
    return f"""
SELECT o AS origin, count(o) AS quantity_origin
FROM (SELECT unnest(origin) AS o FROM {src} t) e
GROUP BY o
"""


def _histogram_sql(src: str, column: str) -> str:
    return f"""
SELECT 'x=' || CAST(len({column}) AS VARCHAR) AS bucket, count(*) AS nb_name
FROM {src} t
GROUP BY 1
"""


def _share_sql(src: str, column: str) -> str:
    return f"""
WITH c AS (SELECT x, count(x) AS n FROM (SELECT unnest({column}) AS x FROM {src} t) e GROUP BY x)
SELECT x AS {column}, {S.percent_double('n', 'sum(n) OVER ()')} AS p FROM c
"""


ORIGIN_COUNT_SQL = _origin_count_sql("name_clean")
GENDER_COUNT_SQL = """
SELECT g AS gender, count(g) AS nb_gender
FROM (SELECT unnest(gender) AS g FROM name_clean) e
GROUP BY g
"""
ORIGIN_HISTOGRAM_SQL = _histogram_sql("name_clean", "origin")
GENDER_HISTOGRAM_SQL = _histogram_sql("name_clean", "gender")
GENDER_SHARE_SQL = _share_sql("name_clean", "gender")
ORIGIN_SHARE_SQL = _share_sql("name_clean", "origin")
LINES_ORIGIN_COUNT_SQL = _origin_count_sql(_LINES_AS_CLEAN)
LINES_ORIGIN_HISTOGRAM_SQL = _histogram_sql(_LINES_AS_CLEAN, "origin")
LINES_GENDER_SHARE_SQL = _share_sql(_LINES_AS_CLEAN, "gender")
EARLIER_PLUS_LINES_ORIGIN_COUNT_SQL = _origin_count_sql(
    f"(SELECT origin FROM name_clean UNION ALL SELECT origin FROM {_LINES_AS_CLEAN} l)"
)

SCRIPT_FULL_RUN_SQL = f"""
SELECT 'origin_count' AS report, origin AS key, CAST(quantity_origin AS DOUBLE) AS value
FROM ({LINES_ORIGIN_COUNT_SQL}) c
UNION ALL
SELECT 'origin_histogram', bucket, CAST(nb_name AS DOUBLE) FROM ({LINES_ORIGIN_HISTOGRAM_SQL}) h
UNION ALL
SELECT 'gender_share', gender, p FROM ({LINES_GENDER_SHARE_SQL}) g
"""
