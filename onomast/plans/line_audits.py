"""Audits of raw lines: how each reading rule sees a line, and where they disagree.

The side-by-side comparisons scan the lines once: each line emits its
line-rule tokens and its table-rule elements tagged by side, and a single
hash aggregation sums both sides per value. No join between two separately
aggregated results is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions import sql_rules as S
from onomast.functions.common import percent_double, percent_float, prefix_label
from onomast.functions.lines import (
    field_at,
    field_count,
    fields_count,
    gender_tokens,
    list_length,
    origin_tokens,
    with_job_fields,
)
from onomast.functions.tables import DECIMAL_PATTERN, NULL_MARKER, list_at, pieces, trim_low_chars, with_pieces
from onomast.operators.tagged import explode_sides
from onomast.sources.tables import name_lines


def _empty() -> Column:
    return F.array().cast("array<string>")


def _split_once(lines: DataFrame) -> DataFrame:
    """Lines with their line-rule fields and table-rule pieces, each split once."""
    return with_pieces(with_job_fields(lines))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Both readings of each line side by side (one row per line)."""
    n = fields_count()
    return _split_once(lines).select(
        "line_id",
        n.alias("field_count"),
        F.when(n >= 3, origin_tokens(field_at(2))).alias("job_origins"),
        F.when(n >= 3, list_length(field_at(2))).alias("job_length"),
        F.when(n >= 2, gender_tokens(field_at(1))).alias("job_genders"),
        list_at(2).alias("table_origins"),
        list_at(1).alias("table_genders"),
    )


def dialect_diff_lines(lines: DataFrame) -> DataFrame:
    """Lines (with 3+ fields) whose origins, origin length or genders differ between the rules."""
    p = parsed_lines(lines).where(F.col("field_count") >= 3)
    origin_differs = F.col("job_origins") != F.coalesce("table_origins", _empty())
    length_differs = F.col("table_origins").isNull() | (F.col("job_length") != F.array_size("table_origins"))
    gender_differs = F.col("job_genders") != F.coalesce("table_genders", _empty())
    flagged = p.select(
        "line_id",
        origin_differs.alias("origin_differs"),
        length_differs.alias("length_differs"),
        gender_differs.alias("gender_differs"),
    )
    return flagged.where(F.col("origin_differs") | F.col("length_differs") | F.col("gender_differs"))


def _both_sides(lines: DataFrame, min_fields: int, job: Column, table: Column) -> DataFrame:
    """Per value: line-rule tokens (lines with ``min_fields`` or more) and table-rule elements, one scan."""
    job_side = F.when(fields_count() >= min_fields, job)
    tagged = explode_sides(_split_once(lines), [], {"job": job_side, "table": table})
    return tagged.groupBy(F.col("v")).agg(
        F.count_if(F.col("tag") == "job").cast("long").alias("job"),
        F.count_if(F.col("tag") == "table").cast("long").alias("table"),
    )


def dialect_compare_origin_counts(lines: DataFrame) -> DataFrame:
    both = _both_sides(lines, 3, origin_tokens(field_at(2)), list_at(2))
    return both.select(F.col("v").alias("origin"), F.col("job").alias("job_count"), F.col("table").alias("table_count"))


def dialect_compare_gender_shares(lines: DataFrame) -> DataFrame:
    both = _both_sides(lines, 2, gender_tokens(field_at(1)), list_at(1))
    job_total = both.select(F.sum("job")).scalar()
    table_total = both.select(F.sum("table")).scalar()
    return both.select(
        F.col("v").alias("gender"),
        F.when(F.col("job") > 0, percent_float(F.col("job"), job_total)).alias("job_p"),
        F.when(F.col("table") > 0, percent_double(F.col("table"), table_total)).alias("table_p"),
    )


def dialect_compare_histogram(lines: DataFrame) -> DataFrame:
    """Line-rule and table-rule origin-length buckets side by side (null bucket for null lists)."""
    n = fields_count()
    job_bucket = prefix_label(list_length(field_at(2)))
    table_bucket = prefix_label(F.array_size(list_at(2)))
    entries = F.array(
        F.struct(job_bucket.alias("b"), F.when(n >= 3, 1).otherwise(0).alias("j"), F.lit(0).alias("t")),
        F.struct(table_bucket.alias("b"), F.lit(0).alias("j"), F.lit(1).alias("t")),
    )
    stacked = _split_once(lines).select(F.explode(entries).alias("e")).where((F.col("e.j") + F.col("e.t")) > 0)
    return stacked.groupBy(F.col("e.b").alias("bucket")).agg(
        F.sum("e.j").cast("long").alias("job_lines"), F.sum("e.t").cast("long").alias("table_rows")
    )


def token_totals(lines: DataFrame) -> DataFrame:
    """Token and element totals under both rules, one row (zeros for empty input)."""
    n = fields_count()
    zero = F.lit(0)
    per_line = _split_once(lines).select(
        F.when(n >= 2, F.size(gender_tokens(field_at(1)))).otherwise(zero).alias("jg"),
        F.when(n >= 3, F.size(origin_tokens(field_at(2)))).otherwise(zero).alias("jo"),
        F.coalesce(F.array_size(list_at(1)), zero).alias("tg"),
        F.coalesce(F.array_size(list_at(2)), zero).alias("to"),
    )
    return per_line.agg(
        F.count(F.lit(1)).alias("lines"),
        _total("jg").alias("job_gender_tokens"),
        _total("jo").alias("job_origin_tokens"),
        _total("tg").alias("table_gender_elements"),
        _total("to").alias("table_origin_elements"),
    )


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


QUALITY_CHECKS = [
    "blank",
    "short_gender",
    "short_origin",
    "extra_fields",
    "null_marker",
    "bad_version",
    "carriage_return",
    "empty_list_piece",
    "duplicate_value",
]


def _has_empty_piece(piece: Column) -> Column:
    return (piece != "") & F.exists(F.split(piece, ","), lambda x: x == "")


def line_quality_report(lines: DataFrame) -> DataFrame:
    """Lines meeting each format check; always all nine checks.

    Every check depends on the line text only, so lines are first counted per
    distinct value (a partial aggregation that collapses repeated lines) and
    the checks run once per distinct value, weighted by its count.
    """
    per_value = lines.groupBy("value").agg(F.count(F.lit(1)).alias("c"))
    v = F.col("value")
    p = pieces(v)
    n = field_count(v)
    version = F.get(p, F.lit(3))
    version_trimmed = trim_low_chars(version)
    checks = {
        "blank": v == "",
        "short_gender": n < 2,
        "short_origin": n < 3,
        "extra_fields": F.size(p) > 4,
        "null_marker": F.exists(F.slice(p, 1, 4), lambda x: x == NULL_MARKER),
        "bad_version": version.isNotNull()
        & (version != "")
        & (version != NULL_MARKER)
        & ~F.coalesce(version_trimmed.rlike(DECIMAL_PATTERN), F.lit(False)),
        "carriage_return": v.endswith("\r"),
        "empty_list_piece": F.coalesce(_has_empty_piece(F.get(p, F.lit(1))), F.lit(False))
        | F.coalesce(_has_empty_piece(F.get(p, F.lit(2))), F.lit(False)),
        "duplicate_value": F.col("c") >= 2,
    }
    sums = per_value.agg(
        *[
            F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("long").alias(name)
            for name, cond in checks.items()
        ]
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in QUALITY_CHECKS)
    return sums.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, lines)")


# ---------------------------------------------------------------------------
# Entry points over a data folder
# ---------------------------------------------------------------------------


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both readings of every raw line side by side."""
    return parsed_lines(name_lines(spark, data_dir))


def dialect_diff_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that the two reading rules read differently."""
    return dialect_diff_lines(name_lines(spark, data_dir))


def dialect_compare_origin_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-rule and table-rule origin counts side by side."""
    return dialect_compare_origin_counts(name_lines(spark, data_dir))


def dialect_compare_gender_shares_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-rule and table-rule gender percentages side by side."""
    return dialect_compare_gender_shares(name_lines(spark, data_dir))


def dialect_compare_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-rule and table-rule origin-length histograms side by side."""
    return dialect_compare_histogram(name_lines(spark, data_dir))


def token_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and origin token totals under both rules, as one row."""
    return token_totals(name_lines(spark, data_dir))


def line_quality_report_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines failing each of nine format checks."""
    return line_quality_report(name_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_FC = S.field_count("value")
_JO = S.origin_tokens(S.job_field("value", 2))
_JG = S.gender_tokens(S.job_field("value", 1))
_JL = S.list_length(S.job_field("value", 2))
_TO = S.table_list("value", 2)
_TG = S.table_list("value", 1)

LINE_TOKENS_SQL = f"""
SELECT line_id, CAST({_FC} AS INTEGER) AS field_count,
       CASE WHEN {_FC} >= 3 THEN {_JO} END AS job_origins,
       CASE WHEN {_FC} >= 3 THEN CAST({_JL} AS INTEGER) END AS job_length,
       CASE WHEN {_FC} >= 2 THEN {_JG} END AS job_genders,
       {_TO} AS table_origins, {_TG} AS table_genders
FROM name_lines
"""

DIALECT_DIFF_LINES_SQL = f"""
WITH p AS (SELECT line_id, {_JO} AS jo, {_JL} AS jl, {_JG} AS jg, {_TO} AS t_o, {_TG} AS t_g
           FROM name_lines WHERE {_FC} >= 3),
f AS (SELECT line_id,
             jo IS DISTINCT FROM coalesce(t_o, []::VARCHAR[]) AS origin_differs,
             (t_o IS NULL OR jl <> len(t_o)) AS length_differs,
             jg IS DISTINCT FROM coalesce(t_g, []::VARCHAR[]) AS gender_differs
      FROM p)
SELECT * FROM f WHERE origin_differs OR length_differs OR gender_differs
"""

DIALECT_COMPARE_ORIGIN_COUNTS_SQL = f"""
WITH j AS (SELECT o, count(*) AS n FROM (SELECT unnest({_JO}) AS o FROM name_lines WHERE {_FC} >= 3) e GROUP BY o),
t AS (SELECT o, count(*) AS n FROM (SELECT unnest({_TO}) AS o FROM name_lines) e GROUP BY o)
SELECT coalesce(j.o, t.o) AS origin, coalesce(j.n, 0) AS job_count, coalesce(t.n, 0) AS table_count
FROM j FULL OUTER JOIN t ON j.o = t.o
"""

DIALECT_COMPARE_GENDER_SHARES_SQL = f"""
WITH j AS (SELECT g, count(*) AS n FROM (SELECT unnest({_JG}) AS g FROM name_lines WHERE {_FC} >= 2) e GROUP BY g),
t AS (SELECT g, count(*) AS n FROM (SELECT unnest({_TG}) AS g FROM name_lines) e GROUP BY g),
jt AS (SELECT sum(n) AS total FROM j), tt AS (SELECT sum(n) AS total FROM t)
SELECT coalesce(j.g, t.g) AS gender,
       CASE WHEN j.n IS NOT NULL THEN {S.percent_float('j.n', '(SELECT total FROM jt)')} END AS job_p,
       CASE WHEN t.n IS NOT NULL THEN {S.percent_double('t.n', '(SELECT total FROM tt)')} END AS table_p
FROM j FULL OUTER JOIN t ON j.g = t.g
"""

DIALECT_COMPARE_HISTOGRAM_SQL = f"""
WITH j AS (SELECT 'x=' || CAST({_JL} AS VARCHAR) AS b, count(*) AS n FROM name_lines WHERE {_FC} >= 3 GROUP BY 1),
t AS (SELECT 'x=' || CAST(len({_TO}) AS VARCHAR) AS b, count(*) AS n FROM name_lines GROUP BY 1)
SELECT coalesce(j.b, t.b) AS bucket, coalesce(j.n, 0) AS job_lines, coalesce(t.n, 0) AS table_rows
FROM j FULL OUTER JOIN t ON j.b IS NOT DISTINCT FROM t.b
"""

TOKEN_TOTALS_SQL = f"""
SELECT count(*) AS lines,
       coalesce(sum(CASE WHEN {_FC} >= 2 THEN len({_JG}) ELSE 0 END), 0)::BIGINT AS job_gender_tokens,
       coalesce(sum(CASE WHEN {_FC} >= 3 THEN len({_JO}) ELSE 0 END), 0)::BIGINT AS job_origin_tokens,
       coalesce(sum(coalesce(len({_TG}), 0)), 0)::BIGINT AS table_gender_elements,
       coalesce(sum(coalesce(len({_TO}), 0)), 0)::BIGINT AS table_origin_elements
FROM name_lines
"""

_P = "string_split(value, ';')"
_V = f"{_P}[4]"
_VT = f"regexp_replace({_V}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

LINE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT value, count(*) OVER (PARTITION BY value) AS c FROM name_lines),
f AS (
  SELECT
    value = '' AS blank,
    {_FC} < 2 AS short_gender,
    {_FC} < 3 AS short_origin,
    len({_P}) > 4 AS extra_fields,
    list_contains(list_slice({_P}, 1, 4), '\\N') AS null_marker,
    ({_V} IS NOT NULL AND {_V} <> '' AND {_V} <> '\\N' AND NOT regexp_matches({_VT}, '{S.SQL_DECIMAL}')) AS bad_version,
    suffix(value, chr(13)) AS carriage_return,
    (coalesce({_P}[2] <> '' AND list_contains(string_split({_P}[2], ','), ''), false)
     OR coalesce({_P}[3] <> '' AND list_contains(string_split({_P}[3], ','), ''), false)) AS empty_list_piece,
    c >= 2 AS duplicate_value
  FROM d)
SELECT check_name AS "check", lines FROM (
  SELECT 'blank' AS check_name, count(*) FILTER (WHERE blank) AS lines FROM f UNION ALL
  SELECT 'short_gender', count(*) FILTER (WHERE short_gender) FROM f UNION ALL
  SELECT 'short_origin', count(*) FILTER (WHERE short_origin) FROM f UNION ALL
  SELECT 'extra_fields', count(*) FILTER (WHERE extra_fields) FROM f UNION ALL
  SELECT 'null_marker', count(*) FILTER (WHERE null_marker) FROM f UNION ALL
  SELECT 'bad_version', count(*) FILTER (WHERE bad_version) FROM f UNION ALL
  SELECT 'carriage_return', count(*) FILTER (WHERE carriage_return) FROM f UNION ALL
  SELECT 'empty_list_piece', count(*) FILTER (WHERE empty_list_piece) FROM f UNION ALL
  SELECT 'duplicate_value', count(*) FILTER (WHERE duplicate_value) FROM f)
"""
