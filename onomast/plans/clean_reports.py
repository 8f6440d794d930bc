"""Reports over the clean table beyond the three core reports.

Name and origin indexes, per-name profiles, rankings, normalized counts,
lookups, duplicate detection and completeness profiles. All of them are
hash aggregations with a partial map-side step; per-key lists are built from
already-distinct values, so a hot name or origin never gathers its raw rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.functions import sql_rules as S
from onomast.functions.common import normalize_token, percent_double, sort_bytes
from onomast.operators.counting import element_counts, with_share
from onomast.operators.tagged import explode_tagged, is_row, values_of
from onomast.sources.clean_table import append_rows, create_clean_table
from onomast.sources.tables import name_clean, name_fields
from onomast.sources.workspace import fresh_table_name

CLEAN_COLUMNS = ["firstname", "gender", "origin", "version"]


# ---------------------------------------------------------------------------
# Origin indexes
# ---------------------------------------------------------------------------


def origin_carriers(clean: DataFrame) -> DataFrame:
    """(origin, firstname): one row per clean row and distinct non-null origin element it lists."""
    distinct_elems = F.array_compact(F.array_distinct("origin"))
    return clean.select("firstname", F.explode(distinct_elems).alias("origin"))


def distinct_names_per_origin(clean: DataFrame) -> DataFrame:
    """(origin, rows, names): rows listing the origin and distinct non-null names among them."""
    return origin_carriers(clean).groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("firstname").alias("names")
    )


def origin_name_index(clean: DataFrame) -> DataFrame:
    """(origin, firstnames): distinct non-null names carrying each origin, byte-sorted."""
    pairs = origin_carriers(clean).distinct()
    return pairs.groupBy("origin").agg(sort_bytes(F.collect_list("firstname")).alias("firstnames"))


# ---------------------------------------------------------------------------
# Per-name reports
# ---------------------------------------------------------------------------


def name_profile(clean: DataFrame) -> DataFrame:
    """Per firstname (null is a group): rows, sorted distinct genders and origins, highest version.

    Genders, origins and one marker per row are stacked and first reduced to
    distinct (name, kind, value) entries with counts (a code-generated hash
    aggregation); the per-name lists are then collected from distinct values.
    """
    tagged = explode_tagged(clean, ["firstname", "version"], {"g": "gender", "o": "origin"})
    distinct = tagged.groupBy("firstname", "tag", "v").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(is_row(), F.col("version"))).alias("top")
    )
    return distinct.groupBy("firstname").agg(
        F.sum(F.when(is_row(), F.col("n")).otherwise(F.lit(0))).alias("rows"),
        sort_bytes(F.collect_list(values_of("g"))).alias("genders"),
        sort_bytes(F.collect_list(values_of("o"))).alias("origins"),
        F.max("top").alias("max_version"),
    )


def ambiguous_gender_names(clean: DataFrame) -> DataFrame:
    """Names recorded with two or more distinct normalized genders, with their row counts."""
    named = clean.where(F.col("firstname").isNotNull())
    tagged = explode_tagged(named, ["firstname"], {"g": "gender"})
    value = F.when(is_row(), F.col("v")).otherwise(normalize_token("v"))
    normalized = tagged.select("firstname", "tag", value.alias("v"))
    distinct = normalized.where(is_row() | F.col("v").isNotNull()).groupBy("firstname", "tag", "v").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_name = distinct.groupBy("firstname").agg(
        F.sum(F.when(is_row(), F.col("n")).otherwise(F.lit(0))).alias("rows"),
        sort_bytes(F.collect_list(values_of("g"))).alias("genders"),
    )
    return per_name.where(F.size("genders") >= 2).select("firstname", "genders", "rows")


def top_names_by_origin_count(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most distinct non-null origins; ties by name in byte order.

    ``explode_outer`` keeps names whose lists are all null or empty, so they
    rank with 0 origins.
    """
    pairs = clean.where(F.col("firstname").isNotNull()).select(
        "firstname", F.explode_outer(F.array_compact("origin")).alias("origin")
    )
    per_name = pairs.groupBy("firstname").agg(F.count_distinct("origin").alias("distinct_origins"))
    return _rank_top(per_name, "distinct_origins", "firstname", k).select("rank", "firstname", "distinct_origins")


def _rank_top(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The first k rows by measure descending then key ascending, with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most k rows per partition; the rank window then sees only k rows.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w))


def top_origins(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-null origin elements, ties by value in byte order."""
    counts = element_counts(clean, "origin", "origin", "quantity_origin").where(F.col("origin").isNotNull())
    return _rank_top(counts, "quantity_origin", "origin", k).select("rank", "origin", "quantity_origin")


# ---------------------------------------------------------------------------
# Normalized spellings
# ---------------------------------------------------------------------------


def normalized_elements(clean: DataFrame, column: str) -> DataFrame:
    """(raw, norm) per element: trimmed of Unicode white space and lower-cased; '' and null dropped."""
    raw = clean.select(F.explode(column).alias("raw"))
    return raw.select("raw", normalize_token("raw").alias("norm")).where(F.col("norm").isNotNull())


def normalized_origin_count(clean: DataFrame) -> DataFrame:
    norm = normalized_elements(clean, "origin")
    return norm.groupBy(F.col("norm").alias("origin")).agg(F.count(F.lit(1)).alias("quantity_origin"))


def normalized_gender_share(clean: DataFrame) -> DataFrame:
    norm = normalized_elements(clean, "gender")
    counts = norm.groupBy(F.col("norm").alias("gender")).agg(F.count(F.lit(1)).alias("_n"))
    return with_share(counts, "gender", "_n", "p")


def spelling_variants(clean: DataFrame) -> DataFrame:
    """Normalized gender/origin values written in two or more raw ways."""
    out = []
    for column in ("gender", "origin"):
        per_raw = normalized_elements(clean, column).groupBy("norm", "raw").agg(F.count(F.lit(1)).alias("n"))
        per_norm = per_raw.groupBy("norm").agg(
            sort_bytes(F.collect_list("raw")).alias("variants"), F.sum("n").alias("elements")
        )
        out.append(
            per_norm.where(F.size("variants") >= 2).select(
                F.lit(column).alias("column"), F.col("norm").alias("normalized"), "variants", "elements"
            )
        )
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------


def rows_with_origin(clean: DataFrame, origin: str) -> DataFrame:
    """Rows whose origin list holds an element exactly equal to ``origin``."""
    return clean.where(F.array_contains("origin", F.lit(origin)))


# ---------------------------------------------------------------------------
# Duplicates and completeness
# ---------------------------------------------------------------------------


def duplicate_clean_rows(clean: DataFrame) -> DataFrame:
    """Distinct rows seen at least twice, with their number of copies."""
    counted = clean.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def dedup_clean_rows(clean: DataFrame) -> DataFrame:
    return clean.dropDuplicates(CLEAN_COLUMNS)


def _is_empty(x):
    return x == ""


def _is_null(x):
    return x.isNull()


def _count_elements(predicate) -> F.Column:
    """Elements of both lists of a row that meet the predicate; a missing list has none."""
    sizes = [F.coalesce(F.array_size(F.filter(F.col(c), predicate)), F.lit(0)) for c in ("gender", "origin")]
    return sizes[0] + sizes[1]


def clean_table_profile(clean: DataFrame) -> DataFrame:
    """One row of completeness counts, from the distinct rows and how often each occurs."""
    rows = clean.groupBy(*CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    def total(amount: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(amount.cast("long") * F.col("copies")), F.lit(0)).cast("long").alias(name)

    return rows.agg(
        total(F.lit(1), "rows"),
        *(total(F.col(c).isNull(), f"null_{c}") for c in CLEAN_COLUMNS),
        *(total(F.coalesce(F.array_size(c) == 0, F.lit(False)), f"empty_{c}_lists") for c in ("gender", "origin")),
        total(_count_elements(_is_empty), "empty_elements"),
        total(_count_elements(_is_null), "null_elements"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


# ---------------------------------------------------------------------------
# Typed feed reports
# ---------------------------------------------------------------------------


def name_frequency(fields: DataFrame) -> DataFrame:
    """Records per firstname as written (null and '' are groups) and their share of all records."""
    counts = fields.groupBy("firstname").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.select("firstname", "rows", percent_double(F.col("rows"), total).alias("share"))


def version_profile(fields: DataFrame) -> DataFrame:
    """Nulls, distinct values, range and mean of the version column."""
    v = F.col("version")
    return fields.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(v.isNull()).cast("long").alias("null_versions"),
        F.count_distinct(v).alias("distinct_versions"),
        F.min(v).alias("min_version"),
        F.max(v).alias("max_version"),
        F.avg(v).alias("mean_version"),
    )


# ---------------------------------------------------------------------------
# Entry points over a data folder
# ---------------------------------------------------------------------------


def distinct_names_per_origin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct names carrying each origin in the clean table."""
    return distinct_names_per_origin(name_clean(spark, data_dir))


def origin_name_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct names carrying each origin in the clean table."""
    return origin_name_index(name_clean(spark, data_dir))


def name_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, genders, origins and highest version per first name of the clean table."""
    return name_profile(name_clean(spark, data_dir))


def ambiguous_gender_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the clean table recorded with two or more normalized genders."""
    return ambiguous_gender_names(name_clean(spark, data_dir))


def top_names_by_origin_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten names of the clean table with the most distinct origins."""
    return top_names_by_origin_count(name_clean(spark, data_dir))


def top_origins_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent origin elements of the clean table."""
    return top_origins(name_clean(spark, data_dir))


def normalized_origin_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin counts of the clean table, ignoring case and surrounding white space."""
    return normalized_origin_count(name_clean(spark, data_dir))


def normalized_gender_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender percentages of the clean table, ignoring case and surrounding white space."""
    return normalized_gender_share(name_clean(spark, data_dir))


def spelling_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and origin values of the clean table written in more than one way."""
    return spelling_variants(name_clean(spark, data_dir))


def rows_with_origin_report(spark: SparkSession, data_dir: str, origin: str = "latin") -> DataFrame:
    """Clean-table rows whose origin list holds ``origin`` exactly."""
    return rows_with_origin(name_clean(spark, data_dir), origin)


def duplicate_clean_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-table rows occurring more than once, with their number of copies."""
    return duplicate_clean_rows(name_clean(spark, data_dir))


def clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one copy of each distinct clean row into a new clean table and return that table."""
    table = create_clean_table(spark, fresh_table_name("name_clean_dedup"))
    append_rows(dedup_clean_rows(name_clean(spark, data_dir)), table)
    return spark.table(table)


def clean_table_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness counts of the clean table, as one row."""
    return clean_table_profile(name_clean(spark, data_dir))


def name_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per first name of the typed feed and their share of all records."""
    return name_frequency(name_fields(spark, data_dir))


def version_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, range and mean of the typed feed's version column."""
    return version_profile(name_fields(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_CARRIERS = "(SELECT firstname, unnest(list_distinct(origin)) AS origin FROM name_clean)"

DISTINCT_NAMES_PER_ORIGIN_SQL = f"""
SELECT origin, count(*) AS rows, count(DISTINCT firstname) AS names
FROM {_CARRIERS} c WHERE origin IS NOT NULL GROUP BY origin
"""

ORIGIN_NAME_INDEX_SQL = f"""
SELECT origin, coalesce(list_sort(list(DISTINCT firstname) FILTER (WHERE firstname IS NOT NULL)), []::VARCHAR[]) AS firstnames
FROM {_CARRIERS} c WHERE origin IS NOT NULL GROUP BY origin
"""

NAME_PROFILE_SQL = """
WITH r AS (SELECT firstname, count(*) AS rows, max(version) AS max_version FROM name_clean GROUP BY firstname),
g AS (SELECT firstname, list_sort(list(DISTINCT x)) AS genders
      FROM (SELECT firstname, unnest(gender) AS x FROM name_clean) e WHERE x IS NOT NULL GROUP BY firstname),
o AS (SELECT firstname, list_sort(list(DISTINCT x)) AS origins
      FROM (SELECT firstname, unnest(origin) AS x FROM name_clean) e WHERE x IS NOT NULL GROUP BY firstname)
SELECT r.firstname, r.rows, coalesce(g.genders, []::VARCHAR[]) AS genders,
       coalesce(o.origins, []::VARCHAR[]) AS origins, r.max_version
FROM r LEFT JOIN g ON r.firstname IS NOT DISTINCT FROM g.firstname
       LEFT JOIN o ON r.firstname IS NOT DISTINCT FROM o.firstname
"""

AMBIGUOUS_GENDER_NAMES_SQL = f"""
WITH r AS (SELECT firstname, count(*) AS rows FROM name_clean WHERE firstname IS NOT NULL GROUP BY firstname),
g AS (SELECT firstname, list_sort(list(DISTINCT n)) AS genders
      FROM (SELECT firstname, {S.normalize('unnest(gender)')} AS n FROM name_clean WHERE firstname IS NOT NULL) e
      WHERE n IS NOT NULL GROUP BY firstname)
SELECT g.firstname, g.genders, r.rows FROM g JOIN r ON g.firstname = r.firstname WHERE len(g.genders) >= 2
"""

TOP_ORIGINS_SQL = """
WITH c AS (SELECT o AS origin, count(*) AS quantity_origin
           FROM (SELECT unnest(origin) AS o FROM name_clean) e WHERE o IS NOT NULL GROUP BY o)
SELECT CAST(row_number() OVER (ORDER BY quantity_origin DESC, origin) AS INTEGER) AS rank, origin, quantity_origin
FROM c ORDER BY rank LIMIT 10
"""

TOP_NAMES_BY_ORIGIN_COUNT_SQL = """
WITH n AS (SELECT firstname, count(DISTINCT o) AS distinct_origins
           FROM (SELECT firstname, unnest(CASE WHEN len(list_filter(origin, lambda x: x IS NOT NULL)) = 0 THEN [NULL]
                                               ELSE list_filter(origin, lambda x: x IS NOT NULL) END) AS o
                 FROM name_clean WHERE firstname IS NOT NULL) e
           GROUP BY firstname)
SELECT CAST(row_number() OVER (ORDER BY distinct_origins DESC, firstname) AS INTEGER) AS rank, firstname, distinct_origins
FROM n ORDER BY rank LIMIT 10
"""

NORMALIZED_ORIGIN_COUNT_SQL = f"""
SELECT n AS origin, count(*) AS quantity_origin
FROM (SELECT {S.normalize('unnest(origin)')} AS n FROM name_clean) e WHERE n IS NOT NULL GROUP BY n
"""

NORMALIZED_GENDER_SHARE_SQL = f"""
WITH c AS (SELECT n, count(*) AS k FROM (SELECT {S.normalize('unnest(gender)')} AS n FROM name_clean) e
           WHERE n IS NOT NULL GROUP BY n)
SELECT n AS gender, {S.percent_double('k', 'sum(k) OVER ()')} AS p FROM c
"""

SPELLING_VARIANTS_SQL = f"""
WITH e AS (
  SELECT 'gender' AS "column", x AS raw, {S.normalize('x')} AS n FROM (SELECT unnest(gender) AS x FROM name_clean) a
  UNION ALL
  SELECT 'origin', x, {S.normalize('x')} FROM (SELECT unnest(origin) AS x FROM name_clean) b)
SELECT "column", n AS normalized, list_sort(list(DISTINCT raw)) AS variants, count(*) AS elements
FROM e WHERE n IS NOT NULL GROUP BY "column", n HAVING count(DISTINCT raw) >= 2
"""

ROWS_WITH_LATIN_ORIGIN_SQL = "SELECT * FROM name_clean WHERE list_contains(origin, 'latin')"

DUPLICATE_CLEAN_ROWS_SQL = """
SELECT firstname, gender, origin, version, count(*) AS copies
FROM name_clean GROUP BY ALL HAVING count(*) >= 2
"""

CLEAN_DEDUP_SQL = "SELECT DISTINCT firstname, gender, origin, version FROM name_clean"

CLEAN_TABLE_PROFILE_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE firstname IS NULL) AS null_firstname,
       count(*) FILTER (WHERE gender IS NULL) AS null_gender,
       count(*) FILTER (WHERE origin IS NULL) AS null_origin,
       count(*) FILTER (WHERE version IS NULL) AS null_version,
       count(*) FILTER (WHERE len(gender) = 0) AS empty_gender_lists,
       count(*) FILTER (WHERE len(origin) = 0) AS empty_origin_lists,
       coalesce(sum(coalesce(len(list_filter(gender, lambda x: x = '')), 0)
                    + coalesce(len(list_filter(origin, lambda x: x = '')), 0)), 0)::BIGINT AS empty_elements,
       coalesce(sum(coalesce(len(list_filter(gender, lambda x: x IS NULL)), 0)
                    + coalesce(len(list_filter(origin, lambda x: x IS NULL)), 0)), 0)::BIGINT AS null_elements,
       (SELECT count(*) FROM (SELECT DISTINCT firstname, gender, origin, version FROM name_clean) d) AS distinct_rows
FROM name_clean
"""

NAME_FREQUENCY_SQL = f"""
WITH c AS (SELECT firstname, count(*) AS rows FROM name_fields GROUP BY firstname)
SELECT firstname, rows, {S.percent_double('rows', 'sum(rows) OVER ()')} AS share FROM c
"""

VERSION_PROFILE_SQL = """
SELECT count(*) AS records, count(*) FILTER (WHERE version IS NULL) AS null_versions,
       count(DISTINCT version) AS distinct_versions, min(version) AS min_version,
       max(version) AS max_version, avg(version) AS mean_version
FROM name_fields
"""
