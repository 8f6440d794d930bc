"""Point lookups in the clean table.

A name lookup ignores case, surrounding white space and Unicode form. The
key needs NFC normalization, which only Python offers, so it is computed on
the distinct names (a partial aggregation shrinks the table to its name
vocabulary first). The few matching spellings are written as a table in the
shared folder and semi-joined back to the rows; writing them keeps Catalyst
from inferring the key filter onto the full table (which would run the UDF
on every row). Adaptive execution broadcasts that side when its measured
size is small, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions import sql_rules as S
from onomast.functions.unicode import name_key, name_key_py
from onomast.plans.clean_reports import rows_with_origin
from onomast.sources.tables import name_clean
from onomast.sources.workspace import fresh_path


def rows_for_name(clean: DataFrame, name: str) -> DataFrame:
    """Every row whose normalized firstname equals the normalized ``name`` (repeats kept)."""
    wanted = name_key_py(name)
    if wanted is None:
        return clean.limit(0)
    spark = clean.sparkSession
    spellings = clean.select("firstname").where(F.col("firstname").isNotNull()).distinct()
    path = fresh_path(spark, "name-lookup-spellings")
    spellings.where(name_key("firstname") == F.lit(wanted)).write.parquet(path)
    return clean.join(spark.read.parquet(path), "firstname", "left_semi")


def name_lookup(spark: SparkSession, data_dir: str, name: str = "Solvane") -> DataFrame:
    """Clean-table rows for one first name, ignoring case, spacing and Unicode form."""
    return rows_for_name(name_clean(spark, data_dir), name)


def rows_with_origin_lookup(spark: SparkSession, data_dir: str, origin: str = "latin") -> DataFrame:
    """Clean-table rows whose origin list holds ``origin`` exactly."""
    return rows_with_origin(name_clean(spark, data_dir), origin)


# Reference SQL (DuckDB) for the default lookup parameter 'Solvane'.
SOLVANE_ROWS_SQL = f"""
SELECT * FROM name_clean
WHERE nfc_normalize({S.normalize('firstname')}) = nfc_normalize(lower('Solvane'))
"""
