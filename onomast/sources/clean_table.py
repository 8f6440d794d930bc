"""The clean table: a columnar (ORC, uncompressed) catalog table with list columns.

The table is declared in the session catalog over an explicit location in
the shared folder, so its files outlive any executor. Loads append by column
position, so loading the same input twice doubles the rows, exactly like an
``INSERT INTO`` of the same query twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onomast.functions.tables import typed_fields
from onomast.sources.workspace import fresh_path

CLEAN_TABLE_DDL = "firstname STRING, gender ARRAY<STRING>, origin ARRAY<STRING>, version DOUBLE"


def create_clean_table(
    spark: SparkSession, name: str, location: str | None = None, ddl: str = CLEAN_TABLE_DDL, if_absent: bool = True
) -> str:
    """Create the clean table (columnar, uncompressed); return its name.

    With ``if_absent`` an existing table is kept (loads then append to it);
    without it, creating a table that exists fails.
    """
    location = location or fresh_path(spark, f"table-{name}")
    guard = "IF NOT EXISTS " if if_absent else ""
    spark.sql(
        f"CREATE TABLE {guard}{name} ({ddl}) USING orc "
        f"OPTIONS (compression 'none') LOCATION '{location}'"
    )
    return name


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table by column position."""
    df.write.insertInto(table)


def scan_clean_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


def register_delimited_lines(spark: SparkSession, lines: DataFrame, view: str) -> DataFrame:
    """Declare raw lines as a typed four-column delimited table, read in place.

    Pieces are taken by position from ``value`` split on ';' (all pieces
    kept); a missing piece or ``\\N`` is null, '' stays '', later pieces are
    ignored, and the version is read leniently as a decimal number.
    """
    typed = typed_fields(lines)
    typed.createOrReplaceTempView(view)
    return typed
