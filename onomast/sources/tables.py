"""Readers for the record tables kept as Parquet in one folder.

* ``name_lines``  — raw landed lines (line_id, source_file, line_no,
  written_at, landed_at, value).
* ``name_fields`` — the typed delimited feed (four raw columns).
* ``name_clean``  — clean records with array columns from earlier loads.
* ``office_lines``, ``register_lines`` — raw lines like ``name_lines``, sent in small files by registry offices, and in
  weekly register files that later deliveries correct.

Reads are lazy Parquet scans, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("firstname", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("version", T.DoubleType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("firstname", T.StringType()),
        T.StructField("gender", T.ArrayType(T.StringType())),
        T.StructField("origin", T.ArrayType(T.StringType())),
        T.StructField("version", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_lines")


def name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_fields")


def name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_clean")


def office_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "office_lines")


def register_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "register_lines")
