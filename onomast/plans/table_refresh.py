"""Keep a clean table current: a newer delivery of a source file replaces that file's older rows.

The table keeps where each row comes from and is stored in parts, by the hash of the source file. A refresh finds the files
of which something newer has landed and rewrites only the parts that hold them. Older deliveries and repeated runs change
nothing, so deliveries can be loaded one by one, all at once or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions import sql_rules as S
from onomast.functions.tables import clean_rows
from onomast.plans.deliveries import DELIVERY
from onomast.sources.clean_table import CLEAN_TABLE_DDL
from onomast.sources.tables import name_lines
from onomast.sources.workspace import fresh_path, fresh_table_name, written

ROW_COLUMNS = ("line_id", "source_file", "line_no", "landed_at")


def create_refreshed_table(spark: SparkSession, name: str, parts: int = 64, location: str | None = None) -> str:
    """Declare a clean table that :func:`refresh_clean_table` keeps current, unless it exists; return its name.

    A refresh writes whole parts, so ``parts`` should leave each of them a few files in size.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (line_id BIGINT, source_file STRING, line_no BIGINT, landed_at TIMESTAMP, "
        f"{CLEAN_TABLE_DDL}, file_part INT) USING orc OPTIONS (compression 'none', partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY (file_part) LOCATION '{location or fresh_path(spark, f'table-{name}')}' TBLPROPERTIES (file_parts = {parts})"
    )
    return name


def refresh_clean_table(spark: SparkSession, table: str, lines: DataFrame) -> int:
    """Bring ``table`` up to date with landed ``lines``; return the number of source files that were added or replaced.

    The new parts are written completely before the table's own are replaced. Lines without a source file can't be
    replaced later and are left out.
    """
    parts = int(spark.sql(f"SHOW TBLPROPERTIES {table} (file_parts)").first()["value"])
    landed = lines.where("source_file IS NOT NULL").groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    held = spark.table(table).groupBy("source_file").agg(F.max("landed_at").alias("held_at"))
    due = landed.join(held, "source_file", "left").where("held_at IS NULL OR landed_at > held_at").drop("held_at")
    due = written(due.withColumn("file_part", F.pmod(F.xxhash64("source_file"), F.lit(parts)).cast("int")), "files-due")
    touched = [row.file_part for row in due.select("file_part").distinct().collect()]
    if not touched:
        return 0
    added = clean_rows(lines.join(due.drop("file_part"), DELIVERY, "left_semi"), keep=ROW_COLUMNS)
    added = added.withColumn("file_part", F.pmod(F.xxhash64("source_file"), F.lit(parts)).cast("int"))
    kept = spark.table(table).where(F.col("file_part").isin(touched)).join(due.select("source_file"), "source_file", "left_anti")
    contents = written(added.unionByName(kept), "refreshed-parts")
    contents.hint("rebalance", "file_part").write.insertInto(table, overwrite=True)
    return due.count()


def clean_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the landed deliveries, refresh the table with all of them, and return its rows."""
    table, lines = create_refreshed_table(spark, fresh_table_name("name_clean_current")), name_lines(spark, data_dir)
    halfway = lines.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    refresh_clean_table(spark, table, lines.where(F.col("landed_at") <= F.lit(halfway)))
    refresh_clean_table(spark, table, lines)
    return spark.table(table).drop("landed_at", "file_part")


CURRENT_ROWS_SQL = f"SELECT line_id, source_file, line_no, {S.clean_row('value')} FROM {S.latest_delivery('name_lines')}"
