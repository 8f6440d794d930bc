"""Refreshing a clean table: the same rows in whatever portions the deliveries are loaded, and no needless writing."""

from pathlib import Path

from pyspark.sql import functions as F

from onomast.plans.table_refresh import CURRENT_ROWS_SQL, create_refreshed_table, refresh_clean_table
from onomast.sources.tables import name_lines
from onomast.sources.workspace import fresh_path, fresh_table_name
from tests.support import data_dir, diff, duckdb_rows, spark_rows


def current(spark, table):
    return spark_rows(spark.table(table).drop("landed_at", "file_part"))


def files_by_part(location):
    return {part.name: {(f.name, f.stat().st_mtime_ns) for f in part.iterdir()} for part in Path(location).glob("file_part=*")}


def test_portions_and_order_of_deliveries_do_not_matter(spark):
    lines = name_lines(spark, data_dir("sf0.001"))
    expected = duckdb_rows(CURRENT_ROWS_SQL, data_dir("sf0.001"))
    times = lines.select(F.percentile_approx("landed_at", [0.3, 0.6, 0.9])).first()[0]
    early = [lines.where(F.col("landed_at") <= F.lit(t)) for t in times]
    later = lines.where(F.col("landed_at") > F.lit(times[0]))
    for portions in ([*early, lines], [lines, lines], [later, early[0]]):
        table = create_refreshed_table(spark, fresh_table_name("refreshed"), parts=5)
        for portion in portions:
            refresh_clean_table(spark, table, portion)
        assert diff(current(spark, table), expected) == ""


def test_only_parts_with_newer_files_are_rewritten(spark):
    location = fresh_path(spark, "refreshed-parts-test")
    table = create_refreshed_table(spark, fresh_table_name("refreshed"), parts=8, location=location)
    # lines made up for the test
    columns = "line_id long, source_file string, line_no long, written_at timestamp, landed_at timestamp, value string"

    def delivery(files, day, values=("a;f;latin;1", "b;m;greek;2")):
        rows = [(1000 * day + 10 * f + i, f"file-{f}", i, None, v) for f in files for i, v in enumerate(values)]
        frame = spark.createDataFrame(rows, "line_id long, source_file string, line_no long, written_at timestamp, value string")
        return frame.withColumn("landed_at", F.make_timestamp(*map(F.lit, (2026, 1, day, 0, 0, 0)))).select(*[c.split()[0] for c in columns.split(", ")])

    assert refresh_clean_table(spark, table, delivery(range(20), 1)) == 20
    before = files_by_part(location)
    assert refresh_clean_table(spark, table, delivery(range(20), 1)) == 0
    assert files_by_part(location) == before
    assert refresh_clean_table(spark, table, delivery([3], 2, ["c;;;"])) == 1
    after = files_by_part(location)
    assert sum(after[part] != before[part] for part in before) == 1 and after.keys() == before.keys()
    rows = {(r.source_file, r.line_no, r.firstname) for r in spark.table(table).collect()}
    assert rows == {(f"file-{f}", i, n) for f in range(20) if f != 3 for i, n in enumerate("ab")} | {("file-3", 0, "c")}
    assert refresh_clean_table(spark, table, delivery([3], 1)) == 0
    assert refresh_clean_table(spark, table, delivery([], 3)) == 0
