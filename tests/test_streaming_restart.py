"""Continuous jobs fed file by file, stopped and restarted, end equal to the batch answer."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from onomast.plans import table_rules
from onomast.sources.workspace import fresh_path
from onomast.streaming import jobs, reports
from onomast.streaming.landing import landed_lines, read_batches, run_available
from onomast.streaming.totals import read_if_written
from tests.support import data_dir, diff, duckdb_rows, spark_rows

STREAM_FIRST_DELIVERY = """
SELECT line_id, source_file, line_no FROM
 (SELECT *, min(landed_at) OVER (PARTITION BY source_file) AS f FROM name_lines) WHERE landed_at = f
"""


def _land(landing, table, deliveries, first=0):
    for i, (source_file, landed_at) in enumerate(deliveries, first):
        part = table.filter(pc.and_(pc.equal(table["source_file"], source_file), pc.equal(table["landed_at"], landed_at)))
        pq.write_table(part, f"{landing}/delivery-{i:04d}.parquet")


TOTALS = {
    "origin counts": (jobs.ORIGIN_COUNTS, table_rules.LINES_ORIGIN_COUNT_SQL),
    "gender counts": (jobs.GENDER_COUNTS, None),
    "origin histogram": (jobs.ORIGIN_HISTOGRAM, table_rules.LINES_ORIGIN_HISTOGRAM_SQL),
    "hourly counts": (jobs.HOURLY_ORIGIN_COUNTS, reports.HOURLY_ORIGIN_COUNT_SQL),
    "first seen": (jobs.FIRST_SEEN_ORIGINS, None),
}


def test_jobs_resume_without_losing_or_repeating_lines(spark, tmp_path):
    folder = data_dir("sf0.001")
    table = pq.read_table(f"{folder}/name_lines.parquet")
    deliveries = sorted(set(zip(table["landed_at"].to_pylist(), table["source_file"].to_pylist(), strict=True)))
    deliveries = [(source_file, landed_at) for landed_at, source_file in deliveries]
    landing = tmp_path / "landing"
    landing.mkdir()
    half = len(deliveries) // 2
    outs = {k: fresh_path(spark, k.replace(" ", "-")) for k in ("clean", "first", "files", "routed", "closed", *TOTALS)}
    ckpts = {k: fresh_path(spark, "ckpt-" + k.replace(" ", "-")) for k in outs}

    def run_all():
        lines = landed_lines(spark, str(landing), max_files_per_trigger=5)
        run_available(jobs.start_clean_load(lines, outs["clean"], ckpts["clean"]))
        run_available(jobs.start_first_delivery_load(lines, outs["first"], outs["files"], ckpts["first"]))
        run_available(jobs.start_line_quarantine(lines, outs["routed"], ckpts["routed"]))
        run_available(jobs.start_hourly_origin_counts_watermarked(lines, outs["closed"], ckpts["closed"], lateness="30 days"))
        for name, (totals, _) in TOTALS.items():
            run_available(jobs.start_totals(totals, lines, outs[name], ckpts[name]))

    _land(landing, table, deliveries[:half])
    run_all()
    landed = set(deliveries[:half])
    pairs = list(zip(table["source_file"].to_pylist(), table["landed_at"].to_pylist(), strict=True))
    assert spark.read.orc(outs["clean"]).count() == sum(p in landed for p in pairs)
    _land(landing, table, deliveries[half:], half)
    run_all()

    clean = spark.read.orc(outs["clean"])
    assert diff(spark_rows(clean), duckdb_rows(reports.CLEAN_ROWS_WITH_ID_SQL, folder)) == ""
    first = read_batches(spark, outs["first"]).select("line_id", "source_file", "line_no")
    assert diff(spark_rows(first), duckdb_rows(STREAM_FIRST_DELIVERY, folder)) == ""
    routed = read_batches(spark, outs["routed"])
    assert routed.count() == routed.select("line_id").distinct().count() == table.num_rows
    columns = ("line_id", "source_file", "line_no", "landed_at", "value")
    quarantined = routed.where("route = 'quarantined'").select(*columns)
    assert diff(spark_rows(quarantined), duckdb_rows(reports.QUARANTINED_LINES_SQL, folder)) == ""
    for name, (totals, sql) in TOTALS.items():
        if sql:
            assert diff(spark_rows(totals.read(spark, outs[name])), duckdb_rows(sql, folder)) == "", name
    genders = reports.with_share(jobs.GENDER_COUNTS.read(spark, outs["gender counts"]), "gender", "n", "p")
    assert diff(spark_rows(genders), duckdb_rows(table_rules.LINES_GENDER_SHARE_SQL, folder)) == ""
    seen = jobs.FIRST_SEEN_ORIGINS.read(spark, outs["first seen"])
    seen = seen.select("origin", "first.line_id", "first.landed_at", "first.written_at", "lines")
    assert diff(spark_rows(seen), duckdb_rows(reports.FIRST_SEEN_ORIGINS_SQL, folder)) == ""
    closed = spark.read.parquet(outs["closed"])
    hourly = jobs.HOURLY_ORIGIN_COUNTS.read(spark, outs["hourly counts"])
    assert closed.count() and closed.join(hourly, ["window_start", "window_end", "origin", "quantity_origin"]).count() == closed.count()


def test_first_deliveries_are_found_in_any_order_of_arrival(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    table = pq.read_table(f"{folder}/name_lines.parquet")
    deliveries = sorted(set(zip(table["source_file"].to_pylist(), table["landed_at"].to_pylist(), strict=True)))
    repeated = [d for d in deliveries if sum(d[0] == other[0] for other in deliveries) > 1][:8]
    assert len(repeated) > 1
    landing = tmp_path / "name_lines.parquet"
    landing.mkdir()
    _land(landing, table, repeated[::-1])
    for i, path in enumerate(sorted(landing.iterdir())):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    monkeypatch.setattr(reports, "FILES_PER_BATCH", 1)
    found = reports.stream_clean_load_first_delivery(spark, str(tmp_path))
    first = {source_file: landed_at for source_file, landed_at in repeated[::-1]}
    columns = (table[c].to_pylist() for c in ("line_id", "source_file", "landed_at"))
    expected = sorted(line_id for line_id, source_file, landed_at in zip(*columns, strict=True) if first.get(source_file) == landed_at)
    assert sorted(r.line_id for r in found.collect()) == expected


def test_totals_are_the_same_after_merging_and_replaying_batches(spark):
    out = fresh_path(spark, "merged-totals")
    write = jobs.ORIGIN_COUNTS.write_batch(out, merge_every=2)
    # lines made up for the test
    for batch_id in (0, 1, 2, 3, 4, 4, 5):
        write(spark.createDataFrame([(f"x;f;latin,o{batch_id};1",)], "value string"), batch_id)
    assert read_if_written(spark, f"{out}/merged").select("block").distinct().count() == 2
    expected = {"latin": 6, **{f"o{i}": 1 for i in range(6)}}
    assert dict(spark_rows(jobs.ORIGIN_COUNTS.read(spark, out))) == expected

    # A merge that was cut off has no mark. It is left out on reading, and replaced when its batch runs again.
    half_written = spark.createDataFrame([("latin", 1)], "origin string, quantity_origin long")
    half_written.write.parquet(f"{out}/merged/block=3")
    assert dict(spark_rows(jobs.ORIGIN_COUNTS.read(spark, out))) == expected
    write(spark.createDataFrame([("x;f;latin;1",)], "value string"), 6)
    assert dict(spark_rows(jobs.ORIGIN_COUNTS.read(spark, out))) == expected | {"latin": 7}


def test_merged_totals_need_no_older_batches(spark):
    out = fresh_path(spark, "first-landings")
    write = jobs.FIRST_LANDINGS.write_batch(out, merge_every=2)
    # landings made up for the test; the earliest one comes in the middle
    for batch_id, day in enumerate((5, 3, 1, 4, 2)):
        write(spark.sql(f"SELECT 'a' AS source_file, timestamp '2024-01-0{day}' AS landed_at"), batch_id)
    totals = jobs.FIRST_LANDINGS.read(spark, out)
    assert [r.first_landed_at.day for r in totals.collect()] == [1]
    assert not any("block=0" in f or "block=1" in f for f in totals.inputFiles())


@pytest.mark.parametrize(
    "report",
    [
        reports.stream_clean_load, reports.stream_clean_load_first_delivery, reports.stream_line_quarantine,
        reports.stream_origin_count, reports.stream_gender_share, reports.stream_origin_histogram,
        reports.stream_origin_count_by_window, reports.stream_origin_count_watermark, reports.stream_first_seen_origins,
    ],
    ids=lambda f: f.__name__,
)
def test_streams_read_a_table_of_one_file_or_many(spark, folder_table, report):
    assert diff(spark_rows(report(spark, folder_table)), spark_rows(report(spark, data_dir("sf0.001")))) == ""


@pytest.fixture(scope="module")
def folder_table(spark):
    folder = fresh_path(spark, "folder-table")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/name_lines.parquet")
    lines.repartition(3, F.col("line_id")).write.parquet(f"{folder}/name_lines.parquet")
    return folder
