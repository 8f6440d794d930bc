"""Watching jobs fed in order of landing, in small batches and with a restart, end equal to the batch answer."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onomast.sources.workspace import fresh_path
from onomast.streaming import reports, watches
from onomast.streaming.landing import landed_lines, run_available
from tests.support import data_dir, diff, duckdb_rows, spark_rows

JOBS = {
    "office_lines": (watches.start_resent_lines, reports.RESENT_LINES_SQL),
    "register_lines": (watches.start_incomplete_files, reports.INCOMPLETE_REGISTERS_SQL),
}


@pytest.mark.parametrize("table", JOBS)
def test_batches_and_restarts_do_not_matter(spark, tmp_path, table):
    start, sql = JOBS[table]
    rows = pq.read_table(f"{data_dir('sf0.001')}/{table}.parquet").sort_by([("landed_at", "ascending"), ("line_no", "ascending")])
    out, ckpt, size = fresh_path(spark, "watch-test"), fresh_path(spark, "ckpt-watch-test"), -(-rows.num_rows // 7)
    for half in (range(4), range(4, 7)):
        for i in half:  # files end anywhere, also within a delivery
            pq.write_table(rows.slice(i * size, size), tmp_path / f"{i}.parquet")
            os.utime(tmp_path / f"{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        run_available(start(landed_lines(spark, str(tmp_path), max_files_per_trigger=1), out, ckpt))
    found = spark.read.parquet(out)
    if table == "register_lines":
        found = found.withColumn("first_landed", F.timestamp_micros("first_landed"))
    assert found.count() and diff(spark_rows(found), duckdb_rows(sql, data_dir("sf0.001"))) == ""


@given(st.lists(st.lists(st.integers(1, 40), min_size=1), min_size=1, max_size=5))
def test_runs_cover_exactly_the_numbers_seen(portions):
    runs = np.zeros((0, 2), np.int64)
    for numbers in portions:
        runs = watches.merge_runs(runs, np.array(numbers))
    seen = {n for numbers in portions for n in numbers}
    assert {n for a, b in runs for n in range(a, b + 1)} == seen
    assert all(after > before + 1 for before, after in zip(runs[:-1, 1], runs[1:, 0], strict=True))
    assert {n for a, b in watches.missing_runs(runs) for n in range(a, b + 1)} == set(range(1, max(seen))) - seen
