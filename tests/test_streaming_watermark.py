"""Hourly counts with a lateness allowance: closed windows are emitted once, later lines are dropped.

The lines and timestamps are made up for the test.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from onomast.sources.workspace import fresh_path
from onomast.streaming import jobs
from onomast.streaming.landing import landed_lines, run_available

UTC = dt.timezone.utc
SCHEMA = pa.schema(
    [
        ("line_id", pa.int64()),
        ("source_file", pa.string()),
        ("line_no", pa.int64()),
        ("written_at", pa.timestamp("us", tz="UTC")),
        ("landed_at", pa.timestamp("us", tz="UTC")),
        ("value", pa.string()),
    ]
)


def _file(path, rows):
    cols = list(zip(*rows, strict=True))
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA, strict=True)], schema=SCHEMA), path)


def t(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def test_late_lines_after_the_allowance_are_dropped(spark, tmp_path):
    """Spark judges lateness against the watermark of the previous batch and closes windows with the
    current one: after file b the watermark is Jan 5 12:00, file c's batch closes the Jan 5 hours,
    and file d's line for Jan 5 01:30 arrives after that and is dropped."""
    landing = tmp_path / "landing"
    landing.mkdir()
    _file(landing / "a.parquet", [
        (1, "a", 1, t(5, 0, 10), t(5, 3), "x;f;latin;1"),
        (2, "a", 2, t(5, 1, 10), t(5, 3), "y;m;latin,greek;1"),
        (3, "a", 3, t(5, 2, 10), t(5, 3), "z;f;greek;1"),
    ])
    _file(landing / "b.parquet", [(4, "b", 1, t(6, 12), t(6, 13), "w;f;norse;1")])
    _file(landing / "c.parquet", [(5, "c", 1, t(6, 13), t(6, 14), "u;f;norse;1")])
    _file(landing / "d.parquet", [(6, "d", 1, t(5, 1, 30), t(7, 0), "v;m;latin;1")])
    # the file source picks files up in modification-time order: make it the landing order
    for i, name in enumerate(["a", "b", "c", "d"]):
        stamp = 1_767_000_000 + 60 * i
        os.utime(landing / f"{name}.parquet", (stamp, stamp))
    out, ckpt = fresh_path(spark, "wm-out"), fresh_path(spark, "wm-ckpt")
    lines = landed_lines(spark, str(landing), max_files_per_trigger=1)
    run_available(jobs.start_hourly_origin_counts_watermarked(lines, out, ckpt, lateness="1 day"))
    got = {
        (r.window_start.replace(tzinfo=None), r.origin): r.quantity_origin
        for r in spark.read.parquet(out).collect()
    }
    assert got == {
        (dt.datetime(2026, 1, 5, 0), "latin"): 1,
        (dt.datetime(2026, 1, 5, 1), "latin"): 1,
        (dt.datetime(2026, 1, 5, 1), "greek"): 1,
        (dt.datetime(2026, 1, 5, 2), "greek"): 1,
    }
