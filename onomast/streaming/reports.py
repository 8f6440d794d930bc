"""Run each continuous job over a folder of landed line files until caught up.

Each function starts the job on the files already in ``data_dir`` (those
named like the raw line table), waits until everything has been processed
(``availableNow``), and returns the job's resulting table. Outputs and
checkpoints go to fresh folders under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions import sql_rules as S
from onomast.operators.counting import with_share
from onomast.sources.workspace import fresh_path
from onomast.streaming import jobs, watches
from onomast.streaming.landing import BATCH_COLUMN, landed_lines, read_batches, run_available
from onomast.streaming.totals import RunningTotals

#: Files read at a time. It paces the work. Only the counts that close after a lateness allowance depend on the order of arrival.
FILES_PER_BATCH = 1000


def _lines(spark: SparkSession, data_dir: str, table: str = "name_lines", files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """A table of raw lines as a stream. As a path pattern, it can be one file or a folder of files."""
    return landed_lines(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]", max_files_per_trigger=files_per_batch)


def stream_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed line into a columnar clean folder, exactly once; return the loaded rows."""
    sink, ckpt = fresh_path(spark, "stream-clean"), fresh_path(spark, "ckpt-stream-clean")
    run_available(jobs.start_clean_load(_lines(spark, data_dir), sink, ckpt))
    return spark.read.orc(sink)


def stream_clean_load_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source file's first delivery only; return the loaded rows."""
    sink, files = fresh_path(spark, "stream-first-delivery"), fresh_path(spark, "stream-loaded-files")
    ckpt = fresh_path(spark, "ckpt-stream-first-delivery")
    run_available(jobs.start_first_delivery_load(_lines(spark, data_dir), sink, files, ckpt))
    return jobs.read_first_deliveries(spark, sink, files)


def stream_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route short lines to a quarantine folder; return the quarantined lines."""
    routed, ckpt = fresh_path(spark, "stream-routed"), fresh_path(spark, "ckpt-stream-routed")
    run_available(jobs.start_line_quarantine(_lines(spark, data_dir), routed, ckpt))
    columns = ("line_id", "source_file", "line_no", "landed_at", "value")
    return read_batches(spark, routed).where("route = 'quarantined'").select(*columns)


def _totals(spark: SparkSession, data_dir: str, totals: RunningTotals, label: str) -> DataFrame:
    out, ckpt = fresh_path(spark, f"stream-{label}"), fresh_path(spark, f"ckpt-stream-{label}")
    run_available(jobs.start_totals(totals, _lines(spark, data_dir), out, ckpt))
    return totals.read(spark, out)


def stream_origin_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running table-rule origin counts; return the counts after the last batch."""
    return _totals(spark, data_dir, jobs.ORIGIN_COUNTS, "origin-count")


def stream_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running table-rule gender counts; return their percentages after the last batch."""
    return with_share(_totals(spark, data_dir, jobs.GENDER_COUNTS, "gender-count"), "gender", "n", "p")


def stream_origin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running origin list-size histogram; return it after the last batch."""
    return _totals(spark, data_dir, jobs.ORIGIN_HISTOGRAM, "origin-histogram")


def stream_origin_count_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin counts per event-time hour, late lines included; return the final counts."""
    return _totals(spark, data_dir, jobs.HOURLY_ORIGIN_COUNTS, "hourly-origin-count")


def stream_first_seen_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line carrying each origin and lines carrying it; return the final table."""
    seen = _totals(spark, data_dir, jobs.FIRST_SEEN_ORIGINS, "first-seen-origins")
    first = [F.col(f"first.{c}").alias(f"first_{c}") for c in ("line_id", "landed_at", "written_at")]
    return seen.select("origin", *first, "lines")


def stream_origin_count_watermark(spark: SparkSession, data_dir: str, lateness: str = "1 day") -> DataFrame:
    """Origin counts per event-time hour, closed after ``lateness``; return closed windows."""
    out, ckpt = fresh_path(spark, "stream-hourly-closed"), fresh_path(spark, "ckpt-stream-hourly-closed")
    run_available(jobs.start_hourly_origin_counts_watermarked(_lines(spark, data_dir), out, ckpt, lateness))
    return spark.read.parquet(out)


def stream_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match re-sent office lines with their deliveries of the 72 hours before; return the pairs.

    What has landed so far is one batch, as a table's files need not be in order of landing.
    """
    out, ckpt = fresh_path(spark, "stream-resent"), fresh_path(spark, "ckpt-stream-resent")
    run_available(watches.start_resent_lines(_lines(spark, data_dir, "office_lines", None), out, ckpt))
    return spark.read.parquet(out)


def stream_incomplete_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line numbers that register files still lack two weeks after they first landed.

    What has landed so far is one batch, as a table's files need not be in order of landing.
    """
    out, ckpt = fresh_path(spark, "stream-incomplete"), fresh_path(spark, "ckpt-stream-incomplete")
    run_available(watches.start_incomplete_files(_lines(spark, data_dir, "register_lines", None), out, ckpt))
    first = F.timestamp_micros("first_landed").alias("first_landed_at")
    return spark.read.schema(watches.MISSING_SCHEMA).parquet(out).select("source_file", first, "missing_from", "missing_to")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what each job holds once every landed line is in
# ---------------------------------------------------------------------------

CLEAN_ROWS_WITH_ID_SQL = f"SELECT line_id, {S.clean_row('value')} FROM name_lines"

FIRST_DELIVERY_ROWS_SQL = f"""
SELECT line_id, source_file, line_no, {S.clean_row('value')}
FROM (SELECT *, min(landed_at) OVER (PARTITION BY source_file) AS first_landed_at FROM name_lines) l
WHERE landed_at = first_landed_at
"""

QUARANTINED_LINES_SQL = f"""
SELECT line_id, source_file, line_no, landed_at, value FROM name_lines WHERE {S.field_count('value')} < 3
"""

HOURLY_ORIGIN_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, written_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, written_at) + INTERVAL 1 HOUR AS window_end,
       o AS origin, count(o) AS quantity_origin
FROM (SELECT written_at, unnest({S.table_list('value', 2)}) AS o FROM name_lines) e
GROUP BY 1, 2, 3
"""

FIRST_SEEN_ORIGINS_SQL = f"""
WITH e AS (SELECT line_id, source_file, line_no, landed_at, written_at,
                  unnest(list_distinct({S.table_list('value', 2)})) AS o FROM name_lines)
SELECT o AS origin,
       arg_min(line_id, (landed_at, source_file, line_no)) AS first_line_id,
       min(landed_at) AS first_landed_at,
       arg_min(written_at, (landed_at, source_file, line_no)) AS first_written_at,
       count(*) AS lines
FROM e WHERE o IS NOT NULL GROUP BY o
"""

RESENT_LINES_SQL = """
SELECT b.line_id, a.line_id AS earlier_line_id, source_file, line_no, b.landed_at, a.landed_at AS earlier_landed_at,
       a.value IS NOT DISTINCT FROM b.value AS same_value
FROM office_lines a JOIN office_lines b USING (source_file, line_no)
WHERE b.landed_at > a.landed_at AND b.landed_at <= a.landed_at + INTERVAL 72 HOUR
"""

INCOMPLETE_REGISTERS_SQL = """
WITH l AS (SELECT *, min(landed_at) OVER (PARTITION BY source_file) AS first FROM register_lines),
n AS (SELECT DISTINCT source_file, first, line_no FROM l
      WHERE landed_at <= first + INTERVAL 14 DAY AND (SELECT max(landed_at) FROM register_lines) > first + INTERVAL 14 DAY),
g AS (SELECT *, coalesce(lag(line_no) OVER (PARTITION BY source_file ORDER BY line_no), 0) AS before FROM n)
SELECT source_file, first AS first_landed_at, before + 1 AS missing_from, line_no - 1 AS missing_to FROM g WHERE line_no > before + 1
"""
