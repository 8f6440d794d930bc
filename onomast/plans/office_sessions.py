"""Stretches of steady writing in the files of registry offices, and the pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.sources.tables import office_lines

MAX_PAUSE_MINUTES = 10


def writing_sessions(lines: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES) -> DataFrame:
    """Sessions of each file: source_file, first_written_at, last_written_at, lines, pause_minutes.

    A line written more than ``max_pause_minutes`` after the one before starts a session. Lines within one time slot of that
    length always share a session, so only one row per slot has to be put in order, however many lines a file has. Lines are
    counted by their different numbers.
    """
    length = max_pause_minutes * 60_000_000
    slot = F.floor(F.unix_micros("written_at") / length).alias("slot")
    numbers = lines.groupBy("source_file", slot, "line_no").agg(F.min("written_at").alias("first"), F.max("written_at").alias("last"))
    slots = numbers.groupBy("source_file", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_file = Window.partitionBy("source_file").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_file))
    slots = slots.withColumn("pause", pause).withColumn("session", F.count_if(F.col("pause") > length).over(in_file))
    sessions = slots.groupBy("source_file", "session").agg(
        F.min("first").alias("first_written_at"), F.max("last").alias("last_written_at"), F.min_by("pause", "slot").alias("pause")
    )
    counted = numbers.join(slots.select("source_file", "slot", "session"), ["source_file", "slot"])
    counted = counted.groupBy("source_file", "session").agg(F.count_distinct("line_no").alias("lines"))
    return sessions.join(counted, ["source_file", "session"]).select(
        "source_file", "first_written_at", "last_written_at", "lines", (F.col("pause") / 60_000_000.0).alias("pause_minutes")
    )


def office_writing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writing sessions of all office files, with the pause before each."""
    return writing_sessions(office_lines(spark, data_dir))


WRITING_SESSIONS_SQL = """
WITH t AS (SELECT *, lag(written_at) OVER w AS before FROM office_lines WINDOW w AS (PARTITION BY source_file ORDER BY written_at)),
s AS (SELECT *, count(*) FILTER (before IS NULL OR written_at > before + INTERVAL 10 MINUTE)
                OVER (PARTITION BY source_file ORDER BY written_at RANGE UNBOUNDED PRECEDING) AS session FROM t),
g AS (SELECT source_file, session, min(written_at) AS first_written_at, max(written_at) AS last_written_at, count(DISTINCT line_no) AS lines
      FROM s GROUP BY 1, 2)
SELECT source_file, first_written_at, last_written_at, lines,
       (epoch_us(first_written_at) - epoch_us(lag(last_written_at) OVER (PARTITION BY source_file ORDER BY session))) / 6e7 AS pause_minutes
FROM g
"""
