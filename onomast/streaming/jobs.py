"""Continuous jobs over landed lines.

Every job takes a streaming frame of raw lines (see :mod:`landing`), an
output folder and a checkpoint folder, starts a streaming query and returns
it. ``trigger`` defaults to ``availableNow`` (process what has landed, then
stop); pass ``{"processingTime": "1 minute"}`` to keep running.

* clean load          — file sink of clean rows, exactly once;
* first-delivery load — clean rows of each source file's first delivery only;
* line quarantine     — short lines to a quarantine folder, others passed on;
* running counts      — origin counts, gender shares, origin-size histogram;
* hourly counts       — per event-time hour, late lines included, or closed
  after a lateness allowance (watermark) with later lines dropped;
* first-seen origins  — first line carrying each origin, and lines carrying it.

Running results are partial aggregates per batch that readers combine (see
:mod:`totals`), so each batch costs what it brings. Only the hourly counts that
close their windows keep state, in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from onomast.functions.common import prefix_label
from onomast.functions.lines import field_count
from onomast.functions.tables import clean_rows, table_list
from onomast.streaming.landing import BATCH_COLUMN, read_batches
from onomast.streaming.totals import RunningTotals

AVAILABLE_NOW = {"availableNow": True}


def start(writer, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Start a job whose progress is kept in ``checkpoint_dir``."""
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start()


# ---------------------------------------------------------------------------
# Loads and routing
# ---------------------------------------------------------------------------


def clean_rows_with_id(lines: DataFrame) -> DataFrame:
    """line_id plus the four clean columns (table rules)."""
    return clean_rows(lines, keep=("line_id",))


def start_clean_load(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append clean rows to a columnar (uncompressed ORC) folder, exactly once."""
    writer = (
        clean_rows_with_id(lines)
        .writeStream.format("orc")
        .option("compression", "none")
        .option("path", sink_dir)
        .outputMode("append")
    )
    return start(writer, checkpoint_dir, trigger)


def start_first_delivery_load(
    lines: DataFrame, sink_dir: str, files_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load clean rows of each source file's earliest delivery; :func:`read_first_deliveries` gives them.

    Deliveries can arrive in any order. ``files_dir`` keeps the earliest landing time of every source file as running totals. A
    batch adds its own and then loads the lines that landed no later than any delivery known so far. Rows that an even earlier
    delivery overtakes stay in ``sink_dir`` with their landing time and are left out on reading. Both outputs go under the
    batch id, so a replayed batch rewrites exactly its own output.
    """

    add_landings = FIRST_LANDINGS.write_batch(files_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        add_landings(batch, batch_id)
        kept = _of_first_delivery(batch, FIRST_LANDINGS.read(batch.sparkSession, files_dir))
        rows = clean_rows(kept, keep=("line_id", "source_file", "line_no", "landed_at"))
        rows.write.mode("overwrite").parquet(f"{sink_dir}/{BATCH_COLUMN}={batch_id}")

    return start(lines.writeStream.foreachBatch(process), checkpoint_dir, trigger)


def _of_first_delivery(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """The rows that landed with their source file's earliest delivery in ``landed`` (source_file, first_landed_at)."""
    return rows.join(landed, "source_file").where(F.col("landed_at") == F.col("first_landed_at")).select(*rows.columns)


def read_first_deliveries(spark: SparkSession, sink_dir: str, files_dir: str) -> DataFrame:
    """Clean rows of each source file's earliest delivery among all that :func:`start_first_delivery_load` has loaded."""
    return _of_first_delivery(read_batches(spark, sink_dir), FIRST_LANDINGS.read(spark, files_dir)).drop("landed_at", BATCH_COLUMN)


def start_line_quarantine(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Part lines with fewer than 3 line-rule fields from the rest, in one write per batch.

    The column ``route`` says ``quarantined`` or ``passed``, and is a folder of its own in every batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        route = F.when(field_count("value") < 3, "quarantined").otherwise("passed")
        routed = batch.withColumn("route", route)
        routed.write.mode("overwrite").partitionBy("route").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")

    return start(lines.writeStream.foreachBatch(process), checkpoint_dir, trigger)


# ---------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------


def _origin_elements(lines: DataFrame, *keep: str) -> DataFrame:
    return lines.select(*keep, F.explode(table_list("value", 2)).alias("origin"))


def _origin_counts(lines: DataFrame) -> DataFrame:
    return _origin_elements(lines).groupBy("origin").agg(F.count("origin").alias("quantity_origin"))


def _gender_counts(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(table_list("value", 1)).alias("gender")).groupBy("gender").agg(F.count("gender").alias("n"))


def _size_counts(lines: DataFrame) -> DataFrame:
    bucket = prefix_label(F.array_size(table_list("value", 2))).alias("bucket")
    return lines.select(bucket).groupBy("bucket").agg(F.count(F.lit(1)).alias("nb_name"))


def _hourly_counts(lines: DataFrame) -> DataFrame:
    hours = _origin_elements(lines, "written_at").groupBy(F.window("written_at", "1 hour").alias("w"), "origin")
    return hours.agg(F.count("origin").alias("quantity_origin")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "origin", "quantity_origin"
    )


def _first_sightings(lines: DataFrame) -> DataFrame:
    """Per origin the first line in order of arrival (landed_at, source_file, line_no), and the lines holding it."""
    per_line = lines.select(
        F.struct("landed_at", "source_file", "line_no", "line_id", "written_at").alias("arrival"),
        F.explode(F.array_distinct(table_list("value", 2))).alias("origin"),
    )
    return per_line.groupBy("origin").agg(F.min("arrival").alias("first"), F.count(F.lit(1)).alias("lines"))


def _first_landings(lines: DataFrame) -> DataFrame:
    return lines.groupBy("source_file").agg(F.min("landed_at").alias("first_landed_at"))


def _sum(name: str):
    return lambda: [F.sum(name).alias(name)]


ORIGIN_COUNTS = RunningTotals(("origin",), _origin_counts, _sum("quantity_origin"))
GENDER_COUNTS = RunningTotals(("gender",), _gender_counts, _sum("n"))
ORIGIN_HISTOGRAM = RunningTotals(("bucket",), _size_counts, _sum("nb_name"))
HOURLY_ORIGIN_COUNTS = RunningTotals(("window_start", "window_end", "origin"), _hourly_counts, _sum("quantity_origin"))
FIRST_LANDINGS = RunningTotals(("source_file",), _first_landings, lambda: [F.min("first_landed_at").alias("first_landed_at")])
FIRST_SEEN_ORIGINS = RunningTotals(
    ("origin",), _first_sightings, lambda: [F.min("first").alias("first"), F.sum("lines").alias("lines")]
)


def start_totals(
    totals: RunningTotals, lines: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep running totals of the lines in ``out_dir``; ``totals.read`` gives them at any time."""
    return start(lines.writeStream.foreachBatch(totals.write_batch(out_dir)), checkpoint_dir, trigger)


def start_hourly_origin_counts_watermarked(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "1 day",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Origin counts per event-time hour, emitted once a window closes.

    A window closes when the watermark (the latest event time seen minus
    ``lateness``) passes its end; lines arriving after their window closed
    (older than the previous batch's watermark) are dropped. State is kept
    only for open windows. Closed windows go to a Parquet file sink, once.
    """
    counts = _hourly_counts(lines.withWatermark("written_at", lateness))
    writer = counts.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return start(writer, checkpoint_dir, trigger)
