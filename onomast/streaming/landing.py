"""Landed lines as a Structured Streaming source, and helpers to run and publish.

Landed files (Parquet with the raw line schema) appear in a folder; the
stream picks up new files in arrival order. Progress lives in a checkpoint
folder under the shared folder, so a stopped or failed run resumes exactly
where it left off.

Two sink patterns are used:

* file sinks (append-only outputs such as clean rows): Spark's file sink is
  exactly-once through its own commit log;
* ``foreachBatch`` sinks that write each micro-batch into a folder named by
  its batch id with overwrite, so a replayed batch replaces its own output
  instead of duplicating it. Running results (counts, shares) are kept as one
  partial aggregate per batch, see :mod:`totals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from onomast.sources.tables import LINE_SCHEMA

BATCH_COLUMN = "batch_id"


def landed_lines(
    spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw lines from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has processed everything, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batch folders (``batch_id=N``) under ``path``, with their ``batch_id``."""
    return spark.read.parquet(path)
