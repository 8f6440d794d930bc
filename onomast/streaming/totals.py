"""Running results kept as one partial aggregate per batch.

Each batch is aggregated by itself and written under its batch id, so a batch costs what it brings and a replayed one
replaces its own output. Readers combine the batches. Batches lie in blocks of ``MERGE_EVERY``. The first batch of a block
also merges all earlier ones and then marks the block as ready. Reads start from the last block that is ready, so they neither
list older batches nor see a merge that is half written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 100


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there; any other fault is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class RunningTotals:
    """``summarize`` turns lines into partial aggregates by ``keys``; ``combine`` are the aggregates that join them."""

    keys: tuple[str, ...]
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[], list[Column]]

    def write_batch(self, out_dir: str, merge_every: int = MERGE_EVERY) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that adds a batch of lines to the totals in ``out_dir``."""

        def write(lines: DataFrame, batch_id: int) -> None:
            spark, block = lines.sparkSession, batch_id // merge_every
            self.summarize(lines).write.mode("overwrite").parquet(f"{out_dir}/batches/block={block}/batch_id={batch_id}")
            if block > _ready_block(spark, out_dir):
                self._read_block(spark, out_dir, block - 1).write.mode("overwrite").parquet(f"{out_dir}/merged/block={block}")
                spark.range(1).select(F.lit(block).alias("block")).coalesce(1).write.mode("append").parquet(f"{out_dir}/ready")

        return write

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """Totals over all batches."""
        return self._read_block(spark, out_dir, _ready_block(spark, out_dir))

    def _read_block(self, spark: SparkSession, out_dir: str, block: int) -> DataFrame:
        """Totals over the batches up to and including those of a block."""
        parts = spark.read.parquet(f"{out_dir}/batches/block={block}").drop("batch_id")
        if block:
            parts = parts.unionByName(spark.read.parquet(f"{out_dir}/merged/block={block}"))
        return parts.groupBy(*self.keys).agg(*self.combine())


def _ready_block(spark: SparkSession, out_dir: str) -> int:
    """The last block whose earlier batches are merged; the first block, 0, has none."""
    ready = read_if_written(spark, f"{out_dir}/ready", "block int")
    return (ready and ready.agg(F.max("block")).first()[0]) or 0
