"""Jobs that watch deliveries as they land: lines that were sent before, and register files that stay incomplete.

Both remember what has landed in Spark's state store and expect lines in order of landing. What no later line can need
any more is forgotten, as told by the latest landing time (the watermark).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from onomast.streaming.jobs import start

RESENT_WITHIN_HOURS = 72
COMPLETE_WITHIN_DAYS = 14


def start_resent_lines(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, within_hours: int = RESENT_WITHIN_HOURS, trigger: dict | None = None
) -> StreamingQuery:
    """Pair each line with its earlier deliveries of the last ``within_hours``, by source file and line number.

    Pairs go to a Parquet file sink, once. Lines are remembered for as long as a repeat can match them, plus an hour, so
    that a delivery may be read in several batches.
    """
    key, own = ("source_file", "line_no"), ("line_id", "landed_at", "value")
    later = lines.select(*key, *own).withWatermark("landed_at", "1 hour")
    earlier = lines.select(*[F.col(c).alias(f"earlier_{c}") for c in (*key, *own)]).withWatermark("earlier_landed_at", "1 hour")
    same_line = (F.col("source_file") == F.col("earlier_source_file")) & (F.col("line_no") == F.col("earlier_line_no"))
    in_time = F.expr(f"landed_at > earlier_landed_at AND landed_at <= earlier_landed_at + INTERVAL {within_hours} HOURS")
    pairs = later.join(earlier, same_line & in_time).select(
        "line_id", "earlier_line_id", *key, "landed_at", "earlier_landed_at", F.col("value").eqNullSafe(F.col("earlier_value")).alias("same_value")
    )
    return start(pairs.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint_dir, trigger)


def merge_runs(runs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Unbroken runs (first, last), in order, that cover the given runs and numbers."""
    both = np.concatenate([runs, np.repeat(np.unique(numbers), 2).reshape(-1, 2)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    reached = np.maximum.accumulate(both[:, 1])
    starts = np.flatnonzero(np.append(True, both[1:, 0] > reached[:-1] + 1))
    return np.column_stack([both[starts, 0], reached[np.append(starts[1:], len(both)) - 1]])


def missing_runs(runs: np.ndarray) -> np.ndarray:
    """Unbroken runs of numbers from 1 on that lie before or between the given runs."""
    after = np.append(0, runs[:, 1])[:-1] + 1
    gaps = np.column_stack([after, runs[:, 0] - 1])
    return gaps[gaps[:, 0] <= gaps[:, 1]]


MISSING_SCHEMA = "source_file string, first_landed long, missing_from long, missing_to long"


def start_incomplete_files(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, within_days: int = COMPLETE_WITHIN_DAYS, trigger: dict | None = None
) -> StreamingQuery:
    """Report, once, the runs of line numbers that a file still lacks ``within_days`` after it first landed.

    A file is judged when any line has landed after its deadline; only lines landed until then count. Its state is the runs
    of numbers seen, which is short for a nearly complete file. Of a judged file only a mark is kept, as a delivery that
    comes after that would otherwise be taken for a first one. Rows (see ``MISSING_SCHEMA``; first_landed in microseconds)
    go to a Parquet file sink, once.
    """
    allowed = within_days * 86_400_000_000

    def watch(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, kept = state.get if state.exists else (None, b"")
        if kept is None:
            return
        runs = np.frombuffer(kept, np.int64).reshape(-1, 2)
        if not state.hasTimedOut:
            frames = list(batches)
            first = min(int(frame["landed"].min()) for frame in frames) if first is None else first
            for frame in frames:
                in_time = frame.loc[(frame["landed"] <= first + allowed) & (frame["line_no"] > 0), "line_no"]
                runs = merge_runs(runs, in_time.to_numpy(np.int64)) if len(in_time) else runs
        # The watermark is a millisecond behind the latest landing time, and a timer rings once the watermark is past it.
        deadline = (first + allowed) // 1000 - 1
        if state.hasTimedOut or state.getCurrentWatermarkMs() > deadline:
            state.update((first, None))
            gaps = missing_runs(runs)
            if len(gaps):
                yield pd.DataFrame({"source_file": key[0], "first_landed": first, "missing_from": gaps[:, 0], "missing_to": gaps[:, 1]})
        else:
            state.update((first, runs.astype(np.int64).tobytes()))
            state.setTimeoutTimestamp(deadline)

    landed = lines.select("source_file", "line_no", "landed_at", F.unix_micros("landed_at").alias("landed"))
    watched = landed.withWatermark("landed_at", "1 millisecond").groupBy("source_file")
    found = watched.applyInPandasWithState(watch, MISSING_SCHEMA, "first long, runs binary", "append", GroupStateTimeout.EventTimeTimeout)
    return start(found.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint_dir, trigger)
