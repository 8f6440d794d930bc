"""Command-line entry point, for ``spark-submit onomast/cli.py <command> ...``.

Line jobs over text files (one record per line)::

    origin-count     INPUT OUTPUT [--quarantine DIR]
    origin-histogram INPUT OUTPUT [--quarantine DIR]
    gender-share     INPUT OUTPUT [--quarantine DIR]

Without ``--quarantine`` a line with too few fields fails the job and nothing
is written; with it, such lines are set aside in DIR. OUTPUT must not exist.

The table script over text files::

    script INPUT [--table NAME] [--location DIR] [--output DIR]

loads the lines into a columnar clean table and writes the three reports as
Parquet under OUTPUT (or prints them).

Continuous jobs over a landing folder of Parquet line files::

    stream JOB LANDING OUTPUT CHECKPOINT [--every SECONDS] [--files-per-batch N]

JOB is one of clean-load, first-delivery, quarantine, origin-count,
gender-count, origin-histogram, hourly-origin-count, hourly-origin-count-closed
or first-seen-origins. Running counts are partial per batch; ``read`` of the
matching totals in ``onomast.streaming.jobs`` adds them up. Without ``--every`` the job processes what has landed
and stops; with it, it keeps running on that interval.
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from onomast.plans import line_rules, table_rules
from onomast.sources.clean_table import scan_clean_table
from onomast.sources.text import scan_text_lines
from onomast.streaming import jobs as stream_jobs
from onomast.streaming.landing import landed_lines

STREAMS = {
    "clean-load": lambda lines, out, ckpt, trig: stream_jobs.start_clean_load(lines, out, ckpt, trig),
    "first-delivery": lambda lines, out, ckpt, trig: stream_jobs.start_first_delivery_load(
        lines, f"{out}/rows", f"{out}/files", ckpt, trig
    ),
    "quarantine": lambda lines, out, ckpt, trig: stream_jobs.start_line_quarantine(lines, out, ckpt, trig),
    "origin-count": partial(stream_jobs.start_totals, stream_jobs.ORIGIN_COUNTS),
    "gender-count": partial(stream_jobs.start_totals, stream_jobs.GENDER_COUNTS),
    "origin-histogram": partial(stream_jobs.start_totals, stream_jobs.ORIGIN_HISTOGRAM),
    "hourly-origin-count": partial(stream_jobs.start_totals, stream_jobs.HOURLY_ORIGIN_COUNTS),
    "first-seen-origins": partial(stream_jobs.start_totals, stream_jobs.FIRST_SEEN_ORIGINS),
    "hourly-origin-count-closed": lambda lines, out, ckpt, trig: stream_jobs.start_hourly_origin_counts_watermarked(
        lines, out, ckpt, trigger=trig
    ),
}

JOBS = {
    "origin-count": (line_rules.run_origin_count, line_rules.run_origin_count_lenient),
    "origin-histogram": (line_rules.run_origin_histogram, line_rules.run_origin_histogram_lenient),
    "gender-share": (line_rules.run_gender_share, line_rules.run_gender_share_lenient),
}


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="onomast")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in JOBS:
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--quarantine")
    p = sub.add_parser("script")
    p.add_argument("input")
    p.add_argument("--table", default="clean_names")
    p.add_argument("--location")
    p.add_argument("--output")
    p = sub.add_parser("stream")
    p.add_argument("job", choices=sorted(STREAMS))
    p.add_argument("landing")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("--every", type=int, help="keep running, one batch every SECONDS")
    p.add_argument("--files-per-batch", type=int)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "stream":
        lines = landed_lines(spark, args.landing, max_files_per_trigger=args.files_per_batch)
        trigger = {"processingTime": f"{args.every} seconds"} if args.every else None
        query = STREAMS[args.job](lines, args.output, args.checkpoint, trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return
    lines = scan_text_lines(spark, args.input)
    if args.command in JOBS:
        strict, lenient = JOBS[args.command]
        if args.quarantine:
            with_ids = lines.select(F.monotonically_increasing_id().alias("line_id"), "value")
            lenient(with_ids, args.output, args.quarantine)
        else:
            strict(lines, args.output)
        return
    clean = scan_clean_table(spark, table_rules.load_lines(spark, lines, args.table, args.location))
    reports = {
        "origin_count": table_rules.origin_counts(clean),
        "origin_histogram": table_rules.origin_size_histogram(clean),
        "gender_share": table_rules.gender_shares(clean),
    }
    for name, df in reports.items():
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
        else:
            df.show(truncate=False)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"onomast {args.command}").getOrCreate()
    run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
