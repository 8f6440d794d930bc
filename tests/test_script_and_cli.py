"""The command line over text files (rows invented for the tests)."""

import os

import pyarrow.parquet as pq
import pytest

from onomast import cli
from onomast.sources.workspace import fresh_path, fresh_table_name
from tests.support import data_dir, spark_rows
from tests.test_fixture_rows import EDGE, SHORT


def _text_file(tmp_path, name, lines):
    path = tmp_path / name
    path.write_text("".join(v + "\n" for v in lines), encoding="utf-8")
    return str(path)


def test_cli_origin_count_writes_key_ordered_text(spark, tmp_path):
    src = _text_file(tmp_path, "edge.txt", EDGE)
    out = fresh_path(spark, "cli-origin-count")
    cli.run(spark, cli.parse(["origin-count", src, out]))
    text = "".join(r.value + "\n" for r in spark.read.text(out).collect())
    assert text == "\\N\t1\na\t10\nenglish\t1\nfrench\t3\ngerman\t1\ngreek\t2\noldnorse\t1\n"


def test_cli_strict_job_fails_and_writes_nothing(spark, tmp_path):
    src = _text_file(tmp_path, "short.txt", SHORT)
    out = fresh_path(spark, "cli-short")
    with pytest.raises(Exception, match="fewer than 3"):
        cli.run(spark, cli.parse(["origin-histogram", src, out]))
    assert not os.path.exists(out.removeprefix("file:"))


def test_cli_lenient_job_quarantines(spark, tmp_path):
    src = _text_file(tmp_path, "short2.txt", SHORT)
    out, quarantine = fresh_path(spark, "cli-len"), fresh_path(spark, "cli-q")
    cli.run(spark, cli.parse(["gender-share", src, out, "--quarantine", quarantine]))
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["f\t50.0", "m\t50.0"]
    assert spark.read.parquet(quarantine).count() == 3


def test_cli_script_loads_a_table_and_writes_three_reports(spark, tmp_path):
    src = _text_file(tmp_path, "script.txt", EDGE)
    out, table = fresh_path(spark, "cli-script"), fresh_table_name("clean_names")
    cli.run(spark, cli.parse(["script", src, "--table", table, "--output", out]))
    assert spark.table(table).count() == len(EDGE)
    reports = {n: dict(spark_rows(spark.read.parquet(f"{out}/{n}"))) for n in ("origin_count", "origin_histogram", "gender_share")}
    assert reports["origin_count"] == {"": 5, " german": 1, "a": 10, "english": 1, "french": 3, "greek": 2, "old norse": 1}
    assert reports["origin_histogram"] == {None: 2, "x=1": 2, "x=10": 1, "x=2": 4, "x=3": 1}
    assert reports["gender_share"] == pytest.approx({"": 100 / 11, " f": 100 / 11, "F": 100 / 11, "f": 300 / 11, "m": 500 / 11})


def test_cli_stream_clean_load_resumes(spark, tmp_path):
    table = pq.read_table(f"{data_dir('sf0.001')}/name_lines.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), landing / "part-a.parquet")
    out, ckpt = fresh_path(spark, "cli-stream"), fresh_path(spark, "cli-stream-ckpt")
    args = ["stream", "clean-load", str(landing), out, ckpt, "--files-per-batch", "1"]
    cli.run(spark, cli.parse(args))
    assert spark.read.orc(out).count() == half
    pq.write_table(table.slice(half), landing / "part-b.parquet")
    cli.run(spark, cli.parse(args))
    loaded = spark.read.orc(out)
    assert loaded.count() == table.num_rows
    assert loaded.select("line_id").distinct().count() == table.num_rows
