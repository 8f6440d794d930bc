"""Column functions on odd strings (all values made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from onomast.functions.common import normalize_token, percent_float
from onomast.functions.lines import field_count, gender_tokens, job_field, list_length, origin_tokens
from onomast.functions.tables import lenient_double, table_list


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1.5", 1.5), ("0", 0.0), ("+2", 2.0), ("-3.25", -3.25), ("1e3", 1000.0), ("2.5E-1", 0.25),
        (" 1.5\r", 1.5), ("\t4.0 ", 4.0), ("\x00 7 \x1f", 7.0),
        ("", None), ("n/a", None), ("v2", None), ("1,5", None), (".5", None), ("5.", None),
        ("NaN", None), ("Infinity", None), ("1d", None), ("0x10", None), ("1.5\u0085", None), (None, None),
    ],
)
def test_lenient_double(spark, raw, expected):
    assert one(spark, lenient_double(F.col("v")), raw) == expected


@pytest.mark.parametrize(
    "value, count, f1, f2",
    [
        ("", 0, None, None), (";;;", 0, None, None), ("ivy;f;;", 2, "f", None), ("a;b;c", 3, "b", "c"),
        (";b;;d;;", 4, "b", ""), ("a;b;c;\r", 4, "b", "c"), ("a; ;", 2, " ", None),
    ],
)
def test_line_fields(spark, value, count, f1, f2):
    assert one(spark, field_count("v"), value) == count
    assert one(spark, job_field("v", 1), value) == f1
    assert one(spark, job_field("v", 2), value) == f2


@pytest.mark.parametrize(
    "field, tokens, length",
    [
        ("a, b", ["a", "b"], 2), ("old norse", ["oldnorse"], 1), ("a,,b", ["a", "b"], 3), ("", [], 1),
        (",", [], 0), ("a,", ["a"], 1), (",a", ["a"], 2), (" ", [], 1), ("a\tb,\x0bc", ["ab", "c"], 2),
        ("a\u00a0b", ["a\u00a0b"], 1),
    ],
)
def test_origin_tokens_and_length(spark, field, tokens, length):
    assert one(spark, origin_tokens(F.col("v")), field) == tokens
    assert one(spark, list_length(F.col("v")), field) == length


def test_gender_tokens_keep_spacing_and_case(spark):
    assert one(spark, gender_tokens(F.col("v")), "m, f,,F") == ["m", " f", "F"]


@pytest.mark.parametrize(
    "value, origins, genders",
    [
        ("a;m,;x, y,;1", ["x", " y", ""], ["m", ""]),
        ("a;\\N;;1", None, None),
        ("a", None, None),
        ("a;f;,", ["", ""], ["f"]),
    ],
)
def test_table_lists(spark, value, origins, genders):
    assert one(spark, table_list("v", 2), value) == origins
    assert one(spark, table_list("v", 1), value) == genders


@pytest.mark.parametrize(
    "raw, expected",
    [(" Latin ", "latin"), (" F\t", "f"), ("\u3000m\u00a0", "m"), ("  ", None), ("old Norse", "old norse")],
)
def test_normalize_token(spark, raw, expected):
    assert one(spark, normalize_token(F.col("v")), raw) == expected


def test_percent_float_rounds_each_step(spark):
    df = spark.createDataFrame([(3, 5), (1, 3), (0, 0)], "c long, t long")
    got = [r.p for r in df.select(percent_float("c", "t").alias("p")).collect()]
    assert got[0] == pytest.approx(60.000004, abs=1e-6)
    assert got[1] == pytest.approx(33.333336, abs=1e-6)
    assert got[2] == -1.0
