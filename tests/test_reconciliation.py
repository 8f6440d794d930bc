"""Reconciliation of a clean table with its lines: rows that no line gives, and what a shuffle carries."""

import math
import re

from onomast.plans.reconciliation import load_reconciliation
from onomast.sources.tables import CLEAN_SCHEMA

# Lines and clean rows are made up for this test.
LINES = ["ada;f;greek,latin;1", "ada;f;greek,latin;1.0;extra", "bea;f,;,;", "", "\\N;\\N;\\N;\\N", "cy;m;a b;-0", None]
HELD = [
    ("ada", ["f"], ["greek", "latin"], 1.0),
    ("bea", ["f", ""], ["", ""], None),
    ("cy", ["m"], ["a b"], 0.0),
    (None, None, None, None),
]
NOT_FROM_LINES = [
    ("", None, None, None),
    ("ada", ["f"], ["greek,latin"], 1.0),
    ("ada", ["f"], ["greek", None, "latin"], 1.0),
    ("ada;f", ["greek", "latin"], None, 1.0),
    ("ada", ["f;greek"], ["latin"], 1.0),
    ("bea", [], [""], None),
    ("bea", [""], [], None),
    ("bea", [None], None, None),
    ("cy", ["m"], ["a b"], math.nan),
]


def reconciled(spark, lines, clean):
    return load_reconciliation(spark.createDataFrame([(v,) for v in lines], "value string"), spark.createDataFrame(clean, CLEAN_SCHEMA))


def test_rows_that_no_line_gives_are_told_apart(spark):
    found = reconciled(spark, LINES, HELD + NOT_FROM_LINES * 2).collect()
    expected = [("ada", ["f"], ["greek", "latin"], 1.0, 2, 1), (None, None, None, None, 3, 1), *((*row, 0, 2) for row in NOT_FROM_LINES)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_rows_are_counted_by_the_text_of_their_line(spark):
    plan = reconciled(spark, LINES, HELD)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert [re.sub(r"#\d+", "", key) for key in keys] == ["line, unreadable, version"]
