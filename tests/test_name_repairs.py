"""Similar names, missing genders, frequent origin sets and writing sessions on small rows made up for the tests."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from onomast.plans.name_repairs import similar_names, with_missing_genders
from onomast.plans.office_sessions import writing_sessions
from onomast.plans.origin_sets import frequent_sets
from onomast.sources.tables import CLEAN_SCHEMA, LINE_SCHEMA, name_clean
from tests.support import data_dir


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def clean(spark, rows):
    return spark.createDataFrame([(n, g, None, None) for n, g in rows], CLEAN_SCHEMA)


def test_similar_names_equal_a_loop_over_all_pairs(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abé😀-", k=rng.randint(1, 5))) for _ in range(150)} | {"anna", "ana", "nana", "léa", "lea", "lae"}
    spelled = [(n.upper() if n.isascii() else f" {n} ", None) for n in names] + [(n, None) for n in list(names)[:20]]
    found = similar_names(clean(spark, [*spelled, ("léa", None), (None, None), (" ", None)])).collect()
    pairs = {tuple(sorted(p, key=str.encode)) for p in combinations(names, 2) if one_letter_apart(*p)}
    assert sorted((r.name_a, r.name_b) for r in found) == sorted(pairs)
    rows = Counter(n for n in names) + Counter(list(names)[:20]) + Counter(["léa"])
    assert all((r.rows_a, r.rows_b) == (rows[r.name_a], rows[r.name_b]) for r in found)
    assert similar_names(clean(spark, [])).count() == 0


def test_missing_genders_take_the_most_frequent_one_of_the_name(spark):
    rows = [("Ada", ["f", "F "]), ("ada", ["m"]), (" ADA", None), ("ada", [" ", None]), ("ada", []), ("bo", ["m"]), ("bo", ["f"]), ("bo", None)]
    rows += [(None, None), ("new", None), ("hot", ["?"])] + [("hot", None)] * 50
    found = Counter((r.firstname, tuple(r.gender) if r.gender is not None else None, r.filled) for r in with_missing_genders(clean(spark, rows)).collect())
    expected = [("Ada", ("f", "F "), False), ("ada", ("m",), False), (" ADA", ("f",), True), ("ada", ("f",), True), ("ada", ("f",), True)]
    expected += [("bo", ("m",), False), ("bo", ("f",), False), ("bo", None, False), (None, None, False), ("new", None, False), ("hot", ("?",), False)]
    assert found == Counter(expected + [("hot", ("?",), True)] * 50)


@pytest.mark.parametrize(("min_rows", "min_share"), [(3, 0.0), (1, 0.05), (1000, 0.0)])
def test_frequent_sets_equal_counting_every_subset(spark, min_rows, min_share):
    rng = random.Random(6)
    lists = [rng.choices(["latin", "Latin", "", "greek", "é", None, "a", "b"], range(8, 0, -1), k=rng.randint(0, 6)) for _ in range(60)] + [None] * 5
    counts = Counter(s for row in lists for values in [sorted({v for v in row or () if v is not None}, key=str.encode)]
                     for n in range(1, len(values) + 1) for s in combinations(values, n))
    frame = spark.createDataFrame([(None, None, row, None) for row in lists], CLEAN_SCHEMA)
    found = frequent_sets(frame, min_rows, min_share).collect()
    assert len(found) == len({tuple(r.origins) for r in found})
    assert {tuple(r.origins): r.rows for r in found} == {s: n for s, n in counts.items() if n >= max(min_rows, min_share * len(lists))}


def test_frequent_sets_hold_all_their_subsets(spark):
    found = {tuple(r.origins): r.rows for r in frequent_sets(name_clean(spark, data_dir("sf0.01"))).collect()}
    assert all(found[part] >= n for s, n in found.items() for part in combinations(s, len(s) - 1) if part)
    assert frequent_sets(name_clean(spark, data_dir("sf0.01")).limit(0)).count() == 0


def line(number, at, value="x", file="f", landed=dt.datetime(2026, 2, 1)):
    return (number, file, number, at, landed, value)


def test_sessions_end_after_more_than_ten_minutes(spark):
    start = dt.datetime(2026, 1, 5, 8, 3)
    minutes = [0, 9.5, 19.5, 29.5 + 1e-6 / 60, 29.6, 29.6, 60, 70]
    lines = [line(i, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    found = sorted(writing_sessions(spark.createDataFrame(lines + lines[:5], LINE_SCHEMA)).collect())
    assert [(r.lines, r.pause_minutes and round(r.pause_minutes, 3)) for r in found] == [(3, None), (3, 10.0), (2, 30.4)]
