"""Property tests: random untidy lines, checked against a plain-Python statement of both rules.

The lines are random strings made up for the tests from a small alphabet of
letters, separators, spaces, tabs, carriage returns and the null marker.
"""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from onomast.plans import line_audits, table_rules

ALPHABET = ["a", "b", "A", "é", " ", ",", ";", "\t", "\r", "\\N"]
LINES = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=14).map("".join), max_size=30)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def job_fields(value):
    stripped = value.rstrip(";")
    return stripped.split(";") if stripped else []


def job_origin_tokens(value):
    f = job_fields(value)
    return [t for t in re.sub(r"[ \t\n\x0b\f\r]", "", f[2]).split(",") if t] if len(f) >= 3 else None


def job_length(value):
    f = job_fields(value)
    if len(f) < 3:
        return None
    s = f[2].rstrip(",")
    return 1 if f[2] == "" else (0 if s == "" else len(s.split(",")))


def table_list(value, k):
    pieces = value.split(";")
    p = pieces[k] if k < len(pieces) else None
    return None if p in (None, "\\N", "") else p.split(",")


def frame(spark, values):
    rows = [(i, "f", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no long, value string")


@SETTINGS
@given(LINES)
def test_table_rules_match_python(spark, values):
    clean = table_rules.clean_rows_from_lines(spark, frame(spark, values))
    want = Counter(x for v in values for x in (table_list(v, 2) or []))
    assert dict(table_rules.origin_counts(clean).collect()) == dict(want)
    hist = dict(table_rules.origin_size_histogram(clean).collect())
    assert sum(hist.values()) == len(values)
    shares = dict(table_rules.gender_shares(clean).collect())
    if shares:
        assert abs(sum(shares.values()) - 100.0) < 1e-9


@SETTINGS
@given(LINES)
def test_token_totals_agree_with_detail(spark, values):
    lines = frame(spark, values)
    totals = line_audits.token_totals(lines).first()
    assert totals.lines == len(values)
    assert totals.job_origin_tokens == sum(len(job_origin_tokens(v) or []) for v in values)
    assert totals.table_origin_elements == sum(len(table_list(v, 2) or []) for v in values)
    assert totals.table_gender_elements == sum(len(table_list(v, 1) or []) for v in values)


TIDY = st.lists(
    st.tuples(
        st.sampled_from(["ana", "bo", "cy"]),
        st.lists(st.sampled_from(["f", "m"]), min_size=1, max_size=2),
        st.lists(st.sampled_from(["latin", "greek", "norse"]), min_size=1, max_size=3),
    ).map(lambda r: f"{r[0]};{','.join(r[1])};{','.join(r[2])};1"),
    min_size=1,
    max_size=20,
)


@SETTINGS
@given(TIDY)
def test_both_rules_agree_on_tidy_lines(spark, values):
    lines = frame(spark, values)
    compare = line_audits.dialect_compare_origin_counts(lines).collect()
    assert all(r.job_count == r.table_count for r in compare)
    assert line_audits.dialect_diff_lines(lines).count() == 0
