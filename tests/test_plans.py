"""Plan shape: pruned scans, no Python in the core reports, partial aggregation before shuffles."""

import re

from onomast.plans import lookup, table_rules
from tests.support import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_report_reads_one_column_without_python(spark):
    plan = _plan(table_rules.table_origin_count(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<origin:array<string>>" in plan
    assert "EvalPython" not in plan
    assert "partial_count" in plan


def test_gender_share_total_is_a_subquery_over_partial_sums_not_a_window(spark):
    df = table_rules.table_gender_share(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "Window" not in plan
    single = plan.index("Exchange SinglePartition")
    assert "partial_sum" in plan[single : single + 400]


def test_name_lookup_runs_python_on_distinct_names_only(spark):
    df = lookup.name_lookup(spark, data_dir("sf0.01"))
    assert "EvalPython" not in _plan(df)
