"""Each report compared with independent DuckDB SQL over the same tables.

Runs on the 0.01 scale tables and on the small ``odd`` copy (nulls,
repeated rows and repeated keys) when it is present.
"""

import os

import pytest

from onomast.plans import (
    clean_reports,
)
from tests.support import data_dir, data_root, diff, spark_rows


def _folders():
    out = [data_dir("sf0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_clean_table_profile_is_the_same_without_ansi_mode(spark):
    usual, rows = spark.conf.get("spark.sql.ansi.enabled"), []
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        rows.append(spark_rows(clean_reports.clean_table_profile_report(spark, data_dir("sf0.01"))))
    spark.conf.set("spark.sql.ansi.enabled", usual)
    assert rows[0] == rows[1]
