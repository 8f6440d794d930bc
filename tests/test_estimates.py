"""Estimates stay within their stated bounds of the exact answers."""

import math
import os

import duckdb
import pytest

from onomast.plans import estimates
from onomast.sources.workspace import fresh_path
from tests.support import data_dir, data_root

FOLDERS = [data_dir("sf0.01")] + ([os.path.join(data_root(), "odd")] if os.path.isdir(os.path.join(data_root(), "odd")) else [])


def _q(sql):
    return duckdb.sql(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_distinct_counts_within_five_percent(spark, folder):
    exact_origins = _q(f"SELECT count(DISTINCT o) FROM (SELECT unnest(origin) o FROM '{folder}/name_clean.parquet')")[0][0]
    exact_names = _q(f"SELECT count(DISTINCT firstname) FROM '{folder}/name_fields.parquet'")[0][0]
    got_origins = estimates.approx_distinct_origins_report(spark, folder).first()[0]
    got_names = estimates.approx_distinct_names_report(spark, folder).first()[0]
    assert abs(got_origins - exact_origins) <= 0.05 * exact_origins
    assert abs(got_names - exact_names) <= 0.05 * exact_names


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_distinct_names_per_origin_bounds(spark, folder):
    exact = dict(
        _q(
            f"SELECT o, count(DISTINCT firstname) FROM (SELECT firstname, unnest(list_distinct(origin)) o "
            f"FROM '{folder}/name_clean.parquet') WHERE o IS NOT NULL GROUP BY o"
        )
    )
    got = {r.origin: r.names for r in estimates.approx_distinct_names_per_origin_report(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (1 if v < 20 else 0.05 * v), k


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_heavy_hitters_and_quantiles(spark, folder):
    counts = dict(
        _q(f"SELECT o, count(*) FROM (SELECT unnest(origin) o FROM '{folder}/name_clean.parquet') WHERE o IS NOT NULL GROUP BY o")
    )
    total = sum(counts.values())
    got = {r.origin: r.est_count for r in estimates.approx_top_origins(spark, folder).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())
    sizes = sorted(n for (n,) in _q(f"SELECT len(origin) FROM '{folder}/name_clean.parquet' WHERE origin IS NOT NULL"))
    row = estimates.approx_origin_length_quantiles_report(spark, folder).first()
    assert row.lists == len(sizes)
    for q, s in zip([0.5, 0.9, 0.99], [row.median_len, row.p90_len, row.p99_len], strict=True):
        below = sum(1 for n in sizes if n < s)
        at_most = sum(1 for n in sizes if n <= s)
        assert s in sizes
        assert below - 0.01 * len(sizes) <= q * len(sizes) <= at_most + 0.01 * len(sizes)


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_sampled_shares_within_tolerance_and_repeatable(spark, folder):
    counts = dict(
        _q(f"SELECT g, count(*) FROM (SELECT unnest(gender) g FROM '{folder}/name_clean.parquet') WHERE g IS NOT NULL GROUP BY g")
    )
    n = sum(counts.values())
    first = {r.gender: r.p for r in estimates.sampled_gender_share_report(spark, folder, seed=7).collect()}
    again = {r.gender: r.p for r in estimates.sampled_gender_share_report(spark, folder, seed=7).collect()}
    assert first == again
    for g, p in first.items():
        s = counts[g] * 100 / n
        assert abs(p - s) <= 400 * math.sqrt((s / 100) * (1 - s / 100) / (0.1 * n)) + 0.5


def test_a_seed_gives_the_same_sample_however_files_are_split(spark):
    folder = fresh_path(spark, "split-files")
    clean = spark.read.parquet(f"{data_dir('sf0.01')}/name_clean.parquet")
    clean.repartition(3).write.option("parquet.block.size", 16384).parquet(f"{folder}/name_clean.parquet")
    key, shares = "spark.sql.files.maxPartitionBytes", []
    usual = spark.conf.get(key)
    for size in ("8k", "128m"):
        spark.conf.set(key, size)
        shares.append({r.gender: r.p for r in estimates.sampled_gender_share_report(spark, folder).collect()})
    spark.conf.set(key, usual)
    assert shares[0] == shares[1] and shares[0]
