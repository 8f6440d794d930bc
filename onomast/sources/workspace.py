"""Shared working folder: checkpoints, clean tables, quarantines and job outputs.

The folder is the one the cluster names in ``spark.checkpoint.dir`` (or the
checkpoint folder already set on the SparkContext), so every executor can
reach it and a lost executor never takes written state with it. Only a local
session without one gets a private folder, registered as its checkpoint
folder; a cluster session without one is refused, since a folder on the
driver's disk is not shared.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder under which this library writes."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="onomast-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return f"{shared_root(spark)}/onomast/{label}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(label: str) -> str:
    """A new catalog table name (letters, digits and underscores only)."""
    base = re.sub(r"[^0-9A-Za-z_]", "_", label)
    return f"{base}_{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Besides cutting the lineage, this lets Spark measure the table before it joins it: a small one is sent to every task,
    and the other side of a larger one can be split where a key is hot.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
