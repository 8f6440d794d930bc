"""Intermediate results written to the shared folder.

A staged result is computed once, cuts the lineage and survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from onomast.sources.workspace import fresh_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the written table."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
