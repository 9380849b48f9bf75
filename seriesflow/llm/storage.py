"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from seriesflow.plans.stages import shared_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of the shared work folder and read it back.

    This cuts the lineage: a lost executor costs the tasks since this table,
    and nothing above it runs twice.
    """
    path = f"{shared_work_dir(df.sparkSession)}/corpus-tables/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
