"""A keyed clean-observation table maintained by upserts.

Spark's Parquet tables have no row-level MERGE, so an upsert is kept as two
parts: a change table of candidate winners, partitioned by the unit that
delivered them (a load or a stream micro-batch), and the keyed table
compacted from it.  The merge rule (latest loaded_at, then load_id, then
value) is a maximum, so it is commutative and idempotent: rewriting a
unit's partition (a re-applied load, a replayed micro-batch) changes
nothing, and the result does not depend on how units are grouped.

Each unit's partition is written with dynamic partition overwrite, so a
failed or repeated write replaces exactly that unit's files.  Compaction
is one grouped aggregation: rows are dealt by series and date first, and sorted once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE_COLUMNS = ["code", "dt", "load_id", "loaded_at", "num"]


def unit_winners(accepted: DataFrame, dealt_by: tuple[str, ...] = ("code", "dt", "load_id")) -> DataFrame:
    """Per (code, dt, load_id): the latest row of one delivery unit.

    Rows are dealt by `dealt_by`, any of these keys, before they are sorted, so they are sorted only once.
    """
    rows = accepted.select("load_id", "code", "dt", "loaded_at", "num").repartition(*dealt_by)
    return (rows.groupBy("load_id", "code", "dt")
            .agg(F.max(F.struct("loaded_at", "num")).alias("w"))
            .select("code", "dt", "load_id", F.col("w.loaded_at").alias("loaded_at"),
                    F.col("w.num").alias("num")))


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of `partition_col` present in `df`."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at `path`, or an empty frame when none was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def compact(changes: DataFrame) -> DataFrame:
    """The keyed table: one winner per (series, date) over all changes."""
    rows = changes.select("code", "dt", "loaded_at", "load_id", "num").repartition("code", "dt")
    return (rows.groupBy("code", "dt")
            .agg(F.max(F.struct("loaded_at", "load_id", "num")).alias("w"))
            .select(F.col("code").alias("series_code"), "dt", F.col("w.num").alias("value"),
                    F.col("w.load_id").alias("load_id"), F.col("w.loaded_at").alias("loaded_at")))
