"""Declared schemas and readers of the raw inputs.

The inputs are a catalog of series, a log of file loads, the raw observation
rows those loads delivered, and a table of moving-average back-test settings.
Files are read with the schemas below (never inferred), from Parquet by
default or from CSV with a header.  Readers stay lazy, so filters and column
choices made later reach the file scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("obs_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("declared_rows", T.LongType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("transform", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("base_ccy", T.StringType()),
    T.StructField("quote_ccy", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

SMA_CONFIGS_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("short_window", T.IntegerType()),
    T.StructField("long_window", T.IntegerType()),
    T.StructField("timing", T.StringType()),
])

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "loads": LOADS_SCHEMA,
    "series_catalog": CATALOG_SCHEMA,
    "sma_configs": SMA_CONFIGS_SCHEMA,
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table `name` under `data_dir` (`<dir>/<name>.<fmt>`)."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass
class RawTables:
    """The four raw inputs of one data folder."""

    observations: DataFrame
    loads: DataFrame
    catalog: DataFrame
    sma_configs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str,
             fmt: str = "parquet") -> "RawTables":
        return cls(
            observations=read_table(spark, data_dir, "observations", fmt),
            loads=read_table(spark, data_dir, "loads", fmt),
            catalog=read_table(spark, data_dir, "series_catalog", fmt),
            sma_configs=read_table(spark, data_dir, "sma_configs", fmt),
        )
