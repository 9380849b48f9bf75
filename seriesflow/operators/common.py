"""Long and wide forms of a frame, and parts that fit in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 250_000  # that one task sorts, widens and sums up in memory

ROWS_TO_SORT = 1_000_000  # raw observations that one task sorts in memory


def dealt_to_sort(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """`df`, which has at most `rows` rows, dealt by `keys` into parts that one task can sort in memory.

    Larger tables get a set number of parts: Spark joins parts of its own number by their compressed size.
    """
    parts = -(-rows // ROWS_TO_SORT)
    if parts <= 1:
        return df.repartition(*keys)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, parts), *keys)


def in_parts(df: DataFrame, key: str, rows: int) -> DataFrame:
    """`df`, which has about `rows` rows, dealt by `key` into parts whose size does not grow with the table."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PART))
    return df.repartition(parts, key)


def to_long(df: DataFrame, id_cols: list[str], value_cols: list[str],
            name_col: str = "column", value_col: str = "value") -> DataFrame:
    """Unpivot `value_cols` into (name_col, value_col) rows, keeping id_cols."""
    return df.unpivot(id_cols, value_cols, name_col, value_col)


def to_wide(df: DataFrame, id_col: str, names: list[str],
            name_col: str = "column", value_col: str = "value") -> DataFrame:
    """Pivot a long frame back to one column per name (values unique per key)."""
    return df.groupBy(id_col).pivot(name_col, names).agg(F.max(value_col))
