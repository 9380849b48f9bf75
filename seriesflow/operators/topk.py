"""Top-k rows per group without sending a whole group to one task.

Phase one keeps the best k rows of each (group, salt bucket), where the
bucket is a hash of a tie-breaking column; phase two ranks the at most
k * buckets survivors of each group.  The result equals a plain
row_number() over the group, because every row of the final top k is also
in the top k of its own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
          salt_col: str, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by `order_cols` (a total order)."""
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(salt_col), F.lit(buckets)))
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    first = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (first.drop("_r", "_bucket")
            .withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .filter(F.col(rank_col) <= k))
