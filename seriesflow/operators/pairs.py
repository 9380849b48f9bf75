"""Top correlated partners of every series, by blocked pairwise statistics.

Series are hashed into blocks of about `block` series.  The returns of a block
are one dense (date x series) matrix, so a block is bounded by its number of
series and the days of the span.  The blocks are kept once, and each task reads
pairs of them: no return is copied or shuffled for a pair.  For a pair of blocks
the shared-date counts and sums of every series pair come from six matrix
products with a presence mask, and only the best `k` partners of each series
leave the task.  The best k over all pairs of blocks is then taken with the
salted top-k, which is exact because a series' overall top k lies in the union
of its top k per pair of blocks.

The work grows with the square of the number of series; memory does not.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.topk import top_k

PAIR_SCHEMA = "series_code string, other_code string, common bigint, corr double"
BLOCK_SCHEMA = "blk int, codes array<string>, days binary, returns binary"


def return_blocks(returns: DataFrame, block: int) -> DataFrame:
    """One row per block of about `block` series: their codes, the days (int32) and the returns (float64, NaN: none)."""
    def matrix(pdf: pd.DataFrame) -> pd.DataFrame:
        days, at_day = np.unique(pdf["day"].to_numpy(dtype=np.int32), return_inverse=True)
        codes, at_code = np.unique(pdf["series_code"].to_numpy(dtype=object), return_inverse=True)
        x = np.full((len(days), len(codes)), np.nan)
        x[at_day, at_code] = pdf["ret"].to_numpy(dtype=float)
        return pd.DataFrame({"blk": [pdf["blk"].iloc[0]], "codes": [list(codes)], "days": [days.tobytes()],
                             "returns": [x.tobytes()]})

    n_blocks = max(1, -(-returns.select("series_code").distinct().count() // block))
    blk = F.pmod(F.xxhash64("series_code"), F.lit(n_blocks)).cast("int").alias("blk")
    return returns.select(blk, "series_code", F.unix_date("dt").alias("day"), "ret").groupBy("blk").applyInPandas(
        matrix, BLOCK_SCHEMA)


def pair_correlation_top(returns: DataFrame, k: int = 5, min_common: int = 250, block: int = 256,
                         keep: Callable[[DataFrame], DataFrame] = DataFrame.persist) -> DataFrame:
    """(series_code, rank, other_code, common, corr): best k partners of each series.

    `keep` stores the blocks of returns, which are read once per pair, and gives them back.
    The functions for the tasks are local, so they ship to executors by value and
    need only numpy and pandas there.
    """
    def best(codes, others, corr, n, ok):
        for i, a in enumerate(codes):
            js = np.nonzero(ok[i])[0]
            if len(js) > k:  # all that reach the k-th best value, so ties are settled by code
                js = js[corr[i, js] >= np.partition(corr[i, js], -k)[-k]]
            for _, b, j in sorted((-corr[i, j], others[j], j) for j in js)[:k]:
                yield a, b, int(n[i, j]), float(corr[i, j])

    def pair_top(pair):
        left, right = pair
        if left.blk > right.blk:
            return
        days_l, days_r = np.frombuffer(left.days, np.int32), np.frombuffer(right.days, np.int32)
        _, at_l, at_r = np.intersect1d(days_l, days_r, assume_unique=True, return_indices=True)
        x = np.frombuffer(left.returns).reshape(len(days_l), -1)[at_l]
        y = np.frombuffer(right.returns).reshape(len(days_r), -1)[at_r]
        mx, my = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
        x, y = np.where(mx > 0, x, 0.0), np.where(my > 0, y, 0.0)
        n = mx.T @ my
        sx, sy = x.T @ my, mx.T @ y  # sums of either series over the shared dates
        sxx, syy, sxy = (x * x).T @ my, mx.T @ (y * y), x.T @ y
        with np.errstate(invalid="ignore", divide="ignore"):
            vx, vy = n * sxx - sx * sx, n * syy - sy * sy
            corr = (n * sxy - sx * sy) / np.sqrt(vx * vy)
        ok = ((n >= min_common) & (vx > 1e-12 * np.maximum(n * sxx, 1e-300))
              & (vy > 1e-12 * np.maximum(n * syy, 1e-300)))
        if left.blk == right.blk:
            np.fill_diagonal(ok, False)
        else:
            yield from best(right.codes, left.codes, corr.T, n.T, ok.T)
        yield from best(left.codes, right.codes, corr, n, ok)

    blocks = keep(return_blocks(returns, block)).rdd
    partial = returns.sparkSession.createDataFrame(blocks.cartesian(blocks).flatMap(pair_top), PAIR_SCHEMA)
    ranked = top_k(partial, ["series_code"], [F.desc("corr"), F.asc("other_code")], k,
                   salt_col="other_code")
    return ranked.select("series_code", "rank", "other_code", "common", "corr")
