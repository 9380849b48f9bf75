"""Daily tick bars maintained from the observation stream.

A tick counts only if it arrives before the start of UTC date dt + 3 days,
so a day's bar is final once arrival time passes that bound.  The stream
keeps a watermark on that bound (`bar_close`), with a delay of three days:
a row of date d' arrives no earlier than d', so once a row with bound
bar_close + 3 days is seen, arrival time has passed bar_close and no
counted tick for that bar can still come (rows arrive in loaded_at order).
Validation runs before the watermark, so rows with dates far outside the
span cannot advance it.

Two stateful aggregations run in append mode: repeats of one
(series, obs_ts) collapse to the latest arrival, then ticks reduce to the
day's open, high, low, close and count.  Each bar is emitted once, when the
watermark passes its bound, to a Parquet sink whose commit log makes the
output exactly-once across restarts.  When the input ends, bars still open
(bound after the final watermark) are closed from the same validated rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.values import utc_date

from seriesflow.config import SPAN_END, SPAN_START
from seriesflow.operators import cleaning, ticks
from seriesflow.sources.tables import read_table
from seriesflow.streaming.observations import observation_stream

COUNT_DAYS = 3  # ticks count until the start of dt + 3 days
BAR_COLUMNS = ["series_code", "dt", "open", "high", "low", "close", "ticks"]


def counted_ticks(rows: DataFrame, loads: DataFrame, catalog: DataFrame,
                  span_start: _dt.date = SPAN_START, span_end: _dt.date = SPAN_END) -> DataFrame:
    """Accepted intraday rows of complete loads that arrived in time."""
    judged = cleaning.judge_rows(cleaning.complete_load_rows(rows, loads), catalog,
                                 span_start, span_end)
    accepted = cleaning.accepted_rows(judged, "intraday")
    bar_close = F.to_timestamp(F.date_add("dt", COUNT_DAYS))
    return (accepted.withColumn("bar_close", bar_close)
            .filter(F.col("loaded_at") < F.col("bar_close")))


def _bars(counted: DataFrame) -> DataFrame:
    distinct = (counted.groupBy("code", "obs_ts", "dt", "bar_close")
                .agg(F.max(F.struct("loaded_at", "num")).alias("w"))
                .select("code", "obs_ts", "dt", "bar_close", F.col("w.num").alias("value")))
    return (distinct.groupBy("code", "dt", "bar_close").agg(
        F.min(F.struct("obs_ts", "value")).alias("first"),
        F.max(F.struct("obs_ts", "value")).alias("last"),
        F.max("value").alias("high"), F.min("value").alias("low"),
        F.count(F.lit(1)).alias("ticks"))
        .select(F.col("code").alias("series_code"), "dt", F.col("first.value").alias("open"),
                "high", "low", F.col("last.value").alias("close"), "ticks", "bar_close"))


class TickBarStream:
    """Streaming daily bars under `root` (sink, checkpoint)."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root.rstrip("/")

    def run(self, source: str, base_path: str | None = None,
            max_files_per_trigger: int | None = None) -> None:
        stream = observation_stream(self.spark, source, base_path, max_files_per_trigger)
        counted = counted_ticks(stream, read_table(self.spark, self.data_dir, "loads"),
                                read_table(self.spark, self.data_dir, "series_catalog"))
        bars = _bars(counted.withWatermark("bar_close", f"{COUNT_DAYS} days"))
        query = (bars.writeStream.outputMode("append").format("parquet")
                 .option("path", f"{self.root}/bars")
                 .option("checkpointLocation", f"{self.root}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def emitted(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/bars")
        except AnalysisException:  # no bar has been emitted yet
            return self.spark.createDataFrame(
                [], "series_code string, dt date, open double, high double, low double, "
                    "close double, ticks bigint, bar_close timestamp")

    def final_bars(self, source_rows: DataFrame) -> DataFrame:
        """Emitted bars plus the bars still open at the end of input.

        Open bars are those not yet emitted; they are closed from the
        validated rows of their dates only (dates after the last emitted
        bar's bound minus the counting window), so the whole history is
        not recomputed.
        """
        done = self.emitted()
        last = done.agg(F.max("dt").alias("m")).first()["m"]
        rows = source_rows
        if last is not None:
            rows = rows.filter(utc_date(F.col("obs_ts")) > F.lit(last))
        counted = counted_ticks(rows, read_table(self.spark, self.data_dir, "loads"),
                                read_table(self.spark, self.data_dir, "series_catalog"))
        tail = ticks.daily_bars(ticks.distinct_ticks(counted)).join(
            done.select("series_code", "dt"), ["series_code", "dt"], "left_anti")
        return done.select(*BAR_COLUMNS).unionByName(tail.select(*BAR_COLUMNS))


# Reference SQL: bars of accepted ticks that arrived before dt + 3 days.
TICK_DAILY_BARS_STREAM_SQL = ticks.TICK_DAILY_BARS_SQL.replace(
    "  FROM accepted GROUP BY code, obs_ts",
    "  FROM accepted WHERE timezone('UTC', loaded_at) < CAST(dt + 3 AS TIMESTAMP)\n"
    "  GROUP BY code, obs_ts")
