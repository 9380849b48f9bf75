"""Keep every price series' crossover position for its next date current from a stream of observation files.

Built on the streaming upsert: after each micro-batch the signals of the series it
touched are worked out again from their clean dates, so late and revised values
count however late they come.  A restart goes on from the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.signals import latest_signals
from seriesflow.sources.tables import read_table
from seriesflow.streaming.observations import ObservationUpsertStream


class SignalStream(ObservationUpsertStream):
    """Streaming upsert whose per-series result is the table of latest signals."""

    derived_name = "series_signals"
    derived_schema = "series_code string, config_id bigint, dt date, sma_short double, sma_long double, position int"

    def derive(self, clean: DataFrame) -> DataFrame:
        prices = self._catalog().where("kind = 'price'").select("series_code")
        rows = clean.join(prices, "series_code", "left_semi").select("series_code", "dt", F.col("value").alias("price"))
        return latest_signals(rows, read_table(self.spark, self.data_dir, "sma_configs"))
