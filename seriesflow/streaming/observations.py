"""Keep the clean-observation table (and per-series returns) up to date
from a stream of observation files.

Each micro-batch is validated against the catalog, and its accepted daily
rows are reduced to per-(series, date, load) winners and written to the
change table under the batch's id; rejected rows go to the quarantine
table the same way.  Stream progress lives in the checkpoint folder, and a
replayed batch rewrites only its own partitions, so a stop and restart
neither loses nor double-applies rows.  The keyed table is the compaction
of the changes of complete loads (loads are read when the table is read,
so a load's final status decides), which makes late rows, however late,
update their (series, date).

With `returns=True` every batch is followed by a step that recomputes the
one-step returns of the series it touched (a late or revised value changes its
own return and the next date's).  So are those of series with rows from loads
that have become complete since the last step, and one more step after the
stream catches loads that complete without new rows.  The returns table takes, per
series, the rows of the latest step that touched it.  A series' rows are
bounded by the days of the span, and so is that work per touched series.
Subclasses keep other tables that follow from the clean dates of a series the same
way (see `derive`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.config import SPAN_END, SPAN_START
from seriesflow.operators import cleaning
from seriesflow.operators.universe import universe_returns
from seriesflow.plans import keyed
from seriesflow.sources.tables import OBSERVATIONS_SCHEMA, read_table

CHANGES_SCHEMA = "code string, dt date, load_id bigint, loaded_at timestamp, num double, batch_id bigint"


def observation_stream(spark: SparkSession, source: str, base_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of observation Parquet files under `source` (a folder or glob)."""
    reader = spark.readStream.schema(OBSERVATIONS_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class ObservationUpsertStream:
    """Streaming upsert into the keyed clean table under `root`."""

    derived_name = "series_returns"
    derived_schema = "series_code string, dt date, prev_dt date, value double, prev_value double, ret double"

    def derive(self, clean: DataFrame) -> DataFrame:
        """The rows that follow from the clean rows of some series."""
        return universe_returns(clean, self._catalog())

    def __init__(self, spark: SparkSession, data_dir: str, root: str, returns: bool = False,
                 span_start: _dt.date = SPAN_START, span_end: _dt.date = SPAN_END):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root.rstrip("/")
        self.returns = returns
        self.span = (span_start, span_end)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _loads(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "loads")

    def _complete_loads(self) -> DataFrame:
        return self._loads().filter(F.col("status") == "complete").select("load_id")

    def _catalog(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "series_catalog")

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Validate one micro-batch and write its changes under `batch_id`."""
        judged = cleaning.judge_rows(batch, self._catalog(), *self.span).cache()
        winners = keyed.unit_winners(cleaning.accepted_rows(judged))
        winners = winners.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        keyed.write_partitions(winners, f"{self.root}/changes", "batch_id")
        rejected = cleaning.quarantine(judged).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        keyed.write_partitions(rejected, f"{self.root}/quarantine", "batch_id")
        if self.returns:
            written = self.changes().where(F.col("batch_id") == batch_id)
            self.update_returns(2 * batch_id, written.select(F.col("code").alias("series_code")))
        judged.unpersist()

    def update_returns(self, step: int, touched: DataFrame | None = None) -> None:
        """Recompute what follows from `touched` series and from those that newly complete loads changed.

        The step is recorded last.  One that stopped before that is repeated, or the next takes over its loads.
        """
        done = self.steps().filter(F.col("step") < step)
        seen = keyed.read_or_empty(self.spark, f"{self.root}/completed_loads", "load_id bigint, step bigint").join(
            done, "step", "left_semi")
        completed = self._complete_loads().join(seen, "load_id", "left_anti")
        path = f"{self.root}/completed_loads/step={step}"
        completed.write.mode("overwrite").parquet(path)
        completed = keyed.read_or_empty(self.spark, path, "load_id bigint")
        if touched is None and completed.isEmpty():
            return
        series = self.changes().join(completed, "load_id", "left_semi").select(F.col("code").alias("series_code"))
        series = (series if touched is None else series.unionByName(touched)).distinct()
        derived = self.derive(self.table(series))
        keyed.write_partitions(
            derived.withColumn("step", F.lit(step).cast("bigint")), f"{self.root}/{self.derived_name}", "step")
        self.spark.range(step, step + 1, 1, 1).select(F.col("id").alias("step")).write.mode("append").parquet(
            f"{self.root}/returns_steps")

    def steps(self) -> DataFrame:
        return keyed.read_or_empty(self.spark, f"{self.root}/returns_steps", "step bigint")

    def run(self, source: str, base_path: str | None = None,
            max_files_per_trigger: int | None = None) -> None:
        """Consume everything available now, then stop (resumable)."""
        stream = observation_stream(self.spark, source, base_path, max_files_per_trigger)
        query = (stream.writeStream.foreachBatch(self.handle_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if self.returns:
            batches = self.changes().select((2 * F.col("batch_id")).alias("step"))
            last = batches.unionByName(self.steps()).agg(F.max("step")).first()[0]
            if last is not None:
                self.update_returns(last | 1)  # odd: between the steps of two batches

    def changes(self) -> DataFrame:
        return keyed.read_or_empty(self.spark, f"{self.root}/changes", CHANGES_SCHEMA)

    def table(self, series: DataFrame | None = None) -> DataFrame:
        """Keyed clean table, of all series or those in `series`: winners over changes of complete loads."""
        changes = self.changes().join(self._complete_loads(), "load_id", "left_semi")
        if series is not None:
            changes = changes.join(series, F.col("code") == F.col("series_code"), "left_semi")
        return keyed.compact(changes).select(*cleaning.CLEAN_COLUMNS)

    def quarantined(self) -> DataFrame:
        q = keyed.read_or_empty(
            self.spark, f"{self.root}/quarantine",
            "series_code string, obs_ts timestamp, value string, load_id bigint, "
            "loaded_at timestamp, reason string, batch_id bigint")
        return q.join(self._complete_loads(), "load_id", "left_semi").select(
            *cleaning.RAW_COLUMNS, "reason")

    def derived_table(self) -> DataFrame:
        """Per series, the rows written by the latest step that touched it."""
        rows = keyed.read_or_empty(
            self.spark, f"{self.root}/{self.derived_name}", f"{self.derived_schema}, step bigint")
        latest = rows.groupBy("series_code").agg(F.max("step").alias("step"))
        return rows.join(latest, ["series_code", "step"], "left_semi").drop("step")

    def returns_table(self) -> DataFrame:
        """The one-step returns of every series."""
        return self.derived_table().select("series_code", "dt", "prev_dt", "value", "ret")


def single_file_source(data_dir: str, name: str = "observations") -> tuple[str, str]:
    """(glob, basePath) that streams the one file `<data_dir>/<name>.parquet`."""
    d = data_dir.rstrip("/")
    return f"{d}/{name[:-1]}[{name[-1]}].parquet", d


__all__ = ["ObservationUpsertStream", "observation_stream", "single_file_source", "Window"]
