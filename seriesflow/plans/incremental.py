"""Apply loads one by one to the keyed clean-observation table.

Loads are taken in order of started_at, then load_id.  A run picks the next
complete loads (at most `max_loads` of them), validates their rows, upserts
the winners into the change table and quarantines the rejected rows (one
partition per load in each).  Only then are the loads recorded as applied,
together with the version of the keyed table that will have them.  After the last
run the changes are compacted into that version, once for all runs, and readers
take the last version recorded as published.  What stops anywhere is taken up on
restart: unrecorded loads are applied again, which changes nothing, and an
unpublished version is written.  A load that is not complete stays pending until it is.

Faulty loads can be withdrawn.  The change table keeps every load's own winner of a
series date, so the runner-up takes the place of a withdrawn row; other dates keep
their rows.  Withdrawn loads are recorded, and no later run applies them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.config import SPAN_END, SPAN_START
from seriesflow.operators import cleaning
from seriesflow.plans import keyed
from seriesflow.sources.tables import RawTables

APPLIED_SCHEMA = "load_id bigint, started_at timestamp, version bigint, applied_at timestamp"
PUBLISHED_SCHEMA = "version bigint"
MIN_LOADS = 64  # of a run, unless a limit is given
MAX_RUNS = 8  # each reads the observations once
WITHDRAWN_SCHEMA = "load_id bigint, version bigint"
REPLACED_SCHEMA = ("series_code string, dt date, old_load_id bigint, old_value double, new_load_id bigint, "
                   "new_value double, new_loaded_at timestamp, version bigint")


class IncrementalUpsert:
    """State of the load-by-load upsert under `root` (shared storage)."""

    def __init__(self, spark: SparkSession, raw: RawTables, root: str,
                 span_start: _dt.date = SPAN_START, span_end: _dt.date = SPAN_END):
        self.spark = spark
        self.raw = raw
        self.root = root.rstrip("/")
        self.span = (span_start, span_end)

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def applied_path(self) -> str:
        return f"{self.root}/applied_loads"

    def table_path(self, version: int) -> str:
        return f"{self.root}/table/version-{version}"

    def version(self) -> int:
        """The last published version of the table; 0 before the first."""
        published = keyed.read_or_empty(self.spark, f"{self.root}/published_versions", PUBLISHED_SCHEMA)
        return self._last(published.unionByName(self.withdrawn().select("version")))

    @staticmethod
    def _last(versions: DataFrame) -> int:
        return versions.agg(F.max("version")).first()[0] or 0

    def publish(self) -> None:
        """Write the version that has all applied loads, unless it is there."""
        version = self._last(self.applied())
        if version > self.version():
            self.compact().write.mode("overwrite").parquet(self.table_path(version))
            self.spark.createDataFrame([(version,)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(
                f"{self.root}/published_versions")

    def applied(self) -> DataFrame:
        return keyed.read_or_empty(self.spark, self.applied_path, APPLIED_SCHEMA)

    def withdrawn(self) -> DataFrame:
        """Loads that were taken back, with the version of the table that first lacks them."""
        return keyed.read_or_empty(self.spark, f"{self.root}/withdrawn_loads", WITHDRAWN_SCHEMA)

    def pending(self, limit: int | None = None) -> list:
        """The next `limit` (or all) complete loads not yet applied, in application order."""
        done = self.applied().select("load_id").unionByName(self.withdrawn().select("load_id"))
        rows = (self.raw.loads.filter(F.col("status") == "complete").join(done, "load_id", "left_anti")
                .orderBy("started_at", "load_id").select("load_id", "started_at"))
        return (rows if limit is None else rows.limit(limit)).collect()

    def apply_next(self, max_loads: int = 16, publish: bool = True) -> int:
        """Apply up to `max_loads` pending loads; returns how many were applied."""
        batch = self.pending(max_loads)
        if not batch:
            return 0
        rows = self.raw.observations.filter(F.col("load_id").isin([r["load_id"] for r in batch]))
        judged = cleaning.judge_rows(rows, self.raw.catalog, *self.span).cache()
        # Dealt by load, each load is one file.
        winners = keyed.unit_winners(cleaning.accepted_rows(judged), ("load_id",))
        keyed.write_partitions(winners, self.changes_path, "load_id")
        keyed.write_partitions(cleaning.quarantine(judged).repartition("load_id"), self.quarantine_path, "load_id")
        judged.unpersist()
        version = self.version() + 1
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        log = self.spark.createDataFrame(
            [(r["load_id"], r["started_at"], version, now) for r in batch], APPLIED_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self.applied_path)
        if publish:
            self.publish()
        return len(batch)

    def compact(self) -> DataFrame:
        """The keyed table that all changes so far give."""
        return keyed.compact(self.changes())

    def changes(self) -> DataFrame:
        """Each applied load's own winner per series date, without withdrawn loads."""
        changes = keyed.read_or_empty(
            self.spark, self.changes_path,
            "code string, dt date, loaded_at timestamp, num double, load_id bigint")
        return changes.join(self.withdrawn(), "load_id", "left_anti")

    def withdraw(self, load_ids: list[int]) -> DataFrame:
        """Take loads back out of the table, and report each series date whose row came from one of them.

        The report has the old row's load and value, and those of the row that took
        its place, NULL if the date is gone.  Loads withdrawn before are not
        withdrawn again; their part of the report is as it was.
        """
        self.publish()
        done = {row.load_id for row in self.withdrawn().where(F.col("load_id").isin(load_ids)).collect()}
        faulty = sorted(set(load_ids) - done)
        if faulty:
            self._withdraw(faulty)
        recorded = self.withdrawn().where(F.col("load_id").isin(load_ids)).withColumnRenamed("load_id", "old_load_id")
        return self._replaced().join(F.broadcast(recorded), ["old_load_id", "version"], "left_semi").select(
            "series_code", "dt", "old_load_id", "old_value", "new_load_id", "new_value")

    def _replaced(self) -> DataFrame:
        return keyed.read_or_empty(self.spark, f"{self.root}/replaced_rows", REPLACED_SCHEMA)

    def _withdraw(self, faulty: list[int]) -> None:
        """Write the replaced rows and the next version of the table; recording the loads makes both count."""
        version, from_faulty = self.version() + 1, F.col("load_id").isin(faulty)
        table = self.table()
        old = table.where(from_faulty).select(
            "series_code", "dt", F.col("load_id").alias("old_load_id"), F.col("value").alias("old_value"))
        others = self.changes().where(~from_faulty).withColumn("series_code", F.col("code")).join(
            old, ["series_code", "dt"], "left_semi")
        new = keyed.compact(others).select(
            "series_code", "dt", F.col("load_id").alias("new_load_id"), F.col("value").alias("new_value"),
            F.col("loaded_at").alias("new_loaded_at"))
        replaced = old.join(new, ["series_code", "dt"], "left").withColumn("version", F.lit(version).cast("bigint"))
        keyed.write_partitions(replaced, f"{self.root}/replaced_rows", "version")
        runners_up = self._replaced().where((F.col("version") == version) & F.col("new_load_id").isNotNull()).select(
            "series_code", "dt", F.col("new_value").alias("value"), F.col("new_load_id").alias("load_id"),
            F.col("new_loaded_at").alias("loaded_at"))
        table.where(~from_faulty).unionByName(runners_up).write.mode("overwrite").parquet(self.table_path(version))
        self.spark.createDataFrame([(load, version) for load in faulty], WITHDRAWN_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/withdrawn_loads")

    def table(self) -> DataFrame:
        return keyed.read_or_empty(
            self.spark, self.table_path(self.version()),
            "series_code string, dt date, value double, load_id bigint, loaded_at timestamp"
        ).select(*cleaning.CLEAN_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).select(*cleaning.RAW_COLUMNS, "reason")

    def run(self, max_loads: int | None = None, max_runs: int | None = None) -> DataFrame:
        """Apply pending loads run after run until none is left (or max_runs), then publish the table.

        By default a run takes an eighth of the pending loads, and at least 64.  So the
        observations are read a fixed number of times, however many loads there are.
        """
        if max_loads is None:
            max_loads = max(MIN_LOADS, -(-len(self.pending()) // MAX_RUNS))
        runs = 0
        while max_runs is None or runs < max_runs:
            if self.apply_next(max_loads, publish=False) == 0:
                break
            runs += 1
        self.publish()
        return self.table()


LAST_LOAD_WITHDRAWN_SQL = "WITH" + cleaning.JUDGED_CTE + """,
faulty AS (
  SELECT load_id FROM loads WHERE status = 'complete' ORDER BY started_at DESC, load_id DESC LIMIT 1
),
others AS (
  SELECT code, dt, load_id, num FROM accepted WHERE load_id NOT IN (SELECT load_id FROM faulty)
  QUALIFY row_number() OVER (PARTITION BY code, dt ORDER BY loaded_at DESC, load_id DESC, num DESC) = 1
)
SELECT c.series_code, c.dt, c.load_id AS old_load_id, c.value AS old_value, o.load_id AS new_load_id, o.num AS new_value
FROM clean c LEFT JOIN others o ON o.code = c.series_code AND o.dt = c.dt
WHERE c.load_id IN (SELECT load_id FROM faulty)"""
