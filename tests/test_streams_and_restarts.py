"""Streams over a landing folder of files, stopped and restarted."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from seriesflow.operators import cleaning, signals, universe
from seriesflow.plans.incremental import IncrementalUpsert
from seriesflow.sources.tables import RawTables
from seriesflow.streaming import ticks as stream_ticks
from seriesflow.streaming.observations import ObservationUpsertStream
from seriesflow.streaming.signals import SignalStream
from seriesflow.streaming.ticks import TickBarStream
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def arrival_files(spark, tiny_dir):
    """The observations split into six files in arrival order."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    obs = RawTables.read(spark, tiny_dir).observations
    (obs.repartitionByRange(6, "loaded_at").sortWithinPartitions("loaded_at")
     .write.mode("overwrite").parquet(f"{folder}/all"))
    files = sorted(p for p in os.listdir(f"{folder}/all") if p.endswith(".parquet"))
    return folder, files


def _land(folder, files, landing):
    """Copy files into the landing folder with increasing arrival times.

    The file source takes files in modification-time order, so each file
    gets a time one second after the previous one, as files landing one
    after another would.
    """
    for name in files:
        target = f"{landing}/{name}"
        shutil.copy(f"{folder}/all/{name}", target)
        stamp = 1_600_000_000 + int(name.split("-")[1].split(".")[0]) * 10
        os.utime(target, (stamp, stamp))


def test_stream_upsert_survives_restart(spark, tiny_dir, arrival_files):
    folder, files = arrival_files
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    _land(folder, files[:3], landing)
    first = ObservationUpsertStream(spark, tiny_dir, root, returns=True)
    first.run(landing, max_files_per_trigger=1)
    _land(folder, files[3:], landing)
    again = ObservationUpsertStream(spark, tiny_dir, root, returns=True)
    again.run(landing, max_files_per_trigger=1)
    again.run(landing, max_files_per_trigger=1)  # nothing new: no change
    batches = again.changes().select("batch_id").distinct().count()
    assert batches == len(files)
    assert_same(again.table(), duck(tiny_dir, cleaning.CLEAN_OBSERVATIONS_SQL))
    assert_same(again.quarantined(), duck(tiny_dir, cleaning.OBSERVATION_QUARANTINE_SQL))
    assert_same(again.returns_table(), duck(tiny_dir, universe.UNIVERSE_RETURNS_SQL), rel=1e-9)


def test_returns_follow_a_load_that_completes_after_its_rows(spark, tiny_dir, arrival_files, monkeypatch):
    folder, files = arrival_files
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    loads = RawTables.read(spark, tiny_dir).loads
    late = loads.filter("status = 'complete'").orderBy("started_at").first()["load_id"]
    _land(folder, files, landing)
    early = ObservationUpsertStream(spark, tiny_dir, root, returns=True)
    monkeypatch.setattr(early, "_loads", lambda: loads.withColumn(
        "status", F.when(F.col("load_id") == late, "running").otherwise(F.col("status"))))
    early.run(landing, max_files_per_trigger=3)
    expected = duck(tiny_dir, universe.UNIVERSE_RETURNS_SQL)
    assert early.returns_table().count() < len(expected)
    again = ObservationUpsertStream(spark, tiny_dir, root, returns=True)
    again.run(landing)
    assert_same(again.returns_table(), expected, rel=1e-9)


def test_the_date_span_reaches_the_scan(spark, tiny_dir, capsys):
    raw = RawTables.read(spark, tiny_dir)
    clean = cleaning.clean_observations(raw.observations, raw.loads, raw.catalog)
    clean.explain("formatted")
    assert "GreaterThanOrEqual(obs_ts,2009-01-01 00:00:00.0)" in capsys.readouterr().out


def test_tick_bar_stream_emits_final_bars_once(spark, tiny_dir, arrival_files):
    folder, files = arrival_files
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="ticks-")
    _land(folder, files[:4], landing)
    TickBarStream(spark, tiny_dir, root).run(landing, max_files_per_trigger=1)
    _land(folder, files[4:], landing)
    job = TickBarStream(spark, tiny_dir, root)
    job.run(landing, max_files_per_trigger=1)
    emitted = job.emitted()
    assert emitted.count() == emitted.select("series_code", "dt").distinct().count()
    bars = job.final_bars(RawTables.read(spark, tiny_dir).observations)
    assert_same(bars, duck(tiny_dir, stream_ticks.TICK_DAILY_BARS_STREAM_SQL), rel=1e-12)


def test_incremental_upsert_resumes_and_reapplying_is_a_no_op(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="incremental-")
    raw = RawTables.read(spark, tiny_dir)
    job = IncrementalUpsert(spark, raw, root)
    assert job.apply_next(1) == 1
    resumed = IncrementalUpsert(spark, raw, root)
    table = resumed.run(max_loads=2)
    expected = duck(tiny_dir, cleaning.CLEAN_OBSERVATIONS_SQL)
    assert_same(table, expected)
    applied = resumed.applied().select("load_id").collect()
    assert len(applied) == raw.loads.filter("status = 'complete'").count()
    # Re-applying a load rewrites only its own partition and changes nothing.
    first = raw.loads.orderBy("started_at", "load_id").first()["load_id"]
    rows = raw.observations.filter(F.col("load_id") == first)
    from seriesflow.plans import keyed
    judged = cleaning.judge_rows(rows, raw.catalog)
    keyed.write_partitions(keyed.unit_winners(cleaning.accepted_rows(judged)),
                           resumed.changes_path, "load_id")
    assert_same(resumed.compact().select(*cleaning.CLEAN_COLUMNS), expected)


def test_the_table_is_written_once_for_all_runs(spark, tiny_dir):
    job = IncrementalUpsert(spark, RawTables.read(spark, tiny_dir), tempfile.mkdtemp(prefix="incremental-"))
    written, compact = [], job.compact
    job.compact = lambda: written.append(1) or compact()
    assert job.run(max_loads=1).count() > 0
    assert job.applied().count() > 1 and len(written) == 1


def test_a_stop_before_recording_and_a_late_completion_lose_nothing(spark, tiny_dir, monkeypatch):
    raw = RawTables.read(spark, tiny_dir)
    late = raw.loads.filter("status = 'complete'").orderBy("started_at").first()["load_id"]
    before = RawTables(**{**vars(raw), "loads": raw.loads.withColumn(
        "status", F.when(F.col("load_id") == late, "running").otherwise(F.col("status")))})
    root = tempfile.mkdtemp(prefix="incremental-")
    stopped = IncrementalUpsert(spark, before, root)
    monkeypatch.setattr(stopped, "compact", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stopped.run()
    IncrementalUpsert(spark, before, root).run()
    assert_same(IncrementalUpsert(spark, raw, root).run(), duck(tiny_dir, cleaning.CLEAN_OBSERVATIONS_SQL))


def test_signals_follow_late_files_and_restarts(spark, tiny_dir, arrival_files):
    folder, files = arrival_files
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="signals-")
    _land(folder, files[:3], landing)
    early = SignalStream(spark, tiny_dir, root, returns=True)
    early.run(landing, max_files_per_trigger=1)
    before = {(r.series_code, r.config_id): r.dt for r in early.derived_table().collect()}
    _land(folder, files[3:], landing)
    again = SignalStream(spark, tiny_dir, root, returns=True)
    again.run(landing, max_files_per_trigger=2)
    assert_same(again.derived_table(), duck(tiny_dir, signals.LATEST_SIGNALS_SQL))
    assert any(r.dt > before.get((r.series_code, r.config_id), r.dt) for r in again.derived_table().collect())


def test_withdrawn_loads_stay_out_and_runners_up_return(spark, odd_dir, monkeypatch):
    raw = RawTables.read(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="withdrawal-")
    job = IncrementalUpsert(spark, raw, root)
    ids = [r.load_id for r in raw.loads.filter("status = 'complete'").orderBy("started_at", "load_id").collect()]
    before = {(r.series_code, r.dt): r for r in job.run().collect()}

    def without(loads):
        listed = ", ".join(map(str, loads))
        return duck(odd_dir, cleaning.CLEAN_OBSERVATIONS_SQL.replace(
            "status = 'complete'", f"status = 'complete' AND load_id NOT IN ({listed})"))

    stopped = IncrementalUpsert(spark, raw, root)
    monkeypatch.setattr(stopped, "table_path", lambda version: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stopped.withdraw(ids[:1])
    assert {(r.series_code, r.dt): r for r in job.table().collect()} == before
    report = job.withdraw(ids[-1:]).collect()
    assert_same(job.table(), without(ids[-1:]))
    assert {(r.series_code, r.dt) for r in report} == {key for key, r in before.items() if r.load_id == ids[-1]}
    assert sorted(map(str, IncrementalUpsert(spark, raw, root).withdraw(ids[-1:]).collect())) == sorted(map(str, report))
    # A second withdrawal may take back a row that replaced one of the first, and later runs apply neither load.
    job.withdraw([ids[0], ids[-1]])
    assert_same(job.run(), without([ids[0], ids[-1]]))
    assert_same(job.compact().select(*cleaning.CLEAN_COLUMNS), without([ids[0], ids[-1]]))
