"""Work that must not grow faster than the tables: sorts, written rows, parts and repeated reading."""

from __future__ import annotations

import contextlib
import io
import threading

import pytest

from seriesflow import jobs
from seriesflow.operators import cleaning, common
from seriesflow.plans import keyed
from seriesflow.plans.stages import side_by_side
from seriesflow.plans.study import Study


def plan_of(frame) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        frame.explain()
    return printed.getvalue()


def test_rows_of_loads_are_sorted_once(spark):
    schema = "code string, dt date, load_id long, loaded_at timestamp, num double"
    rows = spark.createDataFrame([], schema)
    for winners in (keyed.unit_winners(rows), keyed.unit_winners(rows, ("load_id",)), keyed.compact(rows)):
        plan = plan_of(winners)
        assert plan.count(" Sort [") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_parts_to_sort_do_not_grow_with_the_table(spark, tiny_dir, tmp_path, monkeypatch):
    study = Study(spark, tiny_dir, work_dir=str(tmp_path))
    raw, parts = study.raw.observations.count(), 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(common, "ROWS_TO_SORT", -(-raw // parts))
    study.clean()
    written = {file.name.split("-")[1] for file in tmp_path.rglob("clean_observations/year=*/*.parquet")}
    assert len(written) > parts / 2


def test_parts_to_sort_are_not_joined_into_larger_ones(spark, tiny_dir, tmp_path, monkeypatch):
    study = Study(spark, tiny_dir, work_dir=str(tmp_path))
    monkeypatch.setattr(common, "ROWS_TO_SORT", -(-study.raw.observations.count() // 6))
    study.clean()
    written = {file.name.split("-")[1] for file in tmp_path.rglob("clean_observations/year=*/*.parquet")}
    assert len(written) >= 6


def test_values_are_read_once(spark, tiny_dir):
    raw = Study(spark, tiny_dir).raw
    accepted = cleaning.accepted_rows(cleaning.judge_rows(raw.observations, raw.catalog))
    assert plan_of(accepted.select("code", "dt", "num")).count("RLIKE") == 1


def test_back_test_rows_are_written_by_setting_and_well_compressed(spark, tiny_dir, tmp_path):
    rows = Study(spark, tiny_dir, work_dir=str(tmp_path)).universe_sma_curves()
    files = [*tmp_path.rglob("universe_sma_curves/config_id=*/*.parquet")]
    assert rows.count() and files and all(file.name.endswith(".zstd.parquet") for file in files)


def test_builds_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=30)  # passes only if two are there
    assert side_by_side(spark, [lambda i=i: (both.wait(), i)[1] for i in range(2)]) == [0, 1]


def test_back_tests_run_in_parts_of_a_bounded_size(spark, tiny_dir, monkeypatch):
    study = Study(spark, tiny_dir)
    monkeypatch.setattr(common, "ROWS_PER_PART", 1000)
    expected = -(-study.clean().count() // 1000)
    assert expected > 8 and study.universe_sma_rows().rdd.getNumPartitions() == expected


@pytest.mark.parametrize("job", [jobs.universe_lag_features, jobs.universe_scaler_stats, jobs.universe_cross_asset_forecast])
def test_rows_read_once_are_not_written(spark, tiny_dir, tmp_path, job):
    spark.conf.set("seriesflow.workDir", str(tmp_path))
    try:
        assert job(spark, tiny_dir).count() > 0
    finally:
        spark.conf.unset("seriesflow.workDir")
    written = {path.parent.name for path in tmp_path.rglob("_SUCCESS")}
    assert not written & {"universe_returns", "universe_features", "cross_asset_rows"}
