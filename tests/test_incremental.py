"""The daily run applied run by run (physical upserts into the versioned
store) against the one-pass backfill, plus the daily run's laws: a rerun
changes nothing, an empty date changes nothing, and a run stopped between
layers and restarted reaches the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata import enrolments as E
from strata.operators.cleaning import NullConstraintError
from strata.operators.dedupe import RepeatedKeyError
from strata.operators.measures import evaluate, headline_measures
from strata.plans.backfill import Backfill
from strata.plans.incremental import DailyRun, Locations, calendar_runs, replay
from strata.sources.drop_folder import window_date
from strata.sources.tables import InputTables

from conftest import rows_of

TABLES = (E.BRONZE, E.SILVER, E.DIM_STUDENT, E.DIM_COURSE, E.FACT)
# A first stretch of the calendar, a rerun of a date and the late backfill of an early date.
SAMPLE_RUNS = (7001, 7002, 7003, 7004, 7005, 7006, 7010, 7011, 7013, 7014, 7022)


@pytest.fixture(scope="module")
def replayed(spark, small_dir):
    tables = InputTables(spark, small_dir)
    files, lines = tables.drop_folder()
    runs = tables.run_calendar().where(F.col("run_id").isin(list(SAMPLE_RUNS)))
    pipeline = DailyRun(spark, files, lines, Locations(tempfile.mkdtemp(prefix="strata-replay-")))
    replay(pipeline, calendar_runs(runs))
    return pipeline, Backfill(files, lines, runs)


def test_tables_match_backfill(replayed):
    pipeline, backfill = replayed
    expected = {
        E.BRONZE: backfill.bronze(), E.SILVER: backfill.silver(), E.DIM_STUDENT: backfill.dim_student(),
        E.DIM_COURSE: backfill.dim_course(), E.FACT: backfill.fact(),
    }
    for name in TABLES:
        got = pipeline.store.read(name)
        assert got.columns == expected[name].columns, name
        assert rows_of(got) == rows_of(expected[name]), name


def test_merge_counts_match_backfill(replayed):
    pipeline, backfill = replayed
    cols = ["run_id", "run_date", "table_name", "rows_inserted", "rows_updated", "rows_deleted",
            "rows_affected", "total_rows"]
    assert rows_of(pipeline.run_log().select(*cols)) == rows_of(backfill.merge_log().select(*cols))


def test_measures_after_each_run_match_backfill(replayed, spark):
    pipeline, backfill = replayed
    log = pipeline.run_log().where(F.col("table_name") == E.FACT).select("run_id", "run_date", "version").collect()
    per_run = None
    for row in log:
        fact = pipeline.store.read(E.FACT, row["version"])
        part = evaluate(fact, headline_measures()).select(
            F.lit(row["run_id"]).cast("bigint").alias("run_id"), F.lit(row["run_date"]).alias("run_date"), "*"
        )
        per_run = part if per_run is None else per_run.unionByName(part)
    got, want = rows_of(backfill.kpi_by_run()), rows_of(per_run)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        for a, b in zip(g[4:], w[4:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def _snapshot(pipeline):
    return {name: rows_of(pipeline.store.read(name)) for name in TABLES}


def test_rerun_and_empty_date_change_nothing(replayed):
    pipeline, _ = replayed
    before = _snapshot(pipeline)
    # The last sample run was the backfill of 2026-09-05; run that date again.
    log = pipeline.run("2026-09-05", 9001)
    assert all(entry["rows_inserted"] == 0 for entry in log)
    assert _snapshot(pipeline) == before
    versions = {name: pipeline.store.versions(name) for name in TABLES}
    empty = pipeline.run("2026-09-13", 9002)
    assert all(entry["rows_affected"] == 0 for entry in empty)
    assert _snapshot(pipeline) == before
    assert {name: pipeline.store.versions(name) for name in TABLES} == versions


def test_a_run_writes_its_own_rows_only(replayed):
    pipeline, _ = replayed
    for name in TABLES:
        latest = pipeline.store.latest(name)
        affected = pipeline.run_log().where((F.col("table_name") == name) & (F.col("version") == latest.version))
        written = pipeline.store.read_write(name, latest.version).count()
        assert written == affected.agg(F.max("rows_affected")).first()[0]
        assert written < pipeline.store.rows(latest)


def test_folding_keeps_rows_and_later_runs_continue(replayed):
    pipeline, _ = replayed
    before = _snapshot(pipeline)
    for name in TABLES:
        assert len(pipeline.store.fold(name).info["folders"]) == 1
    assert _snapshot(pipeline) == before
    pipeline.run("2026-09-05", 9003)
    assert _snapshot(pipeline) == before


def test_restart_after_failure_between_layers(spark, small_dir, replayed):
    done, _ = replayed
    tables = InputTables(spark, small_dir)
    files, lines = tables.drop_folder()
    runs = tables.run_calendar().where(F.col("run_id").isin(list(SAMPLE_RUNS)))
    pipeline = DailyRun(spark, files, lines, Locations(tempfile.mkdtemp(prefix="strata-restart-")))
    ordered = calendar_runs(runs)
    replay(pipeline, ordered[:-1])
    run_id, run_date = ordered[-1]
    # The last run stops after Bronze, then the whole run starts again.
    pipeline.land(run_date, run_id)
    pipeline.bronze(run_date)
    pipeline.run(run_date, run_id)
    assert _snapshot(pipeline) == _snapshot(done)


def test_upsert_refuses_repeated_keys(spark, replayed):
    pipeline, _ = replayed
    source = pipeline.store.read(E.DIM_COURSE).limit(1)
    folder = f"{pipeline.locations.tables}/{E.DIM_COURSE}"
    before = sorted(os.listdir(folder))
    with pytest.raises(RepeatedKeyError):
        pipeline.upsert(E.DIM_COURSE, E.dim_course_schema(), source.unionByName(source), E.COURSE_KEY)
    assert sorted(os.listdir(folder)) == before


def test_logs_record_landed_lines_and_rejected_rows(replayed, spark, small_dir):
    pipeline, backfill = replayed
    # Each run logs the lines it landed per file; a run's total is its date's Landing.
    landed = pipeline.landing_log().groupBy("run_id", "run_date").agg(F.sum("lines").alias("n")).collect()
    per_date = backfill.landing().groupBy(F.col("processing_date").cast("date").alias("run_date")).count()
    want = {r["run_date"]: r["count"] for r in per_date.collect()}
    assert landed and all(r["n"] == want[r["run_date"]] for r in landed)
    quarantined = pipeline.quarantine().select("run_id", "Student_ID", "Course_ID", "reason").distinct()
    assert quarantined.count() > 0
    assert set(r["reason"] for r in quarantined.collect()) <= {"missing_field", "bad_date_order"}


def test_publish_refuses_nulls_in_required_columns(replayed):
    pipeline, _ = replayed
    before = pipeline.store.latest(E.FACT)
    bad = pipeline.store.read(E.FACT).limit(1).withColumn("Status", F.lit(None).cast("string"))
    with pytest.raises(NullConstraintError):
        pipeline.upsert(E.FACT, E.fact_schema(), bad, E.KEY, required=("Status",))
    assert pipeline.store.latest(E.FACT).version == before.version


def test_layers_are_queryable_by_name(replayed, spark):
    pipeline, _ = replayed
    views = pipeline.store.register_views(TABLES, prefix="layer_")
    assert views == [f"layer_{t}" for t in TABLES]
    got = spark.sql(
        "SELECT count(*) AS n FROM layer_fact_student_performance f "
        "JOIN layer_dim_student d ON f.Student_ID = d.Student_ID"
    ).first()["n"]
    assert got == pipeline.store.read(E.FACT).count()
