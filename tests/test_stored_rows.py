"""Rows chosen by narrow columns from a table written once."""

import datetime as dt
import glob
import re

from pyspark.sql import functions as F

from strata import enrolments as E
from strata import jobs
from strata.plans.backfill import Backfill
from strata.sources.stored_rows import ROW_ID, StoredRows


def test_only_the_named_rows_come_back(spark):
    stored = StoredRows(spark.range(0, 100_000, 1, 2).select("id", F.col("id").cast("string").alias("text")))
    wanted = "id % 7 = 0 OR id IN (32767, 32768, 99999)"
    chosen = stored.rows.where(wanted).select(*ROW_ID)
    for shared in (True, False):
        stored.shared = shared
        found = stored.only(chosen.unionAll(chosen))
        assert found.columns == ["id", "text"]
        assert sorted(r.id for r in found.collect()) == [r.id for r in spark.range(100_000).where(wanted).collect()]


def test_keys_are_shuffled_once_for_bronze_and_silver(spark, capsys):
    """Made-up extracts of three days; the first day runs again last."""
    header = ",".join(E.RAW_COLUMNS)
    files = spark.createDataFrame(
        [(day, f"raw/{day}.csv", dt.datetime(2026, 9, day, 12), header, 1) for day in (1, 2, 3)],
        "file_id long, file_path string, modified_at timestamp_ntz, header string, byte_size long")

    def line(day, number, student, started):
        fields = {"Student_ID": student, "Course_ID": "C1", "Name": f"day {day}", E.ENROLLMENT_DATE: started}
        return (day, number, *[fields.get(c) for c in E.RAW_COLUMNS])

    lines = spark.createDataFrame([
        line(1, 1, "again", "9/1/2026"), line(2, 1, "again", "9/1/2026"),
        # The later row of this one lacks its date, so Silver keeps the earlier.
        line(2, 2, "invalid", "9/1/2026"), line(3, 1, "invalid", None),
        line(3, 2, None, "9/1/2026"), line(2, 3, None, "9/1/2026"),
    ], "file_id long, line_no int, " + ", ".join(f"{c} string" for c in E.RAW_COLUMNS))
    runs = spark.createDataFrame([(i, dt.date(2026, 9, day)) for i, day in enumerate((1, 2, 3, 1), 1)], "run_id long, run_date date")
    backfill = Backfill(files, lines, runs)
    backfill.versions()
    for table, want in (
        (backfill.bronze(), {("again", "day 1"), ("invalid", "day 3"), (None, "day 3")}),
        (backfill.silver(), {("again", "day 1"), ("invalid", "day 2")}),
    ):
        assert {(r.Student_ID, r.Name) for r in table.collect()} == want and table.count() == len(want)
        capsys.readouterr()
        table.explain("formatted")
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        assert not any("_ID#" in columns for columns in moved)
    counts = {(r.run_id, r.table_name): (r.rows_inserted, r.rows_updated, r.total_rows) for r in backfill.merge_log().collect()}
    assert [counts[i, E.BRONZE] for i in (1, 2, 3, 4)] == [(1, 0, 1), (2, 1, 3), (0, 2, 3), (0, 1, 3)]
    assert [counts[i, E.SILVER] for i in (1, 2, 3, 4)] == [(1, 0, 1), (1, 1, 2), (0, 0, 2), (0, 1, 2)]


def test_tables_are_chosen_without_shuffling_whole_rows(spark, small_dir, capsys):
    backfill = jobs.calendar_backfill(spark, small_dir)
    for table in (backfill.bronze(), backfill.silver(), backfill.dim_student()):
        table.explain("formatted")
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        assert moved and not any("Name#" in columns for columns in moved)


def test_landing_is_written_compressed(spark, small_dir):
    landing = jobs.stored(jobs.calendar_backfill(spark, small_dir), E.BRONZE).locations.landing
    names = glob.glob(f"{landing.removeprefix('file:')}/*/part-*")
    assert names and all(name.endswith(".csv.gz") for name in names)
