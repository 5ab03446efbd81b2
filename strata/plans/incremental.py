"""The incremental daily run: one run date through Landing, Bronze, Silver
and Gold, each layer written before the next reads it.

``DailyRun.run(run_date, run_id)`` is the single entry point of a day. It
takes storage locations and the run date. A day writes its own rows only: each
table keeps them in a folder of that date, and readers take every key's latest
row (see ``strata.sources.store``). So a small day is cheap however large the
tables are, and a date without files writes nothing to them.

A run is safe to repeat: Landing and the tables replace what the same date
wrote before, so rerunning a date, or starting again after a failure between
layers, reaches the same tables. Logs and quarantined rows are kept by run, so
repeating a run replaces them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import enrolments as E
from strata.operators.cleaning import check_null_counts, null_count_exprs
from strata.operators.dedupe import RepeatedKeyError, key_profile
from strata.operators.upsert import MergeCounts
from strata.plans import batch
from strata.plans.gate import QUALITY_SCHEMA, QualityGate
from strata.sources import landing as L
from strata.sources.drop_folder import files_in_window, read_csv_folder, with_header_check
from strata.sources.store import Commit, TableStore

RUN_LOG = "run_log"
LANDING_LOG = "landing_log"
REJECTED_FILES = "rejected_files"
QUALITY_LOG = "quality_log"

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_deleted", T.LongType()),
    T.StructField("rows_affected", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("version", T.LongType()),
])

LANDING_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("lines", T.LongType()),
])

REJECTED_FILES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("header", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Fact columns that must never be null when the fact is published.
REQUIRED_FACT_COLUMNS = tuple(c for c in E.FACT_COLUMNS if c in E.REQUIRED_SILVER_COLUMNS)


@dataclass(frozen=True)
class Locations:
    """Where a deployment keeps Landing and its tables."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root.rstrip('/')}/landing"

    @property
    def tables(self) -> str:
        return f"{self.root.rstrip('/')}/tables"


class DailyRun:
    """Runs dates of the enrolment pipeline against one set of locations.

    ``files`` and ``lines`` are the drop folder's manifest and data lines
    (see ``strata.sources.drop_folder``). A ``gate`` measures what was landed
    and may stop a run before Bronze; its findings are logged by run. Runs write
    the tables up to ``until``.
    """

    def __init__(self, spark: SparkSession, files: DataFrame, lines: DataFrame, locations: Locations,
                 gate: QualityGate | None = None, until: str = E.FACT):
        self.spark = spark
        self.files = files
        self.lines = lines
        self.locations = locations
        self.gate = gate
        self.layers = [self.bronze, self.silver, self.gold][:1 + (until != E.BRONZE) + (until not in (E.BRONZE, E.SILVER))]
        self.store = TableStore(spark, locations.tables)

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str, day: dt.date | str, locations: Locations, **options) -> DailyRun:
        """The run of one date over a folder of CSV files, which reads no files
        but those modified on that UTC day."""
        return cls(spark, *read_csv_folder(spark, folder, E.RAW_COLUMNS, day), locations, **options)

    # --- one run ---------------------------------------------------------------------------
    def run(self, run_date: dt.date | str, run_id: int) -> list[dict]:
        """Lands, then upserts Bronze, Silver, dim_student, dim_course and the
        fact for ``run_date``; returns and logs one count row per table.

        Each layer is stored before the next one reads it. What no layer waits
        for (logs, quarantined rows, merge counts) runs as Spark jobs beside
        them and is complete when the run ends."""
        day = dt.date.fromisoformat(str(run_date))
        before = self.current_tables()
        with ThreadPoolExecutor(max_workers=4) as pool:
            beside: list = []
            landed = self.land(day, run_id, pool, beside)
            commits: dict[str, Commit] = {}
            if self.passes(day, run_id, landed):
                for layer in self.layers:
                    for commit in layer(day, run_id, pool, beside):
                        commits[commit.table] = commit
                        beside.append(pool.submit(self._count, before[commit.table], commit))
            counted = {name: counts for name, counts in filter(None, [job.result() for job in beside])}
        log = []
        for name, old in before.items():
            counts = counted.get(name) or MergeCounts(0, 0, 0, self.store.rows(old))
            log.append(self._entry(run_id, day, name, counts, commits.get(name, old).version))
        self.store.note_run(RUN_LOG, run_id, log)
        return log

    def passes(self, day: dt.date, run_id: int, lines: int) -> bool:
        """Whether a date's landed lines may go on to Bronze."""
        if self.gate is not None:
            found = self.gate.measure(self.landed(day), day, lines)
            self.store.note_run(QUALITY_LOG, run_id, [found])
            return lines > 0 and found["passed"]
        return lines > 0

    def has_run(self, run_id: int) -> bool:
        """Whether a run came to its end."""
        return L.path_exists(self.spark, f"{self.locations.tables}/{RUN_LOG}/run_id={int(run_id)}")

    def _count(self, before: Commit, commit: Commit) -> tuple[str, MergeCounts]:
        brought, known = self.store.count_merge(commit.table, before, commit)
        rows = self.store.rows(before) + brought - known
        self.store.note_rows(commit, rows)
        return commit.table, MergeCounts(brought - known, known, 0, rows)

    @staticmethod
    def _entry(run_id: int, day: dt.date, table: str, counts: MergeCounts, version: int) -> dict:
        return {
            "run_id": int(run_id), "run_date": day, "table_name": table,
            "rows_inserted": counts.rows_inserted, "rows_updated": counts.rows_updated,
            "rows_deleted": counts.rows_deleted, "rows_affected": counts.rows_affected,
            "total_rows": counts.total_rows, "version": int(version),
        }

    # --- layers ----------------------------------------------------------------------------
    def land(self, day: dt.date, run_id: int, pool: ThreadPoolExecutor | None = None,
             beside: list | None = None) -> int:
        """Replaces Landing's partition for ``day`` with every line of the
        files modified that UTC day whose header matches the contract; returns
        the number of lines. Logs the lines landed per file, and notes files
        with another header, which land nothing, in the quarantine of files.
        Header-only files add nothing."""
        chosen = with_header_check(files_in_window(self.files, day), E.RAW_COLUMNS)
        ok = chosen.where("header_ok")
        found = chosen.agg(
            F.count(F.lit(1)), F.min(F.when(F.col("header_ok"), F.col("file_id"))),
            F.max(F.when(F.col("header_ok"), F.col("file_id"))), F.count_if("header_ok"),
        ).first()
        versions, first, last, accepted = found
        if versions > accepted:
            rejected = chosen.where(~F.col("header_ok")).select(
                F.lit(day).alias("run_date"), "file_id", "file_path", F.col("modified_at").cast("timestamp"), "header",
                F.when(F.col("header").isNull(), F.lit("no_header")).otherwise(F.lit("header_differs")).alias("reason"),
            )
            _beside(pool, beside, self.store.log_run, REJECTED_FILES, run_id, rejected)
        folder = L.partition_path(self.locations.landing, day)
        if not accepted and not L.path_exists(self.spark, folder):
            return 0
        # The range lets the scan skip lines of other days' files.
        lines = self.lines.where(F.col("file_id").between(F.lit(first), F.lit(last)))
        rows = lines.join(ok.select("file_id", "file_path", "modified_at"), "file_id")
        counted = Observation()
        landing = rows.observe(counted, F.count(F.lit(1)).alias("lines"))
        L.write_landing_date(landing, self.locations.landing, E.RAW_COLUMNS, day)
        per_file = rows.groupBy("file_id", "file_path", "modified_at").agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(day).alias("run_date"), "file_id", "file_path", F.col("modified_at").cast("timestamp"), "lines",
        )
        _beside(pool, beside, self.store.log_run, LANDING_LOG, run_id, per_file)
        return int(counted.get["lines"])

    def landed(self, day: dt.date) -> DataFrame:
        """The lines landed for a date."""
        return L.read_landing_date(self.spark, self.locations.landing, E.RAW_COLUMNS, day)

    def bronze(self, day: dt.date, run_id: int = 0, pool: ThreadPoolExecutor | None = None,
               beside: list | None = None) -> list[Commit]:
        """Upserts one typed row per enrolment key of the date's landed lines."""
        source = batch.bronze_batch(self.landed(day), F.col(L.PARTITION))
        return [self.upsert(E.BRONZE, E.bronze_schema(), source, E.KEY, day=day, unique=True)]

    def silver(self, day: dt.date, run_id: int, pool: ThreadPoolExecutor | None = None,
               beside: list | None = None) -> list[Commit]:
        """Upserts the day's valid Bronze rows into Silver and writes the
        rows validation drops, with their reason, to the quarantine table."""
        changed = self.written(E.BRONZE)
        rejected = batch.rejection_reasons(changed).select(F.lit(day).alias("run_date"), "*")
        _beside(pool, beside, self.store.log_run, E.REJECTED, run_id, rejected)
        # Bronze's rows of a run hold each key once, so Silver's do too.
        source = batch.silver_batch(changed, exact_dedupe=False)
        return [self.upsert(E.SILVER, E.silver_schema(), source, E.KEY, required=E.REQUIRED_SILVER_COLUMNS, day=day,
                            unique=True)]

    def gold(self, day: dt.date, run_id: int = 0, pool: ThreadPoolExecutor | None = None,
             beside: list | None = None) -> list[Commit]:
        """Both dimensions, then the fact, all from the Silver rows that the
        run wrote; the fact is written only after both dimensions stand."""
        changed = self.written(E.SILVER)
        dimensions = [
            (E.DIM_STUDENT, E.dim_student_schema(), batch.dim_student(changed), E.STUDENT_KEY),
            (E.DIM_COURSE, E.dim_course_schema(), batch.dim_course(changed), E.COURSE_KEY),
        ]
        with ThreadPoolExecutor(max_workers=2) as both:
            done = list(both.map(lambda table: self.upsert(*table, day=day, unique=True), dimensions))
        fact = self.upsert(E.FACT, E.fact_schema(), batch.fact_performance(changed), E.KEY,
                           required=REQUIRED_FACT_COLUMNS, day=day, unique=True)
        return [*done, fact]

    def current_tables(self) -> dict[str, Commit]:
        """The latest version of every table, created empty where missing."""
        return {name: self.store.ensure(name, schema) for name, schema in E.table_schemas().items()}

    def written(self, table: str) -> DataFrame:
        """The rows that the latest run wrote to a table: one folder is read."""
        return self.store.read_write(table, self.store.latest(table).version)

    def upsert(self, table: str, schema: T.StructType, source: DataFrame, keys: Sequence[str],
               required: Sequence[str] = (), day: dt.date | str | None = None, unique: bool = False) -> Commit:
        """Upserts ``source`` into ``table`` (created empty when missing) as the
        rows of ``day``. A source that repeats a key is refused before anything
        is written; ``unique`` states that it was made with one row per key.
        Nulls in ``required`` columns are counted during the write, and rows
        with any never become part of the table."""
        self.store.ensure(table, schema)
        if not unique:
            most = key_profile(source, keys)[1]
            if most > 1:
                raise RepeatedKeyError(f"{table}: the source repeats a key {most} times on {list(keys)}")
        return self.store.add_day(table, source, keys, str(day), null_count_exprs(required),
                                  lambda found: check_null_counts(found, table))

    # --- reading results -------------------------------------------------------------------
    def run_log(self) -> DataFrame:
        """Merge counts of every table for every run applied, one row each."""
        return self.store.read_notes(RUN_LOG, RUN_LOG_SCHEMA)

    def landing_log(self) -> DataFrame:
        """Lines landed per file for every run applied."""
        return self.store.read_log(LANDING_LOG, LANDING_LOG_SCHEMA)

    def quality_log(self) -> DataFrame:
        """What the gate measured for every run."""
        return self.store.read_notes(QUALITY_LOG, QUALITY_SCHEMA)

    def rejected_files(self) -> DataFrame:
        """Files left out for their header, with run and reason."""
        return self.store.read_log(REJECTED_FILES, REJECTED_FILES_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Bronze rows Silver validation dropped, with run and reason."""
        schema = T.StructType([
            T.StructField("run_id", T.LongType()), T.StructField("run_date", T.DateType()),
            T.StructField("Student_ID", T.StringType()), T.StructField("Course_ID", T.StringType()),
            T.StructField(E.ENROLLMENT_DATE, T.StringType()), T.StructField(E.COMPLETION_DATE, T.StringType()),
            T.StructField("reason", T.StringType()),
        ])
        return self.store.read_log(E.REJECTED, schema)

    def landing(self) -> DataFrame:
        if not L.path_exists(self.spark, self.locations.landing):
            return self.spark.createDataFrame([], L.read_schema(E.RAW_COLUMNS))
        return L.read_landing(self.spark, self.locations.landing, E.RAW_COLUMNS)


def _beside(pool: ThreadPoolExecutor | None, jobs: list | None, job: Callable, *args) -> None:
    """Starts a job that the next layer doesn't need; without a pool it runs right away."""
    if pool is None:
        job(*args)
    else:
        jobs.append(pool.submit(job, *args))


def replay(pipeline: DailyRun, runs: Sequence[tuple[int, dt.date]]) -> None:
    """Applies runs in order. The run list is control data (one entry per
    scheduled run), so it is iterated on the driver; all data work of each
    run is Spark jobs."""
    for run_id, run_date in runs:
        pipeline.run(run_date, run_id)


def calendar_runs(calendar: DataFrame) -> list[tuple[int, dt.date]]:
    """(run_id, run_date) of every calendar run in run_id order."""
    return [(int(r["run_id"]), r["run_date"]) for r in calendar.select("run_id", "run_date").orderBy("run_id").collect()]


def daily_runs(calendar: DataFrame) -> list[tuple[int, dt.date]]:
    """Every date from the calendar's first to its last run date, once, in
    order, numbered from 1."""
    bounds = calendar.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).first()
    if bounds["a"] is None:
        return []
    days = (bounds["b"] - bounds["a"]).days + 1
    return [(i + 1, bounds["a"] + dt.timedelta(days=i)) for i in range(days)]
