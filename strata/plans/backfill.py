"""Set-based backfill: the tables, merge counts and measures that a sequence
of daily runs produces, computed in one pass instead of one run at a time.

Replaying a calendar of N runs with ``DailyRun`` takes N times a run's jobs.
The replay has a closed form, because a run's input is a pure function of its
date (the files modified that UTC day):

* Every run of date D upserts the same Bronze batch ``batch(D)`` and the
  same Silver rows ``valid(D)`` (the batch rows that pass validation), and
  the rows a run hands to the next layer are exactly the rows it wrote.
* Upserts replace whole rows and never delete, so after run r each key
  holds its row from the latest run ≤ r whose batch contains it. The final
  table is an arg-max of run number per key. It is found on keys and dates
  alone; the rows themselves are filtered where they lie.
* A run's inserted count is the number of keys whose first run is r; the
  table total is the running sum of inserts; updated is the rest of the
  run's source rows.
* A measure after every run follows from deltas: each key-version adds its
  values when written and takes back its predecessor's, so a running sum
  over the (small) run list yields sums and counts after each run.

The run list is a DataFrame (``run_id`` ordered, ``run_date``), so nothing
here loops over runs on the driver. ``DailyRun`` remains the entry point
for a single day, and the tests check that both agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import enrolments as E
from strata.functions.parsing import strict_mdy_date
from strata.operators.dedupe import keep_survivor
from strata.operators.history import attribute_versions
from strata.plans import batch
from strata.operators.cleaning import check_null_counts, null_count_exprs
from strata.plans.incremental import (
    LANDING_LOG,
    LANDING_LOG_SCHEMA,
    REQUIRED_FACT_COLUMNS,
    RUN_LOG,
    RUN_LOG_SCHEMA,
    DailyRun,
)
from strata.sources import landing as L
from strata.sources.drop_folder import accepted_files, attach_files, window_date
from strata.sources.store import PACKED, materialized
from strata.sources.stored_rows import ROW_ID, StoredRows

_DAY = "_day"


class Backfill:
    def __init__(self, files: DataFrame, lines: DataFrame, runs: DataFrame):
        self.files = files
        self.lines = lines
        self.runs = runs.select(F.col("run_id").cast("bigint"), F.col("run_date").cast("date"))
        # First and last run of each date: one row per date, tiny.
        self.span = self.runs.groupBy("run_date").agg(
            F.min("run_id").alias("_first_run"), F.max("run_id").alias("_last_run")
        )
        self._stored: StoredRows | None = None
        self._versions: DataFrame | None = None

    # --- per-date inputs ---------------------------------------------------------------
    def landing(self) -> DataFrame:
        """Landing after the runs: every line of the accepted files modified
        on each run date, under that date."""
        dated = accepted_files(self.files, E.RAW_COLUMNS).withColumn(_DAY, window_date(F.col("modified_at")))
        run_dated = dated.join(self.span.select(F.col("run_date").alias(_DAY)), _DAY, "left_semi")
        rows = attach_files(run_dated.select("file_id", "file_path", "modified_at", _DAY), self.lines)
        return rows.select(
            F.date_format(_DAY, "yyyy-MM-dd").alias(L.PARTITION), "file_path",
            F.col("modified_at").cast("timestamp").alias("modified_at"), "line_no", *E.RAW_COLUMNS,
        )

    def stored(self, landed: DataFrame | None = None) -> StoredRows:
        """Every landed line, typed and stamped with its date, written once;
        read from ``landed`` instead of the drop folder where given."""
        if self._stored is None:
            lines = self.landing() if landed is None else landed
            stamped = lines.withColumn(E.PROCESSING_DATE, F.col(L.PARTITION).cast("date"))
            self._stored = StoredRows(batch.type_extract(stamped.select(*L.ORIGIN, *E.RAW_COLUMNS, E.PROCESSING_DATE)))
        return self._stored

    def versions(self) -> DataFrame:
        """What decides about the tables' rows, written once: for every run date
        and enrolment key the line that its Bronze batch keeps, its parsed
        enrolment date (``started``) and whether Silver takes it (``valid``).

        One shuffle by key then tells what Bronze and Silver need: the date's
        latest run (``_last_run``), whether the row is the key's last one in
        Bronze (``_in_bronze``) and in Silver (``_in_silver``), and the run that
        first wrote the key there, on the row that it wrote (``_new_bronze``,
        ``_new_silver``)."""
        if self._versions is None:
            lines = batch.with_reasons(self.stored().rows, (E.PROCESSING_DATE, *L.ORIGIN, *ROW_ID)).select(
                E.PROCESSING_DATE, *E.KEY, *L.ORIGIN, *ROW_ID, F.col("reason").isNull().alias("valid"),
                F.expr(strict_mdy_date(E.ENROLLMENT_DATE)).alias("started"))
            kept = keep_survivor(lines, (E.PROCESSING_DATE, *E.KEY), batch.line_order()).drop(*L.ORIGIN)
            spanned = kept.join(F.broadcast(self.span), kept[E.PROCESSING_DATE] == self.span["run_date"]).drop("run_date")
            per_key = Window.partitionBy(*E.KEY)
            first, last = F.col("_first_run"), F.col("_last_run")
            # A key has one row for each date, and a run has one date.
            marks = {
                "_in_bronze": last == F.max(last).over(per_key),
                "_in_silver": F.col("valid") & (last == F.max(F.when(F.col("valid"), last)).over(per_key)),
                "_new_bronze": F.when(first == F.min(first).over(per_key), first),
                "_new_silver": F.when(F.col("valid") & (first == F.min(F.when(F.col("valid"), first)).over(per_key)), first),
            }
            self._versions = materialized(spanned.select("*", *[c.alias(n) for n, c in marks.items()]).drop("_first_run"), **PACKED)
        return self._versions

    def _rows(self, chosen: DataFrame) -> DataFrame:
        return self.stored().only(chosen).select(*E.bronze_schema().fieldNames())

    def batches(self) -> DataFrame:
        """The Bronze batch of every run date: one survivor per key and date,
        stamped with the date."""
        return self._rows(self.versions())

    def landing_log(self) -> DataFrame:
        """The lines that every run lands per file."""
        dated = accepted_files(self.files, E.RAW_COLUMNS).withColumn(_DAY, window_date(F.col("modified_at")))
        counts = self.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
        landed = dated.join(self.runs, dated[_DAY] == self.runs["run_date"]).join(counts, "file_id")
        return landed.withColumn("modified_at", F.col("modified_at").cast("timestamp")).select(
            *LANDING_LOG_SCHEMA.names)

    def valid(self) -> DataFrame:
        """Silver rows of every run date (the batch rows passing validation)."""
        return batch.silver_batch(self.batches(), exact_dedupe=False)

    # --- final tables -------------------------------------------------------------------
    def _latest_valid(self, keys: Sequence[str], then: Sequence[Column]) -> DataFrame:
        """Per key, the Silver row written by the latest run (ties within a date
        broken by ``then``)."""
        latest = keep_survivor(self.versions().where("valid"), keys, [F.col("_last_run").desc(), *then])
        return batch.silver_batch(self._rows(latest), exact_dedupe=False)

    def bronze(self) -> DataFrame:
        return self._rows(self.versions().where("_in_bronze"))

    def silver(self) -> DataFrame:
        return batch.silver_batch(self._rows(self.versions().where("_in_silver")), exact_dedupe=False)

    def fact(self) -> DataFrame:
        return batch.fact_performance(self.silver())

    def dim_student(self) -> DataFrame:
        order = [F.col("started").desc_nulls_last(), F.col("Course_ID").asc()]
        return self._latest_valid(E.STUDENT_KEY, order).select(*E.DIM_STUDENT_COLUMNS)

    def dim_course(self) -> DataFrame:
        order = [F.col("started").desc_nulls_last(), F.col("Student_ID").asc()]
        return self._latest_valid(E.COURSE_KEY, order).select(*E.DIM_COURSE_COLUMNS)

    def student_history(self) -> DataFrame:
        """Versions of every student's attributes, each date's row chosen as
        for the student dimension."""
        daily = keep_survivor(self.valid(), (E.PROCESSING_DATE, *E.STUDENT_KEY), batch.student_order())
        return attribute_versions(daily, E.STUDENT_KEY, E.DIM_STUDENT_COLUMNS[1:], E.PROCESSING_DATE)

    # --- merge counts -------------------------------------------------------------------
    def _first_runs(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Per key, the run that first wrote it."""
        return rows.join(self.span, rows[E.PROCESSING_DATE] == self.span["run_date"]).groupBy(*keys).agg(
            F.min("_first_run").alias("run_id"))

    def _counts(self, rows: DataFrame, new: DataFrame, table: str) -> DataFrame:
        """Per run: source rows, inserted (keys first written by the run, one
        row each in ``new``), updated, deleted (0), affected and the table total
        after the run."""
        per_date = rows.groupBy(E.PROCESSING_DATE).agg(F.count(F.lit(1)).alias("_source"))
        source = self.runs.join(per_date, self.runs["run_date"] == per_date[E.PROCESSING_DATE], "left").select(
            "run_id", "run_date", F.coalesce("_source", F.lit(0)).alias("_source")
        )
        first = new.groupBy("run_id").agg(F.count(F.lit(1)).alias("_inserted"))
        running = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = source.join(first, "run_id", "left").withColumn("_inserted", F.coalesce("_inserted", F.lit(0)))
        return out.select(
            "run_id", "run_date", F.lit(table).alias("table_name"),
            F.col("_inserted").cast("bigint").alias("rows_inserted"),
            (F.col("_source") - F.col("_inserted")).cast("bigint").alias("rows_updated"),
            F.lit(0).cast("bigint").alias("rows_deleted"),
            F.col("_source").cast("bigint").alias("rows_affected"),
            F.sum("_inserted").over(running).cast("bigint").alias("total_rows"),
        )

    def merge_log(self) -> DataFrame:
        """One row per run and table with the counts ``DailyRun`` logs."""
        versions = self.versions()
        valid = versions.where("valid")
        students, courses = (valid.select(E.PROCESSING_DATE, *k).distinct() for k in (E.STUDENT_KEY, E.COURSE_KEY))
        new_bronze, new_silver = (
            versions.where(F.col(c).isNotNull()).select(F.col(c).alias("run_id")) for c in ("_new_bronze", "_new_silver"))
        parts = [
            self._counts(versions, new_bronze, E.BRONZE),
            self._counts(valid, new_silver, E.SILVER),
            self._counts(students, self._first_runs(students, E.STUDENT_KEY), E.DIM_STUDENT),
            self._counts(courses, self._first_runs(courses, E.COURSE_KEY), E.DIM_COURSE),
            self._counts(valid, new_silver, E.FACT),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*[f.name for f in RUN_LOG_SCHEMA.fields if f.name != "version"])

    # --- measures after every run -----------------------------------------------------
    def kpi_by_run(self) -> DataFrame:
        """The five headline measures over the fact after every run; counts
        of 0 and null averages while the fact is empty."""
        valid = self.valid()
        versions = valid.join(self.runs, valid[E.PROCESSING_DATE] == self.runs["run_date"]).select(
            "run_id", *E.KEY,
            F.col(E.SCORE_COLUMN).alias("_score"),
            F.col(E.DAYS_COLUMN).cast("double").alias("_days"),
            F.col("Quiz_Average_Score").alias("_quiz"),
        )
        per_key = Window.partitionBy(*E.KEY).orderBy("run_id")

        def delta(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(0.0)) - F.coalesce(F.lag(c).over(per_key), F.lit(0.0))

        def count_delta(c: str) -> Column:
            now = F.col(c).isNotNull().cast("long")
            before = F.coalesce(F.lag(c).over(per_key).isNotNull().cast("long"), F.lit(0))
            return now - before

        deltas = versions.select(
            "run_id",
            (F.lag("run_id").over(per_key).isNull()).cast("long").alias("_rows"),
            delta("_score").alias("_score"), delta("_days").alias("_days"), count_delta("_days").alias("_days_n"),
            delta("_quiz").alias("_quiz"),
        ).groupBy("run_id").agg(*[F.sum(c).alias(c) for c in ("_rows", "_score", "_days", "_days_n", "_quiz")])

        def firsts(key: str, name: str) -> DataFrame:
            return (
                versions.groupBy(key).agg(F.min("run_id").alias("run_id"))
                .groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
            )

        running = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        table = (
            self.runs.join(deltas, "run_id", "left")
            .join(firsts("Student_ID", "_students"), "run_id", "left")
            .join(firsts("Course_ID", "_courses"), "run_id", "left")
            .na.fill(0)
        )
        sums = {c: F.sum(c).over(running) for c in ("_rows", "_score", "_days", "_days_n", "_quiz", "_students", "_courses")}

        def ratio(num: Column, den: Column) -> Column:
            return F.when(den > 0, num / den).cast("double")

        return table.select(
            "run_id", "run_date",
            sums["_students"].cast("bigint").alias("total_students"),
            sums["_courses"].cast("bigint").alias("total_courses"),
            ratio(sums["_score"], sums["_rows"]).alias("average_score"),
            ratio(sums["_days"], sums["_days_n"]).alias("average_completion_days"),
            ratio(sums["_quiz"], sums["_rows"]).alias("average_quiz_score"),
        )

    # --- continuing with daily runs -------------------------------------------------------
    def materialize(self, pipeline: DailyRun, until: str = E.FACT) -> None:
        """Writes the state after these runs into ``pipeline``'s locations:
        Landing, the tables up to ``until`` and the logs, so that daily runs
        continue from it exactly as if each run had been applied one by one.
        Tables are made from the Landing written, and the fact from the Silver
        written, when both dimensions stand."""
        L.write_landing(self.landing(), pipeline.locations.landing, E.RAW_COLUMNS)
        if self._stored is None:
            self.stored(L.read_landing(pipeline.spark, pipeline.locations.landing, E.RAW_COLUMNS))
        self.versions()
        store = pipeline.store
        tables = {
            E.BRONZE: (self.bronze, ()),
            E.SILVER: (self.silver, E.REQUIRED_SILVER_COLUMNS),
            E.DIM_STUDENT: (self.dim_student, ()),
            E.DIM_COURSE: (self.dim_course, ()),
            E.FACT: (lambda: batch.fact_performance(store.read(E.SILVER)), REQUIRED_FACT_COLUMNS),
        }
        wanted = list(tables)[:list(tables).index(until) + 1]

        def publish(name):
            rows, required = tables[name]
            # Landing holds each date's lines together, and so do the tables.
            store.publish(name, rows(), checks=null_count_exprs(required), validate=lambda m: check_null_counts(m, name),
                          info={"backfill": True})

        # These depend only on the written lines, so they run as concurrent jobs.
        with ThreadPoolExecutor(max_workers=4) as pool:
            pending = [pool.submit(publish, name) for name in wanted if name != E.FACT]
            pending.append(pool.submit(store.log_runs, LANDING_LOG, self.landing_log()))
            log = self.merge_log().where(F.col("table_name").isin(wanted))
            pending.append(pool.submit(store.note_runs, RUN_LOG, log.withColumn("version", F.lit(None).cast("bigint"))))
            for job in pending:
                job.result()
        if E.FACT in wanted:
            publish(E.FACT)
