"""Schedulable jobs: each takes a Spark session and the folder holding the
input tables (``extract_files``, ``extract_rows``, ``run_calendar``,
``slicer_picks`` as ``<name>.parquet``) and returns a lazy DataFrame.

Jobs that build tables write them under a fresh folder inside the session's
``spark.checkpoint.dir`` (shared storage on a cluster).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import enrolments as E
from strata.operators import cleaning as C
from strata.operators import dedupe as D
from strata.operators.star import attach
from strata.operators.typing import infer_types
from strata.plans import batch, reports
from strata.plans.backfill import Backfill
from strata.plans.gate import QualityGate
from strata.plans.incremental import DailyRun, Locations, daily_runs, replay
from strata.plans.page import page_report
from strata.plans.refresh import full_refresh as full_refresh_tables
from strata.plans.refresh import refreshed_bronze, stored_lines
from strata.sources import landing as L
from strata.sources import drop_folder as DF
from strata.sources.store import TableStore, checkpoint_root
from strata.sources.stored_rows import StoredRows, row_digest
from strata.sources.tables import InputTables


# --- scans and file selection --------------------------------------------------

def _drop_folder(spark: SparkSession, folder: str):
    return InputTables(spark, folder).drop_folder()


def with_timestamp(df: DataFrame, column: str = "modified_at") -> DataFrame:
    """Modification times as Spark timestamps (UTC session)."""
    return df.withColumn(column, F.col(column).cast("timestamp"))


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """For each calendar run, the file versions modified within its run
    date's UTC day."""
    tables = InputTables(spark, folder)
    files, _ = tables.drop_folder()
    runs = tables.run_calendar().select("run_id", "run_date")
    pairs = DF.files_for_runs(files, runs)
    return with_timestamp(pairs.select("run_id", "run_date", "file_id", "file_path", "modified_at"))


def ingest_many_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file selected for each distinct run date, stamped
    with that date as ISO text, whatever the file's header."""
    tables = InputTables(spark, folder)
    files, lines = tables.drop_folder()
    dates = tables.run_calendar().select("run_date").distinct()
    selected = DF.files_for_runs(files, dates)
    landed = DF.attach_files(selected.select("file_id", "file_path", "modified_at", "run_date"), lines)
    return landing_shape(landed.withColumn(E.LANDING_DATE, F.date_format("run_date", "yyyy-MM-dd")))


def landing_shape(df: DataFrame) -> DataFrame:
    """Landing's columns: processing_date, file_path, modified_at, line_no
    and the 34 text fields."""
    return df.select(
        F.col(E.LANDING_DATE).cast("string"), "file_path", F.col("modified_at").cast("timestamp"),
        F.col("line_no").cast("int"), *E.RAW_COLUMNS,
    )


def csv_contract_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of files whose header matches the contract, typed by it."""
    files, lines = _drop_folder(spark, folder)
    return batch.typed_lines(files, lines).select("file_id", "line_no", *E.RAW_COLUMNS)


def csv_inferred_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted extract lines with column types inferred from their values,
    as a schema-inferring CSV read would type them."""
    files, lines = _drop_folder(spark, folder)
    return infer_types(batch.accepted_lines(files, lines), E.RAW_COLUMNS)


def skip_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each file version's data line count and whether it lands (at least one line)."""
    files, lines = _drop_folder(spark, folder)
    counted = DF.line_counts(files, lines)
    return counted.select("file_id", "file_path", "lines", (F.col("lines") >= 1).alias("lands"))


def file_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every file version classified landed, empty or rejected_header, with
    its window date and how many calendar runs cover that date."""
    tables = InputTables(spark, folder)
    files, lines = tables.drop_folder()
    counted = DF.line_counts(DF.with_header_check(files, E.RAW_COLUMNS), lines)
    runs = tables.run_calendar().groupBy("run_date").agg(F.count(F.lit(1)).alias("runs"))
    dated = counted.withColumn("window_date", DF.window_date(F.col("modified_at")))
    out = dated.join(runs, dated["window_date"] == runs["run_date"], "left")
    outcome = (
        F.when(~F.col("header_ok"), F.lit("rejected_header"))
        .when(F.col("lines") == 0, F.lit("empty"))
        .otherwise(F.lit("landed"))
    )
    return with_timestamp(out.select(
        "file_id", "file_path", "modified_at", "window_date", "header_ok", "lines",
        outcome.alias("outcome"), F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
    ))


# --- batch stages ------------------------------------------------------------------

def _typed(spark: SparkSession, folder: str) -> DataFrame:
    files, lines = _drop_folder(spark, folder)
    return batch.typed_lines(files, lines)


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    tables = InputTables(spark, folder)
    files, lines = tables.drop_folder()
    return batch.bronze_batch(batch.accepted_lines(files, lines), reports.last_run_date(tables.run_calendar()))


def bronze_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted line as one batch, reduced to one row per enrolment key
    and stamped with the calendar's last run date."""
    return _bronze(spark, folder)


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    files, lines = _drop_folder(spark, folder)
    accepted = batch.accepted_lines(files, lines)
    return accepted.withColumn("batch_date", DF.window_date(F.col("modified_at")))


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One survivor per enrolment key within each UTC day of modification."""
    daily = StoredRows(batch.type_extract(_daily(spark, folder).drop("file_id")))
    return daily.one_per_key(("batch_date", *E.KEY), batch.line_order()).select("batch_date", *E.RAW_COLUMNS)


def merge_source_check(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment keys occurring on more than one line within a daily batch."""
    return D.repeated_keys(_daily(spark, folder), ("batch_date", *E.KEY), "lines")


def dedupe_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The 34 typed columns of every accepted line, each combination once."""
    return StoredRows(_typed(spark, folder).select(*E.RAW_COLUMNS)).distinct()


def clean_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze batch without exact repeats or rows missing a critical field, defaults filled."""
    return batch.clean_batch(_bronze(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in a Bronze batch, after exact deduplication and after the
    missing-field drop, from one pass over the distinct rows."""
    bronze = _bronze(spark, folder)
    distinct = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_copies"))
    present = F.lit(True)
    for c in E.CRITICAL_COLUMNS:
        present = present & F.col(c).isNotNull()
    return distinct.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after_exact_dedupe"),
        F.count_if(present).cast("bigint").alias("rows_after_key_drop"),
    )


def drop_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze batch rows with a student, course and enrolment date present."""
    return C.drop_missing(_bronze(spark, folder), E.CRITICAL_COLUMNS)


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with critical fields present, nulls (and NaN) replaced by the column defaults."""
    return C.fill_defaults(C.drop_missing(_bronze(spark, folder), E.CRITICAL_COLUMNS), E.DEFAULTS)


def _filled(spark: SparkSession, folder: str) -> DataFrame:
    return batch.clean_batch(_bronze(spark, folder), exact_dedupe=False)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment and completion dates of the cleaned batch, parsed strictly as month/day/year."""
    parsed = C.parse_dates(_filled(spark, folder), (E.ENROLLMENT_DATE, E.COMPLETION_DATE))
    return parsed.select(*E.KEY, E.ENROLLMENT_DATE, E.COMPLETION_DATE)


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return batch.validated(_bronze(spark, folder), exact_dedupe=False)


def date_order_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows that are unfinished or finished on or after enrolment."""
    return _validated(spark, folder).select(*E.KEY, E.ENROLLMENT_DATE, E.COMPLETION_DATE)


def completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from enrolment to completion for validated rows."""
    return batch.business_metrics(_validated(spark, folder)).select(*E.KEY, E.DAYS_COLUMN)


def performance_score(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted performance score of validated rows, with its inputs."""
    enriched = batch.business_metrics(_validated(spark, folder))
    return enriched.select(*E.KEY, "Quiz_Average_Score", "Assignment_Average_Score", "Project_Score", E.SCORE_COLUMN)


def completion_category(spark: SparkSession, folder: str) -> DataFrame:
    """In-Progress, On-Time or Delayed for validated rows, from their completion days."""
    return batch.business_metrics(_validated(spark, folder)).select(*E.KEY, E.DAYS_COLUMN, E.CATEGORY_COLUMN)


def business_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The three derived columns of validated rows."""
    enriched = batch.business_metrics(_validated(spark, folder))
    return enriched.select(*E.KEY, E.DAYS_COLUMN, E.SCORE_COLUMN, E.CATEGORY_COLUMN)


def silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of one full refresh: validated, defaulted, date-typed and enriched."""
    return reports.refreshed_silver(spark, folder)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze batch rows Silver validation drops, with the reason."""
    return batch.rejection_reasons(_bronze(spark, folder))


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per required Silver column (any count above zero stops a publish)."""
    return C.null_counts(reports.refreshed_silver(spark, folder), E.REQUIRED_SILVER_COLUMNS)


def dim_student(spark: SparkSession, folder: str) -> DataFrame:
    """The student dimension of one full refresh, one survivor row per student."""
    return reports.refreshed_gold(spark, folder).dim_student


def dim_course(spark: SparkSession, folder: str) -> DataFrame:
    """The course dimension of one full refresh, one survivor row per course."""
    return reports.refreshed_gold(spark, folder).dim_course


def fact_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The enrolment fact of one full refresh (23 columns)."""
    return reports.refreshed_gold(spark, folder).fact


def student_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Students whose Silver rows hold two or more distinct values of an
    attribute (null counts as a value), with the value dim_student keeps."""
    silver = reports.refreshed_silver(spark, folder)
    attrs = [c for c in E.DIM_STUDENT_COLUMNS if c != "Student_ID"]
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attrs])
    long = silver.select("Student_ID", F.inline(pairs))
    # Distinct (student, attribute, value) first, then count; nulls count as a value.
    per_value = long.groupBy("Student_ID", "attribute", "value").agg(F.lit(1).alias("_one"))
    conflicts = per_value.groupBy("Student_ID", "attribute").agg(F.count(F.lit(1)).alias("distinct_values")).where(
        F.col("distinct_values") >= 2
    )
    dim = batch.dim_student(silver)
    survivor = dim.select("Student_ID", F.inline(pairs)).withColumnRenamed("value", "survivor_value")
    return conflicts.join(survivor, ["Student_ID", "attribute"], "left").select(
        "Student_ID", "attribute", F.col("distinct_values").cast("bigint"), "survivor_value"
    )


# --- Gold reports --------------------------------------------------------------------

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures in one row over Gold of a full refresh."""
    return reports.kpi_report(reports.refreshed_gold(spark, folder).fact)


def total_students(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct students with an enrolment fact."""
    return reports.single_measure_report(reports.refreshed_gold(spark, folder).fact, "total_students")


def total_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct courses with an enrolment fact."""
    return reports.single_measure_report(reports.refreshed_gold(spark, folder).fact, "total_courses")


def average_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean performance score per enrolment."""
    return reports.single_measure_report(reports.refreshed_gold(spark, folder).fact, "average_score")


def average_completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days to completion, unfinished enrolments ignored."""
    return reports.single_measure_report(reports.refreshed_gold(spark, folder).fact, "average_completion_days")


def average_quiz_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quiz score per enrolment, filled zeros included."""
    return reports.single_measure_report(reports.refreshed_gold(spark, folder).fact, "average_quiz_score")


def default_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of the fourteen numeric fact columns (integer sums 64-bit)."""
    return reports.default_sums_report(reports.refreshed_gold(spark, folder).fact)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment facts per completion category."""
    return reports.category_counts_report(reports.refreshed_gold(spark, folder).fact)


def students_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct students per enrolment status, ranked largest first."""
    return reports.students_by_report(reports.refreshed_gold(spark, folder).fact, "Status")


def students_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct students per final grade, ranked largest first."""
    return reports.students_by_report(reports.refreshed_gold(spark, folder).fact, "Final_Grade")


def measure_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Grade groups whose distinct students reach a tenth of all students."""
    return reports.measure_filter_report(reports.refreshed_gold(spark, folder).fact)


def hours_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Total course hours by the student's age, ranked largest first."""
    return reports.hours_by_age_report(reports.refreshed_gold(spark, folder))


def rank_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Courses ranked by average performance score, highest first."""
    return reports.rank_by_measure_report(reports.refreshed_gold(spark, folder).fact)


def measures_by_course(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures per course, with its name and grade level."""
    return reports.measures_by_course_report(reports.refreshed_gold(spark, folder))


def measures_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures for every member of every student attribute."""
    return reports.measures_by_attribute_report(reports.refreshed_gold(spark, folder))


def decomposition_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Average completion days overall, by learning style, and by parent involvement under Visual."""
    return reports.decomposition_tree_report(reports.refreshed_gold(spark, folder))


def top_members_per_level(spark: SparkSession, folder: str) -> DataFrame:
    """The five members with the highest average completion days under each tree parent."""
    return reports.top_members_report(reports.refreshed_gold(spark, folder))


def lowest_value_split(spark: SparkSession, folder: str) -> DataFrame:
    """The next decomposition split: the unused member with the lowest average completion days."""
    return reports.lowest_value_split_report(reports.refreshed_gold(spark, folder))


def min_split_path(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest-value splits of average completion days followed until none remain."""
    return reports.min_split_path_report(reports.refreshed_gold(spark, folder))


def slicer_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values offered by the status, grade and language proficiency slicers."""
    return reports.slicer_values_report(reports.refreshed_gold(spark, folder))


def cross_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures under every saved slicer selection."""
    picks = InputTables(spark, folder).slicer_picks()
    return reports.cross_filter_report(reports.refreshed_gold(spark, folder), picks)


def join_student(spark: SparkSession, folder: str) -> DataFrame:
    """Every enrolment fact with its student's attributes."""
    gold = reports.refreshed_gold(spark, folder)
    return reports.student_rows(gold)


def join_course(spark: SparkSession, folder: str) -> DataFrame:
    """Every enrolment fact with its course's name and grade level."""
    gold = reports.refreshed_gold(spark, folder)
    return attach(gold.fact, gold.dim_course, "Course_ID", ["Course_Name", "Grade_Level"])


def filter_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment facts of students with Basic or Advanced language proficiency."""
    return reports.filter_by_dimension_report(reports.refreshed_gold(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first thousand enrolment facts in key order."""
    return reports.table_preview_report(reports.refreshed_gold(spark, folder).fact)


def approx_total_students(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct students with a fact."""
    return reports.approx_students_report(reports.refreshed_gold(spark, folder).fact)


def approx_students_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct students per status."""
    return reports.approx_students_report(reports.refreshed_gold(spark, folder).fact, by=("Status",))


# --- incremental layers over a run calendar ---------------------------------------------------

def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's ``spark.checkpoint.dir`` (shared
    storage on a cluster) for tables a job writes."""
    return f"{checkpoint_root(spark)}/strata-{purpose}-{uuid.uuid4().hex}"


def calendar_backfill(spark: SparkSession, folder: str) -> Backfill:
    """Every run of the run calendar, in run_id order."""
    tables = InputTables(spark, folder)
    files, lines = tables.drop_folder()
    return Backfill(files, lines, tables.run_calendar())


def daily_run_list(calendar: DataFrame) -> DataFrame:
    """Every date from the calendar's first to its last run date, once and
    ascending, numbered from 1 (built lazily from the calendar)."""
    bounds = calendar.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b"))
    days = bounds.select("a", F.explode(F.sequence("a", "b")).alias("run_date"))
    return days.select((F.datediff("run_date", "a") + 1).cast("bigint").alias("run_id"), "run_date")


def daily_backfill(spark: SparkSession, folder: str) -> Backfill:
    """Every date from the calendar's first to its last run date, in order."""
    tables = InputTables(spark, folder)
    files, lines = tables.drop_folder()
    return Backfill(files, lines, daily_run_list(tables.run_calendar()))


def _written_landing(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Writes the Landing the calendar's runs leave behind and returns its
    location and the rows read back."""
    root = work_folder(spark, "landing")
    L.write_landing(calendar_backfill(spark, folder).landing(), root, E.RAW_COLUMNS)
    return root, L.read_landing(spark, root, E.RAW_COLUMNS)


def raw_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landing after every calendar run: the accepted, non-empty files of
    each run date, one CSV directory per date (a rerun replaces its date)."""
    return landing_shape(_written_landing(spark, folder)[1])


def landing_write(spark: SparkSession, folder: str) -> DataFrame:
    """Landing written as headed CSV per processing date and read back."""
    return landing_shape(_written_landing(spark, folder)[1])


def _rerun_date(calendar: DataFrame):
    """The earliest date the calendar reruns."""
    return calendar.where(F.col("trigger") == "rerun").agg(F.min("run_date")).first()[0]


def _backfilled_date(calendar: DataFrame):
    """The date of the earliest backfill run of the calendar."""
    return calendar.where(F.col("trigger") == "backfill").orderBy("run_id").select("run_date").first()[0]


def landing_partition_scan(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """One run date's Landing partition (by default the first date the
    calendar reruns); a date never landed reads as no rows."""
    day = day or _rerun_date(InputTables(spark, folder).run_calendar())
    files, lines = _drop_folder(spark, folder)
    pipeline = DailyRun(spark, files, lines, Locations(work_folder(spark, "landing")))
    pipeline.land(day, run_id=1)
    return landing_shape(pipeline.landed(day))


def changed_rows_scan(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Silver rows last written on ``day`` (by default the calendar's
    backfilled date), after the whole calendar."""
    day = day or _backfilled_date(InputTables(spark, folder).run_calendar())
    silver = calendar_backfill(spark, folder).silver()
    return silver.where(F.col(E.PROCESSING_DATE) == F.lit(day))


def stored(backfill: Backfill, until: str = E.FACT) -> DailyRun:
    """Writes Landing, the tables up to ``until`` and the logs that a list of
    runs leaves behind to a fresh location."""
    spark = backfill.files.sparkSession
    pipeline = DailyRun(spark, backfill.files, backfill.lines, Locations(work_folder(spark, "layers")))
    backfill.materialize(pipeline, until)
    return pipeline


def landing_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze as stored after every calendar run."""
    return stored(calendar_backfill(spark, folder), E.BRONZE).store.read(E.BRONZE)


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as stored after every calendar run."""
    return stored(calendar_backfill(spark, folder), E.SILVER).store.read(E.SILVER)


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The enrolment fact as stored after every calendar run."""
    return stored(calendar_backfill(spark, folder)).store.read(E.FACT)


def incremental_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge counts of every table for every calendar run, from the run log."""
    return stored(calendar_backfill(spark, folder)).run_log().drop("version")


def landing_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines landed per file and run date, from the landing log. Of a date that
    ran several times, the latest run counts."""
    pipeline = stored(calendar_backfill(spark, folder), E.BRONZE)
    latest = pipeline.run_log().groupBy("run_date").agg(F.max("run_id").alias("run_id"))
    return pipeline.landing_log().join(latest, ["run_date", "run_id"], "left_semi").select(
        "run_date", "file_id", "file_path", "lines")


def report_page(spark: SparkSession, folder: str) -> DataFrame:
    """Every visual of the report page, from Gold as stored after every
    calendar run."""
    store = stored(calendar_backfill(spark, folder)).store
    return page_report(reports.Gold(store.read(E.FACT), store.read(E.DIM_STUDENT), store.read(E.DIM_COURSE)))


COURSE_LOSSES = """
SELECT b.Course_ID, c.Course_Name, b.bronze_rows, coalesce(s.silver_rows, 0) AS silver_rows, f.average_score,
       coalesce(f.offline_students, 0) AS offline_students
FROM (SELECT Course_ID, count(*) AS bronze_rows FROM bronze_data GROUP BY Course_ID) b
LEFT JOIN (SELECT Course_ID, count(*) AS silver_rows FROM silver_data GROUP BY Course_ID) s ON s.Course_ID = b.Course_ID
LEFT JOIN dim_course c ON c.Course_ID = b.Course_ID
LEFT JOIN (
  SELECT f.Course_ID, avg(f.Performance_Score) AS average_score,
         count(DISTINCT CASE WHEN d.Internet_Access = 'No' THEN f.Student_ID END) AS offline_students
  FROM fact_student_performance f LEFT JOIN dim_student d ON d.Student_ID = f.Student_ID
  GROUP BY f.Course_ID
) f ON f.Course_ID = b.Course_ID
"""


def sql_over_layers(spark: SparkSession, folder: str, statement: str = COURSE_LOSSES) -> DataFrame:
    """The answer to an SQL statement over the five tables stored after every
    calendar run, by their names. By default: where each course loses
    enrolments between Bronze and Silver, and how the rest perform."""
    stored(calendar_backfill(spark, folder)).store.register_views(list(E.table_schemas()))
    return spark.sql(statement)


def kpi_by_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures over the fact after each calendar run."""
    return calendar_backfill(spark, folder).kpi_by_run()


def fact_dimension_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans between the fact and its dimensions after every calendar run."""
    b = calendar_backfill(spark, folder)
    return reports.coverage_report(reports.Gold(b.fact(), b.dim_student(), b.dim_course()))


def upsert_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after upserting each day's batch, first to last calendar date."""
    return daily_backfill(spark, folder).bronze()


def upsert_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after upserting each day's valid rows, first to last calendar date."""
    return daily_backfill(spark, folder).silver()


def upsert_dim_student(spark: SparkSession, folder: str) -> DataFrame:
    """The student dimension after each day's type 1 upsert."""
    return daily_backfill(spark, folder).dim_student()


def upsert_dim_course(spark: SparkSession, folder: str) -> DataFrame:
    """The course dimension after each day's type 1 upsert."""
    return daily_backfill(spark, folder).dim_course()


def upsert_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The enrolment fact after each day's upsert."""
    return daily_backfill(spark, folder).fact()


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge counts of every table for every day, first to last calendar date,
    from the run log."""
    log = stored(daily_backfill(spark, folder)).run_log()
    return log.withColumnRenamed("run_date", "batch_date").drop("run_id", "version")


def incremental_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment keys where Silver built by the daily runs differs from
    Silver built by one full refresh (Processing_Date ignored; null equals
    null, NaN equals NaN)."""
    incremental = daily_backfill(spark, folder).silver()
    tables = InputTables(spark, folder)
    bronze = refreshed_bronze(stored_lines(*tables.drop_folder()), reports.last_run_date(tables.run_calendar()))
    refreshed = batch.silver_batch(bronze, exact_dedupe=False)
    data = [c for c in E.silver_schema().fieldNames() if c != E.PROCESSING_DATE]
    a = incremental.select(*E.KEY, row_digest(incremental, data).alias("_a"))
    b = refreshed.select(*[F.col(k).alias(f"_b_{k}") for k in E.KEY], row_digest(refreshed, data).alias("_b"))
    joined = a.join(b, [a[k] == b[f"_b_{k}"] for k in E.KEY], "full_outer")
    kind = (
        F.when(F.col("_b").isNull(), F.lit("only_incremental"))
        .when(F.col("_a").isNull(), F.lit("only_refresh"))
        .when(F.col("_a") != F.col("_b"), F.lit("different_values"))
    )
    return joined.select(
        F.coalesce(F.col("Student_ID"), F.col("_b_Student_ID")).alias("Student_ID"),
        F.coalesce(F.col("Course_ID"), F.col("_b_Course_ID")).alias("Course_ID"),
        kind.alias("kind"),
    ).where(F.col("kind").isNotNull())


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """dim_student after running every date from the calendar's first to its
    last run date once, in order, each through the daily entry point."""
    tables = InputTables(spark, folder)
    files, lines = tables.drop_folder()
    pipeline = DailyRun(spark, files, lines, Locations(work_folder(spark, "incremental")))
    replay(pipeline, daily_runs(tables.run_calendar()))
    return pipeline.store.read(E.DIM_STUDENT)


def dim_student_history(spark: SparkSession, folder: str) -> DataFrame:
    """The student dimension with its history (type 2): one row per version of
    a student's attributes, over every date from the calendar's first to its
    last."""
    return daily_backfill(spark, folder).student_history()


def quality_gate(spark: SparkSession, folder: str, gate: QualityGate = QualityGate()) -> DataFrame:
    """What the quality gate measured for every date of the calendar, run in
    order, and Silver's size afterwards. A date that fails changes no table."""
    tables = InputTables(spark, folder)
    pipeline = DailyRun(spark, *tables.drop_folder(), Locations(work_folder(spark, "gated")), gate, until=E.SILVER)
    replay(pipeline, daily_runs(tables.run_calendar()))
    sizes = pipeline.run_log().where(F.col("table_name") == E.SILVER).select("run_id", F.col("total_rows").alias("silver_rows"))
    return pipeline.quality_log().join(sizes, "run_id").drop("run_id")


# --- full refresh ------------------------------------------------------------------------

LAYERS = ("raw", "bronze", "silver", "dim_student", "dim_course", "fact")


def _refresh(spark: SparkSession, folder: str) -> tuple[TableStore, dict[str, int]]:
    tables = InputTables(spark, folder)
    files, lines = tables.drop_folder()
    store = TableStore(spark, work_folder(spark, "refresh"))
    counts = full_refresh_tables(files, lines, store, reports.last_run_date(tables.run_calendar()))
    return store, counts


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds all five tables from every accepted line as one batch,
    stamped with the calendar's last run date; returns the written fact."""
    store, _ = _refresh(spark, folder)
    return store.read(E.FACT)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every layer of a full refresh, observed while writing."""
    _, counts = _refresh(spark, folder)
    return spark.createDataFrame([(name, counts[name]) for name in LAYERS], "layer string, rows bigint")



def rejections_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality per daily batch: for every date from the calendar's first
    to its last run date, how many Bronze batch rows Silver validation drops
    for each reason, next to the batch's size."""
    batches = daily_backfill(spark, folder).batches()
    sizes = batches.groupBy(E.PROCESSING_DATE).agg(F.count(F.lit(1)).alias("batch_rows"))
    rejected = batch.rejection_reasons(batches, keep=(E.PROCESSING_DATE,))
    counts = rejected.groupBy(E.PROCESSING_DATE, "reason").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(sizes, E.PROCESSING_DATE).select(
        F.col(E.PROCESSING_DATE).alias("batch_date"), "reason", F.col("rows").cast("bigint"),
        F.col("batch_rows").cast("bigint"),
    )
