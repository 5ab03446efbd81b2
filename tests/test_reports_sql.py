"""Full-refresh jobs against independent reference SQL run in DuckDB, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import report_sql as SQL

from conftest import assert_same_rows

CASES = [
    (jobs.kpi_summary, SQL.KPI_SUMMARY),
    (jobs.total_students, SQL.TOTAL_STUDENTS),
    (jobs.total_courses, SQL.TOTAL_COURSES),
    (jobs.average_score, SQL.AVERAGE_SCORE),
    (jobs.average_completion_days, SQL.AVERAGE_COMPLETION_DAYS),
    (jobs.average_quiz_score, SQL.AVERAGE_QUIZ_SCORE),
    (jobs.default_sums, SQL.DEFAULT_SUMS),
    (jobs.category_counts, SQL.CATEGORY_COUNTS),
    (jobs.students_by_status, SQL.STUDENTS_BY_STATUS),
    (jobs.students_by_grade, SQL.STUDENTS_BY_GRADE),
    (jobs.measure_filter, SQL.MEASURE_FILTER),
    (jobs.hours_by_age, SQL.HOURS_BY_AGE),
    (jobs.rank_by_measure, SQL.RANK_BY_MEASURE),
    (jobs.table_preview, SQL.TABLE_PREVIEW),
    (jobs.decomposition_tree, SQL.DECOMPOSITION_TREE),
    (jobs.top_members_per_level, SQL.TOP_MEMBERS_PER_LEVEL),
    (jobs.lowest_value_split, SQL.LOWEST_VALUE_SPLIT),
    (jobs.slicer_values, SQL.SLICER_VALUES),
    (jobs.measures_by_course, SQL.MEASURES_BY_COURSE),
    (jobs.measures_by_attribute, SQL.MEASURES_BY_ATTRIBUTE),
    (jobs.cross_filter, SQL.CROSS_FILTER),
    (jobs.join_student, SQL.JOIN_STUDENT),
    (jobs.join_course, SQL.JOIN_COURSE),
    (jobs.filter_by_dimension, SQL.FILTER_BY_DIMENSION),
    (jobs.fact_performance, SQL.FACT_PERFORMANCE),
    (jobs.dim_student, SQL.DIM_STUDENT),
    (jobs.dim_course, SQL.DIM_COURSE),
    (jobs.silver_batch, SQL.SILVER_BATCH),
    (jobs.bronze_batch, SQL.BRONZE_BATCH),
    (jobs.csv_contract_scan, SQL.CSV_CONTRACT_SCAN),
    (jobs.dedupe_exact, SQL.DEDUPE_EXACT),
    (jobs.clean_batch, SQL.CLEAN_BATCH),
    (jobs.drop_missing_keys, SQL.DROP_MISSING_KEYS),
    (jobs.fill_defaults, SQL.FILL_DEFAULTS),
    (jobs.parse_dates, SQL.PARSE_DATES),
    (jobs.date_order_filter, SQL.DATE_ORDER_FILTER),
    (jobs.completion_days, SQL.COMPLETION_DAYS),
    (jobs.performance_score, SQL.PERFORMANCE_SCORE),
    (jobs.completion_category, SQL.COMPLETION_CATEGORY),
    (jobs.business_metrics, SQL.BUSINESS_METRICS),
    (jobs.rejected_rows, SQL.REJECTED_ROWS),
    (jobs.cleaning_audit, SQL.CLEANING_AUDIT),
    (jobs.not_null_check, SQL.NOT_NULL_CHECK),
    (jobs.min_split_path, SQL.MIN_SPLIT_PATH),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, which, job, sql):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, folder), folder, sql)


from strata.plans import ingest_sql as ISQL
from strata.plans import replay_sql as RSQL

MORE_CASES = [
    (jobs.ingest_new_files, ISQL.INGEST_NEW_FILES),
    (jobs.ingest_many_files, ISQL.INGEST_MANY_FILES),
    (jobs.skip_empty_files, ISQL.SKIP_EMPTY_FILES),
    (jobs.file_ingest_audit, ISQL.FILE_INGEST_AUDIT),
    (jobs.raw_to_landing, ISQL.RAW_TO_LANDING),
    (jobs.landing_write, ISQL.LANDING_WRITE),
    (jobs.landing_partition_scan, ISQL.LANDING_PARTITION_SCAN),
    (jobs.merge_source_check, ISQL.MERGE_SOURCE_CHECK),
    (jobs.dedupe_by_key, ISQL.DEDUPE_BY_KEY),
    (jobs.student_attribute_conflicts, ISQL.STUDENT_ATTRIBUTE_CONFLICTS),
    (jobs.full_refresh, ISQL.FULL_REFRESH),
    (jobs.layer_row_counts, ISQL.LAYER_ROW_COUNTS),
    (jobs.landing_to_bronze, RSQL.LANDING_TO_BRONZE),
    (jobs.silver_transform, RSQL.SILVER_TRANSFORM),
    (jobs.gold_layer, RSQL.GOLD_LAYER),
    (jobs.incremental_history, RSQL.INCREMENTAL_HISTORY),
    (jobs.kpi_by_run_date, RSQL.KPI_BY_RUN_DATE),
    (jobs.changed_rows_scan, RSQL.CHANGED_ROWS_SCAN),
    (jobs.fact_dimension_coverage, RSQL.FACT_DIMENSION_COVERAGE),
    (jobs.upsert_bronze, RSQL.UPSERT_BRONZE),
    (jobs.upsert_silver, RSQL.UPSERT_SILVER),
    (jobs.upsert_dim_student, RSQL.UPSERT_DIM_STUDENT),
    (jobs.upsert_dim_course, RSQL.UPSERT_DIM_COURSE),
    (jobs.upsert_fact, RSQL.UPSERT_FACT),
    (jobs.merge_metrics, RSQL.MERGE_METRICS),
    (jobs.incremental_refresh_diff, RSQL.INCREMENTAL_REFRESH_DIFF),
    (jobs.rejections_by_day, RSQL.REJECTIONS_BY_DAY),
    (jobs.incremental_run, RSQL.INCREMENTAL_RUN),
    (jobs.dim_student_history, RSQL.DIM_STUDENT_HISTORY),
    (jobs.landing_file_counts, RSQL.LANDING_FILE_COUNTS),
    (jobs.quality_gate, RSQL.QUALITY_GATE),
    (jobs.report_page, RSQL.REPORT_PAGE),
    (jobs.sql_over_layers, RSQL.COURSE_LOSSES),
]


@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_ingest_and_replay_jobs_match_reference_sql(spark, small_dir, odd_dir, which, job, sql):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, folder), folder, sql)
