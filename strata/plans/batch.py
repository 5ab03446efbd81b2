"""Batch stages of the enrolment pipeline: typed lines → Bronze batch →
Silver rows → dimensions and fact.

Each stage is a lazy DataFrame transformation; nothing here writes or
collects. The incremental and full-refresh jobs compose these stages with
the table store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import enrolments as E
from strata.functions.metrics import day_difference, threshold_label, weighted_sum
from strata.functions.parsing import strict_mdy_date
from strata.functions.text import quoted
from strata.operators.cleaning import (
    date_order_filter,
    date_order_ok,
    drop_missing,
    fill_defaults,
    parse_dates,
)
from strata.operators.dedupe import dedupe_exact, keep_survivor
from strata.operators.star import dimension
from strata.operators.typing import in_order, replaced, type_fields
from strata.sources.drop_folder import accepted_files, attach_files

# Survivor order of a batch: latest modification, then greatest path, then
# greatest line number.
def line_order() -> list[Column]:
    return [F.col("modified_at").desc(), F.col("file_path").desc(), F.col("line_no").desc()]

# Survivor order of dim_student: latest processing date, then latest
# enrolment (unknown last), then smallest course id.
def student_order() -> list[Column]:
    return [
        F.col(E.PROCESSING_DATE).desc(),
        F.col(E.ENROLLMENT_DATE).desc_nulls_last(),
        F.col("Course_ID").asc(),
    ]

# Survivor order of dim_course: as dim_student, with the student id last.
def course_order() -> list[Column]:
    return [
        F.col(E.PROCESSING_DATE).desc(),
        F.col(E.ENROLLMENT_DATE).desc_nulls_last(),
        F.col("Student_ID").asc(),
    ]


def type_extract(df: DataFrame) -> DataFrame:
    """Applies the extract's typed contract to its text fields."""
    return type_fields(df, E.INTEGER_COLUMNS, E.DECIMAL_COLUMNS)


def accepted_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Text lines of files whose header matches the contract, with their
    file's path and modification time: file_id, line_no, file_path,
    modified_at and the 34 fields."""
    ok = accepted_files(files, E.RAW_COLUMNS)
    return attach_files(ok, lines).select(
        "file_id", "line_no", "file_path", "modified_at", *E.RAW_COLUMNS
    )


def typed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted lines typed by the contract (bad numbers null, dates text)."""
    return type_extract(accepted_lines(files, lines))


def date_value(value: dt.date | str | Column) -> Column:
    """A run date given as a date, ISO text or a (scalar) Column."""
    return value.cast("date") if isinstance(value, Column) else F.lit(str(value)).cast("date")


def stamp(df: DataFrame, run_date: dt.date | str | Column, columns: Sequence[str]) -> DataFrame:
    """The named columns with ``Processing_Date``, set to the run date."""
    text = [F.expr(quoted(c)) for c in columns]
    return df.select(*text, date_value(run_date).alias(E.PROCESSING_DATE))


def bronze_batch(lines: DataFrame, run_date: dt.date | str | Column) -> DataFrame:
    """One row per enrolment key (text compared exactly, null equal to null):
    the survivor by ``line_order()``, typed and stamped with the run date;
    35 columns.

    The survivor depends only on the key and the line's origin, so it is
    chosen on the text lines and only survivors are typed: the typing runs
    after the shuffle, spread over its partitions, and on fewer rows.
    ``lines`` may be text or already typed; ``run_date`` may be one of its columns."""
    survivors = keep_survivor(lines, E.KEY, line_order())
    return type_extract(stamp(survivors, run_date, E.RAW_COLUMNS))


def clean_batch(bronze: DataFrame, exact_dedupe: bool = True) -> DataFrame:
    """Exact repeats removed, rows missing critical fields dropped, defaults
    filled. ``exact_dedupe=False`` skips the first step for input already
    unique on the key (a Bronze batch), where it cannot remove anything and
    would only add a shuffle of every column."""
    df = dedupe_exact(bronze) if exact_dedupe else bronze
    return fill_defaults(drop_missing(df, E.CRITICAL_COLUMNS), E.DEFAULTS)


def business_metrics(df: DataFrame) -> DataFrame:
    """Replaces the three derived columns in place: days to completion, the
    weighted performance score and the completion category."""
    days = day_difference(E.ENROLLMENT_DATE, E.COMPLETION_DATE)
    derived = {
        E.DAYS_COLUMN: days,
        E.SCORE_COLUMN: weighted_sum(E.SCORE_WEIGHTS),
        E.CATEGORY_COLUMN: threshold_label(
            days, E.ON_TIME_MAX_DAYS, E.IN_PROGRESS_LABEL, E.ON_TIME_LABEL, E.DELAYED_LABEL
        ),
    }
    return replaced(df, derived)


def validated(bronze: DataFrame, exact_dedupe: bool = True) -> DataFrame:
    """Cleaned rows with parsed dates that pass the date-order rule, before
    the derived columns are recomputed."""
    parsed = parse_dates(clean_batch(bronze, exact_dedupe), (E.ENROLLMENT_DATE, E.COMPLETION_DATE))
    return date_order_filter(parsed, E.ENROLLMENT_DATE, E.COMPLETION_DATE)


def silver_batch(bronze: DataFrame, exact_dedupe: bool = True) -> DataFrame:
    """Bronze rows validated, defaulted, date-typed and enriched: Silver's 35
    columns in raw order. Text is never trimmed or case-folded."""
    return in_order(business_metrics(validated(bronze, exact_dedupe)), E.silver_schema().fieldNames())


def rejection_reasons(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows Silver validation drops, with the reason; ``keep`` names
    extra columns to carry along."""
    return with_reasons(bronze, keep).where(F.col("reason").isNotNull())


def with_reasons(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every Bronze row's key and dates with ``reason``: missing_field when a
    critical field is null, else bad_date_order, or null where Silver keeps the
    row."""
    missing = F.expr(" OR ".join(f"{c} IS NULL" for c in E.CRITICAL_COLUMNS))
    start, end = F.expr(strict_mdy_date(E.ENROLLMENT_DATE)), F.expr(strict_mdy_date(E.COMPLETION_DATE))
    order_ok = date_order_ok(start, end)
    reason = F.when(missing, F.lit("missing_field")).when(~order_ok, F.lit("bad_date_order"))
    return bronze.select(
        *keep, "Student_ID", "Course_ID", E.ENROLLMENT_DATE, E.COMPLETION_DATE, reason.alias("reason")
    )


def dim_student(silver: DataFrame) -> DataFrame:
    return dimension(silver, E.STUDENT_KEY, E.DIM_STUDENT_COLUMNS, student_order())


def dim_course(silver: DataFrame) -> DataFrame:
    return dimension(silver, E.COURSE_KEY, E.DIM_COURSE_COLUMNS, course_order())


def fact_performance(silver: DataFrame) -> DataFrame:
    return in_order(silver, E.FACT_COLUMNS)
