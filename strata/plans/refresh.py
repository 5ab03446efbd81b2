"""Full refresh: every accepted extract line as one batch, through Bronze,
Silver and Gold, each table overwritten (a new committed version) with no
merging.

Silver is written once and Gold is derived from the written copy, so the
Bronze deduplication and Silver validation run once however many Gold
tables read them. Row counts of every layer come from observations on the
writes themselves, not from extra passes.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame

from strata import enrolments as E
from strata.operators.cleaning import check_null_counts, null_count_exprs
from strata.plans import batch
from strata.plans.incremental import REQUIRED_FACT_COLUMNS
from strata.sources.store import TableStore
from strata.sources.stored_rows import StoredRows


def stored_lines(files: DataFrame, lines: DataFrame) -> StoredRows:
    """Every accepted line with its origin, typed and written once."""
    return StoredRows(batch.typed_lines(files, lines).drop("file_id"))


def refreshed_bronze(lines: StoredRows, run_date: dt.date | str | Column) -> DataFrame:
    """``batch.bronze_batch`` of all stored lines."""
    return batch.stamp(lines.one_per_key(E.KEY, batch.line_order()), run_date, E.RAW_COLUMNS)


def full_refresh(files: DataFrame, lines: DataFrame, store: TableStore, run_date: dt.date | str | Column) -> dict[str, int]:
    """Rebuilds the five tables in ``store`` from the drop folder and returns
    the row count of every layer (raw lines read, then each table)."""
    raw = stored_lines(files, lines)
    bronze = store.publish(E.BRONZE, refreshed_bronze(raw, run_date))
    counts = {"raw": raw.count, "bronze": bronze.rows}
    silver = store.publish(
        E.SILVER, batch.silver_batch(store.read(E.BRONZE), exact_dedupe=False),
        checks=null_count_exprs(E.REQUIRED_SILVER_COLUMNS),
        validate=lambda m: check_null_counts(m, E.SILVER),
    )
    counts["silver"] = silver.rows
    written = store.read(E.SILVER)
    # The three Gold tables read only the written Silver, so their writes run
    # as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        students = pool.submit(store.publish, E.DIM_STUDENT, batch.dim_student(written))
        courses = pool.submit(store.publish, E.DIM_COURSE, batch.dim_course(written))
        fact = pool.submit(lambda: store.publish(
            E.FACT, batch.fact_performance(written), checks=null_count_exprs(REQUIRED_FACT_COLUMNS),
            validate=lambda m: check_null_counts(m, E.FACT),
        ))
        counts["dim_student"] = students.result().rows
        counts["dim_course"] = courses.result().rows
        counts["fact"] = fact.result().rows
    return counts
