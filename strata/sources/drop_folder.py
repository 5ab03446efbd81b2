"""The drop folder: file versions and their data lines.

A drop folder is described by two DataFrames:

* a *manifest*, one row per written file version: ``file_id``, ``file_path``,
  ``modified_at`` (UTC, without zone), ``header`` (the file's first line);
* its *lines*, one row per data line: ``file_id``, ``line_no`` and the extract's
  fields by position, as text.

``read_extract_tables`` opens the manifest and lines kept as Parquet tables;
``read_csv_folder`` derives the same two DataFrames from CSV files on any
Hadoop file system. Everything downstream works on these two shapes, so the
ingestion rules (time window, header contract, empty files) are the same for
both.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import header_matches
from strata.functions.text import quoted

MANIFEST_COLUMNS = ("file_id", "file_path", "modified_at", "header")


def read_extract_tables(spark: SparkSession, files_path: str, rows_path: str) -> tuple[DataFrame, DataFrame]:
    """Open a drop folder kept as two Parquet tables (manifest and lines)."""
    files = spark.read.parquet(files_path).select(*MANIFEST_COLUMNS)
    rows = spark.read.parquet(rows_path)
    return files, rows


def read_csv_folder(spark: SparkSession, folder: str, names: Sequence[str],
                    day: dt.date | str | None = None) -> tuple[DataFrame, DataFrame]:
    """The manifest and lines of the CSV files under ``folder``, or of those
    modified on the UTC day ``day``.

    Fields keep their text exactly: an empty field is null, a quoted empty one
    is empty text, and quoted fields may hold commas, quotes and line breaks. A
    file of any size stays split across tasks. A line break ends a record when
    the quotes before it in the file are even in number, which follows from the
    count of each earlier split and a running count within the line's own.
    Files without a single character are left out.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if day is not None:
        # These bounds exclude their own instant; the exact window follows below.
        start = dt.datetime.fromisoformat(str(day))
        reader = reader.option("timeZone", "UTC").option("modifiedAfter", (start - dt.timedelta(seconds=1)).isoformat())
        reader = reader.option("modifiedBefore", (start + dt.timedelta(days=1)).isoformat())
    text = reader.load(folder).selectExpr(
        "value", "_metadata.file_path AS file_path",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS modified_at",
        "_metadata.file_block_start AS block", "monotonically_increasing_id() AS pos",
        "length(value) - length(replace(value, '\"', '')) AS quotes",
    )
    if day is not None:
        text = text.where(in_day_window(F.col("modified_at"), day))
    text = text.withColumn("file_id", F.xxhash64("file_path", "modified_at"))
    manifest = text.where("block = 0").groupBy("file_id", "file_path", "modified_at").agg(
        F.rtrim(F.min_by("value", "pos"), F.lit("\r")).alias("header"))

    # Within a split: whether a line has an odd number of quotes before it, and
    # how many records begin up to it if the split itself begins outside or
    # inside a quoted field.
    local = text.selectExpr("*", """coalesce(sum(quotes) OVER (PARTITION BY file_id, block ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS odd""").selectExpr("*", """
        sum(1 - odd) OVER (PARTITION BY file_id, block ORDER BY pos ROWS UNBOUNDED PRECEDING) AS outside""", """
        sum(odd) OVER (PARTITION BY file_id, block ORDER BY pos ROWS UNBOUNDED PRECEDING) AS inside""")
    splits = local.groupBy("file_id", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("outside").alias("outside"), F.max("inside").alias("inside"))
    # One row per split from here on.
    splits = splits.selectExpr("*", """coalesce(sum(quotes) OVER (PARTITION BY file_id ORDER BY block
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS began_inside""").selectExpr(
        "file_id", "block", "began_inside", """coalesce(sum(if(began_inside = 1, inside, outside)) OVER (
        PARTITION BY file_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier""")
    numbered = local.join(splits, ["file_id", "block"]).selectExpr(
        "file_id", "block", "pos", "value", "odd != began_inside AS goes_on", "quotes % 2 = 1 AS turns",
        "earlier + if(began_inside = 1, inside, outside) AS record")
    # Only records with line breaks are put together from several lines.
    whole = numbered.where("NOT goes_on AND NOT turns").select("file_id", "record", "value")
    broken = numbered.where("goes_on OR turns").groupBy("file_id", "record").agg(F.expr(
        "array_join(transform(array_sort(collect_list(struct(block, pos, value))), part -> part.value), '\\n')"
    ).alias("value"))
    options = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "nullValue": uuid.uuid4().hex}
    schema = ", ".join(f"{quoted(n)} STRING" for n in names)
    fields = F.from_csv(F.rtrim("value", F.lit("\r")), schema, options).alias("fields")
    lines = whole.unionByName(broken).where("record > 1").select(
        "file_id", (F.col("record") - 1).cast("int").alias("line_no"), fields)
    return manifest, lines.selectExpr("file_id", "line_no", "fields.*")


def in_day_window(modified_at: Column, day: dt.date | str) -> Column:
    """True for instants in [day 00:00, next day 00:00) UTC."""
    start = F.lit(str(day)).cast("date")
    return (modified_at >= start.cast("timestamp_ntz")) & (
        modified_at < F.date_add(start, 1).cast("timestamp_ntz")
    )


def window_date(modified_at: Column) -> Column:
    """The UTC day a modification time falls on."""
    return F.to_date(modified_at.cast("timestamp_ntz"))


def files_in_window(files: DataFrame, day: dt.date | str) -> DataFrame:
    """File versions modified within the UTC day ``day``; every version of a
    rewritten path counts."""
    return files.where(in_day_window(F.col("modified_at"), day))


def files_for_runs(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Pairs of run and file version whose modification time falls in the run
    date's UTC day: an equi-join on the window date, so it stays a hash join
    however many runs and files there are."""
    dated = files.withColumn("_day", window_date(F.col("modified_at")))
    return runs.join(dated, runs["run_date"] == dated["_day"], "inner").drop("_day")


def with_header_check(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Adds ``header_ok``: the header lists ``names`` in order, ignoring case
    and spaces around each name."""
    return files.withColumn("header_ok", header_matches(F.col("header"), names))


def accepted_files(files: DataFrame, names: Sequence[str]) -> DataFrame:
    return with_header_check(files, names).where("header_ok").drop("header_ok")


def attach_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given file versions, with the manifest's columns (its
    ``header`` excepted), such as ``file_path`` and ``modified_at``.

    The manifest side is small (one row per file) and AQE turns this into a
    broadcast join at runtime when its measured size allows; nothing is forced.
    """
    return lines.join(files.drop("header"), "file_id", "inner")


def line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines per file version (0 for a header-only file). Lines are
    counted per file_id with a partial aggregate before the shuffle."""
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    return files.join(counts, "file_id", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    )
