"""Landing: headed CSV text, one directory per processing date.

Landing keeps every line of every accepted file exactly as written, plus
the line's origin (``file_path``, ``modified_at``, ``line_no``) so later
layers can choose a defined survivor. A run replaces its date's directory
(dynamic partition overwrite), so rerunning a date never duplicates lines.

CSV cannot tell an empty field from a missing one, so each row also carries
``null_mask``: one character per field, ``1`` where the field is null. With
it, null, empty text, surrounding spaces, quotes, commas, line breaks and
any Unicode text all read back exactly as written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import quoted

PARTITION = "processing_date"
ORIGIN = ("file_path", "modified_at", "line_no")
MASK = "null_mask"
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Quoted fields may hold line breaks, so a file is never split anyway.
_PACKED = {"compression": "gzip", "zlib.compress.level": "FOUR"}
# Dates that a task writes side by side; with more it sorts its lines by date.
_OPEN_DATES = ("spark.sql.maxConcurrentOutputFileWriters", "64")


def _mask(fields: Sequence[str]) -> str:
    return "concat(" + ", ".join(f"if({quoted(f)} IS NULL, '1', '0')" for f in fields) + ")"


def _as_text(df: DataFrame, fields: Sequence[str], *partitions: str) -> DataFrame:
    return df.selectExpr(
        *[f"CAST({p} AS STRING) AS {p}" for p in partitions], "file_path",
        f"date_format(CAST(modified_at AS TIMESTAMP_NTZ), '{_TIME_FORMAT}') AS modified_at",
        "CAST(line_no AS STRING) AS line_no", *map(quoted, fields), f"{_mask(fields)} AS {MASK}",
    )


def write_landing(df: DataFrame, root: str, fields: Sequence[str], replace: bool = True,
                  extra_partitions: Sequence[str] = ()) -> None:
    """Writes rows with ``processing_date``, the origin columns and ``fields``
    under ``root``, one CSV directory per date (and per value of any
    ``extra_partitions``). ``replace`` overwrites only the partitions present
    in ``df``; otherwise the rows are appended."""
    out = _as_text(df, fields, PARTITION, *extra_partitions)
    writer = out.write.partitionBy(PARTITION, *extra_partitions).options(**_CSV, **_PACKED)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    conf, (name, most) = df.sparkSession.conf, _OPEN_DATES
    before = conf.get(name)
    conf.set(name, most)
    try:
        writer.csv(root)
    finally:
        conf.set(name, before)


def write_landing_date(df: DataFrame, root: str, fields: Sequence[str], day: dt.date) -> None:
    """Replaces the partition of ``day`` with the rows of ``df``. Without rows
    the partition is left empty, so a rerun never keeps stale lines."""
    _as_text(df, fields).write.mode("overwrite").options(**_CSV, **_PACKED).csv(f"{root}/{PARTITION}={day.isoformat()}")


def landing_schema(fields: Sequence[str], extra_partitions: Sequence[str] = ()) -> T.StructType:
    cols = ["file_path", "modified_at", "line_no", *fields, MASK, PARTITION, *extra_partitions]
    return T.StructType([T.StructField(c, T.StringType(), True) for c in cols])


def read_landing(spark: SparkSession, root: str, fields: Sequence[str], extra_partitions: Sequence[str] = ()) -> DataFrame:
    """All of Landing, values restored exactly: processing_date, file_path,
    modified_at (timestamp), line_no (int) and ``fields`` as text. A filter on
    ``processing_date`` prunes to that date's directory."""
    raw = spark.read.schema(landing_schema(fields, extra_partitions)).options(**_CSV).option("multiLine", "true").csv(root)
    return _restore(raw, fields, extra_partitions)


def _restore(raw: DataFrame, fields: Sequence[str], extra_partitions: Sequence[str]) -> DataFrame:
    restored = [
        f"if(substring({MASK}, {i}, 1) = '1', NULL, coalesce({quoted(f)}, '')) AS {quoted(f)}"
        for i, f in enumerate(fields, 1)
    ]
    return raw.selectExpr(
        PARTITION, "file_path", f"to_timestamp(modified_at, '{_TIME_FORMAT}') AS modified_at",
        "CAST(line_no AS INT) AS line_no", *restored, *extra_partitions,
    )


def partition_path(root: str, day: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{PARTITION}={day}"


def read_landing_date(spark: SparkSession, root: str, fields: Sequence[str], day: dt.date | str) -> DataFrame:
    """One date's Landing rows, listing only that date's directory; a date
    that was never landed gives no rows."""
    folder = partition_path(root, day)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], read_schema(fields))
    raw = (
        spark.read.schema(landing_schema(fields)).options(**_CSV).option("multiLine", "true")
        .option("basePath", root).csv(folder)
    )
    return _restore(raw, fields, ())


def read_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField(PARTITION, T.StringType(), True),
            T.StructField("file_path", T.StringType(), True),
            T.StructField("modified_at", T.TimestampType(), True),
            T.StructField("line_no", T.IntegerType(), True),
        ]
        + [T.StructField(f, T.StringType(), True) for f in fields]
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
