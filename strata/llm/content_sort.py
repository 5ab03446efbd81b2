"""Exact deduplication by sorting documents by content.

Spark samples splitters and range-partitions the texts, then each task sorts
its range, spilling to disk as needed. Equal texts end up next to each other,
where whole texts are compared. The splitters are a bounded start of the text
followed by its digest, so they stay small however long the texts are.

A text that makes up a notable part of all rows would fill one range. Such
texts are counted beforehand with map-side aggregation, and their rows need no
sort and no shuffle. There can be at most ``1 / heavy_share`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITTER_CHARS = 64


def mark_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", heavy_share: float = 1 / 500
) -> DataFrame:
    """Adds to every row ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``; columns of ``docs`` with these names are replaced.

    Texts are equal when identical; null counts as empty. The row with the
    largest id of each group stays. Rows without an id stay only where the
    whole group has none; rows that repeat both id and text stay or go
    together. An empty table gives an empty result."""
    added = ("keep_id", "group_size", "kept", "text_sha256")
    rows = docs.drop(*added)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = rows.withColumn("text_sha256", F.sha2(text, 256))
    per_text = [F.max(id_column).alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    total = docs.count()
    heavy = rows.groupBy("text_sha256").agg(*per_text).where(F.col("group_size") > max(100.0, total * heavy_share)).collect()
    digests = [r.text_sha256 for r in heavy]

    equal = Window.partitionBy("text_start", "text_sha256", text)
    marked = (
        rows.where(~F.col("text_sha256").isin(digests))
        .withColumn("text_start", F.substring(text, 1, SPLITTER_CHARS))
        .repartitionByRange("text_start", "text_sha256")
        .withColumns({"keep_id": F.max(id_column).over(equal), "group_size": F.count(F.lit(1)).over(equal)})
        .drop("text_start")
    )
    if heavy:
        counted = docs.sparkSession.createDataFrame(
            [(r.text_sha256, r.keep_id, r.group_size) for r in heavy],
            f"text_sha256 string, keep_id {dict(docs.dtypes)[id_column]}, group_size long",
        )
        marked = marked.unionByName(rows.join(F.broadcast(counted), "text_sha256"))
    return marked.withColumn("kept", F.col(id_column).eqNullSafe(F.col("keep_id")))
