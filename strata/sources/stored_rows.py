"""Rows written once, from which later steps choose some.

Choosing one row per key needs the key and what orders its rows, not the other
columns. So only those few columns are shuffled. What they decide comes back as
one bit for each stored row, and the rows are filtered where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedupe import keep_survivor
from strata.sources.store import PACKED, materialized

#: Names a stored row: its file, and its place in the file from 1.
ROW_ID = ("_file", "_place")
#: Up to so many rows, every task gets all bits (128 MB); beyond it, rows and
#: bits are joined by a shuffle.
SHARED_BITS = 1 << 30


class StoredRows:
    """``df`` written to the session's checkpoint folder. ``rows`` reads it back
    with the columns ``ROW_ID``."""

    def __init__(self, df: DataFrame):
        self.columns = df.columns
        self.rows = materialized(df, **PACKED).select(
            "*", F.col("_metadata.file_name").alias("_file"), (F.col("_metadata.row_index") + 1).alias("_place"))
        self.count = self.rows.count()
        self.shared = self.count <= SHARED_BITS

    def only(self, chosen: DataFrame) -> DataFrame:
        """The stored rows that ``chosen`` names by ``ROW_ID``, each once."""
        bucket, bit = F.bitmap_bucket_number("_place"), F.bitmap_bit_position("_place")
        bits = chosen.groupBy("_file", bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
        rows = self.rows.withColumn("_bucket", bucket).withColumn("_bit", bit)
        marked = rows.join(F.broadcast(bits) if self.shared else bits, ["_file", "_bucket"])
        byte = "CAST(conv(hex(substring(_bits, CAST(_bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)"
        return marked.where(f"getbit({byte}, CAST(_bit % 8 AS INT)) = 1").select(*self.columns)

    def one_per_key(self, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
        """The survivors of ``keep_survivor`` among the stored rows."""
        return self.only(keep_survivor(self.rows, keys, order))

    def distinct(self) -> DataFrame:
        """The stored rows, equal ones once (null equals null, NaN equals NaN).
        Rows are compared by the SHA-256 of their values."""
        marked = self.rows.select(row_digest(self.rows, self.columns).alias("_digest"), *ROW_ID)
        return self.only(keep_survivor(marked, ["_digest"], [F.col(c) for c in ROW_ID]))


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of the named columns, the same for equal values: adding zero
    turns -0.0 into 0.0. Nulls are left out with their names."""
    kinds = dict(df.dtypes)
    values = [(F.col(c) + F.lit(0.0) if kinds[c] == "double" else F.col(c)).alias(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*values)), 256)
