"""Type 2 history: versions of an entity's attributes with validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_versions(observed: DataFrame, key: Sequence[str], attributes: Sequence[str], at: str) -> DataFrame:
    """One row per version: the key, its attributes, ``valid_from``,
    ``valid_to`` (exclusive, null for the current version) and ``is_current``.

    ``observed`` has at most one row per key and date ``at``. A version begins
    where any attribute differs from the observation before (text compared
    exactly, null equal to null), so a return to earlier values begins one too.
    Versions follow from all observations at once: an observation that arrives
    late takes its place by date, and a repeated one changes nothing.
    """
    in_time = Window.partitionBy(*key).orderBy(at)
    values = F.struct(*attributes)
    changed = observed.withColumn("_before", F.lag(values).over(in_time)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
    until = F.lead(at).over(in_time)
    return changed.select(*key, *attributes, F.col(at).alias("valid_from"), until.alias("valid_to"),
                          until.isNull().alias("is_current"))
