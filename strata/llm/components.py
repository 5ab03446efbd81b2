"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch
from strata.sources.store import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``links`` (``a`` and ``b``, long).

    Alternates between linking a node's larger neighbours and then its smaller
    ones to the smallest, until every node is linked to its component alone.
    The number of rounds grows with the logarithm of the component size."""
    scratch = Scratch(links.sparkSession)
    links = scratch.keep(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lower = larger.groupBy("a").agg(F.min("b").alias("least"))
        rest = larger.join(lower, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = scratch.keep(rest.unionByName(lower.select("a", F.col("least").alias("b"))).distinct())
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    ends = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    found = materialized(links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends))
    scratch.clear()
    return found
