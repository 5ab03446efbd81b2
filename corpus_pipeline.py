"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept, and the
folder of input tables. Its result is stored before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.content_sort import mark_copies
from strata.llm.packing import pack_documents
from strata.llm.parity_join import near_duplicates
from strata.llm.passages import remove_repeats
from strata.llm.quality import score_quality
from strata.llm.queries import LEAST_QUALITY, quality_model, table
from strata.llm.subwords import tokenizer_file
from strata.sources.store import checkpoint_root


def numbered(docs: DataFrame) -> DataFrame:
    """Adds ``row``, a number of its own for each row, since ids can be null or
    repeat. Numbers follow the places of rows in stored tables, so that reading
    a table again gives the same ones."""
    return docs.withColumn("row", F.monotonically_increasing_id())


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text the quality classifier doesn't reject."""
    rows = numbered(docs)
    model = quality_model(docs, table(spark, sf_dir, "labels"))
    bad = score_quality(rows.select(F.col("row").alias("id"), "text"), model).where(F.col("score") < LEAST_QUALITY)
    return rows.join(bad.select(F.col("id").alias("row")), "row", "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group with the same text: that with the largest id, and
    of rows that repeat it the last."""
    rows = numbered(docs).withColumn("place", F.struct("doc_id", "row"))
    return mark_copies(rows, id_column="place").where("kept").select(docs.columns)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, and
    of rows that repeat it the first. Rows without an id come last."""
    rows = numbered(docs)
    groups = near_duplicates(rows, id_column="row").select(F.col("doc_id").alias("row"), "component_id")
    several = groups.where("row <> component_id").select("component_id").distinct()
    members = groups.join(several, "component_id", "left_semi").join(rows.select("row", "doc_id"), "row")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(place).alias("first")).select(F.col("first.row").alias("row"))
    others = members.join(first, "row", "left_anti").select("row")
    return rows.join(others, "row", "left_anti").select(docs.columns)


def keep_first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that earlier documents have; documents of which
    nothing is left go."""
    cut = remove_repeats(docs).where((F.size("removed") == 0) | (F.trim(F.translate("text", "\n\t\r", "   ")) != ""))
    return cut.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", keep_one_copy),
    ("near_copies", keep_one_version),
    ("repeated_passages", keep_first_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
