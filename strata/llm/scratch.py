"""Intermediate tables that a job removes once it is past them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.sources.store import checkpoint_root


class Scratch:
    """Stores tables in the session's shared checkpoint folder. ``clear``
    removes those that this object wrote."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._written: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{checkpoint_root(self.spark)}/strata-scratch-{uuid.uuid4().hex}"
        self._written.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for written in self._written:
            path = jvm.org.apache.hadoop.fs.Path(written)
            path.getFileSystem(conf).delete(path, True)
        self._written = []
