"""Opening the input tables of a deployment: a folder of Parquet tables named
``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.sources.drop_folder import read_extract_tables


@dataclass(frozen=True)
class InputTables:
    """The drop folder's manifest and lines, the run calendar and the saved
    report selections, kept as Parquet tables under one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def drop_folder(self) -> tuple[DataFrame, DataFrame]:
        base = self.folder.rstrip("/")
        return read_extract_tables(self.spark, f"{base}/extract_files.parquet", f"{base}/extract_rows.parquet")

    def run_calendar(self) -> DataFrame:
        return self.table("run_calendar")

    def slicer_picks(self) -> DataFrame:
        return self.table("slicer_picks")
