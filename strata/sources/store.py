"""Keyed, current-state tables kept as Parquet folders, one per write.

Parquet has no row-level update, and overwriting a path while reading it
destroys the input. Each write therefore goes to a folder of its own,
``<root>/<table>/v=<n>``, and a small commit file
``<root>/<table>/_commits/<n>.json`` names the folders that make up the table
from then on. It is written only after the data are complete, so a failed or
refused write is never seen, and a job can be run again after any failure.

* ``publish`` writes a whole table: the new folder replaces all others.
* ``add_day`` writes the rows that one run date brings and nothing else: the
  new folder joins the others, in place of the date's earlier one. A day costs
  what its own rows cost, however large the table is. Readers take each key's
  row from the latest folder that has it, by one shuffle on the key.
* ``fold`` writes the current rows as one folder again, so that reads of a
  table with years of dates don't grow with its history.

Earlier versions stay readable (``read(name, version)``).

Paths go through the Hadoop FileSystem API, so the root may be any file
system Spark can write (HDFS, object stores, local disk).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedupe import keep_survivor
from strata.operators.typing import in_order


#: Tables take about three quarters of the room that Spark's default codec needs.
PACKED = {"compression": "zstd"}


@dataclass(frozen=True)
class Commit:
    table: str
    version: int
    rows: int | None
    info: Mapping[str, object]


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    # --- file system helpers -------------------------------------------------------
    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def _write_text(self, path, text: str) -> None:
        fs = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(path.toString() + ".tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, path):
            raise OSError(f"could not commit {path.toString()}")

    def _read_text(self, path) -> str:
        stream = self._fs(path).open(path)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _highest(self, *parts: str) -> int:
        """The number in the last name that matches a pattern, or 0. Names are
        padded with zeros, and matches come in order of their names."""
        pattern = self._path(*parts)
        found = self._fs(pattern).globStatus(pattern)
        return int(re.sub(r"\D", "", found[len(found) - 1].getPath().getName())) if found else 0

    # --- versions ------------------------------------------------------------------------
    def versions(self, table: str) -> list[int]:
        commits = self._path(table, "_commits")
        fs = self._fs(commits)
        if not fs.exists(commits):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(commits)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json"))

    def _next_version(self, table: str) -> int:
        """One past every committed version and every version folder on disk,
        so a retry after a failed write never reuses (or deletes) the folder
        an earlier attempt left uncommitted."""
        return max(self._highest(table, "_commits", "*.json"), self._highest(table, "v=*")) + 1

    def latest(self, table: str) -> Commit | None:
        found = self._highest(table, "_commits", "*.json")
        return self.commit_info(table, found) if found else None

    def commit_info(self, table: str, version: int) -> Commit:
        info = json.loads(self._read_text(self._path(table, "_commits", f"{version:08d}.json")))
        return Commit(table, version, info["rows"], info)

    def exists(self, table: str) -> bool:
        return self.latest(table) is not None

    def _data_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:08d}"

    def _schema(self, table: str, version: int) -> T.StructType:
        return T.StructType.fromJson(self.commit_info(table, version).info["schema"])

    # --- reads and writes ---------------------------------------------------------------
    def ensure(self, table: str, schema: T.StructType) -> Commit:
        """Opens a table, creating it empty with ``schema`` when it has no
        committed version yet. Other errors surface unchanged."""
        current = self.latest(table)
        if current is not None:
            return current
        version = self._next_version(table)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self._data_path(table, version))
        return self._commit(table, version, 0, schema, [version], created=True)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The table's rows, one per key, at its latest or a given version."""
        v = version if version is not None else self.latest(table).version
        info = self.commit_info(table, v).info
        schema = T.StructType.fromJson(info["schema"])
        if len(info["folders"]) == 1:
            return self._open(table, info["folders"], schema)
        # The folder's number comes from its name, v=<n>.
        rows = self._open(table, info["folders"], schema, f"{self.root}/{table}")
        return keep_survivor(rows, info["keys"], [F.col("v").desc()]).select(*schema.names)

    def _open(self, table: str, folders: Sequence[int], schema: T.StructType, base: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if base is not None:
            reader = reader.option("basePath", base)
        return reader.parquet(*[self._data_path(table, n) for n in folders])

    def read_write(self, table: str, version: int) -> DataFrame:
        """The rows that one write brought, whether or not later ones replaced them."""
        return self._open(table, [version], self._schema(table, version))

    def add_day(self, table: str, source: DataFrame, keys: Sequence[str], day: str,
                checks: Sequence[Column] = (), validate: Callable[[Mapping[str, int]], None] | None = None) -> Commit:
        """Upserts ``source``, the rows of run date ``day``, each key once: rows
        of the table with the same key (null equal to null) are replaced wholly,
        others stay. Only the date's own rows are written. The folder of an
        earlier run of the date is left out from then on, unless it has keys
        that ``source`` lacks, as an upsert deletes nothing. The table must
        exist (``ensure``); ``count_merge`` gives its new number of rows.
        ``checks`` and ``validate`` are those of ``publish``."""
        before = self.latest(table)
        schema = T.StructType.fromJson(before.info["schema"])
        version = self._next_version(table)
        rows = in_order(source, schema.names)
        observed = Observation()
        if checks:
            rows = rows.observe(observed, *checks)
        rows.write.mode("errorifexists").options(**PACKED).parquet(self._data_path(table, version))
        if checks and validate is not None:
            validate(observed.get)
        # An empty table's folder has nothing to add.
        kept = [] if before.rows == 0 else list(before.info["folders"])
        dates = dict(before.info.get("dates", {}))
        earlier = dates.get(day)
        if earlier is not None:
            old, new = self._open(table, [earlier], schema), self._open(table, [version], schema)
            if old.join(new, [old[k].eqNullSafe(new[k]) for k in keys], "left_anti").isEmpty():
                kept.remove(earlier)
        dates[day] = version
        return self._commit(table, version, None, schema, [*kept, version], dates=dates, keys=list(keys))

    def count_merge(self, table: str, before: Commit, commit: Commit) -> tuple[int, int]:
        """How many rows the ``add_day`` behind ``commit`` brought, and how many
        of their keys the table held at ``before``. Reads key columns only; the
        date's keys are the small side of the join."""
        keys = commit.info["keys"]
        brought = self.read_write(table, commit.version).select(*keys)
        if before.rows == 0:
            return brought.count(), 0
        schema = T.StructType([f for f in T.StructType.fromJson(before.info["schema"]) if f.name in keys])
        held = self._open(table, before.info["folders"], schema).alias("held")
        new = brought.select(*[F.col(k).alias(f"_{k}") for k in keys])
        known = held.join(new, [F.col(f"held.{k}").eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")
        # Versions of one key can lie in several folders.
        marked = known.distinct().select(F.lit(0).alias("n"), F.lit(1).alias("k"))
        row = brought.select(F.lit(1).alias("n"), F.lit(0).alias("k")).unionAll(marked).agg(F.sum("n"), F.sum("k")).first()
        return int(row[0] or 0), int(row[1] or 0)

    def note_rows(self, commit: Commit, rows: int) -> None:
        """Keeps a table's number of rows at a version beside its commit."""
        noted = self._path(commit.table, "_rows", f"{commit.version:08d}.json")
        if not self._fs(noted).exists(noted):
            self._write_text(noted, json.dumps(rows))

    def rows(self, commit: Commit) -> int:
        """The table's number of rows at a version; counted only where a run
        stopped before it noted the number."""
        if commit.rows is not None:
            return commit.rows
        noted = self._path(commit.table, "_rows", f"{commit.version:08d}.json")
        if self._fs(noted).exists(noted):
            return int(json.loads(self._read_text(noted)))
        return self.read(commit.table, commit.version).count()

    def fold(self, table: str) -> Commit:
        """Writes the table's current rows as one folder, for faster reads."""
        current = self.latest(table)
        if len(current.info["folders"]) == 1:
            return current
        return self.publish(table, self.read(table), info={"keys": current.info["keys"]})

    def _commit(self, table: str, version: int, rows: int | None, schema: T.StructType, folders: Sequence[int],
                **info) -> Commit:
        payload = {"rows": rows, "schema": schema.jsonValue(), "folders": list(folders), **info}
        self._write_text(self._path(table, "_commits", f"{version:08d}.json"), json.dumps(payload, default=str))
        return Commit(table, version, rows, payload)

    def publish(self, table: str, df: DataFrame, checks: Sequence[Column] = (), info: Mapping[str, object] | None = None,
                validate=None, sort_by: Sequence[str] = (), helper_columns: Sequence[str] = ()) -> Commit:
        """Writes ``df`` as the next version and commits it.

        ``checks`` are aggregates observed during the write itself (no second
        pass), computed before ``helper_columns`` are dropped from what is
        written; ``validate`` receives their values and may raise to refuse
        the commit, leaving the written files unpublished. ``sort_by`` orders
        rows within each file so Parquet statistics let later filters skip
        row groups.
        """
        version = self._next_version(table)
        obs = Observation(f"{table}_v{version}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *checks)
        if helper_columns:
            observed = observed.drop(*helper_columns)
            df = df.drop(*helper_columns)
        if sort_by:
            observed = observed.sortWithinPartitions(*sort_by)
        observed.write.mode("errorifexists").options(**PACKED).parquet(self._data_path(table, version))
        metrics = dict(obs.get)
        if validate is not None:
            validate(metrics)
        return self._commit(table, version, int(metrics["rows"]), df.schema, [version], **(info or {}))

    def register_views(self, tables: Sequence[str], prefix: str = "") -> list[str]:
        """Exposes the latest committed version of each table to SQL as a
        temporary view named ``prefix + table``; returns the view names."""
        names = []
        for table in tables:
            if self.exists(table):
                self.read(table).createOrReplaceTempView(prefix + table)
                names.append(prefix + table)
        return names

    def log_run(self, table: str, run_id: int, df: DataFrame) -> None:
        """Writes a run's rows of a log table as the partition of that run.
        Repeating a run replaces its rows, also when none are left."""
        df.drop("run_id").write.mode("overwrite").parquet(f"{self.root}/{table}/run_id={int(run_id)}")

    def note_run(self, table: str, run_id: int, rows: Sequence[Mapping[str, object]]) -> None:
        """As ``log_run``, for a few rows that the caller has at hand."""
        text = "\n".join(json.dumps(dict(row), default=str) for row in rows)
        path = self._path(table, f"run_id={int(run_id)}", "rows.json")
        out = self._fs(path).create(path, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_notes(self, table: str, schema: T.StructType) -> DataFrame:
        """A log table written by ``note_run``."""
        path = self._path(table)
        if not self._fs(path).exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(path.toString()).select(schema.names)

    def log_runs(self, table: str, df: DataFrame) -> None:
        """Writes the rows of many runs (column ``run_id``) to a log table,
        replacing those of the same runs."""
        self._by_run(df).parquet(f"{self.root}/{table}")

    def note_runs(self, table: str, df: DataFrame) -> None:
        """As ``log_runs``, for a table that ``note_run`` adds to."""
        self._by_run(df).json(f"{self.root}/{table}")

    @staticmethod
    def _by_run(df: DataFrame):
        writer = df.repartition("run_id").write.partitionBy("run_id")
        return writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")

    def read_log(self, table: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{table}"
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        if not self._fs(p).exists(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(schema.names)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return base.rstrip("/")


def materialized(df: DataFrame, **options: str) -> DataFrame:
    """Writes ``df`` as Parquet under a fresh folder of the session's
    checkpoint folder and returns it read back: the lineage is cut, so a
    lost executor recomputes nothing upstream, and later passes scan the
    written columns only. ``options`` are those of the Parquet writer."""
    import uuid

    path = f"{checkpoint_root(df.sparkSession)}/strata-materialized-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
