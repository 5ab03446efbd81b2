"""Token-id datasets: texts encoded once, kept in id order, read by range.

A dataset is a folder of Parquet files. Each row is a segment: the packed ids
(see ``token_blocks``) of consecutive documents, their document ids and sizes.
Parquet brings atomic commits and any file system Spark can reach. Segments
are cut at about ``SEGMENT_IDS`` ids, so memory doesn't grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.subwords import ids_crc32, shared_encoder, with_end
from strata.llm.token_blocks import pack_ids, unpack_ids

SEGMENT_IDS = 1 << 20
#: Encoding needs about 30 bytes of memory for each byte of text in a batch.
BATCH_BYTES = 2 << 20
#: Rows of text that Spark hands to Python at once. Both sides hold such a batch.
TEXT_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
SEGMENTS = "part int, place long, doc_ids array<long>, sizes array<long>, ids binary"
READ_BACK = "doc_id long, start long, n_tokens long, ids_crc32 long"


@contextmanager
def small_text_batches(spark: SparkSession) -> Iterator[None]:
    """While jobs run in this block, Python gets texts in batches of few rows,
    so that long texts need little memory in either process."""
    name, most = TEXT_ROWS
    before = spark.conf.get(name)
    spark.conf.set(name, min(before, most, key=lambda rows: int(rows) if int(rows) > 0 else float("inf")))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def byte_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text. Memory that
    Arrow keeps for later batches is given back when they end, as the process
    may wait for another job."""
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes.astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Writes the ids of every text, each followed by ``end_id``, in
    ascending document order. Null texts count as empty; rows without an id
    come first; rows that repeat an id are all kept, next to each other."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = shared_encoder(tokenizer), 0
        schema = pa.schema([("part", pa.int32()), ("place", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())])
        for batch in byte_batches(batches, "text"):
            ids, ends = with_end(*encoder.encode(batch.column("text")), end_id)
            doc_ids = batch.column("doc_id")
            groups = ends[1:] // SEGMENT_IDS
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield pa.record_batch([
                    pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([place], pa.int64()),
                    pa.array([doc_ids.slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(ends[a : b + 1])], pa.list_(pa.int64())),
                    pa.array([pack_ids(ids[ends[a] : ends[b]])], pa.binary()),
                ], schema=schema)
                place += int(ends[b] - ends[a])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, all from the stored ids."""
    stored = spark.read.schema(SEGMENTS).parquet(path)
    totals = stored.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before, bases = 0, {}
    for row in sorted(totals.collect()):
        bases[row.part] = before
        before += row.n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, place, doc_ids, sizes, ids in zip(*(batch.column(i) for i in range(5))):
                found = unpack_ids(ids.as_py())
                sizes = sizes.values.to_numpy()
                starts = np.cumsum(sizes) - sizes
                yield pa.record_batch({
                    "doc_id": doc_ids.values,
                    "start": starts + bases[part.as_py()] + place.as_py(),
                    "n_tokens": sizes,
                    "ids_crc32": pa.array([ids_crc32(found[a : a + n]) for a, n in zip(starts, sizes)], pa.int64()),
                })

    return stored.mapInArrow(documents, READ_BACK)
