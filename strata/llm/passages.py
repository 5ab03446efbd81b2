"""Removal of passages that repeat across documents.

A passage is ``least_words`` words in a row, a window. Words are compared with
letters A-Z in lower case and without regard to white space. A window that
occurred before, in an earlier document or earlier in its own, is cut; longer
passages go as a whole, since all their windows do.

Only few windows repeat, so they are not all compared. Every window has an
anchor: of the groups of half as many words in it, the one with the smallest
hash. Equal windows have equal anchors, and neighbouring windows mostly share
theirs. Only windows whose anchor occurs more than once are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import BASE, LOWERED, mixed, span_hashes, utf8_bytes, word_spans
from strata.llm.token_files import byte_batches
from strata.sources.store import materialized

PLACES = "digest long, doc_id long, version long, place int"


def joint_hashes(words: np.ndarray, count: int) -> np.ndarray:
    """Hash of every ``count`` words in a row."""
    out = np.zeros(len(words) - count + 1, np.uint64)
    for i in range(count):
        out *= BASE
        out += words[i : i + len(out)]
    return mixed(out)


def windows(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """``(text, place, digest, anchor place, anchor digest)`` of all windows;
    places count the words before them in the text."""
    data, bounds = utf8_bytes(texts)
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    starts, ends, upto = word_spans(data, bounds)
    count = len(starts) - size + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    words = span_hashes(LOWERED[data], starts, ends)
    groups = joint_hashes(words, max(size // 2, 1))
    least, at = groups[:count].copy(), np.zeros(count, np.int64)
    for i in range(1, len(groups) - count + 1):
        less = groups[i : i + count] < least
        np.copyto(least, groups[i : i + count], where=less)
        at[less] = i
    text = np.repeat(np.arange(len(texts)), np.diff(upto))[:count]
    inside = np.flatnonzero(np.arange(count) + size <= upto[text + 1])
    text = text[inside]
    place = inside - upto[text]
    return text, place, joint_hashes(words, size)[inside].view(np.int64), place + at[inside], least[inside].view(np.int64)


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """All windows of ``docs`` (``doc_id``, ``version``, ``text``) that occurred
    before: ``doc_id``, ``version`` and ``places``."""

    def rows(batch: pa.RecordBatch, digests: np.ndarray, text: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        own = pa.array(text)
        return pa.record_batch([pa.array(digests), batch.column("doc_id").take(own), batch.column("version").take(own), pa.array(places.astype(np.int32))], names=["digest", "doc_id", "version", "place"])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text", 4 << 20):
            text, _, _, places, digests = windows(batch.column("text"), size)
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (places[1:] != places[:-1])
            yield rows(batch, digests[new], text[new], places[new])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text", 4 << 20):
            text, places, digests, anchor, _ = windows(batch.column("text"), size)
            lists = batch.column("anchors")
            known = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32 | lists.flatten().to_numpy()
            kept = np.isin(text << 32 | anchor, known)
            yield rows(batch, digests[kept], text[kept], places[kept])

    document = ["doc_id", "version"]
    anchored = docs.mapInArrow(anchors, PLACES)
    # Counting keeps one row a digest and task before the shuffle.
    repeated = materialized(anchored.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest"))
    marked = anchored.join(repeated, "digest").groupBy(*document).agg(F.collect_list("place").alias("anchors"))
    found = materialized(docs.join(marked, document).mapInArrow(candidates, PLACES))
    first = found.groupBy("digest").agg(F.min(F.struct(*document, "place")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A window that overlaps its first occurrence is part of what stays.
    apart = (F.struct(*document) > F.struct("first.doc_id", "first.version")) | (F.col("place") >= F.col("first.place") + size)
    later = found.join(first.select("digest", "first"), "digest").where(apart)
    return later.groupBy(*document).agg(F.sort_array(F.collect_set("place")).alias("places"))


def remove_repeats(
    docs: DataFrame, least_words: int = 24, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All columns of ``docs``, with repeated passages cut from the text, and
    ``removed``: the cut spans as character offsets into the original text.

    A passage stays in the document with the smallest id. Rows without an id
    are left as they are; rows that repeat an id and text are cut alike. Null texts
    stay null. A column named ``removed`` is replaced."""
    docs = docs.drop("removed")
    ids = F.col(id_column).cast("long")
    text = F.col(text_column).cast("string")
    # Rows that repeat an id with another text have places of their own.
    version = F.xxhash64(text)
    texts = docs.select(ids.alias("doc_id"), version.alias("version"), text.alias("text")).where("doc_id is not null and text is not null")
    found = materialized(repeated_windows(texts, least_words)).select(F.col("doc_id").alias("__id"), F.col("version").alias("__version"), F.col("places").alias("__places"))
    joined = docs.join(found, (ids == F.col("__id")) & (version == F.col("__version")), "left").drop("__id", "__version")
    places = "array<struct<begin:int,stop:int>>"
    schema = ", ".join(f"`{n}` {'string' if n == text_column else t}" for n, t in docs.dtypes) + f", removed {places}"
    text_at = docs.columns.index(text_column)

    def cut(text: str, windows: np.ndarray) -> tuple[str, list[dict]]:
        raw = text.encode()
        starts, ends, _ = word_spans(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        breaks = np.flatnonzero(np.diff(windows) > least_words)
        first, last = windows[np.append(0, breaks + 1)], windows[np.append(breaks, len(windows) - 1)]
        runs = zip(starts[first].tolist(), ends[last + least_words - 1].tolist())
        kept, spans, at, chars = [], [], 0, 0
        for begin, stop in runs:
            before, inside = raw[at:begin].decode(), raw[begin:stop].decode()
            kept.append(before)
            chars += len(before)
            spans.append({"begin": chars, "stop": chars + len(inside)})
            chars += len(inside)
            at = stop
        return "".join([*kept, raw[at:].decode()]), spans

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = batch.column(text_at), batch.column("__places")
            touched = np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False)).tolist()
            done = {i: cut(texts[i].as_py(), places[i].values.to_numpy()) for i in touched}
            columns = list(batch.columns[:-1])
            if done:
                changed = texts.to_pylist()
                for i, (text, _) in done.items():
                    changed[i] = text
                columns[text_at] = pa.array(changed, texts.type)
            removed = pa.array([done[i][1] if i in done else [] for i in range(batch.num_rows)], pa.list_(pa.struct([("begin", pa.int32()), ("stop", pa.int32())])))
            yield pa.record_batch([*columns, removed], names=[*batch.schema.names[:-1], "removed"])

    return joined.withColumn(text_column, F.col(text_column).cast("string")).mapInArrow(rewrite, schema)
