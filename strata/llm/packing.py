"""Packing documents into training sequences of a fixed length.

Only the lengths matter for packing, and there are at most as many lengths as
a sequence has places. So the plan is made from the histogram of lengths:

1. List patterns: a few lengths that together fill a sequence (almost) fully.
2. Fit how often to repeat each pattern, by non-negative least squares of the
   patterns' contents to the histogram.
3. Round down, and pack what is left by best fit, again by length and count.

The plan is a small table: for each length, runs of consecutive ranks and the
sequences they go to. Spark ranks the documents within their length and looks
each one up. Ranks are taken within bounded blocks, so a length that a third
of all documents share is ranked by many tasks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.subwords import ids_crc32, shared_encoder, with_end
from strata.llm.token_files import byte_batches, small_text_batches
from strata.sources.store import materialized

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"
RANK_BLOCK = 50_000


def cut_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's ids with ``end_id``, in pieces of at most ``size``.
    Where a document is longer, its first piece takes the remainder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in byte_batches(batches, "text"):
            ids, ends = with_end(*encoder.encode(batch.column("text")), end_id)
            lengths = np.diff(ends)
            counts = -(-lengths // size)
            row = np.repeat(np.arange(len(lengths)), counts)
            piece = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            first = lengths - (counts - 1) * size
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * size)
            length = np.where(piece == 0, first[row], size)
            begin = ends[row] + start
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": piece.astype(np.int32), "start": start, "length": length,
                "ids_crc32": pa.array([ids_crc32(ids[a : a + n]) for a, n in zip(begin, length)], pa.int64()),
            })

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES)


def patterns(histogram: np.ndarray, size: int, most: int = 4000) -> list[tuple[int, ...]]:
    """Full or nearly full combinations of two to four lengths that occur,
    built around the lengths that hold the most ids."""
    lengths = np.flatnonzero(histogram)
    lengths = lengths[lengths < size]
    if not len(lengths):
        return []
    found: dict[tuple[int, ...], None] = {}

    def close(parts: tuple[int, ...]) -> None:
        """Adds the largest length that still fits."""
        at = np.searchsorted(lengths, size - sum(parts), "right") - 1
        if at >= 0:
            found[tuple(sorted((*parts, int(lengths[at])), reverse=True))] = None

    for a in lengths[::-1].tolist():
        close((a,))
    common = lengths[np.argsort(-histogram[lengths] * lengths, kind="stable")]
    for reach in range(1, len(common)):
        for i in range(reach + 1):
            a, b = int(common[i]), int(common[reach - i])
            if a >= b and a + b < size:
                close((a, b))
                if a + 2 * b < size:
                    close((a, b, b))
        if len(found) >= most:
            break
    return list(found)


def fitted_repeats(combos: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeats of each pattern whose contents come closest to the histogram:
    non-negative least squares by accelerated projected gradients."""
    row = np.repeat(np.arange(len(combos)), [len(c) for c in combos])
    length = np.concatenate([np.array(c) for c in combos])
    held = lambda x: np.bincount(length, x[row], minlength=len(histogram))
    back = lambda r: np.bincount(row, r[length], minlength=len(combos))
    probe = np.ones(len(combos))
    for _ in range(20):
        probe = back(held(probe))
        scale = np.linalg.norm(probe)
        probe /= scale
    x = momentum = np.zeros(len(combos))
    t = 1.0
    for _ in range(rounds):
        step = np.maximum(momentum - back(held(momentum) - histogram) / (1.1 * scale), 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        momentum, x = step + (before - 1) / t * (step - x), step
    return x


def plan_sequences(histogram: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, repeats)``: together they hold every document once."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    combos = patterns(left, size)
    if combos:
        for i in np.argsort(-(repeats := fitted_repeats(combos, left.astype(float)))):
            needs = Counter(combos[i])
            count = min(int(repeats[i]), *(int(left[n]) // k for n, k in needs.items()))
            if count > 0:
                plan.append((combos[i], count))
                for n, k in needs.items():
                    left[n] -= k * count
    # Best fit for the rest: start with the longest, then always add the
    # longest that fits; repeat that content as often as the counts allow.
    lengths = np.flatnonzero(left)
    while len(lengths):
        content, room, taken = [], size, Counter()
        while True:
            at = np.searchsorted(lengths, room, "right") - 1
            while at >= 0 and taken[int(lengths[at])] >= left[lengths[at]]:
                at -= 1
            if at < 0:
                break
            n = int(lengths[at])
            content.append(n)
            taken[n] += 1
            room -= n
        count = min(int(left[n]) // k for n, k in taken.items())
        plan.append((tuple(content), count))
        for n, k in taken.items():
            left[n] -= k * count
        lengths = lengths[left[lengths] > 0]
    return plan


def slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, runs of ranks: where each run begins, its first
    sequence, and its offset there."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: Counter[int] = Counter()
    sequence = 0
    for content, count in plan:
        offset = 0
        for n in content:
            runs[n].append((used[n], sequence, offset))
            used[n] += count
            offset += n
        sequence += count
    return {n: tuple(np.array(column, np.int64) for column in zip(*found)) for n, found in runs.items()}


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Places pieces (``PIECES``) into sequences: adds ``sequence_id`` and
    ``offset``. Sequences are filled from 0 without gaps. ``pieces`` is read
    twice, so it should be a stored table."""
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        histogram[length] = n
    places = slots(plan_sequences(histogram, size))

    blocks = {length: n // RANK_BLOCK + 1 for length, n in counts.items() if n >= RANK_BLOCK}
    per_length = F.create_map(*(F.lit(x).cast("long") for pair in blocks.items() for x in pair))[F.col("length")] if blocks else F.lit(None)
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.coalesce(per_length, F.lit(1)).cast("long")))
    before, upto = {}, Counter()
    if blocks:
        for r in sorted(blocked.where(F.col("length").isin(*blocks)).groupBy("length", "block").count().collect()):
            before[r.length, r.block] = upto[r.length]
            upto[r.length] += r["count"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, block, rank = (batch.column(c).to_numpy() for c in ("length", "block", "rank"))
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            order = np.lexsort((block, length))
            cuts = np.flatnonzero(np.diff(length[order]) | np.diff(block[order])) + 1
            for chosen in np.split(order, cuts) if len(order) else ():
                n = int(length[chosen[0]])
                ranks = rank[chosen] - 1 + before.get((n, int(block[chosen[0]])), 0)
                begins, sequences, offsets = places[n]
                run = np.searchsorted(begins, ranks, "right") - 1
                sequence[chosen] = sequences[run] + ranks - begins[run]
                offset[chosen] = offsets[run]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.record_batch([*kept, pa.array(sequence), pa.array(offset)], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    same = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    return blocked.withColumn("rank", F.row_number().over(same).cast("long")).mapInArrow(place, PACKED)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Packs every document into as few sequences of ``size`` ids as it can.

    Null and empty texts are a lone end id. Rows that repeat an id are packed
    as separate documents. An empty table gives an empty result."""
    with small_text_batches(docs.sparkSession):
        pieces = materialized(cut_documents(docs, tokenizer, end_id, size, id_column, text_column))
    return pack_pieces(pieces, size)
