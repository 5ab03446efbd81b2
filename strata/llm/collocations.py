"""Phrases whose words belong together, mined from texts by Toivonen's method.

Phrases that occur often in a sample are proposed, longer ones from shorter ones. A pass over all texts then
counts, exactly, every phrase whose two halves (without its last and without its
first word) are proposed: the proposals and their negative border. A phrase can
only be frequent if both halves are, so nothing frequent is missed as long as
every frequent phrase found was proposed. Where the border turns out frequent,
it joins the proposals and a further pass counts what became possible, until no
new frequent phrase appears.

Proposals are kept as a bit table of fixed size, which is the only thing sent to
all tasks. Phrases that share a bit with a proposal are counted as well, which
costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch
from strata.llm.token_files import byte_batches

LONGEST = 5
#: Bits in the table of proposals.
SLOTS = 1 << 26
BLOCK_BYTES = 4 << 20
COUNTED = "lang string, size int, phrase string, slot int, n long"

LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
#: Bytes that end a piece of text, and those that end a word.
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(10, 14)]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[9, 32]] = True


def blocks(texts: list[str]) -> Iterator[np.ndarray]:
    """The lower-cased bytes of texts in blocks that end where a piece does."""
    data = LOWERED[np.frombuffer("\n".join(texts).encode(), np.uint8)]
    begin = 0
    while begin < len(data):
        end = begin + BLOCK_BYTES
        while end < len(data) and not ENDS_PIECE[data[end]]:
            end += 1
        yield data[begin:end]
        begin = end


def count_phrases(data: np.ndarray, lang: str, proposed: np.ndarray | None, counted: np.ndarray | None) -> Iterator[dict]:
    """Counts phrases in one block, all or those with both halves in
    ``proposed``. Phrases with both halves in ``counted`` are left out, as an
    earlier pass counted them; single words belong to the first pass."""
    inside = ~ENDS_WORD[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return
    piece = np.cumsum(ENDS_PIECE[data])[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside].tobytes()))
    words = words.dictionary_encode()
    codes, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)

    def bit(table: np.ndarray | None, slots: np.ndarray) -> np.ndarray:
        return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1 if table is not None else np.ones(len(slots), bool)

    def spread(mixed: np.ndarray) -> np.ndarray:
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(SLOTS)).astype(np.int64)

    mixed = hashes ^ pd.util.hash_array(np.array([lang], object), categorize=False)
    phrases, slots = distinct, spread(mixed)
    # Of the phrase that begins at each word: its number, and whether it was proposed and counted before.
    number = codes
    alive, old = bit(proposed, slots)[codes], bit(counted, slots)[codes] if counted is not None else np.zeros(len(codes), bool)
    if counted is None:
        yield {"size": 1, "phrase": distinct, "slot": slots, "n": np.bincount(codes)}
    for size in range(2, LONGEST + 1):
        last = len(codes) - size + 1
        if last <= 0:
            return
        at = np.flatnonzero((piece[:last] == piece[size - 1 :]) & alive[:last] & alive[1 : last + 1])
        if not len(at):
            return
        keys, first, inverse, n = np.unique(
            number[at] * len(distinct) + codes[at + size - 1], return_index=True, return_inverse=True, return_counts=True)
        begins = at[first]
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(number[begins])), distinct.take(pa.array(codes[begins + size - 1])),
                                              pa.scalar(" ", pa.large_string()))
        mixed = mixed[number[begins]] * np.uint64(0x9E3779B97F4A7C15) + hashes[codes[begins + size - 1]]
        slots = spread(mixed)
        known = old[begins] & old[begins + 1]
        new = ~known
        yield {"size": size, "phrase": phrases.filter(pa.array(new)), "slot": slots[new], "n": n[new]}
        number = np.zeros(last, np.int64)
        number[at] = inverse
        alive[:], old[:] = False, False
        alive[at] = bit(proposed, slots)[inverse]
        # A bit says nothing of a phrase that the earlier pass didn't come to.
        old[at] = (known & bit(counted, slots))[inverse]


def phrase_counts(docs: DataFrame, proposed=None, counted=None) -> DataFrame:
    """Exact counts of phrases per ``lang``; ``proposed`` and ``counted`` are
    broadcast bit tables or None."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [table.value if table is not None else None for table in (proposed, counted)]
        for batch in byte_batches(batches, "text", BLOCK_BYTES):
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                for data in blocks(batch.column("text").filter(pc.equal(langs, lang)).to_pylist()):
                    for found in count_phrases(data, lang, *tables):
                        rows = len(found["n"])
                        yield pa.RecordBatch.from_arrays([
                            pa.repeat(lang, rows), pa.repeat(pa.scalar(found["size"], pa.int32()), rows),
                            found["phrase"].cast(pa.string()), pa.array(found["slot"], pa.int32()), pa.array(found["n"], pa.int64()),
                        ], ["lang", "size", "phrase", "slot", "n"])

    return docs.mapInArrow(count, COUNTED).groupBy("lang", "size", "phrase").agg(
        F.sum("n").alias("a"), F.first("slot").alias("slot"))


def bit_table(phrases: DataFrame) -> np.ndarray:
    """A bit for every phrase's slot. Spark sets the bits; the driver receives
    the table, whose size is fixed."""
    slot = F.col("slot").cast("long")
    # Slots are brought together first: a task's own bitmaps would be as large as the whole table.
    parts = phrases.select(slot.alias("slot"), F.expr("bitmap_bucket_number(CAST(slot AS BIGINT) + 1)").alias("part")).repartition(
        "part").groupBy("part").agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bits"))
    table = np.zeros(SLOTS // 8, np.uint8)
    for row in parts.toLocalIterator():
        begin = (row["part"] - 1) * len(row["bits"])
        table[begin : begin + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table


def frequent_phrases(docs: DataFrame, least: int, scratch: Scratch, sample_every: int = 8) -> DataFrame:
    """Every phrase of up to five words that occurs ``least`` times or more in
    its language (``lang``, ``size``, ``phrase``, ``a``), and all words."""
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(sample_every)) == 0)
    # Well below the expected count, so that few frequent phrases are missed.
    enough = max(least // (sample_every * 4), 1)
    return close(docs, least, close(sample, enough, np.zeros(SLOTS // 8, np.uint8), scratch)[1], scratch)[0]


def close(docs: DataFrame, least: int, table: np.ndarray, scratch: Scratch) -> tuple[DataFrame, np.ndarray]:
    """Counts phrases from the proposals in ``table`` on, in as many passes as it
    takes until every frequent phrase is proposed; returns the counts of frequent
    phrases and of all words, and the final proposals."""
    context = docs.sparkSession.sparkContext
    found, counted = None, None
    while True:
        proposed = context.broadcast(table)
        new = scratch.keep(phrase_counts(docs, proposed, counted).where((F.col("a") >= least) | (F.col("size") == 1)))
        found = new if found is None else found.unionByName(new)
        frequent = bit_table(new.where((F.col("a") >= least) & (F.col("size") < LONGEST)))
        if not (frequent & ~table).any():
            return found, table
        counted, table = proposed, table | frequent


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_column: str = "lang",
                      text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of two to five words per language, by how much more
    often they occur than their parts would by chance.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of the two parts at the cut that explains it best), ``n`` (all
    words of the language) and ``score``, the whole part of 1000·a·n / (l·r).
    Phrases that only occur inside one longer phrase are left out. Null texts
    count as empty, and a null language as ``und``; repeated rows count each
    time. Tables without words give no rows.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    found = frequent_phrases(texts, least, scratch)
    sizes = found.where("size = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = found.where(F.col("a") >= least).select("lang", "size", "phrase", "a")
    phrases = frequent.where("size > 1")

    # A phrase with as many occurrences as one that holds it never stands alone.
    held = phrases.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    alone = phrases.join(held, ["lang", "phrase", "a"], "left_anti")
    cuts = alone.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).selectExpr(
        "lang", "phrase", "a", "cut", "substring_index(phrase, ' ', cut) AS first", "substring_index(phrase, ' ', cut - size) AS rest")
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(F.broadcast(sizes), "lang").withColumn(
        # 38 digits hold the products of any counts below 10^17.
        "score", F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) div (CAST(l AS DECIMAL(38, 0)) * r)"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.expr(
        "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)")).where(F.col("rank") <= top)
    result = Scratch(docs.sparkSession).keep(ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
    scratch.clear()
    return result
