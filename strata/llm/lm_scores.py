"""Scoring of texts by an attention model and by plain word frequencies.

The whole training text is counted: subword ids for the model, and words for
the baseline. The model's weights are trained on all of it too, by the tasks
that hold it. Counts of the most frequent words go to every task; the other
words of each document meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.attention import BATCH, CLASSES, KNOWN_IDS, STEP, AttentionModel
from strata.llm.hashing import word_hashes
from strata.llm.subwords import shared_encoder, with_end
from strata.llm.token_blocks import pack_ids, unpack_ids
from strata.llm.token_files import byte_batches
from strata.sources.store import materialized

PARTS = "doc_id long, n_tokens long, n_known long, base_score double, score double"
#: How often the tasks' copies of the model are averaged while they train.
ROUNDS = 4
#: A model takes at least about so many training steps.
LEAST_STEPS = 600
#: Weights are averaged in steps of 1 / GRAIN.
GRAIN = 1 << 22


def stored_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of all texts, packed by batch."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text"):
            ids, ends = with_end(*shared_encoder(tokenizer).encode(batch.column("text")), end_id)
            one = lambda a: pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a)
            yield pa.record_batch([one(batch.column("doc_id")), one(batch.column("held_out")), one(pa.array(np.diff(ends))), pa.array([pack_ids(ids)], pa.binary())], names=["doc_ids", "held_out", "sizes", "ids"])

    return materialized(docs.mapInArrow(encode, "doc_ids array<long>, held_out array<boolean>, sizes array<long>, ids binary"))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """``(ids, ends, doc_ids, held_out)`` of each stored batch."""
    for i in range(batch.num_rows):
        doc_ids, held, sizes, ids = (batch.column(c)[i] for c in range(4))
        yield unpack_ids(ids.as_py()), np.append(0, np.cumsum(sizes.values.to_numpy())), doc_ids.values, held.values.to_numpy(zero_copy_only=False)


def _training(stored: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(ids, ends)`` of each stored batch's training texts."""
    for batch in stored:
        for ids, ends, _, held in _texts(batch):
            sizes = np.diff(ends)
            yield ids[np.repeat(~held, sizes)], np.append(0, np.cumsum(sizes[~held]))


def fit_model(stored: DataFrame, tokenizer: str) -> AttentionModel:
    """Counts every training id, then trains on every training text."""
    size = shared_encoder(tokenizer).tokenizer.get_vocab_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for ids, _ in _training(batches):
            counts += np.bincount(ids, minlength=size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = np.zeros(size)
    for row in stored.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    tokens = shared_encoder(tokenizer).tokenizer
    model = AttentionModel.start(counts, np.array([(tokens.id_to_token(i) or "").endswith("</w>") for i in range(size)]))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1, np.int64)
        for ids, ends in _training(batches):
            pairs = pairs + model.count_pairs(ids, ends)
        yield pa.record_batch({"id": np.flatnonzero(pairs), "n": pairs[pairs > 0]})

    found = stored.mapInArrow(count_pairs, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros((CLASSES + 1) * (KNOWN_IDS + CLASSES))
    pairs[found.column("id").to_numpy()] = found.column("n").to_numpy()
    model.use_pairs(pairs)
    # A small table is read several times.
    passes = max(1, int(LEAST_STEPS * BATCH * STEP // max(counts.sum(), BATCH * STEP)))
    for i in range(ROUNDS):
        model = train_round(stored, model, i, passes)
    return model


def train_round(stored: DataFrame, model: AttentionModel, i: int, passes: int) -> AttentionModel:
    """The model after round ``i``, in which every ``ROUNDS``-th training text
    has its turn. Each task trains a copy on its texts; the copies' weights are
    averaged in proportion to their windows."""
    sizes = {name: w.size for name, w in model.weights.items()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turn() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for ids, ends in _training(batches):
                lengths = np.diff(ends)
                now = np.arange(len(lengths)) % ROUNDS == i
                yield ids[np.repeat(now, lengths)], np.append(0, np.cumsum(lengths[now]))

        copy = replace(model, weights={name: w.copy() for name, w in model.weights.items()})
        seen = copy.train(turn(), 0.01 * (1 - i / ROUNDS) ** 2, passes)
        # Whole numbers add up to the same sum in any order.
        flat = np.rint(np.concatenate([w.ravel() for w in copy.weights.values()]).astype(float) * GRAIN).astype(np.int64)
        yield pa.record_batch({"place": np.arange(len(flat)), "total": flat * seen, "seen": np.full(len(flat), seen)})

    copies = stored.mapInArrow(learn, "place long, total long, seen long")
    found = copies.groupBy("place").agg(F.sum("total").alias("total"), F.sum("seen").alias("seen")).orderBy("place").toArrow()
    if not found.num_rows or not (seen := found.column("seen")[0].as_py()):
        return model
    flat = (found.column("total").to_numpy() / (GRAIN * seen)).astype(np.float32)
    parts = np.split(flat, np.cumsum(list(sizes.values()))[:-1])
    weights = {name: part.reshape(model.weights[name].shape) for name, part in zip(sizes, parts)}
    return replace(model, weights=weights, trained=model.trained + seen)


def model_scores(stored: DataFrame, model: AttentionModel) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, ends, doc_ids, _ in _texts(batch):
                none = np.zeros(len(doc_ids), np.int64)
                yield pa.record_batch([doc_ids, pa.array(none), pa.array(none), pa.array(none.astype(float)), pa.array(model.score(ids, ends))], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return stored.mapInArrow(score, PARTS)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text"):
            words = np.sort(word_hashes(batch.column("text"))[0])
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else np.zeros(0, np.int64)
            yield pa.record_batch({"word": words[starts].view(np.int64), "n": np.diff(np.append(starts, len(words)))})

    return docs.where(~F.col("held_out")).select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def base_scores(docs: DataFrame, counts: DataFrame, total: int, distinct: int, end_count: int, shared: int = 1 << 18) -> DataFrame:
    """Word-frequency scores in parts, to be added up by document."""
    top = counts.orderBy(F.desc("n"), "word").limit(shared).toArrow()
    words = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, found = words[order], top.column("n").to_numpy()[order]
    whole = total + 0.5 * (distinct + 1)
    end = float(np.log10((end_count + 0.5) / whole))

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text"):
            hashes, upto = word_hashes(batch.column("text"))
            at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
            known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            logs = np.zeros(len(hashes))
            logs[known] = np.log10((found[at[known]] + 0.5) / whole)
            sums, seen = np.append(0, np.cumsum(logs)), np.append(0, np.cumsum(known))
            rare = np.append(0, np.cumsum(~known))[upto].astype(np.int32)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.diff(upto) + 1), pa.array(np.diff(seen[upto]) + (end_count > 0)),
                pa.array(np.diff(sums[upto]) + end), pa.array(np.zeros(batch.num_rows)),
                pa.ListArray.from_arrays(rare, hashes[~known].view(np.int64)),
            ], names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    parts = materialized(docs.select("doc_id", "text").mapInArrow(frequent, f"{PARTS}, rare array<long>"))
    rare = parts.select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / whole)
    rare = rare.groupBy("doc_id").agg(F.count("n").alias("n_known"), F.sum(log).alias("base_score"))
    return parts.drop("rare").unionByName(rare.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), "n_known", "base_score", F.lit(0.0).alias("score")))


def score_texts(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Scores ``docs`` (``doc_id``, ``text``, ``held_out``), learning from the
    rows that aren't held out: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Null texts count as empty: a lone end. Rows that repeat an id count as one
    document, whose scores are added. If all rows are held out, every word is
    unknown and the model is untrained."""
    stored = stored_ids(docs, tokenizer, end_id)
    ends = docs.agg(F.count_if(~F.col("held_out"))).first()[0]
    counts = materialized(word_counts(docs))
    distinct, words = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    total = words + ends
    parts = base_scores(docs, counts, total, distinct + (ends > 0), ends).unionByName(model_scores(stored, fit_model(stored, tokenizer)))
    sums = parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return sums.withColumn("train_tokens", F.lit(total).cast("long"))
