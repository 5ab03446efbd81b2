"""Quality classification by votes of similar labelled documents.

A document's terms say how it is written: pairs of neighbouring character
kinds (letters, capitals, digits, each sign), and how often a word follows
itself. A singular value decomposition of the labelled documents' weighted
terms gives latent-semantic vectors. These are few, so every task holds them
all. Each document is compared with all of them in blocks, and its nearest
neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import utf8_bytes, word_hashes
from strata.llm.token_files import byte_batches

#: Kinds of bytes: letter, capital, digit, space, line break, then a kind for
#: each ASCII sign. Bytes of non-ASCII characters count as letters.
KIND = np.zeros(256, np.uint8)
KIND[65:91], KIND[48:58], KIND[[9, 11, 12, 13, 32]], KIND[10] = 1, 2, 3, 4
SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
KIND[SIGNS] = np.arange(5, 5 + len(SIGNS))
KINDS = 5 + len(SIGNS)
TERMS = KINDS * KINDS + 1


def term_shares(texts: pa.Array) -> np.ndarray:
    """A row for each text: the square roots of its terms' shares."""
    data, bounds = utf8_bytes(texts)
    kinds = KIND[data[bounds[0] : bounds[-1]]].astype(np.int64)
    bounds = bounds - bounds[0]
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), lengths)
    shares = np.zeros((len(texts), TERMS))
    if len(kinds) > 1:
        within = text[1:] == text[:-1]
        pair = text[:-1] * TERMS + kinds[:-1] * KINDS + kinds[1:]
        shares = np.bincount(pair[within], minlength=len(texts) * TERMS).reshape(-1, TERMS).astype(float)
        shares /= np.maximum(lengths, 1)[:, None]
    words, upto = word_hashes(texts)
    if len(words) > 1:
        again = np.append(0, np.cumsum(words[1:] == words[:-1]))
        counts = np.diff(upto)
        some = counts > 1
        shares[some, -1] = (again[upto[1:][some] - 1] - again[upto[:-1][some]]) / counts[some]
    return np.sqrt(shares)


@dataclass(frozen=True)
class NeighbourVotes:
    """Labelled latent-semantic vectors of unit length, and how to get there
    from terms."""

    weights: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray, size: int = 24, neighbours: int = 15) -> NeighbourVotes:
        weights = 1 + np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0)))
        weighted = shares * weights
        centre = weighted.mean(axis=0)
        _, vectors = np.linalg.eigh((weighted - centre).T @ (weighted - centre))
        model = cls(weights, centre, vectors[:, ::-1][:, :size].copy(), np.zeros((0, size)), labels.astype(float), min(neighbours, len(labels)))
        return cls(model.weights, model.centre, model.axes, model.latent(shares), model.labels, model.neighbours)

    def latent(self, shares: np.ndarray) -> np.ndarray:
        points = (shares * self.weights - self.centre) @ self.axes
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors."""
        likeness = self.latent(shares) @ self.vectors.T
        nearest = np.argpartition(-likeness, self.neighbours - 1, axis=1)[:, : self.neighbours]
        # Near ties in angle are common, so similarity is sharpened.
        weight = np.exp(20 * (np.take_along_axis(likeness, nearest, 1) - 1))
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def held_out(id_column: Column, folds: int, fold: int) -> Column:
    """Whether a row's id, hashed as text, falls into ``fold``."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 2500) -> NeighbourVotes | None:
    """Learns from at most ``most_labelled`` rows of ``labels`` (``id`` and
    ``label``), chosen by a hash of the id, with their texts in ``docs``
    (``id`` and ``text``). None if no labelled document has a text row."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text"):
            shares = term_shares(batch.column("text")).astype(np.float32)
            yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array([row.tobytes() for row in shares], pa.binary())], names=["id", "label", "terms"])

    chosen = labels.where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id", "label").limit(most_labelled)
    rows = docs.join(F.broadcast(chosen), "id").select("id", F.col("label").cast("double"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.mapInArrow(terms, "id long, label double, terms binary").toArrow()
    if not found.num_rows:
        return None
    order = np.argsort(found.column("id").to_numpy(), kind="stable")
    shares = np.frombuffer(b"".join(found.column("terms").to_pylist()), np.float32).reshape(-1, TERMS).astype(float)
    return NeighbourVotes.fit(shares[order], found.column("label").to_numpy()[order])


def score_quality(docs: DataFrame, model: NeighbourVotes | None) -> DataFrame:
    """``id`` and ``score`` from 0 to 1 for every row of ``docs`` (``id`` and
    ``text``). Null texts are scored as empty ones. Without a model every
    document scores 1, so that nothing is rejected unseen."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_batches(batches, "text", 4 << 20):
            for i in range(0, part.num_rows, 1024):
                batch = part.slice(i, 1024)
                scores = np.ones(batch.num_rows) if model is None else model.score(term_shares(batch.column("text")))
                yield pa.record_batch([batch.column("id"), pa.array(scores)], names=["id", "score"])

    return docs.select(F.col("id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "id long, score double")
