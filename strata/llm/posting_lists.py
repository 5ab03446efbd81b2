"""Approximate nearest neighbours through balanced posting lists.

A bounded sample of the vectors is split again and again at its largest
cluster, which gives centroids of about equal weight. Every vector then joins
the list of its nearest centroid, and also those of other centroids that are
nearly as close, so that vectors at a border are found from either side. A
query reads the lists whose centroids are not much farther than its nearest,
and more of them until they hold enough vectors. How far queries must look
depends on the table: some of them are compared with all vectors, and the reach
grows until the lists they read hold nearly all of their true neighbours.
Centroids are found by walking a graph of neighbouring centroids in memory, or
by comparing all of them if a large part is wanted.

Nearness is the inner product. Adding one coordinate that brings all vectors
to the same length turns it into distance, so lists and pruning work on that.
Lists are read in blocks, as are the queries of a list: a list that holds a
third of all vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import materialized

BLOCK_ROWS = 8192
LISTED = "id long, vector array<double>, asks boolean, lists array<int>"
FOUND = "query_id long, vec_id long, score double"


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def split_balanced(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centroids (fewer if points repeat): the largest cluster is
    cut in two until there are enough."""
    rng = np.random.default_rng(0)
    heap, done = [(-len(points), 0, points)], []
    serial = 1
    while heap and len(heap) + len(done) < count:
        size, _, members = heapq.heappop(heap)
        centre = members.mean(axis=0)
        axis = members[rng.integers(len(members))] - centre
        for _ in range(rounds):  # leading direction of the cluster
            axis = (members - centre).T @ ((members - centre) @ axis)
            length = np.linalg.norm(axis)
            if length < 1e-12:
                break
            axis /= length
        along = (members - centre) @ axis
        upper = along > np.median(along)
        if not upper.any():
            upper = along >= np.median(along)
        if upper.all() or not upper.any():
            done.append(members)
            continue
        for part in (members[upper], members[~upper]):
            heapq.heappush(heap, (-len(part), serial, part))
            serial += 1
    return np.array([part.mean(axis=0) for part in [*done, *(part for _, _, part in heap)]])


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each with links to its nearest ones."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, degree: int = 24) -> CentroidGraph:
        degree = min(degree, len(centroids))
        norms = (centroids**2).sum(axis=1)
        links = np.empty((len(centroids), degree), np.int64)
        for i in range(0, len(centroids), 1024):
            distance = norms - 2 * centroids[i : i + 1024] @ centroids.T
            links[i : i + 1024] = np.argpartition(distance, degree - 1, axis=1)[:, :degree]
        return cls(centroids, links, np.unique(np.linspace(0, len(centroids) - 1, 64).astype(np.int64)))

    def _distances(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        near = self.centroids[ids]
        return np.maximum((near**2).sum(axis=-1) - 2 * np.einsum("nkd,nd->nk", near, points) + (points**2).sum(axis=1)[:, None], 0)

    def nearest(self, points: np.ndarray, count: int, beam: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, distances)`` of the nearest centroids found, nearest first.
        Each step follows the links of the best ``beam`` centroids so far."""
        count = min(count, len(self.centroids))
        if 8 * count > len(self.centroids):
            return self.ranked(points, count)
        ids = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        held = self._best(points, ids, max(count, beam))
        for _ in range(32):
            linked = self.links[held[0][:, :beam]].reshape(len(points), -1)
            better = self._best(points, np.hstack([held[0], linked]), max(count, beam))
            if np.array_equal(better[0][:, :beam], held[0][:, :beam]) and better[0].shape == held[0].shape:
                held = better
                break
            held = better
        return held[0][:, :count], np.sqrt(held[1][:, :count])

    def ranked(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The same by comparing all centroids."""
        distances = np.maximum((self.centroids**2).sum(axis=1) - 2 * points @ self.centroids.T + (points**2).sum(axis=1)[:, None], 0)
        order = np.argsort(distances, axis=1, kind="stable")[:, :count]
        return order, np.sqrt(np.take_along_axis(distances, order, 1))

    def _best(self, points: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.sort(ids, axis=1)
        distances = self._distances(points, ids)
        distances[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
        order = np.argsort(distances, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(ids, order, 1), np.take_along_axis(distances, order, 1)


@dataclass(frozen=True)
class ListChoice:
    """Which lists a query reads. ``own`` has the number of vectors whose
    nearest centroid is the list's, so no vector counts twice."""

    graph: CentroidGraph
    own: np.ndarray
    count: int
    probes: int
    reach: float

    def wider(self) -> ListChoice:
        probes = min(2 * self.probes, len(self.own))
        return replace(self, probes=probes, reach=self.reach * 1.3 if probes < len(self.own) else np.inf)

    def lists(self, points: np.ndarray) -> list[np.ndarray]:
        """Nearest first. They hold ``count`` vectors besides the query's own,
        if the table does."""
        lists, distances = self.graph.nearest(points, self.probes)
        upto = np.cumsum(self.own[lists], axis=1)
        read = (distances <= distances[:, :1] * self.reach + 1e-12) | (upto - self.own[lists] <= self.count)
        chosen = [row[kept] for row, kept in zip(lists, read)]
        for i in np.flatnonzero(upto[:, -1] <= self.count):
            order = self.graph.ranked(points[i : i + 1], len(self.own))[0][0]
            chosen[i] = order[: np.searchsorted(np.cumsum(self.own[order]), self.count, "right") + 1]
        return chosen


def true_neighbours(held: DataFrame, ids: np.ndarray, points: np.ndarray, count: int) -> DataFrame:
    """``query`` (its place in ``ids``), ``score`` and ``lists`` of the
    ``count`` nearest of all vectors in ``held``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[float, int, list[int]]]] = [[] for _ in ids]
        for whole in batches:
            for i in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(i, BLOCK_ROWS)
                others, lists = batch.column("id").to_numpy(), batch.column("lists")
                scores = points @ matrix(batch.column("vector")).T
                scores[ids[:, None] == others] = -np.inf
                most = min(count, len(others))
                top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                for query, places in enumerate(top):
                    least = best[query][-1][0] if len(best[query]) == count else -np.inf
                    better = [(float(scores[query, j]), int(others[j]), lists[int(j)].as_py()) for j in places if scores[query, j] > least]
                    if better:
                        best[query] = sorted([*best[query], *better], reverse=True)[:count]
        rows = [(query, score, lists) for query, own in enumerate(best) for score, _, lists in own]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.float64(), pa.list_(pa.int32())))], names=["query", "score", "lists"])

    nearest = Window.partitionBy("query").orderBy(F.desc("score"))
    found = held.mapInArrow(compare, "query int, score double, lists array<int>")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).drop("rank")


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``vector`` in doubles: without null, zero or non-finite ones."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def search_neighbours(
    vectors: DataFrame,
    query_every: int,
    count: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    per_list: int = 400,
    most_lists: int = 16_384,
    sample_rows: int = 100_000,
    border: float = 1.05,
    reach: float = 1.3,
    most_copies: int = 4,
    probes: int = 48,
    least_recall: float = 0.98,
    measured_queries: int = 256,
) -> DataFrame:
    """The ``count`` nearest found for each row whose id is divisible by
    ``query_every``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A vector joins lists within ``border`` times its smallest centroid
    distance, ``most_copies`` at most; a query reads those within ``reach``
    times its own, ``probes`` at most, and more if they hold fewer than
    ``count`` other vectors. Both grow until ``measured_queries`` of the queries
    find ``least_recall`` of their true neighbours. Centroids come from a sample
    of ``sample_rows``; every row is listed. Ties go to the smaller id. All
    vectors must have the same length. Ids are expected to be unique."""
    usable = usable_vectors(vectors, id_column, vector_column)
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    rows, longest = usable.agg(F.count(F.lit(1)), F.max(norm)).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], result)
    longest *= 1 + 1e-9

    def level(points: np.ndarray, asks: np.ndarray) -> np.ndarray:
        """Points of equal length, with an added coordinate."""
        norms = (points**2).sum(axis=1)
        rest = np.where(asks, 0, np.sqrt(np.maximum(longest - norms, 0)))
        scale = np.where(asks, np.sqrt(longest / norms), 1)
        return np.column_stack([points * scale[:, None], rest]) / np.sqrt(longest)

    sample = usable.select("vector") if rows <= sample_rows else usable.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector")
    points = matrix(sample.toArrow().column("vector").combine_chunks())
    graph = CentroidGraph.over(split_balanced(level(points, np.zeros(len(points), bool)), min(most_lists, rows // per_list + 1)))

    def assign(choice: ListChoice | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Lists for queries by ``choice``, or for the vectors they search."""
        asks = choice is not None

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for i in range(0, whole.num_rows, 256 if asks else 1024):
                    batch = whole.slice(i, 256 if asks else 1024)
                    points = level(matrix(batch.column("vector")), np.full(batch.num_rows, asks))
                    if asks:
                        chosen = choice.lists(points)
                    else:
                        lists, distances = graph.nearest(points, most_copies)
                        chosen = [row[near] for row, near in zip(lists, distances <= distances[:, :1] * border + 1e-12)]
                    offsets = np.append(0, np.cumsum([len(c) for c in chosen])).astype(np.int32)
                    yield pa.record_batch([
                        batch.column("id"), batch.column("vector"), pa.array(np.full(batch.num_rows, asks)),
                        pa.ListArray.from_arrays(offsets, np.concatenate(chosen).astype(np.int32)),
                    ], names=["id", "vector", "asks", "lists"])

        return run

    held = materialized(usable.mapInArrow(assign(None), LISTED))
    own = np.zeros(len(graph.centroids), np.int64)
    for row in held.groupBy(F.col("lists")[0].alias("list")).count().collect():
        own[row["list"]] = row["count"]
    asking = usable.where(F.col("id") % query_every == 0)
    choice = ListChoice(graph, own, count, probes, reach)
    some = asking.orderBy(F.xxhash64("id")).limit(measured_queries).toArrow()
    if some.num_rows and len(own) > 1:
        points = matrix(some.column("vector").combine_chunks())
        truth = true_neighbours(held, some.column("id").to_numpy(), points, count).collect()
        points = level(points, np.ones(len(points), bool))
        while choice.reach < np.inf:
            read = [set(lists.tolist()) for lists in choice.lists(points)]
            if sum(not read[r.query].isdisjoint(r.lists) for r in truth) >= least_recall * len(truth):
                break
            choice = choice.wider()
    listed = held.unionByName(materialized(asking.mapInArrow(assign(choice), LISTED)))
    sizes = listed.select("asks", F.explode("lists").alias("list")).groupBy("list").agg(
        F.count_if("asks").alias("asking"), F.count_if(~F.col("asks")).alias("held")
    )
    blocks = {r.list: (r.asking // BLOCK_ROWS + 1, r.held // BLOCK_ROWS + 1) for r in sizes.collect()}
    table = vectors.sparkSession.createDataFrame([(k, a, h) for k, (a, h) in blocks.items()], "list int, ask_blocks int, held_blocks int")
    # A cell is one block of a list's queries against one block of its vectors.
    spread = lambda own, other: F.transform(
        F.sequence(F.lit(0), F.col(other) - 1),
        lambda i: F.when(F.col("asks"), F.struct(F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias("a"), i.alias("h"))).otherwise(
            F.struct(i.alias("a"), F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias("h"))
        ),
    )
    cells = (
        listed.withColumn("list", F.explode("lists")).drop("lists").join(F.broadcast(table), "list")
        .withColumn("cell", F.explode(F.when(F.col("asks"), spread("ask_blocks", "held_blocks")).otherwise(spread("held_blocks", "ask_blocks"))))
        .select("list", "cell.a", "cell.h", "id", "vector", "asks")
    )

    def compare(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        ids, points = cell.column("id").to_numpy(), matrix(cell.column("vector").combine_chunks())
        held = np.flatnonzero(~asks)
        squares = (points**2).sum(axis=1)
        out = []
        for i in range(0, int(asks.sum()), 256):
            queries = np.flatnonzero(asks)[i : i + 256]
            scores = points[queries] @ points[held].T
            scores[ids[queries][:, None] == ids[held]] = -np.inf
            most = min(count, len(held))
            edge = -np.partition(-scores, most - 1, axis=1)[:, most - 1 : most] if most else scores
            # The product of matrices may be off by this much, which must not
            # decide between equal vectors.
            slack = 1e-15 * (points.shape[1] + 8) * np.sqrt((points[queries] ** 2).sum(axis=1)[:, None] * squares[held])
            near = scores >= edge - slack - slack.max(axis=1, initial=0, where=scores >= edge)[:, None]
            for q, row, kept in zip(queries, scores, near):
                best = np.flatnonzero(kept & np.isfinite(row))
                exact = (points[q] * points[held[best]]).sum(axis=1)
                order = np.lexsort((ids[held[best]], -exact))[:count]
                out.append((np.full(len(order), ids[q]), ids[held[best]][order], exact[order]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = cells.groupBy("list", "a", "h").applyInArrow(compare, FOUND).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
