"""Near-duplicate documents: an exact Jaccard join over word shingles.

Each document's set of shingles is folded into parity sketches: every shingle
flips its bit. Where two sets differ in ``d`` shingles, their sketches differ
in ``d`` bits at most. Similar sets differ in few shingles for their size:
with a similarity of 4/5 or more, in at most a quarter of the smaller set.

So documents are taken by size class, and a class's sketch is cut into more
bands than two similar sets can differ in. At least one band is then equal,
and documents are joined on equal bands. A band covers a very long row of
bits, kept as the XOR of its shingles' 64-bit hashes. A second, short sketch
drops most false candidates; whole sets decide on the rest.

Identical sets are one node throughout. A band that many documents share
yields one candidate for each of them, paired with the band's first document.
Where this leaves several components in a band, all its documents are paired
with one of the first and one of the last component. Only in bands that still
aren't connected by then is everything compared with everything else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.hashing import mixed, word_hashes
from strata.llm.token_files import byte_batches
from strata.llm.scratch import Scratch
from strata.sources.store import materialized

WORDS = 5
SKETCH_BITS = 512
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]
#: Bits of the sketches that candidates are compared by before whole sets.
WIDE_BITS = 4096
FLUSH_KEYS = 1 << 21
#: A node's smallest split bands, one of each remainder.
LOWEST = [f"k{i}" for i in range(8)]
MOST_BROADCAST = 1_000_000


def _class_bounds() -> np.ndarray:
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4))
    return np.array(bounds)


#: First size of each class. Of two similar sets, the smaller one's class has
#: both: it also takes in sets up to 5/4 of its largest size.
CLASSES = _class_bounds()
MOST_APART = (CLASSES[1:] - 1) // 4
BANDS = MOST_APART + MOST_APART // 10 + 2


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, bounds)``: each text's distinct shingle hashes in order.
    A text of fewer than five words is one shingle; one without words none."""
    words, upto = word_hashes(texts)
    counts = np.diff(upto)
    sizes = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(upto[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    left = np.repeat(upto[1:], sizes) - first
    shingles = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    for i in range(WORDS):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, padded[first + i], np.uint64(0))
    shingles = mixed(shingles)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set, as a signed integer."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64)])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _fold(shingles: np.ndarray, member: np.ndarray, klass: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, sets)`` of the bands that have shingles. ``member`` is
    each shingle's set, ``klass`` each set's size class."""
    if not len(shingles):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Shingles are in order, so those of a band stand together.
    band = ((shingles >> np.uint64(32)) * BANDS[klass[member]].astype(np.uint64)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, (band[1:] != band[:-1]) | (member[1:] != member[:-1])))
    band, sets = band[starts], member[starts]
    return mixed(np.bitwise_xor.reduceat(shingles, starts) ^ _salt(klass[sets], band, kind)), sets


def _salt(klass: np.ndarray, band: np.ndarray, kind: int) -> np.ndarray:
    return mixed((np.uint64(kind) << np.uint64(60)) + (klass.astype(np.uint64) << np.uint64(40)) + band)


def band_keys(shingles: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, sets)``: keys of each set's bands; similar but different sets
    share at least one.

    Shingles in ``common`` (in order) are left out first, so that a passage
    many documents contain doesn't bring them all together. Leaving out the
    same shingles everywhere can't set two sketches further apart. A set with
    so many empty bands that those alone might be the equal ones adds the
    bands of all its shingles. If these leave too many empty as well, it adds
    single shingles, rare ones first: one more than two similar sets can
    differ in, so that the first shingle both have is among them."""
    sizes = np.diff(bounds)
    own = np.searchsorted(CLASSES, sizes, "right") - 1
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    rare = common[at] != shingles if len(common) else np.ones(len(shingles), bool)
    keys, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for below in range(4):
        klass = own - below
        takes = (sizes >= 4) & (klass >= 0)
        takes[takes] &= sizes[takes] <= (CLASSES[klass[takes] + 1] - 1) * 5 // 4
        for kind in (0, 1, 2):
            chosen = np.flatnonzero(takes)
            if not len(chosen):
                break
            inside = np.repeat(takes, sizes)
            member = np.repeat(np.arange(len(chosen)), sizes[chosen])
            classes = klass[chosen]
            apart = sizes[chosen] // 4
            if kind == 2:
                order = np.lexsort((shingles[inside], ~rare[inside], member))
                place = np.arange(len(member)) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen])
                first = place <= apart[member]
                keys.append(mixed(shingles[inside][order[first]] ^ _salt(classes[member[first]], np.uint64(0), kind)))
                sets.append(chosen[member[first]])
                break
            some = rare[inside] if kind == 0 else slice(None)
            found, folded = _fold(shingles[inside][some], member[some], classes, kind)
            keys.append(found)
            sets.append(chosen[folded])
            # Sets whose equal bands might all be empty go on to the next kind.
            filled = np.bincount(folded, minlength=len(chosen))
            takes = np.zeros(len(takes), bool)
            takes[chosen[filled <= np.minimum(apart, MOST_APART[classes])]] = True
    return np.concatenate(keys), np.concatenate(sets)


def common_shingles(docs: DataFrame, rows: int, sample: int = 8_192, least: int = 3) -> np.ndarray:
    """Shingles that at least ``least`` of about ``sample`` documents have.
    What is found here affects speed alone, not results."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text", 4 << 20):
            shingles, bounds = shingle_sets(batch.column("text"))
            yield pa.record_batch([pa.array(set_hashes(shingles, bounds)), pa.array([shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names=["node", "shingles"])

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rows // sample + 1)) == 0)
    found = chosen.mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"]).select("shingles").toArrow()
    every = np.sort(np.frombuffer(b"".join(found.column(0).to_pylist()), np.uint64))
    starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, np.int64)
    return every[starts[np.diff(np.append(starts, len(every))) >= least]]


def parity_sketches(shingles: np.ndarray, bounds: np.ndarray, bits: int) -> np.ndarray:
    """A row of 64-bit integers for each set: every shingle flips one bit."""
    sizes = np.diff(bounds)
    rows = []
    for i in range(0, len(sizes), 512):
        part = sizes[i : i + 512]
        bit = (shingles[bounds[i] : bounds[i + len(part)]] % np.uint64(bits)).astype(np.int64) + np.repeat(np.arange(len(part)) * bits, part)
        flips = np.bincount(bit, minlength=len(part) * bits).astype(np.uint8) & 1
        rows.append(np.packbits(flips.reshape(-1, bits), axis=1).view(np.int64))
    return np.concatenate(rows)


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``node`` (hash of the whole set) and the short
    parity sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text", 4 << 20):
            shingles, bounds = shingle_sets(batch.column("text"))
            sizes = np.diff(bounds)
            sketch = parity_sketches(shingles, bounds, SKETCH_BITS)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), pa.array(set_hashes(shingles, bounds)), *map(pa.array, np.ascontiguousarray(sketch.T))], names=["doc_id", "size", "node", *SKETCH])

    return docs.mapInArrow(describe, f"doc_id long, size long, node long, {', '.join(f'{s} long' for s in SKETCH)}")


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys and nodes in order, and for each the place of the key's
    first node."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
    keys, nodes = keys[new], nodes[new]
    starts = np.append(True, keys[1:] != keys[:-1])
    return keys, nodes, np.flatnonzero(starts)[np.cumsum(starts) - 1]


def shared_bands(docs: DataFrame, parts: int, common: np.ndarray) -> DataFrame:
    """``key``, ``node``, ``hub``: for every band that several nodes share, all
    its nodes but the first, each with an earlier one.

    Each task first reduces its own documents: of those that share a band, one
    goes on to the shuffle. So a band that very many documents share sends one
    row a task."""

    def pack(kind: int, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([kind], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)], names=["part", "keys", "nodes", "hubs"])

    def emit(keys: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, nodes, hub = _stars(keys, nodes)
        first = hub == np.arange(len(keys))
        later = np.flatnonzero(~first)
        for i in range(0, len(later), FLUSH_KEYS // 16):
            at = later[i : i + FLUSH_KEYS // 16]
            yield pack(-1 - int(keys[at[0]] % np.uint64(parts)), keys[at], nodes[at], nodes[hub[at]])
        keys, nodes = keys[first], nodes[first]
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((nodes, part))
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            at = order[cuts[p] : cuts[p + 1]]
            distinct, place = np.unique(nodes[at], return_inverse=True)
            yield pack(p, keys[at], distinct, place.astype(np.uint32))

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in byte_batches(batches, "text", 4 << 20):
            shingles, bounds = shingle_sets(batch.column("text"))
            hashes = set_hashes(shingles, bounds)
            once = np.zeros(len(hashes), bool)
            once[np.unique(hashes, return_index=True)[1]] = True
            sizes = np.diff(bounds)
            keys, sets = band_keys(shingles[np.repeat(once, sizes)], np.concatenate([[0], np.cumsum(sizes[once])]), common)
            held.append((keys, hashes[once][sets]))
            count += len(keys)
            if count >= FLUSH_KEYS:
                yield from emit(*map(np.concatenate, zip(*held)))
                held, count = [], 0
        if count:
            yield from emit(*map(np.concatenate, zip(*held)))

    def match(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        rows = list(zip(*(table.column(c).to_pylist() for c in ("keys", "nodes", "hubs"))))
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k, _, _ in rows])
        if part < 0:
            nodes, hubs = (np.concatenate([np.frombuffer(r[i], np.int64) for r in rows]) for i in (1, 2))
        else:
            nodes = np.concatenate([np.frombuffer(n, np.int64)[np.frombuffer(h, np.uint32)] for _, n, h in rows])
            keys, nodes, hub = _stars(keys, nodes)
            later = hub != np.arange(len(keys))
            keys, nodes, hubs = keys[later], nodes[later], nodes[hub[later]]
        return pa.table({"key": keys.view(np.int64), "node": nodes, "hub": hubs})

    packed = docs.mapInArrow(bands, "part int, keys binary, nodes binary, hubs binary")
    return packed.groupBy("part").applyInArrow(match, "key long, node long, hub long")


def similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``a`` and ``b``) whose sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_batches(batches, "text", 4 << 20):
            shingles, bounds = shingle_sets(batch.column("text"))
            sketches = parity_sketches(shingles, bounds, WIDE_BITS)
            yield pa.record_batch([
                pa.array(set_hashes(shingles, bounds)), pa.array([row.tobytes() for row in sketches], pa.binary()),
                pa.array([shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            ], names=["node", "sketch", "shingles"])

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("x", "y"))
            apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            total = batch.column("total").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(apart * (100 + percent) <= total * (100 - percent)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    scratch = Scratch(docs.sparkSession)
    side = lambda name, tag: nodes.select(F.col("node").alias(name), F.col("size").alias(f"{tag}size"), *(F.col(s).alias(f"{tag}{s}") for s in SKETCH))
    apart = sum((F.bit_count(F.col(f"x{s}").bitwiseXOR(F.col(f"y{s}"))) for s in SKETCH), F.lit(0))
    total = F.col("xsize") + F.col("ysize")
    close = (
        pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
        .where((F.least("xsize", "ysize") * 100 >= F.greatest("xsize", "ysize") * percent) & (apart * (100 + percent) <= total * (100 - percent)))
        .select("a", "b", total.alias("total"))
    )
    close = scratch.keep(close)
    wanted = scratch.keep(close.select(F.col("a").alias("node")).union(close.select("b")).distinct().join(nodes, "node").select("doc_id"))
    if wanted.count() <= MOST_BROADCAST:  # 8 bytes each; spares a shuffle of all texts
        wanted = F.broadcast(wanted)
    found = scratch.keep(docs.join(wanted, "doc_id", "left_semi").mapInArrow(sets, "node long, sketch binary, shingles binary"))

    def meet(pairs: DataFrame, column: str) -> DataFrame:
        for side, name in (("a", "x"), ("b", "y")):
            pairs = pairs.join(found.select(F.col("node").alias(side), F.col(column).alias(name)), side)
        return pairs

    closer = scratch.keep(meet(close, "sketch").select("a", "b", "total", "x", "y").mapInArrow(sift, "a long, b long").distinct())
    whole = meet(closer, "shingles")
    links = materialized(whole.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"))
    scratch.clear()
    return links


def unconnected_pairs(members: DataFrame, parts: int, percent: int) -> DataFrame:
    """Pairs of documents that share a band but aren't connected, as far as
    their sizes and short sketches allow them to be similar.

    ``members`` has ``key``, ``node``, ``component``, ``size`` and the sketch.
    Pairs are compared within the task, block by block; few are returned. A
    pair that shares many bands is left to the smallest that both sides name
    among their lowest."""

    def compare(table: pa.Table) -> pa.Table:
        key, node, component, size = (table.column(c).to_numpy() for c in ("key", "node", "component", "size"))
        sketch = np.column_stack([table.column(s).to_numpy() for s in SKETCH]).view(np.uint64)
        lowest = np.column_stack([table.column(k).to_numpy() for k in LOWEST])
        order = np.argsort(key, kind="stable")
        found = [np.zeros((0, 2), np.int64)]
        for group in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            for i in range(0, len(group), 512):
                one, rest = group[i : i + 512], group[i:]
                low, high = np.minimum(size[one][:, None], size[rest]), np.maximum(size[one][:, None], size[rest])
                x, y = np.nonzero((component[one][:, None] != component[rest]) & (100 * low >= percent * high))
                for j in range(0, len(x), 1 << 18):
                    a, b = one[x[j : j + (1 << 18)]], rest[y[j : j + (1 << 18)]]
                    apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
                    near = apart * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
                    a, b = a[near], b[near]
                    near = ~((lowest[a] == lowest[b]) & (lowest[a] < key[a][:, None])).any(axis=1)
                    found.append(np.sort(np.column_stack([node[a[near]], node[b[near]]]), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    remainder, none = F.pmod("key", F.lit(len(LOWEST))), F.lit((1 << 63) - 1)
    named = members.groupBy("node").agg(*(F.coalesce(F.min(F.when(remainder == i, F.col("key"))), none).alias(k) for i, k in enumerate(LOWEST)))
    return members.join(named, "node").groupBy(F.pmod("key", F.lit(parts))).applyInArrow(compare, "a long, b long").distinct()


def split_bands(members: DataFrame, links: DataFrame) -> DataFrame:
    """Those ``members`` (``key`` and ``node``) of bands that ``links`` don't
    connect, with their ``component`` and a node of the band's ``first`` and
    ``last`` component."""
    labelled = members.join(connected_components(links), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    place = F.struct("component", "node")
    ends = labelled.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    return labelled.join(ends.where("first.component <> last.component"), "key")


def near_duplicates(
    docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest document reachable over links of at least ``percent`` similarity
    (80 or more).

    Null and empty texts have no shingles and link to nothing. Rows without an
    id, and rows that repeat one, are treated as documents of that id."""
    if percent < 80:
        raise ValueError("the bands are cut for a similarity of 80 percent or more")
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    described = materialized(describe_sets(docs))
    nodes = materialized(
        described.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("size", *SKETCH)))
    )
    scratch, parts = Scratch(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = common_shingles(docs, described.count())
    bands = scratch.keep(shared_bands(docs, parts, common))
    links = similar(bands.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), nodes, docs, percent)

    # Bands with three nodes or more may still join documents that no pair so
    # far has connected.
    crowded = bands.groupBy("key").count().where("count > 1").select("key")
    members = bands.join(crowded, "key", "left_semi")
    members = scratch.keep(members.select("key", "node").union(members.select("key", "hub")).distinct())
    split = scratch.keep(split_bands(members, links))
    stars = [split.where(F.col("component") != F.col(f"{end}.component")).select(F.col("node").alias("a"), F.col(f"{end}.node").alias("b")) for end in ("first", "last")]
    links = links.unionByName(similar(stars[0].union(stars[1]).distinct(), nodes, docs, percent))
    split = split_bands(split.select("key", "node"), links).select("key", "node", "component")
    split = scratch.keep(split.join(nodes.drop("doc_id"), "node"))
    links = links.unionByName(similar(scratch.keep(unconnected_pairs(split, parts, percent)), nodes, docs, percent))
    labels = connected_components(links)
    scratch.clear()

    first = labels.join(nodes, "node").groupBy("component").agg(F.min("doc_id").alias("first"))
    named = labels.join(first, "component").select("node", "first")
    named = nodes.select("node", "doc_id").join(named, "node", "left").select("node", F.coalesce("first", "doc_id").alias("component_id"))
    return described.where("size > 0").join(named, "node").select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(
        described.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    )
