"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

In a byte-pair vocabulary a text starts as single characters. The two
neighbours whose joint piece has the highest score become one, the leftmost
first among equals, until no two neighbours make a piece. No piece reaches from
a word into the next, so texts are encoded by their distinct words, many at a
time.

Very long texts are split into chunks that Spark encodes in parallel. A chunk
ends between two characters that stand side by side in no piece. Nothing can be
merged across such a place, so the chunks' pieces are those of the whole text.

Characters without a piece are encoded as their UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import utf8_bytes
from strata.llm.subwords import ids_crc32
from strata.llm.token_files import byte_batches
from strata.sources.store import materialized

CHUNK_BYTES = 1 << 15
#: Rank of neighbours that make no piece.
APART = np.iinfo(np.int32).max
#: Words are merged in tables of these widths; longer ones one by one.
WIDTHS = (4, 8, 16, 32, 64)
TABLE_ROWS = 1 << 14
#: A word with the spaces before it.
WORDS = re.compile(" *[^ ]*")
RESULT = "doc_id long, n_pieces long, ids_crc32 long, score double, exact boolean, ids array<int>"


class PieceVocabulary:
    """The pieces of a byte-pair vocabulary, and which neighbours make them.

    Symbols are piece ids, or ``size`` and more for characters without one."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds, rules = model.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair vocabularies with pieces for all bytes can be used")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("the vocabulary must take texts as they are, with a space in front")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError("user-defined and unused pieces can't be used")
        self.size = len(model.pieces)
        self.scores = np.array([p.score for p in model.pieces], float)
        ids = {p.piece.replace("▁", " "): i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(re.search("[^ ] ", piece) for piece in ids):
            raise ValueError("pieces must not reach into the next word")
        self.byte_ids = [0] * 256
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
        self.text = {i: bytes([b]) for b, i in enumerate(self.byte_ids)} | {i: piece.encode() for piece, i in ids.items()}
        self.symbols = np.arange(0x110000) + self.size
        self.symbols[:128] = self.byte_ids[:128]
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        #: Characters that stand side by side in a piece.
        self.joined = {piece[i : i + 2] for piece in ids for i in range(len(piece) - 1)}
        ranks = np.unique(-self.scores, return_inverse=True)[1]
        symbol = lambda part: int(self.symbols[ord(part)]) if len(part) == 1 else ids.get(part)
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for piece, i in ids.items():
            for at in range(1, len(piece)):
                left, right = symbol(piece[:at]), symbol(piece[at:])
                if left is not None and right is not None:
                    self.pairs[left, right] = int(ranks[i]), i
        found = sorted((self._key(*pair), *made) for pair, made in self.pairs.items())
        self.keys, self.ranks, self.made = np.array([*found, (np.iinfo(np.int64).max, APART, 0)], np.int64).T.copy()
        self.cache: dict[str, tuple[bytes, float]] = {}

    @staticmethod
    def _key(left, right):
        return left * (1 << 22) + right

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the pieces that neighbours make."""
        key = self._key(left, right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], APART), self.made[at]

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merges every row of ``symbols``; -1 fills the rows' ends."""
        done, live = np.full(symbols.shape, -1), np.arange(len(symbols))
        ranks = self._look_up(symbols[:, :-1], symbols[:, 1:])[0]
        while True:
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(live), np.int64)
            goes = ranks[np.arange(len(live)), best] < APART if ranks.shape[1] else np.zeros(len(live), bool)
            done[live[~goes], : symbols.shape[1]] = symbols[~goes]
            if not goes.any():
                return done
            live, symbols, ranks, best = live[goes], symbols[goes], ranks[goes], best[goes]
            row, place = np.arange(len(live)), np.arange(symbols.shape[1] - 1)
            symbols[row, best] = self._look_up(symbols[row, best], symbols[row, best + 1])[1]
            symbols = np.take_along_axis(symbols, place + (place > best[:, None]), 1)
            ranks = np.take_along_axis(ranks, place[:-1] + (place[:-1] >= best[:, None]), 1)
            for left in (best - 1, best):
                inside = np.flatnonzero((left >= 0) & (left < ranks.shape[1]))
                at = left[inside]
                ranks[inside, at] = self._look_up(symbols[inside, at], symbols[inside, at + 1])[0]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """The same for one long word, in time that grows with its length."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                made = self.pairs.get((symbols[left], symbols[right]))
                if made:
                    heapq.heappush(waiting, (made[0], left, symbols[left], symbols[right], made[1]))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while waiting:
            _, left, first, second, made = heapq.heappop(waiting)
            right = after[left]
            if symbols[left] == first and right < len(symbols) and symbols[right] == second:
                symbols[left], symbols[right] = made, -1
                after[left] = after[right]
                if after[left] < len(symbols):
                    before[after[left]] = left
                propose(before[left], left)
                propose(left, after[left])
        return [s for s in symbols if s >= 0]

    def _keep(self, word: str, symbols: list[int]) -> None:
        if max(symbols) >= self.size:
            symbols = list(chain.from_iterable([s] if s < self.size else [self.byte_ids[b] for b in chr(s - self.size).encode()] for s in symbols))
        self.cache[word] = np.array(symbols, "<u4").tobytes(), float(self.scores[symbols].sum())

    def learn(self, words: set[str]) -> None:
        """Encodes words that the cache lacks, many at once."""
        if len(self.cache) > 500_000:
            self.cache.clear()
        new = sorted((w for w in words if w not in self.cache), key=len)
        sizes = np.array([len(w) for w in new], np.int64)
        begin = 0
        for width in WIDTHS:
            end = int(np.searchsorted(sizes, width, "right"))
            for i in range(begin, end, TABLE_ROWS):
                some, own = new[i : min(i + TABLE_ROWS, end)], sizes[i : min(i + TABLE_ROWS, end)]
                rows = np.full((len(some), width), -1)
                rows[np.arange(width) < own[:, None]] = self.symbols[np.frombuffer("".join(some).encode("utf-32-le"), "<u4")]
                merged = self._merge_rows(rows)
                held = merged >= 0
                flat = merged[held]
                ends = np.cumsum(held.sum(axis=1))
                begins, packed = np.append(0, ends[:-1]), flat.astype("<u4").tobytes()
                scores = np.add.reduceat(self.scores[np.minimum(flat, self.size - 1)], begins).tolist()
                rare = (merged >= self.size).any(axis=1).tolist()
                for word, a, b, score, bare in zip(some, begins.tolist(), ends.tolist(), scores, rare):
                    if bare:
                        self._keep(word, flat[a:b].tolist())
                    else:
                        self.cache[word] = packed[4 * a : 4 * b], score
            begin = end
        for word in new[begin:]:
            self._keep(word, self._merge_one(self.symbols[np.frombuffer(word.encode("utf-32-le"), "<u4")].tolist()))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, float]]:
        """Ids and total score of each text, taken as it is."""
        words = [WORDS.findall(text)[:-1] for text in texts]
        self.learn(set(chain.from_iterable(words)))
        found = [list(map(self.cache.__getitem__, own)) for own in words]
        return [(np.frombuffer(b"".join([ids for ids, _ in own]), "<u4"), float(sum([score for _, score in own]))) for own in found]

    def chunks(self, text: str, least: int) -> Iterator[str]:
        """Parts of ``least`` characters or more that no piece joins."""
        begin = 0
        while begin < len(text):
            end = begin + least
            while end < len(text) and text[end - 1 : end + 1] in self.joined:
                end += 1
            yield text[begin:end]
            begin = end

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.text.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def prepared(text: str) -> str:
    """The text with a space in front, unless it is empty. The vocabulary's
    sign for a space counts as one."""
    return " " + text.replace("▁", " ") if text else ""


def encode_texts(pieces: PieceVocabulary, texts: list[str]) -> list[tuple[np.ndarray, float]]:
    """Ids and total score of each text."""
    return pieces.encode([prepared(text) for text in texts])


def id_lists(found: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum([len(ids) for ids in found])), pa.int32()),
        pa.array(np.concatenate([np.zeros(0, "<u4"), *found]).astype(np.int32)))


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of the ``ids`` that ``encode_documents`` gives."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            texts = [pieces.decode(ids.values.to_numpy())[1:].decode(errors="replace") for ids in batch.column("ids")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encode_documents(
    docs: DataFrame, model: str, chunk_bytes: int = CHUNK_BYTES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: its pieces' ``ids``, ``n_pieces``, ``ids_crc32``, ``score`` (the sum of its
    pieces' scores in the vocabulary), and ``exact``: whether decoding its ids
    gives back the text. Texts with the character ▁ come back with a space.

    Null texts count as empty, which has no pieces. Rows without an id, and
    rows that repeat one, each get their row."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    long = F.octet_length("text") > chunk_bytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in byte_batches(batches, "text", 4 << 20):
            data, bounds = utf8_bytes(batch.column("text"))
            raw = [data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            rows, found = [], encode_texts(pieces, [t.decode(errors="replace") for t in raw])
            for text, (ids, score) in zip(raw, found):
                rows.append((len(ids), ids_crc32(ids), score, pieces.decode(ids)[1:] == text))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*rows)), id_lists([ids for ids, _ in found])],
                                  names=["doc_id", "n_pieces", "ids_crc32", "score", "exact", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            data, bounds = utf8_bytes(batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                raw, row = data[a:b].tobytes(), uuid.uuid4().hex
                text = raw.decode(errors="replace")
                parts = list(pieces.chunks(prepared(text), max(chunk_bytes // 4, 1)))
                yield pa.record_batch({
                    "row": pa.array([row] * len(parts)),
                    "doc_id": pa.array([doc_id] * len(parts), pa.int64()),
                    "chunk": pa.array(range(len(parts)), pa.int32()),
                    "same": pa.array(["▁" not in text and text.encode() == raw] * len(parts)),
                    "part": pa.array(parts, pa.string()),
                })

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in byte_batches(batches, "part", 4 << 20):
            parts = batch.column("part").to_pylist()
            found = pieces.encode(parts)
            exact = [same and pieces.decode(ids) == part.encode() for same, part, (ids, _) in zip(batch.column("same").to_pylist(), parts, found)]
            yield pa.record_batch([
                *(batch.column(c) for c in ("row", "doc_id", "chunk")), pa.array([ids.tobytes() for ids, _ in found], pa.binary()),
                pa.array([score for _, score in found], pa.float64()), pa.array(exact, pa.bool_()),
            ], names=["row", "doc_id", "chunk", "ids", "score", "exact"])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), "<u4")
        return pa.table({"doc_id": table.column("doc_id")[:1], "n_pieces": [len(ids)], "ids_crc32": [ids_crc32(ids)], "score": [sum(table.column("score").to_pylist())], "exact": [all(table.column("exact").to_pylist())], "ids": id_lists([ids])})

    short = docs.where(~long).mapInArrow(encode, RESULT)
    # Rows get their names here, so the chunks are stored before any shuffle.
    chunks = materialized(docs.where(long).mapInArrow(cut, "row string, doc_id long, chunk int, same boolean, part string")).repartition("row", "chunk")
    encoded = chunks.mapInArrow(encode_parts, "row string, doc_id long, chunk int, ids binary, score double, exact boolean")
    return short.unionByName(encoded.groupBy("row").applyInArrow(join, RESULT))
