"""Subword ids of whole texts, by way of their distinct pieces.

Byte-pair tokenizers first cut a text into runs of letters, digits, signs and
white space, and merge only within them. A text's ids are thus those of its
pieces put together, and most pieces repeat. Each batch is cut where every
such tokenizer cuts (conservatively: between ASCII characters of different
kinds, and before white space), and the tokenizers library encodes each new
piece once. A bounded store keeps earlier pieces, told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from strata.llm.hashing import span_hashes, utf8_bytes

SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[48:58] = DIGIT
#: Apostrophes are left out, as "'s" and the like are runs of their own.
KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and b != 39]] = SIGN
#: Whether a piece begins between two bytes of these kinds.
CUTS = np.zeros((5, 5), bool)
CUTS[[LETTER, LETTER, DIGIT, DIGIT, SIGN, SIGN], [DIGIT, SIGN, LETTER, SIGN, LETTER, DIGIT]] = True
CUTS[[LETTER, DIGIT, SIGN], SPACE] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``data``, the bytes of texts with ``bounds``."""
    kinds = KINDS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)  # À to ÿ, in which only × and ÷ aren't letters
    accented = accented[(data[accented + 1] & 0xDF) != 0x97]
    kinds[accented] = kinds[accented + 1] = LETTER
    begins = np.empty(len(data), bool)
    begins[1:] = CUTS.ravel()[kinds[:-1] * np.uint8(5) + kinds[1:]]
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(begins)


class SubwordEncoder:
    """Encodes Arrow arrays of texts with a tokenizers vocabulary file.

    ``pieces_kept`` bounds the pieces remembered between batches. Text that
    looks like a special token is encoded as the ordinary text it is."""

    def __init__(self, path: str, pieces_kept: int = 2_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.ignores_case = self._ids("Aa") == self._ids("aa")
        self.pieces_kept = pieces_kept
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Empties the store: piece hashes in order, where each piece's ids
        begin in ``ids``, and how many there are."""
        self.known = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, texts: list[str], hashes: np.ndarray) -> None:
        found = []
        for i in range(0, len(texts), 10_000):
            found += [e.ids for e in self.tokenizer.encode_batch_fast(texts[i : i + 10_000], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        order = np.argsort(np.concatenate([self.known, hashes]), kind="stable")
        self.known = np.concatenate([self.known, hashes])[order]
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, hashes)
        found = at < len(self.known)
        found[found] = self.known[at[found]] == hashes[found]
        return np.flatnonzero(~found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: the ids of all texts one after another, and where
        each text's ids end, with a leading 0. Null texts have no ids."""
        data, bounds = utf8_bytes(texts)
        data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = pieces(data, bounds)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(LOWERED[data] if self.ignores_case else data, starts, ends)
        ordered = np.sort(hashes)
        distinct = ordered[np.append(True, ordered[1:] != ordered[:-1])]
        codes = np.searchsorted(distinct, hashes)
        missing = self._missing(distinct)
        if len(missing):
            if len(self.known) > self.pieces_kept:
                self._forget()
                missing = np.arange(len(distinct))
            where = np.empty(len(distinct), np.int64)
            where[codes] = np.arange(len(codes))
            raw = data.tobytes()
            self._learn([raw[starts[i] : ends[i]].decode() for i in where[missing].tolist()], distinct[missing])
        at = np.searchsorted(self.known, distinct)
        begins, sizes = self.begins[at][codes], self.sizes[at][codes]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> SubwordEncoder:
    """One encoder a process: tasks that run in the same Python worker share
    its store of pieces."""
    return SubwordEncoder(path)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's ids followed by ``end_id``."""
    return np.insert(ids, ends[1:], np.uint32(end_id)), ends + np.arange(len(ends))


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").data)
