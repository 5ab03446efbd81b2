"""64-bit hashes of many strings at once, computed with numpy.

Strings are taken eight bytes at a time, for all strings together, and mixed
after each step. Long strings are rare and get a BLAKE2 digest each. Two
different strings of a table of ten million share a hash with a chance of about
3 in a million, whatever patterns they have.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Odd multiplier of hashes that combine several words.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Strings of more bytes get a digest.
LONGEST_STEPPED = 64
#: Masks that keep the first 0 to 8 bytes of a little-endian integer.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``; spans are in ascending order and
    don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    begin = int(starts[0])
    padded = np.zeros(int(ends[-1]) - begin + 8, np.uint8)
    padded[:-8] = data[begin : int(ends[-1])]
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, sizes = starts - begin, ends - starts
    out = mixed(sizes.astype(np.uint64) + BASE)
    left = np.flatnonzero((sizes > 0) & (sizes <= LONGEST_STEPPED))
    step = 0
    while len(left):
        part = eights[starts[left] + step] & FIRST_BYTES[np.minimum(sizes[left] - step, 8)]
        out[left] = mixed((out[left] ^ part) + BASE)
        step += 8
        left = left[sizes[left] > step]
    for i in np.flatnonzero(sizes > LONGEST_STEPPED).tolist():
        span = padded[starts[i] : starts[i] + sizes[i]]
        out[i] = int.from_bytes(blake2b(span, digest_size=8).digest(), "little")
    return out


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their bounds; null counts as empty."""
    import pyarrow.compute as pc

    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    return (np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)), bounds


def string_hashes(texts: pa.Array) -> np.ndarray:
    data, bounds = utf8_bytes(texts)
    return span_hashes(data, bounds[:-1], bounds[1:])


WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words (runs without ASCII white space) begin and end in the bytes
    of texts with ``bounds``, and how many words come before each bound."""
    white = WHITE[data]
    begins, ends = ~white, ~white
    begins[1:] &= white[:-1]
    ends[:-1] &= white[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[edges] |= ~white[edges]
    ends[edges - 1] |= ~white[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and each text's bounds."""
    data, bounds = utf8_bytes(texts)
    data, bounds = LOWERED[data[bounds[0] : bounds[-1]]], bounds - bounds[0]
    starts, ends, upto = word_spans(data, bounds)
    return span_hashes(data, starts, ends), upto
