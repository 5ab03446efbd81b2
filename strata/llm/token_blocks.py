"""Compact blocks of token ids, in patched frames of reference.

Ids are stored in blocks of 128. A block keeps its smallest id and the
differences to it, each in as many bits as most of the block needs. The few
larger differences are patched: their upper bits stand in a list behind the
packed bits. An index of block starts lets a reader open any range of ids.

Layout, little-endian: magic ``PFB1``, u32 ids, then for each block u32
smallest id, u8 bit width and u8 exceptions, then u32 block starts (one more
than blocks), then the blocks: 16 bytes a bit of width, the exceptions' places
(u8 each), and their upper bits (u32 each).
"""

from __future__ import annotations

import numpy as np

MAGIC = b"PFB1"
BLOCK = 128


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


SHORT_BITS = _bit_lengths(np.arange(1 << 16))


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, one row of bytes a block."""
    size = -(-width // 8)
    low = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :size])
    if width % 8:
        low = np.packbits(np.unpackbits(low, axis=1, bitorder="little")[:, :width].reshape(-1), bitorder="little")
    return low.reshape(len(values), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    low = packed.reshape(-1, width // 8) if width % 8 == 0 else np.packbits(
        np.unpackbits(packed.reshape(-1), bitorder="little").reshape(-1, width), axis=1, bitorder="little"
    )
    whole = np.zeros((len(low), 4), np.uint8)
    whole[:, : low.shape[1]] = low
    return whole.view("<u4").reshape(len(packed), BLOCK)


def pack_ids(ids: np.ndarray, packed_share: float = 0.9) -> bytes:
    """Packs ids below 2^32. ``packed_share`` is the percentile of a block's
    bit lengths that sets its width; the rest become exceptions."""
    count, blocks = len(ids), -(-len(ids) // BLOCK)
    grid = np.full(blocks * BLOCK, ids[-1] if count else 0, np.uint32)
    grid[:count] = ids
    grid = grid.reshape(blocks, BLOCK)
    least = grid.min(axis=1, initial=np.uint32(0xFFFFFFFF))
    gaps = grid - least[:, None]
    bits = SHORT_BITS[gaps] if gaps.max(initial=0) < len(SHORT_BITS) else _bit_lengths(gaps)
    widths = np.sort(bits, axis=1)[:, round(packed_share * (BLOCK - 1))] if blocks else np.zeros(0, np.uint8)
    row, place = np.nonzero(bits > widths[:, None])
    exceptions = np.bincount(row, minlength=blocks)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8) + exceptions * 5)])
    body = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        packed = _pack_bits(gaps[chosen], int(width))
        body[starts[chosen][:, None] + np.arange(packed.shape[1])] = packed
    if len(row):
        tails = starts[:-1] + widths.astype(np.int64) * (BLOCK // 8)
        nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
        body[tails[row] + nth] = place
        upper = (gaps[row, place] >> widths[row].astype(np.uint32)).astype("<u4").view(np.uint8).reshape(-1, 4)
        body[(tails[row] + exceptions[row] + 4 * nth)[:, None] + np.arange(4)] = upper
    return b"".join([
        MAGIC, np.uint32(count).astype("<u4").tobytes(), least.astype("<u4").tobytes(), widths.tobytes(),
        exceptions.astype(np.uint8).tobytes(), starts.astype("<u4").tobytes(), body.tobytes(),
    ])


def unpack_ids(data: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end``; only their blocks are unpacked."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    count = int(np.frombuffer(data, "<u4", 1, 4)[0])
    end = count if end is None else min(end, count)
    if start >= end:
        return np.zeros(0, np.uint32)
    blocks = -(-count // BLOCK)
    first, last = start // BLOCK, -(-end // BLOCK)
    part = slice(first, last)
    least = np.frombuffer(data, "<u4", blocks, 8)[part]
    widths = np.frombuffer(data, np.uint8, blocks, 8 + 4 * blocks)[part]
    exceptions = np.frombuffer(data, np.uint8, blocks, 8 + 5 * blocks)[part].astype(np.int64)
    starts = np.frombuffer(data, "<u4", blocks + 1, 8 + 6 * blocks).astype(np.int64)[part]
    body = np.frombuffer(data, np.uint8, offset=12 + 10 * blocks)
    gaps = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        packed = body[starts[chosen][:, None] + np.arange(int(width) * (BLOCK // 8))]
        gaps[chosen] = _unpack_bits(packed, int(width))
    row = np.repeat(np.arange(last - first), exceptions)
    if len(row):
        tails = starts + widths.astype(np.int64) * (BLOCK // 8)
        nth = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
        upper = body[(tails[row] + exceptions[row] + 4 * nth)[:, None] + np.arange(4)].copy().view("<u4").ravel()
        gaps[row, body[tails[row] + nth]] |= upper << widths[row].astype(np.uint32)
    return (gaps + least[:, None]).ravel()[start - first * BLOCK : end - first * BLOCK]
