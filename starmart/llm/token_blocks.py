"""Patched frame-of-reference blocks of token ids.

A block holds 256 ids.  Its smallest id is subtracted from all; the rest is
packed at the bit width that covers a chosen share of the block, and the bits
above that width go to an exception list.  An index of block starts lets a
reader decode any run of blocks alone.

Layout (little-endian): ids, blocks, words, exceptions and bytes per exception as
five unsigned 64-bit counts; smallest id per block (u4); width per block (u1); first word per
block (u8); first exception per block (u4); packed words (u8); places of
exceptions in their block (u1); their upper bits (u1, u2 or u4).
"""

from __future__ import annotations

import numpy as np

BLOCK, LANES = 256, 4
SLOTS = BLOCK // LANES
# Share of a block's ids that its bit width covers; the others are exceptions.
COVERED = 0.85


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, 256) values as (blocks, 4 * width) words of their lower ``width`` bits."""
    v = np.ascontiguousarray(values.reshape(-1, SLOTS, LANES).swapaxes(0, 1)).astype(np.uint64)
    v &= np.uint64((1 << width) - 1)
    out = np.zeros((width + 1, *v.shape[1:]), np.uint64)
    for k in range(SLOTS):
        word, shift = divmod(k * width, 64)
        out[word] |= v[k] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= v[k] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out[:width].swapaxes(0, 1)).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    w = np.ascontiguousarray(words.reshape(-1, width, LANES).swapaxes(0, 1))
    out = np.empty((SLOTS, *w.shape[1:]), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for k in range(SLOTS):
        word, shift = divmod(k * width, 64)
        slot = w[word] >> np.uint64(shift)
        if shift + width > 64:
            slot |= w[word + 1] << np.uint64(64 - shift)
        out[k] = slot & mask
    return out.swapaxes(0, 1).reshape(-1, BLOCK)


def pack_ids(ids: np.ndarray, covered: float = COVERED) -> bytes:
    """Unsigned 32-bit ids as packed blocks."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(5, "<u8").tobytes()
    padded = np.full(blocks * BLOCK, ids[-1], np.uint32)
    padded[:n] = ids
    padded = padded.reshape(blocks, BLOCK)
    least = padded.min(axis=1)
    rest = padded - least[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    rank = min(BLOCK - 1, int(np.ceil(covered * BLOCK)) - 1)
    width = np.partition(bits, rank, axis=1)[:, rank]
    first_word = np.zeros(blocks + 1, np.uint64)
    first_word[1:] = np.cumsum(width.astype(np.uint64) * np.uint64(LANES))
    words = np.zeros(int(first_word[-1]), "<u8")
    # A shift by all 32 bits is undefined; such a block has no exceptions.
    upper = np.where(width[:, None] < 32, rest >> np.minimum(width, 31)[:, None].astype(np.uint32), np.uint32(0))
    block, place = np.divmod(np.flatnonzero(upper), BLOCK)
    for w in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == w)
        packed = _pack(rest[chosen], int(w))
        at = first_word[chosen].astype(np.int64)[:, None] + np.arange(packed.shape[1])
        words[at] = packed
    above = upper[block, place]
    upper_bytes = 1 if above.max(initial=0) < 1 << 8 else 2 if above.max() < 1 << 16 else 4
    counts = np.array([n, blocks, len(words), len(block), upper_bytes], "<u8")
    first_exception = np.searchsorted(block, np.arange(blocks)).astype("<u4")
    parts = (counts, least.astype("<u4"), width, first_word[:-1].astype("<u8"), first_exception, words, place.astype(np.uint8), above.astype(f"<u{upper_bytes}"))
    return b"".join(p.tobytes() for p in parts)


def unpack_ids(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first_block`` up to, without, ``last_block``."""
    n, blocks, n_words, n_exceptions, upper_bytes = (int(x) for x in np.frombuffer(data, "<u8", 5))
    at = 40

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, count, at)
        at += part.nbytes
        return part

    least, width, first_word, first_exception = take("<u4", blocks), take("u1", blocks), take("<u8", blocks), take("<u4", blocks)
    words, place, upper = take("<u8", n_words), take("u1", n_exceptions), take(f"<u{upper_bytes or 1}", n_exceptions)
    a, b = first_block, blocks if last_block is None else min(last_block, blocks)
    if a >= b:
        return np.zeros(0, "<u4")
    out = np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[a:b]):
        if w:
            chosen = np.flatnonzero(width[a:b] == w)
            span = first_word[a:b][chosen].astype(np.int64)[:, None] + np.arange(LANES * int(w))
            out[chosen] = _unpack(words[span], int(w))
    ends = np.append(first_exception, n_exceptions)
    e = slice(int(ends[a]), int(ends[b]))
    owner = np.repeat(np.arange(a, b), np.diff(ends[a : b + 1].astype(np.int64)))
    out[owner - a, place[e]] |= upper[e].astype(np.uint32) << width[owner].astype(np.uint32)
    out += least[a:b, None]
    return out.reshape(-1)[: n - a * BLOCK].astype("<u4", copy=False)
