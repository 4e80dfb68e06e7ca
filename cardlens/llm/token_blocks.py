"""Patched frame-of-reference coding of token ids.

Ids are coded in blocks of 128. A block stores its least id, packs the
differences to it at a width that fits a chosen share of them, and lists the
few wider ones (exceptions) with their positions. A page holds many blocks and
the offset of each, so a reader can decode any block without the ones before.

A page is little-endian and holds, in this order:

=====================  =====================================
``n`` ids, ``x``       two uint32: ids and exceptions
least ids              uint32 per block
widths                 uint8 per block, in bits
exception counts       uint8 per block
block starts           uint32 per block, from the packed part
packed differences     16 bytes per bit of width and block
exception positions    uint8 each, within their block
exception differences  uint32 each
=====================  =====================================
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Share of a block's differences that its width must fit.
FITTING = 0.9


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode_page(ids: np.ndarray, fitting: float = FITTING) -> bytes:
    """Code uint32 ``ids`` as one page."""
    ids = np.ascontiguousarray(ids, "<u4")
    count = -(-len(ids) // BLOCK)
    # The last block is filled up with its own last id, which widens nothing.
    blocks = np.append(ids, np.full(count * BLOCK - len(ids), ids[-1] if len(ids) else 0, "<u4")).reshape(count, BLOCK)
    least = blocks.min(axis=1) if count else np.empty(0, "<u4")
    above = blocks - least[:, None]
    rank = min(BLOCK - 1, int(np.ceil(fitting * BLOCK)) - 1)
    widths = _bit_lengths(np.partition(above, rank, axis=1)[:, rank]) if count else np.empty(0, np.uint8)
    wide = above >> widths[:, None] > 0 if count else np.empty((0, BLOCK), bool)
    wide &= widths[:, None] < 32
    block, position = np.nonzero(wide)
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        bits = np.unpackbits(above[at].astype("<u4").view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, count=int(width), bitorder="little")
        packed[starts[at][:, None] + np.arange(int(width) * BLOCK // 8)] = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
    return b"".join(
        part.tobytes()
        for part in (
            np.array([len(ids), len(block)], "<u4"),
            least.astype("<u4"),
            widths,
            wide.sum(axis=1).astype(np.uint8),
            starts.astype("<u4"),
            packed,
            position.astype(np.uint8),
            above[block, position].astype("<u4"),
        )
    )


def decode_page(page: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The page's ids from index ``first`` up to ``last`` (all by default), reading only their blocks."""
    total, exceptions = (int(x) for x in np.frombuffer(page, "<u4", 2))
    last = total if last is None else min(last, total)
    if first >= last:
        return np.empty(0, np.uint32)
    count = -(-total // BLOCK)
    least = np.frombuffer(page, "<u4", count, 8)
    widths = np.frombuffer(page, np.uint8, count, 8 + 4 * count)
    counts = np.frombuffer(page, np.uint8, count, 8 + 5 * count)
    starts = np.frombuffer(page, "<u4", count, 8 + 6 * count)
    packed = np.frombuffer(page, np.uint8, len(page) - 8 - 10 * count - 5 * exceptions, 8 + 10 * count)
    lo, hi = first // BLOCK, -(-last // BLOCK)
    above = np.zeros((hi - lo, BLOCK), "<u4")
    for width in np.unique(widths[lo:hi]):
        if not width:
            continue
        at = np.flatnonzero(widths[lo:hi] == width)
        taken = packed[starts[lo:hi][at].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.unpackbits(taken, axis=1, bitorder="little").reshape(len(at), BLOCK, int(width))
        filled = np.zeros((len(at), BLOCK, 4), np.uint8)
        whole = np.packbits(bits, axis=2, bitorder="little")
        filled[:, :, : whole.shape[2]] = whole
        above[at] = filled.view("<u4")[:, :, 0]
    if exceptions:
        before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        chosen = slice(int(before[lo]), int(before[hi]))
        position = np.frombuffer(page, np.uint8, exceptions, len(page) - 5 * exceptions)[chosen]
        value = np.frombuffer(page, "<u4", exceptions, len(page) - 4 * exceptions)[chosen]
        above[np.repeat(np.arange(hi - lo), counts[lo:hi]), position] = value
    ids = (above + least[lo:hi, None]).astype(np.uint32).ravel()
    return ids[first - lo * BLOCK : last - lo * BLOCK]
