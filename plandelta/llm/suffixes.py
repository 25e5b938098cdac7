"""Ordering of the suffixes of a byte string by two-stage sorting.

Only suffixes smaller than their successors are compared directly. Each of the others
is one byte in front of a suffix whose rank is already known when the buckets of
equal first bytes are scanned from low to high, so its place follows from that rank.
"""

from __future__ import annotations

import numpy as np


def order_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions marked in ``wanted``, sorted by the ``depth`` bytes that follow them at least."""
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    last = change[np.searchsorted(change, np.arange(n))]  # end of the run of equal bytes
    below = np.append(text, 0)[last] < np.append(text[1:], [0, 0])[last]
    below[last == n - 1] = False
    needed = wanted.copy()
    ahead = np.flatnonzero(wanted & ~below)
    while len(ahead):  # a suffix placed by its successor needs that successor too
        ahead = ahead[ahead + 1 < n] + 1
        ahead = ahead[~needed[ahead]]
        needed[ahead] = True
        ahead = ahead[~below[ahead]]

    direct = np.flatnonzero(needed & below)
    padded = np.append(text, np.zeros(depth, np.uint8))
    direct = direct[np.argsort(_strings(padded, n, depth)[direct], kind="stable")]
    direct_ends = np.searchsorted(text[direct], np.arange(257))

    induced = np.flatnonzero(needed & ~below)
    group = text[induced].astype(np.int64) * (n + 1) + (last[induced] - induced)
    by_group = np.argsort(group, kind="stable")
    induced, group = induced[by_group], group[by_group]
    starts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    firsts = text[induced[starts[:-1]]]

    rank = np.full(n + 1, -1, np.int64)
    out, placed, g = [], 0, 0
    for byte in np.unique(np.append(firsts, text[direct])):
        while g < len(firsts) and firsts[g] == byte:
            bucket = induced[starts[g]:starts[g + 1]]
            out.append(bucket[np.argsort(rank[bucket + 1], kind="stable")])
            rank[out[-1]] = np.arange(placed, placed + len(bucket))
            placed, g = placed + len(bucket), g + 1
        out.append(direct[direct_ends[byte]:direct_ends[int(byte) + 1]])
        rank[out[-1]] = np.arange(placed, placed + len(out[-1]))
        placed += len(out[-1])
    ordered = np.concatenate(out) if out else np.zeros(0, np.int64)
    return ordered[wanted[ordered]]


def _strings(padded: np.ndarray, n: int, depth: int) -> np.ndarray:
    return np.ndarray((n,), dtype=f"S{depth}", buffer=padded, strides=(1,))


def common_prefixes(text: np.ndarray, ordered: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each suffix but the first shares with the one before it, up to ``limit``."""
    padded = np.append(text, np.zeros(limit + 8, np.uint8))
    words = np.ndarray((len(text) + limit,), dtype="<u8", buffer=padded, strides=(1,))
    common = np.zeros(max(0, len(ordered) - 1), np.int64)
    alike = np.arange(len(common))
    for at in range(0, limit, 8):
        differ = words[ordered[alike] + at] ^ words[ordered[alike + 1] + at]
        ends = differ != 0
        low = differ[ends] & (~differ[ends] + np.uint64(1))
        common[alike[ends]] = at + np.log2(low.astype(np.float64)).astype(np.int64) // 8
        alike = alike[~ends]
    common[alike] = limit
    return np.minimum(common, limit)
