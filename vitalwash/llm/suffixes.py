"""Repeated windows in a text, by a suffix array sorted in two stages.

A suffix is *rising* if it is smaller than the suffix after it.  Only rising
suffixes are sorted directly.  The others follow by a scan over the buckets of
first characters: in each bucket the falling suffixes come first, in the order
of their successors, which lie in buckets already done or earlier in the same
one.  Windows that are equal then stand next to each other, and the common
prefix of neighbours tells them apart.  Only the first ``WINDOW`` bytes count.
"""

from __future__ import annotations

import numpy as np

WINDOW = 50


def rising(text: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each position whether its suffix is smaller than the next, and how
    long its first character repeats.  Windows of one character count as rising."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1]) + 1
    after = np.append(change, n)
    run = np.repeat(after, np.diff(np.concatenate(([0], after)))) - np.arange(n)
    follower = np.append(text, 0)[np.arange(n) + run]
    return (follower > text) | (run >= window), run


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The positions in ``wanted`` in the order of their suffixes.

    ``wanted`` is a mask.  The successor of a wanted falling suffix must be
    wanted too, and ``text`` must hold ``window`` bytes from each.
    """
    up, run = rising(text, window)
    direct = np.flatnonzero(wanted & up)
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, window)[direct]).view(f"S{window}").ravel()
    direct = direct[np.argsort(keys, kind="stable")]
    falling = np.flatnonzero(wanted & ~up)
    falling = falling[np.lexsort((run[falling], text[falling]))]
    first, steps = text[falling], run[falling]
    cut = np.flatnonzero((first[1:] != first[:-1]) | (steps[1:] != steps[:-1])) + 1
    groups = np.split(falling, cut) if len(falling) else []
    ends = np.searchsorted(text[direct], np.arange(257))
    rank, out, done, k = np.zeros(len(text) + 1, np.int64), [], 0, 0
    for c in range(256):
        while k < len(groups) and text[groups[k][0]] == c:
            part = groups[k][np.argsort(rank[groups[k] + 1], kind="stable")]
            rank[part] = np.arange(done, done + len(part))
            out.append(part)
            done, k = done + len(part), k + 1
        part = direct[ends[c]:ends[c + 1]]
        rank[part] = np.arange(done, done + len(part))
        out.append(part)
        done += len(part)
    return np.concatenate(out)


def same_as_before(text: np.ndarray, order: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``window`` bytes with the one before."""
    views, same = np.lib.stride_tricks.sliding_window_view(text, window), np.zeros(len(order), bool)
    for i in range(1, len(order), 1 << 17):
        part = order[i - 1:i + (1 << 17)]
        rows = views[part]
        same[i:i + len(part) - 1] = (rows[1:] == rows[:-1]).all(1)
    return same
