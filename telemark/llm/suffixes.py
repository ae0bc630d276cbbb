"""Order fixed-length suffixes by deep-shallow sorting, in numpy.

Suffixes are sorted to a shallow depth, one 8-byte key after the other, each
key only inside runs that the keys before it left tied.  Runs that are tied
still share a long prefix; blind tries order those.
"""

from __future__ import annotations

import numpy as np

SHALLOW_KEYS = 2


def _runs(keys: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Number the runs of rows that are equal in ``run`` and ``keys``."""
    change = np.ones(len(run), np.int64)
    change[1:] = (run[1:] != run[:-1]) | (keys[1:] != keys[:-1])
    return np.cumsum(change) - 1


def _tied(run: np.ndarray) -> np.ndarray:
    """Rows whose run has more than one row."""
    return np.bincount(run)[run] > 1


def _blind_tries(text: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows of ``text`` (bytes) inside each run; also number equal rows.

    Each run's first row is the trie's spine.  Another row is placed by the
    depth at which it leaves the spine and the byte it leaves with, nothing
    between: rows that leave together are a trie of their own, taken next.
    """
    order, found = np.arange(len(run)), run.copy()
    active = np.flatnonzero(_tied(run))
    while len(active):
        group = found[active]
        first = np.r_[True, group[1:] != group[:-1]]
        spine = active[np.flatnonzero(first)[np.cumsum(first) - 1]]
        own, other = text[order[active]], text[order[spine]]
        differs = own != other
        depth = differs.argmax(axis=1)
        row = np.arange(len(active))
        left, kept = own[row, depth].astype(np.int64), other[row, depth].astype(np.int64)
        place = np.where(left < kept, depth - 1000, np.where(left > kept, 1000 - depth, 0)) * 256 + np.where(left != kept, left, 0)
        by = np.lexsort((place, group))
        order[active] = order[active][by]
        inner = _runs(place[by], group)
        open_run = _tied(inner) & (place[by] != 0)
        # Renumber: rows keep the order of their runs, with room for the new ones.
        renumbered = np.zeros(len(found), np.int64)
        renumbered[1:] = found[1:] != found[:-1]
        renumbered[active[1:]] |= inner[1:] != inner[:-1]
        found = np.cumsum(renumbered)
        active = active[open_run]
    return order, found


def deep_shallow(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of ``text``, a table of bytes whose width is a multiple of 8.

    Returns the order of the rows, and for each place in it the number of its
    class of equal rows.
    """
    keys = np.ascontiguousarray(text).view(">u8")
    order = np.argsort(keys[:, 0], kind="stable")
    run = _runs(keys[order, 0], np.zeros(len(order), np.int64))
    for depth in range(1, SHALLOW_KEYS):
        tied = np.flatnonzero(_tied(run))
        by = np.lexsort((keys[order[tied], depth], run[tied]))
        order[tied] = order[tied][by]
        run = _runs(np.where(_tied(run), keys[order, depth], 0), run)
    deep, classes = _blind_tries(text[order, 8 * SHALLOW_KEYS:], run)
    return order[deep], classes
