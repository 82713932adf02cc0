"""Byte-pair merging of many short symbol sequences at once, on ragged numpy arrays.

The sequences lie one after another in a flat array.  Every round finds the
lowest-ranked pair of each sequence and merges it in all sequences
simultaneously, at all its places from left to right.  A sequence without a
mergeable pair is done and leaves the arrays.
"""

from __future__ import annotations

import numpy as np

_NEVER = np.int64(2**31 - 1)


class MergeTable:
    """Which neighbouring symbols merge, in what order, and into what.

    Pairs are looked up in hash tables: a pair whose slot is taken in one
    table goes to the next, which has other slots.
    """

    def __init__(self, left, right, rank, merged):
        self.keys = np.append((np.asarray(left, np.int64) << 32) | np.asarray(right, np.int64), -1)
        # One extra entry at the end stands for "no such pair".
        self.rank = np.append(np.asarray(rank, np.int64), _NEVER)
        self.merged = np.append(np.asarray(merged, np.int64), -1)
        self.none = len(self.keys) - 1
        self.everywhere = self._everywhere(np.asarray(left, np.int64), np.asarray(right, np.int64))
        self.bits = max(4, int(16 * len(self.keys)).bit_length())
        self.slots = []
        left_over = np.arange(self.none)
        while len(left_over):
            at = self._slot(self.keys[left_over], len(self.slots))
            _, first = np.unique(at, return_index=True)
            slots = np.full(1 << self.bits, self.none, np.int32)
            slots[at[first]] = left_over[first]
            self.slots.append(slots)
            left_over = np.delete(left_over, first)

    def _everywhere(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether a pair merges at all its places before any pair that this gives rise to.

        That needs all pairs of its rank to merge into one symbol, and all pairs
        with that symbol to rank behind it.
        """
        rank, merged = self.rank[:-1], self.merged[:-1]
        symbols = 1 + max((int(x.max()) for x in (left, right, merged) if len(x)), default=0)
        soonest = np.full(symbols, _NEVER)
        np.minimum.at(soonest, left, rank)
        np.minimum.at(soonest, right, rank)
        _, first, group = np.unique(rank, return_index=True, return_inverse=True)
        mixed = np.bincount(group, merged != merged[first][group], len(first)) > 0
        return np.append((soonest[merged] > rank) & ~mixed[group], False)

    def _slot(self, keys: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + 0x5851F42D4C957F2E * table & (1 << 64) - 1 | 1)
        return ((keys.astype(np.uint64) * factor) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair, or the index of the extra entry."""
        keys = (left << 32) | right
        found = np.full(len(keys), self.none, np.int64)
        rest = np.arange(len(keys))
        for table, slots in enumerate(self.slots):
            at = slots[self._slot(keys[rest], table)]
            # An empty slot ends the search: a later table only has pairs whose slot was taken.
            hit = self.keys[at] == keys[rest]
            found[rest[hit]] = at[hit]
            rest = rest[~hit & (at != self.none)]
        return found


def merge_all(symbols: np.ndarray, sizes: np.ndarray, table: MergeTable):
    """Merge every sequence to its end; returns the final symbols and sizes, in the given order."""
    none = table.none
    symbols = np.asarray(symbols, np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    pair = np.full(len(symbols), none, np.int64)
    if len(symbols) > 1:
        pair[:-1] = np.where(owner[:-1] == owner[1:], table.find(symbols[:-1], symbols[1:]), none)
    done_symbols, done_owner = [], []
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        ranks = table.rank[pair]
        first = np.minimum.reduceat((ranks << 32) | np.arange(len(pair)), starts)
        live = (first >> 32) != _NEVER
        at = first[live] & 0xFFFFFFFF
        lengths = np.diff(np.r_[starts, len(symbols)])
        keep = np.repeat(live, lengths)
        done_symbols.append(symbols[~keep])
        done_owner.append(owner[~keep])
        everywhere = table.everywhere[pair[at]]
        lowest = np.full(len(starts), -1)
        lowest[live] = np.where(everywhere, ranks[at], -1)
        places = np.flatnonzero(ranks == np.repeat(lowest, lengths))
        if len(places) > np.count_nonzero(everywhere):
            # Of places that overlap, every other one from the left.
            new = np.r_[True, np.diff(places) > 1]
            places = places[(places - places[new][np.cumsum(new) - 1]) % 2 == 0]
            at = np.r_[at[~everywhere], places]
        symbols[at] = table.merged[pair[at]]
        marks = np.zeros(len(symbols), bool)
        marks[at] = True
        keep[at + 1] = False
        symbols, owner, pair, marks = symbols[keep], owner[keep], pair[keep], marks[keep]
        # Only the pairs on either side of a merged symbol have changed.
        marks[:-1] |= marks[1:]
        changed = np.flatnonzero(marks)
        inner = changed[changed < len(symbols) - 1]
        inner = inner[owner[inner] == owner[inner + 1]]
        pair[changed] = none
        pair[inner] = table.find(symbols[inner], symbols[inner + 1])
    if not done_symbols:
        return symbols, np.zeros(len(sizes), np.int64)
    owner = np.concatenate(done_owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(done_symbols)[order], np.bincount(owner, minlength=len(sizes))


def spread(sizes: np.ndarray, limit: int):
    """Ranges of consecutive sequences with about ``limit`` symbols each."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield start, stop
        start = stop
