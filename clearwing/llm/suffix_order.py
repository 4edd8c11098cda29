"""Sorting all suffixes of many short texts at once, by linear grouping.

A suffix's group is its longest Lyndon prefix: what comes before the next smaller suffix. The first phase
begins with groups by first letter and takes them in descending order; the members' previous smaller
suffixes have the group's prefix next, so they move to a new group just above their old one. The second
phase takes suffixes in ascending order: those that are followed by the suffix at hand are the next of
their groups. No suffix is renamed and nothing recurs.

All texts take each step together, so that numpy does the work; the number of steps follows the longest.
"""

from __future__ import annotations

import numpy as np


def suffix_orders(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of all suffixes, text by text, each text's in ascending order.

    ``letters`` holds the texts in a row and ``starts`` where each begins. Each must end in a letter that is
    less than all others in it and occurs there only.
    """
    total, count = len(letters), len(starts)
    ends = np.append(starts[1:], total)
    text = np.repeat(np.arange(count), ends - starts)
    key = text * (int(letters.max()) + 1) + letters
    order = np.argsort(key, kind="stable")  # positions by group; a group fills a stretch of it
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    size = np.zeros(total, np.int64)  # by the group's first place
    size[first] = np.diff(first, append=total)
    group = np.empty(total, np.int64)  # by position: the first place of its group
    group[order] = np.repeat(first, size[first])
    place = np.empty(total, np.int64)
    place[order] = np.arange(total)
    previous = np.arange(total) - 1
    previous[starts] = -1
    _group_by_prefix(order, place, group, size, previous, starts, ends)
    return _sort_groups(group, previous, starts, ends)


def _group_by_prefix(order, place, group, size, previous, starts, ends) -> None:
    at = group[order[ends - 1]]  # each text's greatest group that is still to do
    texts = np.flatnonzero(at > starts)
    at = at[texts]
    while len(texts):
        lengths = size[at]
        after = np.cumsum(lengths)
        members = order[np.arange(after[-1]) + np.repeat(at - after + lengths, lengths)]
        least = np.repeat(at, lengths)
        before = previous[members]
        open_ = np.flatnonzero((before >= 0) & (group[before] >= least))
        while len(open_):
            before[open_] = previous[before[open_]]
            open_ = open_[(before[open_] >= 0) & (group[before[open_]] >= least[open_])]
        previous[members] = before
        moved, times = np.unique(before[before >= 0], return_counts=True)
        for repeats in range(times.max(initial=0), 0, -1):
            _raise(moved[times == repeats], order, place, group, size)
        at = group[order[at - 1]]
        keep = at > starts[texts]
        at, texts = at[keep], texts[keep]


def _raise(moved, order, place, group, size) -> None:
    """Move suffixes from their groups to new ones just above."""
    if not len(moved):
        return
    old = group[moved]
    moved = moved[np.argsort(old, kind="stable")]
    groups, counts = np.unique(old, return_counts=True)
    new = groups + size[groups] - counts
    after = np.cumsum(counts)
    tail = np.arange(after[-1]) + np.repeat(new - after + counts, counts)
    # Members that already stand in the tail stay; the others change places with those that leave it.
    border = np.repeat(new, counts)
    outside = moved[place[moved] < border]
    group[moved] = border
    leaving = order[tail][group[order[tail]] != border]
    here, there = place[outside], place[leaving]
    order[there], order[here] = outside, leaving
    place[outside], place[leaving] = there, here
    size[groups] -= counts
    size[new] = counts


def _sort_groups(group, previous, starts, ends) -> np.ndarray:
    total = len(group)
    sorted_, free, done = np.full(total, -1), np.arange(total), np.zeros(total, bool)
    sorted_[starts] = ends - 1
    done[ends - 1] = True
    lengths = ends - starts
    by_length = starts[np.argsort(-lengths, kind="stable")]
    left = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    for step, texts in enumerate(left):
        # Before a text's first letter stands the end of another, which is done.
        follow = sorted_[by_length[:texts] + step] - 1
        follow = follow[follow >= 0]
        follow = follow[~done[follow]]
        while len(follow):
            slots = free[group[follow]]
            sorted_[slots] = follow
            free[group[follow]] = slots + 1
            done[follow] = True
            follow = previous[follow]
            follow = follow[follow >= 0]
            follow = follow[~done[follow]]
    return sorted_
