"""Suffix sorting by Lyndon groups, without recursive renaming.

Suffixes are grouped by their Lyndon prefix. Groups are treated in descending
order: each member points to the previous smaller suffix, and those pointed to
move up within their own group. A second pass in ascending order emits each
group's order. Both passes are linear in the text.

``sorted_suffixes`` sorts one text. ``sorted_suffixes_of_each`` sorts many short
texts side by side: one array operation does the same step for all of them.
A group is named by its place in the order: the number of suffixes below it.
"""

from __future__ import annotations

import numpy as np

#: Texts from this length on are sorted on their own, so that one of them does not hold up many short ones.
LONG_TEXT = 2000


def sorted_suffixes(text: list[int]) -> list[int]:
    """Start positions of all suffixes of a list of small integers, in ascending order of the suffixes."""
    n = len(text)
    members: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        members.setdefault(symbol, []).append(i)
    size, group, below = [0] * n, [0] * n, 0
    ordered = {}
    for symbol in sorted(members):
        ordered[below], size[below] = members[symbol], len(members[symbol])
        for i in members[symbol]:
            group[i] = below
        below += size[below]
    members, previous = ordered, [-1] * n
    for name in range(n - 1, -1, -1):
        if name not in members:
            continue
        found: dict[int, int] = {}
        for i in members.pop(name):
            if group[i] != name:
                continue
            j = i - 1
            while j >= 0 and group[j] >= name:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                found[j] = found.get(j, 0) + 1
        # Whoever is pointed to more often is followed by more copies of this group, and is larger.
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in found.items():
            moved.setdefault((-times, group[j]), []).append(j)
        for (_, old), those in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new = old + size[old] - len(those)
            size[old] -= len(those)
            size[new] = len(those)
            those.sort()
            members[new] = those
            for j in those:
                group[j] = new
    order, placed, free = [-1] * n, [False] * n, list(range(n))
    for after in range(-1, n):
        j = n - 1 if after < 0 else order[after] - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            order[free[group[j]]] = j
            free[group[j]] += 1
            j = previous[j]
    return order


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one range after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def sorted_suffixes_of_each(text: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sort the suffixes of every text [edges[t], edges[t + 1]) among themselves; positions count over all texts.

    Texts are not empty.
    """
    out = np.empty(len(text), np.int64)
    length = np.diff(edges)
    for t in np.flatnonzero(length >= LONG_TEXT):
        out[edges[t] : edges[t + 1]] = np.array(sorted_suffixes(text[edges[t] : edges[t + 1]].tolist())) + edges[t]
    short = np.flatnonzero(length < LONG_TEXT)
    if len(short):
        place = _ranges(edges[short], length[short])
        out[place] = place[_side_by_side(text[place], np.append(0, np.cumsum(length[short])))]
    return out


def _side_by_side(text: np.ndarray, edges: np.ndarray) -> np.ndarray:
    n, low, high = len(text), edges[:-1], edges[1:]
    owner = np.repeat(np.arange(len(low)), high - low)
    order = np.lexsort((text, owner))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    first = np.flatnonzero(np.append(True, (text[order][1:] != text[order][:-1]) | (owner[1:] != owner[:-1])))
    count = np.diff(np.append(first, n))
    group, size = np.empty(n, np.int64), np.zeros(n, np.int64)
    group[order] = np.repeat(first, count)
    size[first] = count
    previous = _point_to_smaller(order, place, group, size, low, high)
    return _emit(group, previous, low, high)


def _point_to_smaller(
    order: np.ndarray, place: np.ndarray, group: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Treat the highest group left of every text at once; returns each suffix's pointer and leaves final groups."""
    previous = np.arange(len(order)) - 1
    chosen = np.zeros(len(order), bool)
    while len(low):
        name = group[order[high - 1]]
        members = order[_ranges(name, high - name)]
        own, floor = np.repeat(name, high - name), np.repeat(low, high - name)
        target = previous[members]
        # Pointers of the same group lead on to the left, so each round at least halves a row of its copies.
        going = np.flatnonzero((target >= floor) & (group[target] >= own))
        while len(going):
            target[going] = previous[target[going]]
            previous[members[going]] = target[going]
            going = going[(target[going] >= floor[going]) & (group[target[going]] >= own[going])]
        pointed, times = np.unique(target[target >= floor], return_counts=True)
        if len(pointed):
            _move_up(pointed, times, order, place, group, size, chosen)
        left = name > low
        low, high = low[left], name[left]
    return previous


def _move_up(
    pointed: np.ndarray, times: np.ndarray, order: np.ndarray, place: np.ndarray, group: np.ndarray, size: np.ndarray, chosen: np.ndarray
) -> None:
    """Split the pointed-to suffixes off the top of their groups; more pointers mean more copies following, and larger."""
    by_times = np.lexsort((times, group[pointed]))
    pointed, times = pointed[by_times], times[by_times]
    old = group[pointed]
    changes = np.append(True, old[1:] != old[:-1])
    first = np.flatnonzero(changes)
    count = np.diff(np.append(first, len(old)))
    slots = _ranges(old[first] + size[old[first]] - count, count)
    # Whoever stands in these slots takes the places that become free in the same group.
    chosen[slots] = True
    vacated = np.sort(place[pointed][~chosen[place[pointed]]])
    chosen[slots] = False
    chosen[pointed] = True
    displaced = order[slots][~chosen[order[slots]]]
    chosen[pointed] = False
    order[vacated], place[displaced] = displaced, vacated
    order[slots], place[pointed] = pointed, slots
    size[old[first]] -= count
    start = np.flatnonzero(changes | np.append(True, times[1:] != times[:-1]))
    length = np.diff(np.append(start, len(old)))
    size[slots[start]] = length
    group[pointed] = np.repeat(slots[start], length)


def _emit(group: np.ndarray, previous: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Read every text's order from below; each suffix read places the one before it and that one's pointers."""
    order, free = np.full(len(group), -1), np.arange(len(group))
    placed = np.zeros(len(group), bool)
    at, read = high - 1, low.copy()
    while len(at):
        new = (at >= low) & ~placed[at]
        now = at[new]
        placed[now] = True
        slot = free[group[now]]
        free[group[now]] += 1
        order[slot] = now
        at[new] = previous[now]
        done = ~new
        more = done & (read < high)
        at[more] = order[read[more]] - 1
        read[more] += 1
        left = new | more
        if not left.all():
            at, read, low, high = at[left], read[left], low[left], high[left]
    return order
