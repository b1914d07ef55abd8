"""Suffix sorting in linear time by grouping, without recursion and without renaming.

A suffix belongs to the group of the longest Lyndon word it starts with.  Groups are refined from the highest down: each
member points to the nearest earlier suffix of a lower group, and that one, now known to go on with this
group's word, moves just above the rest of its own group.  In the end the order inside every group follows
from reading the sorted suffixes from the lowest up and placing what stands before each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in their lexical order; an end sorts before any symbol."""
    symbols = [-1, *text, -2]  # positions count from 1, so that 0 can mean "none before"
    last = len(symbols) - 1
    # A group is an interval of `order` and is named by where the interval starts.
    sizes = Counter(symbols[1:])
    interval, end, filled = {}, [0] * last, 0
    for symbol in sorted(sizes):
        interval[symbol] = filled
        filled += sizes[symbol]
        end[interval[symbol]] = filled - 1
    group = [-1, *map(interval.__getitem__, symbols[1:])]
    order, place, free = [0] * last, [0] * (last + 1), list(range(last))
    for i in range(1, last + 1):
        at = place[i] = free[group[i]]
        order[at] = i
        free[group[i]] = at + 1
    before = [0] * (last + 1)
    high = last - 1
    while high >= 0:
        start = group[order[high]]
        if start == high:  # a group of one, the common case: at most one suffix moves
            i = order[high]
            j = i - 1
            while group[j] >= start:
                j = before[j]
            before[i] = j
            old = group[j]
            if j and end[old] != old:
                at, top = place[j], end[old]
                other = order[top]
                order[at], order[top] = other, j
                place[other], place[j] = at, top
                end[old], end[top] = top - 1, top
                group[j] = top
            high -= 1
            continue
        follows: dict[int, int] = {}
        for i in sorted(order[start : high + 1]):
            j = i - 1
            while group[j] >= start:
                j = before[j]
            before[i] = j
            if j:
                follows[j] = follows.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in follows.items():
            moves[-times, group[j]].append(j)
        for (_, old), members in sorted(moves.items()):
            top = end[old]
            for offset, j in enumerate(members):  # swap the members to the interval's upper end
                at, other = place[j], order[top - offset]
                order[at], order[top - offset] = other, j
                place[other], place[j] = at, top - offset
            new = top - len(members) + 1
            if new != old:
                end[old], end[new] = new - 1, top
                for j in members:
                    group[j] = new
        high = start - 1
    free = list(range(last))  # by group: where its next suffix goes
    result = [0] * last
    result[0] = last
    before[last] = -1  # marks what is placed
    for i in result:  # which fills up on the way
        j = i - 1
        while j > 0 and (lower := before[j]) >= 0:
            to = group[j]
            result[free[to]] = j
            free[to] += 1
            before[j] = -1
            j = lower
    return [i - 1 for i in result[1:]]
