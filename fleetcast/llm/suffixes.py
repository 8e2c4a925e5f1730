"""Suffix arrays in linear time by grouping.

Suffixes are grouped by their longest Lyndon prefix.  Groups are visited from the largest down; each tells the suffixes
that its members' previous-smaller pointers lead to how their prefixes go on, which splits those suffixes' groups.  A
second pass from the smallest suffix up puts each group in order: a suffix follows the one that comes after its prefix.
Nothing is renamed and no smaller problem is solved."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The starts of all suffixes in lexicographic order; a suffix comes after its own prefixes."""
    n = len(symbols)
    ranks = {c: g for g, c in enumerate(sorted(set(symbols)))}
    group = [ranks[c] for c in symbols]
    members: list[list[int]] = [[] for _ in ranks]
    for i, g in enumerate(group):
        members[g].append(i)
    lower, upper = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    done, smaller = bytearray(n), [-1] * n
    visited = []
    g = len(ranks) - 1
    while g >= 0:
        own = sorted(i for i in members[g] if group[i] == g)
        visited.append((g, len(own)))
        follow: dict[int, int] = {}
        for i in own:
            done[i] = 1
            p = i - 1
            while p >= 0 and done[p]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                follow[p] = follow.get(p, 0) + 1
        if follow:
            split: dict[tuple[int, int], list[int]] = {}
            for p, times in follow.items():
                split.setdefault((times, group[p]), []).append(p)
            # The more often the prefix goes on with this group's, the larger: each new group goes right above its old one.
            for _, old in sorted(split, reverse=True) if len(split) > 1 else split:
                moved, new = split[_, old], len(members)
                members.append(moved)
                for p in moved:
                    group[p] = new
                lower.append(old)
                upper.append(upper[old])
                lower[upper[old]], upper[old] = new, new
        members[g] = own[:0]
        g = lower[g]
    place, at = {}, 0
    for g, size in reversed(visited):
        place[g], at = at, at + size
    out, put = [0] * n, bytearray(n)
    last = n
    for k in range(n + 1):
        i = last - 1
        while i >= 0 and not put[i]:
            put[i] = 1
            g = group[i]
            out[place[g]] = i
            place[g] += 1
            i = smaller[i]
        last = out[k] if k < n else 0
    return out
