"""Suffix arrays by induced sorting, and the common prefixes of neighbours, with numpy.

Work goes bucket by bucket (all suffixes with one first byte at once) instead of
suffix by suffix, so it stays linear in the text and needs no compiled code.
"""

from __future__ import annotations

import numpy as np

#: The symbol between texts that share an array.
PARTING = 1


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last, a sole least symbol, is."""
    change = np.flatnonzero(text[1:] != text[:-1])
    after = np.minimum(np.searchsorted(change, np.arange(len(text))), max(len(change) - 1, 0))
    kinds = text[change[after]] < text[change[after] + 1] if len(change) else np.ones(len(text), bool)
    kinds[-1] = True
    return kinds


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order (``seeds``)."""
    symbols = int(text.max()) + 1

    def deal(items: np.ndarray, into: list[list[np.ndarray]]) -> None:
        keys = text[items]
        order = np.argsort(keys, kind="stable")
        items, keys = items[order], keys[order]
        cuts = np.flatnonzero(np.diff(keys)) + 1
        for part in np.split(items, cuts) if len(items) else ():
            into[text[part[0]]].append(part)

    larger: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    seeded: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    least: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    deal(seeds, seeded)
    for c in range(symbols):
        for bucket in (larger[c], seeded[c]):
            k = 0
            while k < len(bucket):
                before = bucket[k][bucket[k] > 0] - 1
                deal(before[~smaller[before]], larger)
                k += 1
    for c in reversed(range(symbols)):
        # Here parts and their items are in descending order.
        for bucket in (least[c], [part[::-1] for part in reversed(larger[c])]):
            k = 0
            while k < len(bucket):
                before = bucket[k][bucket[k] > 0] - 1
                deal(before[smaller[before]], least)
                k += 1
    # The end of the text precedes nothing, so no suffix induces it.
    parts = [np.array([len(text) - 1])]
    for c in range(symbols):
        parts += larger[c]
        parts += [part[::-1] for part in reversed(least[c])]
    return np.concatenate(parts)


def ranks(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a reduced text, by doubling the length that ranks cover."""
    rank, step = names.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(rank) - 1 or step >= len(rank):
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; ``text`` ends with a 0 that occurs nowhere else."""
    if len(text) < 3:
        return np.arange(len(text))[::-1]
    smaller = smaller_types(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(starts) > 1:
        order = induce(text, smaller, starts)
        is_start = np.zeros(len(text), bool)
        is_start[starts] = True
        order = order[is_start[order]]
        # A substring reaches to the next start; equal neighbours in order get one name.
        length = np.ones(len(text), np.int64)
        length[starts[:-1]] = np.diff(starts) + 1
        same = length[order[1:]] == length[order[:-1]]
        one, other = order[1:][same], order[:-1][same]
        if len(one):
            size = length[one]
            first = np.cumsum(size) - size
            step = np.arange(size.sum()) - np.repeat(first, size)
            differ = text[np.repeat(one, size) + step] != text[np.repeat(other, size) + step]
            same[np.flatnonzero(same)] = np.add.reduceat(differ, first) == 0
        names = np.empty(len(text), np.int64)
        names[order] = np.concatenate(([0], np.cumsum(~same)))
        starts = starts[ranks(names[starts])]
    return induce(text, smaller, starts)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position its predecessor in the suffix array (-1: none) and the length of
    their common prefix, right up to ``most`` less the distance to the last ``PARTING``.

    In text order a prefix is one shorter than the one before if the same byte stands
    before both suffixes, so only the other positions are compared, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] < 1) | (text[:-1] != text[before[1:] - 1]) | (text[:-1] == PARTING)
    at = np.flatnonzero(fresh & (before >= 0))
    padded = np.concatenate((text.astype(np.uint8), np.zeros(most + 16, np.uint8)))
    words = np.zeros(n + most + 8, np.uint64)
    for k in range(8):
        words |= padded[k : k + len(words)].astype(np.uint64) << np.uint64(8 * k)
    common, active = np.zeros(n, np.int64), at
    while len(active):
        differ = words[active + common[active]] ^ words[before[active] + common[active]]
        whole = differ == 0
        low = differ[~whole] & (~differ[~whole] + np.uint64(1))
        common[active[~whole]] += np.bitwise_count(low - np.uint64(1)).astype(int) // 8
        active = active[whole]
        common[active] += 8
        active = active[common[active] < most]
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return before, np.maximum(common[last] - (np.arange(n) - last), 0)
