"""Suffix sorting with a difference cover, and repeated strings found with it.

``suffix_array`` sorts all suffixes of a sequence of numbers: it sorts the triples that
start at two of every three positions and names them by rank; if names repeat, it recurses
on the sequence of names; then it merges in the remaining suffixes, whose order follows
from their first number and the rank of the suffix behind it.  Every step is a numpy sort
or search over the whole sequence.
"""

from __future__ import annotations

import numpy as np


def dense(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Ranks of the values, equal ones sharing a rank, and the number of ranks."""
    if values.max() < 4 * len(values):  # few possible values: look them up in a table
        seen = np.zeros(values.max() + 1, np.int64)
        seen[values] = 1
        ranks = np.cumsum(seen) - 1
        return ranks[values], int(ranks[-1]) + 1
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks, int(ranks[order[-1]]) + 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (numbers of at least 1) in order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda k: text[k:].tolist()), np.int64)
    text = np.concatenate([dense(text)[0] + 1, np.zeros(4, np.int64)])
    # One position beyond the text, so that a sampled suffix follows every other one.
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([ones, twos])
    pairs, n_pairs = dense(text[:n + 2] * (int(text.max()) + 1) + text[1:n + 3])
    names, n_names = dense(pairs[sample] * (int(text.max()) + 1) + text[sample + 2])
    if n_names < len(sample):
        order = suffix_array(names + 1)
        names[order] = np.arange(len(order))
    size = len(sample) + 1
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names + 1
    # Suffixes at multiples of three, then how many sampled ones come before each.
    zeros = np.arange(0, n, 3)
    by_one = text[:n + 1] * size + rank[1:n + 2]
    by_two = pairs[:n + 1] * size + rank[2:n + 3]
    zeros = zeros[np.argsort(by_one[zeros])]
    in_order = np.empty_like(sample)
    in_order[names] = sample
    ones, twos = in_order[in_order % 3 == 1], in_order[in_order % 3 == 2]
    before = np.searchsorted(by_one[ones], by_one[zeros]) + np.searchsorted(by_two[twos], by_two[zeros])
    merged = np.empty(len(sample) + len(zeros), np.int64)
    place = before + np.arange(len(zeros))
    merged[place] = zeros
    rest = np.ones(len(merged), bool)
    rest[place] = False
    merged[rest] = in_order
    return merged[merged < n]


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """Per string, a mask over its possible starts of ``length`` bytes: whether those bytes
    also start anywhere else in the strings."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[order + length <= ends[order]]
    found = np.zeros(len(data), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, length) if len(order) else None
    for at in range(0, len(order) - 1, 100_000):  # neighbours in order, compared directly
        part = order[at:at + 100_001]
        likely = np.flatnonzero((data[part[1:]] == data[part[:-1]])
                                & (data[part[1:] + length - 1] == data[part[:-1] + length - 1])
                                & (data[part[1:] + length // 2] == data[part[:-1] + length // 2]))
        same = likely[(windows[part[likely]] == windows[part[likely + 1]]).all(axis=1)]
        found[part[same]] = found[part[same + 1]] = True
    return [mask[:max(0, len(mask) - length + 1)] for mask in np.split(found, np.cumsum(sizes)[:-1])]
