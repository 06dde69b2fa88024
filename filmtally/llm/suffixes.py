"""Suffix arrays by induced sorting, and their permuted common prefixes.

A suffix is smaller (S) or larger (L) than the one after it. Only the leftmost
of each run of smaller suffixes are sorted: their substrings get names in
order, and the string of names is sorted in turn. All other suffixes follow
from these in two sweeps over the buckets of first characters. Each sweep
moves whole buckets at a time with numpy.
"""

from __future__ import annotations

import numpy as np

#: Sweeps move one bucket at a time, which pays up to this many characters.
#: Names beyond it are sorted by doubling the length of what is compared.
LARGEST_ALPHABET = 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of non-negative integers, in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    if int(text.max()) >= LARGEST_ALPHABET:
        return _by_doubling(text)
    # The end is smaller than any character; numpy sorts 16-bit numbers in linear time.
    text = np.append(text.astype(np.int16) + np.int16(1), np.int16(0))
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # Sorting by first character and sweeping sorts the leftmost suffixes' substrings.
    order = _sweep(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    chosen = np.zeros(n + 1, bool)
    chosen[leftmost] = True
    order = order[chosen[order]]
    names = np.concatenate(([0], np.cumsum(_substrings_differ(text, leftmost, order))))
    if names[-1] + 1 < len(order):
        named = np.empty(n + 1, np.int64)
        named[order] = names
        order = leftmost[suffix_array(named[leftmost])]
    return _sweep(text, smaller, order)[1:]


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; equal characters follow the one after them."""
    step = np.append(np.sign(np.diff(text)), 1)
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _substrings_differ(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each sorted leftmost substring, which reaches to the next one, differs from that before it."""
    size = np.ones(len(text), np.int64)
    size[leftmost[:-1]] = np.diff(leftmost) + 1
    a, b = order[:-1], order[1:]
    differ = size[a] != size[b]
    left, at = np.flatnonzero(~differ), 0
    while len(left):
        unlike = text[a[left] + at] != text[b[left] + at]
        differ[left[unlike]] = True
        at += 1
        left = left[~unlike & (size[a[left]] > at)]
    return differ


def _sweep(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes induced by the order of the leftmost smaller ones."""
    n = len(text)
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    heads = ends - counts
    larger_ends = heads + np.bincount(text[~smaller], minlength=len(counts))
    array = np.full(n, -1, np.int64)
    seeds = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=len(counts)))[:-1])
    free = heads.copy()

    def induce(found: np.ndarray, kind: bool, step: int) -> None:
        """Puts the suffixes before ``found``, if of that kind, at the next free places of their buckets."""
        before = found - 1
        before = before[before >= 0]
        before = before[smaller[before] == kind]
        if len(before):
            first = text[before]
            by_first = np.argsort(first, kind="stable")
            first, before = first[by_first], before[by_first]
            starts = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1])))
            sizes = np.diff(np.append(starts, len(first)))
            rank = np.arange(len(first)) - np.repeat(starts, sizes)
            array[free[first] + step * rank] = before
            free[first[starts]] += step * sizes

    present = np.flatnonzero(counts)
    for c in present:  # larger suffixes, from the smallest bucket up
        done = heads[c]
        while done < free[c]:
            done, new = free[c], array[done:free[c]]
            induce(new, False, 1)
        induce(seeds[c], False, 1)
    free = ends - 1
    for c in present[::-1]:  # smaller suffixes, from the largest bucket down
        done = ends[c] - 1
        while done > free[c]:
            done, new = free[c], array[free[c] + 1:done + 1][::-1]
            induce(new, True, -1)
        induce(array[heads[c]:larger_ends[c]][::-1], True, -1)
    array[0] = n - 1
    return array


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Order of suffixes by their first 1, 2, 4, ... characters until all differ."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    width = 1
    while True:
        key = rank * (n + 1)
        key[:n - width] += rank[width:]
        order = np.argsort(key)
        ordered = key[order]
        names = np.concatenate(([1], np.cumsum(ordered[1:] != ordered[:-1]) + 1))
        if names[-1] == n:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = names
        width *= 2


def common_prefixes(text: np.ndarray, array: np.ndarray, limit: int) -> np.ndarray:
    """Permuted common prefixes: for each position, how many bytes, up to
    ``limit``, its suffix shares with the one before it in the suffix array."""
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[array[1:]] = array[:-1]
    # The eight bytes from each position on, the first in the lowest place; compared as one number.
    words = np.concatenate((text, np.zeros(limit + 8, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] | words[width:] << np.uint64(8 * width)
    prefixes = np.zeros(n, np.int64)
    left = np.flatnonzero(before >= 0)
    for at in range(0, limit, 8):
        unlike = words[left + at] ^ words[before[left] + at]
        lowest = unlike & (~unlike + np.uint64(1))
        prefixes[left] += np.where(unlike == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        left = left[unlike == 0]
    to_end = n - np.maximum(np.arange(n), before)
    return np.minimum(np.minimum(prefixes, limit), to_end)
