"""Suffix arrays by induced sorting, and longest common prefixes in text order, with numpy.

Suffixes are classed as smaller or larger than their right neighbour. The
leftmost smaller ones cut the text into substrings; these are sorted, named
and sorted again as a shorter text, recursively. Their order then induces that
of all suffixes, one first character after the other, in linear work.
"""

from __future__ import annotations

import numpy as np

from larder.llm.arrays import mix

#: Alphabets beyond this are written with two digits, since each symbol costs a step.
SYMBOLS = 4096


def _place(array: np.ndarray, ends: np.ndarray, text: np.ndarray, suffixes: np.ndarray, way: int) -> None:
    """Append suffixes to their first characters' buckets, to the right (1) or to the left (-1), keeping their order."""
    if not len(suffixes):
        return
    first = text[suffixes]
    if len(suffixes) > 1:
        order = np.argsort(first, kind="stable")
        suffixes, first = suffixes[order], first[order]
        new = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
        counts = np.diff(np.r_[new, len(first)])
        array[ends[first] + way * (np.arange(len(first)) - np.repeat(new, counts))] = suffixes
        ends[first[new]] += way * counts
    else:
        array[ends[first]] = suffixes
        ends[first] += way


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """Sort all suffixes, given the leftmost smaller ones in order within their buckets."""
    sizes = np.bincount(text, minlength=symbols)
    stops = np.cumsum(sizes)
    starts = stops - sizes
    array = np.full(len(text), -1, np.int64)
    heads = starts.copy()
    order = np.argsort(text[seeds], kind="stable")
    seeds = seeds[order]
    cuts = np.searchsorted(text[seeds], np.arange(symbols + 1))
    for symbol in np.flatnonzero(sizes):
        done = starts[symbol]
        while done < heads[symbol]:
            wave, done = array[done:heads[symbol]] - 1, heads[symbol]
            wave = wave[wave >= 0]
            _place(array, heads, text, wave[~smaller[wave]], 1)
        wave = seeds[cuts[symbol]:cuts[symbol + 1]] - 1
        wave = wave[wave >= 0]
        _place(array, heads, text, wave[~smaller[wave]], 1)
    tails = stops - 1
    array[0] = len(text) - 1  # the end mark
    tails[0] = -1
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = stops[symbol] - 1
        while done > tails[symbol] and symbol:
            wave, done = array[tails[symbol] + 1:done + 1][::-1] - 1, tails[symbol]
            wave = wave[wave >= 0]
            _place(array, tails, text, wave[smaller[wave]], -1)
        wave = array[starts[symbol]:heads[symbol]][::-1] - 1
        wave = wave[wave >= 0]
        _place(array, tails, text, wave[smaller[wave]], -1)
    return array


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Starts of all suffixes in order. ``text`` holds numbers below ``symbols`` and ends in its only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    place = np.arange(n - 1)
    change = np.minimum.accumulate(np.where(text[:-1] != text[1:], place, n)[::-1])[::-1]
    smaller = np.r_[text[change] < text[change + 1], True]
    leftmost = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]])
    order = _induce(text, smaller, leftmost, symbols)
    is_left = np.zeros(n, bool)
    is_left[leftmost] = True
    order = order[is_left[order]]

    # Equal substrings, from one leftmost smaller suffix up to the next, get one name.
    factor = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
    factor[0] = 1
    down = np.full(n, pow(0x9E3779B97F4A7C15, -1, 2**64), np.uint64)
    down[0] = 1
    sums = np.r_[np.uint64(0), np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(factor))]
    ends = np.r_[leftmost[1:] + 1, n]
    value = mix((sums[ends] - sums[leftmost]) * np.multiply.accumulate(down)[leftmost] + (ends - leftmost).astype(np.uint64))
    number = np.searchsorted(leftmost, order)
    names = np.empty(len(leftmost), np.int64)
    names[number] = np.cumsum(np.r_[False, value[number][1:] != value[number][:-1]])
    kinds = int(names[number[-1]]) + 1
    if kinds < len(leftmost):
        if kinds <= SYMBOLS:
            number = suffix_array(names, kinds)
        else:
            base = int(np.sqrt(kinds)) + 1
            digits = np.stack([names // base, names % base], 1).ravel() + 1
            pairs = suffix_array(np.r_[digits, 0], base + 1)
            number = pairs[(pairs % 2 == 0) & (pairs < len(digits))] // 2
    return _induce(text, smaller, leftmost[number], symbols)


def permuted_common_prefixes(text: np.ndarray, before: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, in text order, the symbols it shares with the suffix ``before`` it in the suffix array.

    Counts stop at ``most``. A suffix shares at least one symbol less than its
    left neighbour in the text, so every 64th is compared in full and those in
    between start from what is known. -1 in ``before`` means no suffix.
    """
    n = len(text)
    shared = np.zeros(n, np.int64)
    step = 64
    rows = np.arange(0, n, step)
    while True:
        known = shared[np.maximum(rows - step, 0)] - step
        count = np.where(rows >= step, np.maximum(known, 0), 0)
        active = np.flatnonzero((before[rows] >= 0) & (count < most))
        while len(active):
            left, right = rows[active] + count[active], before[rows[active]] + count[active]
            fits = np.maximum(left, right) < n
            same = fits & (text[np.minimum(left, n - 1)] == text[np.minimum(right, n - 1)])
            count[active[same]] += 1
            active = active[same]
            active = active[count[active] < most]
        shared[rows] = np.where(before[rows] >= 0, count, 0)
        if step == 1:
            return shared
        step //= 2
        rows = np.arange(step, n, 2 * step)
