"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

Suffixes are classified as larger or smaller than the next one.  The leftmost
smaller ones are sorted by their substrings first, and the order of all others
follows from theirs in two passes.  A pass handles each symbol's suffixes
together as arrays instead of one by one.
"""

from __future__ import annotations

import numpy as np

from tarmac.llm import text as tx


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order; symbols are whole numbers from 1 to 65,535."""
    symbols = np.append(text.astype(np.uint16), np.uint16(0))  # the end is smaller than any symbol
    size = len(symbols)
    # A suffix compares to the next as its first symbol does to the first different one after it.
    change = np.flatnonzero(symbols[1:] != symbols[:-1])
    smaller = np.ones(size, dtype=bool)
    if len(change):
        smaller[:-1] = np.repeat(symbols[change] < symbols[change + 1], np.diff(change, prepend=-1))
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = left[_leftmost_order(symbols, smaller, left)]
    return _induce(symbols, smaller, order)[1:]


def _leftmost_order(symbols: np.ndarray, smaller: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order of the leftmost smaller suffixes, from names of the substrings between them."""
    by_substring = _induce(symbols, smaller, left[np.argsort(symbols[left], kind="stable")])
    place = np.full(len(symbols), -1)
    place[left] = np.arange(len(left))
    sorted_left = place[by_substring]
    sorted_left = sorted_left[sorted_left >= 0]
    sums = tx.prefix_hashes(tx.mix(symbols.astype(np.uint64) + np.uint64(1)))
    ends = np.append(left[1:] + 1, len(symbols))
    hashes = tx.range_hashes(sums, left, ends)[sorted_left]
    # A name is the number of suffixes whose first substring is smaller.
    names = np.zeros(len(left) + 1, dtype=np.int64)  # the last one is the end
    names[sorted_left] = 1 + _group_starts(hashes)
    # Names that repeat are told apart by what follows, over twice the distance each time.
    tied, step = np.arange(len(left)), 1
    while True:
        tied = tied[np.bincount(names[tied], minlength=1)[names[tied]] > 1]
        if not len(tied):
            return np.argsort(names[:-1])
        keys = names[tied] * len(names) + names[np.minimum(tied + step, len(left))]
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        names[tied] += _group_starts(keys) - _group_starts(names[tied])
        step *= 2


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For each of the sorted values, the place of the first that equals it."""
    heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return np.repeat(heads, np.diff(heads, append=len(values)))


def _induce(symbols: np.ndarray, smaller: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the leftmost smaller ones."""
    counts = np.bincount(symbols)
    ends = np.cumsum(counts)
    heads, tails = ends - counts, ends.copy()
    array = np.full(len(symbols), -1)
    seeds = {}
    bounds = np.searchsorted(symbols[left], np.arange(len(counts) + 1))
    for symbol in np.flatnonzero(np.diff(bounds)):
        seeds[symbol] = left[bounds[symbol] : bounds[symbol + 1]]

    def place(found: np.ndarray, forward: bool) -> None:
        """Put suffixes at the next free places of their symbols, in the order given."""
        own = symbols[found]
        order = np.argsort(own, kind="stable")
        number = np.bincount(own)
        names = np.flatnonzero(number)
        number = number[names]
        offset = np.arange(len(found)) - np.repeat(np.cumsum(number) - number, number)
        if forward:
            array[np.repeat(heads[names], number) + offset] = found[order]
            heads[names] += number
        else:
            array[np.repeat(tails[names], number) - 1 - offset] = found[order]
            tails[names] -= number

    present = np.flatnonzero(counts)
    for symbol in present:  # larger suffixes, from small to large
        done = ends[symbol] - counts[symbol]
        while done < heads[symbol]:
            batch, done = array[done : heads[symbol]], heads[symbol]
            before = batch[batch > 0] - 1
            place(before[~smaller[before]], True)
        if symbol in seeds:
            before = seeds[symbol][seeds[symbol] > 0] - 1
            place(before[~smaller[before]], True)
    for symbol in present[::-1]:  # smaller suffixes, from large to small
        done = ends[symbol]
        while done > tails[symbol]:
            batch, done = array[tails[symbol] : done][::-1], tails[symbol]
            before = batch[batch > 0] - 1
            place(before[smaller[before]], False)
        batch = array[ends[symbol] - counts[symbol] : heads[symbol]][::-1]
        before = batch[batch > 0] - 1
        place(before[smaller[before]], False)
    array[0] = len(symbols) - 1
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, least: int = 1) -> np.ndarray:
    """For each suffix, in text order, how many symbols it shares with the one before it in ``array``.

    Where the symbols before two neighbours are equal too, their number is one
    less than that of the suffix before.  Only the others are searched for.
    Numbers below ``least`` may be given as 0, which saves most of the search.
    """
    sums = tx.prefix_hashes(tx.mix(text.astype(np.uint64) + np.uint64(1)))
    scale = tx.powers(tx.BASE_INVERSE, len(sums))
    size = len(text)
    former = np.full(size, size)  # the smallest suffix shares nothing with the empty one
    former[array[1:]] = array[:-1]
    new = (former == size) | (former == 0)
    new[1:] |= text[:-1] != text[former[1:] - 1]
    new[:1] = True
    one = np.flatnonzero(new)
    two = former[one]
    low, high = np.zeros(len(one), np.int64), size - np.maximum(one, two)

    def equal(a: np.ndarray, b: np.ndarray, number: np.ndarray | int) -> np.ndarray:
        return (sums[a + number] - sums[a]) * scale[a] == (sums[b + number] - sums[b]) * scale[b]

    pairs = np.flatnonzero(high >= least)
    pairs = pairs[equal(one[pairs], two[pairs], least)]
    low[pairs] = least
    pairs = pairs[high[pairs] > least]
    while len(pairs):
        known, most = low[pairs], high[pairs]
        far = np.minimum(2 * known + 8, (known + most + 1) // 2)  # most neighbours share little
        same = equal(one[pairs], two[pairs], far)
        low[pairs[same]] = far[same]
        high[pairs[~same]] = far[~same] - 1
        pairs = pairs[low[pairs] < high[pairs]]
    gap = np.diff(one, append=size)
    return np.maximum(np.repeat(low + one, gap) - np.arange(size), 0)
