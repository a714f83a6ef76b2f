"""Runs of periodic words in texts, found with suffix trees, and texts with each run cut to one period.

By the runs theorem every run holds a Lyndon word of its period that no longer Lyndon word
starts with, in the natural or the reversed order of words. These candidates, two for
each word, are extended to both sides by the longest common extensions of two places: the
depth of their lowest common ancestor in the suffix tree of the text, or of the text read
backwards. Trees are built by Ukkonen's algorithm, and their ancestors found in constant
time on an Euler tour.

A tree takes much more memory than its text, so it is built only of stretches that can hold a
run: in a run of at least MIN_WORDS words and MIN_REPEATS periods, every word lies in a
sequence of SEED_WORDS words that occurs again in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
#: A run repeats all its words but one period, so at least MIN_WORDS - MIN_WORDS / MIN_REPEATS in a row.
SEED_WORDS = 16

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixTree:
    """Suffix tree of whole numbers above 0, which end in a 0 that occurs nowhere else."""

    def __init__(self, symbols: list[int]):
        self.size, self.base = len(symbols), max(symbols) + 1
        self.start, self.end, self.child = [0], [0], {}
        self._build(symbols)
        self.leaves, shared = self._tour(reverse=False)
        self.rank = np.empty(self.size, np.int64)
        self.rank[self.leaves] = np.arange(self.size)
        # Level k holds the least of 2**k tour steps from each place on.
        self.levels = [np.array(shared)]
        while 2 ** len(self.levels) <= self.size:
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def _build(self, s: list[int]) -> None:
        """Ukkonen's algorithm: one symbol after another, with suffix links; leaves are open to the right."""
        start, end, child, base, size = self.start, self.end, self.child, self.base, self.size
        link = [0]
        node = edge = length = waiting = 0
        for i, symbol in enumerate(s):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * base + s[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i)
                    end.append(size)
                    link.append(0)
                    inner = node
                else:
                    first = start[below]
                    step = end[below] - first
                    if length >= step:
                        edge += step
                        length -= step
                        node = below
                        continue
                    if s[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = len(start)
                    start += (first, i)
                    end += (first + length, size)
                    link += (0, 0)
                    child[key] = inner
                    child[inner * base + symbol] = inner + 1
                    start[below] = first + length
                    child[inner * base + s[first + length]] = below
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def _tour(self, reverse: bool) -> tuple[list[int], list[int]]:
        """Suffixes in the order of an Euler tour, and the depth of the shallowest node between each and the one before.

        Children are visited in the order of their symbols, or the other way round; the end of the text always comes first.
        """
        keys = np.fromiter(self.child.keys(), np.int64, len(self.child))
        below = np.fromiter(self.child.values(), np.int64, len(self.child))
        node, symbol = keys // self.base, keys % self.base
        order = np.lexsort((np.where(symbol == 0, -self.base, -symbol) if reverse else symbol, node))
        cuts = np.searchsorted(node[order], np.arange(len(self.start) + 1)).tolist()
        below, start, end, size = below[order].tolist(), self.start, self.end, self.size
        leaves, shared = [], []
        stack = [(0, 0, 0)]
        while stack:
            at, above, meet = stack.pop()
            depth = above + end[at] - start[at]
            first, last = cuts[at], cuts[at + 1]
            if first == last:
                leaves.append(size - depth)
                shared.append(meet)
            else:
                stack += [(below[c], depth, depth) for c in range(last - 1, first, -1)]
                stack.append((below[first], depth, meet))
        return leaves, shared

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` (never equal) have in common from their start."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][low[at]], self.levels[k][high[at] - 2 ** k])
        return out

    def lyndon_ends(self, reverse: bool) -> np.ndarray:
        """End of the longest Lyndon word that starts at each place but the last: where the next smaller suffix starts."""
        rank = self.rank.tolist()
        if reverse:
            for r, leaf in enumerate(self._tour(reverse=True)[0]):
                rank[leaf] = r
        ends, stack = [0] * (self.size - 1), [self.size - 1]
        for i in range(self.size - 2, -1, -1):
            r = rank[i]
            while rank[stack[-1]] > r:
                stack.pop()
            ends[i] = stack[-1]
            stack.append(i)
        return np.array(ends, np.int64)


def runs_of(symbols: list[int]) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of MIN_WORDS and MIN_REPEATS in ``symbols`` (above 0), by start, then period."""
    n = len(symbols)
    ahead, back = SuffixTree([*symbols, 0]), SuffixTree([*reversed(symbols), 0])
    found = []
    for reverse in (False, True):
        first, end = np.arange(n), ahead.lyndon_ends(reverse)
        period = end - first
        left, right = back.common(n - first, n - end), ahead.common(first, end)
        length = left + period + right
        long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([first - left, length, period], axis=1)[long])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def stretches(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches ``[start, end)`` of words outside which no run reaches."""
    if len(words) < MIN_WORDS:
        return
    grams = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = 1
    while size < SEED_WORDS:
        grams = (grams[:-size] ^ (grams[:-size] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + grams[size:]
        size *= 2
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return
    at = np.flatnonzero(np.isin(grams, twice))
    cuts = np.flatnonzero(np.diff(at) > SEED_WORDS)
    for first, last in zip(at[np.append(0, cuts + 1)].tolist(), at[np.append(cuts, len(at) - 1)].tolist(), strict=True):
        if last + SEED_WORDS - first >= MIN_WORDS:
            yield first, last + SEED_WORDS


def find_in(words: list[bytes]) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in a text's words."""
    found = [np.zeros((0, 3), np.int64)]
    for start, end in stretches(words):
        known: dict[bytes, int] = {}
        found.append(runs_of([known.setdefault(w, len(known) + 1) for w in words[start:end]]) + [start, 0, 0])
    return np.concatenate(found)


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words but those that a run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period: start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, runs, texts = [], [], []
        for text in batch.column("text"):
            words = (text.as_py() or "").encode().split()
            found = find_in(words)
            counts.append(len(words))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
            texts.append(b" ".join(collapse(words, found) if len(found) else words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at least MIN_WORDS words
    and MIN_REPEATS times its smallest period that can't be extended to either side; ``runs`` lists all of them by start,
    then period. ``collapsed`` keeps each run's first period only and joins the words by one space.
    A null or empty text has no words, no runs and an empty result. Rows are independent: repeated rows or ids
    each give a row, an empty table gives none, and other columns are ignored. A text is handled whole in
    one task; where most of it repeats, its trees take about a kilobyte a word.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_search, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
