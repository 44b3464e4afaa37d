"""Periodic runs: stretches of a text that repeat the same words again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal) that
no neighbouring word extends.  Runs are found by internal pattern matching.  Words are cut into blocks
of a power-of-two length at multiples of that length.  A run that holds its period at least three times
holds such a block and the block's copy one period later, so the distances from a block to its
occurrences in the next window are the candidate periods.  Occurrences come from a wavelet tree over
the suffix array: a block's occurrences are one interval of the array, and the tree counts those that
start in a window and returns the first and the last.  Occurrences of a block in a window no longer
than itself form an arithmetic progression, so these three numbers give all of them.  Every candidate
is then extended as far as its period holds, by comparing ranks of blocks.

Each task works on slices of whole texts of about two megabytes; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices

SHORTEST_BLOCK = 8  # words; finds every run of at least three periods and 24 words
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Range counts and range selection over an array of small whole numbers, for many queries at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit) & 1
            zeros_before = np.concatenate(([0], np.cumsum(1 - ones))).astype(np.int32)
            self.levels.append((bit, zeros_before))
            values = np.concatenate((values[ones == 0], values[ones == 1]))

    def count_below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in ``[lo, hi)`` are smaller than ``limit``."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            one = (limit >> bit) & 1 == 1
            zlo, zhi = zeros[lo], zeros[hi]
            found += np.where(one, zhi - zlo, 0)
            lo, hi = np.where(one, zeros[-1] + lo - zlo, zlo), np.where(one, zeros[-1] + hi - zhi, zhi)
        return found

    def smallest(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The ``k``-th smallest value (from 0) in ``[lo, hi)``."""
        value = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            zlo, zhi = zeros[lo], zeros[hi]
            one = k >= zhi - zlo
            value |= one.astype(np.int64) << bit
            k = np.where(one, k - (zhi - zlo), k)
            lo, hi = np.where(one, zeros[-1] + lo - zlo, zlo), np.where(one, zeros[-1] + hi - zhi, zhi)
        return value


def block_ranks(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all blocks of 1, 2, 4, ... words, and the suffix array that they lead to.

    A block's rank is the number of suffixes that start with a smaller block, so equal blocks have equal
    ranks and the rank is the block's first place in the suffix array.  Each round sorts only suffixes
    that are not yet told apart.  One entry past the end stands for "no word".
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.concatenate(([True], words[order][1:] != words[order][:-1]))
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    ranks, length = [rank], 1
    tied = _tied(order, rank)
    while len(tied):
        follower = rank[np.minimum(tied + length, n)].astype(np.int64)
        keys = rank[tied].astype(np.int64) * (n + 2) + follower + 1
        by_key = np.argsort(keys, kind="stable")
        tied, keys = tied[by_key], keys[by_key]
        first = rank[tied]
        opens_class = np.concatenate(([True], first[1:] != first[:-1]))
        opens = np.concatenate(([True], keys[1:] != keys[:-1]))
        at = np.arange(len(tied))
        class_start, start = (np.maximum.accumulate(np.where(flag, at, 0)) for flag in (opens_class, opens))
        order[first + at - class_start] = tied
        rank = rank.copy()
        rank[tied] = first + start - class_start
        ranks.append(rank)
        length *= 2
        tied = _tied(tied, rank)
    return ranks, order


def _tied(order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The suffixes of ``order`` whose rank another one shares."""
    same = rank[order][1:] == rank[order][:-1]
    return order[np.concatenate((same, [False])) | np.concatenate(([False], same))]


def _extend(ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``left`` and from ``right`` on (or before them) are equal; ``left < right``."""
    a, b = left.astype(np.int64), right.astype(np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        size, rank = 1 << level, ranks[level]
        if forward:
            step = np.where(rank[a] == rank[b], size, 0)
            a, b = a + step, b + step
        else:
            same = rank[np.maximum(a - size, 0)] == rank[np.maximum(b - size, 0)]
            step = np.where((a >= size) & same, size, 0)
            a, b = a - step, b - step
    return np.abs(a - left)


def find_runs(words: np.ndarray, min_length: int = 24, min_periods: int = 3) -> np.ndarray:
    """(start, length, period) of every run in ``words``, ordered by start, then period."""
    n = len(words)
    found = [np.empty((0, 3), np.int64)]
    if n < max(min_length, 2 * SHORTEST_BLOCK):
        return found[0]
    ranks, order = block_ranks(words)
    tree = None
    for level in range(SHORTEST_BLOCK.bit_length() - 1, len(ranks)):
        size, rank = 1 << level, ranks[level]
        block = np.arange(0, n - size + 1, size)
        # A block's occurrences are the places of the suffix array from its rank to the next larger one.
        shared = np.bincount(rank[:-1], minlength=n)
        block = block[shared[rank[block]] > 1]
        if not len(block):
            continue
        tree = tree or WaveletTree(order.astype(np.int64), max(n.bit_length(), 1))
        lo = rank[block].astype(np.int64)
        hi = lo + shared[rank[block]]
        for nearest in ([1, size] if size == SHORTEST_BLOCK else [size]):
            below = tree.count_below(lo, hi, np.minimum(block + nearest, n))
            number = tree.count_below(lo, hi, np.minimum(block + nearest + size, n)) - below
            some = number > 0
            start, m = block[some], number[some]
            first = tree.smallest(lo[some], hi[some], below[some])
            last = tree.smallest(lo[some], hi[some], below[some] + m - 1)
            gap = (last - first) // np.maximum(m - 1, 1)
            # Inside a run with the shorter period `gap` the progression holds only its multiples.
            many = m > 2
            inside = np.zeros(len(m), bool)
            inside[many] = ((first[many] - start[many]) % gap[many] == 0) & (
                _extend(ranks, start[many], start[many] + gap[many], True) >= last[many] - start[many])
            m = np.where(inside, 1, m)
            for part in _parts(m):
                times = np.repeat(part, m[part])
                nth = np.arange(len(times)) - np.repeat(np.cumsum(m[part]) - m[part], m[part])
                found.append(_maximal(ranks, start[times], first[times] + nth * gap[times] - start[times],
                                      min_length, min_periods))
    runs = np.unique(np.concatenate(found), axis=0)
    # Rows are ordered by start, length and period: the first of each stretch has its smallest period.
    keep = np.concatenate(([True], np.any(runs[1:, :2] != runs[:-1, :2], axis=1)))[:len(runs)]
    runs = runs[keep]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _parts(sizes: np.ndarray, limit: int = 1_000_000) -> Iterator[np.ndarray]:
    """Indexes of ``sizes`` in stretches that add up to about ``limit``."""
    if len(sizes):
        yield from np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1)


def _maximal(ranks: list[np.ndarray], start: np.ndarray, period: np.ndarray, min_length: int,
             min_periods: int) -> np.ndarray:
    """The stretches around ``start`` as far as ``period`` holds, where they are long enough."""
    before = _extend(ranks, start, start + period, False)
    length = before + period + _extend(ranks, start, start + period, True)
    long = length >= np.maximum(min_length, min_periods * period)
    return np.stack((start - before, length, period), axis=1)[long]


def _runs_of_texts(texts: list[bytes | None], min_length: int, min_periods: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs and its words without the repetitions, joined by one space."""
    split, ids, first_id = [], [], 0
    for text in texts:
        words = (text or b"").split()  # bytes split at ASCII white space only
        # No two texts share a word's number, so no stretch is found across texts.
        numbers: dict[bytes, int] = defaultdict(count(first_id).__next__)
        ids.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        first_id += len(numbers)
        split.append(words)
    ends = np.cumsum([len(words) for words in split])
    runs = find_runs(np.concatenate(ids), min_length, min_periods) if ids else np.empty((0, 3), np.int64)
    cuts = np.searchsorted(runs[:, 0], ends)
    for i, words in enumerate(split):
        own = runs[cuts[i - 1] if i else 0:cuts[i]] - [ends[i] - len(words), 0, 0]
        if len(own):
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            words = [words[j] for j in np.flatnonzero(kept)]
        yield own, b" ".join(words)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 24,
                  min_periods: int = 3) -> DataFrame:
    """Every document's periodic runs and its text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (array of start, length and period in words, ordered by start, then period) and
    ``collapsed`` (the words left, joined by one space).  A run has at least ``min_length`` words and ``min_periods``
    periods; three periods and 24 words are the least that can be asked for.  Words are divided by ASCII white
    space.  A NULL or blank text has no runs and an empty ``collapsed``.  Rows stand for themselves: repeated ids
    stay apart, and other columns, whatever their names, are left out.
    """
    if min_length < 3 * SHORTEST_BLOCK or min_periods < 3:
        raise ValueError("runs shorter than 24 words or three periods are not found")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            runs, collapsed = [], []
            for own, left in _runs_of_texts(part.column("text").to_pylist(), min_length, min_periods):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
                collapsed.append(left)
            yield pa.record_batch([part.column("doc_id"), pa.array(runs, pa.list_(RUN)),
                                   pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(search, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                                   "collapsed string")
