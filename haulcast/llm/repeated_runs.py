"""Runs of words that repeat with a period, such as a line pasted forty times, and texts without them.

Each text's words are sorted by the words that follow them, in an enhanced suffix array: the order,
its inverse and the lengths of common beginnings.  Suffixes that share their first ``d`` words stand
together, split where they share no more than that.  If a suffix and the one ``d`` words further on
lie on two sides of such a split, the text has a square there, ``d`` words said twice, that can't
move to the right.  Only the smaller side's suffixes look up their partner in the inverse array, so
a text of n words takes about n log n steps.  Moving a square left as far as it goes gives its run,
and squares of one run merge into its smallest period.  No tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulcast.llm import texts

#: Times that a run says its period, and its words, at least.
LEAST_TIMES, LEAST_WORDS = 4, 6
#: Suffixes that look up a partner at once.
LOOKUPS = 1 << 21


def ranked(codes: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ... the ranks of the ``2**k`` codes from each place on, equal where these are equal.

    The last ranks are all distinct and number the sorted suffixes.  Each array ends with a -1.
    """
    order = np.argsort(codes, kind="stable")
    values = codes[order]
    heads = np.append(True, values[1:] != values[:-1])[: len(order)]
    ranks = np.full(len(codes) + 1, -1, np.int32)
    ranks[order] = np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))
    levels, width = [ranks], 1
    while True:
        alone = heads & np.append(heads[1:], True)[: len(heads)]
        order = order[~alone]
        if not len(order):
            return levels
        after = ranks[np.minimum(order + width, len(codes))]
        keys = ranks[order].astype(np.int64) << 32 | (after + 1)
        sorting = np.argsort(keys, kind="stable")
        order, keys = order[sorting], keys[sorting]
        groups = keys >> 32
        heads = np.append(True, keys[1:] != keys[:-1])
        first = np.append(True, groups[1:] != groups[:-1])
        at = np.arange(len(order))
        ranks = ranks.copy()
        ranks[order] = groups + np.maximum.accumulate(np.where(heads, at, 0)) - np.maximum.accumulate(np.where(first, at, 0))
        levels.append(ranks)
        width *= 2


def shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many codes from ``a`` and from ``b`` on are equal, or up to and without these, ``backwards``."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        if backwards:
            at = a - length - (1 << k)
            same = (at >= 0) & (levels[k][at] == levels[k][b - length - (1 << k)])
        else:
            same = levels[k][a + length] == levels[k][b + length]
        length += same.astype(np.int64) << k
    return length


def splits(common: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretch of suffixes that each ``chosen`` place splits: its first suffix and the one after its last.

    ``common`` is what each suffix shares with the one before it.  Of equal places the first splits
    all their suffixes, the second those that are left, and so on.
    """
    least = [common]
    while 1 << len(least) < len(common):
        step = 1 << len(least) - 1
        least.append(np.append(np.full(step, -1, common.dtype), np.minimum(least[-1][step:], least[-1][:-step])))
    depth, first, last = common[chosen], chosen - 1, chosen + 1
    for k in range(len(least) - 1, -1, -1):
        first = first - ((least[k][np.maximum(first, 0)] > depth).astype(np.int64) << k)
        end = last + (1 << k) - 1
        inside = end < len(common)
        last = last + ((inside & (least[k][np.where(inside, end, 0)] >= depth)).astype(np.int64) << k)
    return first, last


def squares(levels: list[np.ndarray], most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all squares that can't move right, with periods of up to ``most`` at each place."""
    inverse = levels[-1][:-1].astype(np.int64)
    order = np.empty_like(inverse)
    order[inverse] = np.arange(len(order))
    common = np.zeros(len(order), np.int32)
    near = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    common[near] = shared(levels, order[near], order[near - 1])
    near = near[common[near] <= most[order[near]]]
    if not len(near):
        return
    first, last = splits(common, near)
    left = near - first <= last - near  # the side whose suffixes look for their partner on the other
    begins, sizes = np.where(left, first, near), np.where(left, near - first, last - near)
    other, end = np.where(left, near, first), np.where(left, last, near)
    totals = np.cumsum(sizes)
    start = 0
    while start < len(near):
        before = totals[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(totals, before + LOOKUPS, "right")))
        split = np.repeat(np.arange(start, stop), sizes[start:stop])
        at = order[np.arange(len(split)) + (begins - totals + sizes + before)[split]]
        period = common[near[split]].astype(np.int64)
        for partner, place in ((at + period, at), (at - period, at - period)):
            inside = (partner >= 0) & (partner < len(order))
            rank = inverse[np.where(inside, partner, 0)]
            found = inside & (rank >= other[split]) & (rank < end[split])
            yield place[found], period[found]
        start = stop


def find_runs(codes: np.ndarray, firsts: np.ndarray, times: int = LEAST_TIMES, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of each run, as columns, by start and then period.

    ``codes`` are the words of several texts, which begin at ``firsts``; a run lies in one text.
    """
    sizes = np.diff(firsts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    if not len(text):
        return np.zeros((3, 0), np.int64)
    order = np.lexsort((codes, text))
    fresh = np.append(False, (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1]))
    own = np.empty(len(text), np.int64)  # equal words of different texts count as different
    own[order] = np.cumsum(fresh)
    levels = ranked(own)
    found = []
    for place, period in squares(levels, (sizes // times)[text]):
        start = place - shared(levels, place, place + period, backwards=True)
        length = place + 2 * period - start
        long = length >= np.maximum(least, times * period)
        found.append(np.stack([start, length, period])[:, long])
    runs = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    runs = runs[:, np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def without_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that follow a run's first period."""
    steps = np.bincount(runs[0] + runs[2], minlength=len(starts) + 1) - np.bincount(runs[0] + runs[1], minlength=len(starts) + 1)
    kept = np.cumsum(steps)[: len(starts)] == 0
    counts = np.append(0, np.cumsum(kept))[firsts]
    starts, ends = starts[kept], ends[kept]
    sizes = np.append(0, np.cumsum(ends - starts + 1))
    at = np.arange(sizes[-1], dtype=np.int64) + np.repeat(starts - sizes[:-1], ends - starts + 1)
    joined = data[np.minimum(at, max(len(data) - 1, 0))]
    joined[sizes[1:] - 1] = ord(" ")
    bounds = sizes[counts]
    closing = bounds[1:][np.diff(counts) > 0] - 1  # the space after a text's last word
    joined = np.delete(joined, closing)
    bounds = bounds - np.append(0, np.cumsum(np.diff(counts) > 0))
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(joined)).cast(pa.string())


def periodic_runs(docs: DataFrame, times: int = LEAST_TIMES, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, the text without repeats, for every row of ``docs``.

    A run is a longest stretch of words in which those ``period`` apart are the same, for the
    smallest such period, that says its period ``times`` times or more and has ``least`` words or
    more.  ``runs`` holds ``start`` (a word's number, from 0), ``length`` and ``period``, by start
    and then period.  ``collapsed`` joins the words by one space and leaves out what follows a run's
    first period.  Case matters.  A null or empty text has no runs and collapses to an empty one.
    Repeated rows and null keys keep a row each, an empty table gives an empty one, and other
    columns are not read.  Texts are never split, so the longest one sets a task's memory.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            data, bounds = texts.utf8(batch.column("text"))
            starts, ends, firsts = texts.word_spans(data, bounds)
            runs = find_runs(texts.hash_spans(data, starts, ends), firsts, times, least)
            text = np.searchsorted(firsts, runs[0], "right") - 1
            offsets = np.searchsorted(text, np.arange(len(firsts))).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(x) for x in (runs[0] - firsts[text], runs[1], runs[2])], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), fields), without_repeats(data, starts, ends, firsts, runs)],
                names=["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
