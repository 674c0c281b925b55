"""Periodic runs of words in texts, found by internal pattern matching.

A run is a stretch of words that repeats itself with some smallest period and can't be extended.  Texts
are indexed by a suffix array, which orders all their suffixes, and a wavelet tree over it, which tells the
first occurrence after a place among the suffixes of any range.  Each text is then cut into blocks of 1,
2, 4, ... words.  Inside a run, the occurrences of a block form a progression whose step is the period,
so the nearest one in the window of a block's length on either side gives a candidate.  A candidate is
extended as far as words a period apart are equal.  Every run of at least four periods holds a
block that finds it, and no smaller step can hide it.

Edge cases: a null text has no words and no run.  Repeated rows are judged alike; an empty table gives
an empty result.  Texts are read whole, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import bounded, split_words

#: Least words of a run, and least periods; the search relies on four periods or more.
LEAST_LENGTH, LEAST_PERIODS = 6, 4
#: Bytes of text that are indexed together.
TEXT_BYTES = 1 << 19
#: Levels of equal blocks that are kept for extending candidates; longer stretches take more steps.
KEPT_LEVELS = 10


class WaveletTree:
    """Numbers below a power of two in a fixed order, ready for questions on any range of places."""

    def __init__(self, values: np.ndarray):
        self.levels, self.zeros = [], []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = (values >> bit) & 1 == 1
            packed = np.packbits(np.concatenate([ones, np.zeros(64 - len(ones) % 64, bool)]), bitorder="little").view(np.uint64)
            counts = np.bitwise_count(packed).astype(np.int32)
            self.levels.append((bit, packed, np.cumsum(counts, dtype=np.int32) - counts))
            self.zeros.append(len(ones) - int(ones.sum()))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ones among the first ``at`` places of a level."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & below)

    def smaller(self, first: np.ndarray, end: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many numbers of each range are smaller than ``than``."""
        found = np.zeros(len(first), np.int64)
        for (bit, packed, before), zeros in zip(self.levels, self.zeros, strict=True):
            a, b = self._ones(packed, before, first), self._ones(packed, before, end)
            one = (than >> bit) & 1 == 1
            found += np.where(one, end - b - (first - a), 0)
            first, end = np.where(one, zeros + a, first - a), np.where(one, zeros + b, end - b)
        return found

    def smallest(self, first: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number of each range that has ``rank`` smaller ones in it."""
        found = np.zeros(len(first), np.int64)
        for (bit, packed, before), zeros in zip(self.levels, self.zeros, strict=True):
            a, b = self._ones(packed, before, first), self._ones(packed, before, end)
            low = end - b - (first - a)
            one = rank >= low
            found |= one.astype(np.int64) << bit
            rank = np.where(one, rank - low, rank)
            first, end = np.where(one, zeros + a, first - a), np.where(one, zeros + b, end - b)
        return found


def block_ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes``, and for blocks of 1, 2, 4, ... codes how many suffixes begin with a
    smaller block than each.  The last level tells all suffixes apart."""
    order = np.argsort(codes, kind="stable")
    levels, n = [], len(codes)
    keys = codes[order]
    while True:
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.flatnonzero(fresh)
        ranks = np.empty(n, np.int32)
        ranks[order] = np.repeat(first, np.diff(np.append(first, n)))
        levels.append(ranks)
        if len(first) == n:
            return order, levels
        width = 1 << len(levels) - 1
        both = ranks.astype(np.int64) * (n + 1)
        both[: n - width] += ranks[width:] + 1
        # Only suffixes that still share their block change places.
        unclear = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        inner = both[order[unclear]]
        order[unclear] = order[unclear][np.argsort(inner, kind="stable")]
        keys = both[order]


def _extend(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, ahead: bool) -> np.ndarray:
    """How many codes from ``left`` on equal those from ``right`` on, or those before them if not ``ahead``."""
    n, found = len(levels[0]), np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for k in range(len(levels) - 1, -1, -1):
        width = 1 << k
        some = active
        while len(some):
            a, b = (left[some] + found[some], right[some] + found[some]) if ahead else (left[some] - found[some] - width, right[some] - found[some] - width)
            inside = (b + width <= n) & (a >= 0)
            same = np.zeros(len(some), bool)
            same[inside] = levels[k][a[inside]] == levels[k][b[inside]]
            some = some[same]
            found[some] += width
            if k < len(levels) - 1:  # a second block of this length would have been one of the next
                break
    return found


def find_runs(codes: np.ndarray, starts: np.ndarray, least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts ``codes[starts[i]:starts[i + 1]]``, in order."""
    none = np.zeros((0, 4), np.int64)
    texts, longest = len(starts) - 1, int(np.diff(starts).max(initial=0))
    if longest < least_length:
        return none
    # Each text is closed by a code of its own, so no block that crosses its end occurs twice.
    whole = np.insert(codes.astype(np.int64), starts[1:], int(codes.max(initial=0)) + 1 + np.arange(texts))
    begins = starts[:-1] + np.arange(texts)
    suffixes, levels = block_ranks(whole)
    tree, kept = WaveletTree(suffixes), levels[:KEPT_LEVELS]
    found = []
    for k, ranks in enumerate(levels):
        width = 1 << k
        if width > longest:
            break
        blocks = np.arange(0, len(whole) - width + 1, width)
        first = ranks[blocks].astype(np.int64)
        sizes = np.bincount(ranks, minlength=len(ranks) + 1)[first]  # occurrences of each block
        blocks, first, end = blocks[sizes > 1], first[sizes > 1], (first + sizes)[sizes > 1]
        before = tree.smaller(first, end, blocks)
        for rank, some in ((before + 1, before + 1 < end - first), (before - 1, before > 0)):
            at = blocks[some]
            other = tree.smallest(first[some], end[some], rank[some])
            step = np.abs(other - at)
            near = (step <= width) & (step > width // 2)
            found.append(np.stack([step[near], np.minimum(at, other)[near], np.full(near.sum(), width)]))
    period, place, width = np.unique(np.concatenate(found, axis=1), axis=1)
    # From each place a block's length of words equal those a period later.  Where such blocks touch, they
    # lie in one run, which is then extended from both its ends.
    apart = np.concatenate([[True], (period[1:] != period[:-1]) | (place[1:] > place[:-1] + width[:-1])]) if len(place) else np.zeros(0, bool)
    opens, closes = np.flatnonzero(apart), np.flatnonzero(np.append(apart[1:], True)) if len(place) else np.zeros(0, int)
    period, place, last = period[opens], place[opens], (place + width)[closes]
    start = place - _extend(kept, place, place + period, ahead=False)
    length = last + period + _extend(kept, last, last + period, ahead=True) - start
    enough = length >= np.maximum(least_length, least_periods * period)
    owner = np.searchsorted(begins, start, "right") - 1
    runs = np.stack([owner, start - begins[owner], length, period], axis=1)[enough]
    return np.unique(runs, axis=0) if len(runs) else none


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text (doc_id, runs, collapsed): all runs by start and period as (start, length, period) in words,
    and the words that are left when each run keeps its first period alone, joined by spaces."""
    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", TEXT_BYTES):
            words = split_words(batch["text"])
            runs = find_runs(words.codes, words.starts)
            runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
            first = words.starts[runs[:, 0]] + runs[:, 1]
            edges = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(edges, first + runs[:, 3], 1)
            np.add.at(edges, first + runs[:, 2], -1)
            kept = np.cumsum(edges[:-1]) == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[words.starts].astype(np.int32)
            left = pa.ListArray.from_arrays(ends, words.vocabulary.cast(pa.string()).take(pa.array(words.codes[kept])))
            spans = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32), spans)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pc.binary_join(left, " ")], ["doc_id", "runs", "collapsed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per text the number of runs, its longest run, and digests of all runs and of the collapsed text."""
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_min(order)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", F.col("top.start").alias("start"), (-F.col("top.less")).alias("length"), F.col("top.period").alias("period"),
        F.floor(-F.col("top.less") * 1000 / F.col("top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
