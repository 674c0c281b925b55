"""Spelling variants: words one edit apart, found by composing finite-state acceptors.

Words that differ by one letter agree in their first or in their last half, read as the shorter of both
words is halved.  Words are therefore dealt by such halves.  A half leads an acceptor of the words to an
initial state, from which it accepts what may follow; these rests are built into one minimal acceptor
for many initial states, in which equal endings share their states.  It is composed with a transducer
that replaces or inserts one letter and with the acceptor again, and all pairs that the result accepts from
each initial state are listed.  Work and memory follow the words that share a half, not all pairs of them.

Edge cases: null words are none.  Repeated words add up.  Equally frequent neighbours go by code-point
order.  A word without neighbours stands for itself; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

LEAST_LETTERS, LEAST_TIMES = 7, 2
#: A word is taken for a variant of one that is at least this many times as frequent.
RATIO = 10
LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
#: Letters in the table of rests that a task builds an acceptor from, but for a single larger half.
TABLE_CELLS = 1 << 20
_LABEL = 21  # bits of a code point


def words_of(text: Column, least: int = LEAST_LETTERS) -> Column:
    """All runs of at least ``least`` letters of a text, A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` members of each owner: the owner of every member, and its number there."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Acceptor:
    """A minimal acceptor.  Words accepted from a state are numbered in code-point order."""

    roots: np.ndarray  # initial state of each group of words
    numbers: np.ndarray  # number of each word from its group's initial state
    final: np.ndarray
    first: np.ndarray  # first edge of each state, and one more
    edges: np.ndarray  # state << 21 | label, ascending
    targets: np.ndarray
    skipped: np.ndarray  # words of the state before those of the edge

    @classmethod
    def of(cls, table: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> Acceptor:
        """From distinct words per group: code points in rows, padded after ``lengths``."""
        n_groups = int(groups.max(initial=-1)) + 1
        node, total, steps, paths = groups.astype(np.int64), n_groups, [], [groups.astype(np.int64)]
        for depth in range(table.shape[1]):
            alive = lengths > depth
            keys, place = np.unique(node[alive] << _LABEL | table[alive, depth], return_inverse=True)
            node = np.where(alive, 0, -1)
            node[alive] = total + place
            steps.append((keys, total))
            paths.append(node)
            total += len(keys)
        final = np.zeros(total, bool)
        final[np.stack(paths)[lengths, np.arange(len(lengths))]] = True
        words = np.bincount(np.concatenate(paths)[np.concatenate(paths) >= 0], minlength=total)
        # From the last letters to the first: nodes with the same rests get the same mark.
        marks = np.where(final, np.uint64(0x9E3779B97F4A7C15), np.uint64(1))
        for keys, start in reversed(steps):
            mixed = (marks[start : start + len(keys)] ^ (keys & (1 << _LABEL) - 1).astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
            np.add.at(marks, keys >> _LABEL, (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9))
        _, chosen, states = np.unique(marks, return_index=True, return_inverse=True)
        keys = np.concatenate([np.zeros(0, np.int64), *[k for k, _ in steps]])
        parents, below = keys >> _LABEL, np.arange(n_groups, total)
        kept = chosen[states[parents]] == parents
        edges = states[parents[kept]] << _LABEL | keys[kept] & (1 << _LABEL) - 1
        order = np.argsort(edges)
        edges, below = edges[order], below[kept][order]
        first = np.searchsorted(edges, np.arange(len(chosen) + 1) << _LABEL)
        before = np.cumsum(words[below]) - words[below]
        owner = edges >> _LABEL
        skipped = before - before[first[owner]] + final[chosen][owner] if len(edges) else before
        numbers = np.zeros(len(lengths), np.int64)
        for depth in range(table.shape[1]):
            alive = np.flatnonzero(lengths > depth)
            numbers[alive] += skipped[np.searchsorted(edges, states[paths[depth][alive]] << _LABEL | table[alive, depth])]
        return cls(states[:n_groups], numbers, final[chosen], first, edges, states[below], skipped)

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every edge that leaves one of ``states``: the place of the state, and the edge."""
        owners, number = _spread(self.first[states + 1] - self.first[states])
        return owners, self.first[states][owners] + number

    def together(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``pairs`` (composition, state, state, number, number) after one more equal letter, and that letter."""
        less = self.first[pairs[1] + 1] - self.first[pairs[1]] > self.first[pairs[2] + 1] - self.first[pairs[2]]
        fewer, more = np.where(less, pairs[2], pairs[1]), np.where(less, pairs[1], pairs[2])
        owners, edge = self.leaving(fewer)
        label = self.edges[edge] & (1 << _LABEL) - 1
        wanted = more[owners] << _LABEL | label
        other = np.minimum(np.searchsorted(self.edges, wanted), max(0, len(self.edges) - 1))
        same = self.edges[other] == wanted if len(self.edges) else np.zeros(0, bool)
        owners, edge, other, label = owners[same], edge[same], other[same], label[same]
        one, two = np.where(less[owners], other, edge), np.where(less[owners], edge, other)
        return np.stack([pairs[0][owners], self.targets[one], self.targets[two], pairs[3][owners] + self.skipped[one], pairs[4][owners] + self.skipped[two], owners]), label


def one_edit(acceptor: Acceptor, left: np.ndarray, right: np.ndarray, insert: bool) -> np.ndarray:
    """Rows (composition, number, number, at the end) of all word pairs that one edit leads from state
    ``left[i]`` to ``right[i]`` of composition i: an inserted letter, or a replaced one, listed once.

    A letter that repeats the one after it is never inserted, so each pair has one way only."""
    zero = np.zeros(len(left), np.int64)
    equal, edited, banned, found = np.stack([np.arange(len(left)), left, right, zero, zero]), np.zeros((5, 0), np.int64), np.zeros(0, np.int64), []
    while equal.shape[1] or edited.shape[1]:
        # Pairs that had their edit before go on with equal letters.
        onward, label = acceptor.together(edited)
        edited = onward[:5, banned[onward[5]] != label]
        found.append(_accepted(acceptor, edited, False))
        if insert:
            owners, edge = acceptor.leaving(equal[2])
            fresh = np.stack([equal[0][owners], equal[1][owners], acceptor.targets[edge], equal[3][owners], equal[4][owners] + acceptor.skipped[edge]])
            new_banned = acceptor.edges[edge] & (1 << _LABEL) - 1
        else:
            owners, edge = acceptor.leaving(equal[1])
            later = acceptor.first[equal[1] + 1][owners] - edge - 1
            place, number = _spread(later)
            one, two, owners = edge[place], edge[place] + number + 1, owners[place]
            fresh = np.stack([equal[0][owners], acceptor.targets[one], acceptor.targets[two], equal[3][owners] + acceptor.skipped[one], equal[4][owners] + acceptor.skipped[two]])
            new_banned = np.full(len(owners), -1)
        found.append(_accepted(acceptor, fresh, insert))
        edited, banned = np.concatenate([edited, fresh], axis=1), np.concatenate([np.full(edited.shape[1], -1), new_banned])
        equal = acceptor.together(equal)[0][:5]
    return np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1).T


def _accepted(acceptor: Acceptor, pairs: np.ndarray, at_end: bool) -> np.ndarray:
    both = pairs[:, acceptor.final[pairs[1]] & acceptor.final[pairs[2]]]
    return np.stack([both[0], both[3], both[4], np.full(both.shape[1], int(at_end))])


def near_pairs(words: pa.Array, sizes: np.ndarray, back: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words one edit apart, the shorter first.

    Words of the same ``halves`` number share half of a word of ``sizes`` letters: its end where ``back``,
    else its beginning."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    # What is left without the shared half; words with a letter more form a group of their own.
    skip, rest = np.where(back, 0, sizes // 2), lengths - np.where(back, sizes - sizes // 2, sizes // 2)
    table = np.zeros((len(words), int(rest.max(initial=0))), np.int64)
    owners, number = _spread(rest)
    table[owners, number] = letters[(np.cumsum(lengths) - lengths + skip)[owners] + number]
    keys, groups = np.unique(halves * 2 + (lengths > sizes), return_inverse=True)
    acceptor = Acceptor.of(table, rest, groups)
    order = np.lexsort((acceptor.numbers, groups))
    begin, ends_shared = np.searchsorted(groups[order], np.arange(len(keys))), np.zeros(len(keys), bool)
    ends_shared[groups] = back
    found = []
    short = np.flatnonzero(keys % 2 == 0)
    longer = np.minimum(np.searchsorted(keys, keys[short] + 1), len(keys) - 1)
    matched = keys[longer] == keys[short] + 1
    for one, two, insert in ((short, short, False), (short[matched], longer[matched], True)):
        # Groups whose initial states are the same are composed once.
        states, which = np.unique(acceptor.roots[one] * len(acceptor.final) + acceptor.roots[two], return_inverse=True)
        pairs = one_edit(acceptor, states // len(acceptor.final), states % len(acceptor.final), insert)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        first = np.searchsorted(pairs[:, 0], np.arange(len(states) + 1))
        owner, number = _spread((first[1:] - first[:-1])[which])
        pair = pairs[first[which][owner] + number]
        # A letter inserted right before a shared end is found with the shared beginning too.
        once = ~(ends_shared[one[owner]] & (pair[:, 3] == 1))
        owner, pair = owner[once], pair[once]
        found.append((order[begin[one[owner]] + pair[:, 1]], order[begin[two[owner]] + pair[:, 2]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _whole_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by size and half, in tables that never part the words of a half."""
    held: list[pa.RecordBatch] = []
    cells = 0
    for batch in batches:
        held.append(batch)
        cells += batch.num_rows * (int(pc.max(batch["size"]).as_py() or 0) // 2 + 2)
        if cells > TABLE_CELLS:
            table = pa.Table.from_batches(held)
            half = table["half"].to_numpy()
            cut = int(np.flatnonzero(half != half[-1])[-1]) + 1 if (half != half[-1]).any() else 0
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            cells = (len(half) - cut) * (int(pc.max(batch["size"]).as_py()) // 2 + 2)
    if held:
        yield pa.Table.from_batches(held)


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """Rows (word, near, times) for all ordered pairs of words one edit apart in (word, n); ``times`` is
    the frequency of ``near``."""
    length = F.length("word")
    size = F.explode(F.array(length, length - 1)).alias("size")
    halved = vocabulary.select("word", "n", size).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    half, rest = F.floor(F.col("size") / 2).cast("int"), F.col("size") - F.floor(F.col("size") / 2).cast("int")
    shared = F.when(F.col("back"), F.substring("word", length - rest + 1, rest)).otherwise(F.substring("word", F.lit(1), half))
    dealt = halved.withColumn("half", F.xxhash64("size", "back", shared)).repartition("half").sortWithinPartitions("size", "half")

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_halves(batches):
            half = table["half"].to_numpy()
            _, halves, together = np.unique(half, return_inverse=True, return_counts=True)
            some = together[halves] > 1
            table = table.filter(pa.array(some))
            word, n = table["word"].combine_chunks().cast(pa.string()), table["n"].combine_chunks()
            one, two = near_pairs(word, table["size"].to_numpy().astype(np.int64), table["back"].to_numpy(), halves[some])
            a, b = pa.array(np.concatenate([one, two])), pa.array(np.concatenate([two, one]))
            yield pa.RecordBatch.from_arrays([word.take(a), word.take(b), n.take(b)], ["word", "near", "times"])

    return dealt.mapInArrow(compose, "word string, near string, times long")


def group_spellings(words: DataFrame, word: str = "word", least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES, ratio: int = RATIO) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for all distinct words of at least ``least_letters`` letters
    that occur ``least_times`` times or more; ``words`` has a row for each occurrence.

    ``form`` is the most frequent word one edit away if it is ``ratio`` times as frequent, ``root`` the word
    that following forms ends at, and ``n_near`` the number of words one edit away."""
    counted = words.where(F.length(words[word]) >= least_letters).groupBy(words[word].alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = saved(counted.where(F.col("n") >= least_times), "vocabulary")
    none = F.lit(None)
    both = vocabulary.select("word", "n", none.cast("string").alias("near"), none.cast("long").alias("times")).unionByName(
        neighbours(vocabulary).select("word", none.cast("long").alias("n"), "near", "times")
    )
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("times")).alias("less"), "near"))).alias("best")
    found = both.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best)
    formed = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    named = saved(found.select("word", "n", "n_near", formed.alias("f")).select("word", "n", "n_near", "f.form", "f.form_n"), "forms")
    roots = final_forms(named.where("form is not null").select("word", "form"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def final_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): where following (word, form) ends.  Each pass doubles the steps taken.

    Frequencies grow tenfold with every form, so few passes suffice, and no form leads back."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")
