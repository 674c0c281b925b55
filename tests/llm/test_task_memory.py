"""Room that tasks of the corpus operators take."""

import tracemalloc
from fractions import Fraction

import numpy as np

from tidewater.llm import scoring, similarity_join


def test_comparing_many_small_sets_takes_little_room():
    n = 2000
    sets = [np.array([i // 2 * 10 + k for k in range(9)] + [i + 10**6], np.uint64) for i in range(n)]  # neighbours share 9 of 11 items
    tracemalloc.start()
    links = similarity_join._forest(np.arange(n), sets, np.arange(n), sets, Fraction(8, 10))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(tuple(sorted(x)) for x in links) == [(i, i + 1) for i in range(0, n, 2)]
    assert most < 20 * n * n


def test_tables_of_counts_are_handed_over_in_parts():
    table = np.zeros((300_000, 2))
    table[1:, 1] = np.arange(1, 300_000)
    parts = list(scoring.used_slots(table))
    assert max(len(p) for p in parts) <= scoring.SENT_ROWS
    assert [x for p in parts for x in p["slot"].to_pylist()] == list(range(1, 300_000))
    assert sum(p["ones"].to_numpy().sum() for p in parts) == table.sum()
    assert [len(p) for p in scoring.used_slots(table[:1])] == [0]
