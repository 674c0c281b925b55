"""Packing, periodic runs and spelling variants against plain versions of the same questions."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing, periodic_runs, spellings


# --- packing

def test_packed_sequences_hold_every_text_whole(spark):
    long = " ".join(f"word{i} and, more." for i in range(2000))
    texts = [long, "One two.", "One two.", None, "", "  \t ", "STOP, Stop. İ. ΣΑΣ; <|ENDOFTEXT|>", "It's <|endoftext|> 'll É́ a b..", "x" * 500] + ["short text"] * 40
    docs = spark.createDataFrame([(i if i else None, t, "x", i) for i, t in enumerate(texts)], "doc_id int, text string, length string, piece int")
    packed = packing.pack_pieces(packing.token_pieces(docs)).toPandas()
    library = Tokenizer.from_file(packing.default_tokenizer())
    found = packed.sort_values(["doc_id", "piece"]).groupby("doc_id", dropna=False).ids.sum()
    for i, text in enumerate(texts):
        ids = np.frombuffer(found[i] if i else found[found.index.isna()].iloc[0], "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == (pieces.length.cumsum() - pieces.length).tolist()
        assert pieces.length.sum() <= packing.SEQUENCE_LENGTH
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // packing.SEQUENCE_LENGTH)
    whole = packing.join_sequences(spark.createDataFrame(packed)).toPandas()
    assert sum(map(len, whole.ids)) == 4 * packed.length.sum()


def test_packing_of_no_pieces_and_of_impossible_ones(spark):
    pieces = spark.createDataFrame([], "doc_id int, length long")
    assert packing.pack_pieces(pieces).collect() == []
    for length in (0, 5000, None):
        with pytest.raises(ValueError):
            packing.pack_pieces(spark.createDataFrame([(1, length)], pieces.schema))


def test_a_length_that_many_pieces_share_is_numbered_in_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_SIZE", 7)
    rows = [(i, 3 if i % 3 else 1 + i % 10) for i in range(300)]
    found = packing.pack_pieces(spark.createDataFrame(rows, "doc_id int, length long"), capacity=10).toPandas()
    taken = Counter((s, o + k) for s, o, n in zip(found.sequence_id, found.offset, found.length, strict=True) for k in range(n))
    assert max(taken.values()) == 1 and max(o for _, o in taken) < 10
    assert found.sequence_id.nunique() == sum(times for _, times in packing.plan_sequences(Counter(n for _, n in rows), 10))


def test_a_sequence_takes_the_fullest_combination():
    rng = np.random.default_rng(0)
    for _ in range(200):
        counts = Counter(rng.integers(1, 30, rng.integers(1, 9)).tolist())
        room = int(rng.integers(1, 60))
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums if s + length <= room}
        chosen = packing.fullest(room, sorted(counts), counts)
        assert sum(k * n for k, n in chosen.items()) == max(sums) and not chosen - counts


# --- periodic runs

def plain_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(6, 4 * q) and not any(words[start : start + length - d] == words[start + d : start + length] for d in range(1, q)):
                found.add((start, length, q))
            i += i == start
            i += start + length - q == i and i != start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = np.random.default_rng(0)
    for _ in range(300):
        texts = [np.concatenate([np.resize(rng.integers(0, 3, rng.integers(1, 7)), rng.integers(0, 30)) for _ in range(3)]) for _ in range(rng.integers(0, 5))]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        found = periodic_runs.find_runs(np.concatenate([np.zeros(0, int), *texts]), starts)
        assert {tuple(r) for r in found.tolist()} == {(i, *r) for i, t in enumerate(texts) for r in plain_runs(t.tolist())}


def test_a_wavelet_tree_answers_like_a_sorted_range():
    rng = np.random.default_rng(0)
    for n in (1, 63, 64, 200):
        values = rng.permutation(n)
        tree = periodic_runs.WaveletTree(values)
        first = rng.integers(0, n, 50)
        end = first + 1 + rng.integers(0, n - first)
        than, rank = rng.integers(0, n, 50), rng.integers(0, end - first)
        assert tree.smaller(first, end, than).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(first, end, than, strict=True)]
        assert tree.smallest(first, end, rank).tolist() == [sorted(values[a:b])[r] for a, b, r in zip(first, end, rank, strict=True)]


def test_collapsed_texts_keep_the_first_period_of_each_run(spark):
    texts = ["a b " * 5 + "c", None, "", "no  run\there", "x " * 100_000, "x x x x x", "say it again " * 4]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id int, text string, runs string").repartition(1)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert [found[i].collapsed for i in range(7)] == ["a b c", "", "", "no run here", "x", "x x x x x", "say it again"]
    assert [tuple(x) for x in found[0].runs] == [(0, 10, 2)] and [tuple(x) for x in found[4].runs] == [(0, 100_000, 1)]
    report = {r.doc_id: r for r in periodic_runs.run_report(periodic_runs.collapse_runs(docs)).collect()}
    assert report[6][1:6] == (1, 0, 12, 3, 4000) and report[1][1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


# --- spelling variants

def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("cells", [1 << 20, 40])
def test_spellings_equal_a_comparison_of_all_pairs(spark, monkeypatch, cells):
    monkeypatch.setattr(spellings, "TABLE_CELLS", cells)
    rng = np.random.default_rng(1)
    counts = Counter({"".join(rng.choice(list("abé"), rng.integers(1, 7))): int(rng.choice([1, 2, 5, 30, 400])) for _ in range(150)})
    rows = [(w, 1) for w in counts.elements()] + [(None, 1), ("", 1), ("", 1)]
    found = spellings.group_spellings(spark.createDataFrame(rows, "word string, n int"), least_letters=1).collect()
    kept = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in kept if one_edit_apart(v, w)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 10 * kept[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert {tuple(r) for r in found} == {(w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert len(found) == len(kept)


def test_long_words_and_empty_vocabularies(spark):
    long = "ab" * 3000
    words = spark.createDataFrame([(w,) for w in [long, long, long[:-1], long[:-1], "x" + long, "x" + long]], "word string")
    found = {r.word: r.n_near for r in spellings.group_spellings(words).collect()}
    assert found == {long: 2, long[:-1]: 1, "x" + long: 1}
    assert spellings.group_spellings(words.limit(0)).collect() == []


def test_words_are_whole_runs_of_letters(spark):
    rows = spark.createDataFrame([("Straßen-Namen ÉCOLE2 abcdefghij a",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(spellings.words_of(rows.text, 5)).collect()] == [["straßen", "namen", "École", "abcdefghij"], None, []]
