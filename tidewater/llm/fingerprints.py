"""I-Match fingerprints of texts over randomised subsets of a lexicon.

The lexicon holds the terms that stand in neither too few nor too many texts of the corpus.  A text's
distinct lexicon terms are hashed once for each of several random subsets of the lexicon, so an edit
changes only the hashes of the subsets that hold a changed term.  Subsets come in densities, each
half as dense as the one before; a text uses those in which about one of its terms falls.  The share
of equal hashes of two texts then follows the share of terms that they have in common.

Edge cases: a null text counts as empty.  Texts with too few lexicon terms are hashed over all their
terms, so equal texts always have equal fingerprints and the empty text has one of its own.  Repeated
rows get equal fingerprints; an empty table gives an empty lexicon and result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import bounded, split_words

#: Share of texts that a term of the lexicon stands in, at least and at most.  Since texts hold a few
#: hundred distinct terms on average, the lower bound also bounds the lexicon: to the mean number of
#: distinct terms over the share, however many texts there are.
LEAST_SHARE, MOST_SHARE = 0.001, 0.05
#: Lexicon terms below which a text is hashed over all its terms.
LEAST_TERMS = 5
#: Terms of a chunk of texts that are looked at together, each counted once for each of its texts.
CHUNK_TERMS = 4_000_000
SUBSETS, DENSITIES = 24, 3


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all terms, and the (text, term) pairs in order, each once."""
    words = split_words(texts, lower=True)
    size = max(1, len(words.vocabulary))
    pairs = np.unique(words.owners() * size + words.codes)
    return words.hashes(), pairs // size, pairs % size


def _frequent_somewhere(docs: DataFrame, least: float) -> np.ndarray:
    """Hashes of all terms that stand in a share of ``least`` of the texts of some chunk, a part of a task's texts.

    A term that is that frequent in the corpus must be so in one of its chunks, so none is missed, and the
    many rare terms never leave their task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, []

        def frequent() -> pa.RecordBatch:
            terms, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms[times >= least * texts].view(np.int64))], ["term"])

        for batch in bounded(batches, "text"):
            hashes, _, terms = _distinct_terms(batch["text"])
            held.append(hashes[terms])
            texts += batch.num_rows
            if sum(map(len, held)) > CHUNK_TERMS:
                yield frequent()
                texts, held = 0, []
        yield frequent()

    return np.sort(docs.mapInArrow(count, "term long").distinct().toArrow()["term"].to_numpy().view(np.uint64))


def fit_lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Sorted hashes of the terms that stand in a share of ``least`` to ``most`` of all texts."""
    texts = docs.select(docs[text].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_somewhere(texts, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = shared.value
        total = np.zeros(len(listed), np.int64)
        for batch in bounded(batches, "text"):
            hashes, _, terms = _distinct_terms(batch["text"])
            at = np.minimum(np.searchsorted(listed, hashes), max(0, len(listed) - 1))
            some = listed[at] == hashes if len(listed) else np.zeros(len(hashes), bool)
            np.add.at(total, at[some], np.bincount(terms, minlength=len(hashes))[some])
        held = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(listed[held].view(np.int64)), pa.array(total[held])], ["term", "texts"])

    n = docs.count()
    held = texts.mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    terms = held.where((F.col("texts") >= max(2, least * n)) & (F.col("texts") <= most * n)).select("term")
    return np.sort(terms.toArrow()["term"].to_numpy().view(np.uint64))


def fingerprint_batch(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """Fingerprints: the first density as two hex digits, then four for each subset and density."""
    hashes, owners, terms = _distinct_terms(texts)
    at = np.minimum(np.searchsorted(lexicon, hashes), max(0, len(lexicon) - 1))
    listed = (lexicon[at] == hashes)[terms] if len(lexicon) else np.zeros(len(terms), bool)
    few = np.bincount(owners[listed], minlength=len(texts)) < LEAST_TERMS
    used = listed | few[owners]
    owners, terms = owners[used], terms[used]
    counts = np.bincount(owners, minlength=len(texts))
    first = np.floor(np.log2(np.maximum(counts, 1))).astype(np.uint64)
    own, shift = _mix(hashes)[terms], np.uint64(63) - first[owners]
    found = np.zeros((len(texts), DENSITIES, SUBSETS), np.uint64)
    for subset, factor in enumerate(_mix(np.arange(1, SUBSETS + 1, dtype=np.uint64)) | np.uint64(1)):
        draws = own * factor
        # A term is in a subset if the first bits of its draw are zero, one more for each density.
        within = np.flatnonzero(draws >> shift >> np.uint64(1) == 0)
        for k in range(DENSITIES):
            within = within[draws[within] >> (shift[within] - np.uint64(k)) >> np.uint64(1) == 0]
            np.add.at(found[:, k, subset], owners[within], _mix(draws[within] ^ own[within]))
    short = (_mix(found) >> np.uint64(48) | np.uint64(1)) * (found != 0)  # 0: no term of the text in the subset
    short = short.astype(">u2").reshape(len(texts), -1)
    return [f"{int(f):02x}{row.tobytes().hex()}" for f, row in zip(first, short, strict=True)]


def fingerprints(text: Column, lexicon: Broadcast) -> Column:
    """The fingerprint of each text in a column, over a broadcast lexicon."""

    @F.arrow_udf("string")
    def found(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array([x for part in bounded([batch], "text") for x in fingerprint_batch(part["text"], lexicon.value)], pa.string())

    return found(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes (0 to 1) among subsets that hold a term of either text.

    Texts whose numbers of terms lie so far apart that they share no density have likeness 0."""

    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(x: str | None, y: str | None) -> float | None:
            if x is None or y is None:
                return None
            if x == y:
                return 1.0
            p, q = (np.frombuffer(bytes.fromhex(v[2:]), ">u2").reshape(DENSITIES, SUBSETS) for v in (x, y))
            skip = int(y[:2], 16) - int(x[:2], 16)
            if abs(skip) >= DENSITIES:
                return 0.0
            p, q = p[max(0, skip) : DENSITIES + min(0, skip)], q[max(0, -skip) : DENSITIES - max(0, skip)]
            some = (p != 0) | (q != 0)
            return float((p == q)[some].mean()) if some.any() else 0.0

        return pd.Series([one(*v) for v in zip(left, right, strict=True)], dtype=float)

    return alike(a, b)
