"""Whole texts as arrays of word codes, for work on Arrow batches inside tasks.

A word is a run of characters other than the space and the ASCII control characters tab to carriage
return.  Texts are never cut; only batches are, so that a task holds a bounded number of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20


@dataclass
class Words:
    """Words of several texts: ``codes[starts[i]:starts[i + 1]]`` index ``vocabulary`` for text i."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each vocabulary entry, the same in every task."""
        digest = xxhash.xxh3_64_intdigest
        return np.fromiter(map(digest, self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint64, len(self.vocabulary))

    def owners(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def bounded(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``most`` bytes in ``column``, or one row if it is longer."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text (null: none); ``lower`` first turns A-Z into a-z and no other letter."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty piece there
        real = codes != empty
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return Words(codes, starts, encoded.dictionary)
