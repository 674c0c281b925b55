"""Texts whose sets of word n-grams are similar, found with PartEnum signatures.

Two sets with a Jaccard similarity of at least s differ in at most a known number of items, which
depends on the larger size.  Sets are dealt to bands of similar size, and each band splits the domain
of items into more parts than two similar sets can differ in, so such sets agree in one whole part.
Each set is signed once for each part of its own band and of the next, and only sets with a common
signature are compared.  Small histograms of the sets first rule out most pairs, because two sets differ
in no fewer items than their histograms do; the rest are compared exactly.  No similar pair is lost.

Equal sets count as one node.  The nodes that share signatures are gathered around the smallest of
them and compared there in blocks of bounded size; of the links found in a block only a spanning
forest leaves it, which keeps every component and never lists all pairs of a group.

Edge cases: a text with fewer words than an n-gram has its whole sequence of words as its only item.
A null text or one without words has no item and no links.  Repeated rows are linked with each other,
rows without an id are members of components but can't name them, and an empty table gives an empty
result.  Only the named columns of the input are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import saved
from tidewater.llm.words import bounded, split_words

#: Words in an n-gram, and the least similarity, unless a caller says otherwise.
NGRAM, SIMILARITY = 5, Fraction(8, 10)
#: Items that the sets of one side of a comparison hold together, about; larger groups are cut.  A set
#: counts as so many items at least, because each set takes room for its similarity to every other.
BLOCK_ITEMS, LEAST_ITEMS = 1 << 18, 1 << 7
#: Bits of the filter that tells which documents are compared at all.
FILTER_BITS = 1 << 26

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    x = (x ^ (x >> np.uint64(29))) * _A
    return x ^ (x >> np.uint64(32))


def item_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """The distinct n-grams of every text as sorted 64-bit hashes; A-Z count as a-z."""
    words = split_words(texts, lower=True)
    own = words.hashes()[words.codes]
    grams = own.copy()
    for k in range(1, ngram):
        grams = _mix(grams[:-1] * _A + own[k:]) if len(grams) > 1 else grams[:0]
    sets = []
    for start, stop in zip(words.starts, words.starts[1:], strict=False):
        if stop - start >= ngram:
            sets.append(np.unique(grams[start : stop - ngram + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(own[start:stop].tobytes())] if stop > start else [], np.uint64))
    return sets


class Bands:
    """Size bands for one least similarity, and the number of parts that each needs."""

    def __init__(self, similarity: Fraction):
        self.similarity = similarity
        self.tops = [1]  # largest size of each band

    def band(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append(int((self.tops[-1] + 1) / self.similarity))
        return int(np.searchsorted(self.tops, size))

    def differences(self, band: int) -> int:
        """Most items in which two similar sets differ, if neither is above the band."""
        self.band(self.tops[-1] + 1) if band >= len(self.tops) else None
        return int(2 * self.tops[band] * (1 - self.similarity) / (1 + self.similarity))

    def signatures(self, items: np.ndarray) -> np.ndarray:
        """One hash for each part of the set's own band and of the next.

        An empty part says nothing about a set, and is only signed where the others can't be enough:
        where no more parts have items than two similar sets may differ in."""
        own = self.band(len(items))
        found = []
        for band in (own, own + 1):
            most = self.differences(band)
            parts = most + 1 + most // 16
            part = (_mix(items ^ np.uint64(band)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part.astype(np.int64), _mix(items))
            filled = np.bincount(part.astype(np.int64), minlength=parts) > 0
            if filled.sum() <= most:
                filled[:] = True
            at = np.flatnonzero(filled).astype(np.uint64)
            found.append(_mix(sums[filled] + _mix(at * _A + np.uint64(band))))
        return np.concatenate(found)


def sketch(items: np.ndarray) -> bytes:
    """Histogram of the items' hashes, of about two items a bin; it can be folded to fewer bins."""
    bits = max(6, len(items).bit_length() - 1)
    counts = np.bincount((_mix(items) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def sign_sets(docs: DataFrame, key: str, text: str, ngram: int, similarity: Fraction) -> DataFrame:
    """Per text the size of its set, a hash of the whole set (``node``), its signatures and its sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(similarity)
        for batch in bounded(batches, "text"):
            sets = item_sets(batch["text"], ngram)
            nodes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) if len(s) else 0 for s in sets], np.uint64).view(np.int64)
            # Copies of a set add nothing to its signatures, so the first of each batch signs for them all.
            signing = {n: i for i, n in reversed([*enumerate(nodes.tolist())])}
            signs = [bands.signatures(s).view(np.int64) if len(s) and signing[n] == i else np.zeros(0, np.int64) for i, (s, n) in enumerate(zip(sets, nodes.tolist(), strict=True))]
            starts = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in signs])]).astype(np.int32))
            lists = pa.ListArray.from_arrays(starts, pa.array(np.concatenate(signs)))
            sizes = pa.array([len(s) for s in sets], pa.int64())
            columns = [batch["doc_id"], batch["copy"], sizes, pa.array(nodes, mask=np.array([not len(s) for s in sets])), lists, pa.array([sketch(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "n_items", "node", "signatures", "sketch"])

    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("copy"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, copy long, n_items long, node long, signatures array<long>, sketch binary")


def _forest(a_nodes: np.ndarray, a_sets: list[np.ndarray], b_nodes: np.ndarray, b_sets: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets of a and sets of b (or within a, if b is a)."""
    everything = np.concatenate([*a_sets, *b_sets])
    values, codes = np.unique(everything, return_inverse=True)
    common = np.bincount(codes) > 1
    column = (np.cumsum(common) - 1)[codes]
    keep = common[codes]
    a_sizes, b_sizes = (np.array([len(s) for s in x]) for x in (a_sets, b_sets))
    owners = np.repeat(np.arange(len(a_sets) + len(b_sets)), np.concatenate([a_sizes, b_sizes]))[keep]
    column = column[keep]
    shared = np.zeros((len(a_sets), len(b_sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    width = max(64, (1 << 22) // (len(a_sets) + len(b_sets)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((len(a_sets) + len(b_sets), min(width, int(column[-1]) + 1 - low)), np.float32)
        held[owners[part], column[part] - low] = 1
        shared += held[: len(a_sets)] @ held[len(a_sets) :].T
    linked = np.empty(shared.shape, bool)
    for row, size, both in zip(linked, a_sizes, shared, strict=True):  # one at a time: whole numbers take more room
        both = both.astype(np.int64)
        row[:] = similarity.denominator * both >= similarity.numerator * (size + b_sizes - both)
    # Breadth first over the links; every node is reached once.
    parents, seen_a, seen_b = [], np.zeros(len(a_nodes), bool), np.zeros(len(b_nodes), bool)
    for first in range(len(a_nodes)):
        queue = [] if seen_a[first] else [(first, True)]
        seen_a[first] = True
        while queue:
            at, left = queue.pop()
            row, seen = (linked[at], seen_b) if left else (linked[:, at], seen_a)
            new = np.flatnonzero(row & ~seen)
            seen[new] = True
            queue += [(x, not left) for x in new.tolist()]
            own, others = (a_nodes[at], b_nodes[new]) if left else (b_nodes[at], a_nodes[new])
            parents += [(int(own), int(x)) for x in others if x != own]
    return parents


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` of each hub in blocks of bounded size; every block meets every other once, and itself."""
    sizes = members.groupBy("hub").agg(F.sum(F.greatest("n_items", F.lit(LEAST_ITEMS))).alias("all_items"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = members.join(sizes, "hub").withColumn("blocks", F.ceil(F.col("all_items") / BLOCK_ITEMS).cast("int")).withColumn("own", own)
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    return blocks.withColumn("pair", F.explode(pairs)).select(*members.columns, "own", "pair.low", "pair.high")


def _plausible(members: DataFrame, similarity: Fraction) -> DataFrame:
    """The ``members`` of each hub whose sketches leave room for a similar set in the same hub."""

    def keep(table: pa.Table) -> pa.Table:
        sketches = [np.frombuffer(x, np.uint8) for x in table["sketch"].to_pylist()]
        bins = min(map(len, sketches))
        folded = np.stack([x.reshape(bins, -1).sum(1, dtype=np.int32) for x in sketches])
        sizes, side = table["n_items"].to_numpy(), table["own"].to_numpy()
        low, high = np.flatnonzero(side == table["low"][0].as_py()), np.flatnonzero(side == table["high"][0].as_py())
        room = float((1 - similarity) / (1 + similarity)) + 1e-9
        kept = np.zeros(len(sizes), bool)
        for i in low:
            others = high[high > i] if table["low"][0] == table["high"][0] else high
            near = others[np.abs(folded[others] - folded[i]).sum(1) <= room * (sizes[others] + sizes[i])]
            kept[near] = True
            kept[i] |= len(near) > 0
        return table.select(["doc_id", "copy", "node", "n_items", "hub"]).filter(pa.array(kept))

    kind = members.schema["doc_id"].dataType.simpleString()
    return _dealt(members).groupBy("hub", "low", "high").applyInArrow(keep, f"doc_id {kind}, copy long, node long, n_items long, hub long").distinct()


def _compare(docs: DataFrame, members: DataFrame, key: str, text: str, ngram: int, similarity: Fraction) -> DataFrame:
    """Links (a, b) between nodes that share a hub: a spanning forest of those of each pair of blocks."""
    # An id may stand for several texts, or be missing, so a text is known by its id and its hash.
    wanted = members.select("doc_id", "copy").distinct()
    place = F.pmod(F.xxhash64("doc_id", "copy"), F.lit(FILTER_BITS))
    slot = place + 1  # buckets hold 32,768 values each and count from 1
    bits = wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded(batches, "text"):
            sets = item_sets(part["text"], ngram)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["copy"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["_id", "_copy", "items"])

    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("copy"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    # The filter holds FILTER_BITS at most, and drops most texts before they are sent to Python.
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    held = rows.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(saved(bits, "filter")), "bucket").where(F.getbit(byte, at % 8) == 1)
    sets = held.select("doc_id", "text", "copy").mapInArrow(read, f"_id {kind}, _copy long, items array<long>")

    grouped = _dealt(members).join(sets, (F.col("copy") == F.col("_copy")) & F.col("doc_id").eqNullSafe(F.col("_id"))).select("hub", "low", "high", "own", "node", "items")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, side = table["node"].to_numpy(), table["own"].to_numpy()
        _, once = np.unique(nodes, return_index=True)
        values = table["items"].combine_chunks()
        starts, flat = values.offsets.to_numpy(), values.values.to_numpy().view(np.uint64)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        pick = lambda which: ((rows := [i for i in once if side[i] == which]), nodes[rows], [flat[starts[i] : starts[i + 1]] for i in rows])[1:]
        edges = _forest(*pick(low), *pick(high), similarity) if (side == low).any() and (side == high).any() else []
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    return grouped.groupBy("hub", "low", "high").applyInArrow(link, "a long, b long")


def similar_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", ngram: int = NGRAM, similarity: Fraction = SIMILARITY
) -> DataFrame:
    """Per text ``doc_id``, ``n_items`` and ``component_id``, the smallest id that links lead to."""
    signed = saved(sign_sets(docs, key, text, ngram, similarity), "signed-sets")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy"))  # a text with an id, if there is one
    nodes = signed.where("node is not null").groupBy("node").agg(first["doc_id"].alias("doc_id"), first["copy"].alias("copy"), F.max("n_items").alias("n_items"), F.first("sketch").alias("sketch"))
    signs = signed.where("node is not null").select("node", F.explode("signatures").alias("signature"))
    hubs = signs.withColumn("hub", F.min("node").over(Window.partitionBy("signature"))).where("hub <> node")
    spokes = saved(hubs.select("node", "hub").distinct(), "spokes")
    members = spokes.unionByName(spokes.select(F.col("hub").alias("node"), "hub").distinct())
    members = saved(_plausible(members.join(nodes, "node"), similarity), "members")
    links = saved(_compare(docs, members, key, text, ngram, similarity), "similar")
    found = connected_components(links).withColumnRenamed("component", "_component")
    labelled = nodes.drop("sketch").join(found, "node", "left").select("node", "doc_id", F.coalesce("_component", "node").alias("class"))
    smallest = labelled.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    classes = labelled.select("node", "class").join(smallest, "class").select("node", "component_id")
    return signed.select("doc_id", "n_items", "node").join(classes, "node", "left").select(
        "doc_id", "n_items", F.coalesce("component_id", "doc_id").alias("component_id")
    )
