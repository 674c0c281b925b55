"""Token ids of texts, packed into as few training sequences as possible by minimum bin slack.

Texts become token ids with an end mark.  Ids longer than a sequence are cut into whole sequences and a
rest; nothing else is ever cut.  The pieces are then packed: a sequence takes the longest piece left and the
combination of others that fills it best, found by a subset-sum over bit sets.  Only the length of a
piece matters for that, so the plan is made from the number of pieces of each length, a table that a
sequence's length bounds whatever the corpus, and a combination is repeated for as long as it can be.
Pieces then look up their places by their number among those of the same length.

Edge cases: a null or empty text is its end mark alone.  Repeated rows are packed each; an empty table
gives an empty result.  Extra columns of pieces are kept.
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.storage import saved
from tidewater.llm.words import bounded, split_words

SEQUENCE_LENGTH = 4096
END_ID = 1
#: Bytes of text that are tokenized at once, distinct words after which a process forgets their ids, and
#: words that the tokenizer gets in one line.
TEXT_BYTES, KNOWN_WORDS, LINE_WORDS = 4 << 20, 500_000, 64
MARKS = ".,;:!?"
#: Pieces of one length that are numbered together, at least, and the most such groups a table has besides
#: one for each length.
GROUP_SIZE, MOST_GROUPS = 1_000, 10_000


def default_tokenizer() -> str:
    """The word-end BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds:
    """Ids of whole texts by a lower-casing tokenizer whose tokens never hold white space, each distinct
    word tokenized once.

    Case makes no difference to such a tokenizer in words of letters, and a mark after them is a token of
    its own, so words that differ in these alone are tokenized together."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.library = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        suffix, ids = json.loads(tokenizer)["model"].get("end_of_word_suffix"), self.library.get_vocab()
        self.closing = np.zeros(max(ids.values(), default=0) + 1, bool)  # ids that only end a word
        self.closing[[i for token, i in ids.items() if suffix and token.endswith(suffix)]] = True

    def _learn(self, words: list[str]) -> None:
        """Look up new words.  Those of letters go in lines, which are cut again where a word ends."""
        plain, others = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        lines = [plain[i : i + LINE_WORDS] for i in range(0, len(plain), LINE_WORDS)]
        for line, found in zip(lines, self.library.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = (np.flatnonzero(self.closing[ids]) + 1) * 4
            if len(ends) == len(line):
                raw, stops = ids.tobytes(), ends.tolist()
                self.known.update((w, raw[i:j]) for w, i, j in zip(line, [0, *stops], stops, strict=False))
            else:  # a word of several parts, or a tokenizer that doesn't tell where words end
                others += line
        found = self.library.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((w, array("I", x.ids).tobytes()) for w, x in zip(others, found, strict=True))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each word as bytes."""
        distinct = words.dictionary_encode()
        wanted = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        self._learn([w for w in wanted if w not in self.known])
        return pa.array([self.known[w] for w in wanted], pa.binary()).take(distinct.indices)

    def encode(self, texts: pa.Array, end: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each closed by ``end``, and the number of ids of each text."""
        words = split_words(texts)
        own = words.vocabulary.cast(pa.string())
        # A capital I with a dot becomes two characters, of which the latter would join a mark.
        simple = pc.match_substring_regex(own, rf"^\p{{L}}*[^\P{{L}}\x{{130}}][{MARKS}]?$")
        own = pc.if_else(simple, pc.ascii_lower(own), own)
        marked = pc.and_(simple, pc.match_substring_regex(own, f"[{MARKS}]$"))
        cores = self._ids_of(pc.if_else(marked, pc.utf8_slice_codeunits(own, 0, -1), own))
        marks = self._ids_of(pc.if_else(marked, pc.utf8_slice_codeunits(own, -1), ""))
        parts = pa.concat_arrays([pc.binary_join_element_wise(cores, marks, b""), pa.array([np.array([end], "<u4").tobytes()], pa.binary())])
        found = parts.take(pa.array(np.insert(words.codes.astype(np.int64), words.starts[1:], len(parts) - 1)))
        _, offsets, ids = found.buffers()
        stops = np.frombuffer(offsets, np.int32)[np.append(0, words.starts[1:] + np.arange(1, len(texts) + 1))].astype(np.int64) // 4
        return np.frombuffer(ids, "<u4", stops[-1]), np.diff(stops)


@lru_cache(maxsize=1)
def _coder(tokenizer: str) -> WordIds:
    """One for all tasks of a process, which so share the words that they know."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids): every text's ids, cut where they exceed a sequence.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids of the text before the piece."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition.value)
        for batch in bounded(batches, "text", TEXT_BYTES):
            ids, totals = coder.encode(batch["text"])
            pieces = -(-totals // capacity)
            owners = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lengths = np.minimum(totals[owners] - piece * capacity, capacity)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * 4
            binary = pa.Array.from_buffers(pa.binary(), len(owners), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids))])
            columns = [batch["doc_id"].take(pa.array(owners)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(lengths), binary]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def fullest(room: int, lengths: list[int], counts: dict[int, int]) -> Counter:
    """The pieces that fill ``room`` best, as few and long ones as lead there; ``lengths`` ascend.

    Bit s of ``sums`` is set when some of the pieces looked at have s ids together.  The search goes
    from long to short pieces and ends as soon as the room can be filled."""
    sums, steps = 1, []
    whole = (1 << room + 1) - 1
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        spare, share = min(counts[length], room // length), 1
        while spare > 0:  # 1, 2, 4, ... pieces at a time reach every number of them
            share = min(share, spare)
            more = (sums | sums << share * length) & whole
            if more != sums:
                steps.append((length, share, sums))
                sums = more
            spare, share = spare - share, share * 2
        if sums >> room:
            break
    filled, chosen = sums.bit_length() - 1, Counter()
    for length, share, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] += share
            filled -= share * length
    return chosen


def plan_sequences(sizes: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> Iterator[tuple[Counter, int]]:
    """Combinations of lengths that fill a sequence, and how many sequences take each of them.

    Every combination uses up one of its lengths but for a few pieces, so their number is bounded by the
    sequence's length and not by the number of pieces."""
    counts = {k: n for k, n in sizes.items() if n}
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        chosen = fullest(capacity - longest, lengths, counts)
        counts[longest] += 1
        chosen[longest] += 1
        times = min(counts[k] // n for k, n in chosen.items())
        for k, n in chosen.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
                lengths.remove(k)
        yield chosen, times


def _places(sizes: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces go.  Each row of the second array holds for the same length from some number on: the
    pieces that a sequence takes, the offset of the first, the first sequence, and that number."""
    used, sequences, keys, rows = Counter(), 0, [], []
    for chosen, times in plan_sequences(sizes, capacity):
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            keys.append(length << 44 | used[length])
            rows.append((n, offset, sequences, used[length]))
            used[length] += n * times
            offset += n * length
        sequences += times
    order = np.argsort(np.array(keys, np.int64))
    return np.array(keys, np.int64)[order], np.array(rows, np.int64).reshape(-1, 4)[order]


def pack_pieces(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence of at most ``capacity``.

    Lengths must lie between 1 and ``capacity``."""
    spark = pieces.sparkSession
    row = F.struct(*[pieces[c] for c in pieces.columns]).alias("piece")
    # The number is stored with the row, so tasks that run again see the same one.
    rows = saved(pieces.select(row, pieces[length].cast("long").alias("length"), F.monotonically_increasing_id().alias("row")), "pieces")
    sizes = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # a row for each length
    if any(k is None or not 0 < k <= capacity for k in sizes):
        raise ValueError(f"pieces must have lengths from 1 to {capacity}")
    keys, places = _places(sizes, capacity)
    # A length that very many pieces share is numbered in groups.
    each = max(GROUP_SIZE, sum(sizes.values()) // MOST_GROUPS)
    split = spark.createDataFrame([(k, n // each + 1) for k, n in sizes.items()], "length long, groups long")
    dealt = rows.join(F.broadcast(split), "length").withColumn("group", F.pmod(F.xxhash64("row"), "groups")).drop("groups")
    before, taken = {}, Counter()
    for r in sorted(dealt.groupBy("length", "group").count().collect()):  # at most MOST_GROUPS rows more than lengths
        before[r["length"], r["group"]] = taken[r["length"]]
        taken[r["length"]] += r["count"]
    firsts = [(*k, n) for k, n in before.items()]
    known = spark.createDataFrame(firsts, "length long, group long, before long")
    # ``row`` makes the order complete, so equal pieces never change places between runs of a task.
    number = F.expr("row_number() over (partition by length, group order by row)") - 1
    numbered = dealt.withColumn("number", number).join(F.broadcast(known), ["length", "group"])
    shared = spark.sparkContext.broadcast((keys, places))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        keys, places = shared.value
        size, number = lengths.to_numpy(), numbers.to_numpy()
        each, offset, sequence, first = places[np.searchsorted(keys, size << 44 | number, "right") - 1].T
        turn = number - first
        return pa.StructArray.from_arrays([pa.array(sequence + turn // each), pa.array(offset + turn % each * size)], ["sequence_id", "offset"])

    found = numbered.select("piece", place("length", F.col("number") + F.col("before")).alias("place"))
    return found.select("piece.*", "place.*")


def join_sequences(packed: DataFrame) -> DataFrame:
    """Rows (sequence_id, ids): the ids of all pieces of each sequence, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
