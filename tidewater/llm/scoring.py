"""Language-model scores of texts by logistic context mixing.

Words are predicted bit by bit.  Several predictors each look up a hashed context (the last bytes of
the word, or all of it so far) in tables of bit counts gathered from the whole training corpus.  Their
predictions are mixed in the logistic domain by weights that a gate selects: it tells how much the
longest contexts have been seen.  The weights are learned from all training words, each bit predicted
without its own occurrence.  A word's share of all training words is mixed in, so what is known of each
word grows with the corpus; the bits alone speak for new words.  How often a word followed words of the
same hashed class as the one before it counts on top of that, so the order of a text's words matters.  Inside a
text the model adapts: words that the text has used become likelier in it.

Texts come in groups, such as languages, that have words of their own.  The short contexts and the
beginning of the word are therefore looked up within the text's group, and telling the group is part
of the text's cost.  The model is a probability distribution over groups, words and an end mark, so
scores of different texts and models compare; ``bits_per_byte`` relates them to length.

Edge cases: a null text counts as empty and consists of the end mark alone.  With no training text at
all every bit is even.  Repeated rows are scored each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import saved
from tidewater.llm.words import bounded, split_words

#: Bytes of the word that each predictor sees, and the bits of its table; the last sees all so far.
#: The last and the first two also see the group.
CONTEXTS = ((0, 14), (1, 17), (2, 18), (3, 19), (5, 19), (None, 21))
#: Most frequent words, whose beginnings own the slots of the last predictor.  Other beginnings leave
#: those slots alone and count as never seen there.
OWNING_WORDS = 50_000
FIRST_SLOTS = np.cumsum([0, *[1 << bits for _, bits in CONTEXTS]])
#: Most pairs of neighbouring words whose scores every task holds; rarer ones are joined.
COMMON_PAIRS = 1_000_000
#: Classes that a hash deals the word before to; a power of two.
CLASSES = 16
#: Uses of the class before after which pairs can count as much as the word alone.
PAIR_PRIORS = (1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 10000.0)
#: Words of a text after which its own words count as much as the model.
ADAPTATION = 300.0
#: Sets of mixing weights: sixteen for how often the beginning of the word was seen, times four for how
#: many of the other long contexts were.
GATES = 64
END = "\n"
#: Passes over all distinct training words that the mixing weights are learned in.
WEIGHING_PASSES = 3
#: Shares that the spelling of words can have beside their own counts.
SPELLING_SHARES = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
#: Rows of a table of counts that a task hands over at once; a whole table would be held several times.
SENT_ROWS = 1 << 16
_STEP_BYTES = 1 << 14
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class BitModel:
    owners: np.ndarray  # check value of the beginning that owns each slot of the last predictor
    counts: np.ndarray  # slots x (zeros, ones); one more slot stays empty, for what is never seen
    weights: np.ndarray  # gates x contexts


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words, each closed by a space (the end mark is closed already), and the lengths."""
    closed = pc.if_else(pc.equal(words, END), END, pc.binary_join_element_wise(words, "", " ")).cast(pa.binary())
    return np.frombuffer(b"".join(closed.to_numpy(zero_copy_only=False)), np.uint8), pc.binary_length(closed).to_numpy(zero_copy_only=False).astype(np.int64)


def bit_slots(letters: np.ndarray, lengths: np.ndarray, groups: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each bit of each distinct beginning of a word: the slots of its contexts, and the bit itself.

    Also returns for every byte the number of the beginning that it ends.  Words that begin alike have the same
    contexts there, so sorted words are looked up once for many."""
    slots, bits, checks, beginnings = _all_slots(letters, lengths, groups)
    slots[-1][owners[slots[-1] - FIRST_SLOTS[-2]] != checks] = FIRST_SLOTS[-1]
    return slots, bits, beginnings


def own_slots(words: pa.Array, groups: np.ndarray) -> np.ndarray:
    """Owners of the last predictor's slots; ``words`` come from rare to frequent, so the latter win."""
    owners = np.zeros(1 << CONTEXTS[-1][1], np.uint16)
    for part, letters, lengths in _steps(words):
        slots, _, checks, _ = _all_slots(letters, lengths, groups[part], distinct=False)
        owners[slots[-1] - FIRST_SLOTS[-2]] = checks
    return owners


def _all_slots(letters: np.ndarray, lengths: np.ndarray, groups: np.ndarray, distinct: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = np.arange(len(letters)) - starts
    wide = letters.astype(np.uint64) + np.uint64(1)
    placed = wide * ((place.astype(np.uint64) * np.uint64(2) + np.uint64(3)) * _GOLDEN ^ np.uint64(0x5BF03635))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed, dtype=np.uint64)])
    group = np.repeat(groups.view(np.uint64), lengths)
    if distinct:
        _, at, beginnings = np.unique((before[1:] - before[starts]) ^ group * _GOLDEN, return_index=True, return_inverse=True)
    else:
        at = beginnings = np.arange(len(letters))
    own, place = letters[at], place[at]
    bits = (own[:, None] >> np.arange(7, -1, -1)) & 1
    partial = (1 << np.arange(8)) | (own[:, None].astype(np.int64) >> np.arange(8, 0, -1))
    slots = np.empty((len(CONTEXTS), len(at), 8), np.int32)
    last, reached = np.zeros(len(at), np.uint64), 0
    for i, (order, size) in enumerate(CONTEXTS):
        if order is None:
            seen = before[at] - before[starts[at]]
        else:
            for k in range(reached + 1, order + 1):  # a longer context goes on from the one before
                last = np.where(place >= k, last * np.uint64(0x100000001B3) + wide[np.maximum(at - k, 0)], last)
            seen, reached = last, order
        seen = (seen + np.uint64(i) + (group[at] if order in (None, 0, 1) else np.uint64(0))) * _GOLDEN
        seen ^= seen >> np.uint64(29)
        hashed = (seen[:, None] + partial.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        slots[i] = (hashed >> np.uint64(64 - size)).astype(np.int64) + FIRST_SLOTS[i]
    checks = (hashed >> np.uint64(20)).astype(np.uint16) | np.uint16(1)
    return slots.reshape(len(CONTEXTS), -1), bits.ravel(), checks.ravel(), beginnings


def _uses_of_bits(beginnings: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often words that occur ``times`` use each bit of their distinct beginnings."""
    return np.repeat(np.bincount(beginnings, np.repeat(times, lengths)), 8)


def _steps(words: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Whole words in steps of bounded size: which words, their bytes and lengths."""
    letters, lengths = _spelled(words)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _STEP_BYTES, side="right")))
        yield slice(start, stop), letters[before : ends[stop - 1]], lengths[start:stop]
        start = stop


def _stretched(counts: np.ndarray, slots: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a one by each context, and the gate; ``own`` bits are left out of their counts once."""
    both = counts.view(np.complex64).ravel()[slots]  # one look-up for two counts that lie side by side
    zeros, ones = both.real, both.imag
    if own is not None:
        zeros, ones = np.maximum(zeros - (own == 0), 0), np.maximum(ones - (own == 1), 0)
    seen = zeros + ones
    known = np.minimum(np.log2(seen[-1] + 1).astype(np.int32), GATES // 4 - 1)
    deepest = np.minimum((seen[2:-1] > 1).sum(0), 3)
    return np.log((ones + 0.02) / (zeros + 0.02)), known * 4 + deepest


def _mixed(weights: np.ndarray, gates: np.ndarray, stretched: np.ndarray) -> np.ndarray:
    """Log odds of a one by all contexts together."""
    odds = np.zeros(len(gates))
    for own, by_context in zip(weights.T, stretched, strict=True):
        odds += own[gates] * by_context
    return odds


def weight_slopes(model: BitModel, weights: np.ndarray, words: pa.Array, groups: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Per gate the slope of the words' log probability by each weight, then its curvature by each two."""
    n = len(CONTEXTS)
    found = np.zeros((GATES, n + n * n))
    for part, letters, lengths in _steps(words):
        slots, bits, beginnings = bit_slots(letters, lengths, groups[part], model.owners)
        stretched, gates = _stretched(model.counts, slots, bits)
        chance = 1 / (1 + np.exp(-np.clip(_mixed(weights, gates, stretched), -30, 30)))
        often = _uses_of_bits(beginnings, times[part], lengths)
        # Bits in the order of their gates, so each gate is one small product of matrices.
        order = np.argsort(gates.astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(gates, minlength=GATES))
        error, spread, stretched = (often * (bits - chance))[order], (often * chance * (1 - chance))[order], stretched[:, order]
        for gate in np.unique(gates):
            some = slice(ends[gate - 1] if gate else 0, ends[gate])
            inside = stretched[:, some]
            found[gate, :n] += inside @ error[some]
            found[gate, n:] += ((inside * spread[some]) @ inside.T).ravel()
    return found


def learn_weights(model: BitModel, learned: DataFrame, passes: int = WEIGHING_PASSES) -> np.ndarray:
    """Mixing weights by Newton's method: tasks sum slopes over all words, and each pass moves the weights."""
    shared, weights, n = learned.sparkSession.sparkContext.broadcast(model), model.weights, len(CONTEXTS)
    for _ in range(passes):

        def slopes(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(GATES * (n + n * n))
            for batch in batches:
                total += weight_slopes(shared.value, weights, batch["word"], batch["group"].to_numpy(), batch["times"].to_numpy()).ravel()
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "value"])

        summed = np.zeros(GATES * (n + n * n))
        for row in learned.mapInArrow(slopes, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():  # one row for each cell
            summed[row["cell"]] = row["value"]
        slope, curve = np.split(summed.reshape(GATES, -1), [n], axis=1)
        # Weights of gates that few bits pass stay close to where they began.
        weights = weights + np.linalg.solve(curve.reshape(GATES, n, n) + np.eye(n), (slope - (weights - model.weights))[:, :, None])[:, :, 0]
    return weights


def word_log_probabilities(model: BitModel, words: pa.Array, groups: np.ndarray) -> np.ndarray:
    """Natural logarithm of the model's probability of each word with its closing mark."""
    found = np.empty(len(words))
    for part, letters, lengths in _steps(words):
        slots, bits, beginnings = bit_slots(letters, lengths, groups[part], model.owners)
        stretched, gates = _stretched(model.counts, slots)
        odds = _mixed(model.weights, gates, stretched)
        against = np.where(bits == 1, -odds, odds)
        each = -np.maximum(against, 0) - np.log(1 + np.exp(-np.abs(against)))
        found[part] = np.add.reduceat(each.reshape(-1, 8).sum(1)[beginnings], np.cumsum(lengths) - lengths)
    return found


def group_hashes(groups: pa.Array) -> np.ndarray:
    """A 64-bit hash of each group; null is a group like any other."""
    codes = groups.dictionary_encode("encode")
    own = [0 if g is None else xxhash.xxh3_64_intdigest(g.encode(), 1) for g in codes.dictionary.to_pylist()]
    return np.array([*own, 0], np.uint64)[codes.indices.to_numpy(zero_copy_only=False)]


def count_tokens(rows: DataFrame) -> DataFrame:
    """Per distinct token and group of (text, group, learn): ``times`` in training texts of the group and
    ``all_times`` in all; ``key`` hashes the token within its group, ``group`` the group alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            words = split_words(batch["text"], lower=True)
            learn = batch["learn"].to_numpy(zero_copy_only=False).astype(np.int64)
            groups, of_text = np.unique(group_hashes(batch["group"]), return_inverse=True)
            size, owners = max(1, len(words.vocabulary)), words.owners()
            pairs, first = np.unique(of_text[owners] * size + words.codes, return_inverse=True)
            times = np.bincount(first, learn[owners], len(pairs)).astype(np.int64)
            own = groups[pairs // size]
            keys = words.hashes()[pairs % size] + own
            tokens = pa.concat_arrays([words.vocabulary.cast(pa.string()).take(pa.array(pairs % size)), pa.array([END] * len(groups), pa.string())])
            columns = [tokens, np.append(own, groups), np.append(keys, groups), np.append(times, np.bincount(of_text, learn, len(groups)).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([tokens, *[pa.array(c.view(np.int64)) for c in columns[1:]]], ["word", "group", "key", "times"])

    found = rows.mapInArrow(count, "word string, group long, key long, times long").groupBy("word", "group", "key").agg(F.sum("times").alias("times"))
    return found.withColumn("all_times", F.sum("times").over(Window.partitionBy("word")))


def used_slots(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (slot, zeros, ones) for the slots of a table that count something, in batches of bounded size."""
    some = np.flatnonzero(table.any(1))
    for part in np.array_split(some, len(some) // SENT_ROWS + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(table[part, 0]), pa.array(table[part, 1])], ["slot", "zeros", "ones"])


def fit_bits(tokens: DataFrame) -> BitModel:
    """Bit counts and mixing weights, both from all training tokens."""
    spark, learned = tokens.sparkSession, tokens.where("times > 0").select("word", "group", "times")
    frequent = learned.orderBy(F.col("times").desc(), "word", "group").limit(OWNING_WORDS).toArrow()[::-1].combine_chunks()
    owners = own_slots(frequent["word"].combine_chunks().cast(pa.string()), frequent["group"].to_numpy())
    owned = spark.sparkContext.broadcast(owners)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((int(FIRST_SLOTS[-1]) + 1, 2))
        for batch in batches:
            times, groups = batch["times"].to_numpy(), batch["group"].to_numpy()
            for part, letters, lengths in _steps(batch["word"]):
                slots, bits, beginnings = bit_slots(letters, lengths, groups[part], owned.value)
                often = _uses_of_bits(beginnings, times[part], lengths)
                for own in slots:
                    np.add.at(table.reshape(-1), own * 2 + bits, often)
        yield from used_slots(table[:-1])

    summed = learned.mapInArrow(count, "slot long, zeros double, ones double").groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    found = summed.select(F.col("slot").cast("int"), F.col("zeros").cast("float"), F.col("ones").cast("float")).toArrow()  # at most one row for each slot of the tables
    counts = np.zeros((int(FIRST_SLOTS[-1]) + 1, 2), np.float32)
    counts[found["slot"].to_numpy(), 0], counts[found["slot"].to_numpy(), 1] = found["zeros"].to_numpy(), found["ones"].to_numpy()
    even = BitModel(owners, counts, np.full((GATES, len(CONTEXTS)), 1 / len(CONTEXTS)))
    return BitModel(owners, counts, learn_weights(even, learned))


def _log_sum(count: Column, weight: Column | float, chance: Column) -> Column:
    """log(count + weight * exp(chance)), also where the chance is too small for a number."""
    weight = F.lit(weight) if isinstance(weight, float) else weight
    return F.when(count > 0, F.log(count + weight * F.exp(chance))).otherwise(F.log(weight) + chance)


def _likeliest(rows: DataFrame, times: str, options: tuple[float, ...], chance: Callable[[float], Column]) -> float:
    """The option under which all training tokens are likeliest."""
    sums = rows.where(F.col(times) > 0).agg(*[F.sum(F.col(times) * chance(x)) for x in options]).first()
    return max(zip(options, sums, strict=True), key=lambda x: x[1])[0] if sums[0] is not None else options[-1]


def mix_shares(rated: DataFrame) -> DataFrame:
    """``rated`` tokens with their shares of their group's training tokens mixed into ``chance``.

    How much the spelling counts is what makes tokens likeliest when their own occurrence is left out."""
    totals = rated.groupBy("group").agg(F.sum("own").alias("group_times"))
    both = rated.join(totals, "group")
    own, total = F.col("own"), F.col("group_times")
    mixed = lambda x, less: _log_sum((1 - x) * (own - less) / F.greatest(total - less, F.lit(1)), x, F.col("chance"))
    spelling = _likeliest(both, "own", SPELLING_SHARES, lambda x: mixed(x, 1))
    return both.withColumn("chance", F.when(total > 0, mixed(spelling, 0)).otherwise(F.col("chance"))).drop("group_times")


def _running(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token of the texts, each closed by its end mark: its key, the class of the one before, and its text.

    An end mark also stands before the first word."""
    words, groups = split_words(batch["text"], lower=True), group_hashes(batch["group"])
    total = np.diff(words.starts) + 1
    owners = np.repeat(np.arange(batch.num_rows), total)
    keys = groups[owners]
    keys[np.arange(len(words.codes)) + words.owners()] += words.hashes()[words.codes]
    before = np.roll(keys, 1)
    before[np.cumsum(total) - total] = groups
    group = groups[owners]
    return keys, group ^ ((before ^ group) & np.uint64(CLASSES - 1)), owners


def _paired(keys: np.ndarray, before: np.ndarray) -> np.ndarray:
    return keys ^ (before << np.uint64(1) | before >> np.uint64(63))


def count_pairs(rows: DataFrame) -> DataFrame:
    """Per distinct token ``key`` and class ``before`` it: ``together``, the times in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            keys, before, owners = _running(batch)
            learn = batch["learn"].to_numpy(zero_copy_only=False).astype(np.int64)
            pairs, first, same = np.unique(_paired(keys, before), return_index=True, return_inverse=True)
            times = np.bincount(same, learn[owners], len(pairs)).astype(np.int64)
            columns = [keys[first].view(np.int64), before[first].view(np.int64), times]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "before", "together"])

    found = rows.mapInArrow(count, "key long, before long, together long")
    return found.groupBy("key", "before").agg(F.sum("together").alias("together"))


def rate_pairs(pairs: DataFrame, rated: DataFrame) -> DataFrame:
    """Per pair the ``chance`` of its token after the class before, and the token's ``times``.

    The chance of the token alone counts like some more uses of the class; how many is learned."""
    same_class = F.col("group").bitwiseXOR(F.col("key").bitwiseXOR(F.col("group")).bitwiseAND(F.lit(CLASSES - 1)))
    led = rated.groupBy(same_class.alias("before")).agg(F.sum("own").alias("led"))  # a few rows for each group
    both = pairs.join(rated.select("key", "times", "chance", "told"), "key").join(led, "before")
    turned = F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63))
    both = saved(both.select(F.col("key").bitwiseXOR(turned).alias("pair"), "together", "led", "times", "chance", "told"), "pairs")
    follows = lambda x, less: _log_sum(F.col("together") - less, x, F.col("chance")) - F.log(F.col("led") - less + x)
    prior = _likeliest(both, "together", PAIR_PRIORS, lambda x: follows(x, 1))
    return both.select("pair", "together", "times", (follows(prior, 0) + F.col("told")).alias("chance"))


def _uses_before(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """How often each token's text has used it before."""
    within = keys ^ (owners.astype(np.uint64) + np.uint64(1)) * _GOLDEN
    order = np.argsort(within, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], within[order][1:] != within[order][:-1]]))
    found = np.empty(len(keys), np.int64)
    found[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return found


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", group: str = "lang", adaptation: float = ADAPTATION) -> DataFrame:
    """Scores of all texts by a model of those where ``learn`` is true.

    ``score`` is the log10 probability of the text; ``base_score`` that of its tokens by their smoothed
    frequency alone.  ``n_known`` tokens of ``n_tokens`` are among the ``train_tokens``."""
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"), docs[group].cast("string").alias("group"), F.coalesce(learn, F.lit(False)).alias("learn"))
    tokens = saved(count_tokens(rows), "tokens")
    model = spark.sparkContext.broadcast(fit_bits(tokens))

    n_groups = tokens.where(F.col("word") == END).count()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = word_log_probabilities(model.value, batch["word"], batch["group"].to_numpy())
            # Each text has one end mark, which also bears the cost of telling the text's group.
            own, all_ = batch["times"].to_numpy(), batch["all_times"].to_numpy()
            told = np.where(pc.equal(batch["word"], END).to_numpy(zero_copy_only=False), np.log((own + 0.5) / (all_ + 0.5 * n_groups)), 0)
            yield pa.RecordBatch.from_arrays([batch["group"], batch["key"], batch["times"], batch["all_times"], pa.array(found), pa.array(told)], ["group", "key", "own", "times", "chance", "told"])

    spelled = saved(tokens.select("word", "group", "key", "times", "all_times").mapInArrow(rate, "group long, key long, own long, times long, chance double, told double"), "spelled-tokens")
    rated = mix_shares(spelled)
    pairs = rate_pairs(count_pairs(rows), rated)
    n, v = tokens.agg(F.coalesce(F.sum("times"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("times") > 0, F.col("times") / F.col("all_times"))), F.lit(0.0))).first()
    all_, smooth = n + 0.1 * (round(v) + 1), 0.1  # shares of a word's groups add up to one distinct word
    least, room = -1, COMMON_PAIRS
    for row in pairs.groupBy("together").count().orderBy(F.col("together").desc()).collect():  # one row for each different count
        room -= row["count"]
        if room < 0:
            least = row["together"]
            break
    common = pairs.where(F.col("together") > least).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "times", "chance")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, chances = known.value
        row = TaskContext.get().partitionId() << 40
        for batch in bounded(batches, "text"):
            own, before, owners = _running(batch)
            uses, own, texts = _uses_before(own, owners), _paired(own, before).view(np.int64), batch.num_rows
            order = np.argsort(own)  # neighbours are found close together
            at = np.empty(len(own), np.int64)
            at[order] = np.searchsorted(keys, own[order])
            held = at < len(keys)
            held[held] = keys[at[held]] == own[held]
            which, o, u = at[held], owners[held], uses[held]
            total = np.bincount(owners, minlength=texts)
            base = np.bincount(o, np.log10((times[which] + smooth) / all_), texts).astype(float)
            fresh = np.log(adaptation) + chances[which]
            likely = np.bincount(o, np.where(u > 0, np.log(np.maximum(u, 1) + np.exp(fresh)), fresh), texts).astype(float)  # it has whole numbers where no pair is held
            spent = np.concatenate([[0.0], np.cumsum(np.log(adaptation + np.arange(total.max())))])[total]
            seen = np.bincount(o, times[which] > 0, texts).astype(np.int64)
            starts = pa.array(np.searchsorted(owners[~held], np.arange(texts + 1)).astype(np.int32))
            rare = [pa.ListArray.from_arrays(starts, pa.array(x[~held])) for x in (own, uses.astype(np.int32))]
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            columns = [row + np.arange(texts), total, seen, base, likely - spent]
            arrays = [batch["doc_id"], batch["learn"], sizes, *rare, *map(pa.array, columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "learn", "bytes", "rare", "uses", "row", "n_tokens", "n_known", "base", "model"])
            row += texts

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = saved(rows.mapInArrow(score, f"doc_id {kind}, learn boolean, bytes long, rare array<long>, uses array<int>, row long, n_tokens long, n_known long, base double, model double"), "scored-texts")
    others = scored.select("row", F.explode(F.arrays_zip("rare", "uses")).alias("x")).select("row", F.col("x.rare").alias("pair"), "x.uses")
    rarer = pairs.where(F.col("together") <= least)
    sums = others.join(rarer, "pair").groupBy("row").agg(
        F.sum((F.col("times") > 0).cast("long")).alias("more_known"),
        F.sum(F.log10((F.col("times") + smooth) / all_)).alias("more_base"),
        F.sum(_log_sum(F.col("uses"), float(adaptation), F.col("chance"))).alias("more_model"),
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    whole = scored.join(sums, "row", "left").withColumn("score", plus("model", "more_model") / np.log(10))
    return whole.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", plus("n_known", "more_known").cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), "score", (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )
