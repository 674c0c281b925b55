"""Language of texts, word by word, with a linear-chain conditional random field.

Words get scores for each language from features of their letters: affixes and inner n-grams (word
edges are part of the n-grams) and the word itself as a lexicon entry.  Learned transitions say how
seldom the language changes from one word to the next.  Forward-backward gives every word of a whole
text its probabilities, so texts that switch languages are labelled too; the text's language is the
one that most of its words most likely have.

The model is fitted on a bounded sample of distinct texts of every language, so that neither copies
nor large languages crowd out a small one, and applied to all texts.

Edge cases: a text that is null or has no letter is ``und`` with score 0.  Texts without a language
are never learned from; if none is labelled, every text is ``und``.  Repeated rows are labelled
alike, ties go to the first language by name, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import Words, bounded, split_words

#: Distinct texts of each language that a model is fitted on, about, chosen by a hash of the text.
TEXTS_PER_LANGUAGE = 100
#: Buckets that hashed features share.
BUCKETS = 1 << 17
NGRAMS = (2, 3, 4)
#: Words in a training sequence, and the chance that the next word comes from another text.
LENGTH, SWITCH = 64, 0.03
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    transitions: np.ndarray  # log scores, from x to


def features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words, one after another, and where each word's begin."""
    marked = pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), "", " ").cast(pa.binary())
    lengths = pc.binary_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    letters = np.frombuffer(b"".join(marked.to_pylist()), np.uint8).astype(np.uint64)
    room = np.repeat(starts[1:], lengths) - np.arange(len(letters))  # bytes left in the word
    rolling, columns = np.zeros(len(letters), np.uint64), []
    for n in range(1, max(NGRAMS) + 1):
        shifted = np.zeros_like(letters)
        shifted[: len(letters) - n + 1] = letters[n - 1 :]
        rolling = rolling * np.uint64(0x100000001B3) + shifted + np.uint64(n)
        if n in NGRAMS:
            mixed = rolling * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 17)
            columns.append(np.where(room >= n, mixed, 0))
    whole = np.add.reduceat(letters * (np.arange(len(letters), dtype=np.uint64) - np.repeat(starts[:-1], lengths).astype(np.uint64) + np.uint64(7)) ** np.uint64(5), starts[:-1]) if len(lengths) else letters
    columns.append(np.repeat(whole * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 17), lengths) * (room == np.repeat(lengths, lengths)))
    return np.stack([c.astype(np.int32) for c in columns]), starts


def word_scores(model_weights: np.ndarray, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Score of each word for each language: the sum over its features; bucket 0 stands for none."""
    summed = np.zeros((found.shape[1], model_weights.shape[1]), np.float32)
    for column in found:
        summed += model_weights[column]
    return np.add.reduceat(summed, starts[:-1], axis=0) if len(starts) > 1 else summed[:0]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of each label for each word of sequences that lie one after another.

    All sequences advance together, the longest first, so a step is one array operation.  Also
    returns what each word's past says about its label, and what the word and its future say."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    begin, length = starts[:-1][order], lengths[order]
    step = np.exp(transitions - transitions.max()).astype(np.float32)
    likely = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float32) + np.float32(1e-12)
    forward, backward = np.empty_like(likely), np.ones_like(likely)
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")
    for t, n in enumerate(active):
        at = begin[:n] + t
        now = likely[at] * (forward[at - 1] @ step) if t else likely[at]
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = begin[: active[t + 1]] + t
        now = (likely[at + 1] * backward[at + 1]) @ step.T
        backward[at] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True), forward, likely * backward


def _sequences(words: Words, labels: np.ndarray, lettered: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Training sequences of word codes and labels, spliced from texts so that languages switch."""
    rows = np.flatnonzero(lettered[words.codes])
    own = words.owners()[rows]
    count = max(1, len(rows) // LENGTH)
    # Runs of consecutive words from random places; where a run ends, another text goes on.
    fresh = rng.random((count, LENGTH)) < SWITCH
    fresh[:, 0] = True
    run = np.cumsum(fresh.ravel()) - 1
    first = np.flatnonzero(fresh.ravel())
    at = (rng.integers(0, len(rows), len(first))[run] + np.arange(count * LENGTH) - first[run]) % len(rows)
    return words.codes[rows[at]].reshape(count, LENGTH), labels[own[at]].reshape(count, LENGTH)


def fit(texts: pa.Array, languages: list[str], passes: int = 4, seed: int = 0, rate: float = 0.3) -> LanguageModel:
    """Fit the random field by gradient ascent on the probability of the labels (Adagrad)."""
    names = sorted(set(languages))
    words, rng = split_words(texts), np.random.default_rng(seed)
    found, starts = features(words.vocabulary)
    lettered = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False)
    labels = np.searchsorted(names, languages)
    model = LanguageModel(names, np.zeros((BUCKETS, len(names)), np.float32), np.eye(len(names), dtype=np.float32) * 3)
    squares, moved = np.full(model.weights.shape, 1e-3, np.float32), np.full(model.transitions.shape, 1e-3, np.float32)
    if not lettered[words.codes].any() or len(names) < 2:
        return model
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for _ in range(passes):
        codes, wanted = _sequences(words, labels, lettered, rng)
        for part in np.array_split(np.arange(len(codes)), max(1, len(codes) // 512)):
            c, y = codes[part].ravel(), wanted[part].ravel()
            scores = word_scores(model.weights, found, starts)[c]
            likely, past, future = forward_backward(scores, model.transitions, np.arange(len(part) + 1) * LENGTH)
            error = np.eye(len(names), dtype=np.float32)[y] - likely
            by_word = np.stack([np.bincount(c, error[:, k], len(starts) - 1) for k in range(len(names))], 1) / len(part)
            slope = np.zeros_like(model.weights)
            for column in found:
                for k in range(len(names)):
                    slope[:, k] += np.bincount(column, by_word[owner, k], BUCKETS)
            slope[0] = 0
            squares += slope**2
            model.weights += rate * slope / np.sqrt(squares)
            inner = np.arange(len(c)).reshape(len(part), LENGTH)
            a, b = inner[:, :-1].ravel(), inner[:, 1:].ravel()
            truth = np.zeros_like(model.transitions)
            np.add.at(truth, (y[a], y[b]), 1)
            pairs = past[a][:, :, None] * np.exp(model.transitions) * future[b][:, None, :]
            slope = (truth - (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)) / len(part)
            moved += slope**2
            model.transitions += rate * (slope / np.sqrt(moved)).astype(np.float32)
    return model


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from the distinct texts of each language, or of about ``most`` where it has more."""
    known = labelled.where(labelled[lang].isNotNull() & labelled[text].isNotNull())
    rows = known.select(known[text].alias("text"), known[lang].alias("lang"), F.xxhash64(known[text]).alias("hash"))
    sizes = rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n_texts"))
    place = F.col("hash") / 2.0**64 + 0.5  # evenly spread from 0 to 1
    chosen = rows.join(F.broadcast(sizes), "lang").where(place * F.col("n_texts") <= most).select("hash", "text", "lang").distinct().toArrow()
    chosen = chosen.sort_by([(c, "ascending") for c in chosen.column_names])
    return fit(chosen["text"].combine_chunks().cast(pa.string()), chosen["lang"].to_pylist())


def label_texts(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Per text its language, the mean probability of it, the words of each language, and how surely the
    words are labelled: the mean probability of each word's own likeliest language."""
    words = split_words(texts)
    shares, sure = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    lettered = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False) if len(words.vocabulary) else np.zeros(0, bool)
    if lettered.any() and model.languages:
        scores = word_scores(model.weights, *features(words.vocabulary))
        scores[~lettered] = 0
        real = lettered[words.codes]
        starts = np.concatenate([[0], np.cumsum(real)])[words.starts]
        likely, _, _ = forward_backward(scores[words.codes[real]], model.transitions, starts)
        owners = words.owners()[real]
        for k in range(len(model.languages)):
            shares[:, k] = np.bincount(owners, likely[:, k], len(texts))
        sure = np.bincount(owners, likely.max(1), len(texts))
    total = shares.sum(1)
    best = shares.argmax(1) if model.languages else np.zeros(len(texts), int)
    names = [model.languages[b] if t > 0 else UNDETERMINED for b, t in zip(best, total, strict=True)]
    return names, shares.max(1, initial=0) / np.maximum(total, 1e-9), shares, sure / np.maximum(total, 1e-9)


def identify_languages(docs: DataFrame, model: LanguageModel, key: Column | str = "doc_id", text: str = "text") -> DataFrame:
    """Per text ``lang_pred``, ``score`` (0 to 1) and ``lang_words``, the expected words of each language."""
    # Plain arrays, which executors can read without this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.transitions))
    rows = docs.select((docs[key] if isinstance(key, str) else key).alias("doc_id"), docs[text].alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for batch in bounded(batches, "text"):
            names, score, shares, _ = label_texts(model, batch["text"])
            counts = [[(n, float(x)) for n, x in zip(model.languages, row, strict=True) if x >= 0.5] for row in shares]
            columns = [batch["doc_id"], pa.array(names), pa.array(np.minimum(score, 1.0)), pa.array(counts, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "lang_words"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double, lang_words map<string, double>")


def language_of(text: Column, model: LanguageModel) -> Column:
    """The language of each text in a column, and how surely its words are labelled, as a struct (lang, certainty)."""

    @F.arrow_udf("lang string, certainty double")
    def found(texts: pa.Array) -> pa.Array:
        names, certainties = [], []
        for part in bounded([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            some, _, _, sure = label_texts(model, part["text"])
            names += some
            certainties.append(sure)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *certainties]))], ["lang", "certainty"])

    return found.asNondeterministic()(text)  # else a filter on the result would label every text again
