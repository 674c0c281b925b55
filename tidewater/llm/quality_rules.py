"""Quality rules on text shape, with a check against the usual look of each language.

Two histograms describe a document: shares of character classes, and shares of the common words of
several languages.  Their Jensen-Shannon distances to the same histograms over all documents of the
document's language tell text from tables, shouting and noise.  Short texts, whose histograms say
little, are left to the plain rules.  Everything runs as Spark expressions.

Edge cases: a null text counts as empty and fails the rule on length.  A document without a language is
compared with the whole corpus, and one of a language with few words with something in between.  Repeated rows are judged
alike; an empty table gives an empty report.  Only the named columns of the input are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5

#: Frequent function words of each language.
COMMON_WORDS = {
    "de": ("das", "den", "der", "des", "die", "ein", "im", "ist", "mit", "und", "von", "zu"),
    "en": ("and", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was"),
    "es": ("como", "con", "del", "el", "es", "las", "los", "por", "que", "se", "una", "y"),
    "fr": ("au", "ce", "dans", "des", "du", "est", "et", "le", "les", "pour", "que", "une"),
}
#: Character classes besides white space, letters in lower case and characters beyond ASCII.
CLASSES = {"upper": "[A-Z]+", "digit": "[0-9]+", "stop": "[.,;:!?]+", "symbol": r"[#*$%&|<>@^~_=+/\\{}\[\]\"'()`-]+"}

#: Jensen-Shannon distance (0 to 1) from which a document no longer looks like its language.
MOST_DISTANCE = 0.18
#: Words below which the histograms of a document are not judged.
LEAST_WORDS = 30
#: Words of the whole corpus that are added to those of each language, so small ones lean on the corpus.
SHARED_WORDS = 10_000
#: A table of languages up to this many rows is sent to every executor; a larger one is joined by shuffle.
BROADCAST_LANGUAGES = 10_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that stands at two or more places."""

    def hashes(words: Column) -> Column:
        one = F.transform(words, lambda w: F.xxhash64(w))
        starts = F.sequence(F.lit(0), F.size(words) - width)
        return _let(one, lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = _let(placed, lambda s: F.transform(
            s, lambda x, i: F.when((x.h == F.get(s, i + 1).h) | ((i > 0) & (x.h == F.get(s, F.greatest(i - 1, F.lit(0))).h)), x.at)
        ))
        return _let(F.array_sort(F.array_compact(repeated)), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width)))),
            F.lit(0), lambda total, x: total + x,
        ))

    some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return F.when(F.size(words) > width, _let(hashes(words), some)).otherwise(0).cast("long")


def common_word_counts(words: Column) -> Column:
    """For each language of COMMON_WORDS, how many of the words are among its common ones."""
    among = lambda ws, listed: F.filter(ws, lambda w: w.isin(*listed))
    every = {w for listed in COMMON_WORDS.values() for w in listed}
    return _let(among(words, sorted(every)), lambda ws: F.array(*[F.size(among(ws, listed)) for listed in COMMON_WORDS.values()]))


def text_shape(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts on every whole text: the rules' figures and the two histograms as arrays of counts."""
    value = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[key].alias("doc_id"), docs[lang].alias("lang"), value.alias("text"))
    inside = _without(F.col("text"), " \t\n\x0b\x0c\r")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    classes = [F.length("text") - F.length(F.regexp_replace("text", pattern, "")) for pattern in CLASSES.values()]
    figures = _let(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"), repeated_window_words(ws).alias("n_repeat_words"), common_word_counts(ws).alias("common")
    ))
    return rows.select(
        "doc_id", "lang", figures.alias("figures"), F.length("text").alias("n_chars"), F.length(inside).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), "#*$%&|<>"))).cast("long").alias("n_symbols"),
        _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        (F.octet_length("text") - F.length("text")).alias("beyond"), F.array(*classes).alias("classes"),
    ).select(
        "doc_id", "lang", "figures.n_words", "figures.n_repeat_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr("transform(array_append(array_append(array_append(classes, n_chars - word_chars), beyond), "
               "greatest(0, word_chars - beyond - aggregate(classes, 0, (a, x) -> a + x))), x -> double(x))").alias("characters"),
        F.expr("transform(array_append(figures.common, greatest(0, int(figures.n_words) - aggregate(figures.common, 0, (a, x) -> a + x))), x -> double(x))").alias("vocabulary"),
    )


def _sums(column: str, bins: int) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(bins)])


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as arrays of counts; 0 if one is empty."""
    shares = lambda h: _let(F.aggregate(h, F.lit(0.0), lambda s, x: s + x), lambda all_: F.transform(h, lambda x: x / F.nullif(all_, F.lit(0.0))))
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(shares(a), shares(b), lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.coalesce(F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x))), F.lit(0.0))


def judge_quality(
    docs: DataFrame, most_distance: float = MOST_DISTANCE, least_words: int = LEAST_WORDS, **columns: str
) -> DataFrame:
    """Per document its figures, ``base_failed``, the ``distance`` to its language, and ``kept``.

    The plain rules fail a document with fewer than 10 words, or with more than a fifth of its words
    in repeated windows.  ``kept`` is false for those and for documents of at least ``least_words``
    words that lie more than ``most_distance`` from their language."""
    shape = saved(text_shape(docs, **columns), "text-shape")
    sums = [F.sum("n_words").alias("_words"), _sums("characters", len(CLASSES) + 3).alias("_characters"), _sums("vocabulary", len(COMMON_WORDS) + 1).alias("_vocabulary")]
    own = saved(shape.groupBy(F.col("lang").alias("_lang")).agg(*sums), "languages")
    parts = [F.sum(F.col(c)[i]).alias(f"{c}{i}") for c, n in (("_characters", len(CLASSES) + 3), ("_vocabulary", len(COMMON_WORDS) + 1)) for i in range(n)]
    whole = own.agg(F.sum("_words").alias("words"), F.count("*").alias("languages"), *parts).first()
    share = SHARED_WORDS / max(1, whole["words"] or 0)

    def leaning(name: str, bins: int) -> Column:
        """The language's counts and its share of the corpus's; all of the corpus's without a language."""
        both = F.array(*[F.when(F.col("_lang").isNull(), 0.0).otherwise(F.col(name)[i]) + share * (whole[f"{name}{i}"] or 0.0) for i in range(bins)])
        return both.alias(name)

    reference = own.select("_lang", F.struct(leaning("_characters", len(CLASSES) + 3), leaning("_vocabulary", len(COMMON_WORDS) + 1)).alias("_reference"))
    reference = F.broadcast(reference) if whole["languages"] <= BROADCAST_LANGUAGES else reference
    compared = shape.join(reference, F.col("lang").eqNullSafe(F.col("_lang")))
    far = (distance(F.col("characters"), F.col("_reference._characters")) + distance(F.col("vocabulary"), F.col("_reference._vocabulary"))) / 2
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return compared.withColumn("distance", far).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ((F.col("n_words") < least_words) | (F.col("distance") <= most_distance))).alias("kept"), "distance",
    )
