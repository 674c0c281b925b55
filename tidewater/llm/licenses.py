"""License notices in texts, found through a positional index of rare license words.

Notices of known licenses are indexed by word and position.  Of each notice's words that a text has,
those rarest in the corpus vote for the places where the notice would have to start, and a place counts
when most of the notice's indexed words stand where they should and its key phrase is complete.  Every
notice has its own voters, so a text's other notices and words never take them away.  A few
short phrases are also labelled wherever they stand.  Everything runs as Spark expressions.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, after A-Z became a-z.

Edge cases: a null text counts as empty and gets no label.  Repeated rows are labelled alike; an
empty table gives an empty result.  Only the named columns of the input are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are labelled wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, notice and the key phrase in it that must be complete.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "free software you can redistribute it"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
)
#: Words of notices that are too common anywhere to be indexed.
COMMON = frozenset("a and any are as can in is it of or that the this to you with".split())

#: How many distinct words of a notice, the rarest ones that the text has, look it up.
RAREST = 12
#: How many of these words must agree on where a notice starts.
VOTES = 3
#: Share of a notice's indexed words that must stand in their places.
LEAST_SHARE = 0.7


def postings(notice: str) -> list[tuple[str, int]]:
    return [(w, i) for i, w in enumerate(notice.split()) if w not in COMMON]


VOCABULARY = sorted({w for _, notice, _ in NOTICES for w, _ in postings(notice)} | {w for phrase in PHRASES for w in phrase.split()})


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def license_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text ``n_words`` and ``hits``: position and word wherever a word of the index stands."""
    words = F.regexp_extract_all(F.translate(F.coalesce(docs[text], F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(WORD), F.lit(0))
    hit = lambda w, i: F.when(w.isin(*VOCABULARY), F.struct(i.alias("at"), w.alias("word")))
    return docs.select(docs[key].alias("doc_id"), _let(words, lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"), F.array_compact(F.transform(ws, hit)).alias("hits")
    )).alias("_found")).select("doc_id", "_found.n_words", "_found.hits")


def word_rarity(found: DataFrame) -> list[str]:
    """The indexed words from the rarest to the most common, by the number of texts that hold them."""
    held = found.select(F.explode(F.array_distinct(F.col("hits.word"))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in held.collect()}  # at most one row for each indexed word
    return sorted(VOCABULARY, key=lambda w: (counts.get(w, 0), w))


def phrase_places(hits: Column, phrase: str) -> Column:
    """Positions where all words of ``phrase`` follow one another; each of them is an indexed word."""
    words = phrase.split()
    item = lambda at, word: F.struct(at.alias("at"), F.lit(word).alias("word"))

    def place(hit: Column, i: Column) -> Column:
        whole = hit.word == words[0]
        for k, word in enumerate(words[1:], 1):
            whole = whole & F.coalesce(F.get(hits, i + k) == item(hit.at + k, word), F.lit(False))
        return F.when(whole, hit.at)

    return F.array_compact(F.transform(hits, place))


def rarest_held(words: Column, order: list[str], notice: str, rarest: int) -> Column:
    """The notice's indexed words that are among ``words``, at most ``rarest`` of them, in ``order``."""
    indexed = {w for w, _ in postings(notice)}
    return F.slice(F.filter(F.array(*[F.lit(w) for w in order if w in indexed]), lambda w: F.array_contains(words, w)), 1, rarest)


def notice_places(hits: Column, rare: Column, label: str, notice: str, phrase: str, least_share: float) -> Column:
    """Where one notice stands: voted for by the words in ``rare``, verified with all indexed words."""
    indexed = postings(notice)
    begins = next(i for i in range(len(notice)) if notice.split()[i:][: len(phrase.split())] == phrase.split())
    vote = lambda hit: F.array_compact(F.array(*[F.when(hit.word == w, hit.at - i) for w, i in indexed]))
    votes = _let(rare, lambda held: F.array_sort(F.flatten(F.transform(F.filter(hits, lambda hit: F.array_contains(held, hit.word)), vote))))
    agreed = _let(votes, lambda vs: F.array_distinct(F.filter(vs, lambda v, i: F.coalesce(F.get(vs, i + VOTES - 1) == v, F.lit(False)))))

    def verify(start: Column) -> Column:
        stands = {i: F.array_contains(hits, F.struct((start + i).alias("at"), F.lit(w).alias("word"))).cast("int") for w, i in indexed}
        share = sum(stands.values()) / F.lit(float(len(indexed)))
        key = [stands[i] for i in range(begins, begins + len(phrase.split())) if i in stands]
        return F.when(sum(key) == len(key), F.struct(F.lit(label).alias("label"), (start + begins).alias("at"), share.alias("share")))

    return F.filter(F.array_compact(F.transform(agreed, verify)), lambda n: n.share >= least_share)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", rarest: int = RAREST, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per text ``n_words``, ``phrases`` and ``notices``.

    Both are arrays of label, ``at`` (the word, from 0, where the phrase or key phrase starts) and
    the share of indexed words in their places, which is 1 for phrases."""
    found = saved(license_words(docs, key, text), "license-words")
    order = word_rarity(found)
    none = F.expr("cast(array() as array<struct<label: string, at: int, share: double>>)")
    holds = lambda phrase: F.array_contains("words", min(set(phrase.split()) - COMMON, key=order.index))
    labelled = lambda places, label: F.transform(places, lambda at: F.struct(F.lit(label).alias("label"), at.alias("at"), F.lit(1.0).alias("share")))
    phrases = [
        F.when(holds(p), labelled(phrase_places(F.col("hits"), p), label)).otherwise(none)
        for p, label in PHRASES.items()
    ]
    notices = [
        F.when(holds(phrase), notice_places(F.col("hits"), rarest_held(F.col("words"), order, notice, rarest), label, notice, phrase, least_share)).otherwise(none)
        for label, notice, phrase in NOTICES
    ]
    return (
        found.withColumn("words", F.array_distinct("hits.word"))
        .select("doc_id", "n_words", F.concat(*phrases).alias("phrases"), F.concat(*notices).alias("notices"))
    )


def license_report(scanned: DataFrame) -> DataFrame:
    """Per text how many plain phrases it has, where the first and last start, all labels and a score."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.at").cast("long").alias("first_word"), F.array_max("phrases.at").cast("long").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"), "notices",
    )
