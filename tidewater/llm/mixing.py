"""Mixing sources to target weights by repeating or thinning their documents.

Each source gets a share of all words by its weight.  Its repetition rate is its target over its
size; a document is emitted floor(rate) times, plus once more with a chance of the rate's fraction.  Draws
seeded by a hash of the document decide that, so reruns agree, on any cluster.

Draws that ignored each other would let a few long documents decide how near a source comes to its
target.  Documents of about the same size are therefore drawn together: one seeded start for each source
tells how many of each such class are due, and those with the smallest draws are taken.

Edge cases: a null text has no words, and a null source is a source like any other.  A source
without a single word keeps its documents once.  Rows equal in key and text share one draw, so they
are repeated alike.  An empty table gives an empty mix.  Documents keep all their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

#: Most times a document may stand in a mix.
MOST_REPEATS = 3
#: Size classes for each doubling of the number of words.
CLASSES = 16
#: Documents of a class up to which exactly the due number is taken.  In a larger class each document is
#: drawn by itself, since the number taken then comes near enough to it.
COUNTED_CLASS = 1_000
#: A table of size classes up to this many rows is sent to every executor; a larger one is joined by shuffle.
BROADCAST_CLASSES = 200_000


def count_words(text: Column) -> Column:
    """Number of words in a text, split at spaces and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_by_rank(sizes: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``sizes`` with ``weight``: the weights of ``cycle``, dealt in turn to sources by name, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, cycle))), (rank % len(cycle) + 1).cast("int")))


def source_targets(weighted: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Rows (source, source_size, weight) with ``target`` words and ``rate``, the repeats of a document.

    All sizes together are shared by weight.  A target ends at ``most_repeats`` times its source;
    what it leaves is shared by weight among the others.  The common level of words per weight is
    the highest that results when the sources with the least words per weight are full in turn."""
    everything = Window.partitionBy()
    by_fullness = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fullness.rowsBetween(Window.unboundedPreceding, -1), by_fullness.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - most_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = weighted.withColumn("_level", left / F.sum("weight").over(after))
    target = F.least(most_repeats * F.col("source_size").cast("double"), F.max("_level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).drop("_level").withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    )


def size_class(size: Column) -> Column:
    """Smaller sizes are classes of their own; larger ones share one with those that begin with the same bits."""
    shift = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double"))) - CLASSES.bit_length() + 1)
    return F.floor(size / F.pow(F.lit(2.0), shift)) * F.pow(F.lit(2.0), shift)


def due_copies(draws: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Per class of (source, class, draw, size): the source's ``target``, ``repeats`` for every document of the
    class, and the ``limit`` up to which a draw brings one more."""
    classes = draws.groupBy("source", "class").agg(F.count("*").alias("n"))
    by_size = Window.partitionBy("source").orderBy("class").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rated = classes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    fraction, start = F.col("rate") - F.floor("rate"), F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / F.lit(float(1 << 53))
    until = F.sum("n").over(by_size)
    due = F.floor(until * fraction + start) - F.floor((until - F.col("n")) * fraction + start)
    planned = saved(rated.withColumn("due", due), "size-classes")
    some = planned.where((F.col("due") > 0) & (F.col("due") < F.col("n")) & (F.col("n") <= COUNTED_CLASS)).select(F.col("source").alias("_source"), F.col("class").alias("_class"), "due")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class"))
    ranked = draws.join(some, same).withColumn("rank", F.row_number().over(Window.partitionBy("_source", "_class").orderBy("draw")))
    last = ranked.where(F.col("rank") == F.col("due")).select("_source", "_class", F.col("draw").alias("_last"))
    share = ((F.col("due") / F.col("n") - 0.5) * F.lit(2.0**64)).cast("long")
    limit = F.when(F.col("due") >= F.col("n"), F.lit((1 << 63) - 1)).when(F.col("due") > 0, F.coalesce("_last", share))
    return planned.join(last, same, "left").select("source", "class", "source_size", "target", F.floor("rate").alias("repeats"), limit.alias("limit"))


def plan_mix(
    docs: DataFrame, weigh=weights_by_rank, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0
) -> DataFrame:
    """One row per document: ``document`` (its whole row), ``size``, ``source_size``, ``target``, ``copies``.

    ``weigh`` adds a positive ``weight`` to a table of (source, source_size)."""
    sized = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[source].alias("source"), count_words(docs[text]).alias("size"),
        F.xxhash64(F.lit(seed), docs[key], docs[text]).alias("draw"),
    ).withColumn("class", size_class(F.col("size")))
    draws = saved(sized.select("source", "size", "class", "draw"), "document-sizes")
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(weigh(sizes)), "source-targets")
    due = saved(due_copies(draws, targets, seed), "due-copies").withColumnsRenamed({"source": "_source", "class": "_class"})
    if due.count() <= BROADCAST_CLASSES:
        due = F.broadcast(due)
    copies = F.col("repeats") + F.coalesce(F.col("draw") <= F.col("limit"), F.lit(False)).cast("long")
    return sized.join(due, F.col("source").eqNullSafe(F.col("_source")) & (F.col("class") == F.col("_class"))).select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`plan_mix` says, with the columns of ``docs``."""
    planned = plan_mix(docs, **options)
    return planned.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("document.*")
