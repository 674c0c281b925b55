"""Quality of documents by hierarchical empirical Bayes over the sites that they come from.

A classifier fitted on labelled documents gives each text its own evidence.  The mean evidence of a
host, and of each path section on it, is a posterior of its own: a host with few documents is drawn
towards the global rate and a sparse path towards its host, by as much as hosts and paths really
differ.  A document's quality combines its own evidence with what its path suggests.

Edge cases: a null text counts as empty and has no evidence, so its site decides.  Null hosts and
paths are groups like any others.  Without labels of both kinds no text has evidence and everything
is kept.  Repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

#: Labelled documents that the classifier is fitted on at most, chosen by a hash of the id.
SAMPLE_TEXTS = 4_000
#: Quality from which a document is kept.  Labels are uncertain, so only clear rejects go.
LEAST_QUALITY = 0.3
#: Evidence counts up to these log odds, so that no single text overrules everything else.
MOST_EVIDENCE = 8.0
#: Sites up to this many are sent to every executor; more are joined by shuffle.
BROADCAST_SITES = 100_000

#: Character classes; the rest are lower-case letters and bytes of characters beyond ASCII.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:?", b"!", b"|", b"#*$%&<>@^~_=+/\\{}[]", b"\"'()-`")
_CLASS_OF = np.zeros(256, np.uint8)
for _i, _bytes in enumerate(CLASSES, 1):
    _CLASS_OF[list(_bytes)] = _i


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text the logarithm of its length, and the root of the share of each character class."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    letters = _CLASS_OF[np.frombuffer(b"".join(texts.to_pylist()), np.uint8)]
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    shares = [np.log1p(lengths) / 10]
    for k in range(1, len(CLASSES) + 1):
        counts = np.searchsorted(np.flatnonzero(letters == k), np.concatenate([[0], ends]))
        shares.append(np.sqrt(np.diff(counts) / np.maximum(lengths, 1)))
    return np.stack(shares, 1)


def _expanded(features: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(features), 1)), features, features**2])


def fit_classifier(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = SAMPLE_TEXTS) -> np.ndarray:
    """Weights of a logistic regression on at most ``most`` labelled texts; both labels weigh the same."""
    chosen = labels.where(labels[key].isNotNull() & labels[label].isNotNull()).select(labels[key].alias("_key"), labels[label].cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key", "_label").limit(most)
    found = docs.select(docs[key].alias("_id"), docs[text].alias("_text")).join(F.broadcast(chosen), F.col("_id") == F.col("_key")).select("_text", "_label").toArrow()
    wanted = found["_label"].to_numpy()
    weights = np.zeros(2 * (len(CLASSES) + 1) + 1)
    if len(np.unique(wanted)) < 2:
        return weights
    x = _expanded(text_features(found["_text"].combine_chunks()))
    share = np.where(wanted == 1, 0.5 / (wanted == 1).sum(), 0.5 / (wanted == 0).sum())
    for _ in range(25):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (wanted - p)) - 1e-4 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


def evidence(text: Column, weights: np.ndarray) -> Column:
    """Log odds that a text is good, from the text alone."""

    @F.arrow_udf("double")
    def found(texts: pa.Array) -> pa.Array:
        odds = np.clip(_expanded(text_features(texts)) @ weights, -MOST_EVIDENCE, MOST_EVIDENCE)
        return pa.array(np.where(pc.is_null(texts).to_numpy(zero_copy_only=False), 0.0, odds))

    return found.asNondeterministic()(text)  # else a filter on the result would judge every text again


def site_rates(judged: DataFrame) -> DataFrame:
    """Rows (host, path, path_rate) from rows (host, path, odds).

    How much a group is drawn to the level above it follows from the variance between groups, which
    is what their means vary by beyond the chance that few documents explain."""
    chance = 1 / (1 + F.exp(-F.col("odds")))
    paths = saved(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "path-evidence")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total, good = paths.agg(F.sum("n"), F.sum("good")).first()
    rate = min(max((good or 0.0) / (total or 1), 1e-3), 1 - 1e-3)

    def pull(groups: DataFrame, n: str, own: str, above: Column) -> float:
        """Documents' worth of the level above, by the method of moments."""
        apart = F.sum(F.col(n) * (F.col(own) / F.col(n) - above) ** 2)
        spread, count, size = groups.agg(apart, F.count("*"), F.sum(n)).first()
        within = rate * (1 - rate)
        between = max(((spread or 0.0) - count * within) / max(size or 1, 1), 1e-4)
        return within / between

    of_hosts = pull(hosts, "host_n", "host_good", F.lit(rate))
    host_rate = (F.col("host_good") + of_hosts * rate) / (F.col("host_n") + of_hosts)
    both = paths.join(hosts.select(F.col("host").alias("_host"), host_rate.alias("host_rate")), F.col("host").eqNullSafe(F.col("_host")))
    of_paths = pull(both, "n", "good", F.col("host_rate"))
    return saved(both.select("host", "path", "host_rate", ((F.col("good") + of_paths * F.col("host_rate")) / (F.col("n") + of_paths)).alias("path_rate")), "site-rates")


def judge_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang", least: float = LEAST_QUALITY
) -> DataFrame:
    """Per document ``document`` (its whole row), ``host_rate``, ``path_rate``, ``quality`` and ``kept``."""
    weights = fit_classifier(docs, labels, key, text)
    judged = docs.select(docs[host].alias("host"), docs[path].alias("path"), evidence(docs[text], weights).alias("odds"))
    rates = site_rates(judged)
    if rates.count() <= BROADCAST_SITES:
        rates = F.broadcast(rates)
    rates = rates.withColumnsRenamed({"host": "_host", "path": "_path"})
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[host].alias("host"), docs[path].alias("path"), evidence(docs[text], weights).alias("odds"))
    # The classifier's labels weigh the same, so the site's rate is the whole prior of a document.
    quality = 1 / (1 + F.exp(-F.col("odds") - F.log(F.col("path_rate") / (1 - F.col("path_rate")))))
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    return rows.join(rates, same).withColumn("quality", quality).select("document", "host_rate", "path_rate", "quality", (F.col("quality") >= least).alias("kept"))
