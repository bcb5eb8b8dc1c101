"""Quality rules whose thresholds limit how many good documents they reject.

Rates of a text (symbols, capitals, repeated lines, ...) add up to one badness. How much
each rate counts is learned from a third of the labelled documents. The others set the
cutoffs: in every stratum, cutoffs are tested from the loosest on, and one counts as
safe if an exact binomial bound keeps the share of good documents that it rejects below the limit.
The error level is divided by the number of strata, so all chosen cutoffs are safe together
with the stated confidence.
"""

from __future__ import annotations

from math import lgamma, log, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.llm.measures import measures, measures_once
from assetlens.llm.storage import stored

BINS = 200  # a rate from 0 to 1 falls into bins 0 to 200
WORST = 1000  # the highest badness, added up from all rates
NEVER = WORST + 1
TEACHING = 3  # one of so many labelled documents teaches the weights of the rates, the others set the cutoffs
CERTAIN = log(1000.0)  # a rate that bad documents reach a thousand times as often as good ones counts in full
PRIOR = 10  # documents of average rates added to each class, so that few labels carry little weight
MIN_WORDS = 10
MAX_REPEATED = 20  # per cent of the words
FALSE_REJECTION = 0.03  # of the good documents of a stratum
ERROR_LEVEL = 0.05

# Numerator, denominator and weight of each rate in terms of the measures of a text.
RATES = (
    ("n_symbols", "word_chars", 1.0), ("n_marks", "word_chars", 1.0), ("n_upper", "word_chars", 1.0),
    ("n_dup_lines", "n_lines", 1.0), ("n_repeat_words", "n_words", 1.0), ("word_chars", "n_words", 0.05),
)


def rate_bins(m: Column) -> Column:
    """The bin of each rate in ``RATES`` from a struct of measures."""
    return F.array(*[
        F.least(F.lit(BINS), F.floor(m[top] * weight * BINS / F.greatest(m[bottom], F.lit(1)))).cast("int")
        for top, bottom, weight in RATES
    ])


def base_failed(m: Column) -> Column:
    """Too few words, or too many words in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def stratum_of(column: str) -> Column:
    """The stratum of a row; rows without one form a stratum of their own."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_tail(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` successes in ``n`` trials."""
    i = np.arange(k + 1)
    logs = lgamma(n + 1) - np.array([lgamma(a + 1) + lgamma(n - a + 1) for a in i.tolist()]) + i * log(p) + (n - i) * log1p(-p)
    return float(min(1.0, np.exp(logs).sum()))


def safe_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, level: float) -> int:
    """The badness from which documents are rejected: the safe one that tells bad from good documents best.

    ``good`` and ``bad`` count labelled documents per badness. Cutoffs are tested in
    a fixed order from the highest down until one fails, so no further correction is
    needed among them. Without a useful safe cutoff nothing is rejected.
    """
    n, all_bad = int(good.sum()), max(1, int(bad.sum()))
    best, chosen, lost, hit = 0.0, NEVER, 0, 0
    for cutoff in range(len(good) - 1, 0, -1):
        lost, hit = lost + int(good[cutoff]), hit + int(bad[cutoff])
        if not n or lost >= limit * n or lower_tail(lost, n, limit) > level:
            break
        gain = hit / all_bad - lost / n
        if gain > best:
            best, chosen = gain, cutoff
    return chosen


def measured(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Store ``doc_id``, ``stratum`` and the measures ``m`` of each whole text."""
    return stored(docs.select("doc_id", stratum_of(stratum).alias("stratum"), measures("text").alias("m")), "text_measures")


def clear_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row for each ``doc_id`` whose labels, 0 or 1, agree."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id")
            .agg(F.min(label).alias("label"), F.max(label).alias("most")).where("label = most").select("doc_id", "label"))


class Thresholds(NamedTuple):
    """What each bin of each rate adds to the badness of a text, and the badness from which each ``stratum`` rejects (``cutoff``)."""

    weights: np.ndarray
    cutoffs: DataFrame


def rate_weights(counts: pd.DataFrame) -> np.ndarray:
    """A row of weights per rate from the ``good`` and ``bad`` documents in each ``bin`` of each ``rule``.

    A bin weighs as much as the logarithm of how many times as often bad documents reach it as good ones do, and no less than lower bins.
    """
    out = np.zeros((len(RATES), BINS + 1), int)
    for rule, group in counts.groupby("rule"):
        reach = [np.bincount(group["bin"], weights=group[c], minlength=BINS + 1)[::-1].cumsum()[::-1] for c in ("good", "bad")]
        all_of = [r[0] for r in reach]
        average = np.maximum(sum(reach), 1e-9) / max(1.0, sum(all_of))
        good, bad = ((r + PRIOR * average) / (n + PRIOR) for r, n in zip(reach, all_of))
        out[rule] = np.maximum.accumulate(np.clip(np.log(bad / good) / CERTAIN, 0, 1)) * (WORST // len(RATES))
    return out


def badness(bins: Column, weights: np.ndarray) -> Column:
    """The sum of what the bins of all rates weigh."""
    tables = [F.split(F.lit(",".join(map(str, row))), ",").cast("array<int>") for row in weights.tolist()]
    return sum((table[bins[i]] for i, table in enumerate(tables)), F.lit(0))


def thresholds(rows: DataFrame, labels: DataFrame, limit: float = FALSE_REJECTION, level: float = ERROR_LEVEL) -> Thresholds:
    """Weights and cutoffs from measured ``rows`` and ``labels`` (``doc_id``, ``quality``: 1 for good).

    Documents that fail the fixed rules are left out. The cutoffs have a row for
    each stratum with labels and are stored, so that a join sees their true size.
    """
    labelled = stored(rows.where(~base_failed(F.col("m"))).select("doc_id", "stratum", rate_bins(F.col("m")).alias("bins"))
                      .join(clear_labels(labels, "quality"), "doc_id")
                      .withColumn("teaches", F.pmod(F.xxhash64("doc_id"), F.lit(TEACHING)) == 0), "labelled_rates")
    totals = F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")
    # One row for each bin of each rate, whatever the number of labels.
    weights = rate_weights(labelled.where("teaches").select("label", F.posexplode("bins").alias("rule", "bin")).groupBy("rule", "bin").agg(*totals).toPandas())
    judging = labelled.where("not teaches")
    strata = max(1, judging.select("stratum").distinct().count())

    def choose(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        good, bad = (np.bincount(group["badness"], weights=group[c], minlength=WORST + 1) for c in ("good", "bad"))
        return pd.DataFrame({"stratum": [key[0]], "cutoff": [safe_cutoff(good, bad, limit, level / strata)]})

    counts = judging.groupBy("stratum", badness(F.col("bins"), weights).alias("badness")).agg(*totals)
    return Thresholds(weights, stored(counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff int"), "quality_thresholds"))


def judged(rows: DataFrame, learned: Thresholds) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``stratum`` and ``m``; a stratum without a cutoff has only the fixed rules."""
    m = F.col("m")
    rejected = F.coalesce(badness(rate_bins(m), learned.weights) >= F.col("cutoff"), F.lit(False))
    return (rows.join(learned.cutoffs, "stratum", "left").withColumn("base_failed", base_failed(m))
            .withColumn("kept", ~F.col("base_failed") & ~rejected).drop("cutoff"))


def good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Null and empty texts have too few words and go. Rows that repeat a
    ``doc_id`` are judged each by its own text.
    """
    learned = thresholds(measured(docs, stratum), labels)
    rows = docs.select(F.struct("*").alias("doc"), stratum_of(stratum).alias("stratum"), measures_once("text").alias("m"))
    return judged(rows, learned).where("kept").select("doc.*")
