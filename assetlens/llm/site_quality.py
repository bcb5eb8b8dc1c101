"""Document quality from the text and from the site it comes from.

The form of a text gives evidence for or against it. Hosts and paths within
hosts have posteriors of their own: a path is drawn towards its host and a host
towards the whole corpus, the more so the fewer documents it has. The strength
of that pull comes from how much hosts and paths really differ. A document's
score joins its own evidence with what the other documents of its site say.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.llm.measures import measures
from assetlens.llm.quality_rules import BINS, RATES, clear_labels, rate_bins
from assetlens.llm.storage import stored

SIZE_BINS = 24
MAX_EVIDENCE = 8.0  # of a text in log odds


def form_bins(m: Column) -> Column:
    """The bin of each rate of a text, and of the logarithm of its number of words."""
    size = F.least(F.lit(SIZE_BINS), F.floor(F.log2(m["n_words"] + 1))).cast("int")
    return F.concat(rate_bins(m), F.array(size))


def evidence_tables(labelled: DataFrame) -> tuple[list[list[float]], float]:
    """Log likelihood ratios of good against bad per bin of each feature, and the share of good documents.

    ``labelled`` has ``bins`` and ``label``. The counts have a fixed number of
    cells. Each bin borrows from its neighbours, so that rare bins follow them.
    """
    counts = labelled.select("label", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin", "label").count().collect()
    table = np.zeros((2, len(RATES) + 1, BINS + 1))
    for feature, b, label, count in counts:
        table[int(label), feature, b] = count
    near = np.exp(-np.abs(np.arange(-6, 7)) / 1.5)
    smooth = np.apply_along_axis(lambda row: np.convolve(row, near / near.sum(), mode="same"), 2, table)
    share = (smooth + 0.5) / (smooth.sum(axis=2, keepdims=True) + 0.5 * (BINS + 1))
    good, bad = table[1, 0].sum(), table[0, 0].sum()
    if not good or not bad:
        return np.zeros(table.shape[1:]).tolist(), float((good + 1) / (good + bad + 2))
    return np.log(share[1] / share[0]).tolist(), float(good / (good + bad))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def pull(groups: DataFrame, parent: Column) -> float:
    """How many documents the parent's rate counts for in a group's posterior, by the method of moments.

    ``groups`` has the number ``n`` of documents of each group and the sum ``s``
    of their posteriors. Groups that differ no more than chance allows get the strongest pull.
    """
    row = groups.agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * parent * (1 - parent)).alias("within"),
                     F.sum(F.col("n") * (F.col("s") / F.col("n") - parent) ** 2).alias("spread")).first()
    if not row["n"]:
        return 1.0
    variance = row["within"] / row["n"]
    between = (row["spread"] - variance * row["groups"]) / row["n"]
    return float(min(1e4, max(1.0, variance / between - 1))) if between > 0 else 1e4


def site_scores(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Score every row of ``docs`` by text, host and path.

    ``labels`` (``doc_id``, ``quality``: 1 for good) cover some documents. Returns
    ``doc_id``, ``text_score`` (from the text alone), ``host_score``, ``path_score`` (posteriors of
    the site), ``score`` and ``kept`` (``score`` at least 0.5). A document's own label
    and text never count as its site's evidence. Null hosts and paths form groups of their own;
    a null text counts as empty. Without labels of both kinds the texts tell nothing.
    """
    place = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((host, "host"), (path, "path"))]
    rows = stored(docs.select("doc_id", *place, form_bins(measures("text")).alias("bins")), "text_forms")
    rows = rows.join(clear_labels(labels, "quality"), "doc_id", "left")
    tables, share = evidence_tables(rows.where("label is not null"))
    evidence = sum((F.element_at(F.lit(t), F.col("bins")[i] + 1) for i, t in enumerate(tables)), F.lit(0.0))
    evidence = F.greatest(F.lit(-MAX_EVIDENCE), F.least(F.lit(MAX_EVIDENCE), evidence))
    prior = float(np.log(share / (1 - share)))
    scored = rows.select("doc_id", "host", "path", "label", evidence.alias("evidence"))
    scored = scored.withColumn("text_score", 1 / (1 + F.exp(-(F.col("evidence") + prior))))
    scored = stored(scored.withColumn("p", F.coalesce(F.col("label").cast("double"), "text_score")), "text_scores")

    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("s"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    overall = float(min(0.999, max(0.001, (total["s"] or 0.5) / (total["n"] or 1))))
    to_all = pull(hosts, F.lit(overall))
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("s").alias("host_s"),
                         ((F.col("s") + to_all * overall) / (F.col("n") + to_all)).alias("host_score"))
    sites = stored(paths.join(hosts, "host"), "site_posteriors")
    to_host = pull(sites, F.col("host_score"))

    own = F.col("p")
    host_score = (F.col("host_s") - own + to_all * overall) / (F.col("host_n") - 1 + to_all)
    path_score = (F.col("s") - own + to_host * F.col("host_score")) / (F.col("n") - 1 + to_host)
    bounded = F.greatest(F.lit(0.001), F.least(F.lit(0.999), F.col("path_score")))
    return (scored.join(sites.drop("host_score"), ["host", "path"])
            .withColumn("host_score", host_score).withColumn("path_score", path_score)
            .withColumn("score", 1 / (1 + F.exp(-(F.col("evidence") + _logit(bounded)))))
            .select("doc_id", "text_score", "host_score", "path_score", "score", (F.col("score") >= 0.5).alias("kept")))
