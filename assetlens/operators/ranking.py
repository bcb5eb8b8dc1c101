"""Ranking measures of retrieved passages against graded judgements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _gain(grade: Column, rank: Column) -> Column:
    return (F.pow(F.lit(2.0), grade) - 1) / F.log2(rank + 1)


def retrieval_quality(labels: DataFrame, top: DataFrame, k: int = 10) -> DataFrame:
    """Recall, reciprocal rank and nDCG of the first ``k`` passages for every judged question.

    ``labels`` has ``question_id``, ``chunk_id`` and ``grade`` (0 for not relevant), ``top`` the
    retrieved ``question_id``, ``chunk_id`` and ``rank``. Passages without a judgement have grade 0.
    Questions with nothing relevant have no measures, and those with no passages retrieved find nothing.
    """
    judged = labels.select("question_id", "chunk_id", F.coalesce("grade", F.lit(0)).alias("grade"))
    hits = judged.join(top.where(F.col("rank") <= k).select("question_id", "chunk_id", "rank"), ["question_id", "chunk_id"], "left")
    relevant = F.col("grade") > 0
    # A question has few judgements: readers grade passages by hand.
    best = F.slice(F.sort_array(F.collect_list("grade"), asc=False), 1, k)
    per_question = hits.groupBy("question_id").agg(
        F.count_if(relevant).alias("relevant"), F.count_if(relevant & F.col("rank").isNotNull()).alias("found"),
        F.min(F.when(relevant, F.col("rank"))).alias("first"), F.coalesce(F.sum(_gain(F.col("grade"), F.col("rank"))), F.lit(0.0)).alias("dcg"), best.alias("best"))
    ideal = F.aggregate(F.transform("best", lambda g, i: _gain(g, i + 1)), F.lit(0.0), lambda total, gain: total + gain)
    measure = lambda value: F.when(F.col("relevant") > 0, value)
    return per_question.select(
        "question_id", "relevant", "found", measure(F.col("found") / F.col("relevant")).alias("recall"),
        measure(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("reciprocal_rank"), measure(F.least(F.lit(1.0), F.col("dcg") / ideal)).alias("ndcg"))
