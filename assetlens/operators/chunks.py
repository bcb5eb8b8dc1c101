"""Search chunks from prepared documents, with named quality rules.

A prepared document is JSON text::

    document.source_uri
    document.contents[]  chunk_id, chunk_position, chunk_to_retrieve, chunk_to_embed, pages

Each content element is a chunk candidate. Candidates failing a rule are
dropped, and per-rule pass and fail counts are recorded with ``observe`` so a
stream reports them in its progress without a second pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Quality rules a chunk must pass: rule name -> SQL predicate. A NULL result fails.
CHUNK_RULES: dict[str, str] = {
    "chunk_id_not_null": "chunk_id IS NOT NULL",
    "chunk_to_embed_not_empty": "length(chunk_to_embed) > 0",
}

CHUNK_COLUMNS = (
    "chunk_id", "chunk_position", "chunk_to_retrieve", "chunk_to_embed", "chunk_pages", "source_uri",
    "file_metadata", "_processed_at", "_ingest_date",
)


def rule_holds(predicate: str) -> Column:
    return F.coalesce(F.expr(predicate), F.lit(False))


def chunk_candidates(prepared: DataFrame, doc_col: str = "prepared") -> DataFrame:
    """Every content element of every prepared document as a typed candidate row.

    Documents without contents give no rows. Repeated input rows give
    repeated candidates; text is kept verbatim.
    """
    v = F.try_parse_json(F.col(doc_col))
    docs = prepared.select(
        F.struct("path", "modificationTime", "length").alias("file_metadata"),
        F.try_variant_get(v, "$.document.source_uri", "string").alias("source_uri"),
        F.try_variant_get(v, "$.document.contents", "array<variant>").alias("_contents"),
    )
    items = docs.select("file_metadata", "source_uri", F.explode("_contents").alias("_c"))
    c = F.col("_c")
    pages = F.try_variant_get(c, "$.pages", "variant")
    return items.select(
        F.try_variant_get(c, "$.chunk_id", "string").alias("chunk_id"),
        F.try_variant_get(c, "$.chunk_position", "int").alias("chunk_position"),
        F.try_variant_get(c, "$.chunk_to_retrieve", "string").alias("chunk_to_retrieve"),
        F.try_variant_get(c, "$.chunk_to_embed", "string").alias("chunk_to_embed"),
        F.when(pages.isNotNull(), F.to_json(pages)).alias("chunk_pages"),
        "source_uri",
        "file_metadata",
    )


def observe_rules(df: DataFrame, rules: Mapping[str, str], name: str = "chunk_quality",
                  observation: Observation | None = None) -> DataFrame:
    """Attach per-rule passed/failed counters to ``df`` (read them after an action)."""
    metrics = []
    for rule, predicate in rules.items():
        holds = rule_holds(predicate)
        metrics += [F.count_if(holds).alias(f"{rule}_passed"), F.count_if(~holds).alias(f"{rule}_failed")]
    return df.observe(observation or name, *metrics)


def expect_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep rows passing every rule; a rule evaluating to NULL counts as failed."""
    keep = F.lit(True)
    for predicate in rules.values():
        keep = keep & rule_holds(predicate)
    return df.where(keep)


def search_chunks(prepared: DataFrame, rules: Mapping[str, str] = CHUNK_RULES,
                  observation: Observation | str | None = None) -> DataFrame:
    """One typed row per chunk that passes the quality rules, with source and file metadata."""
    candidates = chunk_candidates(prepared)
    if observation is not None:
        if isinstance(observation, str):
            candidates = observe_rules(candidates, rules, name=observation)
        else:
            candidates = observe_rules(candidates, rules, observation=observation)
    kept = expect_or_drop(candidates, rules)
    return kept.select(
        *CHUNK_COLUMNS[:7], F.current_timestamp().alias("_processed_at"), F.current_date().alias("_ingest_date")
    )


def quality_report(candidates: DataFrame, rules: Mapping[str, str] = CHUNK_RULES) -> DataFrame:
    """``rule, passed_rows, failed_rows``: one row per rule, judged on every candidate independently."""
    aggs = []
    for rule, predicate in rules.items():
        holds = rule_holds(predicate)
        aggs += [F.count_if(holds).alias(f"p_{rule}"), F.count_if(~holds).alias(f"f_{rule}")]
    totals = candidates.agg(*aggs)
    stack = ", ".join(f"'{r}', p_{r}, f_{r}" for r in rules)
    return totals.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, passed_rows, failed_rows)")


def chunk_texts(chunks: DataFrame) -> DataFrame:
    """One ``chunk_id, chunk_to_embed`` per chunk id (copies of a chunk normally agree).

    A partial aggregate, so many copies of one document reduce before the shuffle.
    """
    return chunks.groupBy("chunk_id").agg(F.max("chunk_to_embed").alias("chunk_to_embed"))


def chunk_citations(chunks: DataFrame) -> DataFrame:
    """One ``chunk_id, source_uri, chunk_pages`` per chunk id, for citing retrieved passages."""
    return chunks.groupBy("chunk_id").agg(
        F.max("source_uri").alias("source_uri"), F.max("chunk_pages").alias("chunk_pages")
    )
