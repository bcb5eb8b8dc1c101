"""The corpus operators applied to whole tables of a folder.

Every function takes a session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels``, and returns one result row per document,
page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm import (
    clustering,
    decontamination,
    exact_dedup,
    line_dedup,
    ngram_join,
    packing,
    personal_data,
    quality_rules,
    resampling,
    secrets,
    site_quality,
    toxicity,
    warc,
)
from assetlens.llm.spans import joined
from assetlens.session import run_folder
from assetlens.sources.tables import read_table


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as pieces in windows of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks documents whose labels the model never sees, so that its
    accuracy can be measured on them.
    """
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, read_table(spark, tables, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    rows = quality_rules.measured(read_table(spark, tables, "documents"))
    judged = quality_rules.judged(rows, quality_rules.thresholds(rows, read_table(spark, tables, "labels")))
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         "base_failed", "kept")


def site_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document by its text, source and language section."""
    return site_quality.site_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and which items they come from."""
    hits = decontamination.benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document already has, and the spans that were cut out."""
    return line_dedup.without_repeats(read_table(spark, tables, "documents")).select("doc_id", "text", "removed")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of every document, by the smallest identifier in it."""
    return ngram_join.near_duplicate_groups(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to WARC archives, normalised and read back record by record.

    Digests and sizes of full records are computed from the payloads as read.
    """
    folder = run_folder(spark, "warc")
    warc.write_archives(read_table(spark, tables, "pages"), f"{folder}/streams")
    records = warc.read_records(warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/records"))
    page = r"^<urn:page:(-?\d+)>$"
    read_digest = warc.base32(F.sha1("payload"))
    return records.select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"), "payload_bytes",
        F.coalesce(read_digest, "payload_digest").alias("payload_digest"), "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"))


def _counts(rows: str, kinds: tuple[str, ...]) -> list[Column]:
    ranks = F.transform(rows, lambda s: s["rank"])
    return [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(kinds)]


def personal_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Personal identifiers in every document: counts and a digest of those with a form of their own, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    kinds = personal_data.KINDS
    return found.select("doc_id", *_counts("base", kinds[:4]), F.sha2(joined(F.col("base"), kinds), 256).alias("base_sha256"),
                        joined(F.col("spans"), kinds).alias("spans"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts and a digest of assignments, access keys and long hexadecimal strings, and all spans."""
    kinds = tuple(rule.kind for rule in secrets.RULES)
    base = F.filter("spans", lambda s: s["rank"] < 3)
    found = secrets.find_secrets(read_table(spark, tables, "documents")).withColumn("base", base)
    return found.select("doc_id", *_counts("base", kinds[:3]), F.sha2(joined(F.col("base"), kinds), 256).alias("base_sha256"),
                        joined(F.col("spans"), kinds).alias("spans"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, how far it is from the centroid, and how tight its cluster and all clusters are."""
    assigned, centroids = clustering.cluster_vectors(read_table(spark, tables, "embeddings"))
    # One row per cluster: the number of centroids bounds these tables.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    digests = centroids.select("cluster", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
    per_cluster = sums.join(digests, "cluster").join(F.broadcast(total))
    return assigned.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of the quarter that is drawn by it."""
    sample = resampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return sample.select("doc_id", "n_features", "weight", "score", "rank")


def equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text."""
    return exact_dedup.equal_texts(read_table(spark, tables, "documents"))
