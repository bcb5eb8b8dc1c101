"""Document search jobs: parsing, chunking, quality, the vector index and retrieval.

Recorded preparation output (``prepared_search``) and the index as it stands
(``index_vectors``) are the inputs for chunks and sync; questions carry their
embeddings in the index's vector space.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions import documents
from assetlens.operators import chunks as C
from assetlens.operators import ranking
from assetlens.operators import retrieval as R
from assetlens.operators import stored_clusters
from assetlens.operators.changes import table_changes
from assetlens.operators.embedding import DEFAULT_MODEL, EmbeddingModel, embed_text
from assetlens.operators.parsing import parse_documents as parse
from assetlens.operators.prepare import prepare_search
from assetlens.operators.word_vectors import embed_words
from assetlens.plans.ingest import LIBRARY
from assetlens.session import run_folder
from assetlens.sources import versions
from assetlens.sources.tables import read_table, stream_table
from assetlens.sources.vector_index import IndexDefinition, VectorIndex
from assetlens.streaming import chunk_stream, ingest, library
from assetlens.streaming import index_sync as S

TOP_K = 10
WORD_MODEL = "word-average-v2"


def chunk_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search chunks of the recorded prepared documents (batch form of the chunk stream)."""
    return C.search_chunks(read_table(spark, tables_dir, "prepared_search"))


def search_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream prepared documents into typed chunk rows, dropping chunks that fail the quality rules."""
    run = run_folder(spark, "search_chunks")
    ingest.drain(chunk_stream.write_chunks(stream_table(spark, tables_dir, "prepared_search"), f"{run}/chunks",
                              f"{run}/_checkpoint", f"{run}/_quality", f"{run}/_changes"))
    return spark.read.parquet(f"{run}/chunks").select(*C.CHUNK_COLUMNS)


def chunk_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quality rule, how many chunk candidates passed and how many were dropped."""
    return C.quality_report(C.chunk_candidates(read_table(spark, tables_dir, "prepared_search")))


def index_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes that bring the vector index level with the chunk table."""
    texts = C.chunk_texts(chunk_rows(spark, tables_dir))
    return S.index_changes(texts, read_table(spark, tables_dir, "index_vectors"))


def _adopted_index(spark: SparkSession, tables_dir: str, job: str) -> VectorIndex:
    index = VectorIndex(spark, f"{run_folder(spark, job)}/index")
    definition = IndexDefinition("gold_search_chunks_vs_index", source="search_chunks",
                                 embedding_model=DEFAULT_MODEL.name, mode="TRIGGERED")
    return S.adopt_index(index, read_table(spark, tables_dir, "index_vectors"), definition)


def sync_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index after an on-demand sync: only new or changed chunks are re-embedded."""
    index = _adopted_index(spark, tables_dir, "sync_search_index")
    synced = S.sync_index(index, chunk_rows(spark, tables_dir))
    return synced.select("chunk_id", "chunk_to_embed", "embedding", "embedding_model", "reembedded", "synced_at")


def continuous_index_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the chunk stream to the index batch by batch, then remove chunks the source dropped."""
    index = _adopted_index(spark, tables_dir, "continuous_index_sync")
    start = index.version()
    stream = C.search_chunks(stream_table(spark, tables_dir, "prepared_search"))
    ingest.drain(S.continuous_sync(index, stream, f"{index.root}/_stream_checkpoint"))
    final = S.with_reembedded(S.remove_deleted(index, chunk_rows(spark, tables_dir)), start)
    return final.select("chunk_id", "chunk_to_embed", "embedding", "reembedded")


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_questions").select("question_id", "embedding")


def retrieve_passages(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Exact top-k passages per question by cosine similarity, with source and pages to cite."""
    top = R.exact_top_k(_questions(spark, tables_dir), read_table(spark, tables_dir, "index_vectors"), k)
    return R.with_citations(top, C.chunk_citations(chunk_rows(spark, tables_dir)))


def approximate_retrieval(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-k passages per question from an inverted-file search over k-means clusters."""
    return R.approximate_top_k(_questions(spark, tables_dir), read_table(spark, tables_dir, "index_vectors"), k)


def retrieve_from_clusters(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-k passages per question from vectors stored by cluster, with source and pages to cite."""
    root = run_folder(spark, "retrieve_from_clusters")
    stored_clusters.store_clusters(read_table(spark, tables_dir, "index_vectors"), root)
    top = stored_clusters.search_clusters(_questions(spark, tables_dir), root, k)
    return R.with_citations(top, C.chunk_citations(chunk_rows(spark, tables_dir)))


def embed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vector per distinct chunk text, from the default embedding model."""
    return embed_text(C.chunk_texts(chunk_rows(spark, tables_dir)), "chunk_to_embed", DEFAULT_MODEL)


def create_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index over the chunk table; a second request with other settings returns it untouched."""
    index = VectorIndex(spark, f"{run_folder(spark, 'create_search_index')}/index")
    chunks = chunk_rows(spark, tables_dir)
    S.get_or_create_index(index, chunks, "gold_search_chunks_vs_index", source="search_chunks")
    S.get_or_create_index(index, chunks, "another_name", mode="not-a-mode", source="elsewhere")
    return index.current().select("chunk_id", "chunk_to_embed", "embedding", "embedding_model", "synced_at")


def describe_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the index built over the chunk table, then drop it twice (the second drop is a no-op)."""
    index = VectorIndex(spark, f"{run_folder(spark, 'describe_search_index')}/index")
    S.get_or_create_index(index, chunk_rows(spark, tables_dir), "gold_search_chunks_vs_index", source="search_chunks")
    # The description is one row of index metadata; keep it before the drop changes the log.
    snapshot = index.describe().collect()
    index.drop()
    index.drop()
    try:
        index.describe()
        absent = False
    except LookupError:
        absent = True
    return spark.createDataFrame(snapshot).withColumn("absent_after_drop", F.lit(absent))


def library_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch view of the library PDFs, first version of each path."""
    files = read_table(spark, tables_dir, "doc_files").where(ingest.document_filter(LIBRARY, ".pdf"))
    return ingest.first_versions(files)


def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landed file into a parsed document, with its error status when parsing failed."""
    files = read_table(spark, tables_dir, "doc_files")
    parsed = parse(files, "content", "path")
    return parsed.select(
        "path", "length", "parsed_doc",
        F.try_variant_get(F.try_parse_json("parsed_doc"), "$.error_status.error_code", "string").alias("error_code"),
    )


def parse_library_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each library PDF parsed beside its raw file columns; failures are kept."""
    return parse(library_files(spark, tables_dir), "content", "path", out_col="parsed_content")


def prepare_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library PDFs parsed and cut into positioned passages with stable chunk ids."""
    parsed = parse(library_files(spark, tables_dir), "content", "path")
    return prepare_search(parsed, "parsed_doc", "path").select("path", "modificationTime", "length", "prepared")


def matching_sentence(passage: Column, question: Column) -> Column:
    """The sentence of ``passage`` that shares most words with ``question``, the first of several; NULL if there is none."""
    words = lambda text: F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    sentences = F.filter(F.split(F.trim(passage), r"(?<=[.!?])\s+"), lambda s: F.length(s) > 0)
    asked = F.coalesce(question, F.lit(""))
    return F.array_max(F.transform(sentences, lambda s, i: F.struct(
        F.size(F.array_intersect(words(s), words(asked))).alias("shared"), (-i).alias("place"), s.alias("sentence"))))["sentence"]


def answer_questions_with_sources(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """An extractive answer per question from its best passages, citing sources and pages.

    The answer quotes, from each of the ``k`` best passages in rank order, the
    sentence that shares most words with the question; ``sources`` lists each cited source with its pages. A question
    without passages gets an answer that says so.
    """
    top = retrieve_passages(spark, tables_dir, k)
    texts = chunk_rows(spark, tables_dir).groupBy("chunk_id").agg(F.max("chunk_to_retrieve").alias("passage"))
    cited = top.join(texts, "chunk_id", "left")
    per_q = cited.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "passage", "source_uri", "chunk_pages", "score"))).alias("hits")
    )
    questions = read_table(spark, tables_dir, "search_questions").select("question_id", "question")
    quoted = F.filter(F.transform("hits", lambda h: h.withField("sentence", matching_sentence(h["passage"], F.col("question")))),
                      lambda h: h["sentence"].isNotNull())
    cite = lambda h: F.concat(h["sentence"], F.lit(" ["), F.coalesce(h["source_uri"], F.lit("unknown source")),
                              F.lit(", pages "), F.coalesce(h["chunk_pages"], F.lit("?")), F.lit("]"))
    none = F.array().cast(per_q.schema["hits"].dataType)
    answered = questions.join(per_q, "question_id", "left").withColumn("hits", F.coalesce("hits", none))
    return answered.select(
        "question_id", "question",
        F.when(F.size(quoted) > 0, F.array_join(F.transform(quoted, cite), " "))
        .otherwise(F.lit("No passage in the library answers this question.")).alias("answer"),
        F.transform("hits", lambda h: F.struct(h["rank"].alias("rank"), h["source_uri"].alias("source_uri"),
                                               h["chunk_pages"].alias("pages"), h["score"].alias("score"))).alias("sources"),
    )


def retrieval_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall, reciprocal rank and nDCG of exact retrieval for every question that readers judged."""
    return ranking.retrieval_quality(read_table(spark, tables_dir, "relevance_labels"), retrieve_passages(spark, tables_dir), TOP_K)


def search_library(spark: SparkSession, tables_dir: str, root: str, k: int = TOP_K) -> DataFrame:
    """Index the library files that are new since the last run on ``root``, then find the best passages per question.

    Questions are embedded by their text with the model of the index. Each distinct text is searched once.
    """
    words = read_table(spark, tables_dir, "word_vectors").where(F.col("model") == WORD_MODEL)
    library.index_library(spark, ingest.listed_files(spark, tables_dir, "doc_files.parquet"), root, LIBRARY, words)
    asked = read_table(spark, tables_dir, "search_questions").select("question_id", "question")
    texts = asked.groupBy("question").agg(F.min("question_id").alias("text_id"))
    vectors = embed_words(texts, words, "text_id", "question").withColumnRenamed("text_id", "question_id")
    top = R.exact_top_k(vectors, spark.read.parquet(f"{root}/index").select("chunk_id", "embedding"), k).withColumnRenamed("question_id", "text_id")
    found = top.join(library.citations(spark, root), "chunk_id")
    return asked.join(texts, "question").join(found, "text_id").select("question_id", "rank", "chunk_id", "score", "source_uri", "pages")


def search_landed_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed library PDFs made searchable, and the best passages for every question."""
    return search_library(spark, tables_dir, run_folder(spark, "search_landed_library"))


def choose_embedding_model(spark: SparkSession, tables_dir: str, root: str, k: int = TOP_K) -> DataFrame:
    """Keep one index per embedding model below ``root``, grade each on the readers' judgements, and put the best into service.

    Only new and changed passages are embedded. ``root/in_service`` points to the folder of the chosen index.
    """
    words, chunks = read_table(spark, tables_dir, "word_vectors"), chunk_rows(spark, tables_dir)
    questions, labels = read_table(spark, tables_dir, "search_questions"), read_table(spark, tables_dir, "relevance_labels")
    grades = []
    for name, in words.where("model is not null").select("model").distinct().orderBy("model").collect():  # a few models
        model = EmbeddingModel(name, words=words.where(F.col("model") == name).select("word", "vector"))
        index = S.get_or_create_index(VectorIndex(spark, f"{root}/{quote(name, safe='')}"), chunks, "library_passages", model=model)
        passages = S.sync_index(index, chunks, model).where(F.exists("embedding", lambda x: x != 0))
        top = R.exact_top_k(embed_text(questions.select("question_id", "question"), "question", model), passages, k)
        quality = ranking.retrieval_quality(labels, top, k).where("relevant > 0").agg(
            F.count("*").alias("questions"), *[F.avg(m).alias(f"mean_{m}") for m in ("recall", "reciprocal_rank", "ndcg")]).first()
        grades.append((name, passages.count(), *quality, index.root))
    best = max(grades, key=lambda g: -1.0 if g[5] is None else g[5], default=None)  # the first of equals
    service = f"{root}/in_service"
    if best and getattr(versions.in_service(spark, service), "folder", None) != best[-1]:
        versions.publish(spark, service, best[-1], best[0])
    return spark.createDataFrame([(*g[:-1], g is best) for g in grades],
                                 "embedding_model string, passages long, questions long, mean_recall double, mean_reciprocal_rank double, "
                                 "mean_ndcg double, chosen boolean")


def switch_embedding_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the search index answers readers' questions under each embedding model, and which one is put into service."""
    return choose_embedding_model(spark, tables_dir, run_folder(spark, "switch_embedding_model"))


def index_revisions(files: DataFrame, root: str) -> DataFrame:
    """Index the latest readable version of every file, and report what it changed against the first.

    ``files`` has every version of each ``path``. Versions that cannot be parsed stay in ``root/parsed`` with their error and
    leave the index as it was. Passages that a revision leaves alone keep their vectors.
    """
    spark = files.sparkSession
    parsed = versions.stored_in(parse(files, "content", "path").drop("content"), versions.new_folder(f"{root}/parsed"))
    parsed = parsed.withColumn("ok", documents.parse_succeeded(documents.parsed(F.col("parsed_doc"))))
    paths = parsed.groupBy("path").agg(
        F.count("*").alias("versions"), F.count_if(~F.col("ok")).alias("failed_versions"),
        F.min(F.when(F.col("ok"), F.col("modificationTime"))).alias("first"), F.max(F.when(F.col("ok"), F.col("modificationTime"))).alias("latest"))

    def passages(version: str) -> DataFrame:
        kept = parsed.where("ok").join(paths.select("path", F.col(version).alias("modificationTime")), ["path", "modificationTime"], "left_semi")
        chunks = C.expect_or_drop(C.chunk_candidates(prepare_search(kept)), C.CHUNK_RULES)
        texts = chunks.groupBy(F.col("file_metadata.path").alias("path"), "chunk_id").agg(F.min("chunk_to_embed").alias("chunk_to_embed"))
        return versions.stored_in(texts, versions.new_folder(f"{root}/{version}"))

    first, latest = passages("first"), passages("latest")
    index = VectorIndex(spark, f"{root}/index")
    S.get_or_create_index(index, first, "library_passages")
    S.sync_index(index, latest)
    changes = table_changes(first, latest, ["path", "chunk_id"]).groupBy("path").agg(
        *[F.count_if(F.col("change_type") == kind).alias(name) for kind, name in (("insert", "added"), ("delete", "removed"), ("update", "changed"))])
    counts = paths.drop("first", "latest").join(latest.groupBy("path").agg(F.count("*").alias("passages")), "path", "left").join(changes, "path", "left")
    return counts.fillna(0).select("path", "versions", "failed_versions", "passages", "added", "removed", "changed")


def reindex_revised_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What edits of library files changed in the search index, per file."""
    files = read_table(spark, tables_dir, "doc_files").where(ingest.document_filter(LIBRARY, ".pdf", empty=True))
    return index_revisions(files, run_folder(spark, "reindex_revised_files"))
