"""Keeping a vector index level with its source chunks.

* :func:`get_or_create_index` builds an index over a chunk table, or returns
  an existing one untouched, even when the request differs.
* :func:`sync_index` is the on-demand sync: one comparison of source texts with the
  index gives the chunks to embed and those to remove. Without any, nothing is
  embedded or published, so a sync may run again at any time.
* :func:`continuous_sync` applies each micro-batch of a chunk stream. A chunk already
  indexed with the same text is left as it is, which makes a repeated batch harmless. Once the
  stream is drained, :func:`remove_deleted` removes chunks the source no longer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assetlens.operators.changes import table_changes
from assetlens.operators.chunks import chunk_texts
from assetlens.operators.embedding import DEFAULT_MODEL, EmbeddingModel, embed_text
from assetlens.sources.vector_index import IndexDefinition, VectorIndex, check_mode


def index_changes(source_texts: DataFrame, index_rows: DataFrame) -> DataFrame:
    """``chunk_id, change_type, chunk_to_embed``: what a sync must insert, update or delete.

    ``source_texts`` holds one text per chunk id; texts compare exactly.
    """
    old = index_rows.select("chunk_id", "chunk_to_embed")
    return table_changes(old, source_texts.select("chunk_id", "chunk_to_embed"), "chunk_id").select(
        "chunk_id", "change_type", "chunk_to_embed"
    )


def embed_rows(texts: DataFrame, model: EmbeddingModel) -> DataFrame:
    return embed_text(texts, "chunk_to_embed", model).withColumn("synced_at", F.current_timestamp())


def adopt_index(index: VectorIndex, rows: DataFrame, definition: IndexDefinition) -> VectorIndex:
    """Take an existing embedding table (``chunk_id, chunk_to_embed, embedding, embedding_model,
    synced_at``) as the first version of ``index``, unless the index already exists."""
    if not index.exists():
        index.replace(rows, definition)
    return index


def get_or_create_index(index: VectorIndex, source_chunks: DataFrame, name: str, key: str = "chunk_id",
                        text_column: str = "chunk_to_embed", model: EmbeddingModel = DEFAULT_MODEL,
                        mode: str = "TRIGGERED", source: str = "") -> VectorIndex:
    """Build the index over ``source_chunks``, or return the existing index untouched.

    An existing index wins even when this request names another model or an
    invalid mode; a new index validates ``mode`` (``TRIGGERED`` or
    ``CONTINUOUS``, any case) and raises ``ValueError`` otherwise.
    """
    if index.exists():
        return index
    definition = IndexDefinition(name, key, text_column, model.name, check_mode(mode), source)
    texts = chunk_texts(source_chunks.select(F.col(key).alias("chunk_id"), F.col(text_column).alias("chunk_to_embed")))
    index.replace(embed_rows(texts, model), definition)
    return index


def with_reembedded(state: DataFrame, since_version: int) -> DataFrame:
    """Mark rows embedded by versions after ``since_version`` as re-embedded."""
    return state.withColumn("reembedded", F.col("_embedded_version") > F.lit(since_version)).drop("_embedded_version")


def _check_model(index: VectorIndex, model: EmbeddingModel) -> None:
    """Refuse a model other than the index's: its vectors cannot be compared. An adopted index that names no model takes any."""
    own = index.definition().embedding_model
    if own not in ("", model.name):
        raise ValueError(f"the index is embedded with {own!r}, not {model.name!r}: build a new index to change the model")


def _embedded(changes: DataFrame, model: EmbeddingModel) -> DataFrame:
    """The rows to add or replace with their vectors, and the keys to remove."""
    return embed_rows(changes.where("change_type != 'delete'"), model).unionByName(
        changes.where("change_type = 'delete'"), allowMissingColumns=True)


def sync_index(index: VectorIndex, source_chunks: DataFrame, model: EmbeddingModel = DEFAULT_MODEL) -> DataFrame:
    """On-demand sync; returns the index afterwards, ``reembedded`` marking this sync's embeddings."""
    _check_model(index, model)
    start = index.version()
    index.apply(_embedded(index_changes(chunk_texts(source_chunks), index.current()), model))
    return with_reembedded(index.current(), start)


def continuous_sync(index: VectorIndex, chunk_stream: DataFrame, checkpoint: str,
                    model: EmbeddingModel = DEFAULT_MODEL, available_now: bool = True) -> StreamingQuery:
    """Add every micro-batch of ``chunk_stream`` to ``index``; a restarted query goes on after the last applied batch."""
    _check_model(index, model)

    def apply(batch: DataFrame, batch_id: int) -> None:
        texts = chunk_texts(batch)
        indexed = index.current().join(texts.select("chunk_id"), "chunk_id", "left_semi")
        index.apply(_embedded(index_changes(texts, indexed), model))

    writer = chunk_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def remove_deleted(index: VectorIndex, source_chunks: DataFrame) -> DataFrame:
    """After the source has been seen whole: remove indexed chunks that it no longer has."""
    gone = index.current().join(source_chunks.select("chunk_id"), "chunk_id", "left_anti")
    index.apply(gone.drop("_embedded_version").withColumn("change_type", F.lit("delete")))
    return index.current()
