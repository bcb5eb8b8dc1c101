"""Text embedding with a selectable model.

A model is a Column expression (evaluated in the JVM, like the default
hashed embedding), a table of word vectors to join with, or a batch callable from
texts to vectors, which runs in an Arrow-batched iterator UDF so each Python worker
loads the model once and sees whole batches. Concurrency against an external model is bounded by the number
of partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.functions.vectors import HASHED_DIM, hashed_embedding
from assetlens.operators.word_vectors import embed_words, width

VECTOR = T.ArrayType(T.FloatType())


@dataclass(frozen=True)
class EmbeddingModel:
    name: str
    column: Callable[[Column], Column] | None = None
    batch: Callable[[list[str]], list[list[float]]] | None = None
    words: DataFrame | None = None  # word, vector: a text's vector is the mean over its known words, zeros if there are none

    def embed(self, text: Column) -> Column:
        if self.column is not None:
            return self.column(text)
        if self.batch is None:
            raise ValueError(f"embedding model {self.name!r} has neither a column nor a batch function")
        fn = self.batch

        @F.pandas_udf(VECTOR)
        def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                vectors = fn([t if isinstance(t, str) else "" for t in texts.tolist()])
                yield pd.Series([list(map(float, v)) if v is not None else None for v in vectors], dtype=object)

        return _embed(text)


DEFAULT_MODEL = EmbeddingModel(f"hashed-bow-{HASHED_DIM}", column=hashed_embedding)


def embed_text(df: DataFrame, text_col: str = "chunk_to_embed", model: EmbeddingModel = DEFAULT_MODEL,
               out_col: str = "embedding", dedupe: bool | None = None) -> DataFrame:
    """Add one vector per row of ``text_col`` and the name of the model that made it.

    With ``dedupe`` (the default for Python batch models, and always so with word vectors), each distinct text
    is embedded once and rows take their vector back through a join on a hash
    of the text, so copies of a document cost one model call. Built-in column
    models embed row by row, since that needs no shuffle.
    """
    dedupe = model.words is not None or (model.batch is not None if dedupe is None else dedupe)
    if not dedupe:
        return df.withColumns({out_col: model.embed(F.col(text_col)), "embedding_model": F.lit(model.name)})
    keyed = df.withColumn("_text_key", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    distinct = keyed.groupBy("_text_key").agg(F.first(text_col, ignorenulls=True).alias("_text"))
    if model.words is None:
        vectors = distinct.select("_text_key", model.embed(F.col("_text")).alias(out_col))
    else:
        vectors = embed_words(distinct, model.words, "_text_key", "_text").withColumnRenamed("embedding", out_col)
    out = keyed.join(vectors, "_text_key", "left").drop("_text_key").withColumn("embedding_model", F.lit(model.name))
    if model.words is not None:
        out = out.withColumn(out_col, F.coalesce(out_col, F.array_repeat(F.lit(0.0).cast("float"), width(model.words))))
    return out
