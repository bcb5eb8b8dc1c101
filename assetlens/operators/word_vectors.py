"""Text embeddings as the mean vector of a text's words, by a join with a table of word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"


def width(words: DataFrame) -> int:
    """Length of the vectors of ``words``."""
    return words.select(F.max(F.size("vector"))).first()[0] or 0


def embed_words(texts: DataFrame, words: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``embedding`` for every text of ``texts`` with a word that ``words`` (``word``, ``vector``) knows.

    Texts are lower-cased and split into runs of letters and digits. The embedding is the mean over all their known
    words, repeats counted. ``key`` identifies a text: rows that repeat it must repeat the text.
    """
    counted = (texts.select(key, F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))).alias("word"))
               .groupBy(key, "word").agg(F.count("*").alias("n")))
    weighted = [F.sum(F.get("vector", F.lit(i)).cast("double") * F.col("n")) / F.sum("n") for i in range(width(words))]
    return counted.join(words.select("word", "vector"), "word").groupBy(key).agg(F.array(*weighted).cast("array<float>").alias("embedding"))
