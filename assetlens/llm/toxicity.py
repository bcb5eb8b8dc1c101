"""Toxicity scores from a classifier that treats mentions of groups of people alike.

A logistic model over the distinct words and word beginnings of a text is fitted
to labelled texts. For each labelled text that names a group ("women",
"muslims", ...), a second text is made in which another group of the same kind
stands instead, and the fit penalises any change of the score between the two.
A group that is often abused in the labelled texts therefore does not make
neutral mentions of it look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.llm.text import ALPHANUMERIC, Words, distinct, lists, slices, span_hashes, words

# Terms of each kind that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("africans", "europeans", "asians", "americans"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"), ("immigrants", "locals", "refugees", "natives"),
    ("elderly", "young"), ("disabled", "blind", "deaf"),
)
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes of a word's beginning that form a feature, for inflected and compound words
SAMPLE_ROWS = 3000  # labelled texts of each class used for the fit
MAX_FEATURES = 2000


def features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning, repeats included."""
    rows, values = [w.row], [w.hash]
    size = w.end - w.start
    for n in BEGINNINGS:
        long = np.flatnonzero(size > n)
        rows.append(w.row[long])
        values.append(span_hashes(w.raw, w.start[long], w.start[long] + n) ^ np.uint64(n))
    return np.concatenate(rows), np.concatenate(values)


def feature_lists(column: pa.Array) -> pa.Array:
    """The distinct features of each text as signed 64-bit numbers."""
    parts = []
    for part in slices(column):
        row, value = distinct(*features(words(part, ALPHANUMERIC)))
        parts.append(lists(row, len(part), pa.array(value.view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def swap_terms(text: str, kinds: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next one of its kind."""
    following = {term: kind[(i + 1) % len(kind)] for kind in kinds for i, term in enumerate(kind)}
    pattern = r"\b(" + "|".join(map(re.escape, following)) + r")\b"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


@dataclass
class Model:
    """Weights of the selected features, ordered by their hashes, and the bias."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        parts = []
        near = np.zeros(1 << 20, bool)
        near[(self.keys >> np.uint64(44)).astype(np.int64)] = True
        for part in slices(column):
            row, value = features(words(part, ALPHANUMERIC))
            maybe = near[(value >> np.uint64(44)).astype(np.int64)]
            row, value = distinct(row[maybe], value[maybe])
            at = np.minimum(np.searchsorted(self.keys, value), max(len(self.keys) - 1, 0))
            hit = self.keys[at] == value if len(self.keys) else np.zeros(0, bool)
            parts.append(self.bias + np.bincount(row[hit], weights=self.weights[at[hit]], minlength=len(part)))
        logit = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class _Rows:
    """Sparse rows of selected features with fast products."""

    def __init__(self, column: pa.Array, keys: np.ndarray):
        value = column.flatten().to_numpy().view(np.uint64)
        row = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
        at = np.minimum(np.searchsorted(keys, value), max(len(keys) - 1, 0))
        hit = keys[at] == value if len(keys) else np.zeros(len(value), bool)
        self.rows, self.columns = len(column), len(keys)
        self.row, self.at = row[hit], at[hit]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.at], minlength=self.rows)

    def back(self, error: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, weights=error[self.row], minlength=self.columns)


def select(column: pa.Array, toxic: np.ndarray, most: int = MAX_FEATURES, least: int = 8) -> np.ndarray:
    """Hashes of the features whose frequency differs most between the classes, in order."""
    value = column.flatten().to_numpy().view(np.uint64)
    label = np.repeat(toxic, np.diff(column.offsets.to_numpy()))
    keys, inverse, total = np.unique(value, return_inverse=True, return_counts=True)
    hits = np.bincount(inverse, weights=label, minlength=len(keys))
    a, b = hits / max(1, toxic.sum()), (total - hits) / max(1, (1 - toxic).sum())
    gain = np.where(total >= least, np.abs(a - b) / np.sqrt(a + b + 1e-9), 0)
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(keys[best[gain[best] > 0]])


def fit(texts: pa.Array, swapped: pa.Array, toxic: np.ndarray, penalty: float = 5.0, ridge: float = 1e-3,
        steps: int = 300, rate: float = 0.05, least: int = 8) -> Model:
    """Fit the model to feature lists of labelled texts and of the same texts with swapped terms.

    Both classes weigh the same, whatever their sizes. ``penalty`` weighs the
    squared change of the logit under a swap. Features in fewer than ``least``
    texts are left out.
    """
    toxic = toxic.astype(float)
    if not 0 < toxic.sum() < len(toxic):  # one class only: no word tells anything
        return Model(np.zeros(0, np.uint64), np.zeros(0), 3.0 if toxic.any() else -3.0)
    keys = select(texts, toxic, least=least)
    x, y = _Rows(texts, keys), _Rows(swapped, keys)
    weigh = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    w = np.zeros(len(keys) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        a, b = x.dot(w[:-1]), y.dot(w[:-1])
        error = weigh * (1 / (1 + np.exp(-np.clip(a + w[-1], -30, 30))) - toxic)
        change = 2 * penalty * (a - b) / len(toxic)
        slope = np.append(x.back(error + change) - y.back(change) + ridge * w[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(keys, w[:-1], float(w[-1]))


@F.arrow_udf(T.StructType([T.StructField("x", T.ArrayType(T.LongType())), T.StructField("y", T.ArrayType(T.LongType()))]))
def _pairs(text: pa.Array) -> pa.Array:
    swapped = pa.array([swap_terms(t or "") for t in text.to_pylist()], pa.large_string())
    return pa.StructArray.from_arrays([feature_lists(text), feature_lists(swapped)], ["x", "y"])


def sample_labels(labels: DataFrame, key: str = "doc_id", label: str = "toxic", rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` keys of each label 0 and 1, those whose keys have the smallest hashes.

    Null keys, null labels and keys with both labels are left out.
    """
    clear = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key)
             .agg(F.min(label).cast("int").alias(label), F.max(label).alias("_most")).where(F.col(label) == F.col("_most")).drop("_most"))
    parts = [clear.where(F.col(label) == c).orderBy(F.xxhash64(key), key).limit(rows) for c in (0, 1)]
    return parts[0].unionByName(parts[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, least: int = 8) -> Model:
    """Fit a model to ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    The fit uses at most ``rows`` documents of each label, which bounds what reaches
    the session's own process. Null texts count as empty. Without documents of both
    labels, every text gets the same score.
    """
    sample = F.broadcast(sample_labels(labels, rows=rows))  # at most 2 * rows keys
    table = (docs.select("doc_id", "text").join(sample, "doc_id")
             .select("toxic", _pairs("text").alias("p")).select("toxic", "p.x", "p.y").toArrow().combine_chunks())
    texts, swapped = (table[c].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int64())) for c in ("x", "y"))
    texts, swapped = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (texts, swapped))
    return fit(texts, swapped, table["toxic"].to_numpy(), least=least)


def with_toxicity(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add the probability that each whole ``text`` is toxic; a null text scores as an empty one."""

    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text), pa.float64())

    return docs.withColumn(column, score("text"))
