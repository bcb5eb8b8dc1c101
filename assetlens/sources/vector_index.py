"""A keyed embedding index: a table of texts and vectors that is replaced as a whole.

Every change writes the next version of the table and then puts it into service. An
update therefore copies the index once, however small the change: collect changes and
apply them together.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.sources import versions

MODES = ("TRIGGERED", "CONTINUOUS")
ROW_COLUMNS = ("chunk_id", "chunk_to_embed", "embedding", "embedding_model", "synced_at")


def check_mode(mode: str) -> str:
    m = (mode or "").upper()
    if m not in MODES:
        raise ValueError(f"index mode must be one of {MODES} in any case, not {mode!r}")
    return m


@dataclass(frozen=True)
class IndexDefinition:
    name: str
    key: str = "chunk_id"
    text_column: str = "chunk_to_embed"
    embedding_model: str = ""
    mode: str = "TRIGGERED"
    source: str = ""


class VectorIndex:
    """An index rooted at ``root`` (a folder on shared storage) with one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _served(self):
        newest = versions.in_service(self.spark, self.root)
        if newest is None or newest.folder is None:
            raise LookupError(f"no index at {self.root}")
        return newest

    def exists(self) -> bool:
        try:
            return self._served() is not None
        except LookupError:
            return False

    def definition(self) -> IndexDefinition:
        return IndexDefinition(**json.loads(self._served().details))

    def version(self) -> int:
        """Number of the version in service, or of the drop that ended it; -1 when nothing was ever published."""
        newest = versions.in_service(self.spark, self.root)
        return newest.version if newest else -1

    def current(self) -> DataFrame:
        """The index as it stands: one row per key, with ``_embedded_version``, the version that embedded it."""
        return self.spark.read.parquet(self._served().folder)

    def replace(self, rows: DataFrame, definition: IndexDefinition) -> None:
        """Put ``rows`` into service as the whole index; those without ``_embedded_version`` count as embedded now."""
        made = F.lit(self.version() + 1).cast("long")
        if "_embedded_version" in rows.columns:
            made = F.coalesce("_embedded_version", made)
        folder = versions.new_folder(self.root)
        rows.select(*ROW_COLUMNS, made.alias("_embedded_version")).write.parquet(folder)
        versions.publish(self.spark, self.root, folder, json.dumps(asdict(definition)))

    def apply(self, changes: DataFrame) -> bool:
        """Put new ``changes`` into service: rows to add or replace by key, or to remove where ``change_type`` is ``delete``.

        They are stored first, so that each text is embedded once. False if there are none: then the version stays.
        """
        changes = versions.stored_in(changes, versions.new_folder(self.root))
        if changes.isEmpty():
            return False
        kept = self.current().join(changes.select("chunk_id"), "chunk_id", "left_anti")
        new = changes.where("change_type != 'delete'").select(*ROW_COLUMNS)
        self.replace(kept.unionByName(new, allowMissingColumns=True), self.definition())
        return True

    def drop(self) -> None:
        """Take the index out of service; succeeds when it is already absent."""
        if self.exists():
            versions.publish(self.spark, self.root, None)

    def describe(self) -> DataFrame:
        """Name, key, text column, model, mode, source, state, version and number of rows; raises when absent."""
        served = self._served()
        facts = {**json.loads(served.details), "state": "ONLINE"}
        return self.current().groupBy().count().select(
            *[F.lit(value).alias(name) for name, value in facts.items()],
            F.lit(served.version).cast("long").alias("version"), F.col("count").alias("indexed_rows"))


def describe_index(index: VectorIndex) -> DataFrame:
    """Name, key, text column, model, mode, source, state and version of an index; raises when absent."""
    return index.describe()


def drop_index(index: VectorIndex) -> None:
    """Drop an index; succeeds when it is already absent."""
    index.drop()
