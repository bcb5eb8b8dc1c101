"""Raw input tables: declared schemas and readers.

Every operational input lands as Parquet in a folder, one ``<name>.parquet``
entry per table. Streams need a declared schema, so each raw table's schema is
written out here rather than inferred at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampType()
I, L, DBL = T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACILITIES = _schema(
    ("facility_id", S), ("facility_name", S), ("city", S), ("state_province", S),
    ("country", S), ("region", S), ("facility_type", S), ("square_footage", I),
    ("employee_count", I), ("opened_date", D),
)

EQUIPMENT_INVENTORY = _schema(
    ("asset_id", S), ("model_number", S), ("equipment_type", S), ("equipment_type_code", S),
    ("manufacturer", S), ("facility_id", S), ("serial_number", S), ("purchase_date", D),
    ("purchase_price_usd", DBL), ("warranty_expiration", D), ("operational_status", S),
    ("voltage_rating", S), ("ip_rating", S), ("last_inspection_date", D),
    ("next_inspection_due", D), ("install_location", S), ("exported_at", TS),
)

WORK_ORDERS = _schema(
    ("work_order_id", S), ("asset_id", S), ("work_order_type", S), ("priority", S),
    ("status", S), ("created_at", TS), ("scheduled_date", D), ("completed_date", D),
    ("technician_name", S), ("description", S), ("labor_hours", DBL),
    ("parts_cost_usd", DBL), ("downtime_hours", DBL),
)

# Contracts as exported: dates are still text.
RAW_CONTRACTS = _schema(
    ("contract_id", S), ("manufacturer", S), ("contract_type", S), ("start_date", S),
    ("end_date", S), ("annual_value_usd", DBL), ("sla_response_hours", I),
    ("primary_contact", S), ("contact_email", S),
)

# Contracts after loading: typed dates and a stored status.
CONTRACTS = _schema(
    ("contract_id", S), ("manufacturer", S), ("contract_type", S), ("start_date", D),
    ("end_date", D), ("annual_value_usd", DBL), ("sla_response_hours", I),
    ("contract_status", S), ("primary_contact", S), ("contact_email", S),
)

# A listing of landed files, the shape Spark's binaryFile source produces.
FILE_LISTING = _schema(("path", S), ("modificationTime", TS), ("length", L), ("content", T.BinaryType()))

PARSED_REPORTS = _schema(("file_path", S), ("file_size_bytes", L), ("ingested_at", TS), ("parsed_doc", S))

MODEL_REPLIES = _schema(("reply_id", L), ("file_path", S), ("field_set", S), ("replied_at", TS), ("reply", S))

PREPARED_SEARCH = _schema(("path", S), ("modificationTime", TS), ("length", L), ("prepared", S))

VECTOR = T.ArrayType(T.FloatType(), True)

INDEX_VECTORS = _schema(
    ("chunk_id", S), ("chunk_to_embed", S), ("embedding", VECTOR), ("embedding_model", S), ("synced_at", TS),
)

SEARCH_QUESTIONS = _schema(("question_id", L), ("asked_at", TS), ("question", S), ("embedding", VECTOR))

SCHEMAS: dict[str, T.StructType] = {
    "facilities": FACILITIES,
    "equipment_inventory": EQUIPMENT_INVENTORY,
    "work_orders": WORK_ORDERS,
    "manufacturer_contracts": RAW_CONTRACTS,
    "doc_files": FILE_LISTING,
    "parsed_reports": PARSED_REPORTS,
    "model_replies": MODEL_REPLIES,
    "prepared_search": PREPARED_SEARCH,
    "index_vectors": INDEX_VECTORS,
    "search_questions": SEARCH_QUESTIONS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def watched(folder: str, name: str) -> str:
    """The path of a streamed file or folder: as a pattern, since a stream takes a plain path for a folder."""
    return f"{folder.rstrip('/')}/{{{name}}}"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Stream one table of ``tables_dir``, stored as a single file or as a folder of part files.

    Files that are added to the folder later are picked up by later micro-batches.
    """
    schema = schema or SCHEMAS[name]
    return spark.readStream.schema(schema).parquet(watched(tables_dir, f"{name}.parquet"))
