"""Typed field extraction from parsed reports.

The pipeline is: compose a prompt per silver row, obtain a model reply (either
by calling a model or by replaying recorded replies), decode the reply against a
field schema, and attach the fields to the silver row. Decoding never drops a
row: a reply that is not one JSON object leaves every field NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.functions.documents import has_items
from assetlens.functions.json import decode_fields

S, DBL = T.StringType(), T.DoubleType()

# The fourteen equipment fields and their types.
EQUIPMENT_FIELDS = T.StructType([
    T.StructField("equipment_name", S), T.StructField("model_number", S),
    T.StructField("manufacturer", S), T.StructField("equipment_type", S),
    T.StructField("certification_id", S), T.StructField("certification_status", S),
    T.StructField("safety_rating", S), T.StructField("material_type", S),
    T.StructField("weight_kg", DBL), T.StructField("voltage_rating", S),
    T.StructField("ip_rating", S), T.StructField("operating_temp_min_c", DBL),
    T.StructField("operating_temp_max_c", DBL), T.StructField("compliance_standards", S),
])

# The component variant's four fields, all text.
COMPONENT_FIELDS = T.StructType([
    T.StructField("model_number", S), T.StructField("rated_voltage", S),
    T.StructField("rated_watts", S), T.StructField("components", S),
])

# Example values shown to the model for the component variant.
COMPONENT_EXAMPLES = {
    "model_number": "e.g. PLC-1234-A1",
    "rated_voltage": "e.g. 480V AC",
    "rated_watts": "e.g. 1500 W",
    "components": "e.g. contactor, relay board",
}

MAX_PROMPT_CHARS = 8000

CATALOG_CARRIED = ("file_path", "file_name", "document_text", "num_pages", "num_tables", "num_figures")


def _first_chars(text: Column, max_chars: int | None) -> Column:
    whole = F.coalesce(text, F.lit(""))
    return whole if max_chars is None else F.left(whole, F.lit(max_chars))


def extraction_prompt(text: Column, fields: T.StructType, examples: dict | None = None,
                      max_chars: int | None = None) -> Column:
    """Instruction, the field list (with optional examples), then the text or its first ``max_chars`` characters."""
    lines = []
    for f in fields.fields:
        kind = "number" if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else "text"
        hint = f" ({examples[f.name]})" if examples and f.name in examples else ""
        lines.append(f"- {f.name}: {kind}{hint}")
    head = (
        "Extract the following fields from the certification report below. "
        "Answer with one JSON object using exactly these keys; use null when a value is absent.\n"
        + "\n".join(lines)
        + "\n\nReport:\n"
    )
    return F.concat(F.lit(head), _first_chars(text, max_chars))


def extraction_prompts(silver: DataFrame, fields: T.StructType = EQUIPMENT_FIELDS,
                       max_chars: int | None = MAX_PROMPT_CHARS, examples: dict | None = None) -> DataFrame:
    """One prompt per silver row, with the number of document characters it carries; no limit if ``max_chars`` is None."""
    text = F.col("document_text")
    return silver.select(
        "file_path",
        extraction_prompt(text, fields, examples, max_chars).alias("prompt"),
        F.length(_first_chars(text, max_chars)).cast("int").alias("document_chars"),
    )


def latest_replies(replies: DataFrame, field_set: str) -> DataFrame:
    """A file's reply: its latest one for ``field_set``, ties broken by the greatest ``reply_id``.

    One aggregate, partial before its shuffle; no window over the whole reply log.
    """
    return (
        replies.where(F.col("field_set") == field_set)
        .groupBy("file_path")
        .agg(F.max_by("reply", F.struct("replied_at", "reply_id")).alias("reply"))
    )


def decode_replies(replies: DataFrame, fields: T.StructType = EQUIPMENT_FIELDS, field_set: str = "equipment") -> DataFrame:
    """Every recorded reply of one field set, decoded into typed columns."""
    return replies.where(F.col("field_set") == field_set).select(
        "reply_id", "file_path", *decode_fields(F.col("reply"), fields)
    )


def reply_decode_failures(replies: DataFrame, fields: T.StructType = EQUIPMENT_FIELDS,
                          field_set: str = "equipment") -> DataFrame:
    """Replies whose decoded fields are all NULL: silent extraction failures made visible."""
    decoded = replies.where(F.col("field_set") == field_set).select(
        "reply_id", "file_path", "replied_at", "reply", *decode_fields(F.col("reply"), fields)
    )
    any_set = F.lit(False)
    for f in fields.fields:
        any_set = any_set | F.col(f.name).isNotNull()
    return decoded.where(~any_set).select("reply_id", "file_path", "replied_at", "reply")


MODEL_RETRIES = 3


def call_with_retries(model: Callable[[list[str]], list[str | None]], prompts: list[str],
                      retries: int = MODEL_RETRIES) -> list[str | None]:
    """Replies for ``prompts``: the batch call is tried ``retries`` times, then each prompt once alone.

    A prompt whose own call still fails gets NULL, so one bad document never
    fails the job.
    """
    for _ in range(max(1, retries)):
        try:
            replies = list(model(prompts))
            if len(replies) == len(prompts):
                return replies
        except Exception:
            pass
    out: list[str | None] = []
    for p in prompts:
        try:
            one = list(model([p]))
            out.append(one[0] if one else None)
        except Exception:
            out.append(None)
    return out


def model_call(model: Callable[[list[str]], list[str | None]], retries: int = MODEL_RETRIES):
    """Wrap a batch model callable (prompts in, replies out) as a vectorized UDF.

    The UDF is non-deterministic so the optimizer never duplicates the call;
    the caller must still materialize the result before reading it twice.
    Concurrency against the model is bounded by the number of partitions.
    """

    @F.pandas_udf(S)
    def _ask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for prompts in batches:
            texts = [p if isinstance(p, str) else "" for p in prompts.tolist()]
            yield pd.Series(call_with_retries(model, texts, retries), dtype=object)

    return _ask.asNondeterministic()


def has_text(text: Column) -> Column:
    """Rows worth a model call: the document text is not NULL (empty text still goes)."""
    return text.isNotNull()


def ask_model(silver: DataFrame, model: Callable[[list[str]], list[str | None]],
              fields: T.StructType = EQUIPMENT_FIELDS, max_chars: int | None = None,
              examples: dict | None = None) -> DataFrame:
    """One model call per silver row with text, as ``file_path, reply``.

    The result must be written (or checkpointed) before it feeds several
    views, so each row is sent to the model once.
    """
    prompts = extraction_prompts(silver.where(has_text(F.col("document_text"))), fields, max_chars, examples)
    return prompts.select("file_path", model_call(model)(F.col("prompt")).alias("reply"))


def _label_value(text: Column, label: str) -> Column:
    """Value cell right of a label cell in a report's HTML table; NULL when missing."""
    pattern = r"<td>" + label.replace("(", r"\(").replace(")", r"\)") + r"</td><td>([^<]*)</td>"
    v = F.regexp_extract(text, pattern, 1)
    return F.when(v != "", v)


def _number(text: Column) -> Column:
    v = F.regexp_extract(text, r"(-?[0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(v != "", v.cast("double"))


def rule_based_reply(text: Column) -> Column:
    """Offline stand-in for a text model: read labelled fields from the report's tables.

    Runs as built-in regular expressions over the same text a model
    would see, and answers with the same JSON shape, so it feeds the same
    decoder. Useful when no model endpoint is reachable.
    """
    temp = _label_value(text, "Operating Temp Range")
    temp_min = F.regexp_extract(temp, r"^(-?[0-9.]+)", 1)
    temp_max = F.regexp_extract(temp, r"to (-?[0-9.]+)", 1)
    fields = F.struct(
        _label_value(text, "Equipment").alias("equipment_name"),
        _label_value(text, "Model Number").alias("model_number"),
        _label_value(text, "Manufacturer").alias("manufacturer"),
        _label_value(text, "Equipment Type").alias("equipment_type"),
        _label_value(text, "Certification ID").alias("certification_id"),
        _label_value(text, "Certification Status").alias("certification_status"),
        _label_value(text, "Safety Standard").alias("safety_rating"),
        _label_value(text, "Material (Primary)").alias("material_type"),
        _number(_label_value(text, "Weight")).alias("weight_kg"),
        _label_value(text, "Voltage Rating").alias("voltage_rating"),
        _label_value(text, "IP Rating").alias("ip_rating"),
        F.when(temp_min != "", temp_min.cast("double")).alias("operating_temp_min_c"),
        F.when(temp_max != "", temp_max.cast("double")).alias("operating_temp_max_c"),
        _label_value(text, "Compliance Standards").alias("compliance_standards"),
    )
    return F.to_json(fields, {"ignoreNullFields": "false"})


def extract_with_rules(silver: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Replies from the rule-based stand-in, one per silver row."""
    text = _first_chars(F.col("document_text"), max_chars)
    return silver.select("file_path", rule_based_reply(text).alias("reply"))


def with_fields(silver: DataFrame, replies: DataFrame, fields: T.StructType) -> DataFrame:
    """Attach decoded fields to each silver row; ``replies`` holds one reply per ``file_path``."""
    joined = silver.join(replies.select("file_path", "reply"), "file_path", "left")
    return joined.select(*CATALOG_CARRIED, *decode_fields(F.col("reply"), fields), "_ingested_at", "_parsed_at")


def equipment_catalog(silver: DataFrame, replies: DataFrame) -> DataFrame:
    """Gold catalog: each silver row with the fourteen equipment fields.

    ``replies`` is the recorded reply log (``field_set`` 'equipment' is used)
    or any DataFrame of one ``reply`` per ``file_path``.
    """
    if "field_set" in replies.columns:
        replies = latest_replies(replies, "equipment")
    return with_fields(silver, replies, EQUIPMENT_FIELDS)


def component_catalog(silver: DataFrame, replies: DataFrame) -> DataFrame:
    """Variant catalog with model number, rated voltage, rated watts and components."""
    if "field_set" in replies.columns:
        replies = latest_replies(replies, "component")
    return with_fields(silver, replies, COMPONENT_FIELDS)


def model_query(df: DataFrame, prompt_col: str, model: Callable[[list[str]], list[str | None]],
                out_col: str = "reply") -> DataFrame:
    """One model call per row of ``prompt_col``, as a new text column (NULL when the call fails)."""
    return df.withColumn(out_col, model_call(model)(F.col(prompt_col)))


def _element_rows(silver: DataFrame, array_col: str, index_col: str, value_col: str) -> DataFrame:
    return silver.where(has_items(F.col(array_col))).select(
        "file_path", "file_name", "_parsed_at",
        F.posexplode(array_col).alias(index_col, value_col),
    )


def with_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join to every catalog row of the same file for its equipment name, model and manufacturer."""
    names = catalog.select("file_path", "equipment_name", "model_number", "manufacturer")
    return rows.join(names, "file_path", "left")


def table_specifications(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per table of a parsed report, with the catalog's name, model and manufacturer."""
    rows = _element_rows(silver, "table_contents", "table_index", "table_html")
    return with_catalog(rows, catalog).select(
        "file_path", "file_name", F.col("table_index").cast("int"), "table_html",
        "equipment_name", "model_number", "manufacturer", "_parsed_at",
    )


def figure_descriptions(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per figure of a parsed report (NULL descriptions included), with catalog names."""
    rows = _element_rows(silver, "figure_descriptions", "figure_index", "figure_description")
    return with_catalog(rows, catalog).select(
        "file_path", "file_name", F.col("figure_index").cast("int"), "figure_description",
        "equipment_name", "model_number", "manufacturer", "_parsed_at",
    )


def extract_new_files(silver: DataFrame, replies_path: str, model: Callable[[list[str]], list[str | None]],
                      field_set: str = "equipment", fields: T.StructType = EQUIPMENT_FIELDS,
                      max_chars: int | None = None, examples: dict | None = None) -> DataFrame:
    """Ask the model about files that have no recorded reply yet, append the replies, return the full log.

    Only files absent from the reply log at ``replies_path`` are sent, once
    per file, so a refresh after a few new reports makes only those calls. A call
    that gives no reply is not recorded, so the next refresh asks again. The log keeps the recorded reply shape (``reply_id, file_path, field_set,
    replied_at, reply``).
    """
    from pyspark.errors import AnalysisException

    spark = silver.sparkSession
    files = silver.select("file_path", "document_text").dropDuplicates(["file_path"])
    try:
        seen = spark.read.parquet(replies_path).where(F.col("field_set") == field_set).select("file_path")
        files = files.join(seen, "file_path", "left_anti")
    except AnalysisException:
        pass
    asked = ask_model(files, model, fields, max_chars, examples).select(
        F.xxhash64("file_path", F.current_timestamp()).alias("reply_id"), "file_path",
        F.lit(field_set).alias("field_set"), F.current_timestamp().alias("replied_at"), "reply",
    )
    asked.where("reply is not null").write.mode("append").parquet(replies_path)
    return spark.read.parquet(replies_path)


CALLS = "file_path string, call int, reply_id long, reply string"


def file_prompts(silver: DataFrame) -> DataFrame:
    """``file_path`` and ``prompt`` of every file, from its latest parse; the whole text is sent."""
    latest = silver.groupBy("file_path").agg(F.max_by("document_text", F.struct("_ingested_at", "document_text")).alias("document_text"))
    return latest.select("file_path", extraction_prompt(F.coalesce("document_text", F.lit("")), EQUIPMENT_FIELDS, None, None).alias("prompt"))


def recorded_model(replies: DataFrame, field_set: str = "equipment") -> Callable[[DataFrame], DataFrame]:
    """A model that answers a file's n-th call with its n-th recorded reply, and no call beyond the last."""
    order = Window.partitionBy("file_path").orderBy("replied_at", "reply_id")
    numbered = replies.where(F.col("field_set") == field_set).select("file_path", "reply_id", "reply", F.row_number().over(order).alias("call"))
    return lambda asked: asked.join(numbered, ["file_path", "call"])


def live_model(model: Callable[[list[str]], list[str | None]]) -> Callable[[DataFrame], DataFrame]:
    """A model that is called with batches of prompts; a call that fails gives NULL."""
    return lambda asked: asked.select("file_path", "call", F.xxhash64("file_path", "call").alias("reply_id"), model_call(model)(F.col("prompt")).alias("reply"))


def ask_unanswered(prompts: DataFrame, model: Callable[[DataFrame], DataFrame], log: str) -> bool:
    """Call ``model`` once for each file of ``prompts`` that has no usable reply in the table ``log``; False if it answered none.

    ``model`` turns rows of ``file_path``, ``prompt`` and ``call`` (1 for a file's first) into the answered ones with
    ``reply_id`` and ``reply``. A reply is usable if some field can be decoded from it. Every answered call is logged, but
    only usable replies are kept, so a file is asked again by the next run if its call failed.
    """
    spark = prompts.sparkSession
    spark.createDataFrame([], CALLS).write.mode("append").parquet(log)
    calls = spark.read.schema(CALLS).parquet(log)
    before = calls.count()
    done = calls.groupBy("file_path").agg(F.max("call").alias("last"), F.count("reply").alias("usable"))
    asked = prompts.join(done, "file_path", "left").where("coalesce(usable, 0) = 0")
    answered = model(asked.select("file_path", "prompt", (F.coalesce("last", F.lit(0)) + 1).alias("call")))
    usable = F.greatest(*[F.col(f"f.{f.name}").isNotNull() for f in EQUIPMENT_FIELDS.fields])
    kept = answered.withColumn("f", F.struct(*decode_fields(F.col("reply"), EQUIPMENT_FIELDS)))
    kept = kept.select("file_path", F.col("call").cast("int"), *[F.when(usable, F.col(c)).alias(c) for c in ("reply_id", "reply")])
    kept.write.mode("append").parquet(log)
    return spark.read.schema(CALLS).parquet(log).count() > before


def usable_replies(prompts: DataFrame, log: str) -> DataFrame:
    """``file_path``, ``calls``, ``reply_id`` and ``reply`` of every file of ``prompts``; without a usable reply, the last two are NULL."""
    answers = prompts.sparkSession.read.schema(CALLS).parquet(log).groupBy("file_path").agg(
        F.count("*").cast("int").alias("calls"), F.max("reply_id").alias("reply_id"), F.max("reply").alias("reply"))
    return prompts.select("file_path").join(answers, "file_path", "left").withColumn("calls", F.coalesce("calls", F.lit(0)))
