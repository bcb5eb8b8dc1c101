"""Strict JSON decoding with Spark's variant type.

Model replies and parser output are JSON text. ``from_json`` is lenient: it
accepts trailing text after an object and turns the string ``"NaN"`` into a
double. The rules here are strict instead:

* a text decodes only when the whole of it is one JSON object;
* keys match exactly, case included;
* string fields take JSON strings unchanged, any other JSON value as its
  compact JSON text;
* numeric fields take JSON numbers only, so ``"12.5 kg"`` or ``"12.5"`` is NULL.

Everything is a built-in expression, so decoding stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_object(text: str | Column) -> Column:
    """True when the whole text is exactly one JSON object (surrounding white space allowed)."""
    t = _col(text)
    # Text that closes the added bracket early gives the same length with and without a second element.
    one_value = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2)
    return F.coalesce(t.rlike(r"^[ \t\r\n]*\{") & one_value, F.lit(False))


def parse_object(text: str | Column) -> Column:
    """Variant of the text when it is one JSON object, else NULL."""
    t = _col(text)
    return F.when(is_one_object(t), F.try_parse_json(t))


def _path(name: str) -> str:
    # Bracket notation keeps any field name literal.
    return "$['" + name.replace("'", "\\'") + "']"


def field(v: Column, name: str, data_type: T.DataType) -> Column:
    """One typed field of a variant object under the strict rules above."""
    path = _path(name)
    if isinstance(data_type, T.StringType):
        return F.try_variant_get(v, path, "string")
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.DecimalType)):
        kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        value = F.try_variant_get(v, path, data_type.simpleString())
        return F.when(kind.rlike(_NUMERIC_VARIANT), value)
    if isinstance(data_type, T.BooleanType):
        kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    return F.try_variant_get(v, path, data_type.simpleString())


def decode_fields(text: str | Column, schema: T.StructType) -> list[Column]:
    """Decode a JSON object text into one column per schema field.

    A text that is not a single JSON object gives NULL in every field; the row
    itself is kept.
    """
    v = parse_object(text)
    return [field(v, f.name, f.dataType).alias(f.name) for f in schema.fields]
