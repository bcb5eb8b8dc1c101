"""Loading raw exports into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.functions.status import contract_status

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text naming a real calendar day as a date; anything else NULL."""
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def load_contracts(raw: DataFrame, as_of=None) -> DataFrame:
    """Type the contract export and store its status as of ``as_of``.

    Dates in other forms (slashes, impossible days, empty text) become NULL; a
    NULL end date gives ``Active``. Manufacturers are kept exactly as exported.
    """
    end = iso_date(F.col("end_date"))
    return raw.select(
        "contract_id",
        "manufacturer",
        "contract_type",
        iso_date(F.col("start_date")).alias("start_date"),
        end.alias("end_date"),
        "annual_value_usd",
        "sla_response_hours",
        contract_status(end, as_of).alias("contract_status"),
        "primary_contact",
        "contact_email",
    )


def load_typed(df: DataFrame, path: str, dates=(), timestamps=()) -> DataFrame:
    """Convert ISO text columns to dates and timestamps and overwrite ``path`` with the result.

    Returns a reader over what was written, so later steps start from the
    stored table instead of recomputing the conversion.
    """
    for c in dates:
        df = df.withColumn(c, iso_date(F.col(c)))
    for c in timestamps:
        df = df.withColumn(c, F.try_to_timestamp(F.col(c)))
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
