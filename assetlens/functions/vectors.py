"""Vector expressions: usability checks and the default hashed text embedding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHED_DIM = 64


def usable(vec: Column) -> Column:
    """True for a non-null vector with at least one non-zero entry (zero vectors have no direction)."""
    return F.coalesce(vec.isNotNull() & F.exists(vec, lambda x: x != 0), F.lit(False))


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits (any script)."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 0)


def hashed_embedding(text: Column, dim: int = HASHED_DIM) -> Column:
    """L2-normalised signed feature hashing of the text's tokens (Weinberger et al., 2009).

    Each token's bucket and sign come from its MD5 digest, so the vector is
    reproducible anywhere. Lexical, not semantic; a text without tokens maps
    to the zero vector. Built-in expressions only, evaluated in the JVM.
    """
    def hashed(t: Column) -> Column:
        digest = F.md5(t)
        bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(dim))
        sign = F.when(F.conv(F.substring(digest, 9, 1), 16, 10).cast("int") % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct(bucket.alias("b"), sign.alias("s"))

    feats = F.transform(tokens(text), hashed)

    def normalised(acc: Column) -> Column:
        # The sum of squares is computed once per row, then every entry is scaled.
        return F.aggregate(
            acc, F.lit(0.0), lambda a, x: a + x * x,
            lambda ss: F.transform(acc, lambda x: F.when(ss > 0, x / F.sqrt(ss)).otherwise(F.lit(0.0)).cast("float")),
        )

    return F.aggregate(
        feats,
        F.array_repeat(F.lit(0.0), dim),
        lambda acc, f: F.transform(acc, lambda x, i: x + F.when(i == f["b"], f["s"]).otherwise(F.lit(0.0))),
        normalised,
    )
