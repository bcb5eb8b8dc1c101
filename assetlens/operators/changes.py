"""Row-level changes between two versions of a keyed table.

Two forms:

* :func:`table_changes` compares two tables that each hold one row per key,
  with a full outer join on the key and null-safe comparison of the rest.
* :func:`history_changes` compares two versions of an append-only history
  (each key's state is its latest row) in one aggregation: both states are
  picked in the same pass, so the history is shuffled once, not twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def change_type(old_present: Column, new_present: Column, differs: Column) -> Column:
    return (
        F.when(~old_present & new_present, "insert")
        .when(old_present & ~new_present, "delete")
        .when(differs, "update")
    )


def table_changes(old: DataFrame, new: DataFrame, key: str | Sequence[str],
                  compare: Sequence[str] | None = None) -> DataFrame:
    """Inserts, updates and deletes that turn ``old`` into ``new``.

    Both inputs hold at most one row per key. Returns the key, ``change_type``
    and the new row's columns (NULL for deletes); equal rows give no output.
    ``compare`` limits which columns count as a change (default: all but the key).
    """
    keys = [key] if isinstance(key, str) else list(key)
    compare = list(compare) if compare is not None else [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*compare).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(*keys, F.struct(*[c for c in new.columns if c not in keys]).alias("_new"), F.lit(True).alias("_in_new"))
    joined = o.join(n, keys, "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    new_cmp = F.struct(*[F.col(f"_new.{c}").alias(c) for c in compare])
    kind = change_type(in_old, in_new, ~new_cmp.eqNullSafe(F.col("_old")))
    return joined.select(*keys, kind.alias("change_type"), "_new.*").where(F.col("change_type").isNotNull())


def history_changes(history: DataFrame, key: str, version_col: str, cutoff: Column,
                    ignore: Sequence[str] = (), since: Column | None = None) -> DataFrame:
    """Changes between the state as of ``cutoff`` and the latest state of a history of exports.

    Each key's state in a version is its row with the greatest ``version_col``;
    the old version holds rows with ``version_col < cutoff``. The new one holds all rows, as exports
    only add to each other; where every export is complete, give the time ``since`` which
    the new one counts, and keys that it lacks are deletes. Columns in
    ``ignore`` (and ``version_col``) do not count as a change. Returns the key,
    ``change_type`` and the new state's columns.
    """
    rest = [c for c in history.columns if c != key]
    compare = [c for c in rest if c != version_col and c not in ignore]
    before = F.col(version_col) < cutoff
    after = F.lit(True) if since is None else F.col(version_col) >= since
    state = F.struct(*rest)
    states = history.groupBy(key).agg(
        F.max_by(F.when(after, state), F.when(after, F.col(version_col))).alias("_new"),
        F.max_by(F.when(before, state), F.when(before, F.col(version_col))).alias("_old"),
    )
    old_cmp = F.struct(*[F.col(f"_old.{c}").alias(c) for c in compare])
    new_cmp = F.struct(*[F.col(f"_new.{c}").alias(c) for c in compare])
    kind = change_type(F.col("_old").isNotNull(), F.col("_new").isNotNull(), ~new_cmp.eqNullSafe(old_cmp))
    return states.select(key, kind.alias("change_type"), "_new.*").where(F.col("change_type").isNotNull())
