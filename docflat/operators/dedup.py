"""Choosing one row per key: first delivery, current state, and groups of copies.

Each chooser is a ``groupBy`` with a ``min``/``max`` over a struct whose leading fields are the
ordering, so Spark aggregates partially on the map side: a key that holds a large share of the
rows is reduced to one row per task before the shuffle instead of landing whole in one task, as
a window over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], fn) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(fn(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*keys, *(F.col("_row")[c].alias(c) for c in order + rest)).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` values (then smallest rest)."""
    return _pick(df, list(keys), list(order), F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order`` values (then greatest rest)."""
    return _pick(df, list(keys), list(order), F.max)


def copy_groups(df: DataFrame, id_col: str, compare: Sequence[str], prefix: str = "first_") -> DataFrame:
    """Groups of two or more rows equal in all ``compare`` columns (NULL equals NULL).

    Columns: ``first_<id>`` the smallest id, ``<id>s`` all ids ascending, ``copies``.  Grouping
    treats NULLs as equal, which is the comparison wanted.  The id list of a group is collected
    into one row by construction, so it is only meant for groups of copies, not for hot keys.
    """
    grouped = df.groupBy(*compare).agg(
        F.min(id_col).alias(f"{prefix}{id_col}"),
        F.sort_array(F.collect_list(id_col)).alias(f"{id_col}s"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.where(F.col("copies") >= 2).select(f"{prefix}{id_col}", f"{id_col}s", "copies")
