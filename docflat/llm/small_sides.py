"""Joins of whole texts with small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this size a table is sent to every executor, so that the texts it is joined with stay
#: where they are; a larger one is joined by shuffling both sides.
MAX_BROADCAST_BYTES = 32 << 20


def small_side(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows it."""
    size = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0]
    return F.broadcast(df) if (size or 0) <= MAX_BROADCAST_BYTES else df
