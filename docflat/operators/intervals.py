"""Joining points in time with the intervals that hold them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(date: Column, days: int) -> Column:
    return F.floor(F.unix_date(date) / days)


def join_containing(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point: str, start: str, end: str,
                    also: Column | None = None, days: int = 366) -> DataFrame:
    """Left join of ``points`` with the ``intervals`` of equal ``keys`` that hold their date ``point``.

    An interval runs from ``start`` up to, not including, ``end``.  It is copied into every period of
    ``days`` days that it touches, and a point meets only the intervals of its own period.  So keys with a
    long history aren't compared in full.  ``also`` may narrow the match further.  ``points`` is read twice;
    apart from ``keys``, the tables must not share column names.
    """
    first, last = points.agg(F.min(point), F.max(point)).first()
    date = F.lit(first).cast("date"), F.lit(last).cast("date")
    touched = F.sequence(_bucket(F.greatest(F.col(start), date[0]), days),
                         _bucket(F.least(F.date_sub(end, 1), date[1]), days))
    pieces = (intervals.where((F.col(start) < F.col(end)) & (F.col(start) <= date[1]) & (F.col(end) > date[0]))
              .withColumn("_piece", F.explode(touched))
              .withColumnsRenamed({key: f"_of_{key}" for key in keys}))
    match = (F.col("_period") == F.col("_piece")) & (F.col(start) <= F.col(point)) & (F.col(point) < F.col(end))
    for key in keys:
        match &= F.col(key) == F.col(f"_of_{key}")
    return (points.withColumn("_period", _bucket(F.col(point), days))
            .join(pieces, match if also is None else match & also, "left")
            .drop("_period", "_piece", *[f"_of_{key}" for key in keys]))
