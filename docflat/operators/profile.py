"""Profiling every single-valued field of nested documents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _levels(df: DataFrame, path: str = "") -> Iterator[tuple[str, DataFrame]]:
    """The rows of ``df``, then those of every list or struct inside it, with the path to their fields."""
    yield path, df
    for field in df.schema.fields:
        inner = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else field.dataType
        if isinstance(inner, T.StructType):
            one = F.explode(field.name) if inner is not field.dataType else F.col(field.name)
            yield from _levels(df.select(one.alias("_e")).where("_e is not null").select("_e.*"), f"{path}{field.name}.")


def sketched(name: str, dtype: T.DataType = T.StringType()) -> Column:
    """A value in the form in which distinct-count sketches take it; they would ignore an empty text."""
    value = F.unix_micros(name) if isinstance(dtype, T.TimestampType) else F.col(name)
    return F.concat(F.lit("="), value.cast("string"))


def profile_fields(df: DataFrame, sketch_size: int = 14) -> DataFrame:
    """One row per field that holds a single value, at any depth of ``df``.

    Columns: field (its path), occurrences (rows, or elements of the list around it that aren't NULL), nulls,
    longest (characters of the longest text, NULL for other types) and approx_distinct (from sketches of
    ``2 ** sketch_size`` registers).  Every level is one aggregation over a scan of its own columns.
    """
    parts = []
    for path, rows in _levels(df):
        fields = [f for f in rows.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
        if not fields:
            continue
        profile = F.array(*[F.struct(
            F.lit(path + f.name).alias("field"), F.count(F.lit(1)).alias("occurrences"),
            F.count_if(F.col(f.name).isNull()).alias("nulls"),
            (F.max(F.length(f.name)) if isinstance(f.dataType, T.StringType) else F.lit(None)).cast("int").alias("longest"),
            F.hll_sketch_estimate(F.hll_sketch_agg(sketched(f.name, f.dataType), sketch_size)).cast("double")
            .alias("approx_distinct")) for f in fields])
        parts.append(rows.agg(profile.alias("_fields")).select(F.inline("_fields")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
