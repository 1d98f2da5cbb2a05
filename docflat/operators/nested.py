"""Unnesting of arrays of structs, one and two levels deep.

All operators here are ``Generate`` nodes over one scan: no exchange, no self-union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _struct_type(df: DataFrame, path: str) -> T.StructType:
    dtype = df.select(path).schema[0].dataType
    if isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"{path} holds {dtype.simpleString()}, not structs")
    return dtype


def unnest(df: DataFrame, array_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``array_col``: the ``keys``, then the element's fields.

    A NULL or empty array gives no row; a NULL element gives the keys and NULL fields.  A lone
    struct where an array is expected is treated as an array of one.  An element field named
    like a key is an error, since the result would hold two columns of that name.
    """
    dtype = df.select(array_col).schema[0].dataType
    element = _struct_type(df, array_col)
    clash = set(keys) & set(element.fieldNames())
    if clash:
        raise ValueError(f"element fields {sorted(clash)} clash with keys; rename them first")
    arr = F.col(array_col)
    if isinstance(dtype, T.StructType):
        arr = F.when(arr.isNull(), None).otherwise(F.array(arr))
    return df.select(*keys, F.inline(arr))


def unnest_two_levels(df: DataFrame, outer: str, inner: str, keys: Sequence[str],
                      child_keys: Sequence[str]) -> DataFrame:
    """Unnest ``outer[].inner[]`` under the two-level rule of the flat policy tables.

    For each outer element: an ``inner`` array with n > 0 elements gives n rows carrying the
    keys, the ``child_keys`` and the inner element's fields, with every other outer field NULL;
    a NULL ``inner`` (or a NULL outer element) gives one row with all outer fields and NULL inner
    fields; an empty ``inner`` gives no row.  A NULL or empty ``outer`` gives nothing.

    Columns: keys, the outer fields except ``inner`` in their order, then inner-only fields.  A
    non-key name present at both levels is one column: the inner value on inner rows, the outer
    value otherwise.
    """
    outer_t = _struct_type(df, outer)
    inner_t = outer_t[inner].dataType.elementType
    outer_fields = [f for f in outer_t.fieldNames() if f != inner]
    inner_fields = inner_t.fieldNames()
    e, a = F.col("_outer"), F.col("_inner")
    no_inner = e[inner].isNull()

    exploded = (
        df.select(*keys, F.explode(outer).alias("_outer"))
        .where(no_inner | (F.size(e[inner]) > 0))
        .select(*keys, "_outer", F.explode_outer(e[inner]).alias("_inner"))
    )
    cols: list[Column] = [F.col(k) for k in keys]
    for f in outer_fields:
        if f in child_keys:
            cols.append(e[f].alias(f))
        elif f in inner_fields:
            cols.append(F.when(no_inner, e[f]).otherwise(a[f]).alias(f))
        else:
            cols.append(F.when(no_inner, e[f]).alias(f))
    cols += [a[f].alias(f) for f in inner_fields if f not in outer_fields]
    return exploded.select(*cols)


def unnest_two_levels_lossless(df: DataFrame, outer: str, inner: str, keys: Sequence[str],
                               flag: str = "has_answers") -> DataFrame:
    """Unnest ``outer[].inner[]`` keeping every outer element and every outer field.

    One row per inner element, or one row with NULL inner fields when ``inner`` is NULL or
    empty; ``flag`` tells which.  A NULL or empty ``outer`` gives nothing.  An inner field whose name is
    taken by a key or an outer field is called ``<inner>_<name>``.
    """
    outer_t = _struct_type(df, outer)
    inner_t = outer_t[inner].dataType.elementType
    outer_fields = [f for f in outer_t.fieldNames() if f != inner]
    e, a = F.col("_outer"), F.col("_inner")
    exploded = (
        df.select(*keys, F.explode(outer).alias("_outer"))
        .select(*keys, "_outer", F.posexplode_outer(e[inner]).alias("_pos", "_inner"))
    )
    return exploded.select(
        *keys,
        *(e[f].alias(f) for f in outer_fields),
        *(a[f].alias(f"{inner}_{f}" if f in (*keys, *outer_fields) else f) for f in inner_t.fieldNames()),
        F.col("_pos").isNotNull().alias(flag),
    )


def answers_all_levels(df: DataFrame, keys: Sequence[str], answers: str = "questionAnswers",
                       levels: Sequence[tuple[str, str, str]] = (("accounts", "account", "accountNumber"),
                                                                ("parties", "party", "sequenceNumber"))
                       ) -> DataFrame:
    """Every non-NULL answer element at the top level and inside each nested owner array.

    ``levels`` lists ``(array, level name, owner field)``.  Each level is its own chain of
    ``explode`` generators (code-generated, unlike higher-order functions) over a scan that
    reads only the keys and that level's array, so the levels together read about one copy of
    the source.  Columns: keys, level, owner (as text), answer fields.
    """
    element = _struct_type(df, answers)
    fields = [F.col("_a")[f.name].alias(f.name) for f in element.fields]
    top = (df.select(*keys, F.explode(answers).alias("_a")).where(F.col("_a").isNotNull())
           .select(*keys, F.lit("policy").alias("level"), F.lit(None).cast("string").alias("owner"), *fields))
    parts = [top]
    for arr, level, owner in levels:
        part = (df.select(*keys, F.explode(arr).alias("_o")).where(F.col("_o").isNotNull())
                .select(*keys, F.col("_o")[owner].cast("string").alias("owner"),
                        F.explode(F.col("_o")[answers]).alias("_a"))
                .where(F.col("_a").isNotNull())
                .select(*keys, F.lit(level).alias("level"), "owner", *fields))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
