"""JSON documents: files read with a declared or inferred schema, and raw JSON bodies.

Raw bodies are parsed twice, each time by a native expression: ``try_parse_json`` decides
whether a body is one JSON object and what JSON types its link keys have (a declared-schema
read cannot tell a truncated body from a field of the wrong type), and ``from_json`` with the
declared schema produces the values, a mistyped field turning NULL for that row only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.operators.quality import first_failure


def read_json_typed(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True,
                    **options) -> DataFrame:
    """Read JSON files against a declared schema; absent fields are NULL, unknown ignored."""
    return spark.read.schema(schema).options(multiLine=multiline, **options).json(path)


def read_json_inferred(spark: SparkSession, path: str, multiline: bool = True, **options) -> DataFrame:
    """Read JSON files and infer the nested schema from all of them."""
    return spark.read.options(multiLine=multiline, **options).json(path)


def read_json_texts(spark: SparkSession, path: str, separator: str | None = None) -> DataFrame:
    """The JSON texts of a file or folder, unparsed, in column ``body``.

    Without ``separator`` every file is one text.  Otherwise texts end with it, and large files are split
    among tasks: a line feed suits texts of one line, the record separator ``\\x1e`` any text.
    """
    how = {"wholetext": True} if separator is None else {"lineSep": separator}
    return spark.read.text(path, **how).select(F.col("value").alias("body"))


def infer_json_schema(bodies: DataFrame, body: str = "body") -> DataFrame:
    """The nested schema inferred from every JSON text in column ``body``, without a declared one.

    One row: ``schema`` (the merged type of all parseable bodies, in Spark's variant type
    notation), ``bodies`` (parseable bodies) and ``unparseable``.  The merge is an ordinary
    distributed aggregate: each task merges the types it sees, then the partial types merge.
    """
    v = F.try_parse_json(F.col(body))
    return bodies.agg(
        F.schema_of_variant_agg(v).alias("schema"),
        F.count(v).alias("bodies"),
        F.count_if(v.isNull()).alias("unparseable"),
    )


def json_type(v: Column, path: str) -> Column:
    """The JSON type at ``path`` of a variant, as Spark names it; ABSENT if there is nothing."""
    return F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant")), F.lit("ABSENT"))


def parse_whole_json(body: Column) -> Column:
    """The JSON value of a text that holds nothing else, NULL otherwise.

    Spark's parser ignores what follows the first value.  Inside a list and as a field of an
    object, anything that follows breaks at least one of the two.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    field = F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit("}")))
    return F.when(alone, F.variant_get(field, "$.d", "variant"))


def json_body_reason(body: Column | str, key_string: str, key_integer: str,
                     parsed: Column | None = None) -> Column:
    """Why a raw JSON body is rejected, NULL when it is accepted.

    In order: ``empty`` (only white space), ``unparseable`` (not one JSON object),
    ``missing_<key_string>`` (absent, null or not a JSON string) and ``missing_<key_integer>``
    (absent, null or not a JSON integer).  Reason names use snake case of the key names.
    ``parsed`` may pass ``parse_whole_json(body)`` computed once upstream.
    """
    b = F.col(body) if isinstance(body, str) else body
    v = parse_whole_json(b) if parsed is None else parsed
    return first_failure(
        (b.isNull() | b.rlike(r"(?U)^\s*$"), "empty"),
        (v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), "unparseable"),
        (json_type(v, f"$.{key_string}") != "STRING", f"missing_{_snake(key_string)}"),
        (json_type(v, f"$.{key_integer}") != "BIGINT", f"missing_{_snake(key_integer)}"),
    )


def with_parsed_variant(df: DataFrame, body: str = "body", name: str = "_variant") -> DataFrame:
    """Add ``parse_whole_json(body)`` as column ``name``, computed once per row.

    The value is produced by a generator, so later filters on expressions of it are not pushed
    below it and do not parse the body again in every condition.
    """
    return df.select("*", F.explode(F.array(parse_whole_json(F.col(body)))).alias(name))


def _snake(name: str) -> str:
    return "".join("_" + ch.lower() if ch.isupper() else ch for ch in name).lstrip("_")


_JSON_TYPES = {"string": r"^STRING$", "double": r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"}


def parse_json_body(body: Column | str, schema: T.StructType, parsed: Column | None = None) -> Column:
    """Struct of the declared ``schema`` read from a JSON text; mistyped fields are NULL.

    The reader turns any JSON value into text and some texts into numbers; with the body's
    variant in ``parsed``, such top-level text and number fields are NULL too.
    """
    b = F.col(body) if isinstance(body, str) else body
    doc = F.from_json(b, schema, {"mode": "PERMISSIVE"})
    if parsed is None:
        return doc
    return F.struct(*[
        (F.when(json_type(parsed, f"$.{f.name}").rlike(_JSON_TYPES[kind]), doc[f.name])
         if (kind := f.dataType.simpleString()) in _JSON_TYPES else doc[f.name]).alias(f.name)
        for f in schema.fields])


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """A variant read under a declared type, where whatever has another JSON type is NULL at every level."""
    kind = F.schema_of_variant(value)
    if isinstance(dtype, T.StructType):
        return F.when(kind.startswith("OBJECT"), F.struct(*[
            typed_value(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name)
            for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.when(kind.startswith("ARRAY"), F.transform(
            F.try_variant_get(value, "$", "array<variant>"), lambda element: typed_value(element, dtype.elementType)))
    name = dtype.simpleString()
    fits = {"bigint": "^BIGINT$", **_JSON_TYPES}[name]
    return F.when(kind.rlike(fits), F.try_variant_get(value, "$", name))
