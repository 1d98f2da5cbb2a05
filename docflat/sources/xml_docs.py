"""XML documents: files through Spark's XML source, and raw XML bodies through ``from_xml``.

Leaves are never type-inferred, so ``007`` stays ``007``; attributes become plain fields; a
single repeated element fills a declared list of one.  Bodies that are not well-formed are
recognised by the corrupt-record column, which is the only failure possible when every leaf is
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.functions.json import struct_to_json

_CORRUPT = "_corrupt_record"
#: Comments, processing instructions and the document type, whose text isn't markup; of a CDATA section the
#: start is kept, as it may not stand outside the root element.
_NOT_MARKUP = (r"(?s)<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^\[>]*+(?:\[.*?\])?[^>]*>|(<!)\[CDATA\[.*?\]\]>")
_OPTIONS = {"attributePrefix": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None,
             **options) -> DataFrame:
    """Read XML files, one row per ``row_tag`` element, leaves as text unless a schema says so."""
    reader = spark.read.options(rowTag=row_tag, attributePrefix="", inferSchema=False, **options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)


def has_single_root(text: Column, root: str) -> Column:
    """Whether element ``root`` spans the whole text, apart from what may stand around a root element.

    Spark's parser stops at the end of the first element and ignores what follows.  So the tags of that name
    are followed by their depth, which must return to zero at the last one and at the end of the text.
    """
    markup = F.regexp_replace(F.regexp_replace(text, _NOT_MARKUP, "$1"), r"^\uFEFF|\s+\z", "")
    tags = F.regexp_extract_all(markup, F.lit(rf"</?{root}(?=[\s/>])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>"), F.lit(0))
    ends = F.aggregate(tags, F.lit(0), lambda depth, tag: (
        F.when(depth < 0, -2)  # the root element has ended before
        .when(tag.startswith("</"), F.when(depth == 1, -1).otherwise(depth - 1))
        .when(tag.endswith("/>"), F.when(depth == 0, -1).otherwise(depth))
        .otherwise(depth + 1)))
    return markup.rlike(rf"^\s*<{root}[\s/>]") & (ends == -1) & markup.endswith(F.try_element_at(tags, F.lit(-1)))


def parse_xml_bodies(df: DataFrame, schema: T.StructType, body: str = "body",
                     keep: tuple[str, ...] = (), root: str = "policy") -> DataFrame:
    """Parse each XML text of ``body`` under ``schema``; its root element must be ``root``.

    Returns ``keep`` columns, the schema's fields and ``well_formed``.  A wrapper element that is
    present but empty (its only list absent) is NULL, like an absent one.
    """
    full = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    # The parse is the single output of a generator, so filters on its fields stay above it and
    # each body is parsed once, not once more inside a pushed-down filter.
    text = F.col(body)
    parsed = df.select(*keep, F.explode(F.array(F.when(
        has_single_root(text, root), F.from_xml(text, full, _OPTIONS)))).alias("_x"))
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col("_x")[f.name]
        if isinstance(f.dataType, T.StructType) and len(f.dataType.fields) == 1 \
                and isinstance(f.dataType.fields[0].dataType, T.ArrayType):
            c = F.when(c[f.dataType.fields[0].name].isNull(), F.lit(None).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    well_formed = F.col("_x").isNotNull() & F.col("_x")[_CORRUPT].isNull()
    return parsed.select(*keep, *cols, well_formed.alias("well_formed"))


def xml_to_json(df: DataFrame, schema: T.StructType, body: str = "body",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn XML texts into JSON texts with the same nesting, text leaves and explicit nulls.

    Malformed bodies give NULL.
    """
    parsed = parse_xml_bodies(df, schema, body, keep)
    doc = F.struct(*(F.col(f.name) for f in schema.fields))
    return parsed.select(*keep, F.when(F.col("well_formed"), struct_to_json(doc)).alias("json"))
