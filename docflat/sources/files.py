"""Delimited text and JSON-lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV = {"quoteAll": "true", "quote": '"', "escape": "\\"}


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Replace folder ``path`` with CSV: header, every field quoted, backslash-escaped quotes.

    Surrounding spaces of values are dropped and NULL and '' are both written as an empty
    quoted field, as Spark's CSV writer does by default.
    """
    df.write.mode("overwrite").options(sep=sep, header="true", **_CSV).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read a folder written by :func:`write_delimited`; every column is text."""
    return spark.read.options(sep=sep, header="true", multiLine="true", **_CSV).csv(path)


def write_json_lines(df: DataFrame, json_col: str, path: str) -> None:
    """Replace folder ``path`` with one JSON text per line from column ``json_col``."""
    df.select(json_col).write.mode("overwrite").text(path)
