"""JSON serialisation of struct columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_to_json(c: Column | str, pretty: bool = False) -> Column:
    """Serialise a struct as a JSON object that keeps NULL fields as ``null``."""
    col = F.col(c) if isinstance(c, str) else c
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(col, options)
