"""A current-state table of policy terms, merged from batches of documents.

The table holds one row per ``(policyNumber, termEffectiveDate)``: the transaction with the
latest ``received_at``, ties to the greatest ``transactionInfoGUID``.  Its rows are stored in
parts: by the year in which their term begins, and within a year by a hash of the policy number.
A merge rewrites only the parts that its batch touches, into a new folder, and then commits by a
marker that names the newest folder of every part, so a late document costs one part.  A failed
merge thus leaves the last good version readable, and repeating one is harmless.  Taking the
latest row per key is associative and idempotent: any split of the input into batches, in any
order, any number of times, gives the same table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docflat.operators.dedup import last_per_key
from docflat.plans.policies import CURRENT_COLUMNS, KEYS, TERM_DATE, current_state
from docflat.session import work_dir
from docflat.sources.fs import list_names, read_text, write_text

SOURCE = "source"
_MARKERS = "_versions"
#: Parts of a year in a new table.  Choose it so that one part of a full year holds some 100 MB.
BUCKETS = 4


def _newest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number of the last version and its marker: the version that wrote each part, the buckets of
    a year and the table's schema.  The number is 0 where there is no table yet."""
    versions = [int(name.split("=", 1)[1]) for name in list_names(spark, f"{path}/{_MARKERS}")
                if name.startswith("version=") and not name.endswith(".tmp")]
    if not versions:
        return 0, {"parts": {}}
    return max(versions), json.loads(read_text(spark, f"{path}/{_MARKERS}/version={max(versions)}"))


def _read_parts(spark: SparkSession, path: str, parts: dict[str, int], schema: StructType) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/version={version}/{part}" for part, version in sorted(parts.items())]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at ``path``, or None when there is none."""
    version, marker = _newest(spark, path)
    return _read_parts(spark, path, marker["parts"], StructType.fromJson(marker["schema"])) if version else None


def merge_documents(spark: SparkSession, path: str, documents: DataFrame, source: str | None = None,
                    buckets: int = BUCKETS) -> int:
    """Merge policy documents into the table at ``path``; returns the new version number.

    ``source``, when given, tags the rows coming from this batch in a ``source`` column.
    ``buckets`` is the number of parts of a year in a new table; an existing table keeps its own.
    """
    rows = current_state(documents)
    if source is not None:
        rows = rows.withColumn(SOURCE, F.lit(source))
    last, marker = _newest(spark, path)
    schema, buckets, parts = rows.schema, marker.get("buckets", buckets), marker["parts"]
    part = F.concat_ws("-", F.year(TERM_DATE), F.pmod(F.xxhash64("policyNumber"), F.lit(buckets)))
    if last:
        batch = work_dir(spark, "policy-candidates")
        rows.write.parquet(batch)
        rows = spark.read.parquet(batch)
        touched = {f"part={r[0]}" for r in rows.select(part).distinct().collect()}
        stored = _read_parts(spark, path, {p: v for p, v in parts.items() if p in touched}, schema)
        rows = last_per_key(stored.unionByName(rows), KEYS, ["received_at", "transactionInfoGUID"])
    version = last + 1
    (rows.withColumn("part", part).hint("rebalance", "part")
     .write.mode("overwrite").partitionBy("part").parquet(f"{path}/version={version}"))
    written = [name for name in list_names(spark, f"{path}/version={version}") if name.startswith("part=")]
    write_text(spark, f"{path}/{_MARKERS}/version={version}", json.dumps(
        {"parts": parts | dict.fromkeys(written, version), "buckets": buckets, "schema": schema.jsonValue()}))
    return version


def current_columns(with_source: bool = False) -> list[str]:
    return [*KEYS, *CURRENT_COLUMNS] + ([SOURCE] if with_source else [])
