"""Clean / quarantine splits written in one pass.

A reason column (NULL for a passing row) is computed once; the rows are written in a single job
into a folder partitioned by ``outcome`` (``clean`` or ``quarantine``), so the input is scanned
once whatever its size.  Each task keeps a file open for either outcome, so rows aren't sorted.
Clean rows are read back unchanged, without the reason column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check whose condition is true, NULL when none is."""
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def write_checked(df: DataFrame, reason: Column, path: str) -> None:
    """Write ``df`` with its ``reason`` into ``path``, partitioned by outcome, replacing it."""
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, "2")
    try:
        (df.withColumn("reason", reason)
           .withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
           .write.mode("overwrite").partitionBy("outcome").parquet(path))
    finally:
        conf.set(setting, before)


def _read(spark: SparkSession, schema: T.StructType, path: str, outcome: str) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("reason", T.StringType()),
                                         T.StructField("outcome", T.StringType())])
    return (spark.read.schema(full).parquet(path).where(F.col("outcome") == outcome)
            .select(*schema.fieldNames(), "reason"))


def read_clean(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The passing rows written by :func:`write_checked`, with their original columns."""
    return _read(spark, schema, path, "clean").drop("reason")


def read_quarantine(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The failing rows written by :func:`write_checked`, with their ``reason``."""
    return _read(spark, schema, path, "quarantine")
