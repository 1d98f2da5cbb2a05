"""Streaming over parquet files and idempotent micro-batch output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docflat.sources.fs import exists, is_file


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of the parquet files arriving in folder ``path``.

    ``path`` may also name one parquet file; its folder is then watched for that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handler: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything available now through ``handler``, then stop.

    Progress is kept in ``checkpoint``; a later call resumes after the last committed batch.
    ``handler`` must write only batch-keyed output (see :func:`write_batch`), because a batch
    interrupted before its commit is handed to it again with the same id and rows.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path`` (empty when none)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
