"""Streaming loads of the raw JSON feed and the XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.functions.dates import epoch_millis_to_date, utc_date
from docflat.operators.dedup import first_per_key
from docflat.plans import feed as fd
from docflat.plans import xml_policies as X
from docflat.streaming.files import read_batches, run_until_caught_up, stream_parquet, write_batch

_HOUR_MICROS = 3600 * 1_000_000

DEDUP_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("transactionInfoGUID", T.StringType()), T.StructField("policyNumber", T.StringType()),
    T.StructField("termEffectiveDate", T.LongType()),
])


def _table_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def ingest_first_deliveries(spark: SparkSession, feed_path: str, target: str, checkpoint: str, *,
                            max_files_per_trigger: int | None = None) -> None:
    """Ingest the first delivery (smallest ``feed_id``) of every transaction of the valid bodies.

    A streaming aggregation keeps, in the checkpointed state store, the smallest delivery seen
    per transaction and the micro-batch that brought it.  A transaction is written to
    ``target/batch=<id>`` only by that micro-batch, so in ``feed_id`` order each is written
    once; if an earlier delivery arrives later, it is written too and
    :func:`read_first_deliveries` lets it take the other's place.  Bodies without a transaction
    id are all kept.  The result does not depend on arrival order, batch
    sizes or restarts.
    """
    stream = stream_parquet(spark, feed_path, _table_schema(spark, feed_path), max_files_per_trigger)
    valid = fd.valid_documents(stream).select(*DEDUP_SCHEMA.fieldNames())
    # A body without a transaction id is a group of its own, so that every body is parsed once.
    guid, own = F.col("transactionInfoGUID"), F.when(F.col("transactionInfoGUID").isNull(), F.col("feed_id"))
    firsts = (valid.withColumn("_batch_time", F.current_timestamp())
              .groupBy(guid.alias("_guid"), own.alias("_own"))
              .agg(F.min(F.struct(*valid.columns, "_batch_time")).alias("_first"),
                   F.max("_batch_time").alias("_last_time"))
              .where("_first._batch_time = _last_time")
              .select("_first.*").drop("_batch_time"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    run_until_caught_up(firsts, checkpoint, handle, "update")


def read_first_deliveries(spark: SparkSession, target: str) -> DataFrame:
    rows = read_batches(spark, target, DEDUP_SCHEMA)
    keyed = first_per_key(rows.where(F.col("transactionInfoGUID").isNotNull()), ["transactionInfoGUID"], ["feed_id"])
    unkeyed = rows.where(F.col("transactionInfoGUID").isNull())
    return keyed.unionByName(unkeyed).withColumn("termEffectiveDate", epoch_millis_to_date("termEffectiveDate"))


HOURLY_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("policyNumber", T.StringType()),
    T.StructField("documents", T.LongType()), T.StructField("loaded", T.LongType()),
])


def hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def stream_hourly(spark: SparkSession, feed_path: str, target: str, checkpoint: str, *,
                  max_files_per_trigger: int | None = None) -> None:
    """Hourly received / loaded / rejected counts and distinct policies, as a stream.

    Each micro-batch parses its rows once and adds partial counts per hour and policy; late rows
    land in the hour of their own ``received_at``.  :func:`read_hourly` sums the partials, so
    arrival order and batch sizes do not matter.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("reason").isNull()
        counts = (fd.feed_documents(batch)
                  .groupBy(hour_start("received_at").alias("window_start"),
                           F.when(valid, F.col("policyNumber")).alias("policyNumber"))
                  .agg(F.count(F.lit(1)).alias("documents"), F.count_if(valid).alias("loaded")))
        write_batch(counts, target, batch_id)

    stream = stream_parquet(spark, feed_path, _table_schema(spark, feed_path), max_files_per_trigger)
    run_until_caught_up(stream, checkpoint, handle)


def read_hourly(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, HOURLY_COUNTS).groupBy("window_start").agg(
        F.sum("documents").alias("documents"), F.sum("loaded").alias("loaded"),
        F.sum(F.col("documents") - F.col("loaded")).alias("rejected"),
        F.count_distinct("policyNumber").alias("distinct_policies"))


DAILY_COUNTS = T.StructType([
    T.StructField("received_date", T.DateType()), T.StructField("documents", T.LongType()),
    T.StructField("late", T.LongType()),
])


def stream_late_arrivals(spark: SparkSession, docs_path: str, target: str, checkpoint: str, *,
                         late_days: int = 30, max_files_per_trigger: int | None = None) -> None:
    """Per arrival day: documents and those received more than ``late_days`` after their effective date."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        days = batch.select(utc_date("received_at").alias("received_date"),
                            epoch_millis_to_date("effectiveDate").alias("eff_date"))
        late = F.date_diff("received_date", "eff_date") > late_days
        counts = days.groupBy("received_date").agg(F.count(F.lit(1)).alias("documents"),
                                                   F.count_if(late).alias("late"))
        write_batch(counts, target, batch_id)

    stream = stream_parquet(spark, docs_path, _table_schema(spark, docs_path), max_files_per_trigger)
    run_until_caught_up(stream.select("received_at", "effectiveDate"), checkpoint, handle)


def read_late_arrivals(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, DAILY_COUNTS).groupBy("received_date").agg(
        F.sum("documents").cast("long").alias("documents"), F.sum("late").cast("long").alias("late"))


XML_LOADED = T.StructType([
    T.StructField("xml_id", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("company", T.StringType()), T.StructField("coverages", T.IntegerType()),
    T.StructField("risks", T.IntegerType()),
])
_REJECTED = [T.StructField("reason", T.StringType()), T.StructField("body", T.StringType())]


def stream_xml(spark: SparkSession, xml_path: str, target: str, checkpoint: str, *,
               max_files_per_trigger: int | None = None) -> None:
    """Load summaries of XML documents as they arrive; malformed ones keep a reason and their text.

    Both go to ``target`` in one write, so that every body is parsed once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(X.element_counts(X.load_xml_documents(batch), *X.rejection()), target, batch_id)

    stream = stream_parquet(spark, xml_path, _table_schema(spark, xml_path), max_files_per_trigger)
    run_until_caught_up(stream, checkpoint, handle)


def read_xml_loaded(spark: SparkSession, target: str) -> DataFrame:
    rows = read_batches(spark, target, T.StructType(XML_LOADED.fields + _REJECTED))
    return rows.where("reason is null").select(*XML_LOADED.fieldNames())


def read_xml_quarantine(spark: SparkSession, target: str) -> DataFrame:
    rows = read_batches(spark, target, T.StructType(XML_LOADED.fields + _REJECTED))
    return rows.where("reason is not null").select("xml_id", "reason", "body")
