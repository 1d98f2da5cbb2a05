"""Restartable load jobs over stored tables: functions of ``(spark, base_dir)``.

Each job loads what has arrived since its last run into ``out_dir`` and returns the loaded result.
``max_files_per_trigger`` cuts a stream's backlog into micro-batches of that many files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.session import read_table, work_dir
from docflat.streaming import feed_stream as fs
from docflat.streaming import incremental as inc


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def policy_feed_dedup_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """First delivery of every transaction in the valid feed, ingested as a restartable stream."""
    root = out_dir or work_dir(spark, "policy_feed_dedup_ingest")
    fs.ingest_first_deliveries(spark, _path(base_dir, "policy_feed"), f"{root}/target", f"{root}/checkpoint",
                               max_files_per_trigger=max_files_per_trigger)
    return fs.read_first_deliveries(spark, f"{root}/target")


def policy_feed_stream_hourly(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly received, loaded and rejected feed documents and distinct policies, as a stream."""
    root = out_dir or work_dir(spark, "policy_feed_stream_hourly")
    fs.stream_hourly(spark, _path(base_dir, "policy_feed"), f"{root}/target", f"{root}/checkpoint",
                     max_files_per_trigger=max_files_per_trigger)
    return fs.read_hourly(spark, f"{root}/target")


def late_arrival_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival day, documents and late documents, as a stream."""
    root = out_dir or work_dir(spark, "late_arrival_daily")
    fs.stream_late_arrivals(spark, _path(base_dir, "policy_docs"), f"{root}/target", f"{root}/checkpoint",
                            max_files_per_trigger=max_files_per_trigger)
    return fs.read_late_arrivals(spark, f"{root}/target")


def policy_xml_stream_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """XML documents loaded as a restartable stream with a quarantine for malformed bodies."""
    root = out_dir or work_dir(spark, "policy_xml_stream_load")
    fs.stream_xml(spark, _path(base_dir, "policy_xml"), f"{root}/target", f"{root}/checkpoint",
                  max_files_per_trigger=max_files_per_trigger)
    return fs.read_xml_loaded(spark, f"{root}/target")


def policy_feed_restartable_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed batches loaded as units into a target and a quarantine, with a per-batch report."""
    root = out_dir or work_dir(spark, "policy_feed_restartable_load")
    feed = read_table(spark, base_dir, "policy_feed")
    inc.load_feed_batches(spark, feed, root)
    return inc.batch_report(spark, root)


def last_arrival(docs: DataFrame) -> dt.datetime | None:
    """The latest arrival time in the data (UTC), None without any."""
    micros = docs.agg(F.unix_micros(F.max("received_at"))).first()[0]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def policy_extract_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four flat policy tables extended with the documents received since the last run."""
    root = out_dir or work_dir(spark, "policy_extract_incremental")
    docs = read_table(spark, base_dir, "policy_docs")
    if mark := last_arrival(docs):
        inc.extract_increment(spark, docs, root, mark)
    return inc.extracted_counts(spark, root)


def policy_term_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole history of every policy term as periods without a change."""
    root = out_dir or work_dir(spark, "policy_term_history")
    inc.add_to_history(spark, read_table(spark, base_dir, "policy_docs"), root)
    return inc.read_history(spark, root)


def agency_policies_by_year(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct policies per agency and year of arrival, from stored daily summaries."""
    root = out_dir or work_dir(spark, "agency_policies_by_year")
    docs = read_table(spark, base_dir, "policy_docs")
    if mark := last_arrival(docs):
        inc.add_agency_days(spark, docs, root, mark)
    return inc.distinct_policies(spark, root, F.year("day").alias("year"))
