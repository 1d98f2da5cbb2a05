"""Marker-based incremental loads that survive stops.

``extract_increment`` derives the flat policy tables from the documents received after the
last committed high mark and at or before a new one.  Each run writes its rows to
``<table>/run=<n>`` and then commits by writing the marker ``_runs/run=<n>`` holding its mark.
Readers only see committed runs, so a run stopped midway leaves no visible rows, and the next
attempt reuses the same run number and overwrites the partial output.

``add_agency_days`` keeps small daily summaries in the same way, and ``add_to_history`` the states of
policy terms.

``load_feed_batches`` loads inbound feed batches as units in the same way: one run takes all
batches that no committed run holds, and a stopped run is redone whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflat.functions.dates import utc_date
from docflat.operators.profile import sketched
from docflat.operators.quality import write_checked
from docflat.plans import feed as fd
from docflat.plans.policies import EXTRACTORS, extract_tables
from docflat.plans.term_history import TRACKED, delivered_states, term_states, unbroken_periods
from docflat.sources.fs import exists, list_names, read_text, write_text

_RUNS = "_runs"


def committed_runs(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed run numbers and their high marks (ISO instants)."""
    runs = {}
    for name in list_names(spark, f"{root}/{_RUNS}"):
        if name.startswith("run=") and not name.endswith(".tmp"):
            runs[int(name.split("=", 1)[1])] = read_text(spark, f"{root}/{_RUNS}/{name}")
    return runs


def _micros(instant: dt.datetime) -> int:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def load_increment(spark: SparkSession, documents: DataFrame, root: str, upto: dt.datetime,
                   write: Callable[[DataFrame, int], None]) -> int:
    """Hand the documents received in (last mark, ``upto``] and the new run's number to ``write``; returns the run.

    Nothing is done, and the last run returned, if ``upto`` is not after the last mark.
    """
    runs = committed_runs(spark, root)
    if runs and _micros(upto) <= _micros(dt.datetime.fromisoformat(runs[max(runs)])):
        return max(runs)
    run = max(runs, default=0) + 1
    new = documents.where(F.col("received_at") <= F.timestamp_micros(F.lit(_micros(upto))))
    if runs:
        last = dt.datetime.fromisoformat(runs[max(runs)])
        new = new.where(F.col("received_at") > F.timestamp_micros(F.lit(_micros(last))))
    write(new, run)
    write_text(spark, f"{root}/{_RUNS}/run={run}", upto.isoformat())
    return run


def extract_increment(spark: SparkSession, documents: DataFrame, root: str, upto: dt.datetime,
                      names=None, zone: str = "UTC") -> int:
    """Append the flat tables of documents received in (last mark, ``upto``]; returns the run."""
    def write(new: DataFrame, run: int) -> None:
        for name, table in extract_tables(new, names, zone).items():
            table.write.mode("overwrite").parquet(f"{root}/{name}/run={run}")

    return load_increment(spark, documents, root, upto, write)


def read_extracted(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Rows of table ``name`` from committed runs only (None before the first run)."""
    runs = sorted(committed_runs(spark, root))
    if not runs or not exists(spark, f"{root}/{name}"):
        return None
    return spark.read.parquet(f"{root}/{name}").where(F.col("run").isin(runs)).drop("run")


def extracted_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = []
    for name in EXTRACTORS:
        table = read_extracted(spark, root, name)
        counts.append((name, 0 if table is None else table.count()))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


_BATCH_NAME = T.StructType([T.StructField("batch_name", T.StringType())])


def _read_runs(spark: SparkSession, path: str, runs: list[int], schema: T.StructType) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", path)
            .parquet(*[f"{path}/run={run}" for run in runs]).select(*schema.fieldNames()))


def add_to_history(spark: SparkSession, documents: DataFrame, root: str) -> None:
    """Add documents to the stored history of policy terms, as one run.

    Documents may come in any order and batches, also late or repeated: a run only stores what states are
    formed from, and periods are formed when the history is read.
    """
    run = max(committed_runs(spark, root), default=0) + 1
    delivered_states(documents, TRACKED).write.mode("overwrite").parquet(f"{root}/states/run={run}")
    write_text(spark, f"{root}/{_RUNS}/run={run}", dt.datetime.now(dt.timezone.utc).isoformat())


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The history of every term from all committed runs; None before the first."""
    runs = sorted(committed_runs(spark, root))
    if not runs:
        return None
    states = spark.read.option("basePath", f"{root}/states").parquet(*[f"{root}/states/run={run}" for run in runs])
    return unbroken_periods(term_states(states))


#: Sketches of 2**14 registers estimate within 1 % as a rule, and take at most some 20 KB.
SKETCH_SIZE = 14
AGENCY_DAYS = T.StructType([T.StructField("agencyCode", T.StringType()), T.StructField("day", T.DateType()),
                            T.StructField("policies", T.BinaryType())])


def add_agency_days(spark: SparkSession, documents: DataFrame, root: str, upto: dt.datetime) -> int:
    """Add a sketch of the policies per agency and arrival day, for documents received since the last run."""
    def write(new: DataFrame, run: int) -> None:
        (new.where(F.col("agencyCode").isNotNull() & F.col("policyNumber").isNotNull())
         .groupBy("agencyCode", utc_date("received_at").alias("day"))
         .agg(F.hll_sketch_agg(sketched("policyNumber"), SKETCH_SIZE).alias("policies"))
         .write.mode("overwrite").parquet(f"{root}/agency_days/run={run}"))

    return load_increment(spark, documents, root, upto, write)


def distinct_policies(spark: SparkSession, root: str, *period: Column) -> DataFrame:
    """Estimated distinct policies per agency and ``period`` (an expression of ``day``), from sketches alone."""
    days = _read_runs(spark, f"{root}/agency_days", sorted(committed_runs(spark, root)), AGENCY_DAYS)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("policies"))
    return days.groupBy("agencyCode", *period).agg(estimate.cast("double").alias("approx_policies"))


def load_feed_batches(spark: SparkSession, feed: DataFrame, root: str) -> None:
    """Load every feed batch that no committed run holds.

    One run takes all pending batches in one pass: valid bodies and rejected ones (with their
    reason and text) go to ``root/data/run=<n>``, the batch names to ``root/batches/run=<n>``.
    """
    runs = sorted(committed_runs(spark, root))
    done = _read_runs(spark, f"{root}/batches", runs, _BATCH_NAME).select(F.col("batch_name").alias("_done"))
    pending = feed.join(done, F.col("batch_name").eqNullSafe(F.col("_done")), "left_anti")
    if pending.isEmpty():
        return
    run = max(runs, default=0) + 1
    rows = fd.parsed_rows(fd.feed_documents(pending), extra=("batch_name", "reason", "body"))
    write_checked(rows, F.col("reason"), f"{root}/data/run={run}")
    pending.select("batch_name").distinct().write.mode("overwrite").parquet(f"{root}/batches/run={run}")
    write_text(spark, f"{root}/{_RUNS}/run={run}", dt.datetime.now(dt.timezone.utc).isoformat())


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows of committed runs."""
    return _read_feed(spark, root).where("reason is null").drop("reason", "body")


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Rejected bodies of committed runs, each with its reason."""
    return _read_feed(spark, root).where("reason is not null").select("feed_id", "batch_name", "reason", "body")


def _read_feed(spark: SparkSession, root: str) -> DataFrame:
    return _read_runs(spark, f"{root}/data", sorted(committed_runs(spark, root)), fd.LOADED_FEED)


def batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: documents, loaded and rejected rows."""
    return _read_feed(spark, root).groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
