import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docflat.operators.dedup import first_per_key
from docflat.plans import feed as fd
from docflat.plans import policies as P
from docflat.streaming import feed_stream as fs
from docflat.streaming import incremental as inc

FEED_SCHEMA = pa.schema([("feed_id", pa.int64()), ("batch_name", pa.string()),
                         ("received_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _feed_rows(n=120, seed=3):
    """Invented feed rows: repeated transactions, invalid bodies, late arrivals and no-GUID bodies."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        guid = None if i % 17 == 0 else f"G{rnd.randint(0, 40)}"
        body = {"policyNumber": f"P{rnd.randint(0, 9)}", "termEffectiveDate": 1700000000000 + i,
                "transactionInfoGUID": guid}
        text = json.dumps(body)
        if i % 11 == 0:
            text = text[:20]
        late = dt.timedelta(hours=-rnd.randint(0, 30)) if i % 9 == 0 else dt.timedelta(0)
        rows.append({"feed_id": i, "batch_name": f"batch-{i // 25}",
                     "received_at": T0 + dt.timedelta(minutes=17 * i) + late, "body": text})
    return rows


def _write_files(folder, rows, start, size, shuffle=False):
    """Write rows as files arriving one second apart (in a shuffled order when asked)."""
    os.makedirs(folder, exist_ok=True)
    chunks = list(enumerate(range(0, len(rows), size)))
    if shuffle:
        random.Random(start).shuffle(chunks)
    arrival = 1_700_000_000 + start * 1000
    for n, (k, lo) in enumerate(chunks):
        path = os.path.join(folder, f"feed-{start + k:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows[lo:lo + size], FEED_SCHEMA), path)
        os.utime(path, (arrival + n, arrival + n))


def _expected_first_deliveries(spark, rows):
    feed = spark.createDataFrame(rows, "feed_id long, batch_name string, received_at timestamp, body string")
    valid = fd.valid_documents(feed).select(*fs.DEDUP_SCHEMA.fieldNames())
    keyed = first_per_key(valid.where("transactionInfoGUID IS NOT NULL"), ["transactionInfoGUID"], ["feed_id"])
    both = keyed.unionByName(valid.where("transactionInfoGUID IS NULL"))
    return sorted(r.feed_id for r in both.collect())


def test_dedup_ingest_survives_restarts_and_batch_sizes(spark, scratch):
    rows = _feed_rows()
    want = _expected_first_deliveries(spark, rows)
    results = []
    for files_per_trigger, file_size, shuffle in ((1, 10, False), (None, 40, False), (2, 7, True)):
        root = os.path.join(scratch, f"run-{files_per_trigger}")
        src = os.path.join(root, "incoming")
        _write_files(src, rows[:60], 0, file_size, shuffle)
        fs.ingest_first_deliveries(spark, src, f"{root}/target", f"{root}/ck", max_files_per_trigger=files_per_trigger)
        # Stop, more files arrive, restart twice.
        _write_files(src, rows[60:], 100, file_size, shuffle)
        fs.ingest_first_deliveries(spark, src, f"{root}/target", f"{root}/ck", max_files_per_trigger=files_per_trigger)
        fs.ingest_first_deliveries(spark, src, f"{root}/target", f"{root}/ck", max_files_per_trigger=files_per_trigger)
        got = sorted(r.feed_id for r in fs.read_first_deliveries(spark, f"{root}/target").collect())
        results.append(got)
    for got in results:
        assert (sorted(set(got) - set(want)), sorted(set(want) - set(got)), len(got)) == ([], [], len(want))


def test_dedup_ingest_writes_each_transaction_once_in_feed_order(spark, scratch):
    src = os.path.join(scratch, "incoming")
    body = json.dumps({"policyNumber": "P", "termEffectiveDate": 1700000000000, "transactionInfoGUID": "G"})
    rows = [{"feed_id": i, "batch_name": "b", "received_at": T0, "body": body} for i in (5, 6, 7, 2, 9)]
    _write_files(src, rows, 0, 1)
    fs.ingest_first_deliveries(spark, src, f"{scratch}/target", f"{scratch}/ck", max_files_per_trigger=1)
    # The earlier delivery that arrived late is written too, and takes the place of the first.
    assert sorted(r.feed_id for r in spark.read.parquet(f"{scratch}/target").collect()) == [2, 5]
    assert [r.feed_id for r in fs.read_first_deliveries(spark, f"{scratch}/target").collect()] == [2]


def test_numeric_batch_names_stay_text(spark, scratch):
    rows = [{**r, "batch_name": name} for r, name in zip(_feed_rows(3), ("0000", "0001", None))]
    feed = spark.createDataFrame(rows, "feed_id long, batch_name string, received_at timestamp, body string")
    for _ in range(2):
        inc.load_feed_batches(spark, feed, scratch)
    assert {(r.batch_name, r.documents) for r in inc.batch_report(spark, scratch).collect()} == {
        ("0000", 1), ("0001", 1), (None, 1)}


def test_hourly_stream_equals_batch_counts(spark, scratch):
    rows = _feed_rows()
    src = os.path.join(scratch, "incoming")
    _write_files(src, rows[:50], 0, 7)
    fs.stream_hourly(spark, src, f"{scratch}/target", f"{scratch}/ck", max_files_per_trigger=2)
    _write_files(src, rows[50:], 100, 7)
    fs.stream_hourly(spark, src, f"{scratch}/target", f"{scratch}/ck", max_files_per_trigger=2)
    got = sorted(tuple(r) for r in fs.read_hourly(spark, f"{scratch}/target").collect())
    feed = spark.createDataFrame(rows, "feed_id long, batch_name string, received_at timestamp, body string")
    docs = fd.feed_documents(feed).withColumn("window_start", fs.hour_start("received_at"))
    valid = F.col("reason").isNull()
    want = docs.groupBy("window_start").agg(
        F.count(F.lit(1)), F.count_if(valid), F.count_if(~valid),
        F.count_distinct(F.when(valid, F.col("policyNumber"))))
    assert got == sorted(tuple(r) for r in want.collect())


def test_feed_batches_load_once_and_redo_interrupted_batches(spark, scratch):
    rows = _feed_rows()
    feed = spark.createDataFrame(rows, "feed_id long, batch_name string, received_at timestamp, body string")
    root = os.path.join(scratch, "load")
    inc.load_feed_batches(spark, feed.where("batch_name = 'batch-0'"), root)
    # A second run stopped after it wrote some rows and before it committed.
    stray = spark.read.schema(fd.LOADED_FEED).parquet(f"{root}/data/run=1").limit(1)
    stray.write.parquet(f"{root}/data/run=2/outcome=clean")
    assert {r.batch_name for r in inc.batch_report(spark, root).collect()} == {"batch-0"}
    inc.load_feed_batches(spark, feed, root)
    inc.load_feed_batches(spark, feed, root)
    assert sorted(inc.committed_runs(spark, root)) == [1, 2]
    bodies = {r["feed_id"]: r["body"] for r in rows}
    assert all(r.reason and r.body == bodies[r.feed_id] for r in inc.read_rejected(spark, root).collect())
    loaded = inc.read_loaded(spark, root)
    assert loaded.count() == loaded.select("feed_id").distinct().count() == fd.parse_feed(feed).count()
    report = {r.batch_name: (r.documents, r.loaded, r.rejected) for r in inc.batch_report(spark, root).collect()}
    for name, (docs, ok, bad) in report.items():
        assert docs == ok + bad == sum(1 for r in rows if r["batch_name"] == name)


def test_incremental_extract_resumes_without_partial_rows(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/policy_docs.parquet")
    root = os.path.join(scratch, "extract")
    inc.extract_increment(spark, docs, root, dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc))
    # A second run stopped after writing one table and before committing.
    P.extract_tables(docs, ["Policy"])["Policy"].write.mode("overwrite").parquet(f"{root}/Policy/run=2")
    assert inc.read_extracted(spark, root, "Policy").count() < docs.count()
    inc.extract_increment(spark, docs, root, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    inc.extract_increment(spark, docs, root, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    got = {r.table_name: r.row_count for r in inc.extracted_counts(spark, root).collect()}
    full = {n: t.count() for n, t in P.extract_tables(docs).items()}
    assert got == full


def test_xml_stream_puts_every_document_in_one_place(spark, sf001, scratch):
    xml = spark.read.parquet(f"{sf001}/policy_xml.parquet")
    src = os.path.join(scratch, "xml")
    xml.repartition(5, "xml_id").write.parquet(src)
    fs.stream_xml(spark, src, f"{scratch}/target", f"{scratch}/ck", max_files_per_trigger=2)
    fs.stream_xml(spark, src, f"{scratch}/target", f"{scratch}/ck", max_files_per_trigger=2)
    loaded = [r.xml_id for r in fs.read_xml_loaded(spark, f"{scratch}/target").collect()]
    bad = [r.xml_id for r in fs.read_xml_quarantine(spark, f"{scratch}/target").collect()]
    assert len(set(loaded)) == len(loaded) and set(loaded).isdisjoint(bad)
    assert sorted(loaded + bad) == sorted(r.xml_id for r in xml.collect())
