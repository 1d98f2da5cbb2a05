"""Bodies, names and exports that a lenient reader would get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docflat.functions.dates import epoch_millis_to_date
from docflat.plans.feed import feed_documents, parse_feed
from docflat.plans.policies import (
    agency_cancellation_rates,
    redeliveries,
    state_company_pivot,
    state_normalized_report,
)
from docflat.schemas import POLICY_DOCUMENT
from docflat.sources.files import read_delimited, write_delimited
from docflat.sources.xml_docs import parse_xml_bodies
from docflat.streaming.incremental import committed_runs, extract_increment, read_extracted

GOOD = '{"policyNumber":"P1","termEffectiveDate":1700000000000'


def _feed(spark, bodies):
    rows = [(i, "b", dt.datetime(2024, 1, 1), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "feed_id long, batch_name string, received_at timestamp, body string")


def test_json_body_holds_one_object_only(spark):
    # The bodies are made up for the test; most are deliberately broken.
    bodies = [GOOD + "}", f" {GOOD}}}\n", GOOD + '} {"x":1}', GOOD + "} xyz", GOOD + "}}", GOOD + "}]",
              GOOD + "},{}", "  ", "[1]", GOOD]
    found = {r.feed_id: r.reason for r in feed_documents(_feed(spark, bodies)).collect()}
    assert found == {0: None, 1: None, **dict.fromkeys(range(2, 10), "unparseable"), 7: "empty"}


def test_mistyped_fields_are_null(spark):
    bodies = [GOOD + ',"agencyCode":12,"fullTermAmount":"NaN"}', GOOD + ',"agencyCode":"A","fullTermAmount":1.5}']
    found = {r.feed_id: (r.agencyCode, r.fullTermAmount) for r in parse_feed(_feed(spark, bodies)).collect()}
    assert found == {0: (None, None), 1: ("A", 1.5)}


def test_date_out_of_range_is_null(spark):
    row = spark.range(1).select(epoch_millis_to_date(F.lit(1700000000000000000)).alias("d")).first()
    assert row.d is None


@pytest.mark.parametrize("tail, good", [("", True), ("\n <!-- end --> ", True), ("x", False), ("<a/>", False),
                                        ("<a></a>", False), ("<policy></policy>", False)])
def test_xml_holds_one_root_only(spark, tail, good):
    body = '<?xml version="1.0"?><policy id="7"><insured/></policy>' + tail
    schema = "id string"
    df = spark.createDataFrame([(body,)], "body string")
    parsed = parse_xml_bodies(df, spark.createDataFrame([], schema).schema)
    assert bool(parsed.first().well_formed) is good


def test_line_breaks_survive_the_export(spark, scratch):
    df = spark.createDataFrame([("a\nb", "c")], "x string, y string")
    write_delimited(df, f"{scratch}/csv")
    assert [tuple(r) for r in read_delimited(spark, f"{scratch}/csv").collect()] == [("a\nb", "c")]


def _documents(spark, rows):
    columns = ["transactionInfoGUID", "received_at", "companyCode", "primaryRiskState", "policyNumber"]
    values = {f.name: F.lit(None).cast(f.dataType) for f in POLICY_DOCUMENT.fields}
    df = spark.createDataFrame(rows, "g string, r timestamp, c string, s string, p string").toDF(*columns)
    return df.select("*", *[v.alias(k) for k, v in values.items() if k not in columns])


def test_increment_is_not_repeated(spark, scratch):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    docs = _documents(spark, [("a", day, "X", "PA", "P1"), ("b", day + dt.timedelta(1), "Y", "PA", "P2")])
    for upto in (day, day, day + dt.timedelta(1), day, day + dt.timedelta(1)):
        extract_increment(spark, docs, f"{scratch}/out", upto, ["Policy"])
    assert len(committed_runs(spark, f"{scratch}/out")) == 2
    assert read_extracted(spark, f"{scratch}/out", "Policy").count() == 2


def test_redeliveries_and_company_pivot(spark):
    day = dt.datetime(2024, 1, 1)
    docs = _documents(spark, [("a", day, "X", "PA", "P1"), ("a", day, "X", "PA", "P1"), ("b", day, "X", None, "P1"),
                              ("b", day, "Y", None, "P1"), ("c", day, None, "PA", "P1")])
    assert {(r.transactionInfoGUID, r.deliveries, r.identical) for r in redeliveries(docs).collect()} == {
        ("a", 2, True), ("b", 2, False)}
    assert [tuple(r) for r in state_company_pivot(docs).collect()] == [(None, 1, 1, 2), ("PA", 2, 0, 3)]


def test_agency_rates_and_state_report(spark):
    day = dt.datetime(2024, 1, 1)
    docs = _documents(spark, [("a", day, "X", " pa", "P1"), ("a", day, "X", " pa", "P1"), ("b", day, "X", "PA", "P2"),
                              ("c", day, "X", " ", "P3"), ("d", day, "X", None, "P4")])
    docs = docs.withColumns({"termEffectiveDate": F.lit(0).cast("long"), "fullTermAmount": F.lit(2.0),
                             "cancellationReason": F.when(F.col("transactionInfoGUID") == "a", "moved")})
    assert [tuple(r) for r in agency_cancellation_rates(docs).collect()] == [(None, 4, 1, 0.25)]
    assert {tuple(r) for r in state_normalized_report(docs).collect()} == {("PA", 2, 4.0), (None, 2, 4.0)}
