import json

from pyspark.sql import functions as F

from docflat.plans import feed as fd
from docflat.plans import xml_policies as X

GOOD = {"policyNumber": "P1", "termEffectiveDate": 1672531200000, "fullTermAmount": 10.5,
        "accounts": [{"accountNumber": "A"}, {"accountNumber": "B"}], "extra": {"x": 1}}


def _feed(spark, bodies):
    rows = [(i, f"b{i % 2}", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "feed_id long, batch_name string, body string") \
        .withColumn("received_at", F.timestamp_micros(F.col("feed_id")))


def test_feed_reasons_and_field_level_nulls(spark):
    # Invented feed bodies: one per validation outcome.
    bodies = [
        json.dumps(GOOD),
        json.dumps(GOOD, indent=2),
        "   \n ",
        '{"policyNumber": "P1", "termEff',
        json.dumps({**GOOD, "policyNumber": 12}),
        json.dumps({k: v for k, v in GOOD.items() if k != "policyNumber"}),
        json.dumps({**GOOD, "termEffectiveDate": "2023-01-01"}),
        json.dumps({**GOOD, "fullTermAmount": "1,234.50", "accounts": {"accountNumber": "A"}}),
        json.dumps([GOOD]),
        json.dumps({**GOOD, "policyNumber": None}),
    ]
    docs = fd.feed_documents(_feed(spark, bodies)).orderBy("feed_id").collect()
    assert [d.reason for d in docs] == [None, None, "empty", "unparseable", "missing_policy_number",
                                         "missing_policy_number", "missing_term_effective_date", None,
                                         "unparseable", "missing_policy_number"]
    parsed = {r.feed_id: r for r in fd.parse_feed(_feed(spark, bodies)).collect()}
    assert parsed[0].account_count == 2 and parsed[0].fullTermAmount == 10.5
    assert str(parsed[0].termEffectiveDate) == "2023-01-01"
    assert parsed[7].fullTermAmount is None and parsed[7].account_count is None
    assert parsed[7].policyNumber == "P1"
    quarantined = {r.feed_id for r in fd.quarantine_feed(_feed(spark, bodies)).collect()}
    assert quarantined.isdisjoint(parsed) and len(quarantined) + len(parsed) == len(bodies)


def test_header_union_keeps_all_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/policy_docs.parquet")
    feed = spark.read.parquet(f"{sf001}/policy_feed.parquet")
    union = fd.header_union(docs, feed)
    assert union.count() == docs.count() + fd.parse_feed(feed).count()
    assert union.where("feed_id IS NULL").count() == docs.count()


# Invented XML bodies: a full document, an empty wrapper, a single coverage and a truncated body.
XML = [
    '<policy id="007" company="C1"><insured><givenName> Al </givenName><surname>B &amp; C</surname></insured>'
    '<coverage><code>01</code><limitAmount></limitAmount></coverage>'
    '<risks><risk><zip>00501</zip></risk><risk><zip>99950</zip></risk></risks><unknown>u</unknown></policy>',
    '<?xml version="1.0"?>\n<policy id="2">\n  <risks/>\n</policy>',
    '<policy id="3"><insured><surname>X</surname></insured><risks><risk><zip>1</zip></risk>',
]


def test_xml_load_keeps_text_and_quarantines_malformed(spark):
    xml = spark.createDataFrame(list(enumerate(XML)), "xml_id long, body string")
    docs = {r.xml_id: r for r in X.load_xml_documents(xml).collect()}
    assert docs[0].id == "007" and docs[0].insured.givenName == "Al" and docs[0].insured.surname == "B & C"
    assert [c.code for c in docs[0].coverage] == ["01"] and docs[0].coverage[0].limitAmount == ""
    assert [r.zip for r in docs[0].risks.risk] == ["00501", "99950"]
    assert docs[1].risks is None and docs[1].coverage is None and docs[1].well_formed
    assert not docs[2].well_formed
    loaded = X.loaded(xml)
    assert [r.zip for r in X.risks(loaded).orderBy("zip").collect()] == ["00501", "99950"]
    assert X.coverages(loaded).count() == 1
    counts = {r.xml_id: (r.coverages, r.risks) for r in X.element_counts(loaded).collect()}
    assert counts == {0: (1, 2), 1: (0, 0)}


def test_xml_to_json_keeps_nulls_and_text_leaves(spark):
    xml = spark.createDataFrame(list(enumerate(XML)), "xml_id long, body string")
    out = {r.xml_id: r.json for r in X.documents_as_json(xml).collect()}
    first = json.loads(out[0])
    assert first["id"] == "007" and first["risks"]["risk"][0]["zip"] == "00501"
    assert first["coverage"][0]["deductible"] is None and first["coverage"][0]["limitAmount"] == ""
    assert json.loads(out[1]) == {"id": "2", "company": None, "insured": None, "coverage": None, "risks": None}
    assert out[2] is None


# Invented bodies whose root element is hard to tell from its text, with the id that should load.
ROOTS = [
    ('<policy id="1"><!-- </policy> --><insured><surname>A</surname></insured></policy>', "1"),
    ('<policy id="2"><insured><surname><![CDATA[</policy>]]></surname></insured></policy>', "2"),
    ('<policy id="3"><policy id="x"><policy/><a/></policy><insured/></policy>\n', "3"),
    ('\ufeff<?xml version="1.0"?><!DOCTYPE policy [<!ENTITY a "b">]><policy id="4" company="a>b"/><!-- <policy> -->', "4"),
    ('<policy id="5"></policy><policy id="6"></policy>', None), ('<policy id="7"/><other/>', None),
    ('<policy id="8"></policy>text', None), ('<policy id="9"></policy><![CDATA[x]]>', None), ("<policyholder/>", None),
    ('<policy id="10"></policy></policy>', None), ('<other><policy id="11"/></other>', None), ("", None), ("text", None),
]


def test_root_element_is_told_by_structure(spark):
    xml = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(ROOTS)], "xml_id long, body string")
    found = {r.xml_id: r.id if r.well_formed else None for r in X.load_xml_documents(xml).collect()}
    assert found == {i: wanted for i, (_, wanted) in enumerate(ROOTS)}
    assert {r.xml_id for r in X.documents_as_json(xml).where("json is null").collect()} == {
        i for i, (_, wanted) in enumerate(ROOTS) if wanted is None}
