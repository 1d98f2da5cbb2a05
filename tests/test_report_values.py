"""Reports on small invented documents with the expected rows written out."""

import datetime as dt
import json

from pyspark.sql import functions as F

from docflat.plans import feed, parties, xml_policies
from docflat.plans.policy_jobs import extract_json_files, policy_header_to_json
from docflat.schemas import STORED_POLICY


def _stored(spark, rows):
    """Stored policy documents from dictionaries; absent fields are NULL."""
    return spark.createDataFrame([{f: r.get(f) for f in STORED_POLICY.fieldNames()} for r in rows], STORED_POLICY)


def _insured(first, last, role="NamedInsured"):
    return {"firstName": first, "lastName": last, "partyRoleType": role}


XML = [
    (1, '<policy id="P1"><insured><surname> Berg </surname></insured>'
        '<coverage><code>A</code><limitAmount>10.5</limitAmount></coverage>'
        '<coverage><code>A</code><limitAmount>many</limitAmount></coverage>'
        '<risks><risk><zip>00501</zip></risk><risk><zip>1</zip></risk></risks></policy>'),
    (2, '<policy id="P2"><insured><surname>Diaz</surname></insured>'
        '<coverage><code>A</code><limitAmount>2</limitAmount></coverage>'
        '<risks><risk><zip>00501</zip></risk></risks></policy>'),
    (3, '<policy id="P3"><coverage><code>A</code>'),
]


def test_xml_reports(spark):
    docs = xml_policies.loaded(spark.createDataFrame(XML, "xml_id long, body string"))
    assert [tuple(r) for r in xml_policies.coverage_code_counts(docs).collect()] == [("A", 3, 2, 12.5)]
    addresses = spark.createDataFrame([("00501",), ("00501",), ("501",), (None,)], "zip_code string")
    assert {tuple(r) for r in xml_policies.risk_zip_address_counts(docs, addresses).collect()} == {
        ("00501", 2, 2), ("1", 1, 0)}
    policies = _stored(spark, [{"policyNumber": "P1", "parties": [_insured("A", "Berg"), _insured("B", "X", "Driver")]},
                               {"policyNumber": "P1", "parties": None}, {"policyNumber": "P9", "parties": []}])
    assert {(r.xml_id, r.docs, r.matches) for r in xml_policies.insured_check(docs, policies).collect()} == {
        (1, 2, 1), (2, 0, 0)}


def test_insured_persons(spark):
    policies = _stored(spark, [{"policyNumber": p, "parties": [_insured(" Ada", "OKAFOR"), _insured("No", "One")]}
                               for p in ("P1", "P2", "P2")])
    people = spark.createDataFrame([(("ada", "Okafor "),), (("Ada", "Okafor"),), (None,)],
                                   "name struct<givenName:string, surname:string>")
    assert [tuple(r)[2:] for r in parties.insured_person_match(policies, people).collect()] == [(2, 2)]


def test_schema_report(spark):
    bodies = spark.createDataFrame([('{"a": 1}',), ('{"a": 2, "b": ["x"]}',), ('{"a',)], "body string")
    assert [tuple(r) for r in feed.feed_schema_report(bodies).collect()] == [
        ("OBJECT<a: BIGINT, b: ARRAY<STRING>>", 2, 1)]


def test_header_json_keeps_nulls(spark, scratch):
    docs = _stored(spark, [{"transactionInfoGUID": "T", "policyNumber": "P", "effectiveDate": 0,
                            "received_at": dt.datetime(2024, 1, 1)}])
    docs.write.parquet(f"{scratch}/policy_docs.parquet")
    row = policy_header_to_json(spark, scratch, f"{scratch}/out").first()
    found = json.loads(row.json)
    assert (found["policyNumber"], found["effectiveDate"], found["termType"], len(found)) == ("P", "1970-01-01", None, 15)
    assert [json.loads(r.value) for r in spark.read.text(f"{scratch}/out").collect()] == [found]


def test_flat_tables_of_json_files(spark, scratch):
    answers = [{"questionCode": "Q", "sequenceNumber": 1, "textValue": "yes"}]
    docs = [{"policyNumber": "P1", "termEffectiveDate": 0, "questionAnswers": answers * 2,
             "accounts": [{"accountNumber": "A", "questionAnswers": answers}]}, {"policyNumber": "P2"}]
    with open(f"{scratch}/documents.json", "w") as file:
        json.dump(docs, file, indent=1)
    counts = extract_json_files(spark, f"{scratch}/documents.json", f"{scratch}/tables")
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        "Policy": 2, "PolicyQuestionAnswers": 2, "PolicyAccounts": 1, "PolicyPartyRoles": 1}
    row = spark.read.parquet(f"{scratch}/tables/PolicyAccounts").first()
    assert (row.policyNumber, row.accountNumber, row.textValue) == ("P1", "A", "yes")


def test_plans_shuffle_no_nested_columns(spark):
    from docflat.plans.policies import policies_without_accounts, redeliveries

    docs = _stored(spark, [{"policyNumber": "P1", "termEffectiveDate": 0, "accounts": []}]).where(F.rand() < 2)
    for report in (policies_without_accounts, redeliveries):
        plan = report(docs)._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.rindex("Aggregate")]
        assert "accounts#" not in above and "parties#" not in above
