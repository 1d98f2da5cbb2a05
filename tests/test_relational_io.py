import json
import os

import pytest
from pyspark.sql import functions as F

from docflat.operators.profile import profile_fields
from docflat.operators.nested import unnest
from docflat.schemas import XML_POLICY
from docflat.sources.json_docs import read_json_inferred
from docflat.sources.xml_docs import read_xml


def test_unnest_rejects_clashing_names(spark):
    df = spark.createDataFrame([(1, [(1, "a")])], "id int, a array<struct<id:int, v:string>>")
    with pytest.raises(ValueError):
        unnest(df, "a", ["id"])


def test_read_xml_files_keeps_leading_zeros_and_single_elements(spark, scratch):
    # Invented XML policy file.
    path = os.path.join(scratch, "policies.xml")
    with open(path, "w") as fh:
        fh.write('<policies><policy id="007"><insured><surname>Berg</surname></insured>'
                 '<coverage><code>01</code></coverage>'
                 '<risks><risk><zip>00501</zip></risk><risk><zip>99950</zip></risk></risks></policy></policies>')
    df = read_xml(spark, path, "policy", XML_POLICY)
    row = df.first()
    assert row.id == "007" and [c.code for c in row.coverage] == ["01"]
    assert [r.zip for r in row.risks.risk] == ["00501", "99950"]
    inferred = read_xml(spark, path, "policy").first()
    assert inferred.id == "007"


def test_read_json_inferred_and_lines(spark, scratch):
    path = os.path.join(scratch, "docs.json")
    with open(path, "w") as fh:
        json.dump([{"a": 1, "b": {"c": "x"}}, {"a": 2, "d": []}], fh)
    df = read_json_inferred(spark, path)
    assert sorted(df.columns) == ["a", "b", "d"] and df.count() == 2
    lines = os.path.join(scratch, "docs.jsonl")
    with open(lines, "w") as fh:
        fh.write('{"a": 1}\n{"a": 2}\n')
    assert read_json_inferred(spark, lines, multiline=False).count() == 2


def test_profile_counts_every_field_at_its_own_level(spark, data_root):
    rows = [("a", None, [(1, [("x",)]), None, (None, [])], ("é€", 2.0)), ("", 5, None, None), ("a", 5, [(1, [None, ("",)])], (None, None))]
    df = spark.createDataFrame(rows, "s string, n long, l array<struct<i int, m array<struct<t string>>>>, o struct<u string, d double>")
    found = {r[0]: tuple(r)[1:] for r in profile_fields(df).collect()}
    assert found == {"s": (3, 0, 1, 2.0), "n": (3, 1, None, 1.0), "l.i": (3, 1, None, 1.0), "l.m.t": (2, 0, 1, 2.0),
                     "o.u": (2, 1, 2, 1.0), "o.d": (2, 1, None, 1.0)}
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "policy_docs.parquet"))
    profile = {r.field: r for r in profile_fields(docs).collect()}
    notes = docs.selectExpr("inline(accounts)").agg(F.count_distinct("note"), F.max(F.length("note"))).first()
    assert abs(profile["accounts.note"].approx_distinct - notes[0]) <= 0.05 * notes[0]
    assert profile["accounts.note"].longest == notes[1] and len(profile) == 39
