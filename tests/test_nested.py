import datetime as dt
import json
import random

from pyspark.sql import functions as F

from docflat.operators.nested import answers_all_levels, unnest, unnest_two_levels
from docflat.plans import policies as P
from docflat.schemas import POLICY_DOCUMENT, POLICY_DOCUMENT_WITH_PARTIES
from docflat.sources.json_docs import read_json_typed

# Invented policy documents covering filled, NULL and empty nested lists.
SAMPLE = [
    {"policyNumber": "P1", "termEffectiveDate": 1672531200000,
     "questionAnswers": [{"questionCode": "Q0", "sequenceNumber": 1, "textValue": "top"}],
     "accounts": [
         {"accountNumber": "A1", "accountType": "direct", "note": "n1", "questionAnswers": [
             {"questionCode": "Q1", "sequenceNumber": 1, "textValue": "yes"},
             {"questionCode": "Q2", "sequenceNumber": 2, "textValue": "no"}]},
         {"accountNumber": "A2", "accountType": "agency", "note": "n2"},
         {"accountNumber": "A3", "accountType": "direct", "note": "n3", "questionAnswers": []}]},
    {"policyNumber": "P2", "termEffectiveDate": None, "questionAnswers": [], "accounts": []},
]


def _sample(spark, tmp):
    path = f"{tmp}/policies.json"
    with open(path, "w") as fh:
        json.dump(SAMPLE, fh)
    return read_json_typed(spark, path, POLICY_DOCUMENT)


def test_flat_tables_of_the_sample(spark, scratch):
    tables = P.extract_tables(_sample(spark, scratch))
    assert tables["Policy"].count() == 2
    assert [tuple(r) for r in tables["PolicyQuestionAnswers"].collect()] == \
        [("P1", dt.date(2023, 1, 1), "Q0", 1, "top")]
    got = sorted(tuple(r) for r in tables["PolicyAccounts"].collect())
    d = dt.date(2023, 1, 1)
    assert got == [
        ("P1", d, "A1", "direct", None, "Q1", 1, "yes"),
        ("P1", d, "A1", "direct", None, "Q2", 2, "no"),
        ("P1", d, "A2", "agency", "n2", None, None, None),
    ]
    assert sorted(tuple(r) for r in tables["PolicyPartyRoles"].collect()) == got


def test_unknown_table_name_lists_valid_names(spark, scratch):
    try:
        P.extract_tables(_sample(spark, scratch), ["Policy", "Nope"])
    except ValueError as exc:
        assert "Nope" in str(exc) and "PolicyAccounts" in str(exc)
    else:
        raise AssertionError("expected an error")


def test_field_present_at_both_levels_is_one_column(spark):
    # Invented parties: sequenceNumber occurs on the party and on its answers.
    docs = spark.createDataFrame([{
        "policyNumber": "P9", "termEffectiveDate": 0, "questionAnswers": None, "accounts": None,
        "parties": [
            {"partyType": "person", "firstName": "Ann", "lastName": "Lee", "sequenceNumber": 7,
             "partyRoleType": "NamedInsured", "encryptedSSN": "ab12",
             "questionAnswers": [{"questionCode": "Q5", "sequenceNumber": 3, "textValue": "Y"}, None]},
            {"partyType": "person", "firstName": "Bo", "lastName": "Kim", "sequenceNumber": 8,
             "partyRoleType": "Driver", "questionAnswers": None},
            None,
        ]}], POLICY_DOCUMENT_WITH_PARTIES)
    rows = P.party_roles(P.with_dates(docs, "UTC", ["termEffectiveDate"]))
    assert rows.columns.count("sequenceNumber") == 1
    got = sorted((r.firstName or "", r.sequenceNumber or 0, r.questionCode or "", r.encryptedSSN or "")
                 for r in rows.collect())
    assert got == [("", 0, "", ""), ("Ann", 0, "", ""), ("Ann", 3, "Q5", ""), ("Bo", 8, "", "")]


def _composed(df):
    """The two-level rule spelled out as union of answer rows and answer-less account rows."""
    keys = ["policyNumber", "termEffectiveDate"]
    accounts = unnest(df, "accounts", keys)
    answers = (unnest(accounts.where(F.size("questionAnswers") > 0), "questionAnswers",
                      keys + ["accountNumber", "accountType"]))
    plain = accounts.where(F.col("questionAnswers").isNull()).drop("questionAnswers")
    return plain.unionByName(answers, allowMissingColumns=True)


def _random_docs(seed):
    rnd = random.Random(seed)
    docs = []
    for i in range(60):
        accounts = None if rnd.random() < 0.15 else []
        for j in range(rnd.randint(0, 4) if accounts is not None else 0):
            if rnd.random() < 0.1:
                accounts.append(None)
                continue
            answers = rnd.choice([None, [], "fill"])
            if answers == "fill":
                answers = [None if rnd.random() < 0.1 else
                           {"questionCode": f"Q{k}", "sequenceNumber": k, "textValue": rnd.choice(["Y", " n", ""])}
                           for k in range(rnd.randint(1, 3))]
            accounts.append({"accountNumber": f"A{i}-{j}", "accountType": rnd.choice(["direct", None]),
                             "note": rnd.choice(["x y", None]), "questionAnswers": answers})
        docs.append({"policyNumber": f"P{i}", "termEffectiveDate": i, "questionAnswers": None,
                     "accounts": accounts})
    return docs


def test_one_pass_rule_equals_the_composed_rule(spark):
    for seed in range(3):
        df = spark.createDataFrame(_random_docs(seed), POLICY_DOCUMENT)
        one = unnest_two_levels(df, "accounts", "questionAnswers", ["policyNumber", "termEffectiveDate"],
                                ["accountNumber", "accountType"])
        composed = _composed(df).select(*one.columns)
        assert sorted(map(str, one.collect())) == sorted(map(str, composed.collect()))


def test_one_pass_rule_plans_one_scan_and_no_exchange(spark, sf001):
    df = spark.read.parquet(f"{sf001}/policy_docs.parquet")
    plan = P.policy_accounts_table(P.with_dates(df, "UTC", ["termEffectiveDate"]))._jdf \
        .queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_answers_all_levels_matches_a_python_walk(spark):
    docs = _random_docs(7)
    for d in docs:
        d["questionAnswers"] = [{"questionCode": "T", "sequenceNumber": 1, "textValue": "t"}, None]
        d["parties"] = [{"sequenceNumber": 4, "questionAnswers": [
            {"questionCode": "R", "sequenceNumber": 2, "textValue": "r"}]}, None]
    df = spark.createDataFrame(docs, POLICY_DOCUMENT_WITH_PARTIES)
    got = sorted(map(tuple, answers_all_levels(df, ["policyNumber"]).collect()), key=str)
    want = []
    for d in docs:
        for q in d["questionAnswers"] or []:
            if q is not None:
                want.append((d["policyNumber"], "policy", None, q["questionCode"], q["sequenceNumber"], q["textValue"]))
        for a in d["accounts"] or []:
            for q in (a or {}).get("questionAnswers") or []:
                if q is not None:
                    want.append((d["policyNumber"], "account", a["accountNumber"], q["questionCode"],
                                 q["sequenceNumber"], q["textValue"]))
        for p in d["parties"] or []:
            for q in (p or {}).get("questionAnswers") or []:
                if q is not None:
                    want.append((d["policyNumber"], "party", "4", q["questionCode"], q["sequenceNumber"], q["textValue"]))
    assert got == sorted(want, key=str)
