import datetime as dt
import json
import os
import random
import re

from pyspark.sql import functions as F

from docflat.plans import feed as fd
from docflat.plans import parties as pt
from docflat.plans import policy_jobs
from docflat.plans.premium import spread_over_months
from docflat.schemas import STORED_POLICY

PARTIES = "policyNumber string, parties array<struct<partyRoleType string, firstName string, lastName string>>"
PEOPLE = "person_id long, name struct<givenName string, surname string>"


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_match_finds_every_close_pair(spark):
    rnd = random.Random(8)

    def misspelled(name):
        for _ in range(rnd.randint(0, 2)):
            at = rnd.randint(0, len(name))
            name = name[:at] + rnd.choice(["", "x", "é", "\n"]) + name[at + rnd.randint(0, 1):]
        return name

    # Invented names, some of them empty or a single letter.
    names = [(rnd.choice(["anna", "ann", "jo", "é", ""]), rnd.choice(["smith", "smyth", "o", "", "li"])) for _ in range(60)]
    insured = [(f"P{i % 40}", [("NamedInsured", misspelled(f).upper(), misspelled(s))]) for i, (f, s) in enumerate(names)]
    people = [(i, (misspelled(f), misspelled(s))) for i, (f, s) in enumerate(names)]
    insured += [("P1", None), (None, [("Driver", "anna", "smith"), ("NamedInsured", None, "smith"), None])]
    people += [(900, None), (901, (None, "smith"))]
    policies, documents = spark.createDataFrame(insured, PARTIES), spark.createDataFrame(people, PEOPLE)
    left = {(r.first_name, r.last_name): r.policies for r in pt.insured_names(policies).collect()}
    right = {(r.first_name, r.last_name): r.people for r in pt.person_names(documents).collect()}
    expected = sorted((*a, *b, d, n, m) for a, n in left.items() for b, m in right.items()
                      if (d := _edit_distance(a[0], b[0]) + _edit_distance(a[1], b[1])) <= 2)
    found = sorted(map(tuple, pt.insured_person_fuzzy_match(policies, documents).collect()))
    assert found == expected and {r[4] for r in found} == {0, 1, 2}
    exact = pt.insured_person_match(policies, documents).collect()
    assert sorted((r[0], r[1], r[5], r[6]) for r in found if r[4] == 0) == sorted(map(tuple, exact))


def test_fuzzy_match_never_broadcasts_the_forms_of_names(spark, capsys):
    policies = spark.createDataFrame([("P1", [("NamedInsured", "Anna", "Smith")])], PARTIES)
    documents = spark.createDataFrame([(1, ("ana", "smith"))], PEOPLE)
    found = pt.insured_person_fuzzy_match(policies, documents)
    assert [tuple(r) for r in found.collect()] == [("anna", "smith", "ana", "smith", 1, 1, 1)]
    found.explain()
    plan = capsys.readouterr().out
    joins = [line for line in plan.split("Initial Plan")[0].splitlines() if "Join [form" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_party_master_on_odd_documents(spark, capsys):
    rnd = random.Random(5)
    values = [None, "", " \u00a0", "a", "B ", "é"]
    # Invented documents of a few people, some of them received at the same moment.
    rows = [{"transactionInfoGUID": f"G{i:03d}", "received_at": dt.datetime(2020, 1, 1, rnd.randint(0, 5)),
             "policyNumber": rnd.choice([None, "", "P1", "P2", "P3"]),
             "parties": rnd.choice([None, []] + 6 * [[rnd.choice([None] + 5 * [
                 {"encryptedSSN": rnd.choice([None, "", " ", *"stuvwxyz"]), **{f: rnd.choice(values) for f in pt.PERSON_FIELDS}}])
                 for _ in range(rnd.randint(1, 4))]])} for i in range(80)]
    rows.append({"transactionInfoGUID": "H", "received_at": dt.datetime(2020, 1, 1), "policyNumber": None,
                 "parties": [{"encryptedSSN": "no policy, all blank", "contact": " "}]})
    latest, policies = {}, {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["transactionInfoGUID"])):
        for p in r["parties"] or []:
            if p and p["encryptedSSN"]:
                known = latest.setdefault(p["encryptedSSN"], dict.fromkeys(pt.PERSON_FIELDS))
                known.update({f: p[f] for f in pt.PERSON_FIELDS if (p.get(f) or "").strip()})
                policies.setdefault(p["encryptedSSN"], set()).update({r["policyNumber"]} - {None})
    found = pt.party_master(spark.createDataFrame(rows + rows[:20], STORED_POLICY).repartition(7))
    expected = [(ssn, *known.values(), len(policies[ssn])) for ssn, known in latest.items()]
    assert len(expected) > 8 and sorted(map(tuple, found.collect())) == sorted(expected)
    # What is dealt out by policy holds no texts of the person.
    found.explain("formatted")
    dealt = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(.*policyNumber", capsys.readouterr().out)
    assert dealt and all(len(columns.split(", ")) == 2 for columns in dealt)


def test_months_add_up_to_the_whole_amount(spark):
    day = dt.date
    terms = [(1, 100.0, day(2023, 1, 31), day(2024, 1, 31), day(2024, 1, 31)), (2, 0.1, day(2024, 2, 29), day(2024, 3, 1), day(2024, 3, 1)),
             (3, 366.0, day(2024, 1, 1), day(2025, 1, 1), day(2024, 2, 2)), (4, 5.0, day(2024, 1, 1), day(2024, 1, 1), day(2024, 1, 1)),
             (5, 5.0, day(2024, 1, 1), day(2024, 6, 1), day(2023, 1, 1))]
    df = spark.createDataFrame(terms, "id long, amount double, start date, ends date, stops date")
    parts = spread_over_months(df, "amount", "start", "ends", "stops").orderBy("id", "month_start").collect()
    total = {i: sum(p.part for p in parts if p.id == i) for i in (1, 2, 3, 4, 5)}
    assert {i: round(x, 9) for i, x in total.items()} == {1: 100.0, 2: 0.1, 3: 32.0, 4: 0, 5: 0}
    assert [p.month_start for p in parts if p.id == 3] == [day(2024, 1, 1), day(2024, 2, 1)]
    assert len([p for p in parts if p.id == 1]) == 13


def test_repairs_change_only_what_has_a_known_form(spark):
    good = {"policyNumber": "P1", "termEffectiveDate": 1672531200000, "fullTermAmount": 10.5, "accounts": [{"accountNumber": "A"}]}
    # Invented feed bodies with fields in another form, and what should come of each.
    cases = [
        ({}, []), ({"termEffectiveDate": "2023-01-01"}, ["termEffectiveDate"]), ({"termEffectiveDate": "2023-02-30"}, None),
        ({"termEffectiveDate": "2023-1-1"}, None), ({"termEffectiveDate": None}, None), ({"policyNumber": 5}, None),
        ({"fullTermAmount": "-1,234.50"}, ["fullTermAmount"]), ({"fullTermAmount": "12,34"}, []), ({"fullTermAmount": "1.2\n"}, []),
        ({"fullTermAmount": ".5"}, []), ({"accounts": {"accountNumber": "A"}, "offSetAmount": "7"}, ["accounts", "offSetAmount"]),
        ({"accounts": {"accountNumber": 3, "questionAnswers": [{"questionCode": "Q"}]}}, ["accounts"]), ({"accounts": "A"}, []),
    ]
    rows = [(i, json.dumps({**good, **change})) for i, (change, _) in enumerate(cases)] + [(90, "[]"), (91, ""), (92, "{} {}")]
    feed = spark.createDataFrame(rows, "feed_id long, body string").withColumn("received_at", F.timestamp_seconds("feed_id"))
    documents = {r.feed_id: r for r in fd.repaired_documents(feed).collect()}
    assert {i: r.repaired for i, r in documents.items()} == {i: x for i, (_, x) in enumerate(cases) if x is not None}
    assert documents[1].termEffectiveDate == dt.date(2023, 1, 1) and documents[6].fullTermAmount == -1234.5
    assert documents[7].fullTermAmount is None and documents[12].accounts is None
    assert documents[11].accounts[0].accountNumber is None and documents[11].accounts[0].questionAnswers[0].questionCode == "Q"


def test_documents_accepted_before_repair_stay_equal(spark, data_root):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.01", "policy_feed.parquet"))
    parsed, repaired = fd.parse_feed(feed), fd.repair_feed(feed)
    same = repaired.where(F.size("repaired") == 0).drop("repaired")
    assert same.exceptAll(parsed).count() == 0
    assert parsed.join(repaired, "feed_id", "left_anti").count() == 0 and repaired.count() > parsed.count()


def test_json_texts_are_loaded_or_set_aside(spark, scratch):
    # Invented documents: every value of a wrong type counts as missing, at any level.
    answer = {"questionCode": "Q1", "sequenceNumber": "1", "textValue": 7, "more": 1}
    texts = [json.dumps({"policyNumber": "P1", "termEffectiveDate": 0, "agencyCode": 5, "questionAnswers": [answer, None, 4],
                         "accounts": [{"accountNumber": 12, "accountType": "direct", "note": "n"}, None]}, indent=1),
             json.dumps({"policyNumber": "P2", "termEffectiveDate": 86400000, "accounts": {"accountNumber": "A"}}),
             '{"policyNumber": "P3"', "", "  \n", '{"policyNumber": "P4"}']
    os.makedirs(f"{scratch}/in")
    for i, text in enumerate(texts):
        with open(f"{scratch}/in/{i}.json", "w") as file:
            file.write(text)
    with open(f"{scratch}/all.txt", "w") as file:
        file.write("".join(text + "\x1e" for text in texts))
    for path, separator in ((f"{scratch}/in", None), (f"{scratch}/all.txt", "\x1e")):
        out = f"{scratch}/{bool(separator)}"
        counts = dict(map(tuple, policy_jobs.load_json_texts(spark, path, out, separator).collect()))
        # A whole file without a character holds no text.
        assert counts["Policy"] == 2 and counts["Quarantine"] >= 3
        assert {k: v for k, v in counts.items() if k[:7] == "PolicyQ" or k[:7] == "PolicyA" or k[:7] == "PolicyP"} == {
            "PolicyQuestionAnswers": 3, "PolicyAccounts": 2, "PolicyPartyRoles": 2}
        accounts = spark.read.parquet(f"{out}/PolicyAccounts").orderBy(F.desc("accountType")).collect()
        assert [(a.accountNumber, a.accountType, a.note) for a in accounts] == [(None, "direct", "n"), (None, None, None)]
        answers = spark.read.parquet(f"{out}/PolicyQuestionAnswers").where("questionCode is not null").collect()
        assert [tuple(a)[2:] for a in answers] == [("Q1", None, None)]
        assert spark.read.parquet(f"{out}/Policy").where("agencyCode is null").count() == 2
        kept = {r.body for r in spark.read.parquet(f"{out}/Quarantine").collect()}
        assert kept | {""} == set(texts[2:])
