import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from docflat.operators.intervals import join_containing
from docflat.plans import term_history as th
from docflat.schemas import STORED_POLICY
from docflat.streaming import incremental as inc
from docflat.streaming import jobs as stream_jobs

UTC = dt.timezone.utc
DAY_MS = 86_400_000
DOCS = ("transactionInfoGUID string, received_at timestamp, policyNumber string, termEffectiveDate long, "
        "termExpirationDate long, agencyCode string, companyCode string, primaryRiskState string, termType string, "
        "cancellationReason string, fullTermAmount double, offSetAmount double, onSetAmount double")


def _documents(n=400, seed=2):
    """Invented deliveries of a few terms, many at the same moment and many without a change."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = rnd.choice([0, 0, 300, None])
        rows.append((f"G{i:04d}", dt.datetime(2020, 1, 1, rnd.randint(0, 23), tzinfo=UTC) + dt.timedelta(days=rnd.randint(0, 30)),
                     rnd.choice(["P1", "P2", None]), None if start is None else start * DAY_MS + rnd.choice([0, 5]), (start or 0) * DAY_MS + 9,
                     rnd.choice(["A", "B", None]), "C", "PA", "Annual", None, rnd.choice([1.0, None]), None, None))
    return rows + rows[:30]


def _state(rows, moment):
    """Brute force: key → tracked values of the document that holds at ``moment``."""
    held = {}
    for r in sorted((r for r in rows if r[2] and r[3] is not None and r[1] <= moment), key=lambda r: (r[1], r[0])):
        held[r[2], r[3] // DAY_MS] = r[5:]
    return held


def test_history_holds_the_state_of_every_moment(spark):
    rows = _documents()
    history = th.term_history(spark.createDataFrame(rows, DOCS).repartition(6)).cache()
    epoch = dt.date(1970, 1, 1)
    moments = [dt.datetime(2019, 1, 1, tzinfo=UTC), dt.datetime(2020, 1, 9, 12, tzinfo=UTC),
               dt.datetime(2020, 1, 20, 3, 30, tzinfo=UTC), dt.datetime(2021, 1, 1, tzinfo=UTC)]
    for moment in moments:
        found = th.state_at(history, F.lit(moment)).collect()
        state = {(r.policyNumber, (r.termEffectiveDate - epoch).days): tuple(r)[4:] for r in found}
        assert len(found) == len(state) and state == _state(rows, moment)
    by_term = {}
    for r in history.orderBy("valid_from").collect():
        by_term.setdefault((r.policyNumber, r.termEffectiveDate), []).append(r)
    for periods in by_term.values():
        assert [p.valid_to for p in periods] == [p.valid_from for p in periods[1:]] + [None]
        assert all(tuple(a)[4:] != tuple(b)[4:] for a, b in zip(periods, periods[1:]))


def test_stored_history_does_not_depend_on_batches(spark, scratch):
    rows = _documents()
    whole = sorted(map(str, th.term_history(spark.createDataFrame(rows, DOCS)).collect()))
    random.Random(1).shuffle(rows)
    assert inc.read_history(spark, f"{scratch}/history") is None
    for part in (rows[:50], rows[50:], rows[20:90]):  # late, then repeated deliveries
        inc.add_to_history(spark, spark.createDataFrame(part, DOCS), f"{scratch}/history")
    # A run that stopped before its commit is not read, and the next one takes its place.
    th.delivered_states(spark.createDataFrame([("X", rows[0][1], "P9", 0, 0, *rows[0][5:])], DOCS), th.TRACKED) \
        .write.parquet(f"{scratch}/history/states/run=4")
    assert sorted(map(str, inc.read_history(spark, f"{scratch}/history").collect())) == whole
    inc.add_to_history(spark, spark.createDataFrame(rows[:1], DOCS), f"{scratch}/history")
    assert sorted(map(str, inc.read_history(spark, f"{scratch}/history").collect())) == whole


@pytest.mark.parametrize("days", [1, 30, 366])
def test_points_meet_the_intervals_that_hold_them(spark, days):
    rnd = random.Random(4)
    day = dt.date(1969, 6, 1)
    points = [(i, rnd.choice("ab"), day + dt.timedelta(days=rnd.randint(0, 500))) for i in range(80)]
    intervals = []
    for i in range(60):
        start = day + dt.timedelta(days=rnd.randint(-300, 600))
        intervals.append((i, rnd.choice("ac"), start, start + dt.timedelta(days=rnd.randint(-2, 400))))
    intervals.append((99, "b", dt.date(1, 1, 1), dt.date(9999, 12, 31)))
    found = join_containing(spark.createDataFrame(points, "p long, k string, at date"),
                            spark.createDataFrame(intervals, "i long, k string, start date, stop date"),
                            ["k"], "at", "start", "stop", days=days)
    expected = []
    for p, k, at in points:
        held = [i for i, other, start, stop in intervals if k == other and start <= at < stop]
        expected += [(p, i) for i in held] or [(p, None)]
    assert sorted(map(str, found.select("p", "i").collect())) == sorted(f"Row(p={p}, i={i})" for p, i in expected)


def test_later_documents_do_not_change_the_term_of_an_arrival(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{base}/policy_docs.parquet")
    moment = dt.datetime(2015, 6, 1, tzinfo=UTC)
    arrivals = docs.select("policyNumber").distinct().select(
        F.xxhash64("policyNumber").alias("feed_id"), F.lit(moment).alias("received_at"), "policyNumber")
    some = th.running_terms(arrivals, docs.where(F.col("received_at") <= F.lit(moment)), ["fullTermAmount"])
    every = th.running_terms(arrivals, docs, ["fullTermAmount"])
    rows = sorted(map(str, every.collect()))
    assert rows == sorted(map(str, some.collect()))
    assert every.where("termEffectiveDate is not null").count() > 100 and len(rows) == arrivals.count()


def test_daily_sketches_estimate_any_period(spark, data_root, scratch):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "policy_docs.parquet"))
    last = stream_jobs.last_arrival(docs)
    for mark in (dt.datetime(2012, 5, 5, 5, tzinfo=UTC), last, last):
        inc.add_agency_days(spark, docs, f"{scratch}/days", mark)
    assert len(inc.committed_runs(spark, f"{scratch}/days")) == 2
    used = docs.where("agencyCode is not null and policyNumber is not null")
    for period, exact in (((F.year("day").alias("year"),), ["agencyCode", F.year("received_at").alias("year")]),
                          ((), ["agencyCode"])):
        counts = used.groupBy(*exact).agg(F.count_distinct("policyNumber").alias("n"))
        estimates = inc.distinct_policies(spark, f"{scratch}/days", *period)
        rows = counts.join(estimates, [c for c in counts.columns if c != "n"], "full").collect()
        assert len(rows) == counts.count() == estimates.count()
        assert all(abs(r.approx_policies - r.n) <= 0.05 * r.n for r in rows)


def test_late_arrivals_are_counted_in_small_batches_too(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = stream_jobs.late_arrival_daily(spark, base, max_files_per_trigger=1)
    assert found.agg(F.sum("late")).first()[0] == 104


def _answered(guid, hour, policy="P1", term=0, top=None, accounts=None, parties=None):
    """An invented policy document with the given (questionCode, textValue) pairs."""
    def answers(pairs):
        return None if pairs is None else [p and {"questionCode": p[0], "textValue": p[1]} for p in pairs]

    return {"transactionInfoGUID": guid, "received_at": dt.datetime(2020, 1, 1, hour, tzinfo=UTC), "policyNumber": policy,
            "termEffectiveDate": term, "questionAnswers": answers(top),
            "accounts": accounts and [a and {"accountNumber": a[0], "note": "n", "questionAnswers": answers(a[1])} for a in accounts],
            "parties": parties and [p and {"sequenceNumber": p[0], "firstName": "F", "questionAnswers": answers(p[1])} for p in parties]}


def test_answer_changes_on_odd_documents(spark):
    rows = [
        _answered("A", 1, top=[("Q1", "N"), ("Q1", None), None, ("Q2", "x"), (None, "a")], accounts=[None, ("7", [("Q1", "a")]), (None, [("Q1", "b")])],
                  parties=[(1, None), (2, [("Q1", "p")]), None]),
        _answered("B", 2, top=[("Q1", None), ("Q1", "N"), ("Q2", "X"), (None, "b")], accounts=[("7", []), (None, [("Q1", "c")])],
                  parties=[(2, [("Q1", None), ("Q1", "p")])]),
        _answered("A", 3, top=[("Q2", "late")]),  # delivered again
        _answered("C", 4),  # no answers at all, so that D and B are no neighbours
        _answered("D", 5, top=[("Q2", "y")]),
        _answered("E", 6, policy=None, top=[("Q2", "y")]), _answered("F", 7, policy=None, top=[("Q2", "z")]),
        _answered("G", 6, term=None, top=[("Q2", "y")]), _answered("H", 7, term=None, top=[("Q2", "z")]),
        _answered("I", 8, policy="P2", top=[("Q2", "alone")]),
    ]
    docs = spark.createDataFrame(rows + rows[:2], STORED_POLICY).repartition(5)  # two rows come twice
    found = th.answer_changes(docs).drop("policyNumber", "termEffectiveDate").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("B", 2, "policy", None, "Q2", ["x"], ["X"]),
        ("B", 2, "policy", None, None, ["a"], ["b"]),
        ("B", 2, "account", None, "Q1", ["b"], ["c"]),
        ("B", 2, "party", "2", "Q1", ["p"], [None, "p"]),
    ], key=str)


def test_only_answers_of_changeable_terms_are_kept(spark):
    rows = [_answered("A", 1), _answered("B", 2), _answered("C", 3, policy="P2"), _answered("C", 4, policy="P2")]
    kept = th.changeable_transactions(spark.createDataFrame(rows, STORED_POLICY))
    assert sorted((r.transactionInfoGUID, r.seq) for r in kept.collect()) == [("A", 1), ("B", 2)]
    assert [kept.schema[c].dataType.elementType.fieldNames() for c in ("accounts", "parties")] == [
        ["accountNumber", "questionAnswers"], ["sequenceNumber", "questionAnswers"]]
