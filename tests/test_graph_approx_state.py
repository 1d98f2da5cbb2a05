import os
import random

from pyspark.sql import functions as F

from docflat.operators.graph import connected_components
from docflat.plans import current_state as cs
from docflat.plans import parties as pt
from docflat.plans import policies as P


def _union_find(items, pairs):
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for i, t in pairs:
        by_token.setdefault(t, []).append(i)
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in items:
        groups.setdefault(find(i), []).append(i)
    return {i: min(g) for g in groups.values() for i in g}


def test_components_match_union_find(spark):
    for seed in range(3):
        rnd = random.Random(seed)
        items = [f"P{i:03d}" for i in range(80)]
        pairs = [(rnd.choice(items), f"T{rnd.randint(0, 60)}") for _ in range(70)]
        # A long chain, so that labels must travel far.
        pairs += [(f"P{i:03d}", f"C{i}") for i in range(60, 80)] + [(f"P{i + 1:03d}", f"C{i}") for i in range(60, 79)]
        got = connected_components(spark.createDataFrame([(i,) for i in items], "item string"),
                                   spark.createDataFrame(pairs, "item string, token string"))
        assert {r.item: r.component for r in got.collect()} == _union_find(items, pairs)


def test_policy_clusters_match_union_find(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/policy_docs.parquet")
    got = {r.policyNumber: (r.cluster_id, r.cluster_size) for r in pt.insured_policy_clusters(docs).collect()}
    items = [r[0] for r in docs.where("policyNumber IS NOT NULL").select("policyNumber").distinct().collect()]
    pairs = [(r[0], r[1]) for r in docs.where("policyNumber IS NOT NULL")
             .select("policyNumber", F.explode("parties.encryptedSSN")).where("col IS NOT NULL AND col != ''")
             .collect()]
    want = _union_find(items, pairs)
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {i: (c, sizes[c]) for i, c in want.items()}


def test_quantiles_are_values_with_ranks_within_one_percent(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/policy_docs.parquet")
    values = {}
    for r in docs.where("primaryRiskState IS NOT NULL AND fullTermAmount IS NOT NULL") \
            .select("primaryRiskState", "fullTermAmount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in P.approx_premium_quantiles_by_state(docs).collect():
        vs = sorted(values[r.primaryRiskState])
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            lo, hi = vs.index(v), len(vs) - 1 - vs[::-1].index(v)
            target = q * len(vs)
            assert min(abs(lo - target), abs(hi + 1 - target), 0 if lo <= target <= hi + 1 else 1e9) \
                <= 0.01 * len(vs) + 1


def test_top_answers_are_the_most_frequent(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/policy_docs.parquet")
    top = P.top_answers(docs, 20).collect()
    exact = {(r.questionCode, r.textValue): r.answers for r in P.question_answer_frequency(docs).collect()}
    ranked = sorted(exact.values(), reverse=True)
    assert len(top) == min(20, len(exact))
    for r in top:
        assert abs(r.approx_answers - exact[(r.questionCode, r.textValue)]) <= 0.01 * exact[(r.questionCode, r.textValue)]
    chosen = {(r.questionCode, r.textValue) for r in top}
    for pair, n in exact.items():
        if n > 1.02 * ranked[19]:
            assert pair in chosen


def test_current_state_merge_is_order_and_batch_independent(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/policy_docs.parquet")
    cs.merge_documents(spark, f"{scratch}/one", docs)
    once = cs.read_current(spark, f"{scratch}/one")
    parts = docs.withColumn("_b", F.abs(F.hash("transactionInfoGUID", "received_at")) % 4)
    for order in ([0, 1, 2, 3], [3, 1, 0, 2]):
        path = f"{scratch}/split-{order[0]}"
        for b in order:
            cs.merge_documents(spark, path, parts.where(F.col("_b") == b).drop("_b"))
        cs.merge_documents(spark, path, parts.where(F.col("_b") == order[0]).drop("_b"))
        merged = cs.read_current(spark, path)
        assert merged.exceptAll(once).count() == 0 and once.exceptAll(merged).count() == 0


def test_a_late_document_rewrites_one_part_of_its_year(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/policy_docs.parquet")
    cs.merge_documents(spark, f"{scratch}/table", docs, buckets=3)
    before = cs.read_current(spark, f"{scratch}/table")
    late = before.orderBy("policyNumber", "termEffectiveDate").first()
    document = docs.where((F.col("transactionInfoGUID") == late.transactionInfoGUID) & (F.col("received_at") == late.received_at))
    newer = document.limit(1).withColumn("received_at", F.col("received_at") + F.expr("interval 1 day"))
    assert cs.merge_documents(spark, f"{scratch}/table", newer, buckets=9) == 2
    rewritten = [name for name in os.listdir(f"{scratch}/table/version=2") if name.startswith("part=")]
    assert len(rewritten) == 1 and rewritten[0].startswith(f"part={late.termEffectiveDate.year}-")
    after = cs.read_current(spark, f"{scratch}/table")
    assert [r.transactionInfoGUID for r in after.exceptAll(before).collect()] == [late.transactionInfoGUID]
    assert after.count() == before.count()


def test_feed_merge_equals_the_rule_on_the_union(spark, sf001, scratch):
    from docflat.plans import feed as fd
    from docflat.plans import policy_jobs

    merged = policy_jobs.policy_feed_merge_into_current(spark, sf001, out_dir=f"{scratch}/cur")
    docs = spark.read.parquet(f"{sf001}/policy_docs.parquet").withColumn("source", F.lit("docs"))
    feed = fd.valid_documents(spark.read.parquet(f"{sf001}/policy_feed.parquet")).withColumn("source", F.lit("feed"))
    both = docs.unionByName(feed, allowMissingColumns=True)
    want = P.with_dates(P.current_rows(both, P.CURRENT_COLUMNS + ["source"]), "UTC",
                        ["effectiveDate", "expirationDate", "policyInceptionDate", "termExpirationDate"])
    want = want.select(*merged.columns)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0


def test_premium_scale_outliers_flag_only_misscaled_amounts(spark):
    rows = [(f"T{i}", "PA", None if v is None else float(v)) for i, v in enumerate([800, 820, 790, 810, 805, 81000, None])] + \
           [("U1", "NJ", 0.0), ("U2", "NJ", 5.0), ("U3", None, 90000.0)]
    df = spark.createDataFrame(rows, "transactionInfoGUID string, primaryRiskState string, fullTermAmount double") \
        .withColumn("received_at", F.current_timestamp()).withColumn("policyNumber", F.lit("P"))
    got = [(r.transactionInfoGUID, r.state_median) for r in P.premium_scale_outliers(df).collect()]
    assert got == [("T5", 805.0)]
