"""Laws of the routing rules, splits and threshold search on small tables built here.

The rows are made up for the tests; they include ties on the thresholds,
missing clients and dates, NULL and NaN scores and a client holding many claims.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.operators import decisions as D
from claimflow.operators import learn as L
from claimflow.operators.ordered import exact_quantiles, hash_rank


def _claims(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        client = None if i % 37 == 0 else ("HOT" if i % 3 == 0 else f"C{rng.randint(1, 40)}")
        day = None if i % 29 == 0 else dt.date(2025, rng.randint(1, 12), rng.randint(1, 28))
        score = rng.choice([0.3, 0.7, 0.5, None, float("nan"), rng.random(), rng.random(), rng.random()])
        rows.append((f"K{i:04d}", client, day, score, rng.randint(0, 1), round(rng.uniform(0, 5000), 2)))
    return spark.createDataFrame(rows, "claim_ref string, client_code string, day date, score double, "
                                       "label int, amount double")


def test_zones_partition_and_nan_goes_to_review(spark):
    df = D.three_zone(_claims(spark))
    rows = df.collect()
    for r in rows:
        s = r.score
        if s is None or s != s:
            assert r.decision == D.REVIEW
        elif s <= 0.3:
            assert r.decision == D.REJECT
        elif s >= 0.7:
            assert r.decision == D.APPROVE
        else:
            assert r.decision == D.REVIEW


def test_quota_laws(spark):
    df = D.approval_quota(D.three_zone(_claims(spark)))
    rows = df.collect()
    seen = {}
    for r in rows:
        if r.blocked:
            assert r.decision == D.APPROVE and r.final_decision == D.REVIEW
        else:
            assert r.final_decision == r.decision
        if r.final_decision == D.APPROVE and r.client_code is not None and r.day is not None:
            key = (r.client_code, r.day.year)
            assert key not in seen, "two approvals for one client and year"
            seen[key] = r.claim_ref
    # the kept approval is the first in (date, claim_ref) order
    approvals = sorted((r.day, r.claim_ref, r.client_code) for r in rows
                       if r.decision == D.APPROVE and r.client_code is not None and r.day is not None)
    first = {}
    for day, ref, client in approvals:
        first.setdefault((client, day.year), ref)
    assert first == seen


def test_quota_does_not_depend_on_partitioning(spark):
    base = D.three_zone(_claims(spark))
    a = {tuple(r) for r in D.approval_quota(base.repartition(1)).select("claim_ref", "final_decision").collect()}
    b = {tuple(r) for r in D.approval_quota(base.repartition(7, "claim_ref")).select(
        "claim_ref", "final_decision").collect()}
    assert a == b


def test_stratified_split_is_exact_and_repeatable(spark):
    df = _claims(spark, 1000).select("claim_ref", "label")
    out = L.stratified_split(df, seed=42)
    counts = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    for y in (0, 1):
        n = counts.get((y, "holdout"), 0) + counts.get((y, "train"), 0)
        assert counts.get((y, "holdout"), 0) == int(np.floor(0.2 * n))
    again = L.stratified_split(df.repartition(5), seed=42)
    assert {tuple(r) for r in out.collect()} == {tuple(r) for r in again.collect()}


def test_folds_are_balanced(spark):
    df = _claims(spark, 1003).select("claim_ref", "label")
    sizes = L.stratified_folds(df).groupBy("label", "fold").count().collect()
    for y in (0, 1):
        c = [r["count"] for r in sizes if r.label == y]
        assert len(c) == 5 and max(c) - min(c) <= 1


def test_hash_rank_is_a_permutation(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 2).alias("g"))
    r = hash_rank(df, "k", ["g"], buckets=32).groupBy("g").agg(
        F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count_distinct("rank").alias("d")).collect()
    for row in r:
        assert (row.lo, row.hi, row.d) == (1, 1000, 1000)


@pytest.mark.parametrize("values", [
    list(range(50)) * 6, [0.0] * 90 + [-0.0, 5e-324, -3.5], [round(1.01**i - 40, 2) for i in range(900)], [7.5], [1e300, -1e300, 1e-9, 2e-9, 3e-9]])
def test_exact_quantiles_match_numpy(spark, values):
    rows = [(float(v), g) for v in values for g in ("a", None)] + [(None, "a"), (float("nan"), None), (None, "empty")]
    df = spark.createDataFrame(rows, "v double, g string").repartition(3)
    probs = {"low": 0.0, "q1": .25, "med": .5, "p99": .99, "high": 1.0}
    want = np.percentile(np.array(values, float), [100 * p for p in probs.values()])
    got = {r.g: r[1:] for r in exact_quantiles(df, "v", probs, by="g").collect()}
    assert got.pop("empty") == (None,) * 5
    assert set(got) == {"a", None} and all(np.allclose(g, want, rtol=1e-12, atol=0) for g in got.values())
    assert np.allclose(exact_quantiles(df.where("g = 'a'"), "v", probs).first(), want, rtol=1e-12, atol=0)
    assert exact_quantiles(df.limit(0), "v", probs).first()[:] == (None,) * 5


def _brute_grid(rows, lows, highs, unit=169):
    out = {}
    n = len(rows)
    for lo in lows:
        for hi in highs:
            if lo >= hi:
                continue
            low, high = lo / 100, hi / 100
            rej = [r for r in rows if r[0] <= low]
            app = [r for r in rows if r[0] >= high]
            auto = rej + app
            if not auto:
                continue
            cap = float(np.percentile([r[2] for r in auto], 99))
            fp = [r for r in app if r[1] == 0]
            fn = [r for r in rej if r[1] == 1]
            gain = unit * len(auto) - sum(min(r[2], cap) for r in fp) - 2 * sum(min(r[2], cap) for r in fn)
            out[(low, high)] = (len(rej), n - len(auto), len(app), len(fp), len(fn), gain)
    return out


def test_sorted_rank_splits_a_hot_value(spark):
    from claimflow.operators.ordered import sorted_rank
    # a third of the rows share one score
    rows = [(f"K{i:05d}", "FP" if i % 2 else "FN", 0.5 if i % 3 == 0 else round((i * 37 % 1000) / 1000, 3))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "claim_ref string, error_type string, score double")
    got = {r.claim_ref: r.rank for r in sorted_rank(df, "error_type", [F.col("score").desc(), F.col("claim_ref")],
                                                     partitions=7).collect()}
    for t in ("FP", "FN"):
        ordered = sorted((r for r in rows if r[1] == t), key=lambda r: (-r[2], r[0]))
        assert [got[r[0]] for r in ordered] == list(range(1, len(ordered) + 1))


def test_amounts_in_euros(spark):
    from claimflow.functions.money import parse_amount
    texts = [("12,50 euros",), ("12,50 euro",), ("12,50 EUR",), ("1 234,56 dirhams",)]
    rows = spark.createDataFrame(texts, "t string").select(parse_amount("t").alias("v")).collect()
    assert [r.v for r in rows] == [12.5, 12.5, 12.5, 1234.56]


def test_periods_compare_when_one_is_empty(spark):
    from claimflow.operators.evaluation import compare_periods
    before = spark.createDataFrame([(0.8, 0.7, 0.6, 0.65)], "accuracy double, precision double, recall double, f1 double")
    rows = compare_periods(before, before.limit(0)).collect()
    assert {(r.metric, r.before, r.after, r.verdict) for r in rows} == {
        ("accuracy", 0.8, None, "no-go"), ("precision", 0.7, None, "no-go"), ("recall", 0.6, None, "no-go"), ("f1", 0.65, None, "no-go")}


def test_backtest_ignores_what_comes_later(spark):
    """Made-up scores of one model; the last month is then told with turned labels and scores."""
    from claimflow.plans.policy import backtest
    rng = random.Random(4)
    rows = [("m", dt.date(2025, month, 3), round(rng.random(), 2), rng.randint(0, 1), rng.uniform(0, 900)) for month in (1, 2, 3, 4) for _ in range(80)]
    turned = [(m, day, 1 - score, 1 - label, 5 * amount) if day.month == 4 else (m, day, score, label, amount) for m, day, score, label, amount in rows]
    first, second = [backtest(spark.createDataFrame(r, "model_name string, day date, score double, label int, amount double")).collect() for r in (rows, turned)]
    assert [r.month for r in first] == ["2025-02", "2025-03", "2025-04"]
    assert first[:2] == second[:2] and first[2][:5] == second[2][:5] and first[2] != second[2]


def test_audit_sample_speaks_for_all_decisions(spark, data_root):
    from collections import Counter

    from claimflow.plans import routing
    root = f"{data_root}/odd"
    rows = routing.quota_claims(spark, root).where("final_decision <> -1").collect()
    sizes = Counter((r.day and r.day.strftime("%Y-%m"), r.final_decision) for r in rows)
    first, again, other = [{r.claim_ref: r for r in routing.audit_sample(spark, root, seed).collect()} for seed in (1, 1, 2)]
    assert first == again and first.keys() != other.keys()
    drawn = Counter((r.month, r.final_decision) for r in first.values())
    assert drawn == {g: -(-n // 20) for g, n in sizes.items()}
    assert all(abs(r.weight * drawn[r.month, r.final_decision] - sizes[r.month, r.final_decision]) < 1e-9 for r in first.values())
