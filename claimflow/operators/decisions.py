"""Routing decisions and per-client rules.

A score becomes one of three zones: reject (0), review (-1) or approve (1).
Client rules limit automatic approvals.  They are written without a window
over the client key: the claims that a rule lets through (the first ``k`` per
client and year) are found with a row-number top-``k``, which Spark limits
per map partition before the shuffle, and are joined back on the unique
``claim_ref``.  A client holding a large share of all claims therefore never
sends all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REJECT, REVIEW, APPROVE = 0, -1, 1
# Decision codes and their labels.
DECISION_LABELS = {REVIEW: "review", REJECT: "reject", APPROVE: "approve"}


def zone(score, low: float = 0.3, high: float = 0.7) -> Column:
    """Reject at ``score <= low``, approve at ``score >= high``, else review.

    NULL and NaN scores go to review (a NaN compares above every number in
    Spark and would otherwise be approved).
    """
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull() | F.isnan(s), F.lit(REVIEW))
            .when(s <= F.lit(low), F.lit(REJECT))
            .when(s >= F.lit(high), F.lit(APPROVE))
            .otherwise(F.lit(REVIEW))).cast("int")


def decision_label(c) -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return (F.when(d == REJECT, "reject").when(d == APPROVE, "approve")
            .when(d == REVIEW, "review"))


def cut(score, at: float = 0.5) -> Column:
    """Binary prediction: 1 when ``score >= at``; NULL and NaN give 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNotNull() & ~F.isnan(s) & (s >= F.lit(at)), 1).otherwise(0).cast("int")


def three_zone(df: DataFrame, score: str = "score", low: float = 0.3, high: float = 0.7) -> DataFrame:
    """Add ``decision`` and ``decision_label``."""
    return df.withColumn("decision", zone(score, low, high)).withColumn(
        "decision_label", decision_label("decision"))


def _first_k(df: DataFrame, key: str, partition: list, order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
            .select(key, F.lit(True).alias("_kept")))


def approval_quota(df: DataFrame, client: str = "client_code", day: str = "day",
                   decision: str = "decision", key: str = "claim_ref", limit: int = 1) -> DataFrame:
    """At most ``limit`` approvals per client and calendar year.

    Within a client and year claims are ordered by date then ``key``; later
    approvals become review and get ``blocked = true``.  Claims with no
    client or no date are never blocked.  Adds ``final_decision`` and ``blocked``.
    """
    eligible = F.col(client).isNotNull() & F.col(day).isNotNull()
    approvals = df.filter(eligible & (F.col(decision) == APPROVE)).select(
        key, client, F.year(day).alias("_year"), day)
    kept = _first_k(approvals, key, [client, "_year"], [F.col(day), F.col(key)], limit)
    out = df.join(kept, key, "left")
    blocked = eligible & (F.col(decision) == APPROVE) & F.col("_kept").isNull()
    return (out.withColumn("blocked", blocked)
            .withColumn("final_decision",
                        F.when(F.col("blocked"), F.lit(REVIEW)).otherwise(F.col(decision)).cast("int"))
            .drop("_kept"))


def first_claim_of_year(df: DataFrame, client: str = "client_code", day: str = "day",
                        decision: str = "decision", key: str = "claim_ref") -> DataFrame:
    """An approval stays only on the client's first claim of the year, whatever came before."""
    eligible = F.col(client).isNotNull() & F.col(day).isNotNull()
    firsts = _first_k(df.filter(eligible).select(key, client, F.year(day).alias("_year"), day),
                      key, [client, "_year"], [F.col(day), F.col(key)], 1)
    out = df.join(firsts, key, "left")
    demote = eligible & (F.col(decision) == APPROVE) & F.col("_kept").isNull()
    return out.withColumn("final_decision",
                          F.when(demote, F.lit(REVIEW)).otherwise(F.col(decision)).cast("int")).drop("_kept")


def mark_first_of_year(df: DataFrame, client: str = "client_code", day: str = "day", key: str = "claim_ref",
                       out: str = "first_of_year") -> DataFrame:
    """Add ``out``: whether the claim is its client's first of the calendar year (by date, then key).

    NULL when the client or the date is missing.  The firsts come from a
    top-1 per (client, year), limited per map partition before the shuffle,
    and are joined back by ``key``.
    """
    eligible = F.col(client).isNotNull() & F.col(day).isNotNull()
    firsts = _first_k(df.filter(eligible).select(key, client, F.year(day).alias("_year"), day),
                      key, [client, "_year"], [F.col(day), F.col(key)], 1)
    return df.join(firsts, key, "left").withColumn(
        out, F.when(eligible, F.col("_kept").isNotNull())).drop("_kept")


def first_claim_only(df: DataFrame, client: str = "client_code", day: str = "day",
                     prediction: str = "prediction", key: str = "claim_ref") -> DataFrame:
    """Only a client's earliest claim (missing dates last) keeps its prediction; later ones get 0.

    A claim with no client keeps its prediction.
    """
    has_client = F.col(client).isNotNull()
    firsts = _first_k(df.filter(has_client).select(key, client, day), key, [client],
                      [F.col(day).asc_nulls_last(), F.col(key)], 1)
    out = df.join(firsts, key, "left")
    keep = ~has_client | F.col("_kept").isNotNull()
    return out.withColumn("final_prediction",
                          F.when(keep, F.col(prediction)).otherwise(F.lit(0)).cast("int")).drop("_kept")


def _decision_codes(spark) -> DataFrame:
    return spark.createDataFrame([(k, v) for k, v in DECISION_LABELS.items()], "decision int, decision_label string")


def decision_summary(df: DataFrame, decision: str = "final_decision") -> DataFrame:
    """Count and share per decision code (all three codes present) and the automation rate."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(decision).alias("decision")).agg(F.count(F.lit(1)).alias("claims"))
    codes = _decision_codes(spark)
    out = codes.join(counts, "decision", "left").fillna(0, ["claims"])
    w = Window.partitionBy()
    total = F.sum("claims").over(w)
    automated = F.sum(F.when(F.col("decision") != REVIEW, F.col("claims")).otherwise(0)).over(w)
    return out.select(
        "decision", "decision_label", F.col("claims").cast("bigint"),
        F.coalesce(F.try_divide(F.col("claims"), total), F.lit(0.0)).alias("share"),
        F.coalesce(F.try_divide(automated, total), F.lit(0.0)).cast("double").alias("automation_rate"),
    ).orderBy("decision")


def decision_counts(df: DataFrame, by: str, decision: str = "final_decision") -> DataFrame:
    """Per group: rejected, reviewed and approved counts, total and approve share."""
    d = F.col(decision)
    return df.groupBy(by).agg(
        F.count_if(d == REJECT).alias("rejected"),
        F.count_if(d == REVIEW).alias("reviewed"),
        F.count_if(d == APPROVE).alias("approved"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("approve_share", F.coalesce(F.try_divide(F.col("approved"), F.col("total")), F.lit(0.0)))


def decision_crosstab(df: DataFrame, by: str = "family", decision: str = "final_decision", k: int = 10) -> DataFrame:
    """Top ``k`` groups by approvals, ties by group name (NULL last)."""
    return decision_counts(df, by, decision).orderBy(
        F.col("approved").desc(), F.col(by).asc_nulls_last()).limit(k)


def rule_impact(df: DataFrame, before: str = "decision", after: str = "final_decision",
                blocked: str = "blocked") -> DataFrame:
    """Zone counts before and after a client rule, and the blocked approvals."""
    b, a = F.col(before), F.col(after)
    agg = df.agg(
        F.count_if(b == REJECT).alias("rejected_before"),
        F.count_if(b == REVIEW).alias("reviewed_before"),
        F.count_if(b == APPROVE).alias("approved_before"),
        F.count_if(a == REJECT).alias("rejected_after"),
        F.count_if(a == REVIEW).alias("reviewed_after"),
        F.count_if(a == APPROVE).alias("approved_after"),
        F.count_if(F.col(blocked)).alias("blocked"),
    )
    return agg.withColumn("blocked_share", F.coalesce(
        F.try_divide(F.col("blocked"), F.col("approved_before")), F.lit(0.0)).cast("double"))


def claims_per_client(df: DataFrame, client: str = "client_code") -> DataFrame:
    """How many clients file exactly ``n`` claims, with first and repeat claim totals."""
    per_client = df.filter(F.col(client).isNotNull()).groupBy(client).agg(F.count(F.lit(1)).alias("n"))
    dist = per_client.groupBy("n").agg(F.count(F.lit(1)).alias("clients"))
    totals = per_client.agg(F.count(F.lit(1)).alias("total_clients"), F.sum("n").alias("_claims"))
    out = dist.crossJoin(F.broadcast(totals))
    return out.select(
        F.col("n").cast("bigint"), F.col("clients").cast("bigint"), F.col("total_clients").cast("bigint"),
        F.col("total_clients").cast("bigint").alias("first_claims"),
        (F.col("_claims") - F.col("total_clients")).cast("bigint").alias("repeat_claims"),
    ).orderBy("n")
