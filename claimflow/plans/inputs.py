"""Derived inputs shared by the report jobs.

``scored_claims`` is the test year joined to one model's latest scores: the
starting point of every decision, gain and evaluation report.  Both sides are
already hash-partitioned by ``claim_ref`` from their de-duplication, so the
join adds no exchange of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import parse_day
from claimflow.functions.money import amount_or_zero
from claimflow.sources.tables import current_claims, history_claims, is_finite, latest_scores

CLAIM_COLUMNS = (
    "claim_ref", "client_code", "qualified_on", "family", "category", "subcategory", "segment",
    "channel", "region", "market", "client_priority", "private_bank", "branch_code", "amount_requested",
    "revenue_cum", "tenure_years", "est_delay_days", "amount_paid", "justified",
)


def claim_frame(df: DataFrame) -> DataFrame:
    """Project the columns the reports use and add ``amount``, ``label`` and ``day``."""
    return df.select(*CLAIM_COLUMNS).select(
        "*",
        amount_or_zero("amount_requested").alias("amount"),
        F.col("justified").alias("label"),
        parse_day("qualified_on").alias("day"),
    )


def scored_claims(spark: SparkSession, root: str, model: str = "boost_a",
                  labelled: bool = True, finite: bool = True) -> DataFrame:
    """Test-year claims with one model's latest score.

    ``labelled`` drops claims without a label; ``finite`` drops claims whose
    latest score is NULL, NaN or infinite (otherwise they are kept and the
    decision rules send them to review).
    """
    claims = claim_frame(current_claims(spark, root))
    if labelled:
        claims = claims.filter(F.col("label").isNotNull())
    scores = latest_scores(spark, root, model)
    if finite:
        scores = scores.filter(is_finite("score"))
    return claims.join(scores.select("claim_ref", "score"), "claim_ref")


def all_model_scores(spark: SparkSession, root: str, labelled: bool = True) -> DataFrame:
    """Test-year claims with every model's latest finite score (one row per claim and model)."""
    claims = claim_frame(current_claims(spark, root))
    if labelled:
        claims = claims.filter(F.col("label").isNotNull())
    scores = latest_scores(spark, root, None).filter(is_finite("score"))
    return claims.join(scores.select("claim_ref", "model_name", "score"), "claim_ref")


def history_frame(spark: SparkSession, root: str) -> DataFrame:
    return claim_frame(history_claims(spark, root))


def current_frame(spark: SparkSession, root: str) -> DataFrame:
    return claim_frame(current_claims(spark, root))
