"""Readers for the claim tables and the shared clean-up every job starts from.

The exports hold several rows per claim (identical re-exports and corrected
ones).  Every job works on one row per claim: the row with the latest
``exported_at``.  That reduction is a ``row_number`` over ``claim_ref``;
Spark turns the ``rn = 1`` filter into a partial group limit before the
shuffle, so duplicates are thinned map-side and the exchange is keyed by the
near-unique claim reference (never by the skewed client code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.session import table_path

HISTORY = "claims_history"
CURRENT = "claims_current"
INCOMING = "claims_incoming"
SCORES = "risk_scores"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def latest_per_key(df: DataFrame, keys, order_desc) -> DataFrame:
    """Keep one row per ``keys``: the first in descending ``order_desc``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_desc = [order_desc] if isinstance(order_desc, str) else list(order_desc)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_claims(df: DataFrame) -> DataFrame:
    """One row per claim_ref, the latest export (any among equal times)."""
    return latest_per_key(df.filter(F.col("claim_ref").isNotNull()), "claim_ref", "exported_at")


def history_claims(spark: SparkSession, root: str) -> DataFrame:
    """The training year, one row per claim."""
    return latest_claims(read_table(spark, root, HISTORY))


def current_claims(spark: SparkSession, root: str) -> DataFrame:
    """The test year, one row per claim."""
    return latest_claims(read_table(spark, root, CURRENT))


def latest_scores(spark: SparkSession, root: str, model: str | None = "boost_a") -> DataFrame:
    """Saved model scores, one row per claim and model: the latest run.

    Ordered by ``scored_at`` then ``run_id``.  With ``model`` given, only that
    model's rows are read (the filter reaches the Parquet scan).
    """
    s = read_table(spark, root, SCORES)
    if model is not None:
        s = s.filter(F.col("model_name") == model)
        s = latest_per_key(s, "claim_ref", ["scored_at", "run_id"])
    else:
        s = latest_per_key(s, ["claim_ref", "model_name"], ["scored_at", "run_id"])
    return s.select("claim_ref", "model_name", "run_id", "scored_at", "score")


def is_finite(c) -> "F.Column":
    """True for a non-NULL, non-NaN, non-infinite double."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
