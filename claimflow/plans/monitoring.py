"""Watching the running service: how well and how much it decides, and whether its inputs drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.money import parse_amount
from claimflow.functions.text import clean_text
from claimflow.operators import drift as R
from claimflow.plans.drift import CHI2_FEATURES, KS_MEASURES
from claimflow.plans.inputs import current_frame, history_frame
from claimflow.plans.routing import zoned_claims
from claimflow.plans.sql_parts import ZONED
from claimflow.session import materialize

# When each metric raises an alert; a metric without a limit never says so.
ALERTS = {"automation": "value < 0.4 OR value > 0.6", "accuracy": "value < 0.9", "reject_precision": "value < 0.95",
          "fp_amount": "CAST(NULL AS BOOLEAN)", "drift": "value > 0"}


def _long(sums: DataFrame, start: str, metrics: dict[str, str]) -> DataFrame:
    """One row per period and metric that has a value."""
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(start).alias("period_start"), F.expr(sql).cast("double").alias("value"))
                               for name, sql in metrics.items()])).alias("row")
    return sums.select(rows).select("row.*").where("value IS NOT NULL")


def service_metrics(claims: DataFrame) -> DataFrame:
    """Daily automation and accuracy, weekly precision of rejections and amounts wrongly approved.

    ``claims`` has ``day``, ``decision``, ``label`` and ``amount``.  Claims are summed up once, by
    day, and weeks, from Monday, add up their days.
    """
    sums = {
        "claims": "count(*)", "automated": "count_if(decision <> -1)", "judged": "count_if(decision <> -1 AND label IS NOT NULL)",
        "right": "count_if(decision = label)", "rejected": "count_if(decision = 0 AND label IS NOT NULL)",
        "rightly_rejected": "count_if(decision = 0 AND label = 0)", "lost": "sum(CASE WHEN decision = 1 AND label = 0 THEN amount ELSE 0D END)"}
    days = materialize(claims.where("day IS NOT NULL").groupBy("day").agg(*[F.expr(sql).alias(name) for name, sql in sums.items()]),
                       claims.sparkSession, "service_days")
    weeks = days.groupBy(F.date_trunc("week", "day").cast("date").alias("week")).agg(*[F.sum(c).alias(c) for c in sums])
    return _long(days, "day", {"automation": "automated / claims", "accuracy": "try_divide(right, judged)"}).unionByName(
        _long(weeks, "week", {"reject_precision": "try_divide(rightly_rejected, rejected)", "fp_amount": "lost"}))


def monthly_drift(history: DataFrame, claims: DataFrame) -> DataFrame:
    """The drift tests of the features of claims, month by month, against the whole history."""
    def features(rows: DataFrame, *more) -> DataFrame:
        return rows.select(*more, parse_amount("amount_requested").alias("amount"), *KS_MEASURES[1:], *[clean_text(c).alias(c) for c in CHI2_FEATURES])

    spark = history.sparkSession
    old = materialize(features(history), spark, "monitor_history")
    new = materialize(features(claims.where("day IS NOT NULL"), F.trunc("day", "month").alias("month")), spark, "monitor_claims")
    columns = ["month", "feature", "statistic", "p_value"]
    return R.ks_by_period(old, new, KS_MEASURES, "month").select(*columns).unionByName(R.chi2_by_period(old, new, CHI2_FEATURES, "month").select(*columns))


def production_monitor(spark: SparkSession, root: str) -> DataFrame:
    """All metrics of the service by period, with alerts."""
    drift = monthly_drift(history_frame(spark, root), current_frame(spark, root)).groupBy("month").agg(F.count_if(F.col("p_value") < 0.05).alias("drifted"))
    rows = service_metrics(zoned_claims(spark, root)).unionByName(_long(drift, "month", {"drift": "drifted"}))
    alert = F.expr("CASE metric " + " ".join(f"WHEN '{name}' THEN {sql}" for name, sql in ALERTS.items()) + " END")
    return rows.select("metric", "period_start", "value", alert.alias("alert")).orderBy("metric", "period_start")


# Reference SQL (DuckDB, tables as views): the daily and weekly metrics of the service, without drift.
SERVICE_METRICS_SQL = f"""
WITH z AS (SELECT * FROM {ZONED} WHERE day IS NOT NULL)
SELECT 'automation' AS metric, day AS period_start, avg(CASE WHEN decision <> -1 THEN 1.0 ELSE 0.0 END) AS value FROM z GROUP BY day
UNION ALL
SELECT 'accuracy', day, avg(CASE WHEN decision = label THEN 1.0 ELSE 0.0 END) FROM z WHERE decision <> -1 AND label IS NOT NULL GROUP BY day
UNION ALL
SELECT 'reject_precision', CAST(date_trunc('week', day) AS DATE), avg(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END)
FROM z WHERE decision = 0 AND label IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'fp_amount', CAST(date_trunc('week', day) AS DATE), sum(CASE WHEN decision = 1 AND label = 0 THEN amount ELSE 0.0 END) FROM z GROUP BY 2
"""
