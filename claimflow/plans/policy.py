"""Threshold searches and model comparison over saved scores of the test year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import evaluation as E
from claimflow.operators import thresholds as T
from claimflow.operators.finance import UNIT_SAVING
from claimflow.operators.ordered import exact_quantiles
from claimflow.plans.inputs import all_model_scores, scored_claims
from claimflow.plans.sql_parts import ALL_MODEL_SCORES, day_sql, grid_sql
from claimflow.session import materialize


def threshold_grid(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every low/high pair (lows 0.05-0.49, highs 0.50-0.96) for the boost_a scores."""
    return T.threshold_grid(scored_claims(spark, root), T.TIERED_LOWS, T.TIERED_HIGHS)


def best_thresholds_gain(spark: SparkSession, root: str) -> DataFrame:
    """Best-gain pair under precision floors 0.95 / 0.93."""
    return T.best_thresholds_gain(scored_claims(spark, root))


def best_thresholds_tiered(spark: SparkSession, root: str) -> DataFrame:
    """Tiered pair choice: gain, then gain with automation bonuses."""
    return T.best_thresholds_tiered(scored_claims(spark, root))


def best_thresholds_automation(spark: SparkSession, root: str) -> DataFrame:
    """Automation-first pair under precision floors 0.95 / 0.93."""
    return T.best_thresholds_automation(scored_claims(spark, root))


def compare_scored_models(scores: DataFrame) -> DataFrame:
    """Per model: tiered thresholds, gain and precisions there, AUC over all its claims; pick the winner.

    ``scores`` holds claim_ref, model_name, score, label and amount.  One search serves all models.
    """
    scores = materialize(scores.select("model_name", "score", "label", "amount"), scores.sparkSession, "model_scores")
    chosen = T.best_thresholds_tiered(scores, by=["model_name"]).withColumnRenamed("automation", "automation_rate")
    out = materialize(chosen.join(E.roc_auc(scores, by="model_name").select("model_name", "auc"), "model_name", "left"), scores.sparkSession, "model_picks")
    best = out.orderBy(F.col("net_gain").desc_nulls_last(), "model_name").limit(1).select(
        "model_name", F.lit(True).alias("winner"))
    return out.join(F.broadcast(best), "model_name", "left").select(
        "model_name", "low", "high", "net_gain", "automation_rate", "reject_precision", "approve_precision",
        "auc", F.coalesce("winner", F.lit(False)).alias("winner")).orderBy("model_name")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """For each saved model: best tiered thresholds, automated metrics, AUC and the winner by net gain."""
    return compare_scored_models(all_model_scores(spark, root))


def backtest(scores: DataFrame) -> DataFrame:
    """What thresholds chosen on all earlier months would have brought in each month, for each model.

    ``scores`` holds model_name, day, score, label and amount; rows without a day are left
    out.  Counts of amounts are made once per month and added up for the months after it.
    """
    keys = ["model_name", "month"]
    rows = scores.where("day is not null").select("model_name", F.date_format("day", "yyyy-MM").alias("month"), "score", "label", "amount")
    rows = materialize(rows, scores.sparkSession, "backtest")
    picks = materialize(T.best_thresholds_tiered(rows, by=["model_name"], before="month").select(*keys, "low", "high", "tier"), scores.sparkSession, "backtest_picks")
    zone = F.when(F.col("score") <= F.col("low"), 0).when(F.col("score") >= F.col("high"), 1).otherwise(-1)
    decided = materialize(rows.join(picks, keys).withColumn("zone", zone), scores.sparkSession, "backtest_zones")
    caps = exact_quantiles(decided.where("zone <> -1"), "amount", {"cap": 0.99}, by=keys)
    fp, fn = F.expr("zone = 1 and label = 0"), F.expr("zone = 0 and label = 1")
    loss = F.least("amount", "cap") * F.when(fp, 1).when(fn, 2).otherwise(0)
    automated = F.count_if(F.col("zone") != -1)
    return decided.join(caps, keys, "left").groupBy(*keys, "low", "high", "tier").agg(
        F.count("*").alias("claims"), automated.alias("automated"), F.count_if(fp).alias("fp"), F.count_if(fn).alias("fn"),
        (UNIT_SAVING * automated - F.coalesce(F.sum(loss), F.lit(0.0))).cast("double").alias("net_gain")).orderBy(*keys)


def policy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each model's thresholds chosen on past months and priced on the next one."""
    return backtest(all_model_scores(spark, root))


_BOOST_A = f"(SELECT * FROM {ALL_MODEL_SCORES} WHERE model_name = 'boost_a')"

# Reference SQL (DuckDB, tables as views): statistics of every tiered-grid pair for the boost_a scores.
THRESHOLD_GRID_SQL = f"""
SELECT low, high, rejected, reviewed, approved, fp, fn, reject_precision, approve_precision, automation, net_gain
FROM {grid_sql(_BOOST_A, (5, 49), (50, 96))}
"""

# Reference SQL (DuckDB, tables as views): best-gain pair under precision floors 0.95 / 0.93.
BEST_THRESHOLDS_GAIN_SQL = f"""
WITH g AS {grid_sql(_BOOST_A, (10, 48), (50, 94))},
t AS (SELECT *, CASE WHEN reject_precision >= 0.95 AND approve_precision >= 0.93 THEN 1 ELSE 2 END AS tier FROM g),
b AS (SELECT low, high, net_gain, automation, reject_precision, approve_precision, tier FROM t
      ORDER BY tier, net_gain DESC, low, high LIMIT 1)
SELECT * FROM b
UNION ALL
SELECT 0.3, 0.7, NULL, NULL, NULL, NULL, 3 WHERE NOT EXISTS (SELECT 1 FROM b)
"""

_TIERED = """SELECT *, CASE WHEN reject_precision >= 0.93 AND approve_precision >= 0.90 THEN 1
                  WHEN reject_precision >= 0.90 AND approve_precision >= 0.87 THEN 2 ELSE 3 END AS tier,
               CASE WHEN reject_precision >= 0.93 AND approve_precision >= 0.90 THEN net_gain
                    WHEN reject_precision >= 0.90 AND approve_precision >= 0.87 THEN net_gain + 100000 * automation
                    ELSE net_gain + 50000 * automation END AS objective"""

# Reference SQL (DuckDB, tables as views): tiered pair choice for the boost_a scores.
BEST_THRESHOLDS_TIERED_SQL = f"""
WITH b AS (SELECT low, high, tier, objective, net_gain, automation, reject_precision, approve_precision
           FROM ({_TIERED} FROM {grid_sql(_BOOST_A, (5, 49), (50, 96))}) ORDER BY tier, objective DESC, low, high LIMIT 1)
SELECT * FROM b
UNION ALL
SELECT 0.3, 0.7, 4, NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM b)
"""

# Reference SQL (DuckDB, tables as views): automation-first pair under precision floors 0.95 / 0.93.
BEST_THRESHOLDS_AUTOMATION_SQL = f"""
WITH g AS {grid_sql(_BOOST_A, (10, 44), (55, 89))},
b AS (SELECT low, high, automation, reject_precision, approve_precision, 'search' AS chosen FROM g
      WHERE rejected > 0 AND approved > 0 AND reject_precision >= 0.95 AND approve_precision >= 0.93
      ORDER BY automation + 0.1 * (reject_precision + approve_precision) DESC, low, high LIMIT 1),
f AS (SELECT 0.3 AS low, 0.7 AS high,
             count(*) FILTER (WHERE score <= 0.3 OR score >= 0.7) / count(*) AS automation,
             coalesce(count(*) FILTER (WHERE score <= 0.3 AND label = 0) / nullif(count(*) FILTER (WHERE score <= 0.3), 0), 0.0)
                 AS reject_precision,
             coalesce(count(*) FILTER (WHERE score >= 0.7 AND label = 1) / nullif(count(*) FILTER (WHERE score >= 0.7), 0), 0.0)
                 AS approve_precision, 'fallback' AS chosen FROM {_BOOST_A})
SELECT * FROM b UNION ALL SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM b)
"""

# Reference SQL (DuckDB, tables as views): per model tiered thresholds, gain, AUC and the winner.
COMPARE_MODELS_SQL = f"""
WITH t AS (SELECT * FROM ({_TIERED} FROM {grid_sql(ALL_MODEL_SCORES, (5, 49), (50, 96))})
           QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tier, objective DESC, low, high) = 1),
a AS (SELECT model_name, sum(pos * (coalesce(below, 0) + 0.5 * neg)) / nullif(sum(pos) * sum(neg), 0) AS auc
      FROM (SELECT model_name, pos, neg, sum(neg) OVER (PARTITION BY model_name ORDER BY score
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
            FROM (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
                  FROM {ALL_MODEL_SCORES} GROUP BY 1, 2)) GROUP BY 1)
SELECT t.model_name, low, high, net_gain, automation AS automation_rate, reject_precision, approve_precision, a.auc,
       row_number() OVER (ORDER BY net_gain DESC, t.model_name) = 1 AS winner
FROM t LEFT JOIN a USING (model_name)
"""

_DATED = (f"(SELECT s.*, strftime(d.day, '%Y-%m') AS month FROM {ALL_MODEL_SCORES} s JOIN (SELECT claim_ref, {day_sql('qualified_on')} AS day "
          f"FROM claims_current QUALIFY row_number() OVER (PARTITION BY claim_ref ORDER BY exported_at DESC) = 1) d USING (claim_ref) WHERE d.day IS NOT NULL)")
# The claims before each month, as if they were those of one more model.
_EARLIER = (f"(SELECT m.model_name || ' ' || m.month AS model_name, s.score, s.label, s.amount FROM {_DATED} s "
            f"JOIN (SELECT DISTINCT model_name, month FROM {_DATED}) m ON s.model_name = m.model_name AND s.month < m.month)")

# Reference SQL (DuckDB, tables as views): thresholds of all earlier months priced on each month, by a search of its own for each.
POLICY_BACKTEST_SQL = f"""
WITH d AS {_DATED},
firsts AS (SELECT model_name, min(month) AS first FROM d GROUP BY 1),
t AS (SELECT * FROM ({_TIERED} FROM {grid_sql(_EARLIER, (5, 49), (50, 96))})
      QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tier, objective DESC, low, high) = 1),
z AS (SELECT d.*, coalesce(t.low, 0.3) AS low, coalesce(t.high, 0.7) AS high, coalesce(t.tier, 4) AS tier,
             CASE WHEN score <= coalesce(t.low, 0.3) THEN 0 WHEN score >= coalesce(t.high, 0.7) THEN 1 ELSE -1 END AS z
      FROM d JOIN firsts USING (model_name) LEFT JOIN t ON t.model_name = d.model_name || ' ' || d.month WHERE d.month > first),
c AS (SELECT model_name, month, quantile_cont(amount, 0.99) AS cap FROM z WHERE z <> -1 GROUP BY 1, 2)
SELECT model_name, month, low, high, tier, count(*) AS claims, count(*) FILTER (WHERE z <> -1) AS automated,
       count(*) FILTER (WHERE z = 1 AND label = 0) AS fp, count(*) FILTER (WHERE z = 0 AND label = 1) AS fn,
       169.0 * count(*) FILTER (WHERE z <> -1) - coalesce(sum(least(amount, cap)) FILTER (WHERE z = 1 AND label = 0), 0.0)
           - 2 * coalesce(sum(least(amount, cap)) FILTER (WHERE z = 0 AND label = 1), 0.0) AS net_gain
FROM z LEFT JOIN c USING (model_name, month) GROUP BY model_name, month, low, high, tier
"""
