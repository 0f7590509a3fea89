"""Gain and quality reports over the saved boost_a scores of the test year.

Every report starts from labelled test claims with a finite latest score
(``scored_claims``), adds a 0.5-cut ``prediction`` or a 0.3 / 0.7 zone
``decision`` and hands the frame to one operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.text import clean_or, clean_text
from claimflow.operators import decisions as D
from claimflow.operators import evaluation as E
from claimflow.operators import finance as G
from claimflow.operators.metrics import ratio
from claimflow.plans.inputs import all_model_scores, scored_claims
from claimflow.plans.routing import HIGH, LOW, quota_claims
from claimflow.plans.sql_parts import ALL_MODEL_SCORES, LATEST_SCORES, QUOTA, SCORED, clean_sql, day_sql, latest_sql


def predicted(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, finitely scored test claims with a 0.5-cut prediction."""
    return scored_claims(spark, root).withColumn("prediction", D.cut("score"))


def decided(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, finitely scored test claims with a 0.3 / 0.7 zone decision."""
    return scored_claims(spark, root).withColumn("decision", D.zone("score", LOW, HIGH))


def gain_flat(spark: SparkSession, root: str) -> DataFrame:
    """Flat-cost savings of 0.5-cut predictions."""
    return G.gain_flat(predicted(spark, root))


def gain_refund(spark: SparkSession, root: str) -> DataFrame:
    """Savings when a wrong approval costs its amount."""
    return G.gain_refund(predicted(spark, root))


def gain_automated(spark: SparkSession, root: str) -> DataFrame:
    """Net gain of automated decisions, amounts capped at the automated p99."""
    return G.gain_automated(decided(spark, root))


def gain_correct(spark: SparkSession, root: str) -> DataFrame:
    """Gross gain of correct automated decisions less capped losses."""
    return G.gain_correct(decided(spark, root))


def compare_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Decisions priced without and with the approval quota."""
    # the quota runs over every scored claim; unlabelled claims are left out afterwards
    df = quota_claims(spark, root).filter(F.col("label").isNotNull())
    return G.compare_scenarios(df, {"without": "decision", "with": "final_decision"})


def group_economics(spark: SparkSession, root: str) -> DataFrame:
    """Per family economics of automated decisions."""
    df = decided(spark, root).withColumn("family", clean_text("family"))
    return G.group_economics(df, "family").orderBy(F.col("family").asc_nulls_last())


def group_success(spark: SparkSession, root: str) -> DataFrame:
    """Per category success, losses and amounts of 0.5-cut predictions."""
    df = predicted(spark, root).withColumn("category", clean_text("category"))
    return G.group_success(df, "category").orderBy(F.col("category").asc_nulls_last())


def amount_band_report(spark: SparkSession, root: str) -> DataFrame:
    """Per amount band: volume, automation, accuracy, errors and capped cost."""
    return G.amount_band_report(decided(spark, root))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion metrics of 0.5-cut predictions, overall and per family."""
    df = predicted(spark, root).withColumn("family", clean_or("family"))
    return E.binary_metrics(df, "family")


def automated_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics on automated claims with the automation rate, overall and per family."""
    df = decided(spark, root).withColumn("family", clean_or("family"))
    return E.automated_metrics(df, "family")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of every saved model's latest scores."""
    return E.roc_auc(all_model_scores(spark, root), by="model_name").orderBy("model_name")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the boost_a scores with the policy thresholds marked."""
    return E.roc_curve(scored_claims(spark, root), marks={"low": LOW, "high": HIGH})


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points and average precision of the boost_a scores."""
    return E.pr_curve(scored_claims(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per class precision, recall, F1 and support of 0.5-cut predictions."""
    return E.class_report(predicted(spark, root))


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and label rate per tenth of the score range."""
    return E.calibration_curve(scored_claims(spark, root))


def calibration_error(spark: SparkSession, root: str) -> DataFrame:
    """Brier score, expected calibration error and its grade."""
    return E.calibration_error(scored_claims(spark, root))


def group_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per family metrics, rates and mean amount (families of 10 claims or more)."""
    df = predicted(spark, root).withColumn("family", clean_text("family"))
    return E.group_metrics(df, "family", min_count=10)


def subcategory_metrics(spark: SparkSession, root: str) -> DataFrame:
    df = predicted(spark, root).withColumn("subcategory", clean_text("subcategory"))
    return E.group_metrics(df, "subcategory", min_count=10)


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst subcategory by F1 and the spread of F1."""
    return E.group_summary(subcategory_metrics(spark, root), "subcategory")


# Dimensions of the slice and error reports.
SLICE_DIMENSIONS = ("family", "segment", "channel", "region", "market")
ERROR_DIMENSIONS = ("family", "segment", "channel", "client_priority", "category")


def slice_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics and FP amount for every value of five dimensions."""
    df = predicted(spark, root)
    df = df.select("prediction", "label", "amount", *[clean_or(d).alias(d) for d in SLICE_DIMENSIONS])
    return E.slice_metrics(df, SLICE_DIMENSIONS)


def monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Volume, automation and automated-claim metrics per month of qualification."""
    return E.monthly_metrics(decided(spark, root))


def rank_groups(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom five subcategories by accuracy (50 claims or more)."""
    df = predicted(spark, root).withColumn("subcategory", clean_text("subcategory"))
    m = E.group_metrics(df, "subcategory", min_count=1)
    return E.rank_groups(m, "subcategory", "accuracy", k=5, min_count=50)


def performance_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Subcategory tiers by automated accuracy with volume and weakness flags."""
    df = decided(spark, root).withColumn("subcategory", clean_text("subcategory"))
    return E.performance_tiers(df, "subcategory")


def compare_periods(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the first and second half of the test year and a verdict."""
    df = predicted(spark, root).filter(F.col("day").isNotNull())
    half = F.when(F.month("day") <= 6, "before").otherwise("after")
    df = df.withColumn("half", half)
    m = E.binary_metrics(df, "half").filter(F.col("half") != E.ALL)
    before = m.filter(F.col("half") == "before")
    after = m.filter(F.col("half") == "after")
    return E.compare_periods(before, after)


# KPI targets of the automated decisions.
KPI_TARGETS = {"accuracy": 0.90, "weighted_f1": 0.95, "reject_precision": 0.97, "approve_precision": 0.95,
               "reject_recall": 0.90, "approve_recall": 0.90, "auc": 0.98}


def kpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Automated decisions scored against fixed KPI targets."""
    df = decided(spark, root)
    auto = df.filter(F.col("decision") != D.REVIEW).withColumn(
        "prediction", F.when(F.col("decision") == D.APPROVE, 1).otherwise(0))
    rep = E.class_report(auto)
    wide = rep.agg(
        F.max(F.when(F.col("class") == 0, F.col("precision"))).alias("reject_precision"),
        F.max(F.when(F.col("class") == 1, F.col("precision"))).alias("approve_precision"),
        F.max(F.when(F.col("class") == 0, F.col("recall"))).alias("reject_recall"),
        F.max(F.when(F.col("class") == 1, F.col("recall"))).alias("approve_recall"),
        F.max(F.when(F.col("class") == -1, F.col("f1"))).alias("weighted_f1"))
    acc = auto.agg(ratio(F.count_if(F.col("prediction") == F.col("label")), F.count(F.lit(1))).alias("accuracy"))
    auc = E.roc_auc(df.withColumn("_m", F.lit(1)), by="_m").select("auc")
    values = wide.crossJoin(acc).crossJoin(auc)
    return E.kpi_scorecard(values, KPI_TARGETS)


def error_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wrong 0.5-cut predictions ranked by score within FP and FN."""
    return E.error_rows(predicted(spark, root)).orderBy("error_type", "rank")


def error_profile(spark: SparkSession, root: str) -> DataFrame:
    """Amount and revenue profile of correct claims, FPs and FNs."""
    return E.error_profile(predicted(spark, root))


def error_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Top ten values per dimension by FP + FN."""
    df = predicted(spark, root)
    df = df.select("prediction", "label", *[clean_or(d).alias(d) for d in ERROR_DIMENSIONS])
    return E.error_crosstab(df, ERROR_DIMENSIONS)


def error_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Confident and other errors of the 0.5-cut predictions."""
    return E.error_confidence(predicted(spark, root))


# Reference SQL (DuckDB, tables as views): flat-cost savings of 0.5-cut predictions.
GAIN_FLAT_SQL = f"""
WITH p AS (SELECT c.justified AS label, CASE WHEN s.score >= 0.5 THEN 1 ELSE 0 END AS prediction
           FROM {latest_sql('claims_current')} c JOIN {LATEST_SCORES} s USING (claim_ref)
           WHERE c.justified IS NOT NULL AND s.score IS NOT NULL AND NOT isnan(s.score) AND isfinite(s.score))
SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp, count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
       CAST(169 * (count(*) FILTER (WHERE prediction = label)) - 169 * count(*) FILTER (WHERE prediction = 1 AND label = 0)
            - 338 * count(*) FILTER (WHERE prediction = 0 AND label = 1) AS BIGINT) AS net
FROM p
"""

# Reference SQL (DuckDB, tables as views): savings when a wrong approval costs its amount.
GAIN_REFUND_SQL = f"""
SELECT count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp, count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
       coalesce(sum(amount) FILTER (WHERE prediction = 1 AND label = 0), 0.0) AS fp_amount,
       169 * count(*) - coalesce(sum(amount) FILTER (WHERE prediction = 1 AND label = 0), 0.0)
           - 338 * count(*) FILTER (WHERE prediction = 0 AND label = 1) AS net,
       coalesce(avg(amount) FILTER (WHERE prediction = 1 AND label = 0), 0.0) AS mean_fp_amount,
       coalesce(sum(amount) FILTER (WHERE prediction = 0 AND label = 1), 0.0) AS fn_amount,
       169 * count(*) / nullif(coalesce(sum(amount) FILTER (WHERE prediction = 1 AND label = 0), 0.0), 0) AS savings_ratio
FROM {SCORED}
"""

# Reference SQL (DuckDB, tables as views): net gain of automated decisions, capped at the automated p99.
GAIN_AUTOMATED_SQL = f"""
WITH a AS (SELECT * FROM {SCORED} WHERE decision <> -1), c AS (SELECT quantile_cont(amount, 0.99) AS cap FROM a)
SELECT count(*) AS automated, count(*) FILTER (WHERE decision = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE decision = 0 AND label = 1) AS fn, coalesce(any_value(cap), 0.0) AS cap,
       coalesce(sum(least(amount, cap)) FILTER (WHERE decision = 1 AND label = 0), 0.0) AS fp_loss,
       2 * coalesce(sum(least(amount, cap)) FILTER (WHERE decision = 0 AND label = 1), 0.0) AS fn_loss,
       169 * count(*) - coalesce(sum(least(amount, cap)) FILTER (WHERE decision = 1 AND label = 0), 0.0)
           - 2 * coalesce(sum(least(amount, cap)) FILTER (WHERE decision = 0 AND label = 1), 0.0) AS net_gain
FROM a CROSS JOIN c
"""

_CAPPED = f"""(SELECT s.*, least(greatest(amount, 0.0), c.cap) AS capped
              FROM {SCORED} s CROSS JOIN (SELECT quantile_cont(amount, 0.99) AS cap FROM {SCORED}) c)"""

# Reference SQL (DuckDB, tables as views): gross gain of correct automated decisions less capped losses.
GAIN_CORRECT_SQL = f"""
WITH k AS (SELECT count(*) FILTER (WHERE decision = 1 AND label = 1) AS tp, count(*) FILTER (WHERE decision = 0 AND label = 0) AS tn,
                  count(*) FILTER (WHERE decision = 1 AND label = 0) AS fp, count(*) FILTER (WHERE decision = 0 AND label = 1) AS fn,
                  coalesce(sum(capped) FILTER (WHERE decision = 1 AND label = 0), 0.0) AS fp_loss,
                  2 * coalesce(sum(capped) FILTER (WHERE decision = 0 AND label = 1), 0.0) AS fn_loss
           FROM {_CAPPED})
SELECT tp, tn, fp, fn, 169.0 * (tp + tn) AS gross, fp_loss, fn_loss, 169.0 * (tp + tn) - fp_loss - fn_loss AS net,
       coalesce(fp_loss / nullif(fp, 0), 0.0) AS cost_per_fp, coalesce(fn_loss / nullif(fn, 0), 0.0) AS cost_per_fn,
       coalesce((169.0 * (tp + tn) - fp_loss - fn_loss) / nullif(tp + tn + fp + fn, 0), 0.0) AS gain_per_automated,
       coalesce((169.0 * (tp + tn) - fp_loss - fn_loss) / nullif(169.0 * (tp + tn), 0), 0.0) AS roi
FROM k
"""

# Reference SQL (DuckDB, tables as views): per family economics of automated decisions.
GROUP_ECONOMICS_SQL = f"""
WITH g AS (SELECT {clean_sql('family')} AS family, count(*) AS claims, count(*) FILTER (WHERE decision <> -1) AS automated,
                  count(*) FILTER (WHERE decision = 1 AND label = 1) AS tp, count(*) FILTER (WHERE decision = 0 AND label = 0) AS tn,
                  count(*) FILTER (WHERE decision = 1 AND label = 0) AS fp, count(*) FILTER (WHERE decision = 0 AND label = 1) AS fn,
                  coalesce(sum(capped) FILTER (WHERE decision = 1 AND label = 0), 0.0)
                      + 2 * coalesce(sum(capped) FILTER (WHERE decision = 0 AND label = 1), 0.0) AS losses
           FROM {_CAPPED} GROUP BY 1)
SELECT family, claims, automated, automated / claims AS automation, tp, tn, fp, fn,
       coalesce((tp + tn) / nullif(automated, 0), 0.0) AS accuracy, coalesce((fp + fn) / nullif(automated, 0), 0.0) AS error_rate,
       losses, 169.0 * (tp + tn) - losses AS gain,
       coalesce((169.0 * (tp + tn) - losses) / nullif(169.0 * (tp + tn), 0), 0.0) AS roi
FROM g WHERE automated > 0
"""

# Reference SQL (DuckDB, tables as views): per category success and losses of 0.5-cut predictions.
GROUP_SUCCESS_SQL = f"""
SELECT {clean_sql('category')} AS category, count(*) AS claims, count(*) / sum(count(*)) OVER () AS share,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS success,
       CAST(169 * count(*) FILTER (WHERE prediction = 1 AND label = 0) + 338 * count(*) FILTER (WHERE prediction = 0 AND label = 1)
            AS BIGINT) AS losses,
       sum(amount) AS amount_sum, avg(amount) AS amount_mean, avg(label) AS label_rate
FROM {SCORED} GROUP BY 1
"""

# Reference SQL (DuckDB, tables as views): volume, automation, accuracy and cost per amount band.
AMOUNT_BAND_REPORT_SQL = f"""
WITH b AS (SELECT *, CASE WHEN capped <= 0 THEN NULL WHEN capped <= 100 THEN '0-100' WHEN capped <= 500 THEN '100-500'
                          WHEN capped <= 1000 THEN '500-1K' WHEN capped <= 2000 THEN '1K-2K' WHEN capped <= 5000 THEN '2K-5K'
                          WHEN capped <= 10000 THEN '5K-10K' ELSE '10K+' END AS band FROM {_CAPPED})
SELECT band, count(*) AS claims, count(*) FILTER (WHERE decision <> -1) AS automated,
       coalesce(count(*) FILTER (WHERE decision = label) / nullif(count(*) FILTER (WHERE decision <> -1), 0), 0.0) AS accuracy,
       count(*) FILTER (WHERE decision = 1 AND label = 0) AS fp, count(*) FILTER (WHERE decision = 0 AND label = 1) AS fn,
       coalesce(sum(capped) FILTER (WHERE decision = 1 AND label = 0), 0.0)
           + 2 * coalesce(sum(capped) FILTER (WHERE decision = 0 AND label = 1), 0.0) AS cost
FROM b WHERE band IS NOT NULL GROUP BY band
"""

# Reference SQL (DuckDB, tables as views): decisions priced without and with the approval quota.
COMPARE_SCENARIOS_SQL = f"""
WITH q AS (SELECT * FROM {QUOTA} WHERE label IS NOT NULL),
c AS (SELECT q.*, least(greatest(amount, 0.0), k.cap) AS capped FROM q CROSS JOIN (SELECT quantile_cont(amount, 0.99) AS cap FROM q) k),
s AS (SELECT 'without' AS scenario, decision AS d, label, capped FROM c UNION ALL SELECT 'with', final_decision, label, capped FROM c),
m AS (SELECT scenario, CAST(count(*) FILTER (WHERE d <> -1) AS DOUBLE) AS automated,
             CAST(count(*) FILTER (WHERE d = 1 AND label = 0) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE d = 0 AND label = 1) AS DOUBLE) AS fn,
             169.0 * count(*) FILTER (WHERE d = label) - coalesce(sum(capped) FILTER (WHERE d = 1 AND label = 0), 0.0)
                 - 2 * coalesce(sum(capped) FILTER (WHERE d = 0 AND label = 1), 0.0) AS net_gain
      FROM s GROUP BY scenario),
l AS (UNPIVOT m ON automated, fp, fn, net_gain INTO NAME metric VALUE v),
w AS (SELECT metric, max(v) FILTER (WHERE scenario = 'without') AS without, max(v) FILTER (WHERE scenario = 'with') AS "with"
      FROM l GROUP BY metric)
SELECT metric, without, "with", "with" - without AS diff,
       CASE WHEN without = 0 THEN NULL ELSE ("with" - without) / abs(without) END AS rel_change,
       CASE WHEN "with" = without THEN 'equal'
            WHEN metric IN ('automated', 'net_gain') THEN CASE WHEN "with" > without THEN 'with' ELSE 'without' END
            ELSE CASE WHEN "with" < without THEN 'with' ELSE 'without' END END AS better
FROM w
"""


def _bin_sql(score: str, right_closed: bool) -> str:
    op = ">" if right_closed else ">="
    return "(1 + " + " + ".join(f"CASE WHEN {score} {op} CAST({0.1 * k!r} AS DOUBLE) THEN 1 ELSE 0 END"
                                for k in range(1, 10)) + ")"


_PRF = """coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0))
                / nullif(coalesce(tp / nullif(tp + fp, 0), 0.0) + coalesce(tp / nullif(tp + fn, 0), 0.0), 0), 0.0) AS f1"""

# Reference SQL (DuckDB, tables as views): confusion metrics of 0.5-cut predictions, overall and by family.
BINARY_METRICS_SQL = f"""
WITH s AS (SELECT coalesce({clean_sql('family')}, 'unknown') AS family, prediction AS p, label AS y FROM {SCORED}),
g AS (SELECT 'ALL' AS family, * EXCLUDE (family) FROM s UNION ALL SELECT * FROM s),
k AS (SELECT family, count(*) AS n, count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 0 AND y = 0) AS tn,
             count(*) FILTER (WHERE p = 1 AND y = 0) AS fp, count(*) FILTER (WHERE p = 0 AND y = 1) AS fn FROM g GROUP BY family)
SELECT family, n, tp, tn, fp, fn, tp / n AS tp_share, tn / n AS tn_share, fp / n AS fp_share, fn / n AS fn_share,
       (tp + tn) / n AS accuracy, {_PRF}, coalesce(tn / nullif(tn + fp, 0), 0.0) AS specificity
FROM k
"""

# Reference SQL (DuckDB, tables as views): metrics on claims outside the review zone, overall and by family.
AUTOMATED_METRICS_SQL = f"""
WITH s AS (SELECT coalesce({clean_sql('family')}, 'unknown') AS family, decision AS d, label AS y FROM {SCORED}),
g AS (SELECT 'ALL' AS family, * EXCLUDE (family) FROM s UNION ALL SELECT * FROM s),
k AS (SELECT family, count(*) AS claims, count(*) FILTER (WHERE d <> -1) AS automated,
             count(*) FILTER (WHERE d = 1 AND y = 1) AS tp, count(*) FILTER (WHERE d = 0 AND y = 0) AS tn,
             count(*) FILTER (WHERE d = 1 AND y = 0) AS fp, count(*) FILTER (WHERE d = 0 AND y = 1) AS fn FROM g GROUP BY family)
SELECT family, claims, automated, automated / claims AS automation_rate, tp, tn, fp, fn,
       coalesce((tp + tn) / nullif(automated, 0), 0.0) AS accuracy, {_PRF}
FROM k
"""

# Reference SQL (DuckDB, tables as views): per-class precision, recall and F1 with support-weighted means.
CLASS_REPORT_SQL = f"""
WITH k AS (SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
                  count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp, count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn
           FROM {SCORED}),
c AS (SELECT 1 AS class, {_PRF}, tp + fn AS support FROM k
      UNION ALL SELECT 0, coalesce(tn / nullif(tn + fn, 0), 0.0), coalesce(tn / nullif(tn + fp, 0), 0.0),
             coalesce(2 * (tn / nullif(tn + fn, 0)) * (tn / nullif(tn + fp, 0))
                      / nullif(coalesce(tn / nullif(tn + fn, 0), 0.0) + coalesce(tn / nullif(tn + fp, 0), 0.0), 0), 0.0),
             tn + fp FROM k)
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM c
UNION ALL
SELECT -1, coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0), coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), CAST(sum(support) AS BIGINT) FROM c
"""

# Reference SQL (DuckDB, tables as views): mean score and label rate per right-closed tenth.
CALIBRATION_CURVE_SQL = f"""
SELECT CAST({_bin_sql('score', True)} AS INTEGER) AS bin, count(*) AS claims, avg(score) AS mean_score, avg(label) AS label_rate
FROM {SCORED} GROUP BY 1
"""

# Reference SQL (DuckDB, tables as views): Brier score and calibration error over left-closed tenths.
CALIBRATION_ERROR_SQL = f"""
WITH b AS (SELECT {_bin_sql('score', False)} AS bin, count(*) AS n, avg(score) AS ms, avg(label) AS lr,
                  sum((score - label) * (score - label)) AS sq FROM {SCORED} GROUP BY 1),
t AS (SELECT sum(n) AS claims, sum(sq) / sum(n) AS brier, sum(n * abs(ms - lr)) / sum(n) AS ece FROM b)
SELECT CAST(claims AS BIGINT) AS claims, brier, ece,
       CASE WHEN ece < 0.05 THEN 'excellent' WHEN ece < 0.10 THEN 'good' WHEN ece < 0.15 THEN 'fair' ELSE 'poor' END AS grade
FROM t
"""

_GROUP_K = """count(*) AS claims, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp, count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
       avg(label) AS actual_rate, avg(prediction) AS predicted_rate, avg(amount) AS mean_amount"""

# Reference SQL (DuckDB, tables as views): per family metrics with actual and predicted rates.
GROUP_METRICS_SQL = f"""
WITH k AS (SELECT {clean_sql('family')} AS family, {_GROUP_K} FROM {SCORED} GROUP BY 1 HAVING count(*) >= 10)
SELECT family, claims, positives, negatives, tp, tn, fp, fn, (tp + tn) / claims AS accuracy, {_PRF},
       actual_rate, predicted_rate, abs(actual_rate - predicted_rate) AS gap, mean_amount
FROM k
"""

# Reference SQL (DuckDB, tables as views): best and worst subcategory by F1 and the spread of F1.
GROUP_SUMMARY_SQL = f"""
WITH k AS (SELECT {clean_sql('subcategory')} AS g, {_GROUP_K} FROM {SCORED} GROUP BY 1 HAVING count(*) >= 10),
m AS (SELECT g, (tp + tn) / claims AS accuracy, {_PRF} FROM k)
SELECT count(*) AS groups, arg_min(g, (-f1, g IS NULL, g)) AS best, arg_min(g, (f1, g IS NULL, g)) AS worst,
       avg(accuracy) AS mean_accuracy, avg(f1) AS mean_f1, stddev_samp(f1) AS f1_std
FROM m
"""

# Reference SQL (DuckDB, tables as views): metrics and FP amount for every value of five dimensions.
SLICE_METRICS_SQL = f"""
WITH s AS (SELECT {', '.join(f"coalesce({clean_sql(d)}, 'unknown') AS {d}" for d in ("family", "segment", "channel", "region", "market"))},
                  prediction, label, amount FROM (SELECT x.*, c.region, c.market FROM {SCORED} x
                  JOIN {latest_sql('claims_current')} c USING (claim_ref))),
l AS (UNPIVOT s ON family, segment, channel, region, market INTO NAME dimension VALUE value),
k AS (SELECT dimension, value, count(*) AS claims, count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn, count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
             coalesce(sum(amount) FILTER (WHERE prediction = 1 AND label = 0), 0.0) AS fp_amount
      FROM l GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT dimension, value, claims, (tp + tn) / claims AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, fp, fp_amount
FROM k
"""


# Reference SQL (DuckDB, tables as views): volume, automation and automated metrics per month of qualification.
MONTHLY_METRICS_SQL = f"""
WITH k AS (SELECT strftime({day_sql('qualified_on')}, '%Y-%m') AS month, count(*) AS claims,
                  count(*) FILTER (WHERE decision <> -1) AS automated, count(*) FILTER (WHERE decision = 1 AND label = 1) AS tp,
                  count(*) FILTER (WHERE decision = 0 AND label = 0) AS tn, count(*) FILTER (WHERE decision = 1 AND label = 0) AS fp,
                  count(*) FILTER (WHERE decision = 0 AND label = 1) AS fn
           FROM {SCORED} WHERE {day_sql('qualified_on')} IS NOT NULL GROUP BY 1)
SELECT month, claims, automated, automated / claims AS automation, coalesce((tp + tn) / nullif(automated, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
FROM k WHERE automated > 0
"""

# Reference SQL (DuckDB, tables as views): five best and five worst subcategories by accuracy.
RANK_GROUPS_SQL = f"""
WITH k AS (SELECT {clean_sql('subcategory')} AS subcategory, count(*) AS claims,
                  count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
           FROM {SCORED} GROUP BY 1 HAVING count(*) >= 50)
SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY accuracy DESC, subcategory NULLS FIRST) AS INTEGER) AS rank,
       subcategory, claims, accuracy FROM k QUALIFY rank <= 5
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY accuracy, subcategory NULLS FIRST) AS INTEGER) AS rank,
       subcategory, claims, accuracy FROM k QUALIFY rank <= 5
"""

# Reference SQL (DuckDB, tables as views): subcategories tiered by automated accuracy with volume flags.
PERFORMANCE_TIERS_SQL = f"""
WITH k AS (SELECT {clean_sql('subcategory')} AS subcategory, count(*) AS claims,
                  count(*) FILTER (WHERE decision = label) / count(*) FILTER (WHERE decision <> -1) AS accuracy
           FROM {SCORED} GROUP BY 1 HAVING count(*) FILTER (WHERE decision <> -1) > 0),
q AS (SELECT quantile_cont(claims, 0.7) AS v70, quantile_cont(accuracy, 0.3) AS a30 FROM k)
SELECT subcategory, claims, accuracy,
       CASE WHEN accuracy >= 0.98 THEN 'high' WHEN accuracy >= 0.95 THEN 'medium' ELSE 'low' END AS tier,
       claims > v70 AS high_volume, accuracy < a30 AS weak
FROM k CROSS JOIN q
"""

# Reference SQL (DuckDB, tables as views): metrics of the first and second half of the test year and a verdict.
COMPARE_PERIODS_SQL = f"""
WITH h AS (SELECT CASE WHEN month({day_sql('qualified_on')}) <= 6 THEN 'before' ELSE 'after' END AS half, prediction, label
           FROM {SCORED} WHERE {day_sql('qualified_on')} IS NOT NULL),
k AS (SELECT half, count(*) AS n, count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn, count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn FROM h GROUP BY half),
m AS (SELECT half, coalesce((tp + tn) / nullif(n, 0), 0.0) AS accuracy, {_PRF} FROM k),
l AS (UNPIVOT m ON accuracy, precision, recall, f1 INTO NAME metric VALUE v),
w AS (SELECT metric, max(v) FILTER (WHERE half = 'before') AS before, max(v) FILTER (WHERE half = 'after') AS after FROM l GROUP BY 1),
a AS (SELECT abs(CASE WHEN before = 0 THEN NULL ELSE 100 * (after - before) / before END) AS acc_pct FROM w WHERE metric = 'accuracy'),
f AS (SELECT after AS f1_after FROM w WHERE metric = 'f1')
SELECT metric, before, after, after - before AS change, CASE WHEN before = 0 THEN NULL ELSE 100 * (after - before) / before END AS pct_change,
       CASE WHEN acc_pct < 5 AND f1_after > 0.70 THEN 'go' WHEN acc_pct < 5 THEN 'monitor' ELSE 'no-go' END AS verdict
FROM w CROSS JOIN a CROSS JOIN f
"""

_AUC = f"""(SELECT sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc
    FROM (SELECT pos, neg, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
          FROM (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
                FROM {SCORED} GROUP BY score)))"""

# Reference SQL (DuckDB, tables as views): automated decisions scored against fixed KPI targets.
KPI_SCORECARD_SQL = f"""
WITH k AS (SELECT count(*) FILTER (WHERE decision = 1 AND label = 1) AS tp, count(*) FILTER (WHERE decision = 0 AND label = 0) AS tn,
                  count(*) FILTER (WHERE decision = 1 AND label = 0) AS fp, count(*) FILTER (WHERE decision = 0 AND label = 1) AS fn
           FROM {SCORED} WHERE decision <> -1),
p AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0 FROM k),
v AS (SELECT coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0.0) AS accuracy,
             coalesce((coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) * (tp + fn)
                       + coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) * (tn + fp)) / nullif(tp + tn + fp + fn, 0), 0.0) AS weighted_f1,
             p0 AS reject_precision, p1 AS approve_precision, r0 AS reject_recall, r1 AS approve_recall,
             (SELECT auc FROM {_AUC}) AS auc FROM p),
l AS (UNPIVOT v ON accuracy, weighted_f1, reject_precision, approve_precision, reject_recall, approve_recall, auc
      INTO NAME kpi VALUE value),
t AS (SELECT * FROM (VALUES ('accuracy', 0.90), ('weighted_f1', 0.95), ('reject_precision', 0.97), ('approve_precision', 0.95),
                            ('reject_recall', 0.90), ('approve_recall', 0.90), ('auc', 0.98)) t(kpi, target))
SELECT kpi, value, CAST(target AS DOUBLE) AS target,
       CASE WHEN value >= target THEN 'met' WHEN value >= target - 0.05 THEN 'near' ELSE 'missed' END AS status
FROM l JOIN t USING (kpi)
"""

# Reference SQL (DuckDB, tables as views): wrong 0.5-cut predictions ranked by score within their type.
ERROR_ROWS_SQL = f"""
SELECT claim_ref, error_type, score, row_number() OVER (PARTITION BY error_type ORDER BY score DESC, claim_ref) AS rank
FROM (SELECT claim_ref, score, CASE WHEN prediction = 1 THEN 'FP' ELSE 'FN' END AS error_type
      FROM {SCORED} WHERE prediction <> label)
"""

# Reference SQL (DuckDB, tables as views): amount and revenue profile of correct claims, FPs and FNs.
ERROR_PROFILE_SQL = f"""
SELECT type, count(*) AS claims, count(*) / sum(count(*)) OVER () AS share, sum(amount) AS amount_sum, avg(amount) AS amount_mean,
       quantile_cont(amount, 0.25) AS amount_q1, quantile_cont(amount, 0.5) AS amount_median, quantile_cont(amount, 0.75) AS amount_q3,
       quantile_cont(revenue_cum, 0.25) AS revenue_q1, quantile_cont(revenue_cum, 0.5) AS revenue_median,
       quantile_cont(revenue_cum, 0.75) AS revenue_q3,
       CASE type WHEN 'FP' THEN sum(amount) WHEN 'FN' THEN 2 * sum(amount) ELSE 0.0 END AS loss
FROM (SELECT *, CASE WHEN prediction = label THEN 'correct' WHEN prediction = 1 THEN 'FP' ELSE 'FN' END AS type FROM {SCORED})
GROUP BY type
"""

# Reference SQL (DuckDB, tables as views): FP and FN counts per value of five dimensions, top ten by errors.
ERROR_CROSSTAB_SQL = f"""
WITH s AS (SELECT {', '.join(f"coalesce({clean_sql(d)}, 'unknown') AS {d}" for d in ("family", "segment", "channel", "client_priority", "category"))},
                  prediction, label FROM {SCORED}),
l AS (UNPIVOT s ON family, segment, channel, client_priority, category INTO NAME dimension VALUE value),
k AS (SELECT dimension, value, count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn FROM l GROUP BY 1, 2)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY fp + fn DESC, value) AS INTEGER) AS rank,
       value, fp, fn, fp + fn AS errors
FROM k WHERE fp + fn > 0 QUALIFY rank <= 10
"""

# Reference SQL (DuckDB, tables as views): confident and other errors per type.
ERROR_CONFIDENCE_SQL = f"""
WITH e AS (SELECT * FROM {SCORED} WHERE prediction <> label),
t AS (SELECT * FROM (VALUES ('FP'), ('FN')) t(error_type))
SELECT t.error_type, count(e.claim_ref) AS errors,
       count(e.claim_ref) FILTER (WHERE (t.error_type = 'FP' AND e.score >= 0.8) OR (t.error_type = 'FN' AND e.score <= 0.2)) AS confident,
       count(e.claim_ref) - count(e.claim_ref) FILTER (WHERE (t.error_type = 'FP' AND e.score >= 0.8)
                                                     OR (t.error_type = 'FN' AND e.score <= 0.2)) AS other,
       coalesce(count(e.claim_ref) FILTER (WHERE (t.error_type = 'FP' AND e.score >= 0.8) OR (t.error_type = 'FN' AND e.score <= 0.2))
                / nullif(count(e.claim_ref), 0), 0.0) AS confident_share
FROM t LEFT JOIN e ON (t.error_type = 'FP' AND e.prediction = 1) OR (t.error_type = 'FN' AND e.prediction = 0)
GROUP BY t.error_type
"""


# Reference SQL (DuckDB, tables as views): exact ROC AUC of each model's latest scores.
ROC_AUC_SQL = f"""
SELECT model_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM (SELECT model_name, pos, neg, sum(neg) OVER (PARTITION BY model_name ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
      FROM (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
            FROM {ALL_MODEL_SCORES} GROUP BY 1, 2))
GROUP BY model_name
"""

_AT_OR_ABOVE = f"""(SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp_at, sum(neg) OVER (ORDER BY score DESC) AS fp_at,
           sum(pos) OVER () AS p, sum(neg) OVER () AS n
    FROM (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
          FROM {SCORED} GROUP BY score))"""

# Reference SQL (DuckDB, tables as views): ROC points at each distinct score with the points nearest the policy.
ROC_CURVE_SQL = f"""
WITH r AS (SELECT score AS threshold, coalesce(fp_at / nullif(n, 0), 0.0) AS fpr, coalesce(tp_at / nullif(p, 0), 0.0) AS tpr
           FROM {_AT_OR_ABOVE}
           UNION ALL SELECT CAST('infinity' AS DOUBLE), 0.0, 0.0),
m AS (SELECT *, row_number() OVER (ORDER BY abs(threshold - 0.3), threshold DESC) AS r_low,
             row_number() OVER (ORDER BY abs(threshold - 0.7), threshold DESC) AS r_high FROM r)
SELECT threshold, fpr, tpr, CASE WHEN r_low = 1 THEN 'low' WHEN r_high = 1 THEN 'high' END AS mark FROM m
"""

# Reference SQL (DuckDB, tables as views): precision and recall at each distinct score and the average precision.
PR_CURVE_SQL = f"""
WITH r AS (SELECT score AS threshold, tp_at / (tp_at + fp_at) AS precision, coalesce(tp_at / nullif(p, 0), 0.0) AS recall
           FROM {_AT_OR_ABOVE}),
a AS (SELECT sum((recall - coalesce(prev, 0.0)) * precision) AS ap
      FROM (SELECT *, lag(recall) OVER (ORDER BY threshold DESC) AS prev FROM r))
SELECT threshold, precision, recall, ap AS average_precision FROM r CROSS JOIN a
"""
