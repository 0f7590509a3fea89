"""Cleaning and feature jobs: each fits on the training year and applies to the test year.

Training-year statistics are computed from ``history_frame`` (one row per
claim, latest export) and reach the test-year rows through small lookup
tables, so scoring never rescans the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import parse_day
from claimflow.functions.money import parse_amount, parse_amount_or_zero
from claimflow.functions.text import clean_text
from claimflow.operators import clean as C
from claimflow.operators import encoders as X
from claimflow.operators import features as FT
from claimflow.plans.inputs import current_frame, history_frame
from claimflow.session import work_path
from claimflow.sources.tables import CURRENT, HISTORY, INCOMING, read_table
from claimflow.plans.sql_parts import (amount_or_zero_sql, amount_sql, clean_sql, day_sql, latest_sql, safe_sql,
                                       yes_sql)

MEASURES = ("revenue_cum", "tenure_years", "est_delay_days")
FLAG_COLUMNS = ("private_bank", "financial", "money_transfer", "admissible")


def parse_amounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every history row's money text read strictly (NULL when unreadable).

    The amounts are written below ``out``, and beside them how many of each column are missing.
    """
    out = out or work_path(spark, "amounts", fresh=True)
    read = read_table(spark, root, HISTORY).select("claim_ref", "amount_requested", parse_amount("amount_requested").alias("amount"))
    read.write.parquet(f"{out}/amounts")
    amounts = spark.read.parquet(f"{out}/amounts")
    amounts.agg(F.count("*").alias("rows"), F.count_if(F.col("amount").isNull()).alias("amount_missing")).write.parquet(f"{out}/missing")
    return amounts


def parse_amounts_or_zero(spark: SparkSession, root: str) -> DataFrame:
    """Every current row's money text read leniently (0 when unreadable)."""
    df = read_table(spark, root, CURRENT)
    return df.select("claim_ref", "amount_requested", parse_amount_or_zero("amount_requested").alias("amount"))


def coerce_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    """Measures made safe: NULL, NaN, infinite and negative values become 0."""
    df = read_table(spark, root, CURRENT).select("claim_ref", *MEASURES, "amount_paid")
    return C.coerce_nonnegative(df, [*MEASURES, "amount_paid"])


def normalize_binary(spark: SparkSession, root: str) -> DataFrame:
    """Yes/no flags of every current row as 0/1."""
    df = read_table(spark, root, CURRENT).select("claim_ref", *FLAG_COLUMNS)
    return C.normalize_binary(df, FLAG_COLUMNS)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Test-year measures with missing values filled by training medians."""
    imp = C.MedianImputer.fit(history_frame(spark, root), MEASURES)
    return imp.transform(current_frame(spark, root).select("claim_ref", *MEASURES)).select(
        "claim_ref", *[F.col(c).cast("double") for c in MEASURES])


def clip_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Test-year revenue and tenure clipped to training quartiles widened by 3 IQR."""
    cols = ["revenue_cum", "tenure_years"]
    clip = C.IqrClipper.fit(history_frame(spark, root), cols, 3.0)
    return clip.transform(current_frame(spark, root).select("claim_ref", *cols)).select("claim_ref", *cols)


def cap_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amounts capped between 0 and the table's 99th percentile."""
    df = current_frame(spark, root).select("claim_ref", "amount")
    return C.cap_amounts(df, "amount", 0.99)


def trim_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Claims positive in amount, revenue and tenure and at or below each one's p95."""
    df = current_frame(spark, root).select("claim_ref", "amount", "revenue_cum", "tenure_years")
    return C.trim_quantiles(df, ["amount", "revenue_cum", "tenure_years"], 0.95)


# Fitted feature list of the scoring input, in order.
ALIGNED_FEATURES = ("amount", "est_delay_days", "tenure_years", "revenue_cum", "family_freq")


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """New claims forced to the fitted feature list: absent features 0, extras dropped."""
    df = read_table(spark, root, INCOMING)
    df = df.withColumn("amount", parse_amount("amount"))
    return C.align_features(df, ALIGNED_FEATURES)


# Category columns of the encoders.
FREQ_COLUMNS = ("family", "category", "subcategory", "segment", "channel")
RATE_COLUMNS = ("family", "category", "subcategory", "segment")


def frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Test claims coded by the training count of each category value."""
    enc = X.FrequencyEncoder.fit(history_frame(spark, root), FREQ_COLUMNS)
    out = enc.transform(current_frame(spark, root).select("claim_ref", *FREQ_COLUMNS))
    return out.select("claim_ref", *[F.col(f"{c}_freq").cast("bigint") for c in FREQ_COLUMNS])


def rate_encode(spark: SparkSession, root: str) -> DataFrame:
    """Test claims coded by training label rates with a 30-claim minimum support."""
    enc = X.RateEncoder.fit(history_frame(spark, root), RATE_COLUMNS, "label", 30, "family")
    out = enc.transform(current_frame(spark, root).select("claim_ref", *RATE_COLUMNS))
    return out.select("claim_ref", *[F.col(f"{c}_rate").cast("double") for c in RATE_COLUMNS],
                      F.col("family_count").cast("bigint"))


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Test claims coded by smoothed training label means (weight 10)."""
    cols = ("family", "category", "subcategory")
    enc = X.TargetEncoder.fit(history_frame(spark, root), cols, "label", 10.0)
    out = enc.transform(current_frame(spark, root).select("claim_ref", *cols))
    return out.select("claim_ref", *[F.col(f"{c}_te") for c in cols])


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Test claims coded by first appearance of each value in the training year."""
    cols = ("family", "category", "segment")
    enc = X.OrdinalEncoder.fit(history_frame(spark, root), cols, "claim_ref")
    out = enc.transform(current_frame(spark, root).select("claim_ref", *cols))
    return out.select("claim_ref", *[F.col(f"{c}_code").cast("int") for c in cols])


def group_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and deviation of amount, revenue and tenure overall, by family and by segment."""
    h = history_frame(spark, root).select(
        parse_amount("amount_requested").alias("amount_raw"), "revenue_cum", "tenure_years",
        clean_text("family").alias("family"), clean_text("segment").alias("segment"))
    out = FT.group_baselines(h, {"amount": "amount_raw", "revenue": "revenue_cum", "tenure": "tenure_years"},
                             ["family", "segment"])
    return out.orderBy("level", F.col("grp").asc_nulls_first())


def median_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Deviation of each test amount from its family's training median."""
    step = FT.MedianDeviation.fit(history_frame(spark, root), "amount", "family")
    return step.transform(current_frame(spark, root).select("claim_ref", "family", "amount")).select(
        "claim_ref", "deviation")


def baseline_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Test amounts, revenues and tenures over training baselines."""
    step = FT.BaselineRatios.fit(history_frame(spark, root))
    df = current_frame(spark, root).select("claim_ref", "family", "amount", "revenue_cum", "tenure_years")
    return step.transform(df).select("claim_ref", "amount_ratio", "revenue_ratio", "tenure_ratio")


def _current_rows(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, CURRENT)
    return df.withColumn("amount", F.coalesce(parse_amount("amount_requested"), F.lit(0.0)))


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Row ratios a / (b + 1) of every current row."""
    df = _current_rows(spark, root).select(
        "claim_ref", "amount", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                 for c in ("revenue_cum", "est_delay_days", "amount_paid")])
    out = FT.ratio_features(df, {"revenue_per_amount": ("revenue_cum", "amount"),
                                 "amount_per_day": ("amount", "est_delay_days"),
                                 "paid_share": ("amount_paid", "amount")})
    return out.select("claim_ref", "revenue_per_amount", "amount_per_day", "paid_share")


def log_features(spark: SparkSession, root: str) -> DataFrame:
    """log(1 + |x|) of amount, delay, revenue and tenure of every current row."""
    df = read_table(spark, root, CURRENT).withColumn("amount", parse_amount("amount_requested"))
    out = FT.log_features(df, {"log_amount": "amount", "log_delay": "est_delay_days",
                               "log_revenue": "revenue_cum", "log_tenure": "tenure_years"}, "abs")
    return out.select("claim_ref", "log_amount", "log_delay", "log_revenue", "log_tenure")


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Products of measures and the revenue times segment rank of every current row."""
    df = _current_rows(spark, root).select(
        "claim_ref", "amount", "segment",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("tenure_years", "est_delay_days", "revenue_cum")])
    df = df.withColumn("segment_rank", FT.segment_rank("segment"))
    out = FT.interaction_features(df, {
        "amount_x_tenure": ("amount", "tenure_years"), "amount_x_delay": ("amount", "est_delay_days"),
        "tenure_x_delay": ("tenure_years", "est_delay_days"), "tenure_x_revenue": ("tenure_years", "revenue_cum"),
        "revenue_x_rank": ("revenue_cum", "segment_rank")})
    return out.select("claim_ref", "amount_x_tenure", "amount_x_delay", "tenure_x_delay", "tenure_x_revenue",
                      "revenue_x_rank")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of the qualification date of every current row."""
    df = read_table(spark, root, CURRENT).select("claim_ref", parse_day("qualified_on").alias("day"))
    out = FT.calendar_features(df, "day")
    return out.select("claim_ref", *[F.col(c).cast("int") for c in
                                     ("month", "quarter", "weekday", "weekend", "month_start", "month_end")])


def flag_features(spark: SparkSession, root: str) -> DataFrame:
    """0/1 flags of test claims from training thresholds and fixed lists."""
    h = history_frame(spark, root).withColumn("amount_raw", parse_amount("amount_requested"))
    step = FT.FlagFeatures.fit(h, "amount_raw", "revenue_cum")
    c = current_frame(spark, root).withColumn("amount_raw", parse_amount("amount_requested"))
    return step.transform(c).select("claim_ref", "high_revenue", "high_amount", "senior", "private", "digital",
                                    "urgent")


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Test measures scaled by training median and IQR."""
    step = C.RobustScaler.fit(history_frame(spark, root), MEASURES)
    return step.transform(current_frame(spark, root).select("claim_ref", *MEASURES)).select(
        "claim_ref", *[F.col(c).cast("double") for c in MEASURES])


# Reference SQL (DuckDB, tables as views): every history row's money text read strictly.
PARSE_AMOUNTS_SQL = f"SELECT claim_ref, amount_requested, {amount_sql('amount_requested')} AS amount FROM claims_history"

# Reference SQL (DuckDB, tables as views): every current row's money text read leniently.
PARSE_AMOUNTS_OR_ZERO_SQL = (f"SELECT claim_ref, amount_requested, {amount_or_zero_sql('amount_requested')} AS amount "
                             f"FROM claims_current")

# Reference SQL (DuckDB, tables as views): measures made safe on every current row.
COERCE_NONNEGATIVE_SQL = (f"SELECT claim_ref, {safe_sql('revenue_cum')} AS revenue_cum, "
                          f"{safe_sql('tenure_years')} AS tenure_years, {safe_sql('est_delay_days')} AS est_delay_days, "
                          f"{safe_sql('amount_paid')} AS amount_paid FROM claims_current")

# Reference SQL (DuckDB, tables as views): yes/no flags of every current row.
NORMALIZE_BINARY_SQL = (f"SELECT claim_ref, {yes_sql('private_bank')} AS private_bank, {yes_sql('financial')} AS financial, "
                        f"{yes_sql('money_transfer')} AS money_transfer, {yes_sql('admissible')} AS admissible "
                        f"FROM claims_current")


def _finite_sql(x: str) -> str:
    return f"(CASE WHEN isfinite(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END)"


# Reference SQL (DuckDB, tables as views): test-year measures filled with training medians.
IMPUTE_MEDIAN_SQL = f"""
WITH m AS (SELECT {', '.join(f"coalesce(quantile_cont({_finite_sql(c)}, 0.5), 0.0) AS m_{c}" for c in MEASURES)}
           FROM {latest_sql('claims_history')})
SELECT claim_ref, {', '.join(f"coalesce({_finite_sql(c)}, m_{c}) AS {c}" for c in MEASURES)}
FROM {latest_sql('claims_current')} CROSS JOIN m
"""

# Reference SQL (DuckDB, tables as views): test-year revenue and tenure clipped to training IQR bounds.
CLIP_IQR_SQL = f"""
WITH q AS (SELECT {', '.join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}"
                             for c in ("revenue_cum", "tenure_years"))} FROM {latest_sql('claims_history')})
SELECT claim_ref, {', '.join(
    f"CASE WHEN {c} IS NOT NULL THEN least(greatest({c}, q1_{c} - 3 * (q3_{c} - q1_{c})), "
    f"q3_{c} + 3 * (q3_{c} - q1_{c})) END AS {c}"
    for c in ("revenue_cum", "tenure_years"))}
FROM {latest_sql('claims_current')} CROSS JOIN q
"""

# Reference SQL (DuckDB, tables as views): amounts capped between 0 and the 99th percentile.
CAP_AMOUNTS_SQL = f"""
WITH a AS (SELECT claim_ref, coalesce({amount_sql('amount_requested')}, 0.0) AS amount FROM {latest_sql('claims_current')}),
c AS (SELECT quantile_cont(amount, 0.99) AS cap FROM a)
SELECT claim_ref, amount, least(greatest(amount, 0.0), cap) AS capped FROM a CROSS JOIN c
"""

# Reference SQL (DuckDB, tables as views): positive claims at or below each measure's 95th percentile.
TRIM_QUANTILES_SQL = f"""
WITH a AS (SELECT claim_ref, coalesce({amount_sql('amount_requested')}, 0.0) AS amount, revenue_cum, tenure_years
           FROM {latest_sql('claims_current')}),
p AS (SELECT * FROM a WHERE amount > 0 AND revenue_cum > 0 AND tenure_years > 0),
l AS (SELECT quantile_cont(amount, 0.95) AS la, quantile_cont(revenue_cum, 0.95) AS lr,
             quantile_cont(tenure_years, 0.95) AS lt FROM p)
SELECT claim_ref, amount, revenue_cum, tenure_years FROM p CROSS JOIN l
WHERE amount <= la AND revenue_cum <= lr AND tenure_years <= lt
"""

# Reference SQL (DuckDB, tables as views): the intake feed forced to the fitted feature list.
ALIGN_FEATURES_SQL = f"""
SELECT coalesce({amount_sql('amount')}, 0.0) AS amount, coalesce(CAST(est_delay_days AS DOUBLE), 0.0) AS est_delay_days,
       coalesce(tenure_years, 0.0) AS tenure_years, 0.0 AS revenue_cum, 0.0 AS family_freq
FROM claims_incoming
"""

_H = latest_sql("claims_history")
_C = latest_sql("claims_current")

# Reference SQL (DuckDB, tables as views): training counts of each category value.
FREQUENCY_ENCODE_SQL = f"""
SELECT c.claim_ref, {', '.join(f"CAST(coalesce(f_{x}.n, 0) AS BIGINT) AS {x}_freq" for x in FREQ_COLUMNS)}
FROM {_C} c
{' '.join(f"LEFT JOIN (SELECT {x} AS v, count(*) AS n FROM {_H} GROUP BY 1) f_{x} ON c.{x} IS NOT DISTINCT FROM f_{x}.v"
          for x in FREQ_COLUMNS)}
"""

# Reference SQL (DuckDB, tables as views): training label rates with a 30-claim minimum.
RATE_ENCODE_SQL = f"""
WITH l AS (SELECT * FROM {_H} WHERE justified IS NOT NULL), g AS (SELECT avg(justified) AS g FROM l)
SELECT c.claim_ref, {', '.join(f"coalesce(r_{x}.rate, g.g) AS {x}_rate" for x in RATE_COLUMNS)},
       CAST(coalesce(fc.n, 0) AS BIGINT) AS family_count
FROM {_C} c CROSS JOIN g
{' '.join(f"LEFT JOIN (SELECT {x} AS v, avg(justified) AS rate FROM l GROUP BY 1 HAVING count(*) >= 30) r_{x} "
          f"ON c.{x} IS NOT DISTINCT FROM r_{x}.v" for x in RATE_COLUMNS)}
LEFT JOIN (SELECT family AS v, count(*) AS n FROM {_H} GROUP BY 1) fc ON c.family IS NOT DISTINCT FROM fc.v
"""

# Reference SQL (DuckDB, tables as views): smoothed target codes (weight 10).
TARGET_ENCODE_SQL = f"""
WITH l AS (SELECT * FROM {_H} WHERE justified IS NOT NULL), g AS (SELECT avg(justified) AS g FROM l)
SELECT c.claim_ref, {', '.join(f"coalesce(t_{x}.te, g.g) AS {x}_te" for x in ("family", "category", "subcategory"))}
FROM {_C} c CROSS JOIN g
{' '.join(f"LEFT JOIN (SELECT {x} AS v, (count(*) * avg(justified) + 10 * any_value(g.g)) / (count(*) + 10) AS te "
          f"FROM l CROSS JOIN g WHERE {x} IS NOT NULL GROUP BY 1) t_{x} ON c.{x} = t_{x}.v"
          for x in ("family", "category", "subcategory"))}
"""

# Reference SQL (DuckDB, tables as views): codes by first appearance in the training year.
ORDINAL_ENCODE_SQL = f"""
SELECT c.claim_ref, {', '.join(f"CAST(coalesce(o_{x}.code, -1) AS INTEGER) AS {x}_code" for x in ("family", "category", "segment"))}
FROM {_C} c
{' '.join(f"LEFT JOIN (SELECT v, row_number() OVER (ORDER BY first_ref, v) - 1 AS code FROM "
          f"(SELECT {x} AS v, min(claim_ref) AS first_ref FROM {_H} WHERE {x} IS NOT NULL GROUP BY 1)) o_{x} "
          f"ON c.{x} = o_{x}.v" for x in ("family", "category", "segment"))}
"""

_AMT = f"coalesce({amount_sql('amount_requested')}, 0.0)"

# Reference SQL (DuckDB, tables as views): deviation of each amount from its family's training median.
MEDIAN_DEVIATION_SQL = f"""
WITH m AS (SELECT family AS v, quantile_cont({_AMT}, 0.5) AS med FROM {_H} GROUP BY 1)
SELECT c.claim_ref, CASE WHEN m.med IS NULL THEN 0.0 ELSE ({_AMT} - m.med) / (m.med + 1) END AS deviation
FROM {_C} c LEFT JOIN m ON c.family IS NOT DISTINCT FROM m.v
"""

# Reference SQL (DuckDB, tables as views): amounts, revenues and tenures over training baselines.
BASELINE_RATIOS_SQL = f"""
WITH m AS (SELECT family AS v, quantile_cont({_AMT}, 0.5) AS med FROM {_H} WHERE family IS NOT NULL GROUP BY 1),
g AS (SELECT quantile_cont(revenue_cum, 0.5) AS rmed, avg(tenure_years) AS tmean FROM {_H})
SELECT c.claim_ref, {_AMT} / (coalesce(m.med, 1.0) + 1) AS amount_ratio, c.revenue_cum / (g.rmed + 1) AS revenue_ratio,
       c.tenure_years / (g.tmean + 1) AS tenure_ratio
FROM {_C} c CROSS JOIN g LEFT JOIN m ON c.family = m.v
"""

# Reference SQL (DuckDB, tables as views): mean, median and deviation overall, by family and by segment.
GROUP_BASELINES_SQL = f"""
WITH h AS (SELECT {amount_sql('amount_requested')} AS a, revenue_cum AS r, tenure_years AS t,
                  {clean_sql('family')} AS family, {clean_sql('segment')} AS segment FROM {_H}),
s AS (SELECT 'all' AS level, NULL AS grp, * EXCLUDE (family, segment) FROM h
      UNION ALL SELECT 'family', family, * EXCLUDE (family, segment) FROM h
      UNION ALL SELECT 'segment', segment, * EXCLUDE (family, segment) FROM h)
SELECT level, grp, avg(a) AS amount_mean, quantile_cont(a, 0.5) AS amount_median, stddev_samp(a) AS amount_std,
       avg(r) AS revenue_mean, quantile_cont(r, 0.5) AS revenue_median, stddev_samp(r) AS revenue_std,
       avg(t) AS tenure_mean, quantile_cont(t, 0.5) AS tenure_median, stddev_samp(t) AS tenure_std
FROM s GROUP BY level, grp
"""

# Reference SQL (DuckDB, tables as views): measures scaled by training median and IQR.
ROBUST_SCALE_SQL = f"""
WITH q AS (SELECT {', '.join(f"quantile_cont({x}, 0.25) AS q1_{x}, quantile_cont({x}, 0.5) AS m_{x}, "
                             f"quantile_cont({x}, 0.75) AS q3_{x}" for x in MEASURES)} FROM {_H})
SELECT claim_ref, {', '.join(f"(CAST({x} AS DOUBLE) - m_{x}) / CASE WHEN q3_{x} = q1_{x} THEN 1 ELSE q3_{x} - q1_{x} END AS {x}"
                             for x in MEASURES)}
FROM {_C} CROSS JOIN q
"""

_A0 = f"coalesce({amount_sql('amount_requested')}, 0.0)"

# Reference SQL (DuckDB, tables as views): row ratios a / (b + 1) of every current row.
RATIO_FEATURES_SQL = f"""
SELECT claim_ref, coalesce(coalesce(revenue_cum, 0) / nullif({_A0} + 1, 0), 0.0) AS revenue_per_amount,
       coalesce({_A0} / nullif(coalesce(est_delay_days, 0) + 1, 0), 0.0) AS amount_per_day,
       coalesce(coalesce(amount_paid, 0) / nullif({_A0} + 1, 0), 0.0) AS paid_share
FROM claims_current
"""

# Reference SQL (DuckDB, tables as views): log(1 + |x|) of every current row.
LOG_FEATURES_SQL = f"""
SELECT claim_ref, ln(1 + abs({amount_sql('amount_requested')})) AS log_amount, ln(1 + abs(est_delay_days)) AS log_delay,
       ln(1 + abs(revenue_cum)) AS log_revenue, ln(1 + abs(tenure_years)) AS log_tenure
FROM claims_current
"""

# Reference SQL (DuckDB, tables as views): products of measures of every current row.
INTERACTION_FEATURES_SQL = f"""
SELECT claim_ref, {_A0} * coalesce(tenure_years, 0) AS amount_x_tenure,
       {_A0} * coalesce(est_delay_days, 0) AS amount_x_delay,
       coalesce(tenure_years, 0) * coalesce(est_delay_days, 0) AS tenure_x_delay,
       coalesce(tenure_years, 0) * coalesce(revenue_cum, 0) AS tenure_x_revenue,
       coalesce(revenue_cum, 0) * CASE {clean_sql('segment')} WHEN 'mass market' THEN 1 WHEN 'individuals' THEN 2
                                       WHEN 'premium' THEN 3 WHEN 'top tier' THEN 4 ELSE 1 END AS revenue_x_rank
FROM claims_current
"""

# Reference SQL (DuckDB, tables as views): calendar parts of the qualification date of every current row.
CALENDAR_FEATURES_SQL = f"""
SELECT claim_ref, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS weekend,
       CASE WHEN day(d) <= 7 THEN 1 ELSE 0 END AS month_start, CASE WHEN day(d) >= 24 THEN 1 ELSE 0 END AS month_end
FROM (SELECT claim_ref, {day_sql('qualified_on')} AS d FROM claims_current)
"""

# Reference SQL (DuckDB, tables as views): flags from training thresholds and fixed lists.
FLAG_FEATURES_SQL = f"""
WITH q AS (SELECT quantile_cont(revenue_cum, 0.5) AS rmed, quantile_cont({amount_sql('amount_requested')}, 0.75) AS p75
           FROM {_H})
SELECT claim_ref, CASE WHEN revenue_cum > 2 * rmed THEN 1 ELSE 0 END AS high_revenue,
       CASE WHEN {amount_sql('amount_requested')} > p75 THEN 1 ELSE 0 END AS high_amount,
       CASE WHEN tenure_years > 5 THEN 1 ELSE 0 END AS senior,
       {yes_sql('private_bank', ('yes', 'y', 'true', '1', 'oui'))} AS private,
       CASE WHEN {clean_sql('channel')} IN ('email', 'mobile app') THEN 1 ELSE 0 END AS digital,
       CASE WHEN lower(client_priority) IN ('high', 'critical') THEN 1 ELSE 0 END AS urgent
FROM {_C} CROSS JOIN q
"""
