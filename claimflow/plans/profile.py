"""Profiling and feature-screening jobs over the claim tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.money import parse_amount
from claimflow.functions.text import clean_text, strip_ws
from claimflow.operators import profile as P
from claimflow.operators import selection as S
from claimflow.operators.clean import trim_quantiles
from claimflow.plans.inputs import current_frame, history_frame
from claimflow.plans.sql_parts import amount_sql, clean_sql, latest_sql, strip_sql
from claimflow.sources.tables import CURRENT, read_table

# Measures of the summaries, with the amount read strictly.
PROFILE_MEASURES = ("amount", "revenue_cum", "tenure_years", "est_delay_days")
# Candidate numeric features of the screens, in their fixed order.
SCREEN_FEATURES = ("amount", "revenue_cum", "tenure_years", "est_delay_days", "amount_paid")
# Measure pairs (x, y) of the trend report.
TREND_PAIRS = (("amount", "revenue_cum"), ("tenure_years", "amount"), ("tenure_years", "revenue_cum"),
               ("amount", "tenure_years"))


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of each test-year measure, overall and by label."""
    df = current_frame(spark, root).withColumn("amount", parse_amount("amount_requested"))
    return P.numeric_profile(df, PROFILE_MEASURES, "label")


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins of positive test-year amounts, per label."""
    df = current_frame(spark, root).withColumn("amount", parse_amount("amount_requested"))
    return P.histogram(df, "amount", 20, "label", "none")


def top_group_means(spark: SparkSession, root: str) -> DataFrame:
    """The 15 subcategories with the highest mean amount (at least 10 claims)."""
    df = current_frame(spark, root).withColumn("subcategory", clean_text("subcategory"))
    out = P.top_group_means(df, "subcategory", "amount", 15, 10)
    return out.withColumnRenamed("mean_value", "mean_amount").orderBy("rank")


def top_values(spark: SparkSession, root: str) -> DataFrame:
    """Ten commonest channels and branches with their share of all test-year claims."""
    df = current_frame(spark, root).select(strip_ws("channel").alias("channel"),
                                           strip_ws("branch_code").alias("branch_code"))
    return P.top_values(df, ["channel", "branch_code"], 10).orderBy("column_name", "rank")


def pair_trends(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and regression line of measure pairs after trimming to positive values under p95."""
    df = current_frame(spark, root).select("claim_ref", "amount", "revenue_cum", "tenure_years")
    trimmed = trim_quantiles(df, ["amount", "revenue_cum", "tenure_years"], 0.95)
    return P.pair_trends(trimmed, TREND_PAIRS, 10)


def drop_sparse(spark: SparkSession, root: str) -> DataFrame:
    """Missing share of every column of the test-year export and whether it is dropped."""
    df = read_table(spark, root, CURRENT)
    cols = [c for c in df.columns if c != "claim_ref"]
    return S.drop_sparse(df, cols, 0.5)


def _screen_frame(spark: SparkSession, root: str) -> DataFrame:
    return history_frame(spark, root).select("label", *SCREEN_FEATURES)


def drop_low_variance(spark: SparkSession, root: str) -> DataFrame:
    """Population variance of each candidate feature on the training year."""
    return S.drop_low_variance(_screen_frame(spark, root), SCREEN_FEATURES, 0.01)


def drop_correlated(spark: SparkSession, root: str) -> DataFrame:
    """Largest correlation of each candidate feature with an earlier one on the training year."""
    return S.drop_correlated(_screen_frame(spark, root), SCREEN_FEATURES, 0.95)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Features kept by combining correlation, mean-gap and fill importances on labelled history."""
    df = _screen_frame(spark, root).filter(F.col("label").isNotNull())
    return S.select_features(S.stand_in_importances(df, SCREEN_FEATURES, "label")).select(
        "feature", "score", "strong", "selected", "reason").orderBy("feature")


def importance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative importance shares (100 x |correlation with the label|) and features needed for 80% / 90%."""
    df = _screen_frame(spark, root).filter(F.col("label").isNotNull())
    imp = S.stand_in_importances(df, SCREEN_FEATURES, "label").filter(F.col("method") == "corr").select(
        "feature", (100.0 * F.col("importance")).alias("importance"))
    return S.importance_summary(imp).orderBy("rank")


# Reference SQL (DuckDB, tables as views): the 15 subcategories with the highest mean amount.
TOP_GROUP_MEANS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_amount DESC, subcategory) AS INTEGER) AS rank, subcategory, claims,
       mean_amount
FROM (SELECT {clean_sql('subcategory')} AS subcategory, CAST(count(*) AS BIGINT) AS claims,
             avg(coalesce({amount_sql('amount_requested')}, 0)) AS mean_amount
      FROM {latest_sql('claims_current')} WHERE subcategory IS NOT NULL GROUP BY 1 HAVING count(*) >= 10)
QUALIFY rank <= 15
"""

# Reference SQL (DuckDB, tables as views): ten commonest channels and branches.
TOP_VALUES_SQL = f"""
WITH c AS {latest_sql('claims_current')},
l AS (SELECT 'channel' AS column_name, coalesce({strip_sql('channel')}, 'unknown') AS value FROM c
      UNION ALL SELECT 'branch_code', coalesce({strip_sql('branch_code')}, 'unknown') FROM c),
g AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS claims FROM l GROUP BY 1, 2)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY claims DESC, value) AS INTEGER) AS rank,
       value, claims, claims / sum(claims) OVER (PARTITION BY column_name) AS share
FROM g QUALIFY rank <= 10
"""

# Reference SQL (DuckDB, tables as views): twenty equal-width bins of positive amounts per label.
HISTOGRAM_SQL = f"""
WITH c AS (SELECT coalesce(CAST(justified AS VARCHAR), 'none') AS label, {amount_sql('amount_requested')} AS amount
           FROM {latest_sql('claims_current')}),
p AS (SELECT label, amount FROM c WHERE amount IS NOT NULL AND amount > 0 AND isfinite(amount)),
e AS (SELECT min(amount) AS lo, max(amount) AS hi, (max(amount) - min(amount)) / 20 AS w FROM p),
b AS (SELECT label, CASE WHEN e.w = 0 THEN 1 ELSE least(floor((amount - e.lo) / e.w) + 1, 20) END AS bin FROM p, e),
bins AS (SELECT range + 1 AS bin FROM range(20))
SELECT l.label, CAST(bins.bin AS INTEGER) AS bin, e.lo + (bins.bin - 1) * e.w AS lower, e.lo + bins.bin * e.w AS upper,
       CAST(count(b.label) AS BIGINT) AS count
FROM (SELECT DISTINCT label FROM c) l CROSS JOIN bins CROSS JOIN e
LEFT JOIN b ON b.label = l.label AND b.bin = bins.bin
GROUP BY l.label, bins.bin, e.lo, e.w
"""

# Reference SQL (DuckDB, tables as views): measure summaries overall and by label.
NUMERIC_PROFILE_SQL = f"""
WITH c AS (SELECT CAST(justified AS VARCHAR) AS lab, {amount_sql('amount_requested')} AS amount,
                  CAST(revenue_cum AS DOUBLE) AS revenue_cum, CAST(tenure_years AS DOUBLE) AS tenure_years,
                  CAST(est_delay_days AS DOUBLE) AS est_delay_days FROM {latest_sql('claims_current')}),
l AS (UNPIVOT c ON amount, revenue_cum, tenure_years, est_delay_days INTO NAME feature VALUE value),
g AS (SELECT 'all' AS grp, feature, value FROM l UNION ALL SELECT lab, feature, value FROM l WHERE lab IS NOT NULL),
s AS (SELECT feature, grp, count(*) AS n, min(value) AS mn, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS med, quantile_cont(value, 0.75) AS q3, avg(value) AS mean, max(value) AS mx
      FROM g WHERE isfinite(value) GROUP BY 1, 2),
grid AS (SELECT * FROM (VALUES ('amount'), ('revenue_cum'), ('tenure_years'), ('est_delay_days')) f(feature)
         CROSS JOIN (VALUES ('all'), ('0'), ('1')) k(grp))
SELECT grid.feature, grid.grp AS label, CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.mn AS min, s.q1, s.med AS median,
       s.q3, s.mean, s.mx AS max
FROM grid LEFT JOIN s USING (feature, grp)
"""

# Reference SQL (DuckDB, tables as views): population variance of the candidate features.
DROP_LOW_VARIANCE_SQL = f"""
WITH h AS (SELECT coalesce({amount_sql('amount_requested')}, 0) AS amount, revenue_cum, tenure_years,
                  CAST(est_delay_days AS DOUBLE) AS est_delay_days, amount_paid FROM {latest_sql('claims_history')}),
v AS (SELECT var_pop(amount) AS amount, var_pop(revenue_cum) AS revenue_cum, var_pop(tenure_years) AS tenure_years,
             var_pop(est_delay_days) AS est_delay_days, var_pop(amount_paid) AS amount_paid FROM h)
SELECT column_name, variance, coalesce(variance > 0.01, false) AS kept
FROM (UNPIVOT v ON amount, revenue_cum, tenure_years, est_delay_days, amount_paid
      INTO NAME column_name VALUE variance)
"""

# Reference SQL (DuckDB, tables as views): largest correlation of each feature with an earlier one.
DROP_CORRELATED_SQL = f"""
WITH h AS (SELECT coalesce({amount_sql('amount_requested')}, 0) AS a, revenue_cum AS r, tenure_years AS t,
                  CAST(est_delay_days AS DOUBLE) AS d, amount_paid AS p FROM {latest_sql('claims_history')}),
c AS (SELECT corr(a, r) AS ar, corr(a, t) AS at_, corr(r, t) AS rt, corr(a, d) AS ad, corr(r, d) AS rd,
             corr(t, d) AS td, corr(a, p) AS ap, corr(r, p) AS rp, corr(t, p) AS tp, corr(d, p) AS dp FROM h),
m AS (SELECT 'amount' AS column_name, CAST(NULL AS DOUBLE) AS max_abs_corr FROM c
      UNION ALL SELECT 'revenue_cum', abs(ar) FROM c
      UNION ALL SELECT 'tenure_years', greatest(abs(at_), abs(rt)) FROM c
      UNION ALL SELECT 'est_delay_days', greatest(abs(ad), abs(rd), abs(td)) FROM c
      UNION ALL SELECT 'amount_paid', greatest(abs(ap), abs(rp), abs(tp), abs(dp)) FROM c)
SELECT column_name, max_abs_corr, coalesce(max_abs_corr > 0.95, false) AS dropped FROM m
"""


_SCREEN = f"""(SELECT justified AS label, coalesce({amount_sql('amount_requested')}, 0.0) AS amount,
                      CAST(revenue_cum AS DOUBLE) AS revenue_cum, CAST(tenure_years AS DOUBLE) AS tenure_years,
                      CAST(est_delay_days AS DOUBLE) AS est_delay_days, CAST(amount_paid AS DOUBLE) AS amount_paid
               FROM {latest_sql('claims_history')} WHERE justified IS NOT NULL)"""


def _importances_sql() -> str:
    parts = []
    for c in SCREEN_FEATURES:
        parts.append(f"SELECT '{c}' AS feature, 'corr' AS method, coalesce(abs(corr({c}, label)), 0.0) AS importance FROM {_SCREEN}")
        parts.append(f"SELECT '{c}', 'gap', coalesce(abs(avg({c}) FILTER (WHERE label = 1) - avg({c}) FILTER (WHERE label = 0)), 0.0) "
                     f"FROM {_SCREEN}")
        parts.append(f"SELECT '{c}', 'fill', coalesce(count({c}) / nullif(count(*), 0), 0.0) FROM {_SCREEN}")
    return "(" + " UNION ALL ".join(parts) + ")"


# Reference SQL (DuckDB, tables as views): features kept by combining three min-max scaled importances.
SELECT_FEATURES_SQL = f"""
WITH i AS {_importances_sql()},
s AS (SELECT feature, method, CASE WHEN max(importance) OVER w = min(importance) OVER w THEN 0.0
                                   ELSE (importance - min(importance) OVER w) / (max(importance) OVER w - min(importance) OVER w) END AS scaled
      FROM i WINDOW w AS (PARTITION BY method)),
g AS (SELECT feature, avg(scaled) AS score, CAST(count(*) FILTER (WHERE scaled > 0.1) AS INTEGER) AS strong FROM s GROUP BY feature)
SELECT feature, score, strong, strong >= 2 AS selected, CASE WHEN strong >= 2 THEN NULL ELSE 'weak' END AS reason FROM g
"""

# Reference SQL (DuckDB, tables as views): cumulative shares of 100 x |correlation with the label|.
IMPORTANCE_SUMMARY_SQL = f"""
WITH i AS (SELECT feature, 100 * importance AS importance FROM {_importances_sql()} WHERE method = 'corr'),
r AS (SELECT feature, importance, CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank,
             coalesce(importance / nullif(sum(importance) OVER (), 0), 0.0) AS share FROM i),
c AS (SELECT *, sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share FROM r)
SELECT feature, rank, share, cum_share, CAST(min(rank) FILTER (WHERE cum_share >= 0.8) OVER () AS INTEGER) AS need80,
       CAST(min(rank) FILTER (WHERE cum_share >= 0.9) OVER () AS INTEGER) AS need90, importance < 1 AS below_one
FROM c
"""

# Reference SQL (DuckDB, tables as views): missing share of every column of the test-year export.
def drop_sparse_sql(columns) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS missing_share FROM claims_current"
        for c in columns if c != "claim_ref")
    return f"SELECT column_name, missing_share, missing_share > 0.5 AS dropped FROM ({parts})"


# Reference SQL (DuckDB, tables as views): correlation and regression line of measure pairs after trimming.
PAIR_TRENDS_SQL = f"""
WITH a AS (SELECT claim_ref, coalesce({amount_sql('amount_requested')}, 0.0) AS amount, revenue_cum, tenure_years
           FROM {latest_sql('claims_current')}),
p AS (SELECT * FROM a WHERE amount > 0 AND revenue_cum > 0 AND tenure_years > 0),
l AS (SELECT quantile_cont(amount, 0.95) AS la, quantile_cont(revenue_cum, 0.95) AS lr, quantile_cont(tenure_years, 0.95) AS lt FROM p),
t AS (SELECT p.* FROM p CROSS JOIN l WHERE amount <= la AND revenue_cum <= lr AND tenure_years <= lt)
{" UNION ALL ".join(f"SELECT '{x}' AS x, '{y}' AS y, count(*) AS n, CASE WHEN count(*) > 10 THEN corr({y}, {x}) END AS r, "
                    f"CASE WHEN count(*) > 10 THEN regr_slope({y}, {x}) END AS slope, "
                    f"CASE WHEN count(*) > 10 THEN regr_intercept({y}, {x}) END AS intercept FROM t" for x, y in TREND_PAIRS)}
"""


# Columns of the test-year export, in order (the layout the case tool writes).
CURRENT_EXPORT_COLUMNS = (
    "claim_ref", "client_code", "client_name", "account_no", "qualified_on", "opened_on", "relationship_start", "family",
    "category", "subcategory", "amount_requested", "amount_paid", "revenue_cum", "tenure_years", "est_delay_days",
    "segment", "client_priority", "region", "network", "customer_group", "channel", "market", "person_type", "status",
    "request_type", "private_bank", "financial", "money_transfer", "admissible", "inadmissible_reason", "branch_code",
    "branch_name", "source_entity_code", "justified", "notes", "exported_at", "responsible_entity", "requester",
    "atm_code", "atm_fault_code", "ut_reply_reject_reason", "ut_reply_reject_date", "ut_reject_reason",
    "ut_reject_date", "waiver_reason", "waiver_actor",
)

DROP_SPARSE_SQL = drop_sparse_sql(CURRENT_EXPORT_COLUMNS)
