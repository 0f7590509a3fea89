"""Jobs that route scored claims and apply client rules.

Each job takes a Spark session and the folder holding the claim tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.text import clean_text
from claimflow.operators import decisions as D
from claimflow.operators.ordered import exact_quantiles, hash_rank, join_on
from claimflow.plans.inputs import scored_claims
from claimflow.plans.sql_parts import QUOTA, ZONED, clean_sql, latest_sql
from claimflow.session import materialize

LOW, HIGH = 0.3, 0.7
UNIT = 169


def zoned_claims(spark: SparkSession, root: str, labelled: bool = False) -> DataFrame:
    """Test-year claims with a boost_a score row, zoned at 0.3 / 0.7 (NULL or NaN scores go to review)."""
    df = scored_claims(spark, root, labelled=labelled, finite=False)
    return D.three_zone(df, "score", LOW, HIGH)


def quota_claims(spark: SparkSession, root: str, labelled: bool = False) -> DataFrame:
    """Zoned claims after the one-approval-per-client-and-year quota."""
    return D.approval_quota(zoned_claims(spark, root, labelled))


def three_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each scored claim placed in reject, review or approve."""
    return zoned_claims(spark, root).select("claim_ref", "score", "decision", "decision_label")


def approval_quota(spark: SparkSession, root: str) -> DataFrame:
    """Approvals beyond the first per client and year go to review and are marked blocked."""
    return quota_claims(spark, root).select("claim_ref", "client_code", "decision", "final_decision", "blocked")


def audit_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One in twenty automated decisions of each month and kind, drawn for a check by people.

    Claims are drawn in a random order that depends on ``seed`` and their references alone.
    ``weight`` says for how many decisions of its group each drawn one speaks.
    """
    group = ["month", "final_decision"]
    automated = quota_claims(spark, root).where(F.col("final_decision") != D.REVIEW).select(
        "claim_ref", F.date_format("day", "yyyy-MM").alias("month"), "final_decision")
    automated = materialize(automated, spark, "automated")
    sizes = automated.groupBy(*group).agg(F.count("*").alias("n")).withColumn("drawn", F.ceil(F.col("n") / 20))
    ranked = join_on(hash_rank(automated, "claim_ref", group, seed), sizes, group)
    return ranked.where("rank <= drawn").select("claim_ref", *group, (F.col("n") / F.col("drawn")).alias("weight"))


def first_claim_of_year(spark: SparkSession, root: str) -> DataFrame:
    """An approval stays only on the client's first claim of the calendar year."""
    return D.first_claim_of_year(zoned_claims(spark, root)).select("claim_ref", "decision", "final_decision")


def first_claim_only(spark: SparkSession, root: str) -> DataFrame:
    """Only each client's earliest claim keeps its 0.5-cut prediction."""
    df = zoned_claims(spark, root).withColumn("prediction", D.cut("score"))
    return D.first_claim_only(df).select("claim_ref", "prediction", "final_prediction")


def decision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and share per final decision and the automation rate."""
    return D.decision_summary(quota_claims(spark, root))


def decision_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 families by approvals with counts of each final decision."""
    df = quota_claims(spark, root).withColumn("family", clean_text("family"))
    return D.decision_crosstab(df, "family").select(
        "family", "rejected", "reviewed", "approved", "total", "approve_share")


def rule_impact(spark: SparkSession, root: str) -> DataFrame:
    """Zone counts before and after the approval quota."""
    return D.rule_impact(quota_claims(spark, root))


def claims_per_client(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of claims per client with first and repeat claims."""
    from claimflow.sources.tables import current_claims
    return D.claims_per_client(current_claims(spark, root))


def family_decision_gain(spark: SparkSession, root: str) -> DataFrame:
    """Per family: final decisions under the one-approval rule, blocked approvals and uncapped net gain."""
    # the quota runs over every scored claim; unlabelled claims are left out afterwards
    df = quota_claims(spark, root).filter(F.col("label").isNotNull()).withColumn("family", clean_text("family"))
    d, y, a = F.col("final_decision"), F.col("label"), F.col("amount")
    agg = df.groupBy("family").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(d == D.REJECT).alias("rejected"),
        F.count_if(d == D.REVIEW).alias("reviewed"), F.count_if(d == D.APPROVE).alias("approved"),
        F.count_if(F.col("blocked")).alias("blocked"),
        # money sums in decimal so that the rounding to cents is exact
        F.sum(F.when((d == D.APPROVE) & (y == 0), a.cast("decimal(20,2)")).otherwise(0)).alias("_fp"),
        F.sum(F.when((d == D.REJECT) & (y == 1), a.cast("decimal(20,2)")).otherwise(0)).alias("_fn"))
    net = F.round(UNIT * (F.col("rejected") + F.col("approved")) - F.col("_fp") - 2 * F.col("_fn"), 2)
    return agg.select("family", "claims", "rejected", "reviewed", "approved", "blocked",
                      net.cast("double").alias("net_gain")).orderBy(F.col("family").asc_nulls_last())


def decision_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per final decision: count, mean and median amount, mean tenure and mean positive revenue."""
    df = quota_claims(spark, root)
    agg = df.groupBy("final_decision").agg(
        F.count(F.lit(1)).alias("claims"), F.avg("amount").alias("mean_amount"),
        F.avg("tenure_years").alias("mean_tenure"),
        F.avg(F.when(F.col("revenue_cum") > 0, F.col("revenue_cum"))).alias("mean_revenue"))
    med = exact_quantiles(df, "amount", {"median_amount": 0.5}, by="final_decision")
    return agg.join(med, "final_decision", "left").select(
        F.col("final_decision").cast("int"), "claims", "mean_amount", "median_amount", "mean_tenure",
        "mean_revenue").orderBy("final_decision")


# Reference SQL (DuckDB, tables as views): what the routing jobs return.

THREE_ZONE_SQL = f"""
SELECT claim_ref, score, decision,
       CASE decision WHEN 0 THEN 'reject' WHEN 1 THEN 'approve' ELSE 'review' END AS decision_label
FROM {ZONED}
"""

APPROVAL_QUOTA_SQL = f"SELECT claim_ref, client_code, decision, final_decision, blocked FROM {QUOTA}"

FIRST_CLAIM_OF_YEAR_SQL = f"""
SELECT claim_ref, decision,
       CASE WHEN decision = 1 AND client_code IS NOT NULL AND day IS NOT NULL AND rn > 1 THEN -1
            ELSE decision END AS final_decision
FROM (SELECT *, CASE WHEN client_code IS NOT NULL AND day IS NOT NULL THEN
        row_number() OVER (PARTITION BY client_code, year(day), (client_code IS NOT NULL AND day IS NOT NULL)
                           ORDER BY day, claim_ref) END AS rn
      FROM {ZONED})
"""

FIRST_CLAIM_ONLY_SQL = f"""
SELECT claim_ref, prediction,
       CASE WHEN client_code IS NULL OR rn = 1 THEN prediction ELSE 0 END AS final_prediction
FROM (SELECT *, CASE WHEN score IS NOT NULL AND NOT isnan(score) AND score >= 0.5 THEN 1 ELSE 0 END AS prediction,
             row_number() OVER (PARTITION BY client_code ORDER BY day NULLS LAST, claim_ref) AS rn
      FROM {ZONED})
"""

DECISION_SUMMARY_SQL = f"""
WITH q AS {QUOTA},
codes AS (SELECT * FROM (VALUES (-1, 'review'), (0, 'reject'), (1, 'approve')) v(decision, decision_label)),
n AS (SELECT count(*) AS total, count(*) FILTER (WHERE final_decision <> -1) AS automated FROM q)
SELECT c.decision, c.decision_label, CAST(count(q.claim_ref) AS BIGINT) AS claims,
       CASE WHEN any_value(n.total) = 0 THEN 0.0 ELSE count(q.claim_ref) / any_value(n.total) END AS share,
       CASE WHEN any_value(n.total) = 0 THEN 0.0 ELSE any_value(n.automated) / any_value(n.total) END AS automation_rate
FROM codes c CROSS JOIN n LEFT JOIN q ON q.final_decision = c.decision
GROUP BY c.decision, c.decision_label
"""

RULE_IMPACT_SQL = f"""
SELECT count(*) FILTER (WHERE decision = 0) AS rejected_before, count(*) FILTER (WHERE decision = -1) AS reviewed_before,
       count(*) FILTER (WHERE decision = 1) AS approved_before,
       count(*) FILTER (WHERE final_decision = 0) AS rejected_after,
       count(*) FILTER (WHERE final_decision = -1) AS reviewed_after,
       count(*) FILTER (WHERE final_decision = 1) AS approved_after, count(*) FILTER (WHERE blocked) AS blocked,
       CASE WHEN count(*) FILTER (WHERE decision = 1) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE blocked) / count(*) FILTER (WHERE decision = 1) END AS blocked_share
FROM {QUOTA}
"""

CLAIMS_PER_CLIENT_SQL = f"""
WITH per AS (SELECT client_code, count(*) AS n FROM {latest_sql('claims_current')}
             WHERE client_code IS NOT NULL GROUP BY client_code),
tot AS (SELECT count(*) AS total_clients, sum(n) AS claims FROM per)
SELECT CAST(n AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS clients, CAST(any_value(total_clients) AS BIGINT) AS total_clients,
       CAST(any_value(total_clients) AS BIGINT) AS first_claims,
       CAST(any_value(claims) - any_value(total_clients) AS BIGINT) AS repeat_claims
FROM per CROSS JOIN tot GROUP BY n
"""

FAMILY_DECISION_GAIN_SQL = f"""
SELECT {clean_sql('family')} AS family, count(*) AS claims,
       count(*) FILTER (WHERE final_decision = 0) AS rejected, count(*) FILTER (WHERE final_decision = -1) AS reviewed,
       count(*) FILTER (WHERE final_decision = 1) AS approved, count(*) FILTER (WHERE blocked) AS blocked,
       CAST(round(169 * (count(*) FILTER (WHERE final_decision = 0) + count(*) FILTER (WHERE final_decision = 1))
             - coalesce(sum(CAST(amount AS DECIMAL(20, 2))) FILTER (WHERE final_decision = 1 AND label = 0), 0)
             - 2 * coalesce(sum(CAST(amount AS DECIMAL(20, 2))) FILTER (WHERE final_decision = 0 AND label = 1), 0), 2)
            AS DOUBLE) AS net_gain
FROM {QUOTA} WHERE label IS NOT NULL
GROUP BY 1
"""

DECISION_CROSSTAB_SQL = f"""
SELECT family, count(*) FILTER (WHERE final_decision = 0) AS rejected, count(*) FILTER (WHERE final_decision = -1) AS reviewed,
       count(*) FILTER (WHERE final_decision = 1) AS approved, count(*) AS total,
       count(*) FILTER (WHERE final_decision = 1) / count(*) AS approve_share
FROM (SELECT {clean_sql('family')} AS family, final_decision FROM {QUOTA})
GROUP BY family ORDER BY approved DESC, family NULLS LAST LIMIT 10
"""

DECISION_PROFILE_SQL = f"""
SELECT CAST(q.final_decision AS INTEGER) AS final_decision, count(*) AS claims, avg(q.amount) AS mean_amount,
       quantile_cont(q.amount, 0.5) AS median_amount, avg(c.tenure_years) AS mean_tenure,
       avg(c.revenue_cum) FILTER (WHERE c.revenue_cum > 0) AS mean_revenue
FROM {QUOTA} q JOIN {latest_sql('claims_current')} c USING (claim_ref)
GROUP BY q.final_decision
"""


def monthly_decision_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per month of qualification: final decisions under the one-approval rule, blocked approvals and
    the automation rate, to watch how much of the flow the policy automates over time.

    Every scored test-year claim counts (labels are not needed); claims whose
    qualification date is unreadable are left out.
    """
    df = quota_claims(spark, root).filter(F.col("day").isNotNull())
    d = F.col("final_decision")
    agg = df.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(d == D.REJECT).alias("rejected"),
        F.count_if(d == D.REVIEW).alias("reviewed"), F.count_if(d == D.APPROVE).alias("approved"),
        F.count_if(F.col("blocked")).alias("blocked"))
    return agg.withColumn("automation_rate", (F.col("rejected") + F.col("approved")) / F.col("claims")).orderBy("month")


# Reference SQL (DuckDB, tables as views): decisions per month of qualification under the quota.
MONTHLY_DECISION_MIX_SQL = f"""
SELECT strftime(day, '%Y-%m') AS month, count(*) AS claims, count(*) FILTER (WHERE final_decision = 0) AS rejected,
       count(*) FILTER (WHERE final_decision = -1) AS reviewed, count(*) FILTER (WHERE final_decision = 1) AS approved,
       count(*) FILTER (WHERE blocked) AS blocked,
       (count(*) FILTER (WHERE final_decision = 0) + count(*) FILTER (WHERE final_decision = 1)) / count(*) AS automation_rate
FROM {QUOTA} WHERE day IS NOT NULL GROUP BY 1
"""


def client_repeat_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """A client's first claim of the year against its later ones: label rate, model approvals and their
    precision, approvals left after the one-approval rule and blocked approvals.

    This is the evidence behind the rule: if later claims are justified less
    often, limiting their automatic approval costs little.  Labelled test-year
    claims with a client and a readable date count.
    """
    # a claim's place in its client's year counts every scored claim, labelled or not
    df = D.mark_first_of_year(quota_claims(spark, root))
    df = df.filter(F.col("first_of_year").isNotNull() & F.col("label").isNotNull())
    y, d = F.col("label"), F.col("decision")
    agg = df.groupBy(F.when(F.col("first_of_year"), "first").otherwise("later").alias("position")).agg(
        F.count(F.lit(1)).alias("claims"), F.avg(y.cast("double")).alias("label_rate"),
        F.count_if(d == D.APPROVE).alias("model_approvals"),
        F.count_if((d == D.APPROVE) & (y == 1)).alias("_good"),
        F.count_if(F.col("final_decision") == D.APPROVE).alias("final_approvals"),
        F.count_if(F.col("blocked")).alias("blocked"))
    return agg.select("position", "claims", "label_rate", "model_approvals",
                      F.coalesce(F.try_divide(F.col("_good"), F.col("model_approvals")), F.lit(0.0)).alias(
                          "approval_precision"), "final_approvals", "blocked").orderBy("position")


# Reference SQL (DuckDB, tables as views): first against later claims of a client's year.
CLIENT_REPEAT_OUTCOMES_SQL = f"""
WITH q AS (SELECT *, row_number() OVER (PARTITION BY client_code, year(day) ORDER BY day, claim_ref) AS pos_in_year
           FROM {QUOTA} WHERE client_code IS NOT NULL AND day IS NOT NULL),
l AS (SELECT * FROM q WHERE label IS NOT NULL)
SELECT CASE WHEN pos_in_year = 1 THEN 'first' ELSE 'later' END AS position, count(*) AS claims, avg(label) AS label_rate,
       count(*) FILTER (WHERE decision = 1) AS model_approvals,
       coalesce(count(*) FILTER (WHERE decision = 1 AND label = 1) / nullif(count(*) FILTER (WHERE decision = 1), 0), 0.0)
           AS approval_precision,
       count(*) FILTER (WHERE final_decision = 1) AS final_approvals, count(*) FILTER (WHERE blocked) AS blocked
FROM l GROUP BY 1
"""
