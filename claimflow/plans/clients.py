"""What was known of a client on the day a claim came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import parse_day
from claimflow.functions.money import parse_amount
from claimflow.plans.sql_parts import amount_sql, day_sql
from claimflow.session import materialize
from claimflow.sources.tables import CURRENT, HISTORY, INCOMING, latest_claims, latest_per_key, read_table

# What a client's record adds up: claims, those decided, those justified, and amounts, in exact decimals.
RECORD = ("claims", "decided", "justified", "amount")


def track_records(versions: DataFrame, claims: DataFrame) -> DataFrame:
    """Adds to ``claims`` the record of their client as it was known when ``day`` began.

    ``versions`` holds every exported version of every claim: ``claim_ref``, ``exported_at``,
    ``client_code`` and the columns of ``RECORD`` with what the version counts for.  Each
    version changes its client's record on the day of its export: it counts, and the one it
    replaces no longer does.  These changes are added up by client and day first, so a
    client with very many claims has at most one row a day in the running sum.
    """
    spark = versions.sparkSession
    by_claim = Window.partitionBy("claim_ref").orderBy("exported_at")
    versions = materialize(versions.dropDuplicates(["claim_ref", "exported_at"]).withColumn("until", F.lead("exported_at").over(by_claim)), spark, "versions")
    added = versions.select("client_code", F.to_date("exported_at").alias("day"), *RECORD)
    replaced = versions.where("until IS NOT NULL").select("client_code", F.to_date("until").alias("day"), *[(-F.col(c)).alias(c) for c in RECORD])
    asked = claims.select("client_code", "day", *[F.lit(0).alias(c) for c in RECORD])
    days = added.unionByName(replaced).unionByName(asked).where("client_code IS NOT NULL AND day IS NOT NULL").groupBy("client_code", "day").agg(
        *[F.sum(c).alias(c) for c in RECORD])
    earlier = Window.partitionBy("client_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("client_code", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"all_{c}") for c in RECORD])

    # A claim doesn't count for itself.
    midnight = F.col("day").cast("timestamp")
    own = claims.select("source", "claim_ref", "client_code", "day").join(versions, ["claim_ref", "client_code"]).where(
        (F.col("exported_at") < midnight) & (F.col("until").isNull() | (F.col("until") >= midnight)))
    own = own.select("source", "claim_ref", *[F.col(c).alias(f"own_{c}") for c in RECORD])
    rest = {c: F.col(f"all_{c}") - F.coalesce(f"own_{c}", F.lit(0)) for c in RECORD}
    mean = F.when(rest["claims"] > 0, rest["amount"].cast("double") / rest["claims"]).when(rest["claims"] == 0, 0.0)
    return claims.join(known, ["client_code", "day"], "left").join(own, ["source", "claim_ref"], "left").select(
        "source", "claim_ref", *[rest[c].cast("long").alias(f"prior_{c}") for c in RECORD[:3]], mean.alias("prior_amount_mean"))


def client_track_record(spark: SparkSession, root: str) -> DataFrame:
    """Each claim of the exports and the intake feed with its client's earlier claims, as known on its day."""
    columns = ["claim_ref", "exported_at", "client_code", "qualified_on", "justified", "amount_requested"]
    exports = read_table(spark, root, HISTORY).select(*columns).unionByName(read_table(spark, root, CURRENT).select(*columns))
    exports = materialize(exports, spark, "exports")
    amount = F.coalesce(parse_amount("amount_requested"), F.lit(0.0)).cast("decimal(28,6)")
    decided = F.coalesce(F.col("justified").isin(0, 1), F.lit(False))
    versions = exports.select("claim_ref", "exported_at", "client_code", F.lit(1).alias("claims"), decided.cast("int").alias("decided"),
                              F.coalesce((F.col("justified") == 1).cast("int"), F.lit(0)).alias("justified"), amount.alias("amount"))
    incoming = latest_per_key(read_table(spark, root, INCOMING), "claim_ref", "ingested_at")
    claims = [rows.select(F.lit(source).alias("source"), "claim_ref", "client_code", parse_day("qualified_on").alias("day"))
              for source, rows in (("export", latest_claims(exports)), ("incoming", incoming))]
    return track_records(versions, materialize(claims[0].unionByName(claims[1]), spark, "claims"))


_EXPORTS = " UNION ALL ".join(f"SELECT claim_ref, exported_at, client_code, qualified_on, justified, amount_requested FROM {t}" for t in (HISTORY, CURRENT))

# Reference SQL (DuckDB, tables as views): every claim against every version of its client's other claims.
CLIENT_TRACK_RECORD_SQL = f"""
WITH e AS (SELECT * FROM ({_EXPORTS}) QUALIFY row_number() OVER (PARTITION BY claim_ref, exported_at ORDER BY client_code) = 1),
v AS (SELECT *, coalesce({amount_sql('amount_requested')}, 0.0) AS amount, lead(exported_at) OVER (PARTITION BY claim_ref ORDER BY exported_at) AS until FROM e),
c AS (SELECT 'export' AS source, claim_ref, client_code, {day_sql('qualified_on')} AS day FROM v WHERE until IS NULL
      UNION ALL SELECT 'incoming', claim_ref, client_code, {day_sql('qualified_on')} FROM {INCOMING}
      QUALIFY row_number() OVER (PARTITION BY claim_ref ORDER BY ingested_at DESC) = 1)
SELECT source, c.claim_ref, CASE WHEN known THEN count(v.claim_ref) END AS prior_claims,
       CASE WHEN known THEN count(v.claim_ref) FILTER (WHERE v.justified IN (0, 1)) END AS prior_decided,
       CASE WHEN known THEN count(v.claim_ref) FILTER (WHERE v.justified = 1) END AS prior_justified,
       CASE WHEN known THEN coalesce(CAST(sum(CAST(v.amount AS DECIMAL(28, 6))) AS DOUBLE) / count(v.claim_ref), 0.0) END AS prior_amount_mean
FROM (SELECT *, client_code IS NOT NULL AND day IS NOT NULL AS known FROM c) c
LEFT JOIN v ON v.client_code = c.client_code AND v.claim_ref <> c.claim_ref AND CAST(v.exported_at AS TIMESTAMP) < c.day
           AND (v.until IS NULL OR CAST(v.until AS TIMESTAMP) >= c.day)
GROUP BY source, c.claim_ref, known
"""
