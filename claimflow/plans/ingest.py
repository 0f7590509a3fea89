"""Ingest jobs: load, validate, clean, merge and export the claim tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.text import clean_text
from claimflow.plans.inputs import current_frame, history_frame
from claimflow.plans.sql_parts import amount_sql, clean_sql, day_sql, latest_sql, strip_sql
from claimflow.session import work_path
from claimflow.sources import exports as X
from claimflow.sources import files
from claimflow.sources.roles import ROLES
from claimflow.sources.roles import check_columns as resolve_check
from claimflow.sources.tables import CURRENT, HISTORY, INCOMING, current_claims, read_table

# Columns of the merged claims table.
MERGED_COLUMNS = ("claim_ref", "client_code", "qualified_on", "family", "amount_requested", "justified",
                  "exported_at")


def ingest_claim_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both yearly exports as one clean claims table (one row per claim), written partitioned by period.

    Rows without a claim reference, and claims without a family, are written
    to a quarantine table beside it.  The output folder defaults to a fixed
    place below the checkpoint folder and is replaced on every run.
    """
    out = out or work_path(spark, "tables", "clean_claims")
    raw = X.union_exports({"train": read_table(spark, root, HISTORY), "test": read_table(spark, root, CURRENT)})
    clean, quarantine = X.clean_claims(raw)
    X.write_clean_claims(clean, quarantine, out)
    return X.read_clean_claims(spark, out)


def merge_claim_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Upsert the test-year export, then replay the training-year export, into a claims table.

    The table starts from the training-year export; each merge keeps, per
    claim, the row with the latest ``exported_at``.  The replay writes a
    version equal to the one before it.
    """
    path = path or work_path(spark, "tables", "merged_claims", fresh=True)
    table = X.VersionedTable(spark, path)
    history = read_table(spark, root, HISTORY).select(*MERGED_COLUMNS)
    current = read_table(spark, root, CURRENT).select(*MERGED_COLUMNS)
    table.create(history)
    table.merge(current)
    table.merge(history)
    return table.read().select(*MERGED_COLUMNS)


def load_periods(spark: SparkSession, root: str) -> DataFrame:
    """Claims, labelled claims, label rate and distinct families of the training and test years."""
    def one(df: DataFrame, period: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"), F.count("label").alias("labelled"),
            F.coalesce(F.avg("label"), F.lit(0.0)).alias("label_rate"),
            F.count_distinct(clean_text("family")).alias("families"),
        ).select(F.lit(period).alias("period"), F.col("rows").cast("bigint"), F.col("labelled").cast("bigint"),
                 F.col("label_rate").cast("double"), F.col("families").cast("bigint"))
    return one(history_frame(spark, root), "train").unionByName(one(current_frame(spark, root), "test"))


def validate_claims(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Failing rows per check for both exports; the failing rows are written to quarantine tables."""
    quarantine = quarantine or work_path(spark, "quarantine", fresh=True)
    out = None
    for name in (HISTORY, CURRENT):
        rows = X.validate_export(read_table(spark, root, name), name, f"{quarantine}/{name}")
        out = rows if out is None else out.unionByName(rows)
    return out


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the intake feed and the test-year export fill each input role."""
    return resolve_check(spark, {INCOMING: read_table(spark, root, INCOMING),
                                 CURRENT: read_table(spark, root, CURRENT)})


def family_counts(spark: SparkSession, root: str) -> DataFrame:
    """Test-year claims per family (trimmed, lower-cased; NULL its own group)."""
    df = current_claims(spark, root)
    return df.groupBy(clean_text("family").alias("family")).agg(F.count(F.lit(1)).cast("bigint").alias("claims"))


def write_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write claims per family as CSV (with header) and JSON lines and return the rows read back from CSV.

    Raises when either copy read back differs from the rows written.
    """
    out = out or work_path(spark, "reports", "family_counts", fresh=True)
    report = family_counts(spark, root)
    report.write.mode("overwrite").parquet(f"{out}/parquet")
    rows = spark.read.parquet(f"{out}/parquet")
    files.write_csv(rows, f"{out}/csv")
    files.write_json(rows, f"{out}/json")
    back_csv = files.read_csv(spark, f"{out}/csv", rows.schema)
    back_json = files.read_json(spark, f"{out}/json", rows.schema)
    if not (files.same_rows(rows, back_csv) and files.same_rows(rows, back_json)):
        raise RuntimeError("report read back differs from the rows written")
    return back_csv.orderBy(F.col("family").asc_nulls_first())



# Reference SQL (DuckDB, tables as views): rows, labels and families of each period.
LOAD_PERIODS_SQL = f"""
SELECT period, CAST(count(*) AS BIGINT) AS rows, CAST(count(justified) AS BIGINT) AS labelled,
       coalesce(avg(justified), 0.0) AS label_rate, CAST(count(DISTINCT {clean_sql('family')}) AS BIGINT) AS families
FROM (SELECT 'train' AS period, justified, family FROM {latest_sql('claims_history')}
      UNION ALL SELECT 'test', justified, family FROM {latest_sql('claims_current')})
GROUP BY period
"""


_BLANK = f"(family IS NULL OR {strip_sql('family')} = '')"

# Reference SQL (DuckDB, tables as views): the clean claims table of both exports.
INGEST_CLAIM_EXPORTS_SQL = f"""
SELECT claim_ref, period, client_code, {day_sql('qualified_on')} AS qualified_on, {clean_sql('family')} AS family,
       {clean_sql('category')} AS category, {clean_sql('subcategory')} AS subcategory, {amount_sql('amount_requested')} AS amount,
       CASE WHEN {clean_sql('private_bank')} IN ('yes', 'y', 'true', '1') THEN 1 ELSE 0 END AS private_bank,
       CAST(justified AS INTEGER) AS label, CAST(exported_at AS TIMESTAMP) AS exported_at
FROM (SELECT *, 'train' AS period FROM {latest_sql('claims_history')}
      UNION ALL BY NAME SELECT *, 'test' AS period FROM {latest_sql('claims_current')})
WHERE NOT {_BLANK}
"""

# Reference SQL (DuckDB, tables as views): the claims table after merging both exports by latest export time.
MERGE_CLAIM_EXPORT_SQL = f"""
SELECT claim_ref, client_code, qualified_on, family, amount_requested, justified, CAST(exported_at AS TIMESTAMP) AS exported_at
FROM (SELECT claim_ref, client_code, qualified_on, family, amount_requested, justified, exported_at FROM claims_history
      UNION ALL SELECT claim_ref, client_code, qualified_on, family, amount_requested, justified, exported_at FROM claims_current)
WHERE claim_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_ref ORDER BY exported_at DESC) = 1
"""

# Reference SQL (DuckDB, tables as views): rows failing each ingest check in both exports.
def _validate_sql(table: str) -> str:
    checks = {
        "claim_ref_missing": "claim_ref IS NULL",
        "client_code_invalid": "client_code IS NULL OR NOT regexp_matches(client_code, '^[0-9]{9}$')",
        "qualified_on_invalid": f"{day_sql('qualified_on')} IS NULL",
        "amount_unreadable": f"{amount_sql('amount_requested')} IS NULL",
        "label_invalid": "justified IS NULL OR justified NOT IN (0, 1)",
        "family_missing": _BLANK,
    }
    rows = " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{n}' AS check_name, count(*) FILTER (WHERE {c}) AS failing, "
                              f"count(*) AS rows FROM {table}" for n, c in checks.items())
    dup = (f"SELECT '{table}', 'duplicate_row', (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), "
           f"(SELECT count(*) FROM {table})")
    return f"{rows} UNION ALL {dup}"


VALIDATE_CLAIMS_SQL = f"""
SELECT table_name, check_name, CAST(failing AS BIGINT) AS failing, CAST(rows AS BIGINT) AS rows
FROM ({_validate_sql('claims_history')} UNION ALL {_validate_sql('claims_current')})
"""

# Reference SQL (DuckDB, tables as views): test-year claims per family, as written and read back.
WRITE_REPORT_SQL = f"""
SELECT {clean_sql('family')} AS family, CAST(count(*) AS BIGINT) AS claims FROM {latest_sql('claims_current')} GROUP BY 1
"""


_ROLE_ROWS = ", ".join(f"('{r}', {str(req).lower()}, {i}, '{n}')" for r, req, names in ROLES for i, n in enumerate(names))

# Reference SQL (DuckDB, tables as views): the column filling each input role of the feed and the test-year export.
CHECK_COLUMNS_SQL = f"""
WITH roles AS (SELECT * FROM (VALUES {_ROLE_ROWS}) r(role, required, pos, name)),
t AS (SELECT * FROM (VALUES ('claims_incoming'), ('claims_current')) t(table_name)),
m AS (SELECT t.table_name, roles.role, roles.required, roles.pos, roles.name FROM t CROSS JOIN roles
      JOIN information_schema.columns c ON c.table_name = t.table_name AND c.column_name = roles.name)
SELECT t.table_name, r.role, r.required, arg_min(m.name, m.pos) AS "column", count(m.name) > 0 AS present
FROM t CROSS JOIN (SELECT DISTINCT role, required FROM roles) r
LEFT JOIN m ON m.table_name = t.table_name AND m.role = r.role
GROUP BY t.table_name, r.role, r.required
"""
