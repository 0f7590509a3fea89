"""The feature recipes fitted on the training year and applied to the test year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.recipes import CODED, DERIVED_NAMES, MEASURES, RATED, RESEARCH_DERIVED, fit_recipe
from claimflow.plans.sql_parts import amount_sql, clean_sql, day_sql, latest_sql, yes_sql
from claimflow.session import work_path
from claimflow.sources.tables import current_claims, history_claims


def _features(spark: SparkSession, root: str, recipe: str, path: str | None) -> DataFrame:
    fitted = fit_recipe(spark, recipe, history_claims(spark, root), path or work_path(spark, "recipes", fresh=True))
    return fitted.transform(current_claims(spark, root))


def feature_chain_research(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Baselines, calendar, flags, products and smoothed label rates; the fitted values are saved at ``path``."""
    return _features(spark, root, "research", path)


def feature_chain_production(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Measures, products and categories numbered by first appearance; the fitted values are saved at ``path``."""
    return _features(spark, root, "production", path)


def feature_chain_v1(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Measures, products and counts of categories; the fitted values are saved at ``path``."""
    return _features(spark, root, "first", path)


def _finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def _with_statistics(rows: str, changes: dict[str, str], statistics: dict[str, str]) -> str:
    """``rows`` with changed columns, which may use ``statistics`` of its old rows."""
    listed = ", ".join(f"{sql} AS {name}" for name, sql in changes.items())
    fitted = ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
    return f"SELECT r.* EXCLUDE ({', '.join(changes)}), {listed} FROM {rows} r CROSS JOIN (SELECT {fitted} FROM {rows} WHERE old)"


def _filled(rows: str, columns) -> str:
    return _with_statistics(rows, {c: f"coalesce({_finite(c)}, fill_{c}, 0.0)" for c in columns},
                            {f"fill_{c}": f"quantile_cont({_finite(c)}, 0.5)" for c in columns})


def _scaled(rows: str, columns) -> str:
    return _with_statistics(rows, {c: f"({c} - q2_{c}) / (CASE WHEN q3_{c} = q1_{c} THEN 1 ELSE q3_{c} - q1_{c} END)" for c in columns},
                            {f"q{n}_{c}": f"quantile_cont({c}::DOUBLE, {n / 4})" for c in columns for n in (1, 2, 3)})


_ROWS = "both_years AS (" + " UNION ALL ".join(
    f"SELECT {old} AS old, claim_ref, justified AS label, {amount_sql('amount_requested')} AS amount, revenue_cum::DOUBLE AS revenue_cum, "
    f"tenure_years::DOUBLE AS tenure_years, est_delay_days::DOUBLE AS est_delay_days, {day_sql('qualified_on')} AS day, {', '.join(RATED)}, "
    f"private_bank, client_priority, financial FROM {latest_sql(table)}" for old, table in ((True, "claims_history"), (False, "claims_current"))) + ")"
_LOGS = ", ".join(f"CASE WHEN {c} > -1 THEN ln(1 + {c}) END AS log_{n}" for n, c in (("amount", "amount"), ("revenue", "revenue_cum"), ("tenure", "tenure_years")))
_DERIVED = (f"{_LOGS}, CASE WHEN amount <> -1 THEN revenue_cum / (amount + 1) END AS revenue_per_amount, "
            "amount * tenure_years AS amount_x_tenure, revenue_cum * tenure_years AS revenue_x_tenure")
_FAMILIES = "(SELECT family AS f, quantile_cont(amount, 0.5) AS m FROM {rows} WHERE old GROUP BY 1)"
_DEVIATION = "CASE WHEN amount IS NULL THEN NULL WHEN m IS NULL THEN 0 WHEN m <> -1 THEN (amount - m) / (m + 1) END AS family_deviation"

# Reference SQL (DuckDB, tables as views): the production recipe, step by step.
FEATURE_CHAIN_PRODUCTION_SQL = f"""
WITH {_ROWS},
derived AS (SELECT r.*, {_DERIVED}, {_DEVIATION} FROM both_years r LEFT JOIN {_FAMILIES.format(rows='both_years')} ON family = f),
filled AS ({_filled('derived', (*MEASURES, *DERIVED_NAMES))}),
coded AS (SELECT r.*, {', '.join(f'coalesce(code_{c}, -1) AS {c}_code' for c in CODED)} FROM filled r
{' '.join(f"LEFT JOIN (SELECT v AS v_{c}, row_number() OVER (ORDER BY first_ref) - 1 AS code_{c} FROM (SELECT {c} AS v, min(claim_ref) AS first_ref FROM filled WHERE old AND {c} IS NOT NULL GROUP BY 1)) ON {c} = v_{c}" for c in CODED)}),
scaled AS ({_scaled('coded', (*MEASURES, *DERIVED_NAMES, *[f'{c}_code' for c in CODED]))})
SELECT claim_ref, {', '.join((*MEASURES, *DERIVED_NAMES, *[f'{c}_code' for c in CODED]))} FROM scaled WHERE NOT old
"""

# Reference SQL (DuckDB, tables as views): the first recipe, step by step.
FEATURE_CHAIN_V1_SQL = f"""
WITH {_ROWS},
safe AS (SELECT * REPLACE ({', '.join(f'coalesce(greatest({_finite(c)}, 0.0), 0.0) AS {c}' for c in MEASURES[:3])}) FROM both_years),
filled AS ({_filled('safe', ['est_delay_days'])}),
counted AS (SELECT r.*, {', '.join(f'coalesce(n_{c}, 0) AS {c}_freq' for c in CODED)} FROM filled r
{' '.join(f"LEFT JOIN (SELECT {c} AS v_{c}, count(*) AS n_{c} FROM filled WHERE old GROUP BY 1) ON {c} IS NOT DISTINCT FROM v_{c}" for c in CODED)}),
derived AS (SELECT r.*, {_DERIVED}, {_DEVIATION} FROM counted r LEFT JOIN {_FAMILIES.format(rows='counted')} ON family IS NOT DISTINCT FROM f),
scaled AS ({_scaled('derived', (*MEASURES, *[f'{c}_freq' for c in CODED], *DERIVED_NAMES))})
SELECT claim_ref, {', '.join((*MEASURES, *[f'{c}_freq' for c in CODED], *DERIVED_NAMES))} FROM scaled WHERE NOT old
"""


def _flag(condition: str, name: str) -> str:
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END AS {name}"


# Reference SQL (DuckDB, tables as views): the research recipe, step by step.
FEATURE_CHAIN_RESEARCH_SQL = f"""
WITH {_ROWS},
filled AS ({_filled('both_years', MEASURES)}),
ranked AS (SELECT *, CASE {clean_sql('segment')} WHEN 'individuals' THEN 2 WHEN 'premium' THEN 3 WHEN 'top tier' THEN 4 ELSE 1 END AS segment_rank FROM filled),
derived AS (SELECT r.* EXCLUDE (financial), {_LOGS}, {yes_sql('financial')} AS financial,
  amount / (coalesce(m, 1) + 1) AS amount_ratio, revenue_cum / (rev + 1) AS revenue_ratio, tenure_years / (ten + 1) AS tenure_ratio,
  CASE WHEN amount = -1 THEN 0 ELSE revenue_cum / (amount + 1) END AS revenue_per_amount,
  month(day) AS month, quarter(day) AS quarter, isodow(day) - 1 AS weekday, {_flag('isodow(day) >= 6', 'weekend')},
  {_flag('day(day) <= 7', 'month_start')}, {_flag('day(day) >= 24', 'month_end')}, {_flag('revenue_cum > 2 * rev', 'high_revenue')},
  {_flag('amount > p75', 'high_amount')}, {_flag('tenure_years > 5', 'senior')}, {yes_sql('private_bank')} AS private,
  {_flag(f"{clean_sql('channel')} IN ('email', 'mobile app')", 'digital')}, {_flag("lower(client_priority) IN ('high', 'critical')", 'urgent')},
  amount * tenure_years AS amount_x_tenure, amount * est_delay_days AS amount_x_delay, revenue_cum * segment_rank AS revenue_x_rank
  FROM ranked r CROSS JOIN (SELECT quantile_cont(revenue_cum, 0.5) AS rev, avg(tenure_years) AS ten, quantile_cont(amount, 0.75) AS p75 FROM ranked WHERE old)
  LEFT JOIN {_FAMILIES.format(rows='ranked')} ON family = f),
whole AS ({_filled('derived', RESEARCH_DERIVED)}),
rated AS (SELECT r.*, {', '.join(f'coalesce(te_{c}, g) AS {c}_te' for c in RATED)} FROM whole r CROSS JOIN (SELECT avg(label) AS g FROM whole WHERE old)
{' '.join(f"LEFT JOIN (SELECT {c} AS v_{c}, (sum(label) + 10 * (SELECT avg(label) FROM whole WHERE old)) / (count(*) + 10) AS te_{c} FROM whole WHERE old AND label IS NOT NULL GROUP BY 1) ON {c} = v_{c}" for c in RATED)}),
clipped AS ({_with_statistics('rated', {c: f'least(greatest({c}, q1_{c} - 3 * (q3_{c} - q1_{c})), q3_{c} + 3 * (q3_{c} - q1_{c}))' for c in ('amount', 'revenue_cum', 'est_delay_days')},
                              {f'q{n}_{c}': f'quantile_cont({c}, {n / 4})' for c in ('amount', 'revenue_cum', 'est_delay_days') for n in (1, 3)})}),
scaled AS ({_scaled('clipped', (*MEASURES, *RESEARCH_DERIVED))})
SELECT claim_ref, {', '.join((*MEASURES, *RESEARCH_DERIVED, *[f'{c}_te' for c in RATED]))} FROM scaled WHERE NOT old
"""
