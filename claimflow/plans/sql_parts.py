"""Pieces of the DuckDB reference SQL that states what several jobs return.

The reference queries read the claim tables registered as views under their
own names.  They are independent restatements of the jobs' rules, used by
the tests to check the Spark plans.
"""

# White space stripped from text ends: ASCII space and controls, separators, no-break and Unicode spaces.
WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def amount_sql(x: str) -> str:
    """The strict money-text rule as a DuckDB expression (NULL when unreadable)."""
    t0 = strip_sql(x)
    t1 = (f"replace(regexp_replace(regexp_replace({t0}, '(?i){WS}*(euros|euro|eur|usd|dirhams|dirham|dh|mad){WS}*', '', 'g'),"
          f" '[€$£]', '', 'g'), ' ', '')")
    lc = f"strpos(reverse({t1}), ',')"
    ld = f"strpos(reverse({t1}), '.')"
    decided = (f"CASE WHEN {lc} > 0 AND {ld} > 0 THEN (CASE WHEN {lc} < {ld} "
               f"THEN replace(replace({t1}, '.', ''), ',', '.') ELSE replace({t1}, ',', '') END) "
               f"WHEN {lc} > 0 THEN (CASE WHEN regexp_matches({t1}, ',[0-9]{{2}}$') THEN replace({t1}, ',', '.') "
               f"ELSE replace({t1}, ',', '') END) ELSE {t1} END")
    digits = f"regexp_replace({decided}, '[^0-9.\\-]', '', 'g')"
    return (f"(CASE WHEN {x} IS NULL OR lower({t0}) IN ('', 'n/a', 'na', 'null', 'none', '-') THEN NULL "
            f"WHEN regexp_matches({digits}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN TRY_CAST({digits} AS DOUBLE) ELSE NULL END)")


def day_sql(x: str) -> str:
    """Date from yyyy-MM-dd or dd/MM/yyyy text, else NULL."""
    return (f"CAST(coalesce(try_strptime({x}, '%Y-%m-%d'), try_strptime({x}, '%d/%m/%Y')) AS DATE)")


def clean_sql(x: str) -> str:
    return f"lower({strip_sql(x)})"


def latest_sql(table: str) -> str:
    """One row per claim_ref of an export: the latest by exported_at."""
    return (f"(SELECT * FROM {table} WHERE claim_ref IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY claim_ref ORDER BY exported_at DESC) = 1)")


# Latest boost_a score per claim.
LATEST_SCORES = ("(SELECT claim_ref, score FROM risk_scores WHERE model_name = 'boost_a' "
                 "QUALIFY row_number() OVER (PARTITION BY claim_ref ORDER BY scored_at DESC, run_id DESC) = 1)")

# Zone of a score at 0.3 / 0.7; NULL and NaN go to review.
ZONE = ("CASE WHEN s.score IS NULL OR isnan(s.score) THEN -1 WHEN s.score <= 0.3 THEN 0 "
        "WHEN s.score >= 0.7 THEN 1 ELSE -1 END")

# Test-year claims with their boost_a score, zone, date and parsed amount.
ZONED = (f"(SELECT c.claim_ref, c.client_code, c.family, c.justified AS label, s.score, {ZONE} AS decision, "
         f"{day_sql('c.qualified_on')} AS day, coalesce({amount_sql('c.amount_requested')}, 0) AS amount "
         f"FROM {latest_sql('claims_current')} c JOIN {LATEST_SCORES} s USING (claim_ref))")

# Zoned claims after one approval per client and calendar year.
QUOTA = (f"(SELECT *, CASE WHEN rn > 1 THEN -1 ELSE decision END AS final_decision, coalesce(rn > 1, false) AS blocked "
         f"FROM (SELECT *, CASE WHEN decision = 1 AND client_code IS NOT NULL AND day IS NOT NULL THEN "
         f"row_number() OVER (PARTITION BY client_code, year(day), "
         f"(decision = 1 AND client_code IS NOT NULL AND day IS NOT NULL) ORDER BY day, claim_ref) END AS rn "
         f"FROM {ZONED}))")


def amount_or_zero_sql(x: str) -> str:
    """The lenient money-text rule as a DuckDB expression (0 when missing or unreadable).

    Letters and signs go, white space stays (only plain spaces are removed),
    so a no-break space between digits leaves the text unreadable.
    """
    keep_class = WS[1:-1]
    t0 = f"replace(regexp_replace({strip_sql(f'lower({x})')}, '[^0-9.,+\\-{keep_class}]', '', 'g'), ' ', '')"
    t1 = (f"CASE WHEN regexp_matches({t0}, ',[0-9]{{2}}$') THEN replace(replace({t0}, '.', ''), ',', '.') "
          f"ELSE replace({t0}, ',', '') END")
    t2 = strip_sql(f"({t1})")
    return (f"coalesce(CASE WHEN regexp_matches({t2}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN TRY_CAST({t2} AS DOUBLE) END, 0.0)")


def safe_sql(x: str) -> str:
    """A measure as a double with NULL, NaN, infinite and negative values as 0."""
    v = f"CAST({x} AS DOUBLE)"
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) OR {v} < 0 THEN 0.0 ELSE {v} END)"


def yes_sql(x: str, words=("oui", "o", "yes", "y", "true", "1")) -> str:
    listed = ", ".join(f"'{w}'" for w in words)
    return f"(CASE WHEN {clean_sql(x)} IN ({listed}) THEN 1 ELSE 0 END)"


# Labelled test-year claims with a finite latest boost_a score, the parsed amount (NULL as 0),
# the 0.5-cut prediction and the 0.3 / 0.7 zone.
SCORED = (f"(SELECT c.claim_ref, c.justified AS label, s.score, coalesce({amount_sql('c.amount_requested')}, 0.0) AS amount, "
          f"c.family, c.category, c.subcategory, c.segment, c.channel, c.client_priority, c.qualified_on, "
          f"c.revenue_cum, c.tenure_years, "
          f"CASE WHEN s.score >= 0.5 THEN 1 ELSE 0 END AS prediction, "
          f"CASE WHEN s.score <= 0.3 THEN 0 WHEN s.score >= 0.7 THEN 1 ELSE -1 END AS decision "
          f"FROM {latest_sql('claims_current')} c JOIN {LATEST_SCORES} s USING (claim_ref) "
          f"WHERE c.justified IS NOT NULL AND isfinite(s.score))")


# Labelled test-year claims with every model's latest finite score and the parsed amount (NULL as 0).
ALL_MODEL_SCORES = (f"(SELECT s.model_name, c.claim_ref, c.justified AS label, s.score, "
                    f"coalesce({amount_sql('c.amount_requested')}, 0.0) AS amount "
                    f"FROM {latest_sql('claims_current')} c JOIN (SELECT claim_ref, model_name, score FROM risk_scores "
                    f"QUALIFY row_number() OVER (PARTITION BY claim_ref, model_name ORDER BY scored_at DESC, run_id DESC) = 1) s "
                    f"USING (claim_ref) WHERE c.justified IS NOT NULL AND isfinite(s.score))")


def grid_sql(source: str, lows: tuple[int, int], highs: tuple[int, int], step: int = 2) -> str:
    """Statistics of every (low, high) pair per model by brute force: every claim against every pair.

    ``source`` has model_name, score, label and amount; ``lows`` and ``highs`` are inclusive ranges
    of hundredths.
    """
    return f"""(WITH s AS {source},
g AS (SELECT CAST(l.range AS DOUBLE) / 100 AS low, CAST(h.range AS DOUBLE) / 100 AS high
      FROM range({lows[0]}, {lows[1] + 1}, {step}) l, range({highs[0]}, {highs[1] + 1}, {step}) h WHERE l.range < h.range),
x AS (SELECT s.model_name, g.low, g.high, s.label, s.amount,
             CASE WHEN s.score <= g.low THEN 0 WHEN s.score >= g.high THEN 1 ELSE -1 END AS z FROM s CROSS JOIN g),
c AS (SELECT model_name, low, high, quantile_cont(amount, 0.99) AS cap FROM x WHERE z <> -1 GROUP BY ALL)
SELECT x.model_name, x.low, x.high, count(*) FILTER (WHERE z = 0) AS rejected, count(*) FILTER (WHERE z = -1) AS reviewed,
       count(*) FILTER (WHERE z = 1) AS approved, count(*) FILTER (WHERE z = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE z = 0 AND label = 1) AS fn,
       coalesce(count(*) FILTER (WHERE z = 0 AND label = 0) / nullif(count(*) FILTER (WHERE z = 0), 0), 0.0) AS reject_precision,
       coalesce(count(*) FILTER (WHERE z = 1 AND label = 1) / nullif(count(*) FILTER (WHERE z = 1), 0), 0.0) AS approve_precision,
       count(*) FILTER (WHERE z <> -1) / count(*) AS automation,
       169.0 * count(*) FILTER (WHERE z <> -1) - coalesce(sum(least(amount, c.cap)) FILTER (WHERE z = 1 AND label = 0), 0.0)
           - 2 * coalesce(sum(least(amount, c.cap)) FILTER (WHERE z = 0 AND label = 1), 0.0) AS net_gain
FROM x JOIN c USING (model_name, low, high)
GROUP BY x.model_name, x.low, x.high)"""


def ks_pvalue_sql(d: str, n1: str, n2: str) -> str:
    """Large-sample two-sided KS p-value: the Kolmogorov tail at sqrt(n) D + 1 / (6 sqrt(n)), n = n1 n2 / (n1 + n2)."""
    x = f"(sqrt({n1} * {n2} / ({n1} + {n2})) * {d} + 1 / (6 * sqrt({n1} * {n2} / ({n1} + {n2}))))"
    small = (f"(1 - sqrt(2 * pi()) / {x} * (SELECT sum(exp(-((2 * k - 1) * (2 * k - 1)) * pi() * pi() / (8 * {x} * {x}))) "
             f"FROM range(1, 60) r(k)))")
    large = f"(SELECT sum(2 * CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * {x} * {x})) FROM range(1, 101) r(k))"
    return (f"(CASE WHEN {n1} <= 0 OR {n2} <= 0 THEN NULL WHEN {x} <= 0 THEN 1.0 "
            f"WHEN {x} < 1 THEN least(1.0, greatest(0.0, {small})) ELSE least(1.0, greatest(0.0, {large})) END)")


def ks_sql(long: str, by: str) -> str:
    """KS statistic, sizes and sums per group of ``long`` (columns {by}, side 0/1, value), finite values only."""
    return f"""(WITH v AS (SELECT {by}, side, value FROM {long} WHERE isfinite(value)),
c AS (SELECT {by}, value, count(*) FILTER (WHERE side = 0) AS n0, count(*) FILTER (WHERE side = 1) AS n1 FROM v GROUP BY ALL),
t AS (SELECT {by}, sum(n0) AS t0, sum(n1) AS t1, sum(value * n0) AS s0, sum(value * n1) AS s1 FROM c GROUP BY ALL),
r AS (SELECT c.{by}, sum(n0) OVER w AS c0, sum(n1) OVER w AS c1 FROM c
      WINDOW w AS (PARTITION BY c.{by} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT r.{by}, max(abs(coalesce(c0 / nullif(t0, 0), 0.0) - coalesce(c1 / nullif(t1, 0), 0.0))) AS statistic
      FROM r JOIN t USING ({by}) GROUP BY ALL)
SELECT t.{by}, CAST(t0 AS BIGINT) AS n0, CAST(t1 AS BIGINT) AS n1, s0, s1, coalesce(d.statistic, 0.0) AS statistic
FROM t LEFT JOIN d USING ({by}))"""
