"""Claim features: fitted baselines, row ratios, logs, products, calendar parts and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import clean_text, yes_flag
from claimflow.operators.fitted import FittedStep
from claimflow.operators.ordered import exact_quantiles, join_on

# Rank of each client segment (trimmed, lower-cased); any other value ranks 1.
SEGMENT_RANK = {"mass market": 1, "individuals": 2, "premium": 3, "top tier": 4}
# Channels counted as digital.
DIGITAL_CHANNELS = ("email", "mobile app")
# Client priorities counted as urgent (compared lower-cased).
URGENT_PRIORITIES = ("high", "critical")


def group_baselines(df: DataFrame, measures: dict[str, str], groups: Sequence[str]) -> DataFrame:
    """Mean, median and sample deviation of each measure overall and per value of each group column.

    ``measures`` maps an output prefix to a column.  One row per level and
    group: level 'all' (grp NULL) and one level per group column (NULL is a
    group of its own).  Everything comes from one unpivoted table.
    """
    levels = [F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("grp"))]
    levels += [F.struct(F.lit(g).alias("level"), F.col(g).cast("string").alias("grp")) for g in groups]
    ms = [F.struct(F.lit(p).alias("m"), F.col(c).cast("double").alias("x")) for p, c in measures.items()]
    long = df.select(F.explode(F.array(*levels)).alias("_l"), F.array(*ms).alias("_ms"))
    long = long.select("_l.level", "_l.grp", F.explode("_ms").alias("_m"))
    long = long.select("level", "grp", "_m.m", "_m.x").filter(F.col("x").isNotNull() & ~F.isnan("x"))
    keys = ["level", "grp", "m"]
    moments = long.groupBy(*keys).agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    med = exact_quantiles(long, "x", {"median": 0.5}, by=keys)
    # NULL group values are real groups, so the keys are matched NULL-safely
    stats = join_on(moments, med, keys, "left")
    aggs = []
    for p in measures:
        for s in ("mean", "median", "std"):
            aggs.append(F.max(F.when(F.col("m") == p, F.col(s))).alias(f"{p}_{s}"))
    return stats.groupBy("level", "grp").agg(*aggs)


class MedianDeviation(FittedStep):
    """``deviation`` = (value - group median) / (median + 1) with medians fitted per group
    (NULL is a group); 0 for a group unseen at fit."""

    kind = "median_deviation"

    @classmethod
    def fit(cls, df: DataFrame, value: str = "amount", by: str = "family") -> "MedianDeviation":
        med = exact_quantiles(df.withColumn("_g", F.col(by).cast("string")), value, {"median": 0.5}, by="_g")
        return cls({"medians": med}, {"value": value, "by": by})

    def transform(self, df: DataFrame, out_col: str = "deviation") -> DataFrame:
        v, by = self.params["value"], self.params["by"]
        med = self.tables["medians"].withColumnRenamed("median", "_median")
        out = df.join(med, F.col(by).cast("string").eqNullSafe(med["_g"]), "left").drop("_g")
        dev = F.when(F.col("_median").isNull(), F.lit(0.0)).otherwise(
            F.try_divide(F.col(v) - F.col("_median"), F.col("_median") + 1))
        return out.withColumn(out_col, dev).drop("_median")


class BaselineRatios(FittedStep):
    """amount / (family median + 1) (median 1 when unseen or missing), revenue / (global median + 1)
    and tenure / (global mean + 1), all fitted on another table."""

    kind = "baseline_ratios"

    @classmethod
    def fit(cls, df: DataFrame, amount: str = "amount", family: str = "family", revenue: str = "revenue_cum",
            tenure: str = "tenure_years") -> "BaselineRatios":
        fam = exact_quantiles(df.withColumn("_g", F.col(family).cast("string")), amount, {"median": 0.5}, by="_g")
        rev = exact_quantiles(df, revenue, {"revenue_median": 0.5})
        ten = df.agg(F.avg(tenure).alias("tenure_mean"))
        return cls({"family_medians": fam, "globals": rev.crossJoin(ten)},
                   {"amount": amount, "family": family, "revenue": revenue, "tenure": tenure})

    def transform(self, df: DataFrame) -> DataFrame:
        p = self.params
        fam = self.tables["family_medians"].withColumnRenamed("median", "_fmed")
        # a missing family has no fitted median: it is treated like an unseen one
        out = df.join(fam, F.col(p["family"]).cast("string") == fam["_g"], "left").drop("_g")
        out = out.crossJoin(F.broadcast(self.tables["globals"]))
        return (out.withColumn("amount_ratio", F.try_divide(F.col(p["amount"]), F.coalesce("_fmed", F.lit(1.0)) + 1))
                .withColumn("revenue_ratio", F.try_divide(F.col(p["revenue"]), F.col("revenue_median") + 1))
                .withColumn("tenure_ratio", F.try_divide(F.col(p["tenure"]), F.col("tenure_mean") + 1))
                .drop("_fmed", "revenue_median", "tenure_mean"))


def safe_ratio(a, b):
    """a / (b + 1), 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(a, b + 1), F.lit(0.0))


def ratio_features(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add ``name`` = a / (b + 1) for each (a, b) pair (0 on a zero denominator)."""
    out = df
    for name, (a, b) in pairs.items():
        out = out.withColumn(name, safe_ratio(F.col(a).cast("double"), F.col(b).cast("double")))
    return out


def log_features(df: DataFrame, cols: dict[str, str], negative: str = "abs") -> DataFrame:
    """Add ``name`` = log(1 + x): of |x| (``abs``), of max(x, 0) (``clip``) or of x (``raw``)."""
    out = df
    for name, c in cols.items():
        x = F.col(c).cast("double")
        x = F.abs(x) if negative == "abs" else (F.greatest(x, F.lit(0.0)) if negative == "clip" else x)
        out = out.withColumn(name, F.log1p(x))
    return out


def segment_rank(c) -> "F.Column":
    ranks = F.create_map(*[x for k, v in SEGMENT_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(ranks, clean_text(c)), F.lit(1))


def interaction_features(df: DataFrame, products: dict[str, tuple[str, str]]) -> DataFrame:
    """Add ``name`` = a x b for each pair."""
    out = df
    for name, (a, b) in products.items():
        out = out.withColumn(name, F.col(a).cast("double") * F.col(b).cast("double"))
    return out


def calendar_features(df: DataFrame, day: str = "day") -> DataFrame:
    """Month, quarter, weekday (Monday 0), weekend, month start (day <= 7) and month end (day >= 24).

    Parts are NULL for a missing date; the 0/1 flags are 0.
    """
    d = F.col(day)

    def flag(cond):
        return F.when(d.isNotNull() & cond, 1).otherwise(0).cast("int")

    return (df.withColumn("month", F.month(d)).withColumn("quarter", F.quarter(d))
            .withColumn("weekday", F.weekday(d))
            .withColumn("weekend", flag(F.weekday(d) >= 5))
            .withColumn("month_start", flag(F.dayofmonth(d) <= 7))
            .withColumn("month_end", flag(F.dayofmonth(d) >= 24)))


class FlagFeatures(FittedStep):
    """0/1 flags: revenue above twice its fitted median, amount above its fitted p75, tenure above 5,
    private bank, digital channel and urgent priority."""

    kind = "flag_features"

    @classmethod
    def fit(cls, df: DataFrame, amount: str = "amount", revenue: str = "revenue_cum") -> "FlagFeatures":
        rev = exact_quantiles(df, revenue, {"revenue_median": 0.5})
        amt = exact_quantiles(df, amount, {"amount_p75": 0.75})
        return cls({"cuts": rev.crossJoin(amt)}, {"amount": amount, "revenue": revenue})

    def transform(self, df: DataFrame) -> DataFrame:
        p = self.params
        out = df.crossJoin(F.broadcast(self.tables["cuts"]))

        def flag(cond):
            return F.when(cond, 1).otherwise(0).cast("int")

        return (out.withColumn("high_revenue", flag(F.col(p["revenue"]) > 2 * F.col("revenue_median")))
                .withColumn("high_amount", flag(F.col(p["amount"]) > F.col("amount_p75")))
                .withColumn("senior", flag(F.col("tenure_years") > 5))
                .withColumn("private", yes_flag("private_bank"))
                .withColumn("digital", flag(clean_text("channel").isin(list(DIGITAL_CHANNELS))))
                .withColumn("urgent", flag(F.lower(F.col("client_priority")).isin(list(URGENT_PRIORITIES))))
                .drop("revenue_median", "amount_p75"))
