"""Cleaning steps: safe measures, fitted fills and clips, caps and trims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import yes_flag
from claimflow.operators.fitted import FittedStep
from claimflow.operators.ordered import exact_quantiles
from claimflow.sources.tables import is_finite


def coerce_nonnegative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL, NaN, infinite and negative values become 0; columns become doubles."""
    def safe(x):
        return F.when(is_finite(x) & (x >= 0), x).otherwise(F.lit(0.0))

    return df.withColumns({c: safe(F.col(c).cast("double")) for c in cols})


def normalize_binary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Yes/no text (oui, o, yes, y, true, 1 in any case, padded) to 1, anything else to 0."""
    return df.withColumns({c: yes_flag(c) for c in cols})


def fit_quantiles(df: DataFrame, cols: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """One-row table with ``<col>_<name>`` for each column and quantile (finite values only).

    The columns are unpivoted so that a single distributed ranking serves all
    of them.
    """
    rows = F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_x")) for c in cols])
    long = df.select(F.explode(rows).alias("_r")).select("_r._c", "_r._x").filter(is_finite("_x"))
    q = exact_quantiles(long, "_x", probs, by="_c")
    wide = q.groupBy().pivot("_c", list(cols)).agg(*[F.first(n).alias(n) for n in probs])
    if len(probs) == 1:
        (only,) = probs
        wide = wide.select(*[F.col(c).alias(f"{c}_{only}") for c in cols])
    return wide


class MedianImputer(FittedStep):
    """Fill NULL, NaN and infinite values with medians fitted on another table (0 if it had none)."""

    kind = "impute_median"

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "MedianImputer":
        med = fit_quantiles(df, cols, {"median": 0.5})
        return cls({"medians": med}, {"cols": list(cols)})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = self.params["cols"]

        def filled(c):
            x = F.col(c).cast("double")
            return F.when(is_finite(x), x).otherwise(F.coalesce(F.col(f"{c}_median"), F.lit(0.0)))

        out = df.crossJoin(F.broadcast(self.tables["medians"])).withColumns({c: filled(c) for c in cols})
        return out.drop(*[f"{c}_median" for c in cols])


class IqrClipper(FittedStep):
    """Clip to [Q1 - f IQR, Q3 + f IQR] fitted on another table; NULL stays NULL."""

    kind = "clip_iqr"

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], factor: float = 3.0) -> "IqrClipper":
        q = fit_quantiles(df, cols, {"q1": 0.25, "q3": 0.75})
        return cls({"quartiles": q}, {"cols": list(cols), "factor": factor})

    def transform(self, df: DataFrame) -> DataFrame:
        cols, f = self.params["cols"], self.params["factor"]

        def clipped(c):
            x, q1, q3 = F.col(c).cast("double"), F.col(f"{c}_q1"), F.col(f"{c}_q3")
            return F.when(x.isNull() | q1.isNull(), x).otherwise(F.least(F.greatest(x, q1 - f * (q3 - q1)), q3 + f * (q3 - q1)))

        out = df.crossJoin(F.broadcast(self.tables["quartiles"])).withColumns({c: clipped(c) for c in cols})
        return out.drop(*[f"{c}_{s}" for c in cols for s in ("q1", "q3")])


class RobustScaler(FittedStep):
    """(x - median) / (Q3 - Q1) with statistics fitted on another table; a zero range divides by 1."""

    kind = "robust_scale"

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "RobustScaler":
        q = fit_quantiles(df, cols, {"q1": 0.25, "median": 0.5, "q3": 0.75})
        return cls({"quartiles": q}, {"cols": list(cols)})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = self.params["cols"]

        def scaled(c):
            iqr = F.col(f"{c}_q3") - F.col(f"{c}_q1")
            return (F.col(c).cast("double") - F.col(f"{c}_median")) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)

        out = df.crossJoin(F.broadcast(self.tables["quartiles"])).withColumns({c: scaled(c) for c in cols})
        return out.drop(*[f"{c}_{s}" for c in cols for s in ("q1", "median", "q3")])


def cap_amounts(df: DataFrame, col: str = "amount", q: float = 0.99, out: str = "capped") -> DataFrame:
    """``out`` = min(max(col, 0), cap) with cap the table's exact q-quantile of ``col``."""
    cap = exact_quantiles(df, col, {"_cap": q})
    return df.crossJoin(F.broadcast(cap)).withColumn(
        out, F.least(F.greatest(F.col(col), F.lit(0.0)), F.col("_cap"))).drop("_cap")


def trim_quantiles(df: DataFrame, cols: Sequence[str], q: float = 0.95) -> DataFrame:
    """Keep rows positive in every column, then at or below each column's q-quantile of those rows."""
    pos = df
    for c in cols:
        pos = pos.filter(F.col(c).isNotNull() & (F.col(c) > 0))
    lim = fit_quantiles(pos, cols, {"lim": q})
    out = pos.crossJoin(F.broadcast(lim))
    for c in cols:
        out = out.filter(F.col(c) <= F.col(f"{c}_lim"))
    return out.drop(*[f"{c}_lim" for c in cols])


def align_features(df: DataFrame, fitted_cols: Sequence[str]) -> DataFrame:
    """Exactly the fitted feature columns, in order, as doubles; absent ones are 0."""
    present = set(df.columns)
    return df.select(*[(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in present else F.lit(0.0)).alias(c)
                       for c in fitted_cols])
