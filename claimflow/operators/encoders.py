"""Category encoders fitted on the training period.

Each encoder is fitted in one pass: the category columns are unpivoted to
(column, value) pairs and aggregated once, giving one small lookup table
for all columns.  Applying it is one left join per column on the value
(NULL-safe where NULL is a category of its own).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.fitted import FittedStep


def _long(df: DataFrame, cols: Sequence[str], keep=()) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*keep, F.explode(rows).alias("_r")).select(*keep, "_r.column", "_r.value")


def _apply(df: DataFrame, lookup: DataFrame, cols: Sequence[str], stat_cols: dict[str, str],
           null_is_value: bool) -> DataFrame:
    """Join ``lookup`` (column, value, stats...) once per column; stats land in ``<col>_<suffix>``."""
    out = df
    for c in cols:
        lk = lookup.filter(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), *[F.col(s).alias(f"{c}_{suffix}") for s, suffix in stat_cols.items()])
        key = F.col(c).cast("string")
        cond = key.eqNullSafe(F.col(f"_v_{c}")) if null_is_value else (key == F.col(f"_v_{c}"))
        out = out.join(lk, cond, "left").drop(f"_v_{c}")
    return out


class FrequencyEncoder(FittedStep):
    """``<col>_freq``: the training count of the value (NULL is a value); unseen values give 0."""

    kind = "frequency_encode"

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "FrequencyEncoder":
        counts = _long(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
        return cls({"counts": counts}, {"cols": list(cols)})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = self.params["cols"]
        out = _apply(df, self.tables["counts"], cols, {"freq": "freq"}, null_is_value=True)
        return out.fillna(0, [f"{c}_freq" for c in cols])


class RateEncoder(FittedStep):
    """``<col>_rate``: mean label of the value when it has at least ``min_count`` labelled rows,
    else the global rate; also ``<count_col>_count``, the training row count of one column."""

    kind = "rate_encode"

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], label: str = "label", min_count: int = 30,
            count_col: str | None = "family") -> "RateEncoder":
        labelled = df.filter(F.col(label).isNotNull())
        glob = labelled.agg(F.avg(F.col(label).cast("double")).alias("global_rate"))
        stats = _long(labelled, cols, [label]).groupBy("column", "value").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("mean"))
        rates = stats.filter(F.col("n") >= min_count).select("column", "value", F.col("mean").alias("rate"))
        tables = {"rates": rates, "global": glob}
        if count_col:
            tables["counts"] = _long(df, [count_col]).groupBy("column", "value").agg(
                F.count(F.lit(1)).alias("count"))
        return cls(tables, {"cols": list(cols), "count_col": count_col, "min_count": min_count})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = self.params["cols"]
        out = _apply(df, self.tables["rates"], cols, {"rate": "rate"}, null_is_value=True)
        out = out.crossJoin(F.broadcast(self.tables["global"]))
        out = out.withColumns({f"{c}_rate": F.coalesce(F.col(f"{c}_rate"), F.col("global_rate")) for c in cols}).drop("global_rate")
        cc = self.params.get("count_col")
        if cc:
            out = _apply(out, self.tables["counts"], [cc], {"count": "count"}, null_is_value=True)
            out = out.fillna(0, [f"{cc}_count"])
        return out


class TargetEncoder(FittedStep):
    """``<col>_te`` = (n m + w g) / (n + w): the value's label mean shrunk towards the global mean.

    NULL and unseen values get the global mean ``g``.  Fitted in sample
    (not out of fold).
    """

    kind = "target_encode"

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], label: str = "label", smoothing: float = 10.0) -> "TargetEncoder":
        labelled = df.filter(F.col(label).isNotNull())
        glob = labelled.agg(F.avg(F.col(label).cast("double")).alias("global_mean"))
        stats = _long(labelled, cols, [label]).filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("m"))
        codes = stats.crossJoin(F.broadcast(glob)).select(
            "column", "value",
            ((F.col("n") * F.col("m") + smoothing * F.col("global_mean")) / (F.col("n") + smoothing)).alias("te"))
        return cls({"codes": codes, "global": glob}, {"cols": list(cols), "smoothing": smoothing})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = self.params["cols"]
        out = _apply(df, self.tables["codes"], cols, {"te": "te"}, null_is_value=False)
        out = out.crossJoin(F.broadcast(self.tables["global"]))
        return out.withColumns({f"{c}_te": F.coalesce(F.col(f"{c}_te"), F.col("global_mean")) for c in cols}).drop("global_mean")


class OrdinalEncoder(FittedStep):
    """``<col>_code``: 0-based code of the value by first appearance (smallest ``order_col``)
    or alphabetically; NULL and unseen values get -1."""

    kind = "ordinal_encode"

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], order_col: str | None = "claim_ref") -> "OrdinalEncoder":
        keep = [order_col] if order_col else []
        long = _long(df, cols, keep).filter(F.col("value").isNotNull())
        if order_col:
            firsts = long.groupBy("column", "value").agg(F.min(order_col).alias("_first"))
            order = [F.col("_first"), F.col("value")]
        else:
            firsts = long.select("column", "value").distinct()
            order = [F.col("value")]
        # one row per distinct value: the numbering window runs over a small table
        codes = firsts.withColumn("code", (F.row_number().over(Window.partitionBy("column").orderBy(*order)) - 1)
                                  .cast("int")).select("column", "value", "code")
        return cls({"codes": codes}, {"cols": list(cols), "order_col": order_col})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = self.params["cols"]
        out = _apply(df, self.tables["codes"], cols, {"code": "code"}, null_is_value=False)
        return out.fillna(-1, [f"{c}_code" for c in cols])
