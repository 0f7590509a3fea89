"""Confusion counts and the ratios built on them.

Every report shares these expressions so that a ratio with an empty
denominator is 0 everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(_c(num).cast("double"), _c(den).cast("double")), F.lit(0.0))


def confusion_aggs(pred="prediction", label="label", where=None) -> list[Column]:
    """Aggregates tp, tn, fp, fn of a 0/1 prediction against a 0/1 label."""
    p, y = _c(pred), _c(label)
    cond = (lambda c: c & where) if where is not None else (lambda c: c)
    return [
        F.count_if(cond((p == 1) & (y == 1))).alias("tp"),
        F.count_if(cond((p == 0) & (y == 0))).alias("tn"),
        F.count_if(cond((p == 1) & (y == 0))).alias("fp"),
        F.count_if(cond((p == 0) & (y == 1))).alias("fn"),
    ]


def precision() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1() -> Column:
    p, r = precision(), recall()
    return ratio(2 * p * r, p + r)


def accuracy(total=None) -> Column:
    n = (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")) if total is None else _c(total)
    return ratio(F.col("tp") + F.col("tn"), n)


def specificity() -> Column:
    return ratio(F.col("tn"), F.col("tn") + F.col("fp"))
