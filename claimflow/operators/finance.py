"""Pricing of decisions.

``unit`` is the handling cost saved by an automatic decision (169 by
default).  A wrong approval (FP) loses the claimed amount, a wrong rejection
(FN) costs twice its amount or twice the unit, depending on the formula.  The
four gain formulas differ on purpose and are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.decisions import APPROVE, REJECT, REVIEW
from claimflow.operators.metrics import confusion_aggs, ratio
from claimflow.operators.ordered import exact_quantiles

UNIT_SAVING = 169


def gain_flat(df: DataFrame, pred: str = "prediction", label: str = "label", unit: int = UNIT_SAVING) -> DataFrame:
    """Binary predictions at flat costs: unit (TP + TN) - unit FP - 2 unit FN."""
    agg = df.agg(*confusion_aggs(pred, label))
    return agg.select("tp", "tn", "fp", "fn", (
        unit * (F.col("tp") + F.col("tn")) - unit * F.col("fp") - 2 * unit * F.col("fn")).cast("bigint").alias("net"))


def gain_refund(df: DataFrame, pred: str = "prediction", label: str = "label", amount: str = "amount",
                unit: int = UNIT_SAVING) -> DataFrame:
    """Binary predictions where a wrong approval costs its amount and a wrong rejection 2 unit."""
    p, y, a = F.col(pred), F.col(label), F.col(amount)
    is_fp, is_fn = (p == 1) & (y == 0), (p == 0) & (y == 1)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_fp).alias("fp"), F.count_if(is_fn).alias("fn"),
        F.coalesce(F.sum(F.when(is_fp, a)), F.lit(0.0)).alias("fp_amount"),
        F.coalesce(F.sum(F.when(is_fn, a)), F.lit(0.0)).alias("fn_amount"))
    return agg.select(
        "fp", "fn", F.col("fp_amount").cast("double"),
        (unit * F.col("n") - F.col("fp_amount") - 2 * unit * F.col("fn")).cast("double").alias("net"),
        ratio("fp_amount", "fp").alias("mean_fp_amount"),
        F.col("fn_amount").cast("double"),
        F.when(F.col("fp_amount") != 0, unit * F.col("n") / F.col("fp_amount")).cast("double").alias("savings_ratio"))


def amount_cap(df: DataFrame, amount: str = "amount", q: float = 0.99) -> DataFrame:
    """One-row table with ``cap``: the exact q-quantile of ``amount`` (0 for an empty table)."""
    cap = exact_quantiles(df, amount, {"cap": q})
    return cap.select(F.coalesce(F.col("cap"), F.lit(0.0)).alias("cap"))


def with_cap(df: DataFrame, cap: DataFrame) -> DataFrame:
    """Attach the one-row cap table to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(cap))


def capped(amount: str = "amount", floor_zero: bool = True):
    a = F.least(F.col(amount), F.col("cap"))
    return F.greatest(a, F.lit(0.0)) if floor_zero else a


def gain_automated(df: DataFrame, decision: str = "decision", label: str = "label", amount: str = "amount",
                   unit: int = UNIT_SAVING) -> DataFrame:
    """unit x automated - capped FP amounts - 2 x capped FN amounts; cap = p99 of automated amounts."""
    d, y = F.col(decision), F.col(label)
    automated = df.filter(d != REVIEW)
    x = with_cap(automated, amount_cap(automated, amount))
    is_fp, is_fn = (d == APPROVE) & (y == 0), (d == REJECT) & (y == 1)
    m = F.least(F.col(amount), F.col("cap"))
    agg = x.agg(F.count(F.lit(1)).alias("automated"), F.count_if(is_fp).alias("fp"), F.count_if(is_fn).alias("fn"),
                F.coalesce(F.sum(F.when(is_fp, m)), F.lit(0.0)).alias("fp_loss"),
                F.coalesce(2 * F.sum(F.when(is_fn, m)), F.lit(0.0)).alias("fn_loss"),
                F.max("cap").alias("cap"))
    return agg.select("automated", "fp", "fn", F.coalesce("cap", F.lit(0.0)).alias("cap"),
                      F.col("fp_loss").cast("double"), F.col("fn_loss").cast("double"),
                      (unit * F.col("automated") - F.col("fp_loss") - F.col("fn_loss")).cast("double").alias("net_gain"))


def _zone_confusion(decision: str, label: str):
    d, y = F.col(decision), F.col(label)
    return {
        "tp": (d == APPROVE) & (y == 1), "tn": (d == REJECT) & (y == 0),
        "fp": (d == APPROVE) & (y == 0), "fn": (d == REJECT) & (y == 1),
    }


def gain_correct(df: DataFrame, decision: str = "decision", label: str = "label", amount: str = "amount",
                 unit: int = UNIT_SAVING) -> DataFrame:
    """Gross gain of correct automated decisions less capped error losses (cap = p99 of all amounts)."""
    x = with_cap(df, amount_cap(df, amount))
    z = _zone_confusion(decision, label)
    m = capped(amount)
    agg = x.agg(*[F.count_if(c).alias(k) for k, c in z.items()],
                F.coalesce(F.sum(F.when(z["fp"], m)), F.lit(0.0)).alias("fp_loss"),
                F.coalesce(2 * F.sum(F.when(z["fn"], m)), F.lit(0.0)).alias("fn_loss"))
    gross = unit * (F.col("tp") + F.col("tn"))
    net = gross - F.col("fp_loss") - F.col("fn_loss")
    automated = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return agg.select(
        "tp", "tn", "fp", "fn", gross.cast("double").alias("gross"), F.col("fp_loss").cast("double"),
        F.col("fn_loss").cast("double"), net.cast("double").alias("net"),
        ratio("fp_loss", "fp").alias("cost_per_fp"), ratio("fn_loss", "fn").alias("cost_per_fn"),
        ratio(net, automated).alias("gain_per_automated"), ratio(net, gross).alias("roi"))


def compare_scenarios(df: DataFrame, scenarios: dict[str, str], label: str = "label", amount: str = "amount",
                      unit: int = UNIT_SAVING) -> DataFrame:
    """Price several decision columns in one pass and compare the first two.

    ``scenarios`` maps a scenario name to its decision column, e.g.
    ``{"without": "decision", "with": "final_decision"}``.  Metrics are
    automated, fp, fn and net_gain (capped as in :func:`gain_correct`).
    """
    names = list(scenarios)
    x = with_cap(df, amount_cap(df, amount))
    m = capped(amount)
    aggs = []
    for name, col in scenarios.items():
        z = _zone_confusion(col, label)
        aggs += [F.count_if(F.col(col) != REVIEW).alias(f"{name}__automated"),
                 F.count_if(z["fp"]).alias(f"{name}__fp"), F.count_if(z["fn"]).alias(f"{name}__fn"),
                 (unit * (F.count_if(z["tp"]) + F.count_if(z["tn"]))
                  - F.coalesce(F.sum(F.when(z["fp"], m)), F.lit(0.0))
                  - 2 * F.coalesce(F.sum(F.when(z["fn"], m)), F.lit(0.0))).alias(f"{name}__net_gain")]
    wide = x.agg(*aggs)
    metrics = ["automated", "fp", "fn", "net_gain"]
    rows = F.array(*[F.struct(F.lit(mt).alias("metric"),
                              *[F.col(f"{n}__{mt}").cast("double").alias(n) for n in names]) for mt in metrics])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    a, b = F.col(names[0]), F.col(names[1])
    diff = b - a
    higher_better = F.col("metric").isin("automated", "net_gain")
    better = (F.when(diff == 0, "equal")
              .when(higher_better, F.when(diff > 0, names[1]).otherwise(names[0]))
              .otherwise(F.when(diff < 0, names[1]).otherwise(names[0])))
    return long.select("metric", *names, diff.alias("diff"),
                       F.when(a != 0, diff / F.abs(a)).alias("rel_change"), better.alias("better"))


def group_economics(df: DataFrame, by: str, decision: str = "decision", label: str = "label",
                    amount: str = "amount", unit: int = UNIT_SAVING) -> DataFrame:
    """Per group: volumes, automation, confusion counts, capped losses, gain and return."""
    x = with_cap(df, amount_cap(df, amount))
    z = _zone_confusion(decision, label)
    m = capped(amount)
    agg = x.groupBy(by).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col(decision) != REVIEW).alias("automated"),
        *[F.count_if(c).alias(k) for k, c in z.items()],
        (F.coalesce(F.sum(F.when(z["fp"], m)), F.lit(0.0))
         + 2 * F.coalesce(F.sum(F.when(z["fn"], m)), F.lit(0.0))).alias("losses"))
    agg = agg.filter(F.col("automated") > 0)
    gross = unit * (F.col("tp") + F.col("tn"))
    gain = gross - F.col("losses")
    return agg.select(
        by, "claims", "automated", ratio("automated", "claims").alias("automation"), "tp", "tn", "fp", "fn",
        ratio(F.col("tp") + F.col("tn"), "automated").alias("accuracy"),
        ratio(F.col("fp") + F.col("fn"), "automated").alias("error_rate"),
        F.col("losses").cast("double"), gain.cast("double").alias("gain"), ratio(gain, gross).alias("roi"))


def group_success(df: DataFrame, by: str, pred: str = "prediction", label: str = "label",
                  amount: str = "amount", unit: int = UNIT_SAVING) -> DataFrame:
    """Per group: volume share, success rate, flat losses, amount sum and mean, label rate."""
    p, y = F.col(pred), F.col(label)
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(p == y).alias("_ok"),
        F.count_if((p == 1) & (y == 0)).alias("_fp"), F.count_if((p == 0) & (y == 1)).alias("_fn"),
        F.sum(amount).alias("amount_sum"), F.avg(amount).alias("amount_mean"), F.avg(y).alias("label_rate"))
    total = F.sum("claims").over(Window.partitionBy())
    return agg.select(
        by, "claims", ratio(F.col("claims"), total).alias("share"), ratio("_ok", "claims").alias("success"),
        (unit * F.col("_fp") + 2 * unit * F.col("_fn")).cast("bigint").alias("losses"),
        F.col("amount_sum").cast("double"), F.col("amount_mean").cast("double"),
        F.col("label_rate").cast("double"))


# Right-closed amount bands: (label, upper edge); the last band is open.
AMOUNT_BANDS = (("0-100", 100), ("100-500", 500), ("500-1K", 1000), ("1K-2K", 2000),
                ("2K-5K", 5000), ("5K-10K", 10000), ("10K+", None))


def amount_band(c) -> "F.Column":
    """Right-closed band label of a positive amount; 0 and below belong to no band."""
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(col <= 0, F.lit(None))
    for name, upper in AMOUNT_BANDS:
        expr = expr.when(col <= upper, name) if upper is not None else expr.otherwise(name)
    return expr


def amount_band_report(df: DataFrame, decision: str = "decision", label: str = "label",
                       amount: str = "amount") -> DataFrame:
    """Per band of capped amount: volume, automation, accuracy, errors and their capped cost."""
    x = with_cap(df, amount_cap(df, amount)).withColumn("_capped", capped(amount))
    z = _zone_confusion(decision, label)
    x = x.withColumn("band", amount_band("_capped")).filter(F.col("band").isNotNull())
    agg = x.groupBy("band").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col(decision) != REVIEW).alias("automated"),
        (F.count_if(z["tp"]) + F.count_if(z["tn"])).alias("_ok"),
        F.count_if(z["fp"]).alias("fp"), F.count_if(z["fn"]).alias("fn"),
        (F.coalesce(F.sum(F.when(z["fp"], F.col("_capped"))), F.lit(0.0))
         + 2 * F.coalesce(F.sum(F.when(z["fn"], F.col("_capped"))), F.lit(0.0))).alias("cost"))
    order = F.create_map(*[x for i, (n, _) in enumerate(AMOUNT_BANDS) for x in (F.lit(n), F.lit(i))])
    return agg.select("band", "claims", "automated", ratio("_ok", "automated").alias("accuracy"), "fp", "fn",
                      F.col("cost").cast("double")).orderBy(order[F.col("band")])
