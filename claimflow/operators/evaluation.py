"""Model quality reports: confusion metrics, curves, calibration and group views.

Curves and the AUC come from counts per distinct score and the bucketed
running sums of :mod:`claimflow.operators.ordered`, so no step orders the
whole table inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.decisions import APPROVE, REJECT, REVIEW
from claimflow.operators.metrics import accuracy, confusion_aggs, f1, precision, ratio, recall, specificity
from claimflow.operators.ordered import cumulative, exact_quantiles, sorted_rank

ALL = "ALL"


def _metric_cols():
    return [accuracy().alias("accuracy"), precision().alias("precision"), recall().alias("recall"), f1().alias("f1")]


def binary_metrics(df: DataFrame, by: str = "family", pred: str = "prediction", label: str = "label") -> DataFrame:
    """Confusion counts and shares, accuracy, precision, recall, F1 and specificity, overall and per group.

    One scan: ``rollup`` computes the per-group and overall rows together;
    the overall row is labelled ``ALL``.
    """
    agg = df.rollup(by).agg(F.count(F.lit(1)).alias("n"), *confusion_aggs(pred, label),
                            F.grouping(by).alias("_all"))
    out = agg.select(
        F.when(F.col("_all") == 1, F.lit(ALL)).otherwise(F.col(by)).alias(by), "n", "tp", "tn", "fp", "fn",
        *[ratio(c, "n").alias(f"{c}_share") for c in ("tp", "tn", "fp", "fn")],
        accuracy("n").alias("accuracy"), precision().alias("precision"), recall().alias("recall"),
        f1().alias("f1"), specificity().alias("specificity"), "_all")
    return out.orderBy(F.col("_all").desc(), by).drop("_all")


def automated_metrics(df: DataFrame, by: str = "family", decision: str = "decision",
                      label: str = "label") -> DataFrame:
    """Metrics on claims outside the review zone, with the automation rate, overall and per group."""
    d = F.col(decision)
    auto = d != REVIEW
    agg = df.rollup(by).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(auto).alias("automated"),
        *confusion_aggs(F.when(d == APPROVE, 1).when(d == REJECT, 0), label, where=auto),
        F.grouping(by).alias("_all"))
    out = agg.select(
        F.when(F.col("_all") == 1, F.lit(ALL)).otherwise(F.col(by)).alias(by), "claims", "automated",
        ratio("automated", "claims").alias("automation_rate"), "tp", "tn", "fp", "fn",
        accuracy("automated").alias("accuracy"), precision().alias("precision"), recall().alias("recall"),
        f1().alias("f1"), "_all")
    return out.orderBy(F.col("_all").desc(), by).drop("_all")


def score_counts(df: DataFrame, score: str = "score", label: str = "label", by=()) -> DataFrame:
    """Positives and negatives per distinct score (and group)."""
    by = [by] if isinstance(by, str) else list(by)
    y = F.col(label)
    return df.groupBy(*by, F.col(score).alias("s")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", by=("model_name",)) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties count half."""
    by = [by] if isinstance(by, str) else list(by)
    counts = score_counts(df, score, label, by)
    cum = cumulative(counts, "s", ["neg"], by)
    part = cum.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return part.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                       auc.cast("double").alias("auc"))


def roc_curve(df: DataFrame, score: str = "score", label: str = "label",
              marks: dict[str, float] | None = None) -> DataFrame:
    """FPR and TPR at each distinct score (as a ``>=`` threshold), plus a (+inf, 0, 0) start.

    ``marks`` names policy thresholds (default low 0.3, high 0.7); each name is
    put on the single row whose threshold is nearest, ties to the larger one.
    """
    marks = {"low": 0.3, "high": 0.7} if marks is None else marks
    counts = score_counts(df, score, label)
    cum = cumulative(counts, "s", ["pos", "neg"], descending=True)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pts = cum.crossJoin(F.broadcast(totals)).select(
        F.col("s").alias("threshold"), ratio("cum_neg", "_N").alias("fpr"), ratio("cum_pos", "_P").alias("tpr"))
    start = df.sparkSession.range(1).select(F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"),
                                            F.lit(0.0).alias("tpr"))
    pts = start.unionByName(pts)
    nearest = pts.filter(F.col("threshold") != float("inf")).agg(*[
        F.min_by("threshold", F.struct(F.abs(F.col("threshold") - t), -F.col("threshold"))).alias(f"_m_{n}")
        for n, t in marks.items()])
    out = pts.crossJoin(F.broadcast(nearest))
    mark = F.lit(None).cast("string")
    for n in reversed(list(marks)):
        mark = F.when(F.col("threshold") == F.col(f"_m_{n}"), F.lit(n)).otherwise(mark)
    return out.select("threshold", "fpr", "tpr", mark.alias("mark")).orderBy(F.col("threshold").desc())


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at each distinct score, and average precision as a step sum."""
    counts = score_counts(df, score, label)
    cum = cumulative(counts, "s", ["pos", "neg"], descending=True)
    totals = counts.agg(F.sum("pos").alias("_P"))
    pts = cum.crossJoin(F.broadcast(totals)).select(
        F.col("s").alias("threshold"), "pos", "_P",
        ratio("cum_pos", F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        ratio("cum_pos", "_P").alias("recall"))
    # recall rises by pos/P at each score, so the step sum is sum(pos * precision) / P
    ap = pts.agg(ratio(F.sum(F.col("pos") * F.col("precision")), F.first("_P")).alias("average_precision"))
    return pts.crossJoin(F.broadcast(ap)).select(
        "threshold", "precision", "recall", "average_precision").orderBy(F.col("threshold").desc())


def class_report(df: DataFrame, pred: str = "prediction", label: str = "label") -> DataFrame:
    """Per class precision, recall, F1 and support, plus a support-weighted row (class -1)."""
    agg = df.agg(*confusion_aggs(pred, label))
    p1, r1 = precision(), recall()
    p0 = ratio(F.col("tn"), F.col("tn") + F.col("fn"))
    r0 = ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    tot = s0 + s1
    rows = F.array(
        F.struct(F.lit(0).alias("class"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit(1).alias("class"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit(-1).alias("class"), ratio(p0 * s0 + p1 * s1, tot).alias("precision"),
                 ratio(r0 * s0 + r1 * s1, tot).alias("recall"), ratio(f1_0 * s0 + f1_1 * s1, tot).alias("f1"),
                 tot.alias("support")))
    out = agg.select(F.explode(rows).alias("r")).select("r.*")
    return out.select(F.col("class").cast("int"), "precision", "recall", "f1", F.col("support").cast("bigint"))


def tenth_bin(score, right_closed: bool) -> "F.Column":
    """Bin 1-10 of a score in [0, 1] on the edges 0.1 x k as doubles (0.1 x 3 is 0.30000000000000004).

    Right-closed: bin 1 is [0, 0.1] and bin k is (0.1(k-1), 0.1k].
    Left-closed: bin k is [0.1(k-1), 0.1k) and bin 10 also holds 1.
    """
    s = F.col(score) if isinstance(score, str) else score
    edges = [0.1 * k for k in range(1, 10)]
    above = [(s > F.lit(e)) if right_closed else (s >= F.lit(e)) for e in edges]
    total = F.lit(1)
    for a in above:
        total = total + a.cast("int")
    return total


def calibration_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Mean score and label rate in each non-empty right-closed tenth."""
    return df.groupBy(tenth_bin(score, True).alias("bin")).agg(
        F.count(F.lit(1)).alias("claims"), F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("label_rate")).orderBy("bin")


def calibration_error(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Brier score and size-weighted calibration error over ten left-closed bins, with a grade."""
    y = F.col(label).cast("double")
    bins = df.groupBy(tenth_bin(score, False).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("ss"), F.sum(y).alias("sy"),
        F.sum((F.col(score) - y) * (F.col(score) - y)).alias("sq"))
    agg = bins.agg(F.sum("n").alias("claims"), F.sum("sq").alias("sq"),
                   F.sum(F.abs(F.col("ss") - F.col("sy"))).alias("gap"))
    ece = ratio("gap", "claims")
    grade = (F.when(ece < 0.05, "excellent").when(ece < 0.10, "good").when(ece < 0.15, "fair").otherwise("poor"))
    return agg.select(F.coalesce(F.col("claims"), F.lit(0)).cast("bigint").alias("claims"),
                      ratio("sq", "claims").alias("brier"), ece.alias("ece"), grade.alias("grade"))


def group_metrics(df: DataFrame, by: str, pred: str = "prediction", label: str = "label",
                  amount: str = "amount", min_count: int = 10) -> DataFrame:
    """Per group: class counts, confusion metrics, actual and predicted rate, their gap, mean amount."""
    y = F.col(label)
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(y == 1).alias("positives"), F.count_if(y == 0).alias("negatives"),
        *confusion_aggs(pred, label), F.avg(y.cast("double")).alias("actual_rate"),
        F.avg(F.col(pred).cast("double")).alias("predicted_rate"), F.avg(amount).alias("mean_amount"))
    agg = agg.filter(F.col("claims") >= min_count)
    return agg.select(by, "claims", "positives", "negatives", "tp", "tn", "fp", "fn", accuracy("claims").alias("accuracy"),
                      precision().alias("precision"), recall().alias("recall"), f1().alias("f1"),
                      "actual_rate", "predicted_rate",
                      F.abs(F.col("actual_rate") - F.col("predicted_rate")).alias("gap"),
                      F.col("mean_amount").cast("double")).orderBy(by)


def group_summary(metrics: DataFrame, by: str) -> DataFrame:
    """Best and worst group by F1 (ties to the first name, NULL last), mean metrics and F1 spread."""
    best = F.min_by(by, F.struct(-F.col("f1"), F.col(by).isNull(), F.col(by)))
    worst = F.min_by(by, F.struct(F.col("f1"), F.col(by).isNull(), F.col(by)))
    return metrics.agg(F.count(F.lit(1)).alias("groups"), best.alias("best"), worst.alias("worst"),
                       F.avg("accuracy").alias("mean_accuracy"), F.avg("f1").alias("mean_f1"),
                       F.stddev_samp("f1").alias("f1_std"))


def unpivot_dims(df: DataFrame, dims, keep) -> DataFrame:
    """One row per input row and dimension: (dimension, value, *keep)."""
    rows = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    return df.select(*keep, F.explode(rows).alias("_d")).select("_d.dimension", "_d.value", *keep)


def slice_metrics(df: DataFrame, dims, pred: str = "prediction", label: str = "label", amount: str = "amount",
                  min_count: int = 5) -> DataFrame:
    """Metrics, FP count and FP amount for every value of each dimension, largest FP amount first."""
    long = unpivot_dims(df, dims, [pred, label, amount])
    is_fp = (F.col(pred) == 1) & (F.col(label) == 0)
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("claims"), *confusion_aggs(pred, label),
        F.coalesce(F.sum(F.when(is_fp, F.col(amount))), F.lit(0.0)).alias("fp_amount"))
    agg = agg.filter(F.col("claims") >= min_count)
    return agg.select("dimension", "value", "claims", accuracy("claims").alias("accuracy"),
                      precision().alias("precision"), recall().alias("recall"), "fp",
                      F.col("fp_amount").cast("double")).orderBy(
        F.col("fp_amount").desc(), "dimension", "value")


def monthly_metrics(df: DataFrame, day: str = "day", decision: str = "decision", label: str = "label") -> DataFrame:
    """Per calendar month: volume, automation, and accuracy, precision, recall on automated claims."""
    d = F.col(decision)
    auto = d != REVIEW
    agg = df.filter(F.col(day).isNotNull()).groupBy(F.date_format(day, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(auto).alias("automated"),
        *confusion_aggs(F.when(d == APPROVE, 1).when(d == REJECT, 0), label, where=auto))
    agg = agg.filter(F.col("automated") > 0)
    return agg.select("month", "claims", "automated", ratio("automated", "claims").alias("automation"),
                      accuracy("automated").alias("accuracy"), precision().alias("precision"),
                      recall().alias("recall")).orderBy("month")


def rank_groups(metrics: DataFrame, by: str, key: str = "accuracy", k: int = 5, min_count: int = 50,
                count_col: str = "claims") -> DataFrame:
    """Top and bottom ``k`` groups by ``key`` among groups with at least ``min_count`` rows."""
    m = metrics.filter(F.col(count_col) >= min_count)
    tie = F.col(by).asc_nulls_last()

    def side(order, name):
        # a distributed top-k first; the rank window then runs over k rows only
        top = m.orderBy(order, tie).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(order, tie)))
        return ranked.select(F.lit(name).alias("side"), F.col("rank").cast("int"), by, count_col, key)

    return side(F.col(key).desc(), "top").unionByName(side(F.col(key).asc(), "bottom"))


def error_type(pred: str = "prediction", label: str = "label"):
    p, y = F.col(pred), F.col(label)
    return F.when((p == 1) & (y == 0), "FP").when((p == 0) & (y == 1), "FN").otherwise("correct")


def error_profile(df: DataFrame, pred: str = "prediction", label: str = "label", amount: str = "amount",
                  revenue: str = "revenue_cum") -> DataFrame:
    """By error type: count, share, amount sum, mean and quartiles, revenue quartiles, uncapped loss."""
    x = df.withColumn("type", error_type(pred, label))
    agg = x.groupBy("type").agg(F.count(F.lit(1)).alias("claims"), F.sum(amount).alias("amount_sum"),
                                F.avg(amount).alias("amount_mean"))
    qa = exact_quantiles(x, amount, {"amount_q1": 0.25, "amount_median": 0.5, "amount_q3": 0.75}, by="type")
    qr = exact_quantiles(x, revenue, {"revenue_q1": 0.25, "revenue_median": 0.5, "revenue_q3": 0.75}, by="type")
    out = agg.join(qa, "type", "left").join(qr, "type", "left")
    loss = (F.when(F.col("type") == "FP", F.col("amount_sum")).when(F.col("type") == "FN", 2 * F.col("amount_sum"))
            .otherwise(F.lit(0.0)))
    return out.select("type", "claims", ratio(F.col("claims"), F.sum("claims").over(Window.partitionBy())).alias("share"),
                      F.col("amount_sum").cast("double"), F.col("amount_mean").cast("double"),
                      "amount_q1", "amount_median", "amount_q3", "revenue_q1", "revenue_median", "revenue_q3",
                      loss.cast("double").alias("loss")).orderBy("type")


def error_crosstab(df: DataFrame, dims, pred: str = "prediction", label: str = "label", k: int = 10) -> DataFrame:
    """FP and FN counts per value of each dimension; top ``k`` values per dimension by errors."""
    long = unpivot_dims(df, dims, [pred, label])
    p, y = F.col(pred), F.col(label)
    agg = long.groupBy("dimension", "value").agg(
        F.count_if((p == 1) & (y == 0)).alias("fp"), F.count_if((p == 0) & (y == 1)).alias("fn"))
    agg = agg.withColumn("errors", F.col("fp") + F.col("fn")).filter(F.col("errors") > 0)
    w = Window.partitionBy("dimension").orderBy(F.col("errors").desc(), F.col("value").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "dimension", "rank", "value", "fp", "fn", "errors").orderBy("dimension", "rank")


def error_confidence(df: DataFrame, score: str = "score", pred: str = "prediction", label: str = "label",
                     fp_at: float = 0.8, fn_at: float = 0.2) -> DataFrame:
    """Errors split into confident ones (FP at score >= fp_at, FN at <= fn_at) and the rest."""
    p, y, s = F.col(pred), F.col(label), F.col(score)
    fp, fn = (p == 1) & (y == 0), (p == 0) & (y == 1)
    agg = df.agg(F.count_if(fp).alias("fp"), F.count_if(fp & (s >= fp_at)).alias("fpc"),
                 F.count_if(fn).alias("fn"), F.count_if(fn & (s <= fn_at)).alias("fnc"))
    rows = F.array(F.struct(F.lit("FP").alias("error_type"), F.col("fp").alias("errors"), F.col("fpc").alias("confident")),
                   F.struct(F.lit("FN").alias("error_type"), F.col("fn").alias("errors"), F.col("fnc").alias("confident")))
    out = agg.select(F.explode(rows).alias("r")).select("r.*")
    return out.select("error_type", "errors", "confident", (F.col("errors") - F.col("confident")).alias("other"),
                      ratio("confident", "errors").alias("confident_share"))


def error_rows(df: DataFrame, key: str = "claim_ref", score: str = "score", pred: str = "prediction",
               label: str = "label") -> DataFrame:
    """Wrong predictions ranked within their type by score descending, then key.

    The rank comes from :func:`sorted_rank`: the errors are range-partitioned
    on (type, score, key), so even a score shared by many claims is ranked by
    several tasks, and no step sorts all errors in one task.
    """
    errs = df.withColumn("error_type", error_type(pred, label)).filter(F.col("error_type") != "correct").select(
        key, "error_type", score)
    ranked = sorted_rank(errs, "error_type", [F.col(score).desc(), F.col(key).asc()])
    return ranked.select(key, "error_type", score, F.col("rank").cast("bigint"))


def performance_tiers(df: DataFrame, by: str, decision: str = "decision", label: str = "label",
                      high: float = 0.98, medium: float = 0.95) -> DataFrame:
    """Tier groups by automated accuracy; flag volume above p70 and accuracy below p30 of the groups."""
    d = F.col(decision)
    auto = d != REVIEW
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("claims"), F.count_if(auto).alias("_auto"),
                             F.count_if(auto & (((d == APPROVE) & (F.col(label) == 1))
                                                | ((d == REJECT) & (F.col(label) == 0)))).alias("_ok"))
    agg = agg.filter(F.col("_auto") > 0).withColumn("accuracy", ratio("_ok", "_auto"))
    # the percentiles run over one row per group, a small table
    cuts = agg.agg(F.percentile("claims", 0.7).alias("_v70"), F.percentile("accuracy", 0.3).alias("_a30"))
    out = agg.crossJoin(F.broadcast(cuts))
    tier = F.when(F.col("accuracy") >= high, "high").when(F.col("accuracy") >= medium, "medium").otherwise("low")
    return out.select(by, "claims", "accuracy", tier.alias("tier"), (F.col("claims") > F.col("_v70")).alias("high_volume"),
                      (F.col("accuracy") < F.col("_a30")).alias("weak")).orderBy(by)


def kpi_scorecard(values: DataFrame, targets: dict[str, float], near: float = 0.05) -> DataFrame:
    """Compare one-row KPI values with targets: met, near (within ``near``) or missed."""
    rows = F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value"),
                              F.lit(float(t)).alias("target")) for k, t in targets.items()])
    long = values.select(F.explode(rows).alias("r")).select("r.*")
    status = (F.when(F.col("value") >= F.col("target"), "met")
              .when(F.col("value") >= F.col("target") - near, "near").otherwise("missed"))
    return long.select("kpi", "value", "target", status.alias("status"))


def compare_periods(before: DataFrame, after: DataFrame, go_f1: float = 0.70, tolerance: float = 5.0) -> DataFrame:
    """Change per metric between two one-row metric tables and a go / monitor / no-go verdict.

    The verdict uses the accuracy's absolute percent change and the later F1.
    """
    metrics = ["accuracy", "precision", "recall", "f1"]
    b = before.select(*[F.col(m).alias(f"b_{m}") for m in metrics])
    a = after.select(*[F.col(m).alias(f"a_{m}") for m in metrics])
    both = b.join(a, F.lit(True), "full")  # a period without claims has no row
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"b_{m}").alias("before"),
                              F.col(f"a_{m}").alias("after")) for m in metrics])
    long = both.select(F.explode(rows).alias("r"), "b_accuracy", "a_accuracy", "a_f1").select(
        "r.*", "b_accuracy", "a_accuracy", "a_f1")

    def pct(x, y):
        return F.when(x != 0, 100 * (y - x) / x)

    acc_pct = F.abs(pct(F.col("b_accuracy"), F.col("a_accuracy")))
    verdict = (F.when((acc_pct < tolerance) & (F.col("a_f1") > go_f1), "go")
               .when(acc_pct < tolerance, "monitor").otherwise("no-go"))
    return long.select("metric", "before", "after", (F.col("after") - F.col("before")).alias("change"),
                       pct(F.col("before"), F.col("after")).alias("pct_change"), verdict.alias("verdict"))
