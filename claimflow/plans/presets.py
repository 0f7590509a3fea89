"""End-to-end presets: the research, production, dashboard and first-generation runs.

Each preset chains the library's jobs the way one generation of the triage
pipeline did and returns one summary table; intermediate tables are written
below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import parse_day
from claimflow.functions.money import amount_or_zero
from claimflow.operators import decisions as D
from claimflow.operators import evaluation as E
from claimflow.operators import finance as G
from claimflow.operators import learn as L
from claimflow.operators import selection as S
from claimflow.operators import thresholds as T
from claimflow.operators.auto import AutoFeatures
from claimflow.operators.encoders import FrequencyEncoder, OrdinalEncoder
from claimflow.operators.metrics import accuracy, confusion_aggs, f1, precision, ratio, recall
from claimflow.plans import drift as R
from claimflow.plans.modeling import (SEED, TRIALS, best_settings, calibrated_scores, history_with_folds, labelled_test,
                                      out_of_fold_scores, tune)
from claimflow.plans.reports import KPI_TARGETS
from claimflow.session import materialize, work_path
from claimflow.sources.tables import current_claims, history_claims

# Columns never used as features: the label, amounts known only after the decision, and export metadata.
NOT_FEATURES = ("justified", "amount_paid", "exported_at", "inadmissible_reason", "notes", "client_name")


def _metrics_row(df: DataFrame, pred: str = "prediction", label: str = "label") -> DataFrame:
    agg = df.agg(*confusion_aggs(pred, label))
    return agg.select(accuracy().alias("accuracy"), precision().alias("precision"), recall().alias("recall"),
                      f1().alias("f1"))


def _coded_frames(spark: SparkSession, root: str, encoder_cls, cols, suffix: str, **fit_kw):
    """The labelled training year and the whole test year with coded categories, and the feature names."""
    hist = history_claims(spark, root)
    test = current_claims(spark, root)

    def base(df):
        return L.model_input(df).join(df.select("claim_ref", *[F.col(c).alias(f"_raw_{c}") for c in cols]),
                                      "claim_ref")
    h, t = base(hist).filter(F.col("label").isNotNull()), base(test)
    raw_cols = [f"_raw_{c}" for c in cols]
    enc = encoder_cls.fit(h, raw_cols, **fit_kw).frozen(spark, work_path(spark, "encoders", fresh=True))
    features = [*L.MODEL_MEASURES, *[f"{c}_{suffix}" for c in raw_cols]]
    return enc.transform(h), enc.transform(t), features


def _vector_pipeline(features, estimator) -> Pipeline:
    from pyspark.ml.feature import Imputer
    measures = [c for c in features if c in L.MODEL_MEASURES]
    others = [c for c in features if c not in measures]
    return Pipeline(stages=[
        Imputer(inputCols=measures, outputCols=[f"{c}_imp" for c in measures], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_imp" for c in measures] + others, outputCol="features",
                        handleInvalid="keep"),
        estimator])


def production_run(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal-coded features, a cross-validated boosted model, the first-claim-only rule and flat savings.

    One row per scenario ('model' and 'first_claim_only') with the confusion
    counts, metrics and flat-cost savings on the test year, and the model's
    mean cross-validated F1 and AUC.
    """
    cols = ("family", "category", "subcategory", "segment", "channel")
    train, test, features = _coded_frames(spark, root, OrdinalEncoder, cols, "code", order_col="claim_ref")
    train = materialize(L.stratified_folds(train, seed=SEED), spark, "prod_train")
    oof = out_of_fold_scores(train, lambda: L.boosted(SEED), estimator_pipeline=lambda e: _vector_pipeline(features, e))
    cv = E.roc_auc(oof, by=()).select("auc").crossJoin(L.confusion_summary(oof).select("f1"))
    model = _vector_pipeline(features, L.boosted(SEED)).fit(L.with_label(train))
    scored = L.positive_score(model.transform(test))
    claims = current_claims(spark, root).select("claim_ref", "client_code", parse_day("qualified_on").alias("day"))
    scored = scored.join(claims, "claim_ref").withColumn("prediction", D.cut("score"))
    # The rule sees all claims, so an unlabelled first claim still blocks a client's later ones.
    ruled = D.first_claim_only(scored).filter(F.col("label").isNotNull())
    out = None
    for name, col in (("model", "prediction"), ("first_claim_only", "final_prediction")):
        agg = ruled.agg(F.count(F.lit(1)).alias("claims"), *confusion_aggs(col, "label"))
        row = agg.select(F.lit(name).alias("scenario"), "claims", "tp", "tn", "fp", "fn", accuracy().alias("accuracy"),
                         f1().alias("f1"),
                         (G.UNIT_SAVING * (F.col("tp") + F.col("tn") - F.col("fp")) - 2 * G.UNIT_SAVING * F.col("fn"))
                         .cast("double").alias("net_savings"))
        out = row if out is None else out.unionByName(row)
    return out.crossJoin(cv.select(F.col("f1").alias("cv_f1"), F.col("auc").alias("cv_auc")))


def model_comparison_v1(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-coded features, three models, gain-first thresholds and the winner by net gain."""
    cols = ("family", "category", "subcategory", "segment", "channel")
    train, test, features = _coded_frames(spark, root, FrequencyEncoder, cols, "freq")
    train = materialize(train, spark, "v1_train")
    amounts = current_claims(spark, root).select("claim_ref", amount_or_zero("amount_requested").alias("_amount"))
    test = materialize(test.filter(F.col("label").isNotNull()).join(amounts, "claim_ref"), spark, "v1_test")
    models = {"boosted": L.boosted(SEED), "forest": L.forest(SEED),
              "logistic": LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=50)}
    rows = None
    for name, est in models.items():
        model = _vector_pipeline(features, est).fit(L.with_label(train))
        scored = L.positive_score(model.transform(test)).select(
            "claim_ref", "label", F.col("_amount").alias("amount"), "score")
        scored = materialize(scored, spark, f"v1_{name}")
        pick = T.best_thresholds_gain(scored).select("low", "high", "net_gain", F.col("automation").alias(
            "automation_rate"))
        auc = E.roc_auc(scored, by=()).select("auc")
        row = pick.crossJoin(auc).select(F.lit(name).alias("model"), "auc", "low", "high", "net_gain",
                                         "automation_rate")
        rows = row if rows is None else rows.unionByName(row)
    rows = materialize(rows, spark, "v1_rows")
    best = rows.orderBy(F.col("net_gain").desc(), "model").limit(1).select("model", F.lit(True).alias("winner"))
    return rows.join(best, "model", "left").select(
        "model", "auc", "low", "high", "net_gain", "automation_rate",
        F.coalesce("winner", F.lit(False)).alias("winner")).orderBy("model")


def auto_feature_frames(spark: SparkSession, root: str):
    hist = history_claims(spark, root).filter(F.col("justified").isNotNull())
    test = current_claims(spark, root).filter(F.col("justified").isNotNull())
    auto = AutoFeatures.fit(hist, exclude=NOT_FEATURES)
    keep = ("claim_ref", F.col("justified").cast("int").alias("label"))
    return auto, auto.transform(hist, keep), auto.transform(test, keep)


def auto_features(spark: SparkSession, root: str) -> DataFrame:
    """Type-driven features fitted on the training year, applied to the test year."""
    auto, _, test = auto_feature_frames(spark, root)
    return test.drop("label")


def dashboard_run(spark: SparkSession, root: str) -> DataFrame:
    """Type-driven features, a boosted model, automation-first thresholds and the KPI scorecard.

    The error lists (FP and FN by score) are written next to the run; the
    returned table is the scorecard with the chosen thresholds.
    """
    out = work_path(spark, "dashboard", fresh=True)
    auto, train, test = auto_feature_frames(spark, root)
    train = materialize(train, spark, "dash_train")
    feats = auto.features
    pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"),
                            L.boosted(SEED)])
    model = pipe.fit(L.with_label(train))
    amounts = current_claims(spark, root).select("claim_ref", amount_or_zero("amount_requested").alias("amount"))
    scored = materialize(L.positive_score(model.transform(test)).select("claim_ref", "label", "score").join(
        amounts, "claim_ref"), spark, "dash_scored")
    pick = T.best_thresholds_automation(scored).first()
    low, high = float(pick["low"]), float(pick["high"])
    decided = D.three_zone(scored, "score", low, high)
    E.error_rows(scored.withColumn("prediction", D.cut("score"))).write.mode("overwrite").parquet(f"{out}/errors")
    auto_rows = decided.filter(F.col("decision") != D.REVIEW)
    d = F.col("decision")
    y = F.col("label")
    agg = auto_rows.agg(
        F.count(F.lit(1)).alias("_n"), F.count_if((d == D.APPROVE) & (y == 1)).alias("_tp"),
        F.count_if((d == D.REJECT) & (y == 0)).alias("_tn"), F.count_if((d == D.APPROVE) & (y == 0)).alias("_fp"),
        F.count_if((d == D.REJECT) & (y == 1)).alias("_fn"))
    p1, r1 = ratio("_tp", F.col("_tp") + F.col("_fp")), ratio("_tp", F.col("_tp") + F.col("_fn"))
    p0, r0 = ratio("_tn", F.col("_tn") + F.col("_fn")), ratio("_tn", F.col("_tn") + F.col("_fp"))
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    n1, n0 = F.col("_tp") + F.col("_fn"), F.col("_tn") + F.col("_fp")
    values = agg.select(ratio(F.col("_tp") + F.col("_tn"), "_n").alias("accuracy"),
                        ratio(f1_1 * n1 + f1_0 * n0, "_n").alias("weighted_f1"), p0.alias("reject_precision"),
                        p1.alias("approve_precision"), r0.alias("reject_recall"), r1.alias("approve_recall"))
    values = values.crossJoin(E.roc_auc(scored, by=()).select("auc"))
    card = E.kpi_scorecard(values, KPI_TARGETS)
    return card.select("kpi", "value", "target", "status", F.lit(low).alias("low"), F.lit(high).alias("high"))


def research_validation_run(spark: SparkSession, root: str, trials: int = TRIALS) -> DataFrame:
    """Feature screen, tuned and calibrated boosted model, both-year evaluation, family spread, drift and a verdict.

    The model learns from the measures that the screen selects and from all categories, which
    it does not screen.  Returns one row per finding: section, name, value and a text note.
    """
    measures = list(L.MODEL_MEASURES)
    hist = history_with_folds(spark, root)
    imp = S.select_features(S.stand_in_importances(hist, measures, "label"))
    selected = {r["feature"] for r in imp.filter("selected").collect()}
    kept = [m for m in measures if m in selected]
    settings = best_settings(tune(spark, root, trials, measures=kept))
    test = labelled_test(spark, root).withColumn("period", F.lit("test"))
    both = hist.drop("fold").withColumn("period", F.lit("train")).unionByName(test)
    cal = calibrated_scores(hist, both, measures=kept, settings=settings).select("period", "claim_ref", "label", "amount", "family", "raw_score",
                                                "calibrated").withColumn("prediction", D.cut("calibrated"))
    cal = materialize(cal, spark, "research_cal")
    before = _metrics_row(cal.filter(F.col("period") == "train"))
    after = _metrics_row(cal.filter(F.col("period") == "test"))
    cal = cal.filter(F.col("period") == "test")
    verdict = E.compare_periods(before, after)
    fam = E.group_metrics(cal, "family")
    spread = E.group_summary(fam, "family")
    auc = E.roc_auc(cal, score="calibrated", by=()).select("auc")
    brier = cal.agg(F.avg((F.col("calibrated") - F.col("label")) ** 2).alias("brier"))
    drift = R.drift_verdict(spark, root).filter(F.col("kind") == "all")
    rows = [
        spark.createDataFrame([("selection", "features_selected", float(len(kept)), None),
                               *[("tuning", name, float(value), None) for name, value in settings.items()]],
                              "section string, name string, value double, note string"),
        auc.select(F.lit("test").alias("section"), F.lit("auc").alias("name"), F.col("auc").alias("value"),
                   F.lit(None).cast("string").alias("note")),
        brier.select(F.lit("test").alias("section"), F.lit("brier").alias("name"), F.col("brier").alias("value"),
                     F.lit(None).cast("string").alias("note")),
        verdict.select(F.lit("validation").alias("section"), "metric", F.col("after").alias("value"), "verdict")
        .withColumnRenamed("metric", "name").withColumnRenamed("verdict", "note"),
        spread.select(F.lit("families").alias("section"), F.lit("f1_std").alias("name"),
                      F.col("f1_std").cast("double").alias("value"), F.col("worst").alias("note")),
        drift.select(F.lit("drift").alias("section"), F.lit("drifted_features").alias("name"),
                     F.col("drifted").cast("double").alias("value"), F.col("status").alias("note")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
