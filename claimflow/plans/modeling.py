"""Model jobs: splits, training, cross-validation, tuning, calibration, importances and bundles.

Training data is written once below the checkpoint folder before any
iterative work, so every fold and trial reads a stored table rather than
re-running the export de-duplication.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import evaluation as E
from claimflow.operators import learn as L
from claimflow.operators.boosting import BinnedRows, CrossValidation
from claimflow.operators.ordered import hash_rank
from claimflow.operators.search import adaptive_search, best_trial
from claimflow.plans.sql_parts import latest_sql
from claimflow.session import materialize, work_path
from claimflow.sources.bundles import Bundle
from claimflow.sources.tables import current_claims, history_claims

SEED = 42
FOLDS = 5
# Candidate values of the boosted-tree search: trees, depth, learning rate and row sampling.
BOOSTED_SPACE = {"maxIter": (10, 20, 30), "maxDepth": (2, 3, 4, 5), "stepSize": (0.05, 0.1, 0.2),
                 "subsamplingRate": (0.7, 0.85, 1.0)}
TRIALS = 20


def labelled_history(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of the labelled training-year claims."""
    return L.model_input(history_claims(spark, root)).filter(F.col("label").isNotNull())


def labelled_test(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of the labelled test-year claims."""
    return L.model_input(current_claims(spark, root)).filter(F.col("label").isNotNull())


def history_with_folds(spark: SparkSession, root: str) -> DataFrame:
    """Labelled history with its stratified fold, written once for the passes that follow."""
    return materialize(L.stratified_folds(labelled_history(spark, root), seed=SEED), spark, "folds")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled history claims split 80/20 within each class."""
    return L.stratified_split(labelled_history(spark, root).select("claim_ref", "label"), seed=SEED).select(
        "claim_ref", "label", "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Labelled history claims in five class-balanced folds."""
    return L.stratified_folds(labelled_history(spark, root).select("claim_ref", "label"), seed=SEED).select(
        "claim_ref", "label", "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per claim weight that balances the two classes."""
    return L.class_weights(labelled_history(spark, root).select("claim_ref", "label")).select(
        "claim_ref", "label", "weight")


def _train_test(spark: SparkSession, root: str, estimator) -> DataFrame:
    train = materialize(labelled_history(spark, root), spark, "train")
    _, scored = L.fit_score(L.classifier_pipeline(estimator), train, labelled_test(spark, root))
    return scored.select("claim_ref", "label", "score")


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees fitted on labelled history, scoring the labelled test year."""
    return _train_test(spark, root, L.boosted(SEED))


def train_early_stopped(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Log loss on a held-out 15% of history after every tree, and which trees are kept.

    The model weighs positives by negatives over positives and stops by itself.  It is saved
    below ``out`` with the scores that its kept trees give the test year.
    """
    out = out or work_path(spark, "early_stopped", fresh=True)
    data = materialize(L.stratified_split(labelled_history(spark, root), holdout=0.15, seed=SEED), spark, "early_stopped")
    train, held_out = (L.with_label(data.filter(F.col("split") == part)) for part in ("train", "holdout"))
    prepared = Pipeline(stages=L.feature_stages()).fit(train)
    estimator = L.boosted(SEED, weight="weight", maxBins=L.bins_for(prepared, L.BOOSTED_DEFAULTS["maxBins"]))
    weighed = materialize(prepared.transform(L.class_weights(train)).select("features", "label_d", "weight"), spark, "early_stopped_train")
    trees, losses = L.fit_until_no_gain(estimator, weighed, prepared.transform(held_out.withColumn("weight", F.lit(1.0))))
    model = PipelineModel([*prepared.stages, trees])
    model.write().overwrite().save(f"{out}/model")
    L.positive_score(model.transform(labelled_test(spark, root))).select("claim_ref", "label", "score").write.parquet(f"{out}/scores")
    rows = [(n, loss, n <= trees.getNumTrees) for n, loss in enumerate(losses, 1)]
    return spark.createDataFrame(rows, "tree int, valid_loss double, kept boolean")


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """A random forest fitted on labelled history, scoring the labelled test year."""
    return _train_test(spark, root, L.forest(SEED))


def out_of_fold_scores(data: DataFrame, estimator_factory, folds: int = FOLDS, estimator_pipeline=None) -> DataFrame:
    """Score each fold with boosted trees fitted on the other folds; all folds are trained together.

    ``estimator_pipeline`` wraps the estimator in its feature stages (the
    default claim pipeline when not given).
    """
    wrap = estimator_pipeline or L.classifier_pipeline
    models = L.fold_models(wrap(estimator_factory()), data, folds)
    parts = [L.positive_score(model.transform(data.filter(F.col("fold") == k))).select("claim_ref", "fold", "label", "score")
             for k, model in enumerate(models)]
    return reduce(DataFrame.unionByName, parts)


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold accuracy, precision, recall, F1 and AUC of boosted trees, with their mean row (fold -1)."""
    data = history_with_folds(spark, root)
    scored = materialize(out_of_fold_scores(data, lambda: L.boosted(SEED)), spark, "oof")
    metrics = L.confusion_summary(scored, ["fold"]).join(E.roc_auc(scored, by="fold").select("fold", "auc"), "fold")
    per_fold = metrics.select(F.col("fold").cast("int"), "accuracy", "precision", "recall", "f1", "auc",
                              F.lit(None).cast("double").alias("f1_std2"), F.lit(None).cast("double").alias("auc_std2"))
    mean = per_fold.agg(
        *[F.avg(c).alias(c) for c in ("accuracy", "precision", "recall", "f1", "auc")],
        (2 * F.stddev_pop("f1")).alias("f1_std2"), (2 * F.stddev_pop("auc")).alias("auc_std2"),
    ).select(F.lit(-1).alias("fold"), "accuracy", "precision", "recall", "f1", "auc", "f1_std2", "auc_std2")
    return per_fold.unionByName(mean).orderBy("fold")


def tune(spark: SparkSession, root: str, trials: int = TRIALS, out: str | None = None,
         measures=L.MODEL_MEASURES) -> DataFrame:
    """Seeded random search of boosted-tree settings by mean cross-validated F1; the best is refit and saved.

    The label-free feature stages (category indexes, median fills) are fitted
    once on the training year and the assembled vectors written; the search
    then cross-validates only the trees, for all settings and stratified
    folds together.  The trial table and the refit pipeline are written below
    ``out``.
    """
    out = out or work_path(spark, "tuning", fresh=True)
    data = L.with_label(history_with_folds(spark, root))
    prep = Pipeline(stages=L.feature_stages(measures)).fit(data)
    vectors = materialize(prep.transform(data).select("features", "label_d", "fold"), spark, "tune_vectors")
    est = L.boosted(SEED, maxBins=L.bins_for(prep, L.BOOSTED_DEFAULTS["maxBins"]))
    settings = L.random_settings(BOOSTED_SPACE, trials, SEED)
    grid = []
    for s in settings:
        pm = ParamGridBuilder()
        for name, value in s.items():
            pm = pm.addGrid(est.getParam(name), [value])
        grid.extend(pm.build())
    search = CrossValidation(vectors, est, grid, FOLDS, searches=["trees"] * len(grid))
    rows = [(i, {k: str(v) for k, v in settings[i].items()}, search.means[i], i == search.best)
            for i in range(len(settings))]
    history = spark.createDataFrame(rows, "trial int, params map<string,string>, mean_f1 double, best boolean")
    history.write.mode("overwrite").parquet(f"{out}/trials")
    PipelineModel(stages=[*prep.stages, search.fitted["trees"]]).write().overwrite().save(f"{out}/best_model")
    return spark.read.parquet(f"{out}/trials").orderBy("trial")


def tune_adaptive(spark: SparkSession, root: str, trials: int = TRIALS, out: str | None = None) -> DataFrame:
    """Search of class-weighted boosted trees that learns from earlier trials and stops poor ones early.

    The trial table and the best settings' model, fitted on all labelled history, are written below ``out``.
    """
    out = out or work_path(spark, "adaptive_tuning", fresh=True)
    data = L.with_label(L.class_weights(history_with_folds(spark, root)))
    prepared = Pipeline(stages=L.feature_stages()).fit(data)
    vectors = materialize(prepared.transform(data).select("features", "label_d", "weight", "fold"), spark, "tune_vectors")
    trees = L.boosted(SEED, weight="weight", maxBins=L.bins_for(prepared, L.BOOSTED_DEFAULTS["maxBins"]))
    known = {}

    def with_settings(settings: dict):
        return trees.copy({trees.getParam(name): value for name, value in settings.items()})

    with BinnedRows(vectors, trees, "fold") as rows:
        def train(pairs: list[tuple[dict, int]]) -> None:
            _, f1 = rows.grow([with_settings(settings) for settings, _ in pairs], [fold for _, fold in pairs])
            known.update({(*settings.values(), fold): value for (settings, fold), value in zip(pairs, f1)})

        done = adaptive_search(BOOSTED_SPACE, lambda settings, fold: known[*settings.values(), fold], trials, FOLDS, SEED, ahead=train)
    best = best_trial(done)
    PipelineModel(stages=[*prepared.stages, with_settings(done[best].settings).fit(vectors)]).write().overwrite().save(f"{out}/best_model")
    rows = [(at, {k: str(v) for k, v in t.settings.items()}, t.folds, t.score, t.stopped, at == best) for at, t in enumerate(done)]
    spark.createDataFrame(rows, "trial int, params map<string,string>, fold_f1 array<double>, mean_f1 double, stopped boolean, best boolean").write.parquet(f"{out}/trials")
    return spark.read.parquet(f"{out}/trials").orderBy("trial")


def best_settings(trials: DataFrame) -> dict:
    """The settings of the best row of a trial table of ``tune``."""
    best = trials.filter("best").first()["params"]
    return {name: next(v for v in BOOSTED_SPACE[name] if str(v) == value) for name, value in best.items()}


def calibrated_scores(data: DataFrame, test: DataFrame, folds: int = FOLDS, measures=L.MODEL_MEASURES,
                      settings: dict | None = None) -> DataFrame:
    """Raw and isotonic-calibrated test scores averaged over one (model, calibrator) pair per fold.

    Pair ``k`` fits the model on the other folds and a non-decreasing
    calibrator on fold ``k``.  All pairs are applied to the test rows in one
    chained plan, with no joins.
    """
    models = L.fold_models(L.classifier_pipeline(L.boosted(SEED, **(settings or {})), measures), data, folds)

    def calibrator(k):
        held = L.positive_score(models[k].transform(data.filter(F.col("fold") == k)))
        return IsotonicRegression(featuresCol="score", labelCol="label_d", predictionCol="calibrated",
                                  isotonic=True).fit(L.with_label(held))
    with ThreadPoolExecutor(max_workers=4) as pool:
        calibrators = list(pool.map(calibrator, range(folds)))
    out = test
    for k, (model, iso) in enumerate(zip(models, calibrators)):
        scored = L.positive_score(model.transform(out), "score")
        out = iso.transform(scored).withColumnRenamed("score", f"_raw{k}").withColumnRenamed(
            "calibrated", f"_cal{k}")
    raw = sum(F.col(f"_raw{k}") for k in range(folds)) / folds
    cal = sum(F.col(f"_cal{k}") for k in range(folds)) / folds
    return out.withColumn("raw_score", raw).withColumn("calibrated", F.least(F.greatest(cal, F.lit(0.0)),
                                                                             F.lit(1.0)))


def _calibration_report(scored: DataFrame, path: str) -> None:
    """Writes Brier score and calibration error of the raw and the calibrated scores."""
    E.calibration_error(scored, "raw_score").withColumn("scores", F.lit("raw")).unionByName(
        E.calibration_error(scored, "calibrated").withColumn("scores", F.lit("calibrated"))).write.parquet(path)


def calibrate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test-year claims with the fold-averaged raw and isotonic-calibrated boosted scores.

    A report of the Brier score and calibration error, raw and calibrated, is written below ``out``.
    """
    out = out or work_path(spark, "isotonic", fresh=True)
    scored = calibrated_scores(history_with_folds(spark, root), labelled_test(spark, root))
    scored = materialize(scored.select("claim_ref", "label", "raw_score", "calibrated"), spark, "isotonic")
    _calibration_report(scored, f"{out}/report")
    return scored.select("claim_ref", "raw_score", "calibrated")


def _margin(score: str) -> Column:
    """The log-odds of a score, finite for scores of 0 and 1 too."""
    p = F.least(F.greatest(F.col(score), F.lit(1e-12)), F.lit(1 - 1e-12))
    return F.log(p / (1 - p))


def calibrate_sigmoid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test-year claims with the fold-averaged raw and sigmoid-calibrated boosted scores.

    Each fold's model learns from the other folds, and a curve
    ``1 / (1 + exp(-(a m + b)))`` over its margin ``m`` is fitted to the fold itself.
    It has two parameters, so it suits histories too small for isotonic steps.  The
    curves and a report of the Brier score and calibration error, raw and
    calibrated, are written below ``out``.
    """
    out = out or work_path(spark, "sigmoid", fresh=True)
    data = history_with_folds(spark, root)
    models = L.fold_models(L.classifier_pipeline(L.boosted(SEED)), data, FOLDS)

    def curve(k: int) -> tuple:
        held = L.positive_score(models[k].transform(data.filter(F.col("fold") == k)))
        margins = L.with_label(held).select("label_d", array_to_vector(F.array(_margin("score"))).alias("margin"))
        fit = LogisticRegression(featuresCol="margin", labelCol="label_d").fit(margins)
        return models[k], float(fit.coefficients[0]), float(fit.intercept)

    with ThreadPoolExecutor(max_workers=4) as pool:
        curves = list(pool.map(curve, range(FOLDS)))
    spark.createDataFrame([(k, a, b) for k, (_, a, b) in enumerate(curves)], "fold int, a double, b double").write.parquet(f"{out}/curves")
    scored = labelled_test(spark, root)
    for k, (model, a, b) in enumerate(curves):
        scored = L.positive_score(model.transform(scored), f"_raw{k}").withColumn(
            f"_cal{k}", 1 / (1 + F.exp(-(a * _margin(f"_raw{k}") + b))))
    means = {name: sum(F.col(f"{part}{k}") for k in range(FOLDS)) / FOLDS for name, part in (("raw_score", "_raw"), ("calibrated", "_cal"))}
    scored = materialize(scored.select("claim_ref", "label", *[m.alias(n) for n, m in means.items()]), spark, "sigmoid")
    _calibration_report(scored, f"{out}/report")
    return scored.select("claim_ref", "raw_score", "calibrated")


def native_importance(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of a 100-tree, depth-10 forest fitted on labelled history."""
    train = materialize(labelled_history(spark, root), spark, "train")
    model = L.classifier_pipeline(L.forest(SEED, numTrees=100, maxDepth=10)).fit(L.with_label(train))
    imp = model.stages[-1].featureImportances.toArray().tolist()
    names = L.feature_names()
    rows = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def accuracy_lost(spark: SparkSession, model: PipelineModel, rows: DataFrame, measures, repeats: int) -> DataFrame:
    """Mean and deviation of the accuracy that ``model`` loses when one measure is permuted across all rows.

    Rows are numbered once in random order.  In each repeat row ``i`` takes the values of row
    ``a i + b`` modulo the number of rows, with ``a`` free of common factors with it, so that
    every row lends its values once.  Only the numbered rows are written, however many repeats.
    """
    numbered = materialize(hash_rank(rows, "claim_ref", seed=SEED).select("rank", "label", *measures), spark, "numbered")
    n, rng = numbered.count(), random.Random(SEED)
    steps = [a for a in (rng.randrange(1, n + 1) for _ in range(100 * repeats)) if math.gcd(a, n) == 1][:repeats]
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    scores = model.transform(numbered).agg(right.alias("accuracy")).select(F.lit(-1).alias("repeat"), F.lit("none").alias("permuted"), "accuracy")
    for repeat, step in enumerate(steps):
        lent = numbered.select((F.pmod(F.col("rank") * step + rng.randrange(n), F.lit(n)) + 1).alias("rank"), F.struct(*measures).alias("lent"))
        variants = [F.struct(F.lit(m).alias("permuted"), *[(F.col(f"lent.{c}") if c == m else F.col(c)).alias(c) for c in measures]) for m in measures]
        mixed = numbered.join(lent, "rank").select("label", F.explode(F.array(*variants)).alias("row")).select("label", "row.*")
        scores = scores.unionByName(model.transform(mixed).groupBy("permuted").agg(right.alias("accuracy")).withColumn("repeat", F.lit(repeat)))
    scores = materialize(scores, spark, "permuted_accuracy")
    whole = scores.filter("repeat = -1").first()["accuracy"]
    drop = F.lit(whole) - F.col("accuracy")
    return scores.filter("repeat >= 0").groupBy(F.col("permuted").alias("feature")).agg(
        F.avg(drop).alias("mean_drop"), F.stddev_pop(drop).alias("std_drop")).orderBy("feature")


def permutation_importance(spark: SparkSession, root: str, repeats: int = 10) -> DataFrame:
    """Accuracy that a forest loses when each measure is permuted across all labelled history claims."""
    measures = list(L.MODEL_MEASURES)
    rows = materialize(labelled_history(spark, root).select("claim_ref", "label", *measures), spark, "permutation")
    model = L.classifier_pipeline(L.forest(SEED, numTrees=50, maxDepth=8), measures, ()).fit(L.with_label(rows))
    return accuracy_lost(spark, model, rows, measures, repeats)


def fit_bundle(spark: SparkSession, root: str, path: str, name: str = "boosted",
               thresholds: tuple[float, float] = (0.3, 0.7)) -> Bundle:
    """Fit the feature pipeline and boosted trees on labelled history and save them as a bundle."""
    train = materialize(labelled_history(spark, root), spark, "train")
    model = L.classifier_pipeline(L.boosted(SEED)).fit(L.with_label(train))
    bundle = Bundle({name: model}, {name: thresholds}, name,
                    {"trained_on": "claims_history", "features": L.feature_names(), "seed": SEED})
    bundle.save(spark, path)
    return bundle


def model_bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the test year before saving a bundle and after loading it back (by name and as best)."""
    path = work_path(spark, "bundles", "roundtrip", fresh=True)
    bundle = fit_bundle(spark, root, path)
    test = materialize(labelled_test(spark, root).drop("label"), spark, "roundtrip_test")
    before = L.positive_score(bundle.model("boosted").transform(test), "score_before")
    by_name = Bundle.load(spark, path, "boosted").model("boosted")
    as_best = Bundle.load(spark, path, "best").model("best")
    after = L.positive_score(by_name.transform(test), "score_after").select("claim_ref", "score_after")
    best = L.positive_score(as_best.transform(test), "_best").select("claim_ref", "_best")
    out = before.select("claim_ref", "score_before").join(after, "claim_ref").join(best, "claim_ref")
    return out.select("claim_ref", "score_before",
                      F.when(F.col("score_after") == F.col("_best"), F.col("score_after")).alias("score_after"))



# Reference SQL (DuckDB, tables as views): class-balancing weights of labelled history claims.
CLASS_WEIGHTS_SQL = f"""
WITH h AS (SELECT claim_ref, CAST(justified AS INTEGER) AS label FROM {latest_sql('claims_history')}
           WHERE justified IS NOT NULL),
w AS (SELECT CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN NULL
                  ELSE count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS w FROM h)
SELECT claim_ref, label, CASE WHEN label = 1 THEN w ELSE 1.0 END AS weight FROM h CROSS JOIN w
"""


def shap_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute Shapley value of each feature of boosted trees, over all labelled history claims."""
    from pyspark.sql import Window

    from claimflow.operators.shap import mean_abs_shap, read_trees
    train = materialize(labelled_history(spark, root), spark, "shap_train")
    model = L.classifier_pipeline(L.boosted(SEED, maxIter=20, maxDepth=4)).fit(L.with_label(train))
    trees = read_trees(spark, model.stages[-1], work_path(spark, "shap", "model", fresh=True))
    features = PipelineModel(model.stages[:-1]).transform(train)
    out = mean_abs_shap(features, trees, L.feature_names())
    # one row per feature: a small table
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature")))
    return out.select("feature", "mean_abs_shap", rank.cast("int").alias("rank"), "rows", "additivity_error")
