"""Model training on small tables built here and the quality of the trained models on real exports.

The claims of the first test are made up.
"""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from claimflow.operators import learn as L
from claimflow.operators.ordered import sorted_rank
from claimflow.plans import modeling
from claimflow.session import materialize

EXPORTS = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("learner, size", [(L.boosted, {"maxIter": 3}), (L.forest, {"numTrees": 9})])
def test_categories_may_have_hundreds_of_values(spark, learner, size):
    n = F.col("id")
    claims = spark.range(2000).select(
        n.alias("claim_ref"), *[(n % 7).cast("double").alias(m) for m in L.MODEL_MEASURES],
        F.format_string("family %03d", n % 500).alias("family"), F.lit("one").alias("category"),
        (n % 2).cast("int").alias("label"))  # neighbours in the alphabet differ
    _, scored = L.fit_score(L.classifier_pipeline(learner(**size)), claims, claims)
    assert scored.where((F.col("score") > 0.5) != (F.col("label") == 1)).count() < 0.02 * 2000  # a tree's sample may lack a family


def test_early_stopped_model_scores_the_next_year(spark, tmp_path):
    trees = modeling.train_early_stopped(spark, EXPORTS, str(tmp_path)).orderBy("tree").collect()
    losses = [t.valid_loss for t in trees]
    best = losses.index(min(losses)) + 1
    assert [t.tree for t in trees] == list(range(1, len(trees) + 1)) and len(trees) <= best + 50
    assert [t.kept for t in trees] == [t.tree <= best for t in trees]
    assert PipelineModel.load(f"{tmp_path}/model").stages[-1].getNumTrees == best
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores) >= 0.6


def test_ranks_are_whole_without_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).select("id", (F.col("id") % 3).alias("score"), F.lit("a").alias("type"))
        ranks = sorted_rank(rows, "type", [F.col("score").desc(), F.col("id").asc()])
        assert ranks.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (200_000, 1, 200_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _test_labels(spark):
    return modeling.labelled_test(spark, EXPORTS).select("claim_ref", "label")


@pytest.mark.parametrize("train", [modeling.train_boosted, modeling.train_forest])
def test_models_rank_the_next_year(spark, train):
    scored = train(spark, EXPORTS).select("claim_ref", "score").join(_test_labels(spark), "claim_ref")
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) >= 0.6


@pytest.mark.parametrize("calibrate", [modeling.calibrate, modeling.calibrate_sigmoid])
def test_calibration_keeps_the_brier_score(spark, calibrate, tmp_path):
    scores = calibrate(spark, EXPORTS, str(tmp_path)).join(_test_labels(spark), "claim_ref")
    raw, calibrated, low, high = scores.agg(
        F.avg((F.col("raw_score") - F.col("label")) ** 2), F.avg((F.col("calibrated") - F.col("label")) ** 2),
        F.min(F.least("raw_score", "calibrated")), F.max(F.greatest("raw_score", "calibrated"))).first()
    assert calibrated <= 1.05 * raw and 0 <= low <= high <= 1
    report = {r.scores: r.brier for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    assert report == pytest.approx({"raw": raw, "calibrated": calibrated})


def test_research_run_trains_on_selected_features_with_tuned_settings(spark, data_root, monkeypatch):
    from claimflow.plans import presets
    used = {}

    def scores(*args, **kw):
        used.update(kw)
        return calibrated(*args, **kw)

    calibrated = presets.calibrated_scores
    monkeypatch.setattr(presets, "calibrated_scores", scores)
    rows = presets.research_validation_run(spark, f"{data_root}/sf0.001", trials=2).collect()
    assert len(used["measures"]) == next(r.value for r in rows if r.name == "features_selected")
    assert {r.name: r.value for r in rows if r.section == "tuning"} == used["settings"] != {}
