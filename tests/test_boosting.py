"""Boosted trees against Spark's own on small made-up rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from claimflow.operators import learn as L
from claimflow.operators.boosting import CrossValidation
from claimflow.operators.histograms import read_blocks


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        a, b, kind = int(rng.integers(0, 20)), int(rng.integers(0, 9)), "pqrst"[int(rng.integers(0, 5))]
        chance = 0.15 + 0.5 * (a > 11) + 0.3 * (kind in "qt") * (b > 3)
        rows.append((float(a), float(b), kind, float(rng.random() < chance), float(1 + i % 3)))
    data = spark.createDataFrame(rows, "a double, b double, kind string, label_d double, weight double")
    prepared = Pipeline(stages=L.feature_stages(("a", "b"), ("kind",))).fit(data).transform(data)
    return prepared.select("features", "label_d", "weight").cache()


def chances(model, rows):
    return np.array([r.probability[1] for r in model.transform(rows).select("probability").collect()])


@pytest.mark.parametrize("weight", [None, "weight"])
def test_trees_equal_those_of_spark(vectors, weight, tmp_path):
    settings = {"featuresCol": "features", "labelCol": "label_d", "maxIter": 6, "maxDepth": 3, "stepSize": 0.3, "maxBins": 64, "seed": 1}
    if weight:
        settings["weightCol"] = weight
    ours, spark_own = L.BoostedTrees(**settings).fit(vectors), GBTClassifier(**settings).fit(vectors)
    assert np.allclose(chances(ours, vectors), chances(spark_own, vectors), atol=1e-4)
    assert np.allclose(ours.featureImportances.toArray(), spark_own.featureImportances.toArray(), atol=1e-3)
    ours.save(f"{tmp_path}/model")
    assert np.array_equal(chances(GBTClassificationModel.load(f"{tmp_path}/model"), vectors), chances(ours, vectors))


def test_joint_training_takes_a_job_per_level_and_gives_the_same_models(spark, vectors):
    trees = L.boosted(1)
    maps = [{trees.maxIter: n, trees.maxDepth: d, trees.stepSize: 0.2} for n, d in ((3, 2), (5, 2), (5, 3), (22, 1))]
    spark.sparkContext.setJobGroup("joint", "joint training")
    try:
        joint = dict(trees.fitMultiple(vectors, maps))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("joint"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 5 + 5 * 3 + 17
    assert [m.getNumTrees for m in joint.values()] == [3, 5, 5, 22]
    for at, settings in enumerate(maps):
        assert np.allclose(chances(joint[at], vectors), chances(trees.fit(vectors, settings), vectors), atol=1e-6)


def test_missing_labels_and_no_rows_are_errors(vectors):
    with pytest.raises(Exception, match="no rows"):
        L.boosted().fit(vectors.where("false"))
    with pytest.raises(Exception, match="must not be missing"):
        L.boosted().fit(vectors.withColumn("label_d", F.lit(None).cast("double")))


def test_folds_are_validated_together_as_one_by_one(spark, vectors):
    rows = vectors.withColumn("fold", (F.xxhash64("features", "weight") % 3 + 3) % 3).cache()
    trees = L.boosted(1, weight="weight", subsamplingRate=1.0)
    maps = [{trees.maxIter: n, trees.maxDepth: d} for n, d in ((3, 2), (6, 2), (4, 3))]
    spark.sparkContext.setJobGroup("folds", "joint validation")
    try:
        search = CrossValidation(rows, trees, maps, 3)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("folds"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 5 + 4 * 3 + 2 * 2 + 3  # a job per level and per number of trees, whatever the folds
    f1 = MulticlassClassificationEvaluator(labelCol="label_d", metricName="fMeasureByLabel", metricLabel=1.0)
    for setting, params in enumerate(maps):
        for fold, model in enumerate(search.models(setting)):
            seen, unseen = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
            assert np.allclose(chances(model, unseen), chances(trees.fit(seen, params), unseen), atol=1e-6)
            assert search.f1[setting, fold] == pytest.approx(f1.evaluate(model.transform(unseen)))
    assert search.means[search.best] == max(search.means)


def test_a_model_that_still_gains_is_not_trained_anew(spark, vectors):
    trees = L.boosted(1, maxDepth=1, stepSize=0.02, subsamplingRate=1.0)
    spark.sparkContext.setJobGroup("stopping", "early stopping")
    try:
        model, losses = L.fit_until_no_gain(trees, vectors, vectors, patience=3, limit=20)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("stopping"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.getNumTrees == len(losses) == 20
    assert jobs <= 5 + 20 + 2 * 2  # a job per tree of one level, and a few for the losses of every ten trees


def test_winners_of_joint_searches_equal_models_fitted_alone(vectors):
    rows = vectors.withColumn("fold", (F.xxhash64("features", "weight") % 3 + 3) % 3).cache()
    trees = L.boosted(1, subsamplingRate=1.0)
    maps = [{trees.maxIter: n, trees.maxDepth: d} for n, d in ((2, 1), (3, 2), (2, 3))]
    search = CrossValidation(rows, trees, maps, 3, searches=["flat", "flat", "deep"])
    assert search.winners == {"flat": int(search.means[1] > search.means[0]), "deep": 2}
    for name, at in search.winners.items():
        assert np.allclose(chances(search.fitted[name], rows), chances(trees.fit(rows, maps[at]), rows), atol=1e-6)


def test_models_of_all_folds_are_trained_together(spark, vectors):
    """Each fold's model equals one that never saw the fold."""
    rows = vectors.select("features", F.col("label_d").cast("int").alias("label"), (F.xxhash64("features", "weight") % 3 + 3).alias("fold"))
    rows = rows.withColumn("fold", F.col("fold") % 3).cache()
    trees = L.boosted(1, maxIter=4, maxDepth=2, subsamplingRate=1.0)
    spark.sparkContext.setJobGroup("models", "models of folds")
    try:
        models = L.fold_models(Pipeline(stages=[trees]), rows, 3)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("models"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 5 + 4 * 2 + 2  # a job per level, whatever the number of folds
    for fold, model in enumerate(models):
        alone = trees.fit(L.with_label(rows.where(F.col("fold") != fold)))
        assert np.allclose(chances(model, rows), chances(alone, rows), atol=1e-6)


def test_small_batches_become_large_blocks():
    batch = pa.RecordBatch.from_pydict({"x": [[1.0, 2.0]] * 9000, "y": [1.0] * 9000, "w": [1.0] * 9000, "fold": [0.0] * 9000})
    blocks = [len(block.column(1)[0].as_py()) // 8 for block in read_blocks(iter([batch] * 10))]
    assert blocks == [54_000, 36_000]
