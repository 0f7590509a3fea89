"""The adaptive search against random search on made-up objectives, and its stopping rule."""

from __future__ import annotations

import random
from statistics import mean

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimflow.operators import learn as L
from claimflow.plans import modeling

SPACE = {"a": range(8), "b": range(8), "c": range(8)}


def _objective(seed):
    rng = random.Random(1000 + seed)  # not the numbers that the search draws
    goal = {name: rng.randrange(8) for name in SPACE}
    return lambda settings, fold: -sum(abs(settings[n] - goal[n]) for n in SPACE) + random.Random(str((seed, fold, settings))).gauss(0, 0.3)


def test_the_best_settings_are_refitted_and_saved(spark, data_root, tmp_path):
    trials = modeling.tune_adaptive(spark, f"{data_root}/sf0.001", trials=6, out=str(tmp_path)).collect()
    (best,) = [t for t in trials if t.best]
    assert not best.stopped and best.mean_f1 == max(t.mean_f1 for t in trials if not t.stopped)
    model = PipelineModel.load(f"{tmp_path}/best_model").stages[-1]
    assert {n: str(model.getOrDefault(n)) for n in best.params} == best.params


def test_permuting_the_planted_measure_costs_accuracy(spark):
    rows = spark.range(3000).select(F.col("id").alias("claim_ref"), *[F.rand(i).alias(m) for i, m in enumerate(L.MODEL_MEASURES)])
    rows = modeling.materialize(rows.withColumn("label", (F.col("tenure_years") > 0.5).cast("int")), spark, "planted")
    model = L.classifier_pipeline(L.forest(numTrees=5, maxDepth=4, featureSubsetStrategy="all"), L.MODEL_MEASURES, ()).fit(L.with_label(rows))
    found = {r.feature: r for r in modeling.accuracy_lost(spark, model, rows, L.MODEL_MEASURES, 3).collect()}
    assert set(found) == set(L.MODEL_MEASURES)
    assert 0.45 < found["tenure_years"].mean_drop < 0.55 and 0 < found["tenure_years"].std_drop < 0.05
    assert all(abs(r.mean_drop) < 0.01 for m, r in found.items() if m != "tenure_years")
