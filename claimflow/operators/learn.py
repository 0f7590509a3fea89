"""Classifiers on claims with Spark ML: inputs, pipelines, splits, tuning and calibration.

A model is a ``pyspark.ml.Pipeline``: text categories are indexed (unseen
and missing values get their own index), missing measures take the training
median, and the assembled vector feeds a boosted-tree or random-forest
classifier.  The fitted ``PipelineModel`` carries every fitted statistic, so
it scores a batch or a stream with no further state.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassifier
from pyspark.ml.feature import Imputer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.money import amount_or_zero
from claimflow.functions.text import clean_text
from claimflow.operators.boosting import BinnedRows, BoostedTrees, CrossValidation
from claimflow.operators.ordered import hash_rank

# Measures fed to the models (the paid amount is never one: it is known only after the decision).
MODEL_MEASURES = ("amount", "revenue_cum", "tenure_years", "est_delay_days")
# Text categories fed to the models.
MODEL_CATEGORIES = ("family", "category")


def model_input(df: DataFrame, amount: str = "amount_requested", key: str = "claim_ref",
                label: str | None = "justified", categories: Sequence[str] = MODEL_CATEGORIES, carry: Sequence[str] = ()) -> DataFrame:
    """Model columns of a claims table: key, columns to ``carry``, label, measures as doubles and cleaned categories.

    ``amount`` names the money text column (``amount_requested`` in the
    exports, ``amount`` in the intake feed); unreadable text counts as 0.
    """
    cols = [F.col(key), *carry, amount_or_zero(amount).alias("amount")]
    cols += [F.col(c).cast("double").alias(c) for c in MODEL_MEASURES if c != "amount"]
    cols += [clean_text(c).alias(c) for c in categories]
    if label is not None:
        cols.append(F.col(label).cast("int").alias("label"))
    return df.select(*cols)


def feature_stages(measures: Sequence[str] = MODEL_MEASURES, categories: Sequence[str] = MODEL_CATEGORIES,
                   impute: Sequence[str] | None = None) -> list:
    """Indexers, a median imputer and the assembler; the feature order is measures then categories."""
    impute = [c for c in (impute if impute is not None else measures)]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
              for c in categories]
    if impute:
        stages.append(Imputer(inputCols=list(impute), outputCols=[f"{c}_imp" for c in impute], strategy="median"))
    inputs = [f"{c}_imp" if c in impute else c for c in measures] + [f"{c}_idx" for c in categories]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages


def feature_names(measures: Sequence[str] = MODEL_MEASURES, categories: Sequence[str] = MODEL_CATEGORIES) -> list[str]:
    return [*measures, *categories]


# Default settings of the boosted model.
BOOSTED_DEFAULTS = {"maxIter": 30, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 0.8, "maxBins": 64}
# Default settings of the forest.
FOREST_DEFAULTS = {"numTrees": 50, "maxDepth": 8, "maxBins": 64, "subsamplingRate": 1.0}


def boosted(seed: int = 42, weight: str | None = None, **params) -> BoostedTrees:
    p = {**BOOSTED_DEFAULTS, **params}
    est = BoostedTrees(featuresCol="features", labelCol="label_d", seed=seed, **p)
    if weight:
        est.setWeightCol(weight)
    return est


def forest(seed: int = 42, weight: str | None = None, **params) -> RandomForestClassifier:
    p = {**FOREST_DEFAULTS, **params}
    est = RandomForestClassifier(featuresCol="features", labelCol="label_d", seed=seed, **p)
    if weight:
        est.setWeightCol(weight)
    return est


class ClaimClassifier(Pipeline):
    """A pipeline that ends in trees, which get a bin for every value of the widest category.

    Trees group the values of a category by their label rates instead of splitting them as
    ordered numbers, and need a bin for each.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        *features, trees = self.getStages()
        prepared = Pipeline(stages=features).fit(dataset)
        fitted = trees.copy({trees.maxBins: bins_for(prepared, trees.getMaxBins())}).fit(prepared.transform(dataset))
        return PipelineModel([*prepared.stages, fitted])


def bins_for(prepared: PipelineModel, least: int) -> int:
    """The ``maxBins`` that the categories of fitted feature stages need; one value more stands for unseen ones."""
    return max([least, *[len(s.labels) + 1 for s in prepared.stages if isinstance(s, StringIndexerModel)]])


def classifier_pipeline(estimator, measures=MODEL_MEASURES, categories=MODEL_CATEGORIES) -> Pipeline:
    return ClaimClassifier(stages=[*feature_stages(measures, categories), estimator])


def fit_until_no_gain(estimator: BoostedTrees, train: DataFrame, held_out: DataFrame, patience: int = 50,
                      limit: int = 400) -> tuple[GBTClassificationModel, list[float]]:
    """Boosted trees up to the one with the lowest log loss on ``held_out``, and the loss after every tree.

    Training ends after ``patience`` trees without a new minimum, or after ``limit`` trees.
    A weight column counts in both tables.
    """
    with BinnedRows(train, estimator) as rows:
        return rows.grow_until_no_gain(held_out, patience, limit)


def with_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Add the double label column the classifiers train on."""
    return df.withColumn("label_d", F.col(label).cast("double"))


def positive_score(df: DataFrame, out: str = "score") -> DataFrame:
    """The positive-class probability of a scored frame as ``out``; model columns dropped."""
    drop = [c for c in df.columns if c in ("features", "rawPrediction", "probability", "prediction")
            or c.endswith("_idx") or c.endswith("_imp")]
    return df.withColumn(out, vector_to_array("probability")[1]).drop(*drop)


def fit_score(pipeline: Pipeline, train: DataFrame, test: DataFrame) -> tuple[PipelineModel, DataFrame]:
    model = pipeline.fit(with_label(train))
    return model, positive_score(model.transform(test))


def fold_models(pipeline: Pipeline, data: DataFrame, folds: int) -> list[PipelineModel]:
    """For each ``fold`` of ``data`` a model whose boosted trees learn from the other folds; all are trained together.

    The feature stages of ``pipeline`` take no labels and are fitted once, on all rows.
    """
    *features, trees = pipeline.getStages()
    prepared = Pipeline(stages=features).fit(data)
    trees = trees.copy({trees.maxBins: bins_for(prepared, trees.getMaxBins())})
    vectors = prepared.transform(with_label(data)).select("features", "label_d", "fold")
    return [PipelineModel([*prepared.stages, model]) for model in CrossValidation(vectors, trees, [{}], folds).models(0)]


def stratified_split(df: DataFrame, label: str = "label", key: str = "claim_ref", holdout: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split``: exactly floor(holdout x n) claims of each class are 'holdout', the rest 'train'."""
    ranked = hash_rank(df, key, [label], seed)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(sizes, label)
    return out.withColumn("split", F.when(F.col("rank") <= F.floor(F.col("_n") * holdout), "holdout")
                          .otherwise("train")).drop("rank", "_n")


def stratified_folds(df: DataFrame, label: str = "label", key: str = "claim_ref", k: int = 5,
                     seed: int = 42, out: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1: within each class fold sizes differ by at most one."""
    ranked = hash_rank(df, key, [label], seed)
    return ranked.withColumn(out, ((F.col("rank") - 1) % k).cast("int")).drop("rank")


def class_weights(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Weight positives by negatives / positives (NULL with no positive); negatives weigh 1."""
    w = df.agg(F.try_divide(F.count_if(F.col(label) == 0).cast("double"),
                            F.count_if(F.col(label) == 1).cast("double")).alias("_w"))
    return df.crossJoin(F.broadcast(w)).withColumn(
        out, F.when(F.col(label) == 1, F.col("_w")).otherwise(F.lit(1.0))).drop("_w")


def random_settings(space: dict[str, Sequence], trials: int, seed: int = 42) -> list[dict]:
    """``trials`` seeded draws from a grid of candidate values per setting (a random search)."""
    rng = random.Random(seed)
    return [{name: rng.choice(list(values)) for name, values in space.items()} for _ in range(trials)]


def confusion_summary(scored: DataFrame, by=(), score: str = "score", label: str = "label",
                      at: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 of ``score >= at`` per group, in one aggregate."""
    from claimflow.operators.metrics import accuracy, confusion_aggs, f1, precision, recall
    pred = F.when(F.col(score) >= at, 1).otherwise(0)
    agg = scored.groupBy(*by).agg(*confusion_aggs(pred, label))
    return agg.select(*by, accuracy().alias("accuracy"), precision().alias("precision"), recall().alias("recall"),
                      f1().alias("f1"))

