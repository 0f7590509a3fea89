"""Gradient-boosted trees trained on histograms, several settings at once.

``BoostedTrees`` takes the place of Spark's ``GBTClassifier``: the same boosting (log loss,
means as leaf values), the same settings and a ``GBTClassificationModel`` as result.  Rows
are binned once into column blocks.  One Spark job then finds the splits of a whole level for
all settings in training: tasks add up the rows of their blocks per node, feature and bin, the
sums of each setting meet in a shuffle, and only the chosen splits come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.histograms import Kind, Tree, best_splits, held_out_f1, level_sums, losses_after, read_blocks, summaries, thresholds, with_trees

#: After so many trees the margins are summed anew from all trees, which keeps the lineage short.
RENEW = 20
#: With early stopping, the losses of so many trees are computed together.
CHECK = 10


class BinnedRows:
    """Rows stored as blocks of bin numbers, from which any number of models can be fitted.

    With a column of folds, models can leave one out and are then scored on it.
    """

    def __init__(self, dataset: DataFrame, estimator: GBTClassifier, fold: str | None = None):
        features = estimator.getFeaturesCol()
        known = dataset.schema[features].metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", [])
        self.categories = categories = {a["idx"]: a.get("num_vals") or len(a["vals"]) for a in known if "vals" in a or "num_vals" in a}
        self.bins = bins = max([estimator.getMaxBins(), *categories.values()])
        self.estimator, self.fold = estimator, fold
        self.tasks = tasks = 2 * dataset.sparkSession.sparkContext.defaultParallelism
        raw = self._read(dataset).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        found = raw.flatMap(summaries).groupByKey(tasks).mapValues(lambda s: thresholds(list(s), bins)).collectAsMap()
        if not found:
            raise ValueError("there are no rows to learn from")
        self.borders = [found[at] for at in range(len(found))]
        self.blocks = self._coded(raw).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.blocks.count()
        raw.unpersist()

    def _read(self, dataset: DataFrame) -> RDD:
        estimator, fold = self.estimator, self.fold
        weight = F.col(estimator.getWeightCol()).cast("double") if estimator.isDefined("weightCol") and estimator.getWeightCol() else F.lit(1.0)
        rows = dataset.select(vector_to_array(estimator.getFeaturesCol()).alias("x"), (2 * F.col(estimator.getLabelCol()) - 1).cast("double").alias("y"), weight.alias("w"),
                              (F.col(fold) if fold else F.lit(-1)).cast("double").alias("fold"))
        read = lambda r: (np.frombuffer(r.x).reshape(-1, len(r.y) // 8), *(np.frombuffer(part) for part in (r.y, r.w, r.fold)))
        return rows.mapInArrow(read_blocks, "x binary, y binary, w binary, fold binary").rdd.coalesce(self.tasks).map(read)

    def _coded(self, raw: RDD) -> RDD:
        borders, categories, bins = self.borders, self.categories, self.bins

        def code(block: tuple) -> tuple:
            x, y, w, folds = block
            codes = [c if at in categories else np.searchsorted(borders[at], c) for at, c in enumerate(x)]
            return np.array(codes, np.uint8 if bins <= 256 else np.uint16 if bins <= 65536 else np.uint32), y.astype(np.float32), w.astype(np.float32), folds.astype(np.int32), None

        return raw.map(code)

    def __enter__(self) -> BinnedRows:
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()

    def grow(self, settings: Sequence[GBTClassifier], held_out: Sequence[int | None],
             enough: Callable[[list[tuple[float, Tree]]], bool] = lambda trees: False) -> tuple[list[list[tuple[float, Tree]]], list[float | None]]:
        """Weighted trees for each of ``settings``, learned without its fold of ``held_out``, and their F1 on that fold.

        ``enough`` sees the first model's trees after each new one and can end the training.
        """
        kind_of = [Kind(s.getMaxDepth(), s.getStepSize(), s.getSubsamplingRate(), s.getSeed() % 2**32, fold) for s, fold in zip(settings, held_out)]
        kinds = list(dict.fromkeys(kind_of))
        of = [kinds.index(kind) for kind in kind_of]
        sizes = [max(s.getMaxIter() for s, k in zip(settings, of) if k == at) for at in range(len(kinds))]
        grown: dict[int, list] = {k: [] for k in range(len(kinds))}
        f1: list[float | None] = [None] * len(settings)
        stored = before = self.blocks
        categories = self.categories
        for number in range(max(sizes) + any(fold is not None for fold in held_out)):
            if number:
                latest = {k: trees[-1:] for k, trees in grown.items() if number <= sizes[k]}
                before, stored = stored, with_trees(stored, latest, len(kinds)) if number % RENEW else with_trees(self.blocks, grown, len(kinds))
                stored.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                whole = [at for at, s in enumerate(settings) if s.getMaxIter() == number and held_out[at] is not None]
                if whole:
                    reached = held_out_f1(stored, {of[at]: kind_of[at] for at in whole})
                    for at in whole:
                        f1[at] = reached[of[at]]
            growing = {k: Tree() for k in grown if number < sizes[k]}
            while lower := {k: tree for k, tree in growing.items() if len(tree.features) < kinds[k].depth}:
                splits = level_sums(stored, lower, kinds, number, self.bins).mapValues(lambda sums: best_splits(sums, categories))
                for k, (features, right, gains, whole, children) in splits.collect():
                    tree = growing[k]
                    tree.sums[len(tree.features):] = [whole, children]
                    tree.features.append(features)
                    tree.right.append(right)
                    tree.gains.append(gains)
            for k, tree in growing.items():
                grown[k].append((kinds[k].step if number else 1.0, tree))
            if before is not self.blocks:
                before.unpersist()
            if enough(grown[0]):
                break
        if stored is not self.blocks:
            stored.unpersist()
        return [grown[k][:s.getMaxIter()] for s, k in zip(settings, of)], f1

    def grow_until_no_gain(self, held_out: DataFrame, patience: int, limit: int) -> tuple[GBTClassificationModel, list[float]]:
        """The model up to its tree of the lowest log loss on ``held_out``, and the loss after every tree.

        It ends after ``patience`` trees without a new minimum, or after ``limit`` trees.
        """
        followed = [self._coded(self._read(held_out)).persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        losses: list[float] = []

        def enough(trees: list[tuple[float, Tree]]) -> bool:
            if len(trees) % CHECK and len(trees) < limit:
                return False
            followed.append(losses_after(followed[-1], trees[len(losses):]).persist(StorageLevel.MEMORY_AND_DISK_DESER))
            *lost, weight = followed[-1].map(lambda block: block[-1][1]).reduce(np.add)
            followed.pop(0).unpersist()
            for loss in lost:
                losses.append(float(loss / weight))
                if len(losses) - losses.index(min(losses)) > patience:
                    return True
            return len(trees) >= limit

        setting = self.estimator.copy({self.estimator.maxIter: limit})
        (trees,), _ = self.grow([setting], [None], enough)
        followed[0].unpersist()
        return _JavaTrees(self.borders, self.categories).fitted(self.estimator, trees[:losses.index(min(losses)) + 1]), losses


class _JavaTrees:
    """Makes trees of Spark, whose nodes hold weights, means and gains, but no spread."""

    def __init__(self, borders: list, categories: dict[int, int]):
        self.borders, self.categories, self.made = borders, categories, {}
        self.gateway = SparkContext._active_spark_context._gateway
        jvm = self.gateway.jvm
        self.double, self.wrap, self.part = jvm.double, jvm.java.nio.ByteBuffer.wrap, jvm.java.util.Arrays.copyOfRange
        self.stats, self.tree = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator, jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
        nodes = jvm.org.apache.spark.ml.tree
        self.leaf, self.inner, self.below, self.among = nodes.LeafNode, nodes.InternalNode, nodes.ContinuousSplit, nodes.CategoricalSplit
        self.model = jvm.org.apache.spark.ml.classification.GBTClassificationModel

    def doubles(self, values: np.ndarray | list):
        array = self.gateway.new_array(self.double, len(values))
        self.wrap(np.asarray(values, ">f8").tobytes()).asDoubleBuffer().get(array)
        return array

    def node(self, tree: Tree, sums: list, level: int, at: int):
        while level < len(tree.features) and tree.features[level][at] < 0:
            level, at = level + 1, 2 * at
        weight, total = tree.sums[level][:, at].tolist()
        mean = total / max(weight, 1e-300)
        stats = self.stats(self.part(sums[level], 3 * at, 3 * at + 3), round(weight))
        if level == len(tree.features):
            return self.leaf(mean, 0.0, stats)
        feature, right = int(tree.features[level][at]), tree.right[level][at]
        if feature in self.categories:
            split = self.among(feature, self.doubles(np.flatnonzero(~right[:self.categories[feature]])), self.categories[feature])
        else:
            split = self.below(feature, float(self.borders[feature][int(np.argmax(right)) - 1]))
        left, other = (self.node(tree, sums, level + 1, 2 * at + side) for side in (0, 1))
        return self.inner(mean, 0.0, float(tree.gains[level][at]), left, other, split, stats)

    def fitted(self, estimator: GBTClassifier, trees: Sequence[tuple[float, Tree]]) -> GBTClassificationModel:
        made = self.gateway.new_array(self.tree, len(trees))
        for at, (_, tree) in enumerate(trees):
            if id(tree) not in self.made:
                sums = [self.doubles(np.stack([w, t, t * t / np.maximum(w, 1e-300)], axis=1).ravel()) for w, t in tree.sums]
                self.made[id(tree)] = self.tree(f"{estimator.uid}_{at}", self.node(tree, sums, 0, 0), len(self.borders))
            made[at] = self.made[id(tree)]
        model = self.model(estimator.uid, made, self.doubles([w for w, _ in trees]), len(self.borders), 2)
        return estimator._copyValues(GBTClassificationModel(model))


def grow(dataset: DataFrame, settings: Sequence[GBTClassifier]) -> list[GBTClassificationModel]:
    """One model for each of ``settings``, which read the same columns into the same bins."""
    with BinnedRows(dataset, settings[0]) as rows:
        grown, _ = rows.grow(settings, [None] * len(settings))
    java = _JavaTrees(rows.borders, rows.categories)
    return [java.fitted(s, trees) for s, trees in zip(settings, grown)]


class CrossValidation:
    """Scores of settings by models that leave out one fold each, all trained together.

    ``f1`` has the F1 of label 1 by setting and fold.  Bins are chosen on all rows, which
    takes no labels.  If ``searches`` names the search that each setting belongs to,
    ``winners`` has the best setting of each and ``fitted`` its model of all rows.
    """

    def __init__(self, dataset: DataFrame, estimator: GBTClassifier, paramMaps: Sequence[dict], folds: int, fold: str = "fold",
                 searches: Sequence[str] | None = None):
        self.settings, self.folds = [estimator.copy(p) for p in paramMaps], folds
        with BinnedRows(dataset, estimator, fold) as rows:
            self._grown, f1 = rows.grow([s for s in self.settings for _ in range(folds)], [*range(folds)] * len(self.settings))
            self._rows, self.f1 = rows, np.reshape(f1, (-1, folds))
            self.means = self.f1.mean(axis=1).tolist()
            self.best = int(np.argmax(self.means))
            named = list(enumerate(searches or []))
            self.winners = {name: max((at for at, search in named if search == name), key=lambda at: (self.means[at], -at)) for _, name in named}
            best = [self.settings[at] for at in self.winners.values()]
            whole = rows.grow(best, [None] * len(best))[0] if best else []
        java = _JavaTrees(rows.borders, rows.categories)
        self.fitted = {name: java.fitted(setting, trees) for name, setting, trees in zip(self.winners, best, whole)}

    def models(self, setting: int) -> list[GBTClassificationModel]:
        """The models of a setting by the fold that each has not seen."""
        java = _JavaTrees(self._rows.borders, self._rows.categories)
        return [java.fitted(self.settings[setting], self._grown[setting * self.folds + fold]) for fold in range(self.folds)]


class BoostedTrees(GBTClassifier):
    """``GBTClassifier`` with this module's training.

    It heeds the columns, ``maxIter``, ``maxDepth``, ``maxBins``, ``stepSize``, ``subsamplingRate`` and ``seed``.
    """

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        return grow(dataset, [self])[0]

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator[tuple[int, GBTClassificationModel]]:
        """All settings are trained together, unless they read the rows differently."""
        joint = {self.maxIter, self.maxDepth, self.stepSize, self.subsamplingRate, self.seed}
        if any(set(p) - joint for p in paramMaps):
            return super().fitMultiple(dataset, paramMaps)
        return iter(list(enumerate(grow(dataset, [self.copy(p) for p in paramMaps]))))
