"""Sums over binned rows, from which boosted trees choose their splits.

Rows come in blocks: bin numbers by feature, labels of -1 and 1, weights, folds, and the margins
that each model in training gives the rows so far (none before the first tree).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD

#: Values that a block of rows contributes to the bins of a feature.
SUMMARY = 1000
#: Rows of a block, as far as a task has them: large enough that adding them up takes longer than preparing the sums.
BLOCK = 60_000
#: A row's share in sums of weight 1 and target. A block's targets add up to less than half of it, and both fit a double.
ONE = 2.0 ** 20


class Kind(NamedTuple):
    """Settings that make a tree; models that differ only in their number of trees share them."""

    depth: int
    step: float
    rate: float
    seed: int
    held_out: int | None = None  # the fold whose rows are not learned from


@dataclass
class Tree:
    """A full binary tree, level by level; a node that is not split sends its rows to the left."""

    features: list[np.ndarray] = field(default_factory=list)  # per node of a level, -1 where it isn't split
    right: list[np.ndarray] = field(default_factory=list)  # which bins go to the right
    gains: list[np.ndarray] = field(default_factory=list)
    sums: list[np.ndarray] = field(default_factory=list)  # weight and weighted target, for one level more

    def places(self, codes: np.ndarray) -> np.ndarray:
        """The node of the lowest level that each row reaches."""
        flat, rows = codes.ravel(), np.arange(codes.shape[1])
        at = np.zeros(len(rows), np.intp)
        for level, (features, right) in enumerate(zip(self.features, self.right)):
            bins = flat.take((features * len(rows)).take(at) + rows) if level else codes[features[0]]
            at = 2 * at + right.ravel().take(at * right.shape[1] + bins)
        return at

    def values(self) -> np.ndarray:
        weight, total = self.sums[-1]
        return total / np.maximum(weight, 1e-300)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``BLOCK`` rows."""
    waiting, rows = [], 0
    for batch in batches:
        if rows and rows + batch.num_rows > BLOCK:
            yield pa.concat_batches(waiting)
            waiting, rows = [], 0
        waiting.append(batch)
        rows += batch.num_rows
    if waiting:
        yield pa.concat_batches(waiting)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _joined(batches):
        if batch.num_rows:
            columns = np.ascontiguousarray(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T)
            parts = [columns, *(batch.column(at).to_numpy(zero_copy_only=False) for at in (1, 2, 3))]
            if np.isnan(parts[1]).any() or np.isnan(parts[2]).any():
                raise ValueError("labels and weights must not be missing")
            yield pa.RecordBatch.from_arrays([pa.array([p.astype(float).tobytes()], pa.binary()) for p in parts], ["x", "y", "w", "fold"])


def summaries(block: tuple) -> Iterator[tuple]:
    """For each feature, evenly spaced values of the block and how many rows each stands for."""
    for at, column in enumerate(block[0]):
        values, counts = np.unique(column[~np.isnan(column)], return_counts=True)
        if len(values) > SUMMARY:
            ends = np.cumsum(counts)
            picked = np.unique(np.searchsorted(ends, np.linspace(0, ends[-1], SUMMARY + 1)[1:]))
            values, counts = values[picked], np.diff(ends[picked], prepend=0)
        yield at, (values, counts)


def thresholds(summaries: Sequence[tuple], bins: int) -> np.ndarray:
    """Borders between bins of about equally many rows, halfway between neighbouring values."""
    values, of = np.unique(np.concatenate([v for v, _ in summaries]), return_inverse=True)
    ends = np.cumsum(np.bincount(of, np.concatenate([c for _, c in summaries]), len(values))) if len(values) else np.zeros(0)
    cuts = np.arange(len(values)) if len(values) <= bins else np.unique(np.searchsorted(ends, np.arange(1, bins) * ends[-1] / bins))
    cuts = cuts[cuts < len(values) - 1]
    return (values[cuts] + values[cuts + 1]) / 2


def _targets(y: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """What the next tree learns: the slope of the log loss (the first tree learns the labels -1 and 1)."""
    return 4 * y / (1 + np.exp(np.minimum(2 * y * margin, 80)))


def best_splits(sums: np.ndarray, categories: dict[int, int]) -> tuple:
    """Feature, bins to the right, gain and children's sums for every node; ``sums`` are by quantity, feature, node and bin."""
    weight, total = sums
    order = np.broadcast_to(np.arange(weight.shape[2]), weight.shape).copy()
    for at in categories:  # a category's values in the order of their means, those without rows last
        order[at] = np.argsort(np.where(weight[at] > 0, total[at] / np.maximum(weight[at], 1e-300), np.inf), axis=1, kind="stable")
    w, t = (np.cumsum(np.take_along_axis(x, order, 2), axis=2) for x in (weight, total))
    all_w, all_t = w[:1, :, -1:], t[:1, :, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (t ** 2 / w + (all_t - t) ** 2 / (all_w - w) - all_t ** 2 / all_w) / all_w
    gain = np.where((w > 1e-9 * all_w) & (all_w - w > 1e-9 * all_w), gain, 0)
    by_node = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    best, nodes = by_node.argmax(axis=1), np.arange(gain.shape[1])
    feature, cut = np.divmod(best, gain.shape[2])
    found = by_node[nodes, best] > 1e-12
    right = np.zeros((len(nodes), gain.shape[2]), bool)
    np.put_along_axis(right, order[feature, nodes], np.arange(gain.shape[2]) > cut[:, None], 1)
    right &= found[:, None]
    whole = np.stack([all_w[0, :, 0], all_t[0, :, 0]])
    left = np.where(found, np.stack([w[feature, nodes, cut], t[feature, nodes, cut]]), whole)
    return np.where(found, feature, -1), right, by_node[nodes, best], whole, np.stack([left, whole - left], axis=2).reshape(2, -1)


def _binned(at: np.ndarray, weight: np.ndarray, target: np.ndarray, both: np.ndarray | None, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and targets added up by cell; ``both`` holds their packed sum for rows of weight 1, which takes half the time."""
    if both is None:
        return np.bincount(at, weight, cells), np.bincount(at, target, cells)
    packed = np.bincount(at, both, cells)
    count = np.rint(packed / ONE)
    return count, packed - count * ONE


def level_sums(blocks: RDD, growing: dict[int, Tree], kinds: Sequence[Kind], number: int, bins: int) -> RDD:
    """Per kind, the sums of ``best_splits`` over all blocks, for the lowest level of its growing tree."""
    def add(part: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        sums = {}
        for block, (codes, y, w, folds, margins) in enumerate(rows):
            draws = {}
            for k, tree in growing.items():
                _, _, rate, seed, held_out = kinds[k]
                if (rate, seed, held_out) not in draws:
                    luck = np.random.default_rng((seed, number, part, block)).random(len(y), np.float32)
                    drawn = np.flatnonzero((luck < rate) & (folds != held_out)) if rate < 1 or held_out is not None else slice(None)
                    draws[rate, seed, held_out] = drawn, codes[:, drawn], y[drawn], w[drawn].astype(float)
                drawn, mine, label, weight = draws[rate, seed, held_out]
                target = weight * (_targets(label, margins[k][drawn]) if number else label)
                nodes = 1 << len(tree.features)
                first = tree.places(mine) * bins
                both = target + ONE if len(weight) <= 2 * BLOCK and (weight == 1).all() else None
                found = np.empty((2, len(mine), nodes * bins))
                for feature, column in enumerate(mine):
                    found[0, feature], found[1, feature] = _binned(first + column, weight, target, both, nodes * bins)
                sums[k] = sums[k] + found if k in sums else found
        for k, found in sums.items():
            yield k, found.reshape(2, found.shape[1], -1, bins)

    return blocks.mapPartitionsWithIndex(add).reduceByKey(np.add, min(len(growing), blocks.getNumPartitions()))


def with_trees(blocks: RDD, grown: dict[int, list[tuple[float, Tree]]], kinds: int) -> RDD:
    """The blocks with weighted trees added to the margins of each of so many ``kinds``."""
    def add(block: tuple) -> tuple:
        codes, y, w, folds, margins = block
        margins = np.zeros((kinds, len(y)), np.float32) if margins is None else margins.copy()
        for k, trees in grown.items():
            for weight, tree in trees:
                margins[k] += weight * tree.values()[tree.places(codes)]
        return codes, y, w, folds, margins

    return blocks.map(add)


def held_out_f1(blocks: RDD, kinds: dict[int, Kind]) -> dict[int, float]:
    """F1 of label 1 that the margins of each of ``kinds`` reach on the fold it never learned from."""
    def count(block: tuple) -> np.ndarray:
        _, y, _, folds, margins = block
        found = []
        for k, kind in kinds.items():
            mine = folds == kind.held_out
            said, true = margins[k][mine] > 0, y[mine] > 0
            found.append((np.sum(said & true), np.sum(said) + np.sum(true)))
        return np.array(found)

    return {k: float(2 * right / both) if both else 0.0 for k, (right, both) in zip(kinds, blocks.map(count).reduce(np.add))}


def losses_after(blocks: RDD, trees: list[tuple[float, Tree]]) -> RDD:
    """The blocks with weighted trees added to their margins, and the summed log loss after each tree, the last sum being the weights."""
    def add(block: tuple) -> tuple:
        codes, y, w, folds, before = block
        margin, w, lost = np.zeros(len(y)) if before is None else before[0], w.astype(float), []
        for weight, tree in trees:
            margin = margin + weight * tree.values()[tree.places(codes)]
            lost.append(w @ np.logaddexp(0, -2 * y * margin))
        return codes, y, w, folds, (margin, np.array([*lost, w.sum()]))

    return blocks.map(add)
