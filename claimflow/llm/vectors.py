"""Near-duplicate vectors by tiled comparison in order of variance.

Vectors are turned so that their first dimensions carry most of the variance.  Two tiles
of vectors are compared a few dimensions at a time: what the rest can still add is at
most the product of the remaining norms, and a pair is dropped, or the whole tile left,
once it can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.session import materialize

#: Dimensions compared before the bounds are tested, and again up to the last.
STEPS = (8, 16, 32, 64, 128, 256, 512, 1024, 2048)
#: Room for rounding in the turned vectors; survivors are verified on the given ones.
SLACK = 1e-9


def _links_of_tiles(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the pairs of unit vectors whose product can reach ``threshold``."""
    rows = np.repeat(np.arange(len(a)), 0)
    columns, size, done = rows, a.shape[1], 0
    products: np.ndarray | None = None
    for upto in (*(s for s in STEPS if s < size), size):
        rest_a, rest_b = (np.sqrt(np.maximum(0, (x[:, upto:] ** 2).sum(1))) for x in (a, b))
        if products is None:
            whole = a[:, :upto] @ b[:, :upto].T
            rows, columns = np.nonzero(whole + np.outer(rest_a, rest_b) >= threshold - SLACK)
            products = whole[rows, columns]
        else:
            step = max(1, 4_000_000 // (upto - done))
            for at in range(0, len(rows), step):
                r, c = rows[at:at + step], columns[at:at + step]
                products[at:at + step] += np.einsum("ij,ij->i", a[r, done:upto], b[c, done:upto])
            near = products + rest_a[rows] * rest_b[columns] >= threshold - SLACK
            rows, columns, products = rows[near], columns[near], products[near]
        done = upto
        if not len(rows):
            break
    return rows, columns


def _lowest_linked(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every node of some links, the smallest node it reaches by them."""
    nodes, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = place[:len(one)], place[len(one):]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return nodes, nodes[low]
        low = new


def _compared(threshold: float):
    """Links between two tiles (or in one): per vector its number of links and the smallest id it reaches."""
    def compare(key: tuple, tiles: pd.DataFrame) -> pd.DataFrame:
        left = tiles.iloc[0]
        right = tiles.iloc[-1]
        ids = [np.frombuffer(t["ids"], "<i8") for t in (left, right)]
        turned, given = ([np.frombuffer(t[k], "<f8").reshape(len(i), -1) for t, i in zip((left, right), ids)] for k in ("turned", "given"))
        rows, columns = _links_of_tiles(turned[0], turned[1], threshold)
        if len(tiles) == 1:
            rows, columns = rows[rows < columns], columns[rows < columns]
        exact = np.concatenate([np.einsum("ij,ij->i", given[0][rows[at:at + 50_000]], given[1][columns[at:at + 50_000]])
                                for at in range(0, len(rows), 50_000)] or [np.empty(0)])
        one, other = ids[0][rows[exact >= threshold]], ids[1][columns[exact >= threshold]]
        nodes, low = _lowest_linked(one, other)
        _, counts = np.unique(np.concatenate([one, other]), return_counts=True)
        return pd.DataFrame({"vec_id": nodes, "n": counts, "low": low})

    return compare


def near_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.93, tile: int = 1024) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors of equal, non-null ``label`` and equal length are linked when their cosine is
    at least ``threshold``; ``component_id`` is the smallest id reached by links, and the
    vector with that id is ``kept``.  Vectors that are null, empty or zero, or hold null or
    non-finite components, have no links and are kept; so are those without label or id.
    Rows that repeat an id count as one vector, the smallest by label and components.

    Every vector of a label is compared with every other, in tiles of about ``tile``
    vectors, so a large label is spread over as many tasks as it has pairs of tiles.
    Tiles return counts and one link per vector, never all pairs.
    """
    rows = materialize(vectors.groupBy("vec_id").agg(F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("v"))).alias("x"))
                       .select("vec_id", "x.label", "x.v"), spark, "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usable = rows.where("vec_id is not null and label is not null and size(v) > 0").withColumn("norm", norm).where(
        "norm > 0 and norm < double('Infinity')")  # null and NaN fail both
    width = usable.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    unit = F.transform("v", lambda x: x / F.col("norm"))
    padded = F.concat(unit, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    units = usable.select("vec_id", "label", F.size("v").alias("size"), array_to_vector(padded).alias("given"))
    turned = PCA(k=width, inputCol="given", outputCol="turned").fit(units).transform(units)
    tiles = usable.groupBy("label", F.size("v").alias("size")).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = turned.join(F.broadcast(tiles) if tiles.count() < 10_000 else tiles, ["label", "size"]).select(
        "label", "size", "tiles", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int").alias("tile"), "vec_id",
        vector_to_array("given").alias("given"), vector_to_array("turned").alias("turned"))

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, part["vec_id"].to_numpy("<i8").tobytes(), *(np.stack(part[k]).astype("<f8").tobytes() for k in ("given", "turned")))])

    packed = dealt.groupBy("label", "size", "tiles", "tile").applyInPandas(
        pack, f"label {dict(vectors.dtypes)['label']}, size int, tiles int, tile int, ids binary, given binary, turned binary")
    meets = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumns(
        {"a": F.least("tile", "other"), "b": F.greatest("tile", "other")})
    links = materialize(meets.groupBy("label", "size", "a", "b").applyInPandas(_compared(threshold), "vec_id long, n long, low long"), spark, "vectors")
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(spark, links.select("vec_id", "low")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
