"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Entries are moved to the mean of their parts in rounds of exact integer arithmetic, so the
codes depend neither on how rows are dealt nor on the order of sums.  Few entries are
compared with a part: the distances of all parts to a few fixed pivots are computed once
and stored, and ``|d(part, pivot) - d(entry, pivot)|`` never exceeds the distance between
part and entry.  Entries are tried by that bound until it passes the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import materialize

#: Pivots of each part position.
PIVOTS = 4


def _distances(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between integer vectors; the squares are exact."""
    return np.sqrt(((ones - others) ** 2).sum(-1))


def choose_pivots(book: np.ndarray) -> np.ndarray:
    """Entries far from each other, by part position: ``parts x pivots x length``."""
    chosen = book[:, :1]
    for _ in range(min(PIVOTS, book.shape[1]) - 1):
        nearest = _distances(book[:, :, None], chosen[:, None]).min(-1)
        chosen = np.concatenate([chosen, book[np.arange(len(book)), nearest.argmax(1)][:, None]], 1)
    return chosen


def nearest_entries(vectors: np.ndarray, far: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part and its squared distance; ties go to the lower number.

    ``vectors`` is ``rows x parts x length``, ``far`` holds the distances of its parts to
    the pivots and ``book`` is ``parts x entries x length``.
    """
    picks, squares = np.zeros(vectors.shape[:2], np.int64), np.zeros(vectors.shape[:2], np.int64)
    for part, entries in enumerate(book):
        entry_far = _distances(entries[:, None], pivots[part][None])
        bound = np.zeros((len(vectors), len(entries)))
        for pivot in range(far.shape[2]):
            np.maximum(bound, np.abs(far[:, part, pivot, None] - entry_far[:, pivot]), out=bound)
        bound -= 1e-9 * (1 + bound.max(initial=0) + far[:, part].max(initial=0))  # far above rounding errors
        order = bound.argsort(1)
        best, pick = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(entries))
        rows = np.arange(len(vectors))
        for turn in range(len(entries)):
            entry = order[rows, turn]
            near = np.maximum(bound[rows, entry], 0) ** 2 <= best[rows]
            rows, entry = rows[near], entry[near]
            if not len(rows):
                break
            square = ((vectors[rows, part] - entries[entry]) ** 2).sum(-1)
            better = (square < best[rows]) | ((square == best[rows]) & (entry < pick[rows]))
            best[rows[better]], pick[rows[better]] = square[better], entry[better]
        picks[:, part], squares[:, part] = pick, best
    return picks, squares


def _array(column: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def compress_vectors(spark: SparkSession, vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` of every vector, and the codebooks.

    Components become ``floor(scale x)``.  The codebooks, ``parts x entries x length``, start
    as the vectors of the smallest ids (fewer rows give fewer entries), and entries that no
    part uses stay.  ``error`` sums the squared distances of the parts to their entries.
    Vectors that are null or hold null or non-finite components are dropped, and so are those
    of another length than the most common one; that must be a multiple of ``parts``.  Repeated
    rows and ids all count, null ids come first, and other columns are ignored.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    sizes = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if sizes["size"] % parts:
        raise ValueError(f"vectors of {sizes['size']} components can't be cut into {parts} equal parts")
    shape = (parts, sizes["size"] // parts)
    whole = whole.where(F.size("vector") == sizes["size"])
    first = whole.orderBy("vec_id", "vector").limit(entries).collect()
    book = np.array([r.vector for r in first], np.int64).reshape(-1, *shape).swapaxes(0, 1)
    pivots = choose_pivots(book)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_array(batch.column("vector"), shape)[:, :, None], pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far.reshape(len(far), -1)), pa.list_(pa.float64()))], [*batch.schema.names, "far"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema)
    stored = materialize(whole.mapInArrow(measured, f"{schema}, far array<double>"), spark, "pivot_distances")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ints = _array(batch.column("vector"), shape)
        return ints, *nearest_entries(ints, _array(batch.column("far"), pivots.shape[:2]), book, pivots)

    sums = [f"s{i}" for i in range(shape[1] + 1)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*book.shape[:2], shape[1] + 1), np.int64)
        for batch in batches:
            ints, picks, _ = assigned(batch)
            np.add.at(total, (np.arange(parts), picks), np.concatenate([ints, np.ones_like(ints[:, :, :1])], 2))
        part, entry = total[:, :, -1].nonzero()
        columns = [part, entry, *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", *sums])

    for _ in range(rounds):
        means = (stored.select("vector", "far").mapInArrow(summed, ", ".join(f"{c} long" for c in ["part", "entry", *sums]))
                 .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in sums]).collect())
        book = book.copy()
        for part, entry, *total, count in means:
            book[part, entry] = [t // count for t in total]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, picks, squares = assigned(batch)
            codes = [row.tobytes().hex() for row in picks.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(squares.sum(1))],
                                             ["vec_id", "label", "code", "error"])

    kept = ", ".join(f"{n} {whole.schema[n].dataType.simpleString()}" for n in ("vec_id", "label"))
    return materialize(stored.mapInArrow(coded, f"{kept}, code string, error long"), spark, "vector_codes"), book
