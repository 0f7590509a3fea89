"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased, words are split at ASCII white space, and each shingle's
    XXH64 (seed 42) votes on every bit; a bit is set when over half the votes set
    it.  A text with fewer words is one shingle, one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())], dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(texts: F.Column, shingle: int = 3) -> F.Column:
    """``fingerprint`` over a column."""
    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of_batch(texts)


def close_pairs(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``print``) that differ in at most ``max_bits`` bits.

    Of two such fingerprints, some segment differs in at most ``max_bits // segments``
    bits.  So every fingerprint looks up, for each of its segments, all values in that
    small Hamming ball in a table of the others' segments, and the complete distance is
    verified on what it finds.  The look-ups are many times the fingerprints, which Spark
    can't know when it estimates sizes, so neither side may be sent through the driver.
    """
    width = BITS // segments
    ball = [sum(1 << bit for bit in bits)
            for size in range(max_bits // segments + 1) for bits in combinations(range(width), size)]
    cut = [F.shiftrightunsigned("print", i * width).bitwiseAND(F.lit((1 << width) - 1)) for i in range(segments)]
    table = prints.select(F.col("print").alias("b"), F.posexplode(F.array(*cut)).alias("segment", "value"))
    masks = F.array(*[F.lit(m).cast("long") for m in ball])
    probes = (prints.select(F.col("print").alias("a"), F.posexplode(F.array(*cut)).alias("segment", "own"))
              .select("a", "segment", "own", F.explode(masks).alias("mask"))
              .select("a", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("value")))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return probes.join(table.hint("merge"), ["segment", "value"]).where(near).select("a", "b")


def _grouped(spark: SparkSession, docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Every row's ``key`` (id and hash of the text), ``print``, group and the smallest key and id of the group."""
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash")).alias("key")
    rows = materialize(docs.select(key, fingerprints(docs["text"], shingle).alias("print")), spark, "prints")
    nodes = materialize(rows.groupBy("print").agg(F.min("key").alias("first"), F.min("key.doc_id").alias("lowest")), spark, "prints")
    linked = connected_components(spark, close_pairs(nodes.select("print"), max_bits)).toDF("print", "component")
    groups = nodes.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = groups.groupBy("component").agg(F.min("first").alias("first"), F.min("lowest").alias("component_id"))
    named = materialize(groups.select("print", "component").join(named, "component"), spark, "prints")
    return rows.join(named, "print")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that a document reaches by links, its own
    included.  Null and empty texts share fingerprint 0.  Every row comes back, repeated
    ones too; a row without id takes part, and its group has a null id only when no
    member has one.  Equal fingerprints are one node, so copies make no pairs.
    """
    return _grouped(spark, docs, shingle, max_bits).select(F.col("key.doc_id").alias("doc_id"), "print", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of ``near_duplicates``, the one with the smallest id (null first), with the columns of ``docs``."""
    first = _grouped(spark, docs, shingle, max_bits).where("key = first").select("key").distinct()
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.struct("*").alias("doc"))
    return rows.join(first, "key").dropDuplicates(["key"]).select("doc.*")
