"""Removing lines that repeat, exactly or nearly, across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.session import materialize

#: Counters for how usual words are; words that share one count as equally usual.
COUNTERS = 1 << 22


def _word_hashes(lines: list[list[bytes]]) -> pa.Array:
    """The 32-bit hashes of the words of every line, as bytes."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, chain.from_iterable(lines)), "<u4")
    ends = np.cumsum([0, *map(len, lines)]) * 4
    return pa.Array.from_buffers(pa.binary(), len(lines), [None, pa.py_buffer(ends.astype("<i4")), pa.py_buffer(hashes)])


def _read_lines(min_words: int):
    """Lines with words: their document, place, hash and, from ``min_words`` words on, the hashes of these."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                found = [(row, place, words) for row, text in enumerate(part.column(2).cast(pa.large_binary()).to_pylist())
                         for place, line in enumerate((text or b"").lower().split(b"\n")) if (words := line.split())]
                if not found:
                    continue
                rows = pa.array([f[0] for f in found])
                joined = [b" ".join(f[2]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()).take(rows), part.column(1).take(rows), pa.array([f[1] for f in found], pa.int32()),
                     pa.array(np.array([xxhash.xxh64_intdigest(j) for j in joined], "<u8").view("<i8")), _word_hashes([f[2] if len(f[2]) >= min_words else [] for f in found])],
                    ["doc_id", "text_hash", "place", "line", "words"])

    return read


def _allowed(words: np.ndarray | Column, similarity: float):
    """How many edits leave ``similarity`` of a line with so many words."""
    return (np if isinstance(words, np.ndarray) else F).floor((1 - similarity) * words + 1e-9)


def _usual(lines: DataFrame) -> np.ndarray:
    """How often the words of each counter stand in ``lines``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            words = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            np.add.at(seen, words % COUNTERS, 1)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["at", "n"])

    found = lines.select("words").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    usual = np.zeros(COUNTERS, np.uint32)
    usual[found["at"].to_numpy()] = np.minimum(found["n"].to_numpy(), 2**32 - 1)
    return usual


def rare_words(spark: SparkSession, lines: DataFrame, similarity: float) -> DataFrame:
    """The rarest words of each line, one more than may be edited: ``word``, ``line``, its ``size`` and sketch.

    Two lines that are similar enough share one of these words.  The unchanged words of both are the
    same, and the rarest of them has only edited words before it, in either line.  The sketch (``low`` and
    ``high``) holds for 128 groups of words whether their number is odd; an edit changes two at most.
    """
    sent = spark.sparkContext.broadcast(_usual(lines))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                texts = part.column(1).to_pylist()
                sizes = np.array([len(t) // 4 for t in texts])
                words = np.frombuffer(b"".join(texts), "<u4")
                row = np.repeat(np.arange(len(sizes)), sizes)
                odd = np.bincount(row * 128 + (words >> 25), minlength=len(sizes) * 128).reshape(-1, 128) & 1
                sketch = np.packbits(odd.astype(np.uint8), axis=1).view("<i8")
                order = np.lexsort((sent.value[words % COUNTERS].astype(np.uint64) << np.uint64(32) | words, row))
                words = words[order]
                shared = sent.value[words % COUNTERS] > 1  # others stand in one line only
                rank = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                new = np.append(True, words[1:] != words[:-1])[:len(words)] | (rank == 0)
                kept = np.flatnonzero(new & shared & (rank <= _allowed(sizes, similarity)[row]))
                of = row[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[kept].view("<i4")), part.column(0).take(pa.array(of)), pa.array(sizes[of].astype(np.int32)),
                     pa.array(sketch[of, 0]), pa.array(sketch[of, 1])], ["word", "line", "size", "low", "high"])

    return lines.select("line", "words").mapInArrow(pick, "word int, line long, size int, low long, high long")


def _word_codes(words: Column) -> Column:
    """Each line with every word as one character, so that edits count words."""
    @F.pandas_udf("string")
    def code(batch: pd.Series) -> pd.Series:
        first, last = 0x800, 0xD800  # one 16-bit unit each
        return pd.Series([(np.frombuffer(w, "<u4") % (last - first) + first).astype("<u2").tobytes().decode("utf-16-le") for w in batch], dtype=str)

    return code(words)


def similar_lines(spark: SparkSession, lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different ``line`` hashes that link all lines with an edit similarity of at least ``similarity``.

    Lines that share a rare word are compared, in two steps.  First each is compared with one
    line of the word; then all that are not linked yet.  So a large family of near
    copies is linked without comparing all its pairs.
    """
    shared = materialize(rare_words(spark, lines, similarity), spark, "lines")
    allowed = _allowed(F.greatest("a.size", "b.size"), similarity)
    changed = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in ("low", "high"))
    close = (F.abs(F.col("a.size") - F.col("b.size")) <= allowed) & (changed <= 2 * allowed)

    def alike(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.select(F.least("a.line", "b.line").alias("a"), F.greatest("a.line", "b.line").alias("b")).distinct(), spark, "lines")
        met = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
        texts = materialize(lines.join(met, "line").select("line", _word_codes(F.col("words")).alias("codes")), spark, "lines")
        both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
        edits = F.levenshtein("x", "y")
        return materialize(both.where(edits <= _allowed(F.greatest(F.length("x"), F.length("y")), similarity)).select("a", "b"), spark, "lines")

    firsts = shared.groupBy("word").agg(F.min_by(F.struct("line", "size", "low", "high"), "line").alias("first")).select("word", "first.*")
    linked = alike(shared.alias("a").join(firsts.alias("b"), "word").where(close & (F.col("a.line") != F.col("b.line"))))
    groups = connected_components(spark, linked).toDF("line", "component")
    grouped = shared.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    # Of two lines in different groups, one at least is outside the first group of the word.
    main = grouped.groupBy("word").agg(F.min("component").alias("main"))
    grouped = materialize(grouped.join(main, "word").withColumn("outside", F.col("component") != F.col("main")).drop("main"), spark, "lines")
    apart = (F.col("a.component") != F.col("b.component")) & (~F.col("b.outside") | (F.col("a.line") < F.col("b.line")))
    return linked.union(alike(grouped.where("outside").alias("a").join(grouped.alias("b"), "word").where(apart & close)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """``docs`` with one occurrence left of each group of repeated lines; adds ``n_lines`` and ``n_dropped``.

    Lines are compared without case and with single blanks.  Equal lines are linked, and
    lines that differ by so few inserted, deleted or changed words that ``similarity`` of
    the longer one is left.  Of each connected group the occurrence in the smallest document id, at
    the first place, stays.  Lines under ``min_words``
    words are linked to equal ones only, and lines without words stay always.  Null texts stay null; rows that repeat id and text are treated alike.
    Columns of ``docs`` that have the names of the added ones are replaced.
    """
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = materialize(cut.mapInArrow(_read_lines(min_words), "doc_id long, text_hash long, place int, line long, words binary"), spark, "lines")
    at = F.struct("doc_id", "text_hash", "place")
    lines = materialize(found.groupBy("line").agg(F.min(at).alias("at"), F.count("*").alias("n"), F.first("words").alias("words")), spark, "lines")
    linked = connected_components(spark, similar_lines(spark, lines.where("length(words) > 0"), similarity)).toDF("line", "component")
    groups = lines.select("line", "at", "n").join(linked, "line", "left").where("n > 1 or component is not null")
    groups = groups.select("line", "at", F.coalesce("component", "line").alias("component"))
    keep = groups.groupBy("component").agg(F.min("at").alias("keep"))
    repeated = materialize(groups.join(keep, "component").select("line", "keep"), spark, "lines")
    dropped = (found.join(repeated, "line").where(at != F.col("keep")).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
               .agg(F.collect_set("place").alias("places")))
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(dropped, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("hash")), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("places", i)), "\n")
    count = lambda items: F.when(items.isNull(), 0).otherwise(F.size(items))
    return joined.select(
        F.col("doc").withField("text", F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(kept)).alias("doc"),
        count(F.split("doc.text", "\n")).alias("n_lines"), count(F.col("places")).alias("n_dropped")
    ).select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
