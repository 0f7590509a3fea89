"""Mixing sources to target weights by Pareto order sampling.

Every document first gets its certain whole copies; the rest of a source's target is a
sample of fixed size in words, in which a document's chance of one more copy is the
fraction that the whole copies leave.  Documents are ranked by their random odds divided
by their inclusion odds, and taken in that order until the words suffice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.session import materialize


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order (null last) weigh ``weights`` in turn and split ``share``
    of all words.  No target passes ``max_copies`` times its source; what is cut off goes
    to the others by weight.  In order of limit by weight, the sources at their limit
    come first, so one pass of running sums finds the level that the others share.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1)
    limited = sizes.withColumns({"weight": weight, "limit": F.lit(float(max_copies)) * F.col("source_size")})
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onwards)
    shared = limited.withColumn("level", F.when(F.col("limit") > level * F.col("weight"), level))
    filled = F.max("level").over(everything) * F.col("weight")
    return shared.withColumn("target", F.least("limit", F.coalesce(filled, "limit"))).drop("weight", "limit", "level")


def _cards(docs: DataFrame, preference: str | None, seed: int) -> dict[str, Column]:
    """What the allotment knows of a document."""
    liking = F.coalesce(F.when(docs[preference] > 0, docs[preference].cast("double")), F.lit(1.0)) if preference else F.lit(1.0)
    return {"source": docs["source"], "liking": liking,
            "luck": F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])}


def _ranked(cards: DataFrame, terms: DataFrame, max_copies: int) -> DataFrame:
    """Adds a document's certain copies ``whole`` and its ``rank`` in (0, 1] for one more."""
    joined = cards.join(terms.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    wanted = F.least(F.lit(float(max_copies)), F.col("target") / F.col("liked_size") * F.col("liking"))
    whole = F.coalesce(F.floor(wanted), F.lit(0))
    chance = F.coalesce(wanted - F.floor(wanted), F.lit(0.0))
    uniform = (F.shiftrightunsigned("luck", 11) + 0.5) / float(1 << 53)
    odds, random_odds = chance / (1 - chance), uniform / (1 - uniform)
    return joined.withColumn("whole", whole).withColumn(
        "rank", F.when(F.col("whole") < max_copies, random_odds / (random_odds + odds)))


def _allot(spark: SparkSession, cards: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """One row per source: its size and target, and the last rank that gets one more copy.

    The running total of words is cut in two steps: over ranges of ranks, then inside the
    one range where the target is reached.  There are about as many ranges as rows in
    one of them, so neither step holds more than the square root of a source in a task.
    """
    sizes = cards.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"),
                                        F.sum(F.col("size") * F.col("liking")).alias("liked_size"))
    terms = materialize(source_targets(sizes, weights, share, max_copies), spark, "mix")
    ranges = int(terms.agg(F.sum("n")).first()[0] or 1) ** 0.5 // 1 + 1
    ranked = _ranked(cards, terms, max_copies).withColumn("range", F.floor(F.col("rank") * ranges))
    totals = ranked.groupBy("source", "range").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"), F.first("target").alias("target"))
    in_order = Window.partitionBy("source").orderBy(F.col("range").asc_nulls_last())
    need = F.col("target") - F.sum("certain").over(Window.partitionBy("source"))
    edge = (totals.withColumns({"before": F.sum("words").over(in_order) - F.col("words"), "need": need})
            .where("range is not null and before <= need and before + words > need")
            .groupBy(F.col("source").alias("of")).agg(F.min(F.struct("range", "before", "need")).alias("edge")))
    at_edge = ranked.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("edge.range")))
    by_rank = Window.partitionBy("source").orderBy("rank", "luck").rowsBetween(Window.unboundedPreceding, 0)
    taken = F.col("edge.before") + F.sum("size").over(by_rank) - F.col("size") / 2 <= F.col("edge.need")
    low = F.struct((F.col("edge.range") / ranges).alias("rank"), F.lit(-(1 << 63)).alias("luck"))
    cuts = at_edge.withColumn("last", F.when(taken, F.struct("rank", "luck")).otherwise(low)).groupBy("of").agg(F.max("last").alias("last"))
    # Without an edge the words of all ranks together are no more than needed, or no copy is left to give.
    short = (totals.groupBy(F.col("source").alias("short")).agg(
        (F.sum(F.when(F.col("range").isNotNull(), F.col("words"))) <= F.first("target") - F.sum("certain")).alias("all")))
    return materialize(
        terms.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").join(short, F.col("source").eqNullSafe(F.col("short")), "left")
        .select("source", "source_size", "liked_size", "target", "last", "all"), spark, "mix")


def _copies(cards: DataFrame, terms: DataFrame, max_copies: int) -> DataFrame:
    """Adds ``copies`` to documents; the terms are one small row per source."""
    more = F.col("rank").isNotNull() & (F.coalesce("all", F.lit(False)) | F.coalesce(F.struct("rank", "luck") <= F.col("last"), F.lit(False)))
    return _ranked(cards, terms, max_copies).withColumn("copies", (F.col("whole") + more.cast("int")).cast("int"))


def mix_plan(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, max_copies: int = 2,
             preference: str | None = None, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How often each document is taken, and the terms by which ``mixed`` repeats whole documents.

    The first table has ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words wanted of the source) and ``copies``, one row per document.  ``preference`` names a column
    that multiplies a document's wanted copies; null and non-positive values count as 1.
    The order is a hash of id and text, so reruns agree and fully repeated rows share
    their fate.  Null sources are one source; null and empty texts have size 0.
    """
    cards = materialize(docs.select("doc_id", word_count(docs["text"]).alias("size"),
                                    *[c.alias(k) for k, c in _cards(docs, preference, seed).items()]), spark, "mix")
    terms = _allot(spark, cards, weights, share, max_copies)
    return _copies(cards, terms, max_copies).select("doc_id", "source", "size", "source_size", "target", "copies"), terms


def mixed(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, max_copies: int = 2,
          preference: str | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_plan`` takes it, with the same columns.

    Texts never move: whether a document is taken depends only on itself and on the
    terms of its source.
    """
    _, terms = mix_plan(spark, docs, weights, share, max_copies, preference, seed)
    cards = docs.select(F.struct("*").alias("doc"), *[c.alias(k) for k, c in _cards(docs, preference, seed).items()])
    repeated = _copies(cards, terms, max_copies).where("copies > 0")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
