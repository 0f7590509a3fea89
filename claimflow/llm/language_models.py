"""Scoring texts with a word n-gram model in the form of a weighted backoff automaton.

The automaton has a root and a state for every word.  An arc leaves a state for each word seen
after it and weighs its discounted log probability; all other words follow the failure arc to the
root, which has an arc for every word of the corpus.  After a word the automaton is in that
word's state, or at the root when the word is new.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import materialize

#: What absolute discounting takes off every count.
DISCOUNT = 0.5
#: The token that closes a text.  No word is empty.
END = b""
#: Documents handled at once inside a task.
CHUNK = 250


def _token_lists(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of a batch, A-Z lower-cased and split at ASCII white space, with the end of each text."""
    for at in range(0, len(texts), CHUNK):
        part = texts.slice(at, CHUNK).cast(pa.large_binary()).to_pylist()
        yield at, [[*(t or b"").lower().split(), END] for t in part]


def word_counts(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``word`` (bytes) and its count ``n`` over all rows of the one text column, ends of texts included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for _, lists in _token_lists(batch.column(0)):
                counts.update(chain.from_iterable(lists))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return materialize(texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), spark, "words")


def _word_ids(words: list[bytes]) -> np.ndarray:
    """The 64-bit hashes of words, as Spark's ``xxhash64`` has them."""
    return np.array([xxhash.xxh64_intdigest(w, 42) for w in words], "<u8").view("<i8")


class Automaton:
    """The part of the model that every task holds: the most frequent words, and arcs between the first ``states``."""

    def __init__(self, words: list[bytes], counts: np.ndarray, total: int, distinct: int, states: int):
        self.place = {w: i for i, w in enumerate(words)}
        self.ids = np.append(_word_ids(words), 0)
        self.total, self.distinct, self.states = total, distinct, min(states, len(words))
        self.counts = counts.astype(float)
        self.root = np.append(np.log10((self.counts - DISCOUNT) / max(total, 1)), 0.0)  # rare words, at -1, are weighed elsewhere
        self.failure = np.zeros(len(words) + 1)
        self.gains = np.zeros((self.states, self.states))  # what an arc weighs more than the way over the root

    def places(self, tokens: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """All tokens in a row, the start of each text, their places (-1: rare) and those of the words before."""
        lengths = np.array([len(t) for t in tokens])
        flat = list(chain.from_iterable(tokens))
        here = np.fromiter(map(self.place.get, flat, repeat(-1)), np.int64, len(flat))
        return flat, np.cumsum(lengths) - lengths, here, np.roll(here, 1)  # every text ends in END, and so starts in its state

    def far_pairs(self, flat: list[bytes], here: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the pairs are that have no arc here, and the ids of their words."""
        ids, rare = self.ids[here], np.flatnonzero(here < 0)
        ids[rare] = _word_ids([flat[i] for i in rare.tolist()])
        far = np.flatnonzero((here < 0) | (here >= self.states) | (before < 0) | (before >= self.states))
        return far, np.roll(ids, 1)[far], ids[far]

    def weights(self, here: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log probability of each token after the one before, without what rare words and far pairs add."""
        weight = self.failure[before] + self.root[here]
        near = (here >= 0) & (here < self.states) & (before >= 0) & (before < self.states)
        weight[near] += self.gains[before[near], here[near]]
        return weight


def _pair_counts(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``first`` and ``second`` (ids of words) and how often they follow each other, over all rows."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, lists in _token_lists(batch.column(0)):
                ids = _word_ids(list(chain.from_iterable(lists)))
                both, n = np.unique(np.stack([np.roll(ids, 1), ids], axis=1).view("i8,i8").ravel(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(both["f0"].copy()), pa.array(both["f1"].copy()), pa.array(n)], ["first", "second", "n"])

    found = texts.mapInArrow(pairs, "first long, second long, n long")
    return materialize(found.groupBy("first", "second").agg(F.sum("n").alias("n")), spark, "pairs")


def learn(spark: SparkSession, texts: DataFrame, frequent: int = 200_000, states: int = 1024) -> tuple[Automaton, DataFrame, DataFrame]:
    """The automaton, the table of all words and that of all word pairs, from every row of the one text column.

    Tasks hold the ``frequent`` most frequent words and the pairs of the first ``states``, whatever the
    size of the corpus; all other words and pairs stay in the tables and are joined.
    """
    counts = word_counts(spark, texts)
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    words = counts.select(F.xxhash64("word").alias("id"), F.col("n").alias("count"), ((F.col("n") - DISCOUNT) / max(total, 1)).alias("chance"))
    pairs = _pair_counts(spark, texts).join(words.select(F.col("id").alias("second"), "chance"), "second")
    # What the arcs of a state leave over goes to the words without an arc.
    seen = pairs.groupBy("first").agg(F.sum(F.col("n") - DISCOUNT).alias("taken"), F.sum("chance").alias("covered"))
    left = (1 - F.col("taken") / F.col("count")) / F.greatest(1 - F.col("covered"), F.lit(1e-12))
    failures = materialize(seen.join(words.withColumnRenamed("id", "first"), "first").select(
        "first", "count", F.log10(F.greatest(left, F.lit(1e-12))).alias("failure")), spark, "words")
    gain = F.log10((F.col("n") - DISCOUNT) / F.col("count")) - F.col("failure") - F.log10("chance")
    arcs = materialize(pairs.join(failures, "first").select("first", "second", gain.alias("gain")), spark, "pairs")
    counts = materialize(counts.join(failures.select("first", "failure"), F.xxhash64("word") == F.col("first")).drop("first"), spark, "words")

    # The least count of a frequent word, so that no more words than that reach the driver.
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    enough = by_count[by_count["words"].cumsum() <= frequent]["n"].min()
    top = (counts.where(F.col("n") >= int(enough)) if enough == enough else counts.limit(0)).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    model = Automaton([bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64), total, distinct, states)
    model.failure[:-1] = top["failure"]
    if model.states:
        near = spark.createDataFrame([(int(x), i) for i, x in enumerate(model.ids[:model.states])], "id long, at int")
        found = (arcs.join(F.broadcast(near.toDF("first", "a")), "first").join(F.broadcast(near.toDF("second", "b")), "second")
                 .select("a", "b", "gain").toArrow())  # states squared at most
        model.gains[found["a"].to_numpy(), found["b"].to_numpy()] = found["gain"].to_numpy()
    return model, counts, arcs


def score_texts(spark: SparkSession, docs: DataFrame, model: Automaton, counts: DataFrame, arcs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the words and the end of a text; null and empty texts have only the end.
    ``n_known`` counts tokens seen in training, ``base_score`` sums their add-one log10
    probabilities, ``score`` is the automaton's.  Frequent words are summed where the text
    is, rare ones by a join with ``counts`` and their pairs by one with ``arcs``, so no frequent word meets in one task.
    Repeated rows are scored each; with nothing learnt every token is unseen.
    """
    sent = spark.sparkContext.broadcast(model)
    total, room = model.total, model.total + model.distinct + 1

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = sent.value, TaskContext.get().partitionId() << 40
        base = np.append(np.log10((model.counts + 1) / room), 0.0)
        for batch in batches:
            for at, lists in _token_lists(batch.column(1)):
                flat, starts, here, before = model.places(lists)
                far, first, second = model.far_pairs(flat, here, before)
                rare = np.flatnonzero(here < 0)
                sums = [np.add.reduceat(x, starts) for x in ((here >= 0).astype(np.int64), base[here], model.weights(here, before))]
                ends = np.append(np.searchsorted(far, starts), len(far)).astype(np.int32)
                offsets = np.append(np.searchsorted(rare, starts), len(rare)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(lists))), batch.column(0).slice(at, len(lists)).cast(pa.int64()),
                     pa.array([len(x) for x in lists], pa.int64()), pa.array(sums[0]), pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array([flat[i] for i in rare.tolist()], pa.binary())),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(first)), pa.ListArray.from_arrays(pa.array(ends), pa.array(second))],
                    ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare", "first", "second"])
                row += len(lists)

    walked = materialize(docs.select("doc_id", "text").mapInArrow(
        walk, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<binary>, first array<long>, second array<long>"), spark, "scores")
    n = F.coalesce("n", F.lit(0))
    # What the discount frees at the root is shared by as many unseen words as were seen.
    root = F.log10(F.when(n > 0, n - DISCOUNT).otherwise(DISCOUNT) / max(total, 1))
    rest = (walked.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("known"), F.sum(F.log10((n + 1) / room)).alias("more"), F.sum(root + F.coalesce("failure", F.lit(0))).alias("root")))
    far = walked.select("row", F.explode(F.arrays_zip("first", "second")).alias("pair")).select("row", "pair.*")
    gains = far.join(arcs, ["first", "second"]).groupBy("row").agg(F.sum("gain").alias("gain"))
    add = lambda a, *more: sum((F.coalesce(b, F.lit(0)) for b in more), F.col(a)).alias(a)
    return walked.drop("rare", "first", "second").join(rest, "row", "left").join(gains, "row", "left").select(
        "doc_id", "n_tokens", add("n_known", "known"), add("base", "more").alias("base_score"), add("score", "root", "gain"))
