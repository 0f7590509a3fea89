"""Language identification by a sparse linear model on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  A multinomial logistic regression
is trained on them by follow-the-regularised-leader with elastic-net penalties, which
leaves most weights at zero, and its scores are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import materialize

#: Number of hashed n-grams.
WIDTH = 1 << 15
#: What a text without letters speaks.
UNDETERMINED = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters stands in the lower-cased text.

    ASCII characters other than letters count as one blank.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letters = np.concatenate([[0], np.where((codes > 127) | ((codes > 96) & (codes < 123)), codes, 0), [0]]).astype(np.uint32)
    letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)]  # runs of blanks are one
    one = letters * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (letters[1:] + np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (letters[2:] + np.uint32(13))) * np.uint32(0xC2B2AE35)
    return np.bincount(np.concatenate([one, two, three]) >> np.uint32(17), minlength=WIDTH)


@dataclass
class LanguageModel:
    """Learned languages, inverse document frequencies, weights (n-grams by languages) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        vector = counts * self.idf
        return vector @ self.weights / max(float(np.sqrt(vector @ vector)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """A language and its probability; undetermined with 0 when there is no letter or nothing was learned."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chances = softmax(self.logits(gram_counts(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies of all hashed n-grams, counted over every row of the one text column."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding = np.zeros(WIDTH + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for text in batch.iloc[:, 0]:
                holding[:WIDTH] += gram_counts(text) > 0
                holding[WIDTH] += 1
        yield pd.DataFrame({"gram": np.flatnonzero(holding), "n": holding[holding > 0]})

    found = texts.mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    holding = np.zeros(WIDTH + 1)
    holding[found["gram"].to_numpy(np.int64)] = found["n"]
    return np.log((1 + holding[WIDTH]) / (1 + holding[:WIDTH])) + 1


def train(texts: list[str], labels: list[str], idf: np.ndarray, epochs: int = 3, rate: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> LanguageModel:
    """Fits weights on nine tenths of the texts and the temperature on the others."""
    languages = sorted(set(labels))
    rows = [(at := np.flatnonzero(c := gram_counts(t)), c[at].astype(float)) for t in texts]
    vectors = [(at, (x := n * idf[at]) / np.sqrt(x @ x)) for at, n in rows]
    truth = np.array([languages.index(x) for x in labels], int)
    # z and n are the leader's sums of gradients and of their squares; weights follow from them.
    z, n = np.zeros((WIDTH, len(languages))), np.zeros((WIDTH, len(languages)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((1 + np.sqrt(n[at])) / rate + l2)

    aside = np.arange(len(vectors)) % 10 == 9
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(~aside)):
            at, x = vectors[i]
            w = weights(at)
            error = softmax(x @ w)
            error[truth[i]] -= 1
            gradient = np.outer(x, error)
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient ** 2
    model = LanguageModel(languages, idf, weights(slice(None)))
    if aside.any():
        held = np.array([x @ model.weights[at] for (at, x), a in zip(vectors, aside) if a])
        loss = lambda t: -np.log(softmax(held / t)[np.arange(len(held)), truth[aside]] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def draw_texts(spark: SparkSession, usable: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each language, drawn by a hash of the text, so reruns agree."""
    different = usable.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = materialize(different.groupBy("lang").count(), spark, "languages")
    luck = F.shiftrightunsigned(F.xxhash64("text", F.lit("draw")), 11) / float(1 << 53)
    return usable.join(sizes, "lang").where(luck * F.col("count") < per_language).select("text", "lang").distinct()


def learn_languages(spark: SparkSession, labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """A model from ``text`` and ``lang`` of ``labelled``.

    Document frequencies come from all rows, the weights from a sample of about ``per_language``
    texts of each language.  Copies count once in the sample, so no group of copies can fill the
    one task that trains.  Rows without text or language are left out.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    sample = draw_texts(spark, usable, per_language)
    idf = inverse_frequencies(usable.select("text"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "lang": []}), *batches]).sort_values(["text", "lang"])
        rows = rows.sample(frac=1, random_state=0)
        model = train(rows["text"].tolist(), rows["lang"].tolist(), idf)
        yield pd.DataFrame({"languages": [model.languages], "weights": [model.weights.tobytes()], "temperature": [model.temperature]})

    found = sample.coalesce(1).mapInPandas(fit, "languages array<string>, weights binary, temperature double").first()
    if not found or not found["languages"]:
        return LanguageModel([], np.zeros(WIDTH), np.zeros((WIDTH, 0)))
    languages = list(found["languages"])
    return LanguageModel(languages, idf, np.frombuffer(found["weights"]).reshape(WIDTH, -1), found["temperature"])


def predicted_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """``lang`` and ``score`` (0 to 1) of each whole text, as a struct."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([sent.value.predict(t) for t in batch], columns=["lang", "score"])

    return predict(text)


def keep_known_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, min_score: float) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language with a probability of at least ``min_score``."""
    judged = docs.select(F.struct("*").alias("doc"), predicted_language(spark, model, docs["text"]).alias("is"))
    return judged.where((F.col("is.lang") != UNDETERMINED) & (F.col("is.score") >= min_score)).select("doc.*")
