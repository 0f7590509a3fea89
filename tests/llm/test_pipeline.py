"""The whole corpus pipeline on documents made up for the test."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from claimflow.llm import languages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = {"en": "the river mill children watch boats evening garden stone light under bridge winter story often walks towards market bread".split(),
              "fr": "la rivière moulin enfants regardent bateaux soir jardin pierre lumière sous pont hiver histoire souvent marche vers marché pain".split()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """60 different texts, 3 copies of one of them, one with a benchmark passage, and texts without a language."""
    rng = random.Random(11)
    text = lambda lang: " ".join(rng.choice(VOCABULARY[lang]) for _ in range(60))
    rows = [(i, text("en" if i % 2 else "fr"), "en" if i % 2 else "fr", "ab"[i % 3 == 0], 1) for i in range(60)]
    rows += [(100 + i, rows[7][1], "en", "a", 1) for i in range(3)]
    passage = " ".join(f"item{i}" for i in range(12))
    rows += [(200, f"{text('en')} {passage} {text('en')}", "en", "a", 1), (300, None, "en", "a", None), (301, "12 !", None, None, 4)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_remove_what_they_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), spark, "corpus")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    different = set(range(60))
    assert kept["language identification"] == different | {100, 101, 102, 200}
    assert len(kept["near-duplicate removal"] & {7, 100, 101, 102}) == 1
    assert kept["near-duplicate removal"] - {100, 101, 102} | {7} == different | {200}
    assert kept["benchmark decontamination"] == kept["near-duplicate removal"] - {200}


def test_token_files_follow_each_other(spark, folder):
    rows = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows) and len(rows) > 40
    place = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (place, len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) + 1)
        place += r.n_tokens


def test_document_frequencies_count_every_text(spark):
    texts = ["abc", "abd", "abc", "xyz"]
    idf = languages.inverse_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"))
    holding = sum((languages.gram_counts(t) > 0).astype(int) for t in texts)
    assert idf == pytest.approx(np.log(5 / (1 + holding)) + 1)
    none = languages.inverse_frequencies(spark.createDataFrame([], "text string"))
    assert set(none) == {1.0}


def test_only_clear_languages_are_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = languages.learn_languages(spark, docs)
    named_like_results = docs.withColumn("is", F.lit("x")).withColumn("doc", F.lit(1))
    kept = languages.keep_known_languages(spark, named_like_results, model, 0.5)
    assert kept.columns == [*docs.columns, "is", "doc"] and kept.count() == 64
    assert languages.keep_known_languages(spark, docs, model, 1.1).count() == 0
