"""From raw documents to token files, in five stages.

Each stage takes the session, the documents that the stage before kept and the data folder,
and returns a DataFrame; all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm import decontamination, languages, mixing, queries, simhash
from claimflow.session import materialize, table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are clearly in a language of the labelled ones."""
    return languages.keep_known_languages(spark, docs, languages.learn_languages(spark, docs), min_score=0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(spark, docs, shingle=3, max_bits=3)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(spark, docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their shares."""
    return mixing.mixed(spark, docs, **queries.MIX)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the ids of all documents and returns where each one is."""
    return queries.tokens_read_back(spark, docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixing", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; every stage is a written table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, "corpus")
    return docs
