"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder and returns one DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import (codebooks, decontamination, language_models, languages, licenses, lines, manifest, mixing, simhash,
                           token_cache, token_codes, url_rules, vectors)
from claimflow.llm.hot_keys import join_lookup
from claimflow.session import table_path, work_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


#: How sources are mixed: weights in turn, words wanted as a share of all, and most copies of a document.
MIX = {"weights": (3, 1, 2), "share": 1.5, "max_copies": 2}


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of each document, sources weighing 3, 1 and 2 in turn.

    Longer documents hold more connected text and are wanted more often, at most five times for
    three of a very short one.
    """
    docs = _table(spark, sf_dir, "documents").withColumn("liking", 0.75 + F.least(F.length("text"), F.lit(4000)) / 8000)
    plan, _ = mixing.mix_plan(spark, docs, preference="liking", **MIX)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokens_read_back(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Place, length and checksum of the ids of documents, read from the files written for them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codes = token_codes.read_codes(spark, token_codes.write_codes(spark, docs, tokenizer))
    return codes.select("doc_id", "start", "n_tokens", token_codes.ids_crc32(codes["levels"]).alias("ids_crc32"))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids are in the token files, and their checksum."""
    return tokens_read_back(spark, _table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = _table(spark, sf_dir, "documents")
    hits = decontamination.benchmark_hits(spark, docs, _table(spark, sf_dir, "benchmark"))
    hits = hits.select(F.col("doc_id").alias("id"), "text_hash", "items",
                       F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["first"]).cast("long").alias("hit"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.size(decontamination.raw_words(docs["text"])).cast("long").alias("n_words"))
    joined = rows.join(hits, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left")
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(spark, _table(spark, sf_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or whose notices it holds."""
    return licenses.license_scan(spark, _table(spark, sf_dir, "documents"))


def vector_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and survivor of each embedding among those of its label."""
    return vectors.near_vectors(spark, _table(spark, sf_dir, "embeddings"), threshold=0.93)


#: Parts of the web that are judged by hand.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its URL."""
    return url_rules.judge_urls(spark, _table(spark, sf_dir, "pages"), URL_RULES)


def _fold(doc_id: F.Column, folds: int) -> F.Column:
    """The fold of a document by the crc32 of its id; -1 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, by a model that never saw fold 0 of 5."""
    docs = _table(spark, sf_dir, "documents")
    held_out = _fold(docs["doc_id"], 5) == 0
    model = languages.learn_languages(spark, docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), languages.predicted_language(spark, model, docs["text"]).alias("is"))
    return predicted.select("doc_id", "held_out", F.col("is.lang").alias("lang_pred"), "is.score")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document by models that never saw fold 2 of 7."""
    docs = _table(spark, sf_dir, "documents")
    held_out = _fold(F.col("doc_id"), 7) == 2
    model, counts, arcs = language_models.learn(spark, docs.where(~held_out).select("text"))
    scores = language_models.score_texts(spark, docs, model, counts, arcs)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def distinct_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the lines that repeat elsewhere."""
    return lines.drop_repeated_lines(spark, _table(spark, sf_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Merkle tree of the documents, and what it says of copies half of which lost their line ends.

    ``verified`` is false for every document whose text was changed.
    """
    docs = _table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("source", "doc_id", manifest.leaf_digest(*fields, F.col("text")).alias("leaf"),
                         manifest.leaf_digest(*fields, received).alias("received"))
    proofs = manifest.row_proofs(spark, manifest.write_manifest(spark, leaves, "source", "doc_id", "leaf", carry=["received"]))
    joined = F.array_join(F.transform("siblings", lambda run: F.concat(run["before"], run["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(joined, 256).alias("proof_sha256"),
                         manifest.fold(F.col("received"), F.col("siblings")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_counts(spark: SparkSession, sf_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a context of 1024 tokens.

    ``cache`` keeps the counts of texts for later runs; without it they are kept for this run only.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_cache.count_tokens(spark, _table(spark, sf_dir, "documents"), tokenizer, cache or work_path(spark, "token_counts", fresh=True))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding as 16 bytes, with what that loses of it and of all embeddings of its label."""
    codes, books = codebooks.compress_vectors(spark, _table(spark, sf_dir, "embeddings"), parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_lookup(codes, labels, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
