"""Token counts, vector codes and joins on hot keys against plain Python."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimflow.llm import codebooks, queries, token_cache
from claimflow.llm.hot_keys import join_lookup


def test_hot_keys_find_their_row(spark):
    rows = spark.range(20_000, numPartitions=16).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("key"))
    lookup = spark.createDataFrame([("hot", 1), (None, 2), ("4", 3), ("absent", 4)], "key string, value int")
    found = {r.id: r.value for r in join_lookup(rows, lookup, "key").collect()}
    assert found == {i: {0: 1, 1: 3 if i == 4 else None, 2: 2}[i % 3] for i in range(20_000)}
    assert join_lookup(rows.limit(0), lookup, "key").count() == 0


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_library(spark, odd_docs, no_docs, tmp_path, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    docs = odd_docs.union(odd_docs.limit(1).withColumn("text", F.lit("made up <|endoftext|> and</s> <s> more")))
    if file.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    expected = Counter((d.doc_id, len((d.text or "").encode()), len(encode(d.text or ""))) for d in docs.collect())
    assert Counter(map(tuple, token_cache.count_tokens(spark, docs, path, str(tmp_path)).collect())) == expected
    assert token_cache.count_tokens(spark, no_docs, path, str(tmp_path)).count() == 0


def test_only_new_texts_are_encoded(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = f"{tmp_path}/{token_cache.tokenizer_version(path)}"

    def count(*texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = token_cache.count_tokens(spark, docs, path, str(tmp_path), normalise=F.trim)
        return [r.n_tokens for r in found.orderBy("doc_id").collect()], spark.read.parquet(store).count()

    assert count("one two", " one two", "three", None) == ([2, 2, 1, 0], 3)
    assert count("three", "four four", "") == ([1, 2, 0], 4)
    # A count that two runs stored, and a made-up one that shows that stored counts are used.
    digest = F.unhex(F.sha2(F.lit("five"), 256)).alias("digest")
    for _ in range(2):
        spark.range(1).select(digest, F.lit(77).cast("long").alias("n_tokens")).write.mode("append").parquet(store)
    assert count("five", "one two") == ([77, 2], 6)


def plain_codes(vectors, parts, entries, rounds):
    """Every part compared with every entry."""
    ints = np.array([[math.floor(256 * x) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    book = ints[:entries].copy()
    for turn in range(rounds + 1):
        squares = ((ints[:, None] - book[None]) ** 2).sum(-1)
        picks = squares.argmin(1)
        if turn == rounds:
            return ["".join(f"{p:02x}" for p in row) for row in picks], squares.min(1).sum(1).tolist(), book.swapaxes(0, 1)
        for part in range(parts):
            for entry in set(picks[:, part]):
                own = ints[picks[:, part] == entry, part]
                book[entry, part] = [int(s) // len(own) for s in own.sum(0)]


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_codes_equal_a_full_comparison(spark, spread):
    """The small spread gives many equal parts and equal distances."""
    vectors = np.random.default_rng(7).normal(size=(700, 24)) * spread
    odd = [(1000, None, 1), (1001, [math.nan] * 24, 1), (1002, [None] * 24, 1), (1003, [math.inf] + [0.0] * 23, 1), (-5, [1.0, 2.0], 1), (1004, [], None)]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*odd, *rows[::-1]], "vec_id long, embedding array<double>, label int").repartition(5)
    codes, book = codebooks.compress_vectors(spark, table, parts=8, entries=32)
    expected, errors, entries = plain_codes(vectors, 8, 32, 2)
    found = codes.orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(i, i % 3 or None, expected[i], errors[i]) for i in range(700)]
    assert (book == entries).all()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, -0.001], "a"), (1, [1.0, -0.001], "a")], "vec_id long, embedding array<float>, label string")
    codes, book = codebooks.compress_vectors(spark, table, parts=2)
    assert [tuple(r) for r in codes.collect()] == [(1, "a", "0000", 0)] * 2
    assert book.tolist() == [[[256], [256]], [[-1], [-1]]]
    codes, book = codebooks.compress_vectors(spark, table.limit(0))
    assert codes.count() == 0 and not book.size


def test_queries_over_stored_tables(spark, odd_docs, tmp_path):
    """Damaged texts fail, labels share their errors, and limits follow the counts."""
    odd_docs.drop("hash", "copies").write.parquet(f"{tmp_path}/documents.parquet")
    changed = {r.doc_id for r in odd_docs.collect() if r.text and "\n" in r.text and zlib.crc32(str(r.doc_id).encode()) % 2 == 0}
    proofs = queries.dataset_manifest(spark, str(tmp_path))
    assert {r.doc_id for r in proofs.where("not verified").collect()} == changed != set()
    assert [r.doc_id for r in queries.token_counts(spark, str(tmp_path)).where("over_limit").collect()] == [301]
    vectors = [(i, [float(i * j % 7) for j in range(32)], i % 2 or None) for i in range(200)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.vector_codes(spark, str(tmp_path)).collect()
    assert {r.label_error for r in rows} == {sum(r.error for r in rows if r.vec_id % 2 == k) for k in (0, 1)}
