"""Token counts of texts, each different text encoded once and its count kept for later runs.

The cache is a folder with one Parquet table for each version of a tokenizer.  A row holds
the digest of a text and its count, so texts are never stored.  Runs only append rows; two
runs that count a text at the same time write equal rows, which count as one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache as remembered

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.hot_keys import join_lookup
from claimflow.session import materialize

COUNT_SCHEMA = "digest binary, n_tokens long"
#: Texts that a worker encodes at once.
AT_ONCE = 100


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file and of the library that reads it."""
    library = sentencepiece if path.endswith(".model") else tokenizers
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library.__name__} {library.__version__} ".encode() + file.read()).hexdigest()


@remembered
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts: ``.model`` files with sentencepiece, others with tokenizers.

    Whole texts are encoded, without tokens for their begin and end.
    """
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(COUNT_SCHEMA).parquet(store).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, cache: str,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``, and all new counts in ``cache``.

    ``normalise`` is applied before texts are told apart and counted.  Give one that makes
    texts equal which the tokenizer can't tell apart, such as ``lower`` for one that lower-cases.
    ``n_bytes`` is the UTF-8 length of the normalised text.  A null text is empty; a null
    ``doc_id`` stays, and repeated rows stay repeated.  Other columns are ignored.
    """
    text = F.coalesce(normalise(F.col("text")), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    store = f"{cache}/{tokenizer_version(tokenizer)}"
    spark.createDataFrame([], COUNT_SCHEMA).write.mode("ignore").parquet(store)

    rows = materialize(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest), spark, "text_digests")
    missing = materialize(rows.select("digest").distinct().join(_stored(spark, store), "digest", "left_anti"), spark, "uncounted")
    # Copies are dropped where they are read. Spark looks for missing digests before that, if these are few, and else after it.
    new = docs.select(digest, text.alias("text")).dropDuplicates(["digest"]).join(missing, "digest", "left_semi")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                lengths = count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(lengths, pa.int64())], ["digest", "n_tokens"])

    new.mapInArrow(counted, COUNT_SCHEMA).write.mode("append").parquet(store)
    return join_lookup(rows, _stored(spark, store), "digest").select("doc_id", "n_bytes", "n_tokens")
