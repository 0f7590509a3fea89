"""Token ids on disk as directly addressable codes.

An id is cut into 8-bit chunks, lowest first.  Level 0 holds the first chunk of every id,
level 1 the second chunk of those ids that have one, and so on; a bitmap beside each level
says which ids go on, and a directory of running counts turns a place in one level into
the place in the next.  Any id can be read by itself, without decoding what comes before.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.session import work_path

#: Bits of the continuation bitmap between two counts of the rank directory.
RANK_STEP = 512
#: Texts between blanks whose ids a worker remembers before it starts anew.
REMEMBERED = 600_000
#: One level: its chunks, its continuation bitmap (empty when no id goes on) and the running counts.
LEVELS = "array<struct<chunks:binary,more:binary,ranks:binary>>"
CODE_SCHEMA = f"shard int, place long, doc_id long, n_tokens long, levels {LEVELS}"


def encode_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of unsigned 32-bit ids."""
    levels = []
    while True:
        rest = ids >> 8
        goes_on = rest > 0
        deeper = bool(goes_on.any())
        more = np.packbits(goes_on, bitorder="little") if deeper else np.empty(0, np.uint8)
        ranks = np.cumsum([0, *np.add.reduceat(goes_on, np.arange(0, len(ids), RANK_STEP))[:-1]], dtype="<u4") if deeper else more
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": ranks.tobytes()})
        if not deeper:
            return levels
        ids = rest[goes_on]


def decode_ids(levels: Sequence[dict[str, bytes]]) -> np.ndarray:
    """All ids of a sequence."""
    ids = np.empty(0, "<u4")
    for level in reversed(levels):
        here = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        if level["more"]:
            goes_on = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(here), bitorder="little").view(bool)
            here[goes_on] |= ids << 8
        ids = here
    return ids


def id_at(levels: Sequence[dict[str, bytes]], place: int) -> int:
    """The id at one place of a sequence, read from at most ``RANK_STEP`` bits a level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * depth)
        if not level["more"] or not level["more"][place >> 3] >> (place & 7) & 1:
            break
        first = place // RANK_STEP
        bits = int.from_bytes(level["more"][first * RANK_STEP // 8:(place >> 3) + 1], "little") & ((1 << place - first * RANK_STEP) - 1)
        place = int.from_bytes(level["ranks"][4 * first:4 * first + 4], "little") + bits.bit_count()
    return value


class WordwiseEncoder:
    """Encodes texts with a byte-level tokenizer, and each text between blanks only once.

    Such a tokenizer never joins a blank to the word before it, so a text may be cut
    before any blank that follows a word.  Texts with a blank after other white space
    are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The little-endian 32-bit ids of every text."""
        cut = [[t] if re.search(r" (?<=\s )", t) or t[:1] == " " else _before_blanks(t) for t in texts]
        new = list(set().union(*cut).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set().union(*cut))
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((t, np.array(e.ids, "<u4").tobytes()) for t, e in zip(part, encoded))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@cache
def shared_encoder(path: str) -> WordwiseEncoder:
    """The encoder of this worker process, which serves task after task."""
    return WordwiseEncoder(path)


def _before_blanks(text: str) -> list[str]:
    first, *others = text.split(" ")
    return [first, *[" " + t for t in others]]


def write_codes(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 0, path: str | None = None) -> str:
    """Tokenizes all documents and writes their codes in ascending order of ``doc_id``; returns the folder.

    Rows are dealt into ranges of ids, so the files follow each other in order; each row
    keeps its shard and its place there.  ``end_id`` closes every document.  A null text
    is empty, a null id comes first, and repeated rows are all written.  Spark commits
    the files, so a task that is lost or runs twice leaves no trace.
    """
    path = path or work_path(spark, "token_codes", fresh=True)
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place, shard = shared_encoder(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(x + end, "<u4") for x in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                lengths = np.array([len(x) for x in ids], np.int64)
                starts = place + np.cumsum(lengths) - lengths
                place += int(lengths.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(ids), pa.int32()), pa.array(starts), part.column(0).cast(pa.int64()), pa.array(lengths),
                     pa.array([encode_ids(x) for x in ids], pa.list_(pa.struct([(k, pa.binary()) for k in ("chunks", "more", "ranks")])))],
                    ["shard", "place", "doc_id", "n_tokens", "levels"])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encoded, CODE_SCHEMA).write.option("compression", "none").parquet(path))
    return path


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``levels``."""
    codes = spark.read.schema(CODE_SCHEMA).parquet(path)
    shards = codes.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    return codes.join(shards.select("shard", before.alias("before")), "shard").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "levels")


def ids_crc32(levels: F.Column) -> F.Column:
    """Unsigned crc32 of a document's ids, each as a little-endian unsigned 32-bit integer."""
    @F.udf("long", useArrow=False)
    def checksum(rows) -> int:
        return zlib.crc32(decode_ids([r.asDict() for r in rows]).tobytes())

    return checksum(levels)
