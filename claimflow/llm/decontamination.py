"""Finding and removing benchmark passages in training documents.

All steps are DataFrame functions.  Windows of words are compared by 64-bit hash against the
benchmark's and every hit is verified on its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: ASCII characters other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Most benchmark windows that are broadcast, at some 200 bytes each.
BROADCAST_WINDOWS = 500_000


def raw_words(text: Column) -> Column:
    """The words of a text as they are written; none for null."""
    return F.coalesce(F.array_remove(F.split(text, BETWEEN), ""), F.array().cast("array<string>"))


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    return raw_words(F.translate(text, UPPER, LOWER))


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _window_hash(hashes: Column, first: Column, length: int) -> Column:
    """The hash of the words from ``first`` on, by their hashes; null where fewer than ``length`` are left.

    It equals the hash of an array of these hashes, but needs no array for each window.
    """
    return F.when(first + length <= F.size(hashes), F.xxhash64(*[F.get(hashes, first + i) for i in range(length)]))


def _item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """One row per distinct window: its hash, its words and the items that hold it (``holders`` is their hash)."""
    items = benchmark.select("item_id", plain_words(benchmark["text"]).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(length)))
    cut = items.select("item_id", "length", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1), lambda at: F.slice("words", at, F.col("length")))).alias("window"))
    return cut.groupBy("window", "length").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")).withColumns(
        {"hash": F.xxhash64(_word_hashes(F.col("window"))), "holders": F.xxhash64("items")})


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``doc_id``, ``text_hash``, ``items`` (ids as sorted strings) and ``spans`` of documents that share a window with an item.

    A window is ``length`` consecutive words of an item; an item of fewer words is one
    window, an item without words has none.  ``spans`` are the merged runs of hit words
    (``first`` and ``end``, words counted from 0).  Rows that repeat both id and text
    give one row; nulls in ids are values like others.  Up to ``BROADCAST_WINDOWS`` distinct windows are sent to
    all tasks, so that texts stay where they are; more are joined by shuffling.
    """
    windows = materialize(_item_windows(benchmark, length), spark, "windows")
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most ``length`` values
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(docs["text"]).alias("words"))
    places = words.withColumn("hashes", _word_hashes(F.col("words"))).select("*", F.posexplode_outer("hashes").alias("first", "word_hash"))
    for_lengths = [F.struct(F.lit(n).alias("length"), _window_hash(F.col("hashes"), F.col("first"), n).alias("hash")) for n in lengths]
    # Without any item one short length stands in; nothing matches it.
    runs = places.select("*", F.inline(F.array(*for_lengths or [F.struct(F.lit(1).alias("length"), F.col("word_hash").alias("hash"))])))
    found = runs.select("doc_id", "text_hash", "first", "hash", "length", F.slice("words", F.col("first") + 1, F.col("length")).alias("run"))
    table = F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows
    # Two comparisons, as an equality would become a second join key and the words of every window would be built for it.
    hits = found.join(table.drop("length"), "hash").where((F.col("run") <= F.col("window")) & (F.col("run") >= F.col("window")))
    hits = hits.select("doc_id", "text_hash", F.struct("first", (F.col("first") + F.col("length")).alias("end")).alias("span"), "holders")
    # A hit carries one number for all items that hold its window; each combination of them is looked up once.
    by_doc = materialize(hits.groupBy("doc_id", "text_hash").agg(
        _merged(F.sort_array(F.collect_set("span"))).alias("spans"), F.sort_array(F.collect_set("holders")).alias("held")), spark, "hits")
    holders = windows.select("holders", "items").dropDuplicates(["holders"])
    items = (by_doc.select("held").distinct().select("held", F.explode("held").alias("holders")).join(holders, "holders")
             .select("held", F.explode("items").alias("item")).groupBy("held").agg(F.sort_array(F.collect_set("item")).alias("items")))
    known = F.coalesce("items", F.array().cast("array<string>")).alias("items")  # an item without id has windows too
    return by_doc.join(items, "held", "left").select("doc_id", "text_hash", known, "spans")


def _merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["first"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<first:int,end:int>>"), add)


def decontaminate(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, length: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    ``remove`` says what goes: whole ``documents`` that hold a window, or only the hit
    words as ``spans``, each with the separators after it.  Other rows stay as they are.
    """
    hits = benchmark_hits(spark, docs, benchmark, length).select(F.col("doc_id").alias("id"), "text_hash", "spans")
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    if remove == "documents":
        return rows.join(hits, same, "left_anti").select("doc.*")
    inside = BETWEEN[1:-2]
    pieces = F.regexp_extract_all("doc.text", F.lit(f"[^{inside}]+[{inside}]*"), F.lit(0))
    kept = F.filter(pieces, lambda _, at: ~F.exists("spans", lambda s: (at >= s["first"]) & (at < s["end"])))
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(
        F.concat(F.regexp_extract("doc.text", f"^[{inside}]*", 0), F.array_join(kept, "")))
    return rows.join(hits, same, "left").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
