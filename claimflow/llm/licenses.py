"""Finding licence notices in documents by exact set containment.

All steps are DataFrame functions.  A notice counts as found when a passage of its own length
holds at least ``threshold`` of its distinct words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.decontamination import plain_words
from claimflow.session import materialize

#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices and licence texts, with their labels.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
            "this permission notice shall be included in all copies or substantial portions of the Software."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
               "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
               "either express or implied."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]


def notice_table(spark: SparkSession) -> DataFrame:
    """The usual notices as ``label`` and ``text``."""
    return spark.createDataFrame(NOTICES, "label string, text string")


def _blocks(words: Column, span: int) -> Column:
    """Runs of ``2 * span`` words, one starting every ``span`` words: any ``span`` words lie whole in one of them."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - span, F.lit(1)), F.lit(span))
    return F.transform(starts, lambda at: F.slice(words, at, 2 * span))


def _closest(words: Column, notice: Column, length: Column) -> Column:
    """The most distinct words of a notice that ``length`` words in a row hold."""
    starts = F.filter(F.sequence(F.lit(1), F.size(words)), lambda at: F.array_contains(notice, F.element_at(words, at)))
    return F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect(F.slice(words, at, length), notice))))


def find_notices(spark: SparkSession, docs: DataFrame, notices: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``doc_id``, ``text_hash``, ``label`` and ``score``: the largest share of a notice's words in a passage of its length.

    An exact set-similarity join.  Words are ordered from the rarest to the most frequent among the
    blocks; a notice and a block that share enough words must share one in the first part
    of both (prefix), the block must be long enough (length), and enough words must follow
    the shared one (position).  Words that no notice has cannot count and are left out
    before the join.  Notices without words match nothing.  Blocks are twice as long as
    the longest notice and overlap by half, so line breaks don't hide a notice.  In the blocks
    that hold enough words, these must also stand together: in as many words as the notice
    has, and a few more where ``threshold`` allows other words between them.
    """
    wanted = notices.select(F.xxhash64("label", "text").alias("notice"), "label", plain_words(notices["text"]).alias("words"))
    wanted = materialize(wanted.select("notice", "label", F.size("words").alias("n_words"), F.array_distinct("words").alias("words"))
                         .where("n_words > 0").withColumn("length", F.ceil(F.col("n_words") / threshold).cast("int")).withColumn("need", F.ceil(F.size("words") * threshold - 1e-9).cast("int")), spark, "notices")
    span, least, vocabulary = wanted.agg(F.max("length"), F.min("need"), F.array_distinct(F.flatten(F.collect_set("words")))).first()
    known = F.array(*[F.lit(w) for w in vocabulary]).cast("array<string>")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), plain_words(docs["text"]).alias("words"))
    blocks = texts.select("doc_id", "text_hash", F.posexplode_outer(_blocks(F.col("words"), span or 1)).alias("nth", "block")).select(
        "doc_id", "text_hash", "nth", F.array_sort(F.array_intersect("block", known)).alias("block"))
    # Blocks with the same words are one: each is compared once, whatever number of documents has it.
    found = materialize(blocks.where(F.size("block") >= (least or 1)), spark, "blocks")
    sets = found.groupBy("block").count()
    tokens = materialize(sets.select(F.xxhash64("block").alias("set"), "count", F.size("block").alias("n"), F.explode("block").alias("word")), spark, "blocks")
    order = materialize(tokens.groupBy("word").agg(F.sum("count").alias("frequency")), spark, "blocks")

    def places(rows: DataFrame, key: str) -> DataFrame:
        rarest = Window.partitionBy(key).orderBy(F.coalesce("frequency", F.lit(0)), "word")
        return rows.join(order, "word", "left").withColumn("place", F.row_number().over(rarest))

    needles = places(wanted.select("notice", "need", F.size("words").alias("m"), F.explode("words").alias("word")), "notice")
    prefix = needles.where("place <= m - need + 1").select("word", "notice", "need", "m", F.col("place").alias("at"))
    enough = (F.col("n") >= F.col("need")) & (F.least(F.col("m") - F.col("at"), F.col("n") - F.col("place")) + 1 >= F.col("need"))
    candidates = places(tokens, "set").join(prefix, "word").where(enough & (F.col("place") <= F.col("n") - F.col("need") + 1)).select("set", "notice").distinct()
    shared = (candidates.join(sets.select("block", F.xxhash64("block").alias("set")), "set").join(wanted, "notice")
              .withColumn("score", F.size(F.array_intersect("block", "words")) / F.size("words")).where("score >= need / size(words)"))
    # Few blocks get this far; their words are read again, in order.
    near = materialize(found.join(shared.select("block", "notice"), "block").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("nth", "notice")).alias("places")), spark, "blocks")
    near = near.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "places")
    again = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(near, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    passages = again.select("doc_id", "text_hash", plain_words(F.col("text")).alias("words"), "places").select(
        "doc_id", "text_hash", "words", F.explode("places").alias("place")).select(
        "doc_id", "text_hash", F.slice("words", F.col("place.nth") * (span or 1) + 1, 2 * (span or 1)).alias("passage"), "place.notice")
    held = passages.join(wanted, "notice").withColumn("held", _closest(F.col("passage"), F.col("words"), F.col("length"))).where("held >= need")
    return held.groupBy("doc_id", "text_hash", "label").agg(F.max(F.col("held") / F.size("words")).alias("score"))


def license_scan(spark: SparkSession, docs: DataFrame, notices: DataFrame | None = None, threshold: float = 0.9) -> DataFrame:
    """One row per document: where licences are named, and which notices it holds.

    ``n_base`` counts the places where the words of a phrase stand consecutively,
    ``first_word`` and ``last_word`` are the first and last of them (words from 0, else
    null), ``base_labels`` are their labels and ``labels`` adds those of the notices
    found, both distinct, sorted and comma-joined.  ``score`` is the best containment,
    0 without a notice.  Null texts have no words; rows that repeat come back repeated.
    """
    found = find_notices(spark, docs, notices if notices is not None else notice_table(spark), threshold)
    by_doc = found.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.collect_set("label").alias("more"), F.max("score").alias("score"))
    naming = F.lower("text").contains("license")  # few texts need their words looked through
    words = F.when(naming, plain_words(docs["text"])).otherwise(F.array().cast("array<string>"))

    def stands(phrase: str, at: Column) -> Column:
        holds = F.lit(True)
        for i, word in enumerate(phrase.split()):
            holds &= F.try_element_at("words", at + 1 + i).eqNullSafe(F.lit(word))
        return holds

    label = lambda at: F.coalesce(*[F.when(stands(p, at), F.lit(name)) for p, name in PHRASES.items()])
    places = F.filter(F.transform("words", lambda _, at: F.struct(at.alias("at"), label(at).alias("label"))), lambda p: p["label"].isNotNull())
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(plain_words(docs["text"])).cast("long").alias("n_words"), words.alias("words"))
            .withColumn("places", places).drop("words"))
    joined = rows.join(by_doc, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    base = F.array_sort(F.array_distinct("places.label"))
    every = F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"), F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
