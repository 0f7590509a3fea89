"""Judging web pages by their URL: stated rules first, then rules mined from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import LOWER, UPPER
from claimflow.llm.hot_keys import join_lookup
from claimflow.session import materialize

#: Prefix of the item that carries a label in a mined transaction.
VERDICT = "verdict="


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule (``host/path``, verdict) that fits, as a struct, else null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        of, _, start = rule.partition("/")
        fit = ((host == of) | host.endswith("." + of)) & path.startswith("/" + start)
        fits = F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of a URL: names of the host (``h:``) and words of the path (``p:``); numbers count as one."""
    def parts(text: Column, split: str, kind: str) -> Column:
        return F.transform(F.filter(F.split(text, split), lambda t: t != ""),
                           lambda t: F.concat(F.lit(kind), F.when(t.rlike(r"^[0-9]+$"), "#").otherwise(t)))

    return F.array_distinct(F.concat(parts(host, r"\.", "h:"), parts(path, r"[/._~%+-]+", "p:")))


def token_groups(labelled: DataFrame, min_support: float) -> DataFrame:
    """``token`` and ``group``: the first of the tokens that always occur together, for each that reaches ``min_support``.

    Mining lists every combination of frequent tokens, which doubles with each word of a site's
    template; such words are one item here.  The support bounds the number of rows.
    """
    kinds = labelled.groupBy("tokens").agg(F.count("*").alias("n"))
    held = kinds.select("n", F.xxhash64("tokens").alias("of"), F.explode("tokens").alias("token"))
    # Tokens of the same sets have the same sums of the sets' hashes.
    seen = held.groupBy("token").agg(F.sum("n").alias("n"), F.bit_xor("of").alias("one"), F.bit_xor(F.xxhash64("of", F.lit("again"))).alias("two"))
    places = seen.where(F.col("n") >= min_support * labelled.count()).groupBy("n", "one", "two").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    return places.select(F.col("tokens")[0].alias("group"), F.explode("tokens").alias("token"))


def mine_rules(labelled: DataFrame, groups: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from groups of URL tokens to verdicts: ``antecedent``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and ``verdict``.  A rule needs both least values and must
    make its verdict likelier than it is anyway (lift over 1).
    """
    kinds = labelled.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    items = kinds.join(groups, "token").groupBy("tokens").agg(F.collect_set("group").alias("groups"))
    verdict = F.concat(F.lit(VERDICT), F.col("verdict"))
    baskets = join_lookup(labelled, items, "tokens").select(F.array_append(F.coalesce("groups", F.array().cast("array<string>")), verdict).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    aimed = mined.where(F.col("consequent")[0].startswith(VERDICT) & (F.col("lift") > 1))
    return aimed.select("antecedent", F.expr(f"substring(consequent[0], {len(VERDICT) + 1})").alias("verdict"), "confidence", "support")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]], min_support: float = 0.002,
               min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A stated rule decides where one fits.  The URLs it decides are the labels from which
    FP-growth mines token combinations for the others; of those that a URL holds, the
    one with the highest confidence, then support, then length decides, and ``default``
    where there is none.  Null URLs and those without ``://`` have an empty host and path.
    Repeated rows are judged alike.  URLs with the same tokens are looked up once, by an
    inverted index from tokens to the rules that need them.
    """
    host, path = host_of(pages["url"]), path_of(pages["url"])
    read = pages.select("page_id", host.alias("host"), path.alias("path"), stated_rule(rules, host, path).alias("stated"),
                        F.array_sort(url_tokens(host, path)).alias("tokens"))
    rows = materialize(read, spark, "urls")
    labelled = rows.where("stated is not null").select("tokens", F.col("stated.verdict").alias("verdict"))
    groups = materialize(token_groups(labelled, min_support), spark, "url_tokens")
    learned = materialize(mine_rules(labelled, groups, min_support, min_confidence), spark, "url_rules")
    learned = learned.withColumn("id", F.xxhash64("antecedent", "verdict"))
    index = learned.select("id", F.size("antecedent").alias("need"), "verdict", "confidence", "support", F.explode("antecedent").alias("group"))
    kinds = rows.where("stated is null").select("tokens").distinct()
    # Any token of a group stands for it: the combinations of its tokens all have the same support and confidence.
    parts = kinds.select("tokens", F.explode("tokens").alias("token")).join(groups, "token").groupBy("tokens", "group").agg(F.count("*").alias("length"))
    held = parts.join(index, "group").groupBy("tokens", "id", "need", "confidence", "support", "verdict").agg(
        F.count("*").alias("held"), F.sum("length").alias("length"))
    best = materialize(held.where("held = need").groupBy("tokens").agg(F.max(F.struct("confidence", "support", "length", "verdict")).alias("best")), spark, "url_rules")
    return join_lookup(rows, best, "tokens").select(
        "page_id", "host", "path", "stated.rule", F.coalesce("stated.verdict", "best.verdict", F.lit(default)).alias("verdict"))
