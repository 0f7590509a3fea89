"""Profiles of a claims table: summaries, histograms, top groups and pair trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.metrics import ratio
from claimflow.operators.ordered import exact_quantiles, join_on

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def numeric_profile(df: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """Count, minimum, quartiles, mean and maximum per column, for all rows and per label value.

    Groups are ``'all'`` and the 0/1 label as text; rows with no label count
    only in ``'all'``.  Every (column, group) pair of the grid appears, with NULL
    statistics when it holds no value.
    """
    spark = df.sparkSession
    lab = F.col(label).cast("string")
    groups = F.when(lab.isNull(), F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), lab))
    long = (df.select(F.explode(groups).alias("grp"), *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot("grp", list(cols), "feature", "value"))
    v = F.col("value")
    long = long.filter(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    agg = long.groupBy("feature", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.avg("value").alias("mean"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, "value", QUARTILES, by=["feature", "grp"])
    grid = spark.createDataFrame([(c, g, i) for i, c in enumerate(cols) for g in ("all", "0", "1")],
                                 "feature string, grp string, _ord int")
    out = join_on(join_on(grid, agg, ["feature", "grp"], "left"), q, ["feature", "grp"], "left")
    return out.select(
        "feature", F.col("grp").alias("label"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "min", "q1", "median", "q3", "mean", "max", "_ord").orderBy("_ord", "label").drop("_ord")


def histogram(df: DataFrame, value: str, bins: int = 20, by: str = "label", missing: str = "none") -> DataFrame:
    """Equal-width counts of positive ``value`` per ``by`` group, every bin listed, last bin closed.

    The edges span the minimum and maximum over all groups; when they are
    equal every value falls in bin 1.  A group without positive values has
    empty bins.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    group = F.coalesce(F.col(by).cast("string"), F.lit(missing)).alias("grp")
    pos = df.select(group, v.alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v") & (F.col("v") > 0) & (F.col("v") != F.lit(float("inf"))))
    edges = pos.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins)
    cell = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.lit(bins))).cast("int")
    counts = pos.crossJoin(F.broadcast(edges)).select("grp", cell.alias("bin")).groupBy("grp", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    numbers = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = df.select(group).distinct().crossJoin(F.broadcast(numbers)).crossJoin(F.broadcast(edges))
    out = grid.join(counts, ["grp", "bin"], "left")
    return out.select(
        F.col("grp").alias(by), "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")).orderBy(by, "bin")


def top_group_means(df: DataFrame, by: str, value: str, k: int = 15, min_count: int = 10) -> DataFrame:
    """The ``k`` groups with the highest mean ``value`` among those with at least ``min_count`` rows."""
    g = df.filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("claims"), F.avg(value).alias("mean_value")).filter(F.col("claims") >= min_count)
    w = Window.orderBy(F.col("mean_value").desc(), F.col(by))
    # the group table holds one row per distinct value, so this window is small
    return g.select(F.row_number().over(w).cast("int").alias("rank"), by, F.col("claims").cast("bigint"),
                    "mean_value").filter(F.col("rank") <= k)


def top_values(df: DataFrame, cols: Sequence[str], k: int = 10, missing: str = "unknown") -> DataFrame:
    """The ``k`` commonest values of each column with their share of all rows."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value").withColumn("value", F.coalesce("value", F.lit(missing)))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("claims"))
    w = Window.partitionBy("column_name")
    ranked = counts.select("*", F.sum("claims").over(w).alias("_all"),
                           F.row_number().over(w.orderBy(F.col("claims").desc(), "value")).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int"), "value", F.col("claims").cast("bigint"),
        ratio("claims", "_all").alias("share"))


def pair_trends(df: DataFrame, pairs: Sequence[tuple[str, str]], min_rows: int = 10) -> DataFrame:
    """Pearson correlation and least-squares line of ``y`` on ``x`` for each pair, in one aggregate.

    Statistics are NULL when a pair has ``min_rows`` or fewer complete rows.
    """
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(xs, ys).alias(f"r{i}"),
                 F.regr_slope(ys, xs).alias(f"s{i}"), F.regr_intercept(ys, xs).alias(f"c{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").cast("bigint").alias("n"),
                     F.col(f"r{i}").alias("r"), F.col(f"s{i}").alias("slope"), F.col(f"c{i}").alias("intercept"))
            for i, (x, y) in enumerate(pairs)]
    out = one.select(F.inline(F.array(*rows)))
    ok = F.col("n") > min_rows
    return out.select("x", "y", "n", *[F.when(ok, F.col(c)).alias(c) for c in ("r", "slope", "intercept")])
