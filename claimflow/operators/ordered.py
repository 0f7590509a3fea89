"""Order statistics without one giant partition.

Running sums over a sorted column (ROC and PR curves, AUC, KS statistics,
exact quantiles) would normally need a window with no partition key, which
puts every row in one task.  Here values are first aggregated to one row per
distinct value, then cut into ordered buckets at approximate quantile split
points; the running sum runs inside each bucket in parallel and a small table
of bucket offsets (one row per group and bucket) is added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import materialize

DEFAULT_BUCKETS = 64


def _as_list(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group of its own)."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def cumulative(df: DataFrame, order_col: str, sum_cols: Sequence[str], by=(),
               descending: bool = False, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows at or before each row in ``order_col`` order.

    ``df`` should hold one row per (``by``, ``order_col``) value so that the
    ordering is total; rows with NULL order values are dropped.  With
    ``descending`` the order runs from the largest value down.
    """
    by = _as_list(by)
    sum_cols = list(sum_cols)
    base = df.filter(F.col(order_col).isNotNull())
    key = F.col(order_col)
    fracs = [i / buckets for i in range(1, buckets)]
    splits = base.groupBy(*by).agg(
        F.percentile_approx(key, F.array(*[F.lit(f) for f in fracs]), F.lit(10000)).alias("_splits"))
    # Written once: rows and offsets must see the same splits, and Spark knows the size of a written table.
    splits = materialize(splits, df.sparkSession, "splits")
    if by:
        tagged = join_on(base, splits, by)
    else:
        tagged = base.crossJoin(F.broadcast(splits))
    tagged = tagged.withColumn(
        "_bucket", F.size(F.filter(F.col("_splits"), (lambda s: s > key) if descending else (lambda s: s < key))))
    tagged = tagged.drop("_splits")
    order = key.desc() if descending else key.asc()
    inner = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in sum_cols:
        tagged = tagged.withColumn(f"_in_{c}", F.sum(c).over(inner))
    totals = tagged.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    out = join_on(tagged, offsets, [*by, "_bucket"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    return out.drop("_bucket", *[f"_in_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


# Ranges of values from one power of two to the next: each is a quarter of a percent wide.
RANGES = 256


def _value_range(v: Column) -> Column:
    """A number that never decreases as the value grows, equal for values that are close to each other."""
    size = F.floor(F.least(F.log2(F.abs(v)), F.lit(1024.0)) * RANGES) + 1100 * RANGES
    return F.when(v == 0, 0).otherwise(F.signum(v) * size).cast("int")


def exact_quantiles(df: DataFrame, value_col: str, probs: dict[str, float], by=(), weight: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation, one row per group.

    For ``n`` values the p-quantile sits at 0-based rank ``h = p (n - 1)`` and interpolates
    between ranks ``floor(h)`` and ``floor(h) + 1``.  Rows are counted per group and distinct
    value, and these counts are added up over narrow ranges of values.  Running sums over
    the ranges show where a rank lies, and only the values of that range are put in order,
    so no task holds the rows or all the values of a group.  NULL and NaN values are ignored;
    a group with no value gets NULL.  With ``weight``, a row stands for that many equal ones.
    """
    by = _as_list(by)
    v = F.col(value_col).cast("double")
    counts = df.groupBy(*by, F.when(~F.isnan(v), v).alias("_v")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    counts = materialize(counts.withColumn("_range", _value_range(F.col("_v"))), df.sparkSession, "quantile_counts")
    held = counts.filter(F.col("_v").isNotNull())

    whole = Window.partitionBy(*by, F.lit(0))
    up_to = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = held.groupBy(*by, "_range").agg(F.sum("_n").alias("_n")).select(
        *by, "_range", (F.sum("_n").over(up_to) - F.col("_n")).alias("_before"), "_n", F.sum("_n").over(whole).alias("_size"))
    ranks = []
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_size") - 1)
        for side in (0, 1):
            ranks.append(F.struct(F.lit(name).alias("q"), F.lit(side).alias("side"), (h - F.floor(h)).alias("share"),
                                  F.least(F.floor(h) + side, F.col("_size") - 1).alias("rank")))
    wanted = ranges.select(*by, "_range", "_before", "_n", F.explode(F.array(*ranks)).alias("_w")).filter(
        (F.col("_before") <= F.col("_w.rank")) & (F.col("_w.rank") < F.col("_before") + F.col("_n"))).drop("_n")

    within = Window.partitionBy(*by, "_w.q", "_w.side").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    hits = join_on(held, wanted, [*by, "_range"]).withColumn("_reached", F.col("_before") + F.sum("_n").over(within))
    hits = hits.filter((F.col("_w.rank") < F.col("_reached")) & (F.col("_w.rank") >= F.col("_reached") - F.col("_n")))

    def quantile(name: str) -> Column:
        low, high, share = [F.max(F.when((F.col("_w.q") == name) & (F.col("_w.side") == side), F.col(c)))
                            for side, c in ((0, "_v"), (1, "_v"), (0, "_w.share"))]
        return F.when(low == high, low).otherwise(low + share * (high - low)).alias(name)

    found = hits.groupBy(*by).agg(*[quantile(name) for name in probs])
    return join_on(counts.select(*by).distinct(), found, by, "left").select(*by, *probs) if by else found


def hash_rank(df: DataFrame, key: str, by=(), seed: int = 42, buckets: int = 1024,
              out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based rank of each row within ``by`` in a seeded pseudo-random order.

    The order is ``xxhash64(key, seed)`` with ``key`` breaking ties, so it is
    the same for the same seed and input whatever the partitioning.  Rows are
    spread over ``buckets`` ranges of the hash, each bucket is sorted on its
    own, and each row's rank is its place in the bucket plus the sizes of the
    earlier buckets (a table of at most ``groups x buckets`` rows).  A large
    group is therefore sorted by many tasks, never by one.
    """
    by = _as_list(by)
    h = F.xxhash64(F.col(key), F.lit(seed))
    # the top bits of a uniform hash split a group into near-equal ranges
    b = F.shiftrightunsigned(h, 64 - max(1, (buckets - 1).bit_length())).cast("int")
    tagged = df.withColumn("_h", h).withColumn("_b", b)
    inner = Window.partitionBy(*by, "_b").orderBy(F.col("_h"), F.col(key))
    tagged = tagged.withColumn("_in", F.row_number().over(inner))
    sizes = tagged.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_sz"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_b", F.coalesce(F.sum("_sz").over(before), F.lit(0)).alias("_off"))
    ranked = join_on(tagged, offsets, [*by, "_b"])
    return ranked.withColumn(out, (F.col("_off") + F.col("_in")).cast("long")).drop("_h", "_b", "_in", "_off")


def sorted_rank(df: DataFrame, by, order: Sequence, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``by`` in the total order ``order``.

    ``order`` is a list of Column sort expressions that make the order total
    (end it with a unique key).  Rows are range-partitioned on ``by`` and the
    full order, so a value shared by many rows is still split across tasks by
    the later keys; each range partition is numbered on its own, and the
    sizes of the earlier partitions (one small row per group and partition)
    are added back.
    """
    by = _as_list(by)
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism * 2
    # Written once: both branches below must see the same partition numbers.
    parted = materialize(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()), df.sparkSession, "ranges")
    inner = Window.partitionBy("_pid", *by).orderBy(*order)
    parted = parted.withColumn("_in", F.row_number().over(inner))
    sizes = parted.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_sz"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_pid", F.coalesce(F.sum("_sz").over(before), F.lit(0)).alias("_off"))
    ranked = join_on(parted, offsets, [*by, "_pid"])
    return ranked.withColumn(out, (F.col("_off") + F.col("_in")).cast("long")).drop("_pid", "_in", "_off")
