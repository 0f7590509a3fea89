"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in so many is hot; there are at most so many hot keys.
SHARE = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which holds each key once; null is a key too.

    The rows of a hot key are dealt over as many parts as it is too large for one, by the
    task that reads them, and its row of the lookup is repeated for each part.  ``rows`` is
    read three times, so it should be a written table.
    """
    total = rows.count()
    hot = (rows.groupBy(F.col(key).alias("_hot")).agg((F.count("*") * SHARE / max(total, 1)).alias("_share"))
           .where("_share > 1").select("_hot", F.ceil("_share").cast("int").alias("_parts")))

    def with_parts(side: DataFrame) -> DataFrame:
        return side.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot")), "left").drop("_hot")

    left = with_parts(rows).withColumn("_part", F.coalesce(F.pmod(F.spark_partition_id(), "_parts"), F.lit(0))).drop("_parts")
    right = with_parts(lookup).withColumn("_same", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
    right = right.drop("_parts").withColumnRenamed(key, "_key")
    return left.join(right, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_same")), "left").drop("_key", "_part", "_same")
