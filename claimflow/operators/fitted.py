"""Fitted transformations: statistics learned on one table and applied to others.

A fitted step keeps its statistics as small DataFrames (one row per category
value, or one row of scalars) and applies them with joins.  Those joins carry
no broadcast hint: adaptive execution measures the lookup at run time and
broadcasts it when it is under the broadcast threshold, falling back to a
shuffle join otherwise, so a lookup that grows with the data stays safe.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession


class FittedStep:
    """Base of fitted steps: named lookup tables plus JSON-able parameters."""

    kind = "step"

    def __init__(self, tables: dict[str, DataFrame] | None = None, params: dict | None = None):
        self.tables = dict(tables or {})
        self.params = dict(params or {})

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def save(self, path: str) -> None:
        """Write each lookup as Parquet and the parameters as JSON next to them."""
        spark = next(iter(self.tables.values())).sparkSession if self.tables else None
        for name, t in self.tables.items():
            t.write.mode("overwrite").parquet(f"{path}/{name}")
        meta = {"kind": self.kind, "class": type(self).__name__, "params": self.params,
                "tables": sorted(self.tables)}
        if spark is not None:
            spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
                "overwrite").text(f"{path}/_meta")
        else:
            os.makedirs(path, exist_ok=True)
            with open(os.path.join(path, "_meta.json"), "w") as fh:
                json.dump(meta, fh)

    def frozen(self, spark: SparkSession, path: str) -> "FittedStep":
        """Save the step and return it reloaded, so its lookups are small written tables
        rather than plans that re-read the training data on every use."""
        self.save(path)
        return type(self).load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedStep":
        meta = json.loads(spark.read.text(f"{path}/_meta").first()[0])
        tables = {n: spark.read.parquet(f"{path}/{n}") for n in meta["tables"]}
        return cls(tables, meta["params"])
