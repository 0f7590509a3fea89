"""Result tables as CSV and JSON files, read back with the schema they were written with.

CSV cannot tell a NULL from an empty string unless told; the writer marks
NULL with a token that no value uses and keeps empty strings quoted, so a
round trip returns exactly the rows written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Token that stands for NULL in written CSV files.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("header", True).option("nullValue", CSV_NULL)
     .option("emptyValue", '""').csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.option("header", True).option("nullValue", CSV_NULL).option("emptyValue", "")
            .schema(schema).csv(path))


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both tables hold the same multiset of rows (NULLs compare equal)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
