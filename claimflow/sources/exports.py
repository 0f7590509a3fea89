"""Claim exports in and out: clean ingest, validation with quarantine, and upserts.

Exports are Parquet folders.  Both writers keep runs repeatable: the ingest
overwrites its output table, and the merge writes each new state of the
claims table as a new numbered version folder, so readers of an older
version are never disturbed and a replayed export produces an identical
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import parse_day
from claimflow.functions.money import parse_amount
from claimflow.functions.text import clean_text, strip_ws, yes_flag
from claimflow.sources.tables import latest_per_key

# Yes/no text read as 1 by the ingest (trimmed, lower-cased).
INGEST_YES = ("yes", "y", "true", "1")

# Columns of the clean claims table, in order.
CLEAN_COLUMNS = ("claim_ref", "period", "client_code", "qualified_on", "family", "category", "subcategory",
                 "amount", "private_bank", "label", "exported_at")


def union_exports(exports: dict[str, DataFrame]) -> DataFrame:
    """Stack exports whose columns differ, tagging each row with its period; absent columns are NULL."""
    out = None
    for period, df in exports.items():
        tagged = df.withColumn("period", F.lit(period))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def blank(c) -> "F.Column":
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (strip_ws(col) == "")


def clean_claims(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest export per claim, parsed and normalised, and the rows sent to quarantine.

    Rows without a claim reference cannot be reduced and go to quarantine
    as they are; after the reduction, claims whose family is missing or
    blank go there too.  Returns ``(clean, quarantine)``.
    """
    no_key = raw.filter(F.col("claim_ref").isNull()).withColumn("reason", F.lit("claim_ref"))
    latest = latest_per_key(raw.filter(F.col("claim_ref").isNotNull()), "claim_ref", "exported_at")
    no_family = latest.filter(blank("family")).withColumn("reason", F.lit("family"))
    kept = latest.filter(~blank("family"))
    clean = kept.select(
        "claim_ref", "period", "client_code", parse_day("qualified_on").alias("qualified_on"),
        clean_text("family").alias("family"), clean_text("category").alias("category"),
        clean_text("subcategory").alias("subcategory"), parse_amount("amount_requested").alias("amount"),
        yes_flag("private_bank", INGEST_YES).alias("private_bank"), F.col("justified").cast("int").alias("label"),
        "exported_at")
    quarantine = no_key.unionByName(no_family)
    return clean, quarantine


def write_clean_claims(clean: DataFrame, quarantine: DataFrame, out: str) -> None:
    """Write the claims table partitioned by period and the quarantine next to it, replacing earlier runs."""
    clean.write.mode("overwrite").partitionBy("period").parquet(f"{out}/claims")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")


def read_clean_claims(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/claims").select(*CLEAN_COLUMNS)


# Checks an ingest applies to raw export rows: name and failing condition.
def validation_checks() -> dict[str, "F.Column"]:
    return {
        "claim_ref_missing": F.col("claim_ref").isNull(),
        "client_code_invalid": F.col("client_code").isNull() | ~F.col("client_code").rlike(r"^[0-9]{9}$"),
        "qualified_on_invalid": parse_day("qualified_on").isNull(),
        "amount_unreadable": parse_amount("amount_requested").isNull(),
        "label_invalid": F.col("justified").isNull() | ~F.col("justified").isin(0, 1),
        "family_missing": blank("family"),
    }


def validate_export(df: DataFrame, table_name: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows failing each check, plus exact duplicate rows, in one pass over the export.

    Duplicates are rows identical to an earlier one in every column.  Identical
    rows are counted first (map-side, so a hot duplicate costs nothing) and each
    different row is checked once.  With ``quarantine_path`` every different row
    that fails is written there once, with the names of the checks it fails
    (``failed_checks``) and how often it stands in the export (``times_seen``).
    """
    checks = validation_checks()
    seen = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("times_seen"))
    one = seen.agg(F.coalesce(F.sum("times_seen"), F.lit(0)).alias("_rows"),
                   *[F.sum(F.when(cond, F.col("times_seen"))).alias(name) for name, cond in checks.items()],
                   F.sum(F.col("times_seen") - 1).alias("duplicate_row"))
    names = [*checks, "duplicate_row"]
    rows = one.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(n).alias("check_name"),
                 F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failing"),
                 F.col("_rows").cast("bigint").alias("rows")) for n in names])))
    if quarantine_path is not None:
        repeated = {"duplicate_row": F.col("times_seen") > 1}
        failed = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in (checks | repeated).items()]), lambda x: x.isNotNull())
        bad = seen.withColumn("failed_checks", failed).filter(F.size("failed_checks") > 0)
        bad.write.mode("overwrite").parquet(quarantine_path)
    return rows


class VersionedTable:
    """A Parquet table kept as numbered version folders ``v=00000``, ``v=00001``, ...

    ``merge`` upserts rows by key: a row replaces the stored one only when
    its order column is later, so replaying an export changes nothing and
    the order of merges does not matter.  Each merge writes a new version;
    old versions stay readable.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "claim_ref", order: str = "exported_at"):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def version(self) -> int | None:
        v = self._versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no version of {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={v:05d}")

    def create(self, df: DataFrame) -> int:
        """Write the first version from ``df`` (reduced to one row per key)."""
        return self._write(latest_per_key(df, self.key, self.order), 0)

    def merge(self, updates: DataFrame) -> int:
        """Upsert ``updates`` into the latest version and write the result as the next version."""
        v = self.version()
        if v is None:
            return self.create(updates)
        current = self.read(v)
        cols = current.columns
        both = current.withColumn("_stored", F.lit(1)).unionByName(updates.select(*cols, F.lit(0).alias("_stored")))
        merged = latest_per_key(both, self.key, [self.order, "_stored"])  # of equal times the stored row stays
        return self._write(merged.drop("_stored"), v + 1)

    def _write(self, df: DataFrame, v: int) -> int:
        df.write.mode("overwrite").parquet(f"{self.path}/v={v:05d}")
        return v

