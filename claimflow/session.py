"""Session helpers: a local session for tests and a shared work folder.

Jobs that persist tables (ingest, merge, bundles, streams) write below the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a local-mode session falls back to a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the test-suite and the timing script use it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("claimflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; when it is unset and Spark runs in
    local mode a new temporary folder is made and registered.  A cluster
    without the setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running claimflow jobs")
    root = tempfile.mkdtemp(prefix="claimflow-")
    spark.sparkContext.setCheckpointDir(root)  # later calls read it from there
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the checkpoint root; ``fresh`` adds a unique run folder."""
    pieces = [checkpoint_root(spark), "claimflow", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(pieces))


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(root, f"{name}.parquet")


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Used before iterative work (cross-validation, tuning, permutations) so
    that every pass reads a written table instead of recomputing the whole
    lineage, and a lost executor costs only a re-read.
    """
    path = work_path(spark, "stage", name, fresh=True)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
