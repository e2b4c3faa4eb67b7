"""Session helpers: building a local session and locating shared folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    Cluster jobs receive their session from the platform; this builder is for tests, benchmarks
    and single-machine use.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("civicspark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # small advisory sizes keep CPU-heavy stages (WKT parsing, grouped pandas steps) spread over
        # all local cores instead of coalescing small shuffles into one task
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    The setting is read from the session. Only when it is unset (single-machine runs, tests) a
    fresh folder under the system temp directory is taken and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    import tempfile

    folder = tempfile.mkdtemp(prefix="civicspark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def unique_suffix() -> str:
    """A short unique token for run-scoped names."""
    return uuid.uuid4().hex[:12]


def table_path(root: str, name: str) -> str:
    """Path of a raw table inside a data folder: one Parquet file or folder per table."""
    return os.path.join(root, f"{name}.parquet")


class Scratch:
    """Intermediate results written once as Parquet under the shared checkpoint folder.

    Writing and reading back cuts lineage like ``checkpoint()`` but computes the plan only once
    and keeps the data columnar. Folders are named per run; ``release`` deletes only folders this
    object created.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = os.path.join(checkpoint_dir(spark), f"{label}-{unique_suffix()}")
        self.paths: list[str] = []
        self.steps = 0

    def keep(self, df):
        path = os.path.join(self.base, f"step-{self.steps:04d}")
        self.steps += 1
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def release(self, path: str) -> None:
        if path not in self.paths:
            return
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        self.paths.remove(path)
