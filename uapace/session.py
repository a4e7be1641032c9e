"""Spark session settings and the shared location for materialised intermediates."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time (one account may hold a large share of rows), and
# the session time zone is pinned so that timestamps and dates do not move with the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "uapace",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


INPUT_A_PARTITION = 4 << 20  # bytes of stored tables, which take many times as much in memory


def fit_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles have partitions enough for tables of this size, so that a task's memory stays bounded.

    Adaptive execution joins those that turn out small, and splits those of a join that hold a large account.
    What the session sets itself is never lowered.
    """
    first, size = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    skewed = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    needed = -(-input_bytes // INPUT_A_PARTITION)
    if needed > int(spark.conf.get(first, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(first, str(needed))
    if not spark.conf.get(size, None):
        spark.conf.set(size, "16m")
    if not spark.conf.get(skewed, None):
        spark.conf.set(skewed, "24m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Without that setting, a local session gets a temporary folder of its own; on a cluster it is
    an error, since executors don't see each other's disks.
    """
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
            folder = tempfile.mkdtemp(prefix="uapace-")
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/uapace/{name}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, input_dir: str, name: str) -> str:
    """The folder for ``name`` that all applications use for ``input_dir``.

    Spark adds a new folder to ``spark.checkpoint.dir`` in each application; this one is beside it.
    """
    root = checkpoint_root(spark).rstrip("/").rpartition("/")[0]
    return f"{root}/uapace-stores/{hashlib.sha256(input_dir.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def materialize(df: DataFrame, name: str = "table", partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    The rows are written to the shared checkpoint folder as a Parquet table and read back:
    computed once (an eager ``checkpoint`` would compute the plan twice), safe against
    lost executors, and later readers get column pruning, filter pushdown and, with
    ``partition_by``, partition pruning.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"tables/{name}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
