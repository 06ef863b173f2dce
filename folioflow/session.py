"""Session construction and the shared work folder for written tables.

Jobs that must cut lineage or persist an intermediate table write it under the
folder named by ``spark.checkpoint.dir``; on a cluster that setting must point at
shared storage.  Only a local-mode session without the setting gets a private
scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "folioflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, creating a local one only when
    the session runs in local mode and none is configured."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if sc.master.split("[")[0] != "local":
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="folioflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def _base_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = ensure_checkpoint_dir(spark)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one written table of one run."""
    return f"{_base_dir(spark)}/folioflow/{name}/{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A folder kept across runs (stream checkpoints, maintained tables)."""
    return f"{_base_dir(spark)}/folioflow/{name}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return it read back.

    Reading the written files back cuts the lineage, so an executor lost later
    recomputes from the table instead of from the raw inputs.
    """
    spark = df.sparkSession
    target = path or work_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    # the written schema keeps partition columns typed as they were
    out = spark.read.schema(df.schema).parquet(target)
    return out.select(*df.columns)
