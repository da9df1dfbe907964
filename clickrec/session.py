"""Shared-storage helpers: where jobs write tables and checkpoints.

On a cluster the shared folder comes from ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh folder of its own, so nothing is ever written to one
executor's local disk on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "clickrec.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickrec-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``clickrec.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/clickrec-output"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table, unique to this call."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, spark: SparkSession, name: str, path: str | None = None,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and return the table read back, which also cuts its lineage."""
    target = path or new_output_path(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so a lost executor never replays its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
