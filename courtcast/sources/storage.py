"""Shared storage: where jobs write their tables, and how they write them.

Every written table goes under one folder that all executors can reach. The
folder comes from the session's ``spark.checkpoint.dir`` (or the context's
checkpoint directory); the library never picks a folder itself. Each job run takes a new sub-folder, so
reruns never clobber each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and written tables.

    That is ``spark.checkpoint.dir``, or else the context's checkpoint directory. A session
    without either is an error: any other folder might not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/courtcast/{job}/{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
) -> None:
    """Overwrite a Parquet table; with ``dynamic`` only the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(
    df: DataFrame,
    spark: SparkSession,
    job: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: a lost executor re-reads the written files instead of
    recomputing the whole upstream plan.
    """
    path = run_dir(spark, job)
    write_parquet(df, path, partition_by)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
