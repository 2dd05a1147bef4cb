"""Small helpers that the operators share: written intermediate tables and joins of known size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.sources.storage import materialize

#: A join side is broadcast only when its counted rows take no more than this.
BROADCAST_BYTES = 24 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    It is then computed once, and a lost executor costs only a read of files.
    """
    return materialize(df, df.sparkSession, name)


def join_side(df: DataFrame, bytes_per_row: int) -> DataFrame:
    """Mark a written table for broadcast if its counted size allows; else leave the join to a shuffle."""
    return F.broadcast(df) if df.count() * bytes_per_row <= BROADCAST_BYTES else df
