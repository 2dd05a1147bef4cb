"""Keyed upserts into Parquet tables that only ever grow, merged when they are read.

A micro-batch appends the keys it changed, with their full current values, to a partition of its
own. Its cost follows the batch, not the table, and no stored row is ever moved or removed. Readers
take each key's row from the latest batch that has it. A batch that is stopped and replayed appends
the same rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courtcast.sources.incremental import path_exists

BATCH = "batch"


class ChangeTable:
    """A table of ``schema`` keyed by ``key``, stored below ``path`` as batches of changed rows."""

    def __init__(self, path: str, schema: StructType, key: Sequence[str]):
        self.path, self.schema, self.key = path, schema, list(key)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace ``rows``, at most one for each key, as of micro-batch ``batch_id``."""
        out = rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH))
        out.write.mode("append").partitionBy(BATCH).parquet(f"{self.path}/changes")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows, one for each key."""
        stored = StructType([*self.schema.fields, StructField(BATCH, LongType(), True)])
        if not path_exists(spark, f"{self.path}/changes"):
            return spark.createDataFrame([], self.schema)
        changes = spark.read.schema(stored).parquet(f"{self.path}/changes")
        values = F.struct(*[c for c in self.schema.fieldNames() if c not in self.key])
        latest = changes.groupBy(*self.key).agg(F.max_by(values, BATCH).alias("r"))
        return latest.select(*self.key, "r.*").select(*self.schema.fieldNames())
