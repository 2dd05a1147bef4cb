"""Readers for the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a landed CSV table with a header: columns are bound by name, then cast to the declared types.

    A schema handed to the CSV reader binds by position, so the file is read as text and
    each declared column is selected and cast by its header name; extra columns are ignored. A
    value that isn't of its column's type, such as ``N/A`` for a price, is missing.
    """
    raw = spark.read.option("header", True).csv(path)
    schema = schemas.INPUTS[name]
    return raw.select([raw[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])
