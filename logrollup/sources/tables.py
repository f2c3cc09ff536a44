"""Landed topic tables: one Parquet table per topic, with the message coordinates as columns.

A table is ``<tables_dir>/<name>.parquet``, either a single file or a folder of part files; both
read the same way in batch and as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logrollup.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a landed topic table with its declared schema (no schema inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_messages")


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same table as a file stream: each newly landed part file becomes input.

    The path is given as a one-name glob so that a table landed as a single file and one landed as
    a folder of part files are both accepted by the file stream source.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base, leaf = tables_dir.rstrip("/"), f"{name}.parquet"
    return reader.parquet(f"{base}/{{{leaf}}}")
