"""Publishing tables so that a rerun replaces earlier output without deleting anything.

Every write goes to a new version folder ``<table>/v=<version>/`` (optionally partitioned below
it). A version counts once Spark's commit has written its ``_SUCCESS`` marker. Readers take, for
every partition (or for the whole table when it is not partitioned), the newest committed version
that holds it. So

* a rerun of a whole job replaces its output,
* a rerun of one day, or a replayed streaming batch, replaces just that partition,
* readers never see a half-written version, and nothing is ever removed.

Old versions stay until an operator prunes them; folder listing happens on the Spark driver, from
metadata only.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_COLUMN = "v"
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def new_version() -> str:
    """Sortable by creation time (nanoseconds), unique by a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    table_dir: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new version of the table; returns the version id."""
    version = version or new_version()
    if partition_by:
        # Gather each partition's rows into few tasks (adaptive execution splits big ones and
        # merges small ones), so a partitioned write makes a few files per partition, not one
        # per task and partition.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{table_dir.rstrip('/')}/{VERSION_COLUMN}={version}")
    return version


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _child_dirs(fs, hpath) -> list:
    return [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory() and "=" in s.getPath().getName()]


def _committed(spark: SparkSession, table_dir: str, after: str = "") -> tuple[object, list]:
    """The table's file system, and (name, folder) of every committed version after the given one, oldest first.

    Folders of earlier versions are not opened.
    """
    fs, root = _fs(spark, table_dir.rstrip("/"))
    found = _child_dirs(fs, root) if fs.exists(root) else []
    versions = [(d.getName(), d) for d in found if d.getName().startswith(f"{VERSION_COLUMN}=")]
    versions = [v for v in versions if v[0] > f"{VERSION_COLUMN}={after}"]
    return fs, sorted((v for v in versions if fs.exists(v[1].suffix("/_SUCCESS"))), key=lambda v: v[0])


def committed_versions(spark: SparkSession, table_dir: str, after: str = "") -> list[str]:
    """Ids of the table's committed versions after the given one, oldest first."""
    return [name.removeprefix(f"{VERSION_COLUMN}=") for name, _ in _committed(spark, table_dir, after)[1]]


def current_paths(spark: SparkSession, table_dir: str, partition_by: Sequence[str] = (), after: str = "") -> list[str]:
    """Folders holding the current content: the newest committed version of every partition.

    With ``after``, only versions later than that one count.
    """
    fs, versions = _committed(spark, table_dir, after)
    if not partition_by:
        return [versions[-1][1].toString()] if versions else []
    newest: dict[str, str] = {}
    for _, vdir in versions:
        level = [(vdir, "")]
        for _ in partition_by:
            level = [(child, f"{rel}/{child.getName()}") for d, rel in level for child in _child_dirs(fs, d)]
        for leaf, rel in level:
            newest[rel] = leaf.toString()
    return sorted(newest.values())


def read_paths(
    spark: SparkSession,
    table_dir: str,
    paths: Sequence[str],
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the given version folders of a table; partition columns come back as text."""
    full = T.StructType(
        [*schema.fields, T.StructField(VERSION_COLUMN, T.StringType())]
        + [T.StructField(p, T.StringType()) for p in partition_by]
    )
    if not paths:
        return spark.createDataFrame([], full).drop(VERSION_COLUMN)
    reader = spark.read.format(fmt).schema(full).option("basePath", table_dir.rstrip("/"))
    if options:
        reader = reader.options(**options)
    return reader.load(list(paths)).drop(VERSION_COLUMN)


def read_current(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The current content of a published table.

    ``schema`` is the data schema; partition columns are read back as text from folder names.
    """
    paths = current_paths(spark, table_dir, partition_by)
    return read_paths(spark, table_dir, paths, schema, partition_by, fmt, options)
