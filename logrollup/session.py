"""Session settings and the shared working folder.

Jobs that materialise intermediate results (``checkpoint()``) or keep streaming checkpoints need a
folder every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings for the statistics jobs at scale: adaptive execution re-plans shuffles at run time
# (coalescing small partitions, splitting skewed join partitions), and streaming state lives in
# RocksDB, off the heap. Its rows are not counted, as that looks every key up once more. Size
# spark.sql.shuffle.partitions for the deduplicating shuffle of the whole log table (about one
# partition per 128 MB of narrow rows); adaptive execution coalesces the small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str = "logrollup", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder (``spark.checkpoint.dir``).

    In local mode without the setting, a fresh folder is made and registered as the checkpoint
    folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="logrollup-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


_MADE_HERE: set[str] = set()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    folder = f"{shared_dir(spark)}/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"
    _MADE_HERE.add(folder)
    return folder


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a working folder that ``new_run_dir`` handed out in this process, and nothing else."""
    if folder not in _MADE_HERE:
        raise ValueError(f"refusing to remove a folder this run did not make: {folder}")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _MADE_HERE.discard(folder)
