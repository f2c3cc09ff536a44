"""Helpers that the corpus operators share: stored intermediate results and joins with small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.session import shared_dir


#: Rows that a Python worker gets at once. Texts can be long, and both sides hold the whole batch.
TEXTS_PER_BATCH = 500
#: Rows up to which a stored table of a few narrow columns is sent to all executors for a join.
BROADCAST_ROWS = 500_000


def settled(frame: DataFrame) -> DataFrame:
    """The frame, computed once and stored in the shared checkpoint folder.

    Later stages read the stored rows, so a lost executor costs a reread and not a recomputation.
    """
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def in_small_batches(frame: DataFrame) -> DataFrame:
    """The frame, with its session set to hand at most TEXTS_PER_BATCH rows at a time to Python workers."""
    conf, key = frame.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= TEXTS_PER_BATCH:
        conf.set(key, TEXTS_PER_BATCH)
    return frame


def known_small(frame: DataFrame) -> DataFrame:
    """A stored, narrow table for use in a join: broadcast up to BROADCAST_ROWS rows, shuffled beyond."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame
