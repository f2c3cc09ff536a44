"""Current value of published running totals.

Statistics topics carry running totals: a later message for a key replaces every earlier one,
even with a smaller value. Within a topic partition, offsets order the messages, whatever their times.
Should a key ever span partitions, the latest message of each partition competes: the latest
``msg_time`` wins, then the higher partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ORDER = T.DecimalType(38, 0)
# Packs (time, partition) into one exact DECIMAL(38,0): partitions are below 2**31 < 10**10 and
# microsecond times take 17 digits. Such an order fits a hash aggregate; a struct would need a sort.
_PARTITION_SHIFT = "10000000000"


def latest_per_partition(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key and topic partition, ``values`` and ``msg_time`` of the message with the highest offset.

    Works on a batch and, with the winners kept in state, on a stream. Redelivered copies are identical,
    so they never change the result.
    """
    latest = [F.max_by(F.col(c), F.col("msg_offset")).alias(c) for c in (*values, "msg_time")]
    return updates.groupBy(*keys, "msg_partition").agg(*latest)


def latest_over_partitions(latest: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key from the latest messages of its partitions: ``values`` and ``msg_time``."""
    time = F.coalesce(F.unix_micros(F.col("msg_time")), F.lit(0)).cast(_ORDER)
    order = (time * F.lit(_PARTITION_SHIFT).cast(_ORDER) + F.col("msg_partition").cast(_ORDER)).cast(_ORDER)
    return latest.groupBy(*keys).agg(*[F.max_by(F.col(c), order).alias(c) for c in (*values, "msg_time")])


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key of a batch of updates with the winning message's ``values`` and ``msg_time``.

    Two hash aggregations, each combined before its shuffle; the second sees about one row per key.
    """
    return latest_over_partitions(latest_per_partition(updates, keys, values), keys, values)
