"""Keyed time-bucket rollups of requests and of partial statistics.

Every rollup groups on the numeric bucket start and typed dimensions and renders the twelve-digit
label only on the aggregated rows. Spark plans each as a partial aggregate before the shuffle and
a final one after it, so a busy host or burst minute is combined map-side and reaches the reducer
as one row per task.

Coarser grains are always computed from counts of distinct requests (or from the partials
themselves), never by adding a finer grain's running totals, so each request counts exactly once
at every grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.functions.timebuckets import DEFAULT_LABEL_OFFSET, Grain, grains, label_epoch, render_label

_START = "_bucket_start"


def _as_columns(dimensions: Sequence[str | Column]) -> list[Column]:
    return [F.col(d) if isinstance(d, str) else d for d in dimensions]


def time_rollup(
    requests: DataFrame,
    grain: Grain,
    dimensions: Sequence[str | Column],
    measures: Sequence[Column],
    time_col: str = "event_time",
) -> DataFrame:
    """Group requests by the grain's bucket of ``time_col`` and the dimensions.

    ``requests`` must hold one row per distinct request. Returns ``stat_date`` (the bucket label),
    the dimensions and the measures.
    """
    dims = _as_columns(dimensions)
    start = grain.start(F.unix_seconds(F.col(time_col))).alias(_START)
    grouped = requests.groupBy(start, *dims).agg(*measures)
    names = [c for c in grouped.columns if c != _START]
    return grouped.select(grain.label(F.col(_START)).alias("stat_date"), *names)


def count_measure() -> Column:
    return F.count(F.lit(1)).alias("count")


def bytes_measure(col: str = "bytes") -> Column:
    return F.sum(F.col(col)).cast(T.LongType()).alias("bytes")


def request_counts(valid: DataFrame, grain: Grain) -> DataFrame:
    """Requests per bucket, host and status: ``stat_date, hostname, httpcode, count``."""
    return time_rollup(
        valid,
        grain,
        [F.col("host").alias("hostname"), F.col("status").alias("httpcode")],
        [count_measure()],
    )


def bytes_served(valid: DataFrame, grain: Grain) -> DataFrame:
    """Bytes per bucket and host over every status: ``stat_date, hostname, bytes``."""
    return time_rollup(valid, grain, [F.col("host").alias("hostname")], [bytes_measure()])


MINUTE = "_minute"


def minute_counts(valid: DataFrame) -> DataFrame:
    """Requests and bytes per minute (numeric start), host and status, over distinct valid requests.

    ``_minute, hostname, httpcode, count, bytes``; the minute start stays numeric so that coarser
    grains can be derived without rendering and re-reading labels.
    """
    start = F.unix_seconds(F.col("event_time"))
    return valid.groupBy(
        (start - F.pmod(start, F.lit(60))).alias(MINUTE), F.col("host").alias("hostname"), F.col("status").alias("httpcode")
    ).agg(count_measure(), bytes_measure())


def minute_table(valid: DataFrame, label_offset: str = DEFAULT_LABEL_OFFSET) -> DataFrame:
    """Requests and bytes per minute, host and status from one pass over distinct valid requests.

    ``stat_date, hostname, httpcode, count, bytes``. Summing ``bytes`` over ``httpcode`` gives the
    per-host bytes; relabelling ``stat_date`` gives any coarser grain.
    """
    minute = grains(label_offset)["1m"]
    return minute_counts(valid).select(
        minute.label(F.col(MINUTE)).alias("stat_date"), "hostname", "httpcode", "count", "bytes"
    )


def fan_out(df: DataFrame, epoch_col: str, target_grains: Sequence[Grain], carried: Sequence[str]) -> DataFrame:
    """One row per input row and grain: ``grain, start, render`` plus the carried columns."""
    e = F.col(epoch_col)
    fan = F.array(
        *[F.struct(F.lit(g.name).alias("grain"), g.start(e).alias("start"), F.lit(g.render).alias("render")) for g in target_grains]
    )
    return df.select(F.inline(fan), *carried)


def grains_rollup(
    df: DataFrame,
    epoch_col: str,
    target_grains: Sequence[Grain],
    dimensions: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Sum additive columns per grain, bucket and dimensions in a single grouping.

    Every input row counts once at every grain. Returns ``grain, stat_date, <dimensions>, <sums>``.
    """
    exploded = fan_out(df, epoch_col, target_grains, [*dimensions, *sums])
    grouped = exploded.groupBy("grain", "start", "render", *dimensions).agg(
        *[F.sum(F.col(s)).cast(T.LongType()).alias(s) for s in sums]
    )
    return grouped.select(
        "grain", render_label(F.col("start"), F.col("render")).alias("stat_date"), *dimensions, *sums
    )


def relabel_rollup(
    stats: DataFrame,
    target_grains: Sequence[Grain],
    dimensions: Sequence[str],
    sums: Sequence[str],
    label_offset: str = DEFAULT_LABEL_OFFSET,
) -> DataFrame:
    """Roll additive statistics labelled ``stat_date`` up to several coarser grains at once.

    Each row's label is read back as a time at ``label_offset``; rows whose label is not a valid
    time are left out. Returns ``grain, stat_date, <dimensions>, <sums>``.
    """
    epoch = label_epoch(F.col("stat_date"), label_offset)
    timed = stats.select(epoch.alias("_t"), *dimensions, *sums).where(F.col("_t").isNotNull())
    return grains_rollup(timed, "_t", target_grains, dimensions, sums)


def merge_partials(deltas: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add up partial statistics per key; ``deltas`` must hold one row per distinct message."""
    return deltas.groupBy(*keys).agg(F.sum(F.col(measure)).cast(T.LongType()).alias(measure))
