"""Reports on how hosts are used: billed bandwidth, outages and visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.functions.timebuckets import DEFAULT_LABEL_OFFSET, grains, offset_seconds

_DAY = 86_400
_FIVE_MINUTES = 300


def billed_bandwidth(valid: DataFrame, discard_percent: int = 5, label_offset: str = DEFAULT_LABEL_OFFSET) -> DataFrame:
    """Per calendar month and host, the highest five-minute byte total after discarding the top samples.

    Every five-minute bucket of the month is a sample, those without requests with 0 bytes. A host has
    at most 8928 buckets in a month, so its samples are small enough to sort in one row.
    """
    bucket = grains(label_offset)["5m"].start(F.unix_seconds("event_time"))
    samples = valid.groupBy(bucket.alias("start"), F.col("host").alias("hostname")).agg(F.sum("bytes").alias("bytes"))
    day = F.floor((F.col("start") + offset_seconds(label_offset)) / _DAY).cast(T.IntegerType())
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast(T.DateType()), day), "month")
    per_month = samples.groupBy(month.alias("first_day"), "hostname").agg(
        F.sort_array(F.collect_list("bytes"), asc=False).alias("highest"), F.sum("bytes").alias("total_bytes")
    )
    per_month = per_month.withColumn("samples", F.dayofmonth(F.last_day("first_day")).cast("long") * (_DAY // _FIVE_MINUTES))
    discarded = F.floor(F.col("samples") * discard_percent / 100).cast("int")
    return per_month.select(
        F.format_string("%04d%02d", F.year("first_day"), F.month("first_day")).alias("month"),
        "hostname",
        "samples",
        F.coalesce(F.get("highest", discarded), F.lit(0)).cast("long").alias("billed_bytes"),
        F.get("highest", F.lit(0)).cast("long").alias("peak_bytes"),
        F.col("total_bytes").cast("long").alias("total_bytes"),
    )


def error_incidents(valid: DataFrame, failing_percent: int = 10, label_offset: str = DEFAULT_LABEL_OFFSET) -> DataFrame:
    """Unbroken runs of five-minute buckets in which at least failing_percent of a host's requests got 5xx answers.

    Requests are counted per bucket before the runs are sought, so a busy host costs one row per bucket.
    """
    grain = grains(label_offset)["5m"]
    server_error = F.col("status").between(500, 599)
    buckets = valid.groupBy(grain.start(F.unix_seconds("event_time")).alias("start"), F.col("host").alias("hostname"))
    buckets = buckets.agg(F.count(F.lit(1)).alias("requests"), F.count_if(server_error).alias("errors"))
    failing = buckets.where(F.col("errors") * 100 >= F.col("requests") * failing_percent)
    # Within a run, start and row number grow in step, so their difference names the run.
    place = F.row_number().over(Window.partitionBy("hostname").orderBy("start"))
    runs = failing.withColumn("run", F.col("start") - place * grain.seconds).groupBy("hostname", "run")
    found = runs.agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        F.count(F.lit(1)).alias("buckets"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    )
    labels = grain.label(F.col("first")).alias("first_bucket"), grain.label(F.col("last")).alias("last_bucket")
    return found.select("hostname", *labels, "buckets", "requests", "errors")


def _joined(parts: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Parts of visits in time order, joined where less than gap_seconds lie between two of the same keys."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    starts = F.col("first") - F.lag("last").over(in_order) >= gap_seconds
    parts = parts.withColumn("_starts", F.coalesce(starts, F.lit(True)).cast("long"))
    parts = parts.withColumn("_visit", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return parts.groupBy(*keys, "_visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")
    ).drop("_visit")


def visitor_sessions(valid: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: requests of one host, ip and user_agent with less than gap_minutes between neighbours.

    Requests are first added up per second, then joined within each day, then across days. A client
    that sends a large share of all requests is thereby spread over as many tasks as it has days.
    """
    visitor = ["hostname", "ip", "user_agent"]
    second = F.unix_seconds("event_time")
    parts = valid.groupBy(F.col("host").alias("hostname"), "ip", "user_agent", second.alias("first")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    parts = parts.withColumns({"last": F.col("first"), "day": F.floor(F.col("first") / _DAY)})
    visits = _joined(_joined(parts, [*visitor, "day"], gap_minutes * 60), visitor, gap_minutes * 60)
    times = F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds("last").alias("session_end")
    return visits.select(*visitor, *times, "requests", "bytes")
