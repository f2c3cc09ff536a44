"""Daily traffic per host that is final after a waiting time, with bounded state.

A day closes some time after its end, by the clock of message arrival. Whether a request comes in time
depends on its own arrival time only, so totals don't depend on how messages fall into triggers. State is kept
per day of arrival and dropped once arrivals have moved past it. Times that clients write into their requests
never move the clock: a request dated far in the future closes nothing and drops nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logrollup.functions.timebuckets import grains
from logrollup.operators import validate
from logrollup.schema import MESSAGE_ID
from logrollup.sinks.publish import read_current, write_version
from logrollup.streaming.jobs import _state_partitions, _trigger, batch_rows, latest_rows

DEFAULT_WAIT = "24 hours"
#: How far behind the latest arrivals a message can be.
DEFAULT_DISORDER = "1 hour"

_MEASURES = [T.StructField("requests", T.LongType()), T.StructField("bytes", T.LongType())]
_KEYS = [T.StructField("arrival_day", T.TimestampType()), T.StructField("day", T.DateType()), T.StructField("hostname", T.StringType())]
ARRIVALS_SCHEMA = T.StructType([*_KEYS, *_MEASURES, T.StructField("latest", T.TimestampType())])
CLOSED_SCHEMA = T.StructType([T.StructField("hostname", T.StringType()), *_MEASURES])


def closing_time(day: Column, wait: str) -> Column:
    """When a UTC day closes: the waiting time after its end."""
    midnight = F.timestamp_seconds(F.unix_date(F.date_add(day, 1)).cast(T.LongType()) * 86400)
    return midnight + F.expr(f"INTERVAL {wait}")


def start_day_closing_stream(
    spark: SparkSession,
    raw: DataFrame,
    output_dir: str,
    wait: str = DEFAULT_WAIT,
    disorder: str = DEFAULT_DISORDER,
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Add up the traffic of every day and host, apart for requests before and after the day's closing time.

    Requests in time go to ``<output_dir>/open`` and later ones to ``<output_dir>/corrections``, from where
    ``close_days`` and ``daily_traffic`` take them. Messages may arrive out of order by ``disorder``; what is further behind is
    dropped, with the state it would need.
    """
    checked = validate.validated(raw, ("msg_time", "host"))
    valid = F.col("error_code").isNull()
    rows = checked.select(
        *MESSAGE_ID,
        "msg_time",
        F.when(valid, F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))).alias("day"),
        F.when(valid, F.col("host")).alias("hostname"),
        F.when(valid, F.col("bytes_num")).alias("bytes"),
    )
    rows = rows.withWatermark("msg_time", disorder).dropDuplicates([*MESSAGE_ID, "msg_time"])
    late = F.coalesce(F.col("msg_time") >= closing_time(F.col("day"), wait), F.lit(False)).alias("late")
    # invalid messages have no day, but move the clock as well
    totals = rows.groupBy(F.window("msg_time", "1 day").alias("w"), "day", "hostname", late).agg(
        F.count("day").alias("requests"), F.sum("bytes").cast(T.LongType()).alias("bytes"), F.max("msg_time").alias("latest")
    )
    totals = totals.select(F.col("w.start").alias("arrival_day"), "day", "hostname", "late", "requests", "bytes", "latest")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            for table, own in (("open", ~F.col("late")), ("corrections", F.col("late"))):
                write_version(batch.where(own).drop("late"), f"{output_dir}/{table}", partition_by=["batch_id"])
        finally:
            batch.unpersist()

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{output_dir}/_checkpoints")
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger).start()


def _arrivals(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """The latest totals per day of arrival, day and host."""
    return latest_rows(batch_rows(spark, f"{output_dir}/{table}", ARRIVALS_SCHEMA, ["batch_id"]), [f.name for f in _KEYS])


def _per_host(arrivals: DataFrame) -> DataFrame:
    sums = [F.sum(f.name).cast(T.LongType()).alias(f.name) for f in _MEASURES]
    return arrivals.where("day is not null").groupBy("day", "hostname").agg(*sums)


def _closed(spark: SparkSession, output_dir: str) -> DataFrame:
    rows = read_current(spark, f"{output_dir}/closed", CLOSED_SCHEMA, partition_by=["day"])
    return rows.select(F.col("day").cast(T.DateType()).alias("day"), *CLOSED_SCHEMA.fieldNames())


def close_days(spark: SparkSession, output_dir: str, wait: str = DEFAULT_WAIT, disorder: str = DEFAULT_DISORDER) -> None:
    """Publish the days that have closed since the last call, each once and for good, in ``<output_dir>/closed``.

    Call it between triggers, for instance once a day. A day is left open until arrivals are past its closing time
    by ``disorder``, as messages from before it can still come.
    """
    arrivals = _arrivals(spark, output_dir, "open")
    clock = arrivals.unionByName(_arrivals(spark, output_dir, "corrections")).agg(F.max("latest").alias("clock"))
    done = _per_host(arrivals).crossJoin(F.broadcast(clock)).where(closing_time(F.col("day"), wait) + F.expr(f"INTERVAL {disorder}") <= F.col("clock"))  # one row
    done = done.drop("clock").join(_closed(spark, output_dir).select("day").distinct(), "day", "left_anti")
    write_version(done, f"{output_dir}/closed", partition_by=["day"])


def daily_traffic(spark: SparkSession, output_dir: str) -> DataFrame:
    """Traffic per day and host: ``stat_date, hostname, closed, requests, bytes, late_requests, late_bytes``.

    Closed days come as they were published, open ones with their totals so far; the late columns hold the corrections.
    """
    closed = _closed(spark, output_dir)
    days = closed.select("day").distinct().withColumn("closed", F.lit(True))
    running = _per_host(_arrivals(spark, output_dir, "open")).join(days, "day", "left_anti")
    late = _per_host(_arrivals(spark, output_dir, "corrections"))
    late = late.withColumnsRenamed({"requests": "late_requests", "bytes": "late_bytes"})
    rows = closed.unionByName(running).join(late, ["day", "hostname"], "full").join(days, "day", "left")
    label = grains()["1d"].label(F.unix_date("day").cast(T.LongType()) * 86400)
    measures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "bytes", "late_requests", "late_bytes")]
    is_closed = F.coalesce("closed", F.col("late_requests").isNotNull())  # late requests only: nothing was published
    return rows.select(label.alias("stat_date"), "hostname", is_closed.alias("closed"), *measures)
