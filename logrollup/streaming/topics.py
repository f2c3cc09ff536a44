"""Both continuous jobs in one: every message the statistics and dead-letter topics are owed.

A single stateful aggregation keeps the running totals of both jobs at all published grains, so each
trigger parses the log messages once for all six statistics topics. The same aggregation counts all valid
messages, which gives the throughput of every trigger. A second query sends rejects to both dead-letter topics.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logrollup.functions.timebuckets import DEFAULT_LABEL_OFFSET, grains, render_label
from logrollup.operators import validate
from logrollup.operators.rollup import fan_out
from logrollup.plans.jobs import BYTES, HTTPCODE
from logrollup.schema import BYTES_REJECT_TOPIC, HTTPCODE_REJECT_TOPIC, PUBLISHED_GRAINS
from logrollup.sinks.publish import read_current, write_version
from logrollup.sinks.records import (
    DEFAULT_BYTES_SCHEMA_ID,
    DEFAULT_HTTPCODE_SCHEMA_ID,
    bytes_records,
    httpcode_records,
    reject_records,
)
from logrollup.sources.kafka import write_records
from logrollup.streaming.jobs import _state_partitions, _trigger, valid_request_stream

#: Takes the messages (``topic, key, value``) of one trigger and its number.
Sender = Callable[[DataFrame, int], None]

MESSAGE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
THROUGHPUT_SCHEMA = T.StructType([T.StructField("valid_so_far", T.LongType())])


def kafka_sender(bootstrap_servers: str) -> Sender:
    """Sends messages to their Kafka topics, at least once: a repeated trigger sends its messages again."""
    return lambda messages, batch_id: write_records(messages, bootstrap_servers)


def table_sender(table_dir: str) -> Sender:
    """Keeps the messages in a table; a repeated trigger replaces its earlier messages."""

    def send(messages: DataFrame, batch_id: int) -> None:
        write_version(messages.withColumn("batch_id", F.lit(batch_id)), table_dir, partition_by=["topic", "batch_id"])

    return send


def sent_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """All messages that ``table_sender`` kept: ``topic, batch_id, key, value``."""
    rows = read_current(spark, table_dir, MESSAGE_SCHEMA, partition_by=["topic", "batch_id"])
    return rows.select("topic", F.col("batch_id").cast("long").alias("batch_id"), "key", "value")


def joint_totals(requests: DataFrame, label_offset: str = DEFAULT_LABEL_OFFSET, day_boundary: str = "utc") -> DataFrame:
    """Running totals of both jobs: ``job, grain, stat_date, hostname, httpcode, count, bytes``.

    httpcode is null in the rows of the bytes job. One more row, with a null job, counts all requests.
    """
    named = grains(label_offset, day_boundary)
    timed = requests.select(F.unix_seconds("event_time").alias("_t"), "hostname", "httpcode", "bytes")
    each = fan_out(timed, "_t", [named[g] for g in PUBLISHED_GRAINS], ["hostname", "httpcode", "bytes"])
    status, first = F.col("httpcode"), F.col("grain") == PUBLISHED_GRAINS[0]
    none = {"grain": "string", "start": "long", "render": "int", "hostname": "string"}
    keys = [*none, "httpcode"]

    def row(job: str | None, code: Column) -> Column:
        columns = [F.col(c) if job else F.lit(None).cast(kind) for c, kind in none.items()]
        return F.struct(F.lit(job).cast("string").alias("job"), *[c.alias(n) for c, n in zip(columns, none, strict=True)], code.alias("httpcode"))

    no_code = F.lit(None).cast("int")
    rows = [row(HTTPCODE.name, status), row(BYTES.name, no_code)]
    each = each.select(F.inline(F.when(first, F.array(*rows, row(None, no_code))).otherwise(F.array(*rows))), "bytes")
    total = each.groupBy("job", *keys).agg(F.count(F.lit(1)).alias("count"), F.sum("bytes").cast("long").alias("bytes"))
    return total.select("job", "grain", render_label(F.col("start"), F.col("render")).alias("stat_date"), "hostname", "httpcode", "count", "bytes")


def start_topics_job(
    spark: SparkSession,
    raw: DataFrame,
    send: Sender,
    output_dir: str,
    schema_ids: Mapping[str, int] | None = None,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Run both continuous jobs over a stream of raw messages and publish on all eight topics.

    Each trigger sends the current total of every key that got requests, and its rejected messages unchanged to both
    dead-letter topics. ``schema_ids`` gives the registry ids of the records by job name. The number of valid messages of every
    trigger goes to ``<output_dir>/throughput`` (``trigger_history``), progress to ``<output_dir>/_checkpoints``.
    """
    ids = {HTTPCODE.name: DEFAULT_HTTPCODE_SCHEMA_ID, BYTES.name: DEFAULT_BYTES_SCHEMA_ID} | dict(schema_ids or {})

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            requests = httpcode_records(batch.where(F.col("job") == HTTPCODE.name), HTTPCODE.grain_outputs, ids[HTTPCODE.name])
            served = bytes_records(batch.where(F.col("job") == BYTES.name), BYTES.grain_outputs, ids[BYTES.name])
            send(requests.unionByName(served), batch_id)
            valid = batch.where(F.col("job").isNull()).select(F.col("count").alias("valid_so_far"), F.lit(batch_id).alias("batch_id"))
            write_version(valid, f"{output_dir}/throughput", partition_by=["batch_id"])
        finally:
            batch.unpersist()

    def publish_rejects(batch: DataFrame, batch_id: int) -> None:
        send(reject_records(batch, HTTPCODE_REJECT_TOPIC).unionByName(reject_records(batch, BYTES_REJECT_TOPIC)), batch_id)

    totals = joint_totals(valid_request_stream(raw), label_offset, day_boundary).writeStream.outputMode("update")
    rejects = validate.rejected_logs(raw).writeStream.outputMode("append")
    with _state_partitions(spark, state_partitions):
        return [
            _trigger(writer.foreachBatch(write).option("checkpointLocation", f"{output_dir}/_checkpoints/{name}"), trigger).start()
            for name, writer, write in (("statistics", totals, publish), ("rejects", rejects, publish_rejects))
        ]


def trigger_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Valid messages of every trigger that had any: ``batch_id, valid_messages``.

    They are differences of the running count, so a repeated trigger or a restart never distorts them.
    """
    rows = read_current(spark, f"{output_dir}/throughput", THROUGHPUT_SCHEMA, partition_by=["batch_id"])
    rows = rows.select(F.col("batch_id").cast("long").alias("batch_id"), "valid_so_far")
    before = F.lag("valid_so_far", 1, 0).over(Window.orderBy("batch_id"))  # one row per trigger
    return rows.select("batch_id", (F.col("valid_so_far") - before).alias("valid_messages"))
