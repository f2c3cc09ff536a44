"""Structured Streaming versions of the statistics jobs.

Design:

* **Running totals** are one streaming aggregation in update mode with no watermark: every grain
  (5m, 1h, 1d) is fanned out from the same valid request and grouped in a single stateful
  operator, so each request counts once at every grain, a message days late reopens its old
  buckets, and each trigger emits exactly the keys it changed. Grains are never chained (a grain
  never adds up another grain's running totals).
* **Redelivered copies** are removed by streaming deduplication on (msg_partition, msg_offset)
  before counting; like the totals, that state is kept for the life of the job.
* **Publication** goes through ``foreachBatch``: each trigger's rows are written as a new version
  of the folder ``batch_id=<n>``, so a batch replayed after a failure replaces its earlier attempt
  instead of adding to it. The current value of a key is its row from the highest batch.
* **One parse per message.** The whole job first decodes, validates and deduplicates every message
  into a verdict table (file sink, committed exactly once through its log); the running totals
  and the dead letters are two streams over that table.
* **Dead letters** use Spark's file sink in append mode, which commits each batch exactly once
  through its own log.
* Checkpoints live under the given folder, so a restart resumes from the last committed batch.

State store: RocksDB (see ``logrollup.session.RECOMMENDED_CONF``) keeps large state off the heap.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logrollup.functions.keys import stats_key
from logrollup.functions.timebuckets import DEFAULT_LABEL_OFFSET, Grain, grains, render_label
from logrollup.operators import validate
from logrollup.operators.latest import latest_over_partitions, latest_per_partition
from logrollup.operators.rollup import MINUTE, fan_out, relabel_rollup
from logrollup.plans.jobs import HTTPCODE, MINUTES_SCHEMA, REJECT_COLUMNS, REJECT_SCHEMA, VERDICT_SCHEMA, StatsKind, message_verdicts
from logrollup.schema import MESSAGE_ID, PUBLISHED_GRAINS
from logrollup.session import RECOMMENDED_CONF
from logrollup.sinks.publish import VERSION_COLUMN, committed_versions, current_paths, read_current, read_paths, write_version
from logrollup.sinks.records import (
    DEFAULT_BYTES_SCHEMA_ID,
    DEFAULT_HTTPCODE_SCHEMA_ID,
    bytes_records,
    httpcode_records,
    reject_records,
)
from logrollup.sources.kafka import write_records

BatchWriter = Callable[[DataFrame, int], None]


#: How queries keep their state: in RocksDB, without a running count of its rows.
STATE_CONF = {
    key: RECOMMENDED_CONF[key]
    for key in ("spark.sql.streaming.stateStore.providerClass", "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows")
}


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Settings for queries started inside the block: RocksDB for their state, and its number of partitions.

    A query copies the session settings when it starts and stores them in its checkpoint, so the session's
    own are restored right after the start.
    """
    wanted = STATE_CONF | ({"spark.sql.shuffle.partitions": str(n)} if n else {})
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _trigger(writer, trigger: Mapping[str, object] | None):
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"}))


def valid_request_stream(raw: DataFrame) -> DataFrame:
    """Distinct valid requests of a message stream: ids, event time, host, status, bytes."""
    return validate.distinct_messages(valid_request_rows_with_copies(raw))


def _measure(kind: StatsKind) -> Column:
    if kind.measure == "count":
        return F.count(F.lit(1)).alias("count")
    return F.sum(F.col(kind.measure)).cast(T.LongType()).alias(kind.measure)


def running_totals(requests: DataFrame, kind: StatsKind, grain_list: Sequence[Grain], history: DataFrame | None = None) -> DataFrame:
    """All grains in one stateful aggregation: ``grain, stat_date, <dims>, <measure>``.

    ``history`` is a stream of minute counts (``jobs.MINUTES_SCHEMA``) of requests that are not in
    ``requests``. It enters the same state, so totals carry on from it.
    """
    carried = [*kind.dimensions, kind.measure]
    each = requests.withColumn("count", F.lit(1).cast(T.LongType())).select(F.unix_seconds(F.col("event_time")).alias("_t"), *carried)
    if history is not None:
        each = each.unionByName(history.select(F.col(MINUTE).alias("_t"), *carried))
    agg = fan_out(each, "_t", grain_list, carried).groupBy("grain", "start", "render", *kind.dimensions)
    agg = agg.agg(F.sum(kind.measure).cast(T.LongType()).alias(kind.measure))
    return agg.select("grain", render_label(F.col("start"), F.col("render")).alias("stat_date"), *kind.dimensions, kind.measure)


def stats_publisher(table_dir: str, kind: StatsKind, topics: Mapping[str, str]) -> BatchWriter:
    """``foreachBatch`` writer: the batch's changed totals with topic and message key, as a new
    version of ``topic=<topic>/batch_id=<n>``."""
    topic = F.create_map(*[x for g, t in topics.items() for x in (F.lit(g), F.lit(t))])[F.col("grain")]
    dims = [F.col(d) for d in kind.dimensions if d != "hostname"]

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "grain",
            *kind.schema.fieldNames(),
            stats_key(F.col("stat_date"), F.col("hostname"), *dims).alias("key"),
            topic.alias("topic"),
            F.lit(batch_id).alias("batch_id"),
        )
        write_version(out, table_dir, partition_by=["topic", "batch_id"])

    return write


def kafka_stats_publisher(
    bootstrap_servers: str, kind: StatsKind, topics: Mapping[str, str] | None = None, schema_id: int | None = None
) -> BatchWriter:
    """``foreachBatch`` writer that sends each trigger's changed totals to the statistics topics as
    keyed, registry-framed Avro records (needs the Kafka package on the classpath).

    Kafka delivery is at least once: a replayed trigger sends its totals again, which consumers
    that keep the latest value per key absorb, because totals replace rather than add.
    """
    topics = dict(topics or kind.grain_outputs)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_records(stats_records(batch, kind, topics, schema_id), bootstrap_servers)

    return write


def stats_records(stats: DataFrame, kind: StatsKind, topics: Mapping[str, str], schema_id: int | None = None) -> DataFrame:
    """``topic, key, value`` records of statistics rows with a ``grain`` column."""
    if kind.measure == "count":
        return httpcode_records(stats, topics, DEFAULT_HTTPCODE_SCHEMA_ID if schema_id is None else schema_id)
    return bytes_records(stats, topics, DEFAULT_BYTES_SCHEMA_ID if schema_id is None else schema_id)


def kafka_reject_publisher(bootstrap_servers: str, topic: str) -> BatchWriter:
    """``foreachBatch`` writer that sends each trigger's rejects, unchanged, to a dead-letter topic.

    A replayed trigger sends its rejects again (at least once).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_records(reject_records(batch, topic), bootstrap_servers)

    return write


SNAPSHOT = "_snapshot"


def batch_rows(spark: SparkSession, table_dir: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """Every row a per-batch table holds that can still matter: the newest snapshot (if any) and
    the versions written after the last one it covers. Partition columns come back as data; ``batch_id`` as a long."""
    typed = [T.StructField(p, T.LongType() if p == "batch_id" else T.StringType()) for p in partition_by]
    snapshot = read_current(spark, f"{table_dir}/{SNAPSHOT}", T.StructType([*schema.fields, *typed]))
    covered = committed_versions(spark, f"{table_dir}/{SNAPSHOT}")[-1:]
    paths = current_paths(spark, table_dir, partition_by, *covered)
    fresh = read_paths(spark, table_dir, paths, schema, partition_by)
    return snapshot.unionByName(fresh.withColumn("batch_id", F.col("batch_id").cast(T.LongType())))


def latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its highest batch (all columns kept)."""
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def compact_batches(spark: SparkSession, table_dir: str, schema: T.StructType, keys: Sequence[str], partition_by: Sequence[str]) -> str:
    """Store the current row of every key as a snapshot, so that readers skip the batches it covers.

    The snapshot is named for the newest version it covers: readers open only later ones, however long the stream
    has run. Safe to run beside the one stream that writes the table: later batches are read on top of it, and
    a replayed batch it covers repeats what the snapshot already holds. Where several streams write one table,
    stop them first. Returns the newest version covered."""
    snapshots = committed_versions(spark, f"{table_dir}/{SNAPSHOT}")
    newest = committed_versions(spark, table_dir, *snapshots[-1:])[-1:]
    if not newest:
        return snapshots[-1] if snapshots else ""
    rows = latest_rows(batch_rows(spark, table_dir, schema, partition_by), keys)
    return write_version(rows, f"{table_dir}/{SNAPSHOT}", version=newest[0])


def _stats_layout(kind: StatsKind) -> tuple[T.StructType, list[str]]:
    schema = T.StructType([T.StructField("grain", T.StringType()), *kind.schema.fields, T.StructField("key", T.StringType())])
    keys = ["grain", *[f for f in kind.schema.fieldNames() if f != kind.measure]]
    return schema, keys


def published_totals(spark: SparkSession, table_dir: str, kind: StatsKind) -> DataFrame:
    """The latest published value of every key: its row from the highest batch."""
    schema, keys = _stats_layout(kind)
    rows = batch_rows(spark, table_dir, schema, ["topic", "batch_id"])
    # Of two numbers per key, so that Spark aggregates by hash and doesn't sort all batches.
    latest = rows.groupBy(*keys).agg(F.max_by(kind.measure, "batch_id").alias(kind.measure))
    return latest.select("grain", *kind.schema.fieldNames())


def compact_published_totals(spark: SparkSession, table_dir: str, kind: StatsKind) -> str:
    """Snapshot the published totals of a statistics stream (see ``compact_batches``)."""
    schema, keys = _stats_layout(kind)
    return compact_batches(spark, table_dir, schema, keys, ["topic", "batch_id"])


INGEST_METRICS = "ingest"


def observe_ingest(requests: DataFrame) -> DataFrame:
    """Count valid requests per trigger as observed metrics (read from the query's progress)."""
    return requests.observe(INGEST_METRICS, F.count(F.lit(1)).alias("valid_messages"))


def trigger_throughput(progress, trigger_seconds: int) -> dict[str, int]:
    """Valid messages of one trigger and the whole per-second rate over the trigger interval.

    ``progress`` is an entry of ``query.recentProgress`` (or its JSON form as a dict).
    """
    observed = progress["observedMetrics"] if isinstance(progress, Mapping) else progress.observedMetrics
    metrics = (observed or {}).get(INGEST_METRICS)
    count = int(metrics["valid_messages"]) if metrics is not None else 0
    return {"valid_messages": count, "per_second": count // trigger_seconds}


def start_stats_stream(
    spark: SparkSession,
    raw: DataFrame,
    kind: StatsKind,
    table_dir: str,
    checkpoint_dir: str,
    topics: Mapping[str, str] | None = None,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the running-totals query of one job over a stream of raw messages."""
    topics = dict(topics or kind.grain_outputs)
    g = grains(label_offset, day_boundary)
    totals = running_totals(observe_ingest(valid_request_stream(raw)), kind, [g[n] for n in topics])
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(stats_publisher(table_dir, kind, topics))
        .option("checkpointLocation", checkpoint_dir)
    )
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger).start()


def start_reject_stream(
    spark: SparkSession,
    raw: DataFrame,
    reject_dir: str,
    checkpoint_dir: str,
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append every invalid message, once, with its reason to the dead-letter table."""
    checked = validate.validated(raw, validate.REJECT_KEEP)
    rejects = validate.distinct_messages(validate.rejected_rows(checked)).select(*REJECT_COLUMNS)
    writer = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", reject_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger).start()


def read_dead_letters(spark: SparkSession, reject_dir: str) -> DataFrame:
    """The dead-letter table written by the stream (committed files only)."""
    return spark.read.schema(REJECT_SCHEMA).parquet(reject_dir)


def _ensure_folder(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def start_verdict_stream(
    spark: SparkSession,
    raw: DataFrame,
    verdict_dir: str,
    checkpoint_dir: str,
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Decode, validate and deduplicate every message once, appending its verdict to a table.

    Valid messages keep only what statistics need; rejects keep their raw key and value. The file
    sink commits each trigger exactly once through its log, and streams reading the table see
    committed files only.
    """
    writer = (
        message_verdicts(raw).writeStream.outputMode("append")
        .format("parquet")
        .option("path", verdict_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger).start()


def stream_verdicts(spark: SparkSession, verdict_dir: str) -> DataFrame:
    """The verdict table as a stream (one row per message; copies already removed)."""
    _ensure_folder(spark, verdict_dir)
    return spark.readStream.schema(VERDICT_SCHEMA).parquet(verdict_dir)


def start_totals_from_verdicts(
    spark: SparkSession,
    verdict_dir: str,
    kind: StatsKind,
    table_dir: str,
    checkpoint_dir: str,
    topics: Mapping[str, str] | None = None,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
    publisher: BatchWriter | None = None,
    history_dir: str | None = None,
) -> StreamingQuery:
    """Running totals of one job over the valid rows of the verdict table.

    Each trigger's changed totals go to ``publisher`` (default: versioned Parquet per trigger in
    ``table_dir``; ``kafka_stats_publisher`` sends them to the statistics topics instead).
    ``history_dir`` holds the minute counts of a backfill to carry on from: they enter the state in the
    first trigger and are part of all totals. The checkpoint remembers that they were read.
    """
    topics = dict(topics or kind.grain_outputs)
    g = grains(label_offset, day_boundary)
    valid = stream_verdicts(spark, verdict_dir).where(F.col("error_code").isNull())
    requests = valid.select(
        "event_time", F.col("host").alias("hostname"), F.col("status").alias("httpcode"), "bytes"
    )
    history = spark.readStream.schema(MINUTES_SCHEMA).parquet(history_dir) if history_dir else None
    totals = running_totals(observe_ingest(requests), kind, [g[n] for n in topics], history)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(publisher or stats_publisher(table_dir, kind, topics))
        .option("checkpointLocation", checkpoint_dir)
    )
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger).start()


def start_dead_letters_from_verdicts(
    spark: SparkSession,
    verdict_dir: str,
    reject_dir: str,
    checkpoint_dir: str,
    trigger: Mapping[str, object] | None = None,
    publisher: BatchWriter | None = None,
) -> StreamingQuery:
    """Append the rejected rows of the verdict table, unchanged and with their reason, to the
    dead-letter table (no parsing and no state: the verdicts are already one row per message).

    With a ``publisher`` each trigger's rejects go to it instead of the table.
    """
    rejects = stream_verdicts(spark, verdict_dir).where(F.col("error_code").isNotNull()).select(*REJECT_COLUMNS)
    writer = rejects.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(publisher) if publisher else writer.format("parquet").option("path", reject_dir)
    return _trigger(writer, trigger).start()


def start_stats_stream_job(
    spark: SparkSession,
    raw: DataFrame,
    kind: StatsKind,
    output_dir: str,
    topics: Mapping[str, str] | None = None,
    reject_output: str | None = None,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
    publisher: BatchWriter | None = None,
    reject_publisher: BatchWriter | None = None,
    history_dir: str | None = None,
) -> list[StreamingQuery]:
    """A whole continuous job: one pass that validates and deduplicates every message into the
    verdict table, and two queries over it that keep the running totals per grain and append
    dead letters.

    Outputs: ``<output_dir>/verdicts``, ``<output_dir>/statistics`` (per-batch changed totals)
    and ``<output_dir>/<reject output>``; checkpoints under ``<output_dir>/_checkpoints``. With an
    ``availableNow`` trigger the verdict pass runs to the end first, then the other two.

    To carry on from a backfill, give its ``history_dir`` (see ``run_stats_jobs``) and only the messages
    that it did not count.
    """
    verdict_dir = f"{output_dir}/verdicts"
    first = start_verdict_stream(
        spark, raw, verdict_dir, f"{output_dir}/_checkpoints/verdicts", trigger=trigger, state_partitions=state_partitions
    )
    if trigger and "availableNow" in trigger:
        await_all([first])
    totals = start_totals_from_verdicts(
        spark, verdict_dir, kind, f"{output_dir}/statistics", f"{output_dir}/_checkpoints/statistics", topics=topics,
        label_offset=label_offset, day_boundary=day_boundary, trigger=trigger, state_partitions=state_partitions,
        publisher=publisher, history_dir=history_dir,
    )
    letters = start_dead_letters_from_verdicts(
        spark, verdict_dir, f"{output_dir}/{reject_output or kind.reject_output}", f"{output_dir}/_checkpoints/rejects",
        trigger=trigger, publisher=reject_publisher,
    )
    return [first, totals, letters]


def start_stats_stream_jobs(
    spark: SparkSession,
    raw: DataFrame,
    output_dir: str,
    kinds: Sequence[StatsKind],
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Several continuous jobs over one verdict stream: each message is parsed and deduplicated
    once, then every job keeps its own running totals (``<output_dir>/<job>/statistics``) and dead
    letters (``<output_dir>/<reject output>``)."""
    verdict_dir = f"{output_dir}/verdicts"
    first = start_verdict_stream(
        spark, raw, verdict_dir, f"{output_dir}/_checkpoints/verdicts", trigger=trigger, state_partitions=state_partitions
    )
    if trigger and "availableNow" in trigger:
        await_all([first])
    queries = [first]
    for kind in kinds:
        queries.append(
            start_totals_from_verdicts(
                spark, verdict_dir, kind, f"{output_dir}/{kind.name}/statistics",
                f"{output_dir}/_checkpoints/{kind.name}/statistics", label_offset=label_offset,
                day_boundary=day_boundary, trigger=trigger, state_partitions=state_partitions,
            )
        )
        queries.append(
            start_dead_letters_from_verdicts(
                spark, verdict_dir, f"{output_dir}/{kind.reject_output}", f"{output_dir}/_checkpoints/{kind.name}/rejects",
                trigger=trigger,
            )
        )
    return queries


# --- one-minute deltas -----------------------------------------------------------------------


def start_minute_delta_stream(
    spark: SparkSession,
    raw: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
    kind: StatsKind = HTTPCODE,
) -> StreamingQuery:
    """Per trigger, the one-minute statistics of the messages first seen in it.

    Each trigger's partials are a batch aggregation inside ``foreachBatch``, written as a new version
    of ``batch_id=<n>``; a replayed trigger replaces its earlier output.
    """
    minute = grains(label_offset)["1m"]
    requests = valid_request_stream(raw).withColumn("count", F.lit(1).cast(T.LongType()))

    def write(batch: DataFrame, batch_id: int) -> None:
        start = minute.start(F.unix_seconds(F.col("event_time")))
        added = F.sum(kind.measure).cast(T.LongType()).alias(kind.measure)
        partials = batch.groupBy(start.alias("_start"), *kind.dimensions).agg(added)
        label = minute.label(F.col("_start")).alias("stat_date")
        write_version(partials.select(label, *kind.dimensions, kind.measure, F.lit(batch_id).alias("batch_id")), table_dir, partition_by=["batch_id"])

    writer = requests.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger).start()


def read_minute_deltas(spark: SparkSession, table_dir: str, kind: StatsKind = HTTPCODE) -> DataFrame:
    """All published partials, with the trigger that each is from."""
    rows = read_current(spark, table_dir, kind.schema, partition_by=["batch_id"])
    return rows.select(F.col("batch_id").cast(T.LongType()).alias("batch_id"), *kind.schema.fieldNames())


def delta_id(kind: StatsKind) -> tuple[str, ...]:
    """What identifies a partial: a replayed trigger publishes the same ones again."""
    return ("batch_id", "stat_date", *kind.dimensions)


def stream_minute_deltas(spark: SparkSession, table_dir: str, kind: StatsKind = HTTPCODE) -> DataFrame:
    """Published partials as a stream, for ``start_delta_rollup_stream`` with ``ids=delta_id(kind)``."""
    _ensure_folder(spark, table_dir)
    folders = [T.StructField(VERSION_COLUMN, T.StringType()), T.StructField("batch_id", T.LongType())]
    return spark.readStream.schema(T.StructType([*kind.schema.fields, *folders])).parquet(table_dir).drop(VERSION_COLUMN)


# --- partial statistics and published totals as streams --------------------------------------


def start_delta_rollup_stream(
    spark: SparkSession,
    deltas: DataFrame,
    kind: StatsKind,
    table_dir: str,
    checkpoint_dir: str,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
    ids: Sequence[str] = MESSAGE_ID,
) -> StreamingQuery:
    """Running 5m, 1h and 1d totals from a stream of one-minute partials.

    Partials are deduplicated on ``ids``, by default their message id, relabelled to every grain at once and summed in
    one stateful aggregation, so each partial is added exactly once per grain.
    """
    g = grains(label_offset, day_boundary)
    distinct = deltas.select(*dict.fromkeys([*ids, "stat_date", *kind.dimensions, kind.measure])).dropDuplicates(list(ids))
    totals = relabel_rollup(distinct, [g[n] for n in PUBLISHED_GRAINS], list(kind.dimensions), [kind.measure], label_offset)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(stats_publisher(table_dir, kind, kind.grain_outputs))
        .option("checkpointLocation", checkpoint_dir)
    )
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger).start()


def start_current_totals_stream(
    spark: SparkSession,
    updates: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    table_dir: str,
    checkpoint_dir: str,
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the stored table of current published totals up to date (upsert by key).

    The latest message per key and topic partition is kept in streaming state; each trigger writes the
    ones that changed as a new version of ``batch_id=<n>``, so a rewritten batch changes nothing.
    ``read_current_totals`` reads one row per key.
    """
    current = latest_per_partition(updates, keys, values)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.withColumn("batch_id", F.lit(batch_id)), table_dir, partition_by=["batch_id"])

    writer = current.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    with _state_partitions(spark, state_partitions):
        return _trigger(writer, trigger).start()


def _current_layout(schema: T.StructType, keys: Sequence[str]) -> tuple[T.StructType, list[str]]:
    return T.StructType([*schema.fields, T.StructField("msg_partition", T.IntegerType())]), [*keys, "msg_partition"]


def read_current_totals(spark: SparkSession, table_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The stored table of current totals: one row per key with the columns of ``schema``."""
    stored, stored_keys = _current_layout(schema, keys)
    latest = latest_rows(batch_rows(spark, table_dir, stored, ["batch_id"]), stored_keys)
    values = [c for c in schema.fieldNames() if c not in (*keys, "msg_time")]
    return latest_over_partitions(latest, keys, values).select(*schema.fieldNames())


def compact_current_totals(spark: SparkSession, table_dir: str, schema: T.StructType, keys: Sequence[str]) -> str:
    """Snapshot the stored table of current totals (see ``compact_batches``)."""
    return compact_batches(spark, table_dir, *_current_layout(schema, keys), ["batch_id"])


# --- opt-in bounded state ----------------------------------------------------------------------


def bounded_totals(requests: DataFrame, kind: StatsKind, grain: Grain, lateness: str) -> DataFrame:
    """Totals of one grain whose state is dropped once the event-time watermark passes a bucket.

    Requests later than ``lateness`` behind the newest event time seen are dropped, as is the
    deduplication state of older messages.
    """
    start = f"{(-grain.align) % grain.seconds} seconds"
    window = F.window(F.col("event_time"), f"{grain.seconds} seconds", startTime=start)
    watermarked = requests.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(list(MESSAGE_ID))
    agg = watermarked.groupBy(window.alias("w"), *kind.dimensions).agg(_measure(kind))
    label = render_label(F.unix_seconds(F.col("w.start")), grain.render)
    return agg.select(F.lit(grain.name).alias("grain"), label.alias("stat_date"), *kind.dimensions, kind.measure)


def start_bounded_stats_streams(
    spark: SparkSession,
    raw: DataFrame,
    kind: StatsKind,
    output_dir: str,
    lateness: str = "1 day",
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    trigger: Mapping[str, object] | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """One bounded-state query per published grain (state eviction needs the window in the key)."""
    g = grains(label_offset, day_boundary)
    requests = valid_request_rows_with_copies(raw)
    queries = []
    for name in PUBLISHED_GRAINS:
        totals = bounded_totals(requests, kind, g[name], lateness)
        writer = (
            totals.writeStream.outputMode("update")
            .foreachBatch(stats_publisher(f"{output_dir}/statistics", kind, {name: kind.grain_outputs[name]}))
            .option("checkpointLocation", f"{output_dir}/_checkpoints/{name}")
        )
        with _state_partitions(spark, state_partitions):
            queries.append(_trigger(writer, trigger).start())
    return queries


def valid_request_rows_with_copies(raw: DataFrame) -> DataFrame:
    """Valid requests of a message stream, copies not yet removed (for watermarked deduplication)."""
    checked = validate.validated(raw, ("host",))
    return checked.where(F.col("error_code").isNull()).select(
        *MESSAGE_ID,
        F.timestamp_seconds(F.unix_seconds(F.col("event_time"))).alias("event_time"),
        F.col("host").alias("hostname"),
        F.col("status_num").cast(T.IntegerType()).alias("httpcode"),
        F.col("bytes_num").alias("bytes"),
    )


def await_all(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for all queries to end, or for at most ``timeout_s`` seconds.

    As soon as one fails, the others are stopped and its error is raised, so a job never goes on
    without one of its parts.
    """
    end = None if timeout_s is None else time.monotonic() + timeout_s
    running = list(queries)
    try:
        while running and (end is None or time.monotonic() < end):
            running = [q for q in running if not q.awaitTermination(1)]
    except Exception:
        for q in queries:
            q.stop()
        raise
