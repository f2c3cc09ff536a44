"""Batch statistics jobs: backfills of the request-count and traffic-volume jobs, the stored
minute table, Avro export and statistics topic records.

A statistics job reads the log topic once, decodes and validates every message, and writes two
kinds of output from that single pass: the dead-letter table and one statistics table per grain.
The per-message verdict (narrow for valid messages, raw key and value only for rejects) is stored
as a Parquet table in the shared folder (``spark.checkpoint.dir``), which cuts the lineage: the
JSON is parsed once, and a lost executor never forces a re-read of the source. Statistics for
every grain come from one minute-level aggregation. The working table is removed when the run
ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.functions.timebuckets import DEFAULT_LABEL_OFFSET, grains
from logrollup.operators import rollup, validate
from logrollup.schema import (
    BYTES_AVRO_SCHEMA,
    BYTES_REJECT_TOPIC,
    BYTES_STATS_SCHEMA,
    BYTES_TOPICS,
    HTTPCODE_AVRO_SCHEMA,
    HTTPCODE_REJECT_TOPIC,
    HTTPCODE_STATS_SCHEMA,
    HTTPCODE_TOPICS,
    MESSAGE_ID,
    PUBLISHED_GRAINS,
)
from logrollup.session import new_run_dir, remove_own_folder
from logrollup.sinks.publish import AVRO_FORMAT, read_current, write_version
from logrollup.sinks.records import bytes_records, httpcode_records, read_records, reject_records

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_field", T.StringType()),
        T.StructField("error_value", T.StringType()),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA.fields]

# One row per message: the reject columns, then the typed fields statistics need (null for rejects).
VERDICT_SCHEMA = T.StructType(
    [
        *REJECT_SCHEMA.fields,
        T.StructField("event_time", T.TimestampType()),
        T.StructField("host", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
    ]
)

# Requests and bytes per minute (start in epoch seconds), host and status: ``rollup.minute_counts``.
MINUTES_SCHEMA = T.StructType(
    [
        T.StructField(rollup.MINUTE, T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("httpcode", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StatsKind:
    """What a statistics job measures: dimensions, the additive measure and its outputs."""

    name: str
    dimensions: tuple[str, ...]
    measure: str
    reject_output: str
    grain_outputs: Mapping[str, str]
    schema: T.StructType
    avro_schema: str


HTTPCODE = StatsKind(
    "httpcode", ("hostname", "httpcode"), "count", HTTPCODE_REJECT_TOPIC, HTTPCODE_TOPICS,
    HTTPCODE_STATS_SCHEMA, HTTPCODE_AVRO_SCHEMA,
)
BYTES = StatsKind(
    "bytes", ("hostname",), "bytes", BYTES_REJECT_TOPIC, BYTES_TOPICS, BYTES_STATS_SCHEMA, BYTES_AVRO_SCHEMA
)
KINDS = {"httpcode": HTTPCODE, "bytes": BYTES}


def verdict_columns(decoded: DataFrame) -> DataFrame:
    """Decoded messages in the layout of the verdict table (copies not yet removed): verdict, the typed
    fields statistics need, and for rejects only, the raw key and value."""
    keep = ("msg_time", "msg_key", "value", "host", "ip", "status", "bytes", "timestamp")
    checked = validate.with_verdict(decoded, keep)
    rejected = F.col("error_code").isNotNull()
    valid = F.col("error_code").isNull()
    return checked.select(
        *MESSAGE_ID,
        "msg_time",
        F.when(rejected, F.col("msg_key")).alias("msg_key"),
        F.when(rejected, F.col("value")).alias("value"),
        "error_code",
        "error_field",
        "error_value",
        F.when(valid, F.timestamp_seconds(F.unix_seconds(F.col("event_time")))).alias("event_time"),
        F.when(valid, F.col("host")).alias("host"),
        F.when(valid, F.col("status_num").cast(T.IntegerType())).alias("status"),
        F.when(valid, F.col("bytes_num")).alias("bytes"),
    )


def message_verdicts(raw: DataFrame) -> DataFrame:
    """One row per message in the layout of the verdict table. Valid rows stay narrow, so this table is
    small enough to materialise."""
    return validate.distinct_messages(verdict_columns(validate.decode(raw)))


def grain_stats(
    minutes: DataFrame,
    kind: StatsKind,
    grain_names=PUBLISHED_GRAINS,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
) -> DataFrame:
    """Statistics of several grains from numeric minute counts (``rollup.minute_counts``):
    ``grain, stat_date, <dims>, <measure>``."""
    g = grains(label_offset, day_boundary)
    return rollup.grains_rollup(minutes, rollup.MINUTE, [g[n] for n in grain_names], list(kind.dimensions), [kind.measure])


def log_stats(raw: DataFrame, kind: StatsKind, label_offset: str = DEFAULT_LABEL_OFFSET, day_boundary: str = "utc"):
    """Published-grain statistics straight from raw messages (no output written)."""
    minutes = rollup.minute_counts(validate.valid_requests(raw))
    return grain_stats(minutes, kind, PUBLISHED_GRAINS, label_offset, day_boundary)


def topic_messages(
    verdicts: DataFrame,
    httpcode_schema_id: int,
    bytes_schema_id: int,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
) -> DataFrame:
    """Everything both jobs owe their consumers as ``topic, key, value`` messages.

    ``verdicts`` is a stored table of ``message_verdicts``, as it is read several times. Each rejected
    message goes unchanged to the dead-letter topic of either job.
    """
    minutes = rollup.minute_counts(verdicts.where(F.col("error_code").isNull()))
    rejects = verdicts.where(F.col("error_code").isNotNull())
    requests, served = (grain_stats(minutes, k, PUBLISHED_GRAINS, label_offset, day_boundary) for k in (HTTPCODE, BYTES))
    messages = httpcode_records(requests, HTTPCODE_TOPICS, httpcode_schema_id)
    messages = messages.unionByName(bytes_records(served, BYTES_TOPICS, bytes_schema_id))
    for topic in (HTTPCODE_REJECT_TOPIC, BYTES_REJECT_TOPIC):
        messages = messages.unionByName(reject_records(rejects, topic))
    return messages


def run_stats_job(
    spark: SparkSession,
    raw: DataFrame,
    output_dir: str,
    kind: StatsKind,
    reject_output: str | None = None,
    grain_outputs: Mapping[str, str] | None = None,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    history_dir: str | None = None,
) -> dict[str, str]:
    """Backfill one statistics job from a batch of raw messages.

    Writes rejects to ``<output_dir>/<reject_output>`` and each published grain to
    ``<output_dir>/<grain output>``, each as a new version that replaces the previous run's output.
    Returns the table folders by grain (and ``"rejects"``). ``history_dir``: see ``run_stats_jobs``.
    """
    return run_stats_jobs(
        spark, raw, output_dir, [kind],
        reject_outputs={kind.name: reject_output} if reject_output else None,
        grain_outputs={kind.name: grain_outputs} if grain_outputs else None,
        label_offset=label_offset, day_boundary=day_boundary, history_dir=history_dir,
    )[kind.name]


def run_stats_jobs(
    spark: SparkSession,
    raw: DataFrame,
    output_dir: str,
    kinds: Sequence[StatsKind] = (),
    reject_outputs: Mapping[str, str] | None = None,
    grain_outputs: Mapping[str, Mapping[str, str]] | None = None,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
    history_dir: str | None = None,
) -> dict[str, dict[str, str]]:
    """Backfill several statistics jobs (default: both) from one pass over the raw messages.

    Messages are decoded, validated and deduplicated once into a work table; one minute-level
    aggregation (requests and bytes per minute, host and status) then serves every job. Each job's
    dead letters and grains are written as new versions of its own outputs. Returns, per job name,
    its table folders by grain (and ``"rejects"``).

    With ``history_dir``, a new folder, the minute counts are kept there, for a continuous job that
    carries on from this backfill.
    """
    kinds = list(kinds) or [HTTPCODE, BYTES]
    work = new_run_dir(spark, "stats-jobs-work")
    folders: dict[str, dict[str, str]] = {}
    try:
        # One pass over the source: the verdict of every message, stored in the shared folder.
        message_verdicts(raw).write.parquet(f"{work}/verdicts")
        verdicts = spark.read.parquet(f"{work}/verdicts")
        valid = verdicts.where(F.col("error_code").isNull()).select("event_time", "host", "status", "bytes")
        minutes_dir = history_dir or f"{work}/minutes"
        rollup.minute_counts(valid).write.parquet(minutes_dir)
        minutes = spark.read.schema(MINUTES_SCHEMA).parquet(minutes_dir)

        for kind in kinds:
            outputs = dict((grain_outputs or {}).get(kind.name) or kind.grain_outputs)
            mine = {"rejects": f"{output_dir}/{(reject_outputs or {}).get(kind.name) or kind.reject_output}"}
            write_version(verdicts.where(F.col("error_code").isNotNull()).select(*REJECT_COLUMNS), mine["rejects"])
            for grain, name in outputs.items():
                mine[grain] = f"{output_dir}/{name}"
                stats = grain_stats(minutes, kind, (grain,), label_offset, day_boundary)
                write_version(stats.select(*kind.schema.fieldNames()), mine[grain])
            folders[kind.name] = mine
    finally:
        remove_own_folder(spark, work)
    return folders


def published_stats(spark: SparkSession, folders: Mapping[str, str], kind: StatsKind) -> DataFrame:
    """Current content of a job's statistics outputs, with a ``grain`` column."""
    parts = [
        read_current(spark, path, kind.schema).select(F.lit(grain).alias("grain"), *kind.schema.fieldNames())
        for grain, path in folders.items()
        if grain != "rejects"
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_rejects(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    return read_current(spark, folders["rejects"], REJECT_SCHEMA)


def write_minute_table(minutes: DataFrame, table_dir: str) -> str:
    """Store the minute table partitioned by the label's day (``stat_day``, yyyyMMdd at the label
    offset); a later write of a day replaces that day only."""
    with_day = minutes.withColumn("stat_day", F.substring(F.col("stat_date"), 1, 8))
    return write_version(with_day, table_dir, partition_by=["stat_day"])


MINUTE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("stat_date", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("httpcode", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def read_minute_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, MINUTE_TABLE_SCHEMA, partition_by=["stat_day"])


def write_avro_stats(stats: DataFrame, kind: StatsKind, table_dir: str) -> str:
    """Write statistics with a ``grain`` column as Avro files, one folder per grain, in the fixed
    record schema (the grain lives in the folder name, not in the records)."""
    body = stats.select("grain", *[F.col(f.name).cast(f.dataType) for f in kind.schema.fields])
    return write_version(body, table_dir, partition_by=["grain"], fmt=AVRO_FORMAT, options={"avroSchema": kind.avro_schema})


def read_avro_stats(spark: SparkSession, kind: StatsKind, table_dir: str) -> DataFrame:
    out = read_current(spark, table_dir, kind.schema, partition_by=["grain"], fmt=AVRO_FORMAT)
    return out.select("grain", *kind.schema.fieldNames())


def job_messages(
    spark: SparkSession, folders: Mapping[str, str], kind: StatsKind, topics: Mapping[str, str], reject_topic: str, schema_id: int | None = None
) -> DataFrame:
    """What a finished job owes its consumers, from its outputs: ``topic, key, value`` messages."""
    records = httpcode_records if kind is HTTPCODE else bytes_records
    own_id = {} if schema_id is None else {"schema_id": schema_id}
    statistics = records(published_stats(spark, folders, kind), topics, **own_id)
    return statistics.unionByName(reject_records(published_rejects(spark, folders), reject_topic))


def read_stats_messages(spark: SparkSession, messages: DataFrame, output_dir: str, httpcode_schema_id: int, bytes_schema_id: int) -> DataFrame:
    """Read messages of the statistics topics as typed rows and set unreadable ones aside.

    ``messages`` has ``topic``, ``value`` and any other columns. All messages go, with the columns of
    ``read_records``, to ``<output_dir>/records``, which is returned; the unreadable ones also go unchanged to
    ``<output_dir>/unreadable``.
    """
    read = read_records(messages, httpcode_schema_id, bytes_schema_id)
    # a readable message needs its value no longer
    write_version(read.withColumn("value", F.when(~F.col("readable"), F.col("value"))), f"{output_dir}/records")
    stored = read_current(spark, f"{output_dir}/records", read.schema)
    write_version(stored.where(~F.col("readable")).select(*messages.columns), f"{output_dir}/unreadable")
    return stored.drop("value")
