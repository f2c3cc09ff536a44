"""Ready-made queries over a folder of landed topic tables.

Each function takes a SparkSession and the folder that holds ``<table>.parquet`` for the five
topics, and returns a DataFrame; nothing is collected. Functions that write (jobs, exports,
streams) put their output in a fresh folder under the session's shared folder and return what
they published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup import streaming
from logrollup.functions.avro_binary import encode_records, registry_frame
from logrollup.functions.fields import is_ipv4, iso_event_time
from logrollup.functions.timebuckets import DEFAULT_LABEL_OFFSET, grains, label_epoch, render_label
from logrollup.operators import audit, rollup, usage, validate
from logrollup.operators.latest import latest_per_key
from logrollup.plans import jobs, replay
from logrollup.schema import (
    BYTES_RANGE,
    BYTES_TOPICS,
    HTTPCODE_TOPICS,
    MESSAGE_ID,
    MISSING_FIELD,
    PUBLISHED_GRAINS,
    STATUS_RANGE,
    TABLE_SCHEMAS,
)
from logrollup.session import new_run_dir
from logrollup.sinks import records
from logrollup.sources.tables import read_log_messages, read_table, stream_table

# --- decoding and validation ----------------------------------------------------------------


def decode_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its eight members as text and a ``malformed`` flag."""
    decoded = validate.decode(read_log_messages(spark, tables_dir)).drop("value")
    return validate.distinct_messages(decoded)


def coerce_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and bytes of every well-formed message read as whole numbers (-1 when unreadable)."""
    decoded = validate.decode(read_log_messages(spark, tables_dir)).where(~F.col("malformed"))
    coerced = validate.coerce(decoded).select(*MESSAGE_ID, "status_num", "bytes_num")
    return validate.distinct_messages(coerced)


def required_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed messages lacking a required member, with the first missing one."""
    decoded = validate.decode(read_log_messages(spark, tables_dir)).where(~F.col("malformed"))
    missing = decoded.select(*MESSAGE_ID, validate.first_missing().alias("missing_field")).where(
        F.col("missing_field").isNotNull()
    )
    out = missing.select(*MESSAGE_ID, F.lit(MISSING_FIELD).alias("error_code"), "missing_field")
    return validate.distinct_messages(out)


def ipv4_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed messages whose client address is a canonical IPv4 dotted quad."""
    decoded = validate.decode(read_log_messages(spark, tables_dir))
    kept = decoded.where(~F.col("malformed") & is_ipv4(F.col("ip")))
    return validate.distinct_messages(kept.select(*MESSAGE_ID, "ip"))


def status_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose coerced status lies in 0..999."""
    coerced = coerce_log_fields(spark, tables_dir)
    kept = coerced.where(F.col("status_num").between(*STATUS_RANGE))
    return kept.select(*MESSAGE_ID, F.col("status_num").cast(T.IntegerType()).alias("status"))


def bytes_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose coerced size lies in 0..2147483647."""
    coerced = coerce_log_fields(spark, tables_dir)
    kept = coerced.where(F.col("bytes_num").between(*BYTES_RANGE))
    return kept.select(*MESSAGE_ID, F.col("bytes_num").alias("bytes"))


def event_time_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 event-time text of every well-formed message as whole epoch seconds, or null."""
    decoded = validate.decode(read_log_messages(spark, tables_dir))
    rows = decoded.where(~F.col("malformed") & F.col("timestamp").isNotNull())
    e = F.unix_seconds(iso_event_time(F.col("timestamp")))
    out = rows.select(*MESSAGE_ID, "timestamp", e.alias("epoch_seconds")).withColumn(
        "event_time", F.timestamp_seconds(F.col("epoch_seconds"))
    )
    return validate.distinct_messages(out)


def validate_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of every message: first failed rule as code and field, or nulls when valid."""
    checked = validate.validated(read_log_messages(spark, tables_dir), keep=())
    return validate.distinct_messages(checked.select(*MESSAGE_ID, "error_code", "error_field"))


def valid_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid requests, one row per message."""
    return validate.valid_logs(read_log_messages(spark, tables_dir))


def rejected_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter rows: raw key and value unchanged, with code, field and offending value."""
    return validate.rejected_logs(read_log_messages(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per error code and field."""
    checked = validate.validated(read_log_messages(spark, tables_dir), keep=())
    rejects = checked.where(F.col("error_code").isNotNull()).select(*MESSAGE_ID, "error_code", "error_field")
    return validate.reject_summary(validate.distinct_messages(rejects))


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request with its 1m, 5m, 1h, day and local-day labels."""
    g = grains()
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    e = F.unix_seconds(F.col("event_time"))
    return valid.select(
        *MESSAGE_ID,
        "event_time",
        *[g[name].label(g[name].start(e)).alias(f"label_{name}") for name in ("1m", "5m", "1h", "1d", "1d_local")],
    )


def httpcode_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests narrowed to event time, host name and status code."""
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    return valid.select(
        *MESSAGE_ID,
        F.col("event_time").alias("stat_time"),
        F.col("host").alias("hostname"),
        F.col("status").alias("httpcode"),
    )


def bytes_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests of every status narrowed to event time, host name and bytes."""
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    return valid.select(
        *MESSAGE_ID, F.col("event_time").alias("stat_time"), F.col("host").alias("hostname"), "bytes"
    )


# --- rollups from the logs -------------------------------------------------------------------


def _request_counts(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    return rollup.request_counts(valid, grains()[grain])


def _bytes_served(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    return rollup.bytes_served(valid, grains()[grain])


def httpcode_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per minute, host and status."""
    return _request_counts(spark, tables_dir, "1m")


def httpcode_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per five minutes, host and status."""
    return _request_counts(spark, tables_dir, "5m")


def httpcode_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per hour, host and status."""
    return _request_counts(spark, tables_dir, "1h")


def httpcode_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per published day (UTC date), host and status."""
    return _request_counts(spark, tables_dir, "1d")


def httpcode_1d_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per local-midnight day, host and status."""
    return _request_counts(spark, tables_dir, "1d_local")


def bytes_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per minute and host."""
    return _bytes_served(spark, tables_dir, "1m")


def bytes_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per five minutes and host."""
    return _bytes_served(spark, tables_dir, "5m")


def bytes_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per hour and host."""
    return _bytes_served(spark, tables_dir, "1h")


def bytes_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per published day (UTC date) and host."""
    return _bytes_served(spark, tables_dir, "1d")


def bytes_1d_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes served per local-midnight day and host."""
    return _bytes_served(spark, tables_dir, "1d_local")


def rollup_custom(spark: SparkSession, tables_dir: str, grain: str = "1h", dimensions=("method",)) -> DataFrame:
    """Requests and bytes per bucket of a chosen grain, host and chosen columns of valid requests.

    A dimension named like a measure is returned as ``<name>_value``.
    """
    valid = validate.valid_requests(read_log_messages(spark, tables_dir), extra=tuple(dimensions))
    return rollup.time_rollup(
        valid,
        grains()[grain],
        [F.col("host").alias("hostname"), *(F.col(d).alias("bytes_value" if d == "bytes" else d) for d in dimensions)],
        [rollup.count_measure(), rollup.bytes_measure()],
    )


def host_traffic_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per host and hour, from one aggregation over the valid requests."""
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    out = rollup.time_rollup(
        valid,
        grains()["1h"],
        [F.col("host").alias("hostname")],
        [rollup.count_measure().alias("requests"), rollup.bytes_measure()],
    )
    return out.select("stat_date", "hostname", "requests", "bytes")


def grain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain: statistics row counts and request and byte totals, which must agree."""
    g = grains()
    minutes = rollup.minute_counts(validate.valid_requests(read_log_messages(spark, tables_dir)))
    return audit.grain_totals(minutes, [g[n] for n in ("1m", "5m", "1h", "1d", "1d_local")])


# --- operational reports ---------------------------------------------------------------------


def host_error_rate_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour: requests, 4xx and 5xx answers and the share of errors among them."""
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    return audit.error_rates(valid, grains()["1h"])


def top_hosts_1d(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten hosts serving the most bytes on each published day, with their requests."""
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    per_host = rollup.time_rollup(
        valid, grains()["1d"], [F.col("host").alias("hostname")], [rollup.count_measure().alias("requests"), rollup.bytes_measure()]
    )
    return audit.top_hosts(per_host, n)


def bandwidth_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and host, the 95th percentile of its five-minute byte totals, by which traffic is billed."""
    return usage.billed_bandwidth(validate.valid_requests(read_log_messages(spark, tables_dir)))


def error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages per host: runs of five-minute buckets with a tenth or more of server errors."""
    return usage.error_incidents(validate.valid_requests(read_log_messages(spark, tables_dir)))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each client to a host, ended by 30 minutes without a request."""
    return usage.visitor_sessions(validate.valid_requests(read_log_messages(spark, tables_dir), extra=("ip", "user_agent")))


def host_reject_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and host as sent: messages received, rejected, and the rejected share."""
    checked = validate.validated(read_log_messages(spark, tables_dir), keep=("msg_time", "host"))
    verdicts = validate.distinct_messages(checked.select(*MESSAGE_ID, "msg_time", "host", "error_code"))
    return audit.host_reject_rates(verdicts)


def reject_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct, valid and rejected messages per arrival hour."""
    checked = validate.validated(read_log_messages(spark, tables_dir), keep=("msg_time",))
    verdicts = validate.distinct_messages(checked.select(*MESSAGE_ID, "msg_time", "error_code"))
    return audit.reject_rate_hourly(verdicts)


def throughput_5s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages per five seconds of arrival time and the whole per-second rate."""
    valid = validate.valid_requests(read_log_messages(spark, tables_dir), extra=("msg_time",))
    return audit.throughput(valid, 5)


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late valid requests arrive after their event time, in classes."""
    valid = validate.valid_requests(read_log_messages(spark, tables_dir), extra=("msg_time",))
    return audit.lateness_profile(valid)


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids landed more than once, with the number of copies."""
    return audit.redelivered(read_log_messages(spark, tables_dir).select(*MESSAGE_ID))


# --- partial and published statistics --------------------------------------------------------

CODE_KEYS = ["stat_date", "hostname", "httpcode"]
BYTE_KEYS = ["stat_date", "hostname"]


def _distinct_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    return validate.distinct_messages(read_table(spark, tables_dir, name).select(*MESSAGE_ID, *columns))


def merge_code_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute partial request counts added up per minute, host and status."""
    deltas = _distinct_table(spark, tables_dir, "code_deltas", [*CODE_KEYS, "count"])
    return rollup.merge_partials(deltas, CODE_KEYS, "count")


def merge_byte_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute partial bytes added up per minute and host."""
    deltas = _distinct_table(spark, tables_dir, "byte_deltas", [*BYTE_KEYS, "bytes"])
    return rollup.merge_partials(deltas, BYTE_KEYS, "bytes")


def _published_grains():
    g = grains()
    return [g[n] for n in PUBLISHED_GRAINS]


def delta_rollup_httpcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial request counts rolled up to 5m, 1h and 1d, each partial counted once per grain."""
    deltas = _distinct_table(spark, tables_dir, "code_deltas", [*CODE_KEYS, "count"])
    return rollup.relabel_rollup(deltas, _published_grains(), ["hostname", "httpcode"], ["count"])


def delta_rollup_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial bytes rolled up to 5m, 1h and 1d, each partial counted once per grain."""
    deltas = _distinct_table(spark, tables_dir, "byte_deltas", [*BYTE_KEYS, "bytes"])
    return rollup.relabel_rollup(deltas, _published_grains(), ["hostname"], ["bytes"])


def latest_httpcode_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every published request total: the latest update per topic and key."""
    updates = read_table(spark, tables_dir, "httpcode_updates")
    return latest_per_key(updates, ["topic", *CODE_KEYS], ["count"])


def latest_bytes_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every published bytes total: the latest update per topic and key."""
    updates = read_table(spark, tables_dir, "bytes_updates")
    return latest_per_key(updates, ["topic", *BYTE_KEYS], ["bytes"])


def stat_time_recover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket start of each published request statistic, read back from its label at +09:00."""
    updates = _distinct_table(spark, tables_dir, "httpcode_updates", ["topic", "stat_date"])
    return updates.withColumn("stat_time", F.timestamp_seconds(label_epoch(F.col("stat_date"))))


def rollup_httpcode_from_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current five-minute request totals rolled up to hour and day by reading labels back."""
    current = latest_httpcode_totals(spark, tables_dir).where(F.col("topic") == HTTPCODE_TOPICS["5m"])
    g = grains()
    return rollup.relabel_rollup(current, [g["1h"], g["1d"]], ["hostname", "httpcode"], ["count"])


def rollup_bytes_from_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current five-minute byte totals rolled up to hour and day by reading labels back."""
    current = latest_bytes_totals(spark, tables_dir).where(F.col("topic") == BYTES_TOPICS["5m"])
    g = grains()
    return rollup.relabel_rollup(current, [g["1h"], g["1d"]], ["hostname"], ["bytes"])


def deltas_vs_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published request totals that disagree with the partials they should come from."""
    ours = delta_rollup_httpcode(spark, tables_dir)
    published = latest_httpcode_totals(spark, tables_dir)
    return audit.compare_totals(ours, published, HTTPCODE_TOPICS, CODE_KEYS, "count", "from_deltas")


def published_request_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counts of the published grains (5m, 1h, 1d) recomputed from the logs."""
    return jobs.log_stats(read_log_messages(spark, tables_dir), jobs.HTTPCODE)


def published_vs_recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published request totals that disagree with a recomputation from the raw logs."""
    ours = published_request_stats(spark, tables_dir)
    published = latest_httpcode_totals(spark, tables_dir)
    return audit.compare_totals(ours, published, HTTPCODE_TOPICS, CODE_KEYS, "count", "recomputed")


# --- jobs, stored tables and exports ---------------------------------------------------------


def _stats_job(spark: SparkSession, tables_dir: str, kind: jobs.StatsKind) -> DataFrame:
    out = new_run_dir(spark, f"{kind.name}_stats_job")
    folders = jobs.run_stats_job(spark, read_log_messages(spark, tables_dir), out, kind)
    return jobs.published_stats(spark, folders, kind)


def httpcode_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the request-count job; returns the published 5m, 1h and 1d statistics."""
    return _stats_job(spark, tables_dir, jobs.HTTPCODE)


def bytes_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the traffic-volume job; returns the published 5m, 1h and 1d statistics."""
    return _stats_job(spark, tables_dir, jobs.BYTES)


def dead_letter_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays dead letters that lack only their host name, which their message key tells.

    Returns the statistics keys that replayed messages were added to, with the number added and the
    corrected total.
    """
    kind, out = jobs.HTTPCODE, new_run_dir(spark, "dead_letter_replay_job")
    folders = jobs.run_stats_job(spark, read_log_messages(spark, tables_dir), out, kind)
    replay.replay_dead_letters(spark, folders, kind)
    added = replay.replayed_stats(spark, folders, kind).withColumnRenamed("count", "added")
    return added.join(jobs.published_stats(spark, folders, kind), ["grain", *CODE_KEYS])


def minute_stats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores requests and bytes per minute, host and status, partitioned by day, and reads it back."""
    table = f"{new_run_dir(spark, 'minute_stats_table')}/minute_stats"
    valid = validate.valid_requests(read_log_messages(spark, tables_dir))
    jobs.write_minute_table(rollup.minute_table(valid), table)
    return jobs.read_minute_table(spark, table).select(*jobs.MINUTE_TABLE_SCHEMA.fieldNames())


def _avro_export(spark: SparkSession, tables_dir: str, kind: jobs.StatsKind) -> DataFrame:
    table = f"{new_run_dir(spark, f'{kind.name}_avro_export')}/{kind.name}_stats"
    jobs.write_avro_stats(jobs.log_stats(read_log_messages(spark, tables_dir), kind), kind, table)
    return jobs.read_avro_stats(spark, kind, table)


def httpcode_avro_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request statistics of every published grain written as Avro files and read back."""
    return _avro_export(spark, tables_dir, jobs.HTTPCODE)


def bytes_avro_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte statistics of every published grain written as Avro files and read back."""
    return _avro_export(spark, tables_dir, jobs.BYTES)


def topic_publication_job(
    spark: SparkSession,
    tables_dir: str,
    httpcode_schema_id: int = 300,
    bytes_schema_id: int = 0,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
) -> DataFrame:
    """All messages that both jobs publish: statistics on six topics, rejects on two dead-letter topics."""
    work = new_run_dir(spark, "topic-messages")
    jobs.message_verdicts(read_log_messages(spark, tables_dir)).write.parquet(f"{work}/verdicts")
    verdicts = spark.read.parquet(f"{work}/verdicts")
    return jobs.topic_messages(verdicts, httpcode_schema_id, bytes_schema_id, label_offset, day_boundary)


def stats_topic_records(
    spark: SparkSession,
    tables_dir: str,
    httpcode_schema_id: int = records.DEFAULT_HTTPCODE_SCHEMA_ID,
    bytes_schema_id: int = records.DEFAULT_BYTES_SCHEMA_ID,
) -> DataFrame:
    """Both jobs' published statistics as ``topic, key, value`` messages for the six topics.

    One pass: the minute counts are fanned out to every published grain and aggregated once with
    two grouping sets, per host and status (request counts) and per host (bytes).
    """
    g = grains()
    minutes = rollup.minute_counts(validate.valid_requests(read_log_messages(spark, tables_dir)))
    fanned = rollup.fan_out(minutes, rollup.MINUTE, [g[n] for n in PUBLISHED_GRAINS], ["hostname", "httpcode", "count", "bytes"])
    both = fanned.groupingSets(
        [["grain", "start", "render", "hostname", "httpcode"], ["grain", "start", "render", "hostname"]],
        "grain", "start", "render", "hostname", "httpcode",
    ).agg(
        F.sum("count").cast(T.LongType()).alias("count"),
        F.sum("bytes").cast(T.LongType()).alias("bytes"),
        F.grouping_id().alias("_set"),
    )
    labelled = both.withColumn("stat_date", render_label(F.col("start"), F.col("render")))
    encoded = encode_records(
        encode_records(labelled, records.HTTPCODE_MEMBERS, "_code_record"), records.BYTES_MEMBERS, "_byte_record"
    )
    is_codes = F.col("_set") == 0
    return encoded.select(
        F.when(is_codes, records.topic_of_grain(HTTPCODE_TOPICS)).otherwise(records.topic_of_grain(BYTES_TOPICS)).alias("topic"),
        F.when(is_codes, records.httpcode_key()).otherwise(records.bytes_key()).alias("key"),
        F.when(
            is_codes, registry_frame(httpcode_schema_id, F.col("_code_record"))
        ).otherwise(registry_frame(bytes_schema_id, F.col("_byte_record"))).alias("value"),
    )


# --- streaming jobs, run to the end of the landed input --------------------------------------
# Each starts its queries with an availableNow trigger over the landed table, waits for them, and returns what they published.

_ONCE = {"availableNow": True}


def _parallelism(spark: SparkSession) -> int:
    """Tasks per trigger and state partitions for a run over the landed tables."""
    return spark.sparkContext.defaultParallelism


def _stream_job(spark: SparkSession, tables_dir: str, kind: jobs.StatsKind) -> DataFrame:
    out = new_run_dir(spark, f"{kind.name}_stream_job")
    raw = stream_table(spark, tables_dir, "log_messages")
    queries = streaming.start_stats_stream_job(
        spark, raw, kind, out, trigger=_ONCE, state_partitions=_parallelism(spark)
    )
    streaming.await_all(queries)
    return streaming.published_totals(spark, f"{out}/statistics", kind)


def httpcode_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous request-count job; returns the latest published total of every key."""
    return _stream_job(spark, tables_dir, jobs.HTTPCODE)


def bytes_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous traffic-volume job; returns the latest published total of every key."""
    return _stream_job(spark, tables_dir, jobs.BYTES)


def backfill_handover_job(spark: SparkSession, tables_dir: str, cut_over: str = "2025-03-10T04:32:00Z") -> DataFrame:
    """Continuous request-count job that carries on from a batch backfill of all messages before a time.

    Returns the latest published total of every key, and how many of its requests were backfilled and
    streamed. A message's time of arrival decides its side, so late requests add to backfilled buckets.
    """
    kind, out = jobs.HTTPCODE, new_run_dir(spark, "backfill_handover_job")
    history = F.col("msg_time") < F.lit(cut_over).cast("timestamp")
    folders = jobs.run_stats_job(
        spark, read_log_messages(spark, tables_dir).where(history), f"{out}/backfill", kind, history_dir=f"{out}/history"
    )
    streaming.await_all(
        streaming.start_stats_stream_job(
            spark, stream_table(spark, tables_dir, "log_messages").where(~history), kind, f"{out}/stream", trigger=_ONCE,
            state_partitions=_parallelism(spark), history_dir=f"{out}/history",
        )
    )
    backfilled = jobs.published_stats(spark, folders, kind).withColumnRenamed("count", "backfilled")
    totals = streaming.published_totals(spark, f"{out}/stream/statistics", kind).join(backfilled, ["grain", *CODE_KEYS], "left")
    before = F.coalesce("backfilled", F.lit(0))
    return totals.select("grain", *CODE_KEYS, before.alias("backfilled"), (F.col("count") - before).alias("streamed"), "count")


def dead_letter_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous dead-letter routing; returns the dead-letter table."""
    out = new_run_dir(spark, "dead_letter_stream")
    raw = stream_table(spark, tables_dir, "log_messages")
    q = streaming.start_reject_stream(
        spark, raw, f"{out}/rejects", f"{out}/_checkpoints/rejects", trigger=_ONCE,
        state_partitions=_parallelism(spark),
    )
    streaming.await_all([q])
    return streaming.read_dead_letters(spark, f"{out}/rejects")


def minute_delta_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-trigger one-minute request counts; returns every trigger's rows with its batch_id."""
    out = new_run_dir(spark, "minute_delta_stream")
    raw = stream_table(spark, tables_dir, "log_messages")
    q = streaming.start_minute_delta_stream(
        spark, raw, f"{out}/deltas", f"{out}/_checkpoints/deltas", trigger=_ONCE,
        state_partitions=_parallelism(spark),
    )
    streaming.await_all([q])
    return streaming.read_minute_deltas(spark, f"{out}/deltas")


def bytes_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic volume by two linked continuous jobs: one publishes one-minute partials, the other adds them up.

    Returns the sum of all partials per minute and the second job's latest 5m, 1h and 1d totals.
    """
    kind, out = jobs.BYTES, new_run_dir(spark, "bytes_relay_job")
    common = {"trigger": _ONCE, "state_partitions": _parallelism(spark)}
    raw = stream_table(spark, tables_dir, "log_messages")
    streaming.await_all([streaming.start_minute_delta_stream(spark, raw, f"{out}/partials", f"{out}/_checkpoints/partials", kind=kind, **common)])
    partials = streaming.stream_minute_deltas(spark, f"{out}/partials", kind)
    second = streaming.start_delta_rollup_stream(
        spark, partials, kind, f"{out}/statistics", f"{out}/_checkpoints/statistics", ids=streaming.delta_id(kind), **common
    )
    streaming.await_all([second])
    minutes = rollup.merge_partials(streaming.read_minute_deltas(spark, f"{out}/partials", kind), BYTE_KEYS, kind.measure)
    totals = streaming.published_totals(spark, f"{out}/statistics", kind)
    return minutes.select(F.lit("1m").alias("grain"), *kind.schema.fieldNames()).unionByName(totals)


def _delta_rollup_stream(spark: SparkSession, tables_dir: str, kind: jobs.StatsKind, table: str) -> DataFrame:
    out = new_run_dir(spark, f"delta_rollup_stream_{kind.name}")
    deltas = stream_table(spark, tables_dir, table)
    q = streaming.start_delta_rollup_stream(
        spark, deltas, kind, f"{out}/statistics", f"{out}/_checkpoints/statistics", trigger=_ONCE,
        state_partitions=_parallelism(spark),
    )
    streaming.await_all([q])
    return streaming.published_totals(spark, f"{out}/statistics", kind)


def delta_rollup_stream_httpcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running 5m, 1h and 1d request totals from the stream of one-minute partial counts."""
    return _delta_rollup_stream(spark, tables_dir, jobs.HTTPCODE, "code_deltas")


def delta_rollup_stream_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running 5m, 1h and 1d byte totals from the stream of one-minute partial bytes."""
    return _delta_rollup_stream(spark, tables_dir, jobs.BYTES, "byte_deltas")


def _current_totals_stream(spark: SparkSession, tables_dir: str, table: str, keys: list[str], measure: str) -> DataFrame:
    out = new_run_dir(spark, f"current_totals_{table}")
    updates = stream_table(spark, tables_dir, table)
    q = streaming.start_current_totals_stream(
        spark, updates, keys, [measure], f"{out}/current", f"{out}/_checkpoints/current", trigger=_ONCE,
        state_partitions=_parallelism(spark),
    )
    streaming.await_all([q])
    schema = TABLE_SCHEMAS[table]
    fields = [schema[k] for k in keys] + [schema[measure], schema["msg_time"]]
    return streaming.read_current_totals(spark, f"{out}/current", T.StructType(fields), keys)


def current_httpcode_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored table of current request totals kept up to date from the statistics topics."""
    return _current_totals_stream(spark, tables_dir, "httpcode_updates", ["topic", *CODE_KEYS], "count")


def current_bytes_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored table of current byte totals kept up to date from the statistics topics."""
    return _current_totals_stream(spark, tables_dir, "bytes_updates", ["topic", *BYTE_KEYS], "bytes")


def bounded_state_stream(spark: SparkSession, tables_dir: str, lateness: str = "1 day") -> DataFrame:
    """Request-count job with state bounded by an event-time lateness limit; later rows are dropped.

    Returns the latest published total of every key.
    """
    out = new_run_dir(spark, "bounded_state_stream")
    raw = stream_table(spark, tables_dir, "log_messages")
    queries = streaming.start_bounded_stats_streams(
        spark, raw, jobs.HTTPCODE, out, lateness=lateness, trigger=_ONCE, state_partitions=_parallelism(spark)
    )
    streaming.await_all(queries)
    return streaming.published_totals(spark, f"{out}/statistics", jobs.HTTPCODE)
