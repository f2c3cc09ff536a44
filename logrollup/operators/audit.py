"""Checks and operational reports over logs and published statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.operators.rollup import MINUTE, fan_out, time_rollup
from logrollup.schema import MESSAGE_ID


def compare_totals(
    ours: DataFrame,
    published: DataFrame,
    topic_of_grain: Mapping[str, str],
    keys: Sequence[str],
    measure: str,
    ours_name: str,
    published_name: str = "published",
) -> DataFrame:
    """Every key whose value differs between two sets of statistics, or that only one side has.

    ``ours`` has ``grain`` plus ``keys`` and ``measure``; ``published`` has ``topic`` plus the same
    columns, and topics are matched to grains by ``topic_of_grain``. Both sides are aggregates, so
    the full outer join shuffles statistics rows, not log rows.
    """
    mapping = F.create_map(*[x for g, t in topic_of_grain.items() for x in (F.lit(t), F.lit(g))])
    pub = published.where(F.col("topic").isin(list(topic_of_grain.values()))).select(
        mapping[F.col("topic")].alias("grain"), *keys, F.col(measure).alias(published_name)
    )
    mine = ours.where(F.col("grain").isin(list(topic_of_grain))).select(
        "grain", *keys, F.col(measure).alias(ours_name)
    )
    joined = mine.join(pub, ["grain", *keys], "full_outer")
    differs = ~F.col(ours_name).eqNullSafe(F.col(published_name))
    return joined.where(differs).select("grain", *keys, ours_name, published_name)


def grain_totals(minutes: DataFrame, target_grains: Sequence) -> DataFrame:
    """Per grain: row counts of the request and byte statistics and their request and byte totals.

    ``minutes`` are numeric minute counts (``rollup.minute_counts``). One fan-out over all grains
    feeds the request-level grouping; the per-host rows and the per-grain summary are grouped from
    its (already small) result. Returns ``grain, code_rows, byte_rows, requests, bytes``.
    """
    fanned = fan_out(minutes, MINUTE, target_grains, ["hostname", "httpcode", "count", "bytes"])
    codes = fanned.groupBy("grain", "start", "hostname", "httpcode").agg(
        F.sum("count").alias("count"), F.sum("bytes").alias("bytes")
    )
    hosts = codes.groupBy("grain", "start", "hostname").agg(
        F.count(F.lit(1)).alias("codes"), F.sum("count").alias("count"), F.sum("bytes").alias("bytes")
    )
    return hosts.groupBy("grain").agg(
        F.sum("codes").cast(T.LongType()).alias("code_rows"),
        F.count(F.lit(1)).alias("byte_rows"),
        F.sum("count").cast(T.LongType()).alias("requests"),
        F.sum("bytes").cast(T.LongType()).alias("bytes"),
    )


def reject_rate_hourly(verdicts: DataFrame) -> DataFrame:
    """Per arrival hour (UTC): distinct messages, valid and rejected.

    ``verdicts`` holds one row per distinct message with ``msg_time`` and ``error_code``.
    """
    e = F.unix_seconds(F.col("msg_time"))
    hour = F.timestamp_seconds(e - F.pmod(e, F.lit(3600))).alias("hour_start")
    rejected = F.col("error_code").isNotNull().cast(T.LongType())
    return verdicts.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count(F.lit(1)) - F.sum(rejected)).alias("valid"),
        F.sum(rejected).alias("rejected"),
    )


def throughput(valid_arrivals: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Valid messages per arrival window and the whole per-second rate (count div window).

    ``valid_arrivals`` holds one row per distinct valid message with ``msg_time``.
    """
    e = F.unix_seconds(F.col("msg_time"))
    start = F.timestamp_seconds(e - F.pmod(e, F.lit(window_seconds))).alias("window_start")
    counted = valid_arrivals.groupBy(start).agg(F.count(F.lit(1)).alias("valid_count"))
    return counted.withColumn("per_second", F.floor(F.col("valid_count") / F.lit(window_seconds)).cast(T.LongType()))


# Lateness classes, upper bounds in seconds (inclusive); "early" is below 0, "over_1d" the rest.
LATENESS_CLASSES = (("up_to_10s", 10), ("up_to_5m", 300), ("up_to_1h", 3600), ("up_to_1d", 86400))


def lateness_profile(valid_arrivals: DataFrame) -> DataFrame:
    """How late valid requests arrive: arrival time minus event time, in classes.

    ``valid_arrivals`` holds one row per distinct valid message with ``msg_time`` and
    ``event_time``. Lateness is kept in microseconds for exact class boundaries.
    """
    late_us = F.unix_micros(F.col("msg_time")) - F.unix_micros(F.col("event_time"))
    cls = F.when(F.col("_late") < 0, F.lit("early"))
    for name, bound in LATENESS_CLASSES:
        cls = cls.when(F.col("_late") <= F.lit(bound * 1_000_000), F.lit(name))
    cls = cls.otherwise(F.lit("over_1d"))
    profiled = valid_arrivals.select(late_us.alias("_late")).groupBy(cls.alias("lateness_class")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("_late").alias("_max")
    )
    # floor(max / 1e6) with exact integer arithmetic, also for negative values
    whole = (F.col("_max") - F.pmod(F.col("_max"), F.lit(1_000_000))) / F.lit(1_000_000)
    return profiled.select("lateness_class", "messages", whole.cast(T.LongType()).alias("max_lateness_s"))


def redelivered(raw: DataFrame) -> DataFrame:
    """Message ids that occur in more than one landed row, with the number of rows."""
    return (
        raw.groupBy(*MESSAGE_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def error_rates(valid: DataFrame, grain) -> DataFrame:
    """Requests, client errors (4xx), server errors (5xx) and the error share per bucket and host.

    ``valid`` holds one row per distinct valid request. One aggregation, partial before the
    shuffle, so a busy host is combined map-side.
    """
    status = F.col("status")
    client = F.sum(status.between(400, 499).cast(T.LongType())).alias("client_errors")
    server = F.sum(status.between(500, 599).cast(T.LongType())).alias("server_errors")
    out = time_rollup(valid, grain, [F.col("host").alias("hostname")], [F.count(F.lit(1)).alias("requests"), client, server])
    share = (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
    return out.withColumn("error_share", share.cast(T.DoubleType()))


def top_hosts(per_host: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts serving the most bytes in each bucket (ties: more requests, then host name).

    ``per_host`` has ``stat_date, hostname, requests, bytes`` (one row per bucket and host, so each
    window partition holds one bucket's hosts, never raw requests). Spark plans the rank filter as
    a partial group limit before the shuffle, so each task sends at most ``n`` rows per bucket.
    """
    order = Window.partitionBy("stat_date").orderBy(F.desc("bytes"), F.desc("requests"), F.asc("hostname"))
    ranked = per_host.withColumn("rank", F.row_number().over(order).cast(T.LongType()))
    return ranked.where(F.col("rank") <= n).select("stat_date", "rank", "hostname", "requests", "bytes")


def host_reject_rates(verdicts: DataFrame) -> DataFrame:
    """Per arrival day (UTC) and host as sent: distinct messages, rejected ones and their share.

    ``verdicts`` holds one row per distinct message with ``msg_time``, ``host`` (null when the
    document or its host could not be read) and ``error_code``. The day is computed from epoch
    seconds, so the session time zone plays no part.
    """
    e = F.unix_seconds(F.col("msg_time"))
    day = F.date_from_unix_date(F.floor(e / F.lit(86400)).cast(T.IntegerType())).alias("arrival_date")
    rejected = F.col("error_code").isNotNull().cast(T.LongType())
    out = verdicts.groupBy(day, F.col("host").alias("hostname")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(rejected).alias("rejected")
    )
    return out.withColumn("reject_share", (F.col("rejected") / F.col("messages")).cast(T.DoubleType()))


def topic_changes(messages: DataFrame, statistics_topics: Sequence[str]) -> DataFrame:
    """What consumers of each topic have to take in per landing: ``arrival_date, topic, changed, reopened``.

    ``messages`` has ``arrival_date, topic, key`` and, on statistics topics, the running ``total``, with one message per key and
    date. There, changed counts keys whose total is new or differs from the one before, reopened those that had one.
    On other topics every message counts as changed.
    """
    before = F.lag("total").over(Window.partitionBy("topic", "key").orderBy("arrival_date"))
    totals = messages.where(F.col("topic").isin(*statistics_topics)).withColumn("before", before)
    totals = totals.where(F.col("before").isNull() | (F.col("before") != F.col("total")))
    others = messages.where(~F.col("topic").isin(*statistics_topics)).withColumn("before", F.lit(None).cast("long"))
    every = totals.unionByName(others)
    return every.groupBy("arrival_date", "topic").agg(F.count(F.lit(1)).alias("changed"), F.count("before").alias("reopened"))
