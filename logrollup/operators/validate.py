"""Decode, coerce and validate access-log messages.

One projection attaches the verdict to every message; valid and rejected rows are two filters on
it, so splitting the stream costs no shuffle. None of these steps removes redelivered copies:
callers narrow the columns first and then call ``distinct_messages``, so that the deduplicating
shuffle carries as little as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.functions.fields import is_ipv4, iso_event_time, parse_document, whole_document, whole_number
from logrollup.schema import (
    BAD_VALUE,
    BYTES_RANGE,
    LOG_FIELDS,
    MALFORMED_JSON,
    MESSAGE_ID,
    MISSING_FIELD,
    REQUIRED_FIELDS,
    STATUS_RANGE,
)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: redelivered copies share (msg_partition, msg_offset) and are identical.

    ``df`` must include the two id columns. On a batch frame this is ``distinct()`` over the
    (narrow) projection: copies are identical in every column, so that equals one row per id, and
    it plans as a hash aggregate, partial before the shuffle and final after it; the id makes the
    shuffle key unique per message, so no host or bucket can skew it. On a stream it is
    deduplication on the id, which keeps every id seen in state.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(MESSAGE_ID))
    return df.distinct()


def decode(raw: DataFrame) -> DataFrame:
    """Add ``malformed`` and the eight member texts to every raw message row.

    ``malformed`` is true when the value is null or not a strict JSON object; then all eight
    members are null. A member's text is the unescaped string, the literal text of a number or
    boolean, or the compact JSON text of an array or object; absent members and JSON null are null.
    The document is parsed once per row: the parse sits behind a generator, which stops the
    optimizer from copying it into every later predicate that reads a member.
    """
    parsed = raw.select(*raw.columns, F.explode(F.array(parse_document(F.col("value")))).alias("_parsed"))
    doc = whole_document(F.col("_parsed"))
    return parsed.select(*raw.columns, doc.isNull().alias("malformed"), *[doc[name].alias(name) for name in LOG_FIELDS])


def coerce(decoded: DataFrame) -> DataFrame:
    """Add ``status_num`` and ``bytes_num``: the status and bytes texts read as whole numbers."""
    return decoded.withColumn("status_num", whole_number(F.col("status"))).withColumn(
        "bytes_num", whole_number(F.col("bytes"))
    )


def first_missing(fields=REQUIRED_FIELDS) -> Column:
    """Name of the first absent or null member in check order, or null when all are present."""
    expr = F.lit(None).cast(T.StringType())
    for name in reversed(fields):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def _checked_once(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Evaluate the per-member checks once per row, behind a generator.

    Without the generator, the optimizer pushes a filter on the verdict below this projection and
    inlines the coercion and time parsing into the filter, so they would run again for every
    surviving row.
    """
    exprs = [F.col(c) for c in keep] + [
        whole_number(F.col("status")).alias("status_num"),
        whole_number(F.col("bytes")).alias("bytes_num"),
        iso_event_time(F.col("timestamp")).alias("event_time"),
        is_ipv4(F.col("ip")).alias("_ip_ok"),
        first_missing().alias("_missing"),
        F.col("host").isNull().alias("_host_missing"),
    ]
    return df.select(F.inline(F.array(F.struct(*exprs))))


def with_verdict(decoded: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Attach ``status_num, bytes_num, event_time, error_code, error_field, error_value``.

    Rules in order, first failure wins: not a JSON object; a required member missing; ip not a
    canonical IPv4 address; status outside 0..999; bytes outside 0..2147483647; host missing;
    timestamp not acceptable ISO-8601 with an offset. Valid messages have null error columns.
    ``keep`` lists the input columns to carry along (default: all), which lets the optimizer prune
    the rest before any shuffle.
    """
    carried = list(decoded.columns if keep is None else dict.fromkeys([*MESSAGE_ID, *keep, "malformed"]))
    checked = _checked_once(decoded, carried)
    malformed = F.col("malformed")
    missing = F.col("_missing")
    status = F.col("status_num")
    size = F.col("bytes_num")
    ip_bad = ~F.col("_ip_ok")
    status_bad = (status < STATUS_RANGE[0]) | (status > STATUS_RANGE[1])
    bytes_bad = (size < BYTES_RANGE[0]) | (size > BYTES_RANGE[1])
    host_missing = F.col("_host_missing")
    time_bad = F.col("event_time").isNull()
    none = F.lit(None).cast(T.StringType())

    code = (
        F.when(malformed, F.lit(MALFORMED_JSON))
        .when(missing.isNotNull(), F.lit(MISSING_FIELD))
        .when(ip_bad | status_bad | bytes_bad, F.lit(BAD_VALUE))
        .when(host_missing, F.lit(MISSING_FIELD))
        .when(time_bad, F.lit(BAD_VALUE))
    )
    field = (
        F.when(malformed, none)
        .when(missing.isNotNull(), missing)
        .when(ip_bad, F.lit("ip"))
        .when(status_bad, F.lit("status"))
        .when(bytes_bad, F.lit("bytes"))
        .when(host_missing, F.lit("host"))
        .when(time_bad, F.lit("timestamp"))
    )

    def text(name: str) -> Column:
        return F.col(name) if name in carried else none

    bad_text = (
        F.when(malformed | missing.isNotNull(), none)
        .when(ip_bad, text("ip"))
        .when(status_bad, text("status"))
        .when(bytes_bad, text("bytes"))
        .when(host_missing, none)
        .when(time_bad, text("timestamp"))
    )
    return checked.select(
        *carried,
        "status_num",
        "bytes_num",
        "event_time",
        code.alias("error_code"),
        field.alias("error_field"),
        bad_text.alias("error_value"),
    )


def validated(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Raw messages with members and verdict (copies not yet removed)."""
    return with_verdict(decode(raw), keep)


def valid_rows(checked: DataFrame) -> DataFrame:
    """Typed valid requests from a verdict frame (copies not yet removed).

    ``event_time`` is whole seconds; status and bytes are the coerced numbers.
    """
    return checked.where(F.col("error_code").isNull()).select(
        *MESSAGE_ID,
        F.col("ip"),
        F.timestamp_seconds(F.unix_seconds(F.col("event_time"))).alias("event_time"),
        F.col("method"),
        F.col("path"),
        F.col("status_num").cast(T.IntegerType()).alias("status"),
        F.col("bytes_num").alias("bytes"),
        F.col("user_agent"),
        F.col("host"),
    )


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Dead-letter rows: the raw key and value unchanged, with the reason (copies not yet removed)."""
    return checked.where(F.col("error_code").isNotNull()).select(
        *MESSAGE_ID, "msg_time", "msg_key", "value", "error_code", "error_field", "error_value"
    )


VALID_KEEP = ("ip", "method", "path", "user_agent", "host")
REJECT_KEEP = ("msg_time", "msg_key", "value", "ip", "status", "bytes", "timestamp")


def valid_requests(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The narrow form of valid requests that statistics need, one row per message.

    ``msg_partition, msg_offset, event_time, host, status, bytes`` plus any ``extra`` columns of
    the raw row or document (for example ``msg_time`` or ``method``). Only these columns reach
    the deduplicating shuffle.
    """
    extra = [name for name in dict.fromkeys(extra) if name not in (*MESSAGE_ID, "event_time", "host", "status", "bytes")]
    checked = validated(raw, ("host", *extra))
    rows = checked.where(F.col("error_code").isNull()).select(
        *MESSAGE_ID,
        F.timestamp_seconds(F.unix_seconds(F.col("event_time"))).alias("event_time"),
        F.col("host"),
        F.col("status_num").cast(T.IntegerType()).alias("status"),
        F.col("bytes_num").alias("bytes"),
        *extra,
    )
    return distinct_messages(rows)


def valid_logs(raw: DataFrame) -> DataFrame:
    """One typed row per valid message."""
    return distinct_messages(valid_rows(validated(raw, VALID_KEEP)))


def rejected_logs(raw: DataFrame) -> DataFrame:
    """One dead-letter row per invalid message."""
    return distinct_messages(rejected_rows(validated(raw, REJECT_KEEP)))


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejected messages per (error_code, error_field); expects one row per message."""
    return rejected.groupBy("error_code", "error_field").agg(F.count(F.lit(1)).alias("rejects"))
