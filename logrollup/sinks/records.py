"""Statistics as keyed topic messages, and such messages read back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrollup.functions.avro_binary import decode_records, encode_records, registry_frame
from logrollup.functions.keys import stats_key
from logrollup.schema import BYTES_TOPICS, HTTPCODE_TOPICS

# Schema ids used when no registry assigns them.
DEFAULT_HTTPCODE_SCHEMA_ID = 1
DEFAULT_BYTES_SCHEMA_ID = 2


HTTPCODE_MEMBERS = [("stat_date", "string"), ("hostname", "string"), ("httpcode", "int"), ("count", "long")]
BYTES_MEMBERS = [("stat_date", "string"), ("hostname", "string"), ("bytes", "long")]


def topic_of_grain(topics: Mapping[str, str]) -> Column:
    """The topic name of a statistics row, from its ``grain`` column."""
    return F.create_map(*[x for g, t in topics.items() for x in (F.lit(g), F.lit(t))])[F.col("grain")]


def httpcode_key() -> Column:
    return stats_key(F.col("stat_date"), F.col("hostname"), F.col("httpcode"))


def bytes_key() -> Column:
    return stats_key(F.col("stat_date"), F.col("hostname"))


def httpcode_records(stats: DataFrame, topics: Mapping[str, str], schema_id: int = DEFAULT_HTTPCODE_SCHEMA_ID) -> DataFrame:
    """Request statistics with a ``grain`` column as ``topic, key, value`` messages.

    The key is ``<stat_date>_<hostname>_<httpcode>``; the value is the registry-framed Avro record
    (stat_date string, hostname string, httpcode int, count long).
    """
    encoded = encode_records(stats, HTTPCODE_MEMBERS, "_record")
    return encoded.select(
        topic_of_grain(topics).alias("topic"), httpcode_key().alias("key"), registry_frame(schema_id, F.col("_record")).alias("value")
    )


def bytes_records(stats: DataFrame, topics: Mapping[str, str], schema_id: int = DEFAULT_BYTES_SCHEMA_ID) -> DataFrame:
    """Byte statistics with a ``grain`` column as ``topic, key, value`` messages; key ``<stat_date>_<hostname>``."""
    encoded = encode_records(stats, BYTES_MEMBERS, "_record")
    return encoded.select(
        topic_of_grain(topics).alias("topic"), bytes_key().alias("key"), registry_frame(schema_id, F.col("_record")).alias("value")
    )


def reject_records(rejects: DataFrame, topic: str) -> DataFrame:
    """Dead-letter messages: ``topic, key, value`` with the raw key and value unchanged.

    The reason travels in the dead-letter table; topic messages carry the original record only.
    """
    return rejects.select(
        F.lit(topic).alias("topic"),
        F.col("msg_key").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def read_records(
    messages: DataFrame, httpcode_schema_id: int = DEFAULT_HTTPCODE_SCHEMA_ID, bytes_schema_id: int = DEFAULT_BYTES_SCHEMA_ID
) -> DataFrame:
    """Messages of the six statistics topics with their records as typed columns.

    Adds ``readable, stat_date, hostname, httpcode, total`` to messages with ``topic`` and ``value``: total is the count or
    the bytes, httpcode is null for bytes. A message is unreadable, and these columns are null, when its value is
    null, has another frame than the schema id of its topic's records calls for, or ends before the record does,
    or when its topic is none of the six.
    """
    value, columns = F.col("value"), messages.columns
    layouts = {"_codes": (HTTPCODE_TOPICS, httpcode_schema_id, HTTPCODE_MEMBERS), "_bytes": (BYTES_TOPICS, bytes_schema_id, BYTES_MEMBERS)}
    out = messages
    for name, (topics, schema_id, members) in layouts.items():
        framed = F.substring(value, 1, 5) == registry_frame(schema_id, F.lit(bytearray()))
        body = F.when(F.col("topic").isin(*topics.values()) & framed, F.substring(value, F.lit(6), F.octet_length(value)))
        out = decode_records(out.withColumn(f"{name}_body", body), f"{name}_body", members, name)
    either = {m: F.coalesce(f"_codes.{m}", f"_bytes.{m}").alias(m) for m in ("stat_date", "hostname")}
    return out.select(
        *columns,
        (F.col("_codes").isNotNull() | F.col("_bytes").isNotNull()).alias("readable"),
        *either.values(),
        F.col("_codes.httpcode").alias("httpcode"),
        F.coalesce("_codes.count", "_bytes.bytes").alias("total"),
    )
