"""Record layouts, topic names and codes shared by every job.

The log payload is untyped JSON; only eight top-level members are read. Published statistics use
two fixed flat records, one for request counts and one for bytes served.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Message coordinates carried by every landed topic table. The pair (partition, offset) identifies
# one message; rows repeating the pair are redelivered copies of that message.
MSG_PARTITION = "msg_partition"
MSG_OFFSET = "msg_offset"
MSG_TIME = "msg_time"
MSG_KEY = "msg_key"
MESSAGE_ID = (MSG_PARTITION, MSG_OFFSET)

# The eight members of an access-log document that the jobs read, in document order.
LOG_FIELDS = ("ip", "timestamp", "method", "path", "status", "bytes", "user_agent", "host")

# Members that must be present and non-null, in the order they are checked.
REQUIRED_FIELDS = ("ip", "bytes", "method", "path", "status", "timestamp", "user_agent")

# Verdict codes: a missing member, a member with an unacceptable value, and a message that is not
# a JSON object at all.
MISSING_FIELD = "JSON_E_0001"
BAD_VALUE = "JSON_E_0002"
MALFORMED_JSON = "MALFORMED_JSON"

# Accepted value ranges, both inclusive.
STATUS_RANGE = (0, 999)
BYTES_RANGE = (0, 2147483647)

LOG_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField(MSG_PARTITION, T.IntegerType()),
        T.StructField(MSG_OFFSET, T.LongType()),
        T.StructField(MSG_TIME, T.TimestampType()),
        T.StructField(MSG_KEY, T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

_COORDS = [
    T.StructField(MSG_PARTITION, T.IntegerType()),
    T.StructField(MSG_OFFSET, T.LongType()),
    T.StructField(MSG_TIME, T.TimestampType()),
]

CODE_DELTAS_SCHEMA = T.StructType(
    _COORDS
    + [
        T.StructField(MSG_KEY, T.StringType()),
        T.StructField("stat_date", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("httpcode", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)

BYTE_DELTAS_SCHEMA = T.StructType(
    _COORDS
    + [
        T.StructField(MSG_KEY, T.StringType()),
        T.StructField("stat_date", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)

HTTPCODE_UPDATES_SCHEMA = T.StructType(
    _COORDS
    + [
        T.StructField("topic", T.StringType()),
        T.StructField(MSG_KEY, T.StringType()),
        T.StructField("stat_date", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("httpcode", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)

BYTES_UPDATES_SCHEMA = T.StructType(
    _COORDS
    + [
        T.StructField("topic", T.StringType()),
        T.StructField(MSG_KEY, T.StringType()),
        T.StructField("stat_date", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "log_messages": LOG_MESSAGES_SCHEMA,
    "code_deltas": CODE_DELTAS_SCHEMA,
    "byte_deltas": BYTE_DELTAS_SCHEMA,
    "httpcode_updates": HTTPCODE_UPDATES_SCHEMA,
    "bytes_updates": BYTES_UPDATES_SCHEMA,
}

# Published record layouts (all members non-nullable).
HTTPCODE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("stat_date", T.StringType(), False),
        T.StructField("hostname", T.StringType(), False),
        T.StructField("httpcode", T.IntegerType(), False),
        T.StructField("count", T.LongType(), False),
    ]
)
BYTES_STATS_SCHEMA = T.StructType(
    [
        T.StructField("stat_date", T.StringType(), False),
        T.StructField("hostname", T.StringType(), False),
        T.StructField("bytes", T.LongType(), False),
    ]
)

# The same two records as Avro schemas, as registered for the statistics topics.
HTTPCODE_AVRO_SCHEMA = """{
  "type": "record",
  "name": "HttpcodeStats",
  "namespace": "logrollup",
  "fields": [
    {"name": "stat_date", "type": "string"},
    {"name": "hostname", "type": "string"},
    {"name": "httpcode", "type": "int"},
    {"name": "count", "type": "long"}
  ]
}"""
BYTES_AVRO_SCHEMA = """{
  "type": "record",
  "name": "BytesStats",
  "namespace": "logrollup",
  "fields": [
    {"name": "stat_date", "type": "string"},
    {"name": "hostname", "type": "string"},
    {"name": "bytes", "type": "long"}
  ]
}"""

# Topic names: the log source, the two dead-letter topics and the six statistics topics.
LOG_TOPIC = "access-logs"
HTTPCODE_REJECT_TOPIC = "HTTPCODE_VALIDATOR_FAILED"
BYTES_REJECT_TOPIC = "BYTES_VALIDATOR_FAILED"
HTTPCODE_TOPICS = {"5m": "T_JOB_5M_HTTPCODE", "1h": "T_JOB_1H_HTTPCODE", "1d": "T_JOB_1D_HTTPCODE"}
BYTES_TOPICS = {"5m": "T_JOB_5M_BYTES", "1h": "T_JOB_1H_BYTES", "1d": "T_JOB_1D_BYTES"}
PUBLISHED_GRAINS = ("5m", "1h", "1d")
