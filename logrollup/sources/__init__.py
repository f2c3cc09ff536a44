"""Sources: landed topic tables (batch and file stream) and Kafka topics."""

from logrollup.sources.kafka import from_kafka_frame, read_topic, to_kafka_frame
from logrollup.sources.tables import read_log_messages, read_table, stream_table, table_path

__all__ = [
    "from_kafka_frame",
    "read_log_messages",
    "read_table",
    "read_topic",
    "stream_table",
    "table_path",
    "to_kafka_frame",
]
