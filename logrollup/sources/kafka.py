"""Kafka topics as sources and sinks.

The Kafka connector (``spark-sql-kafka``) must be on the classpath for ``read_topic`` and
``write_records``; the frame mappings below are plain DataFrame code and work without it, so a
Kafka frame and a landed table go through the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.schema import MSG_KEY, MSG_OFFSET, MSG_PARTITION, MSG_TIME


def kafka_reader_options(bootstrap_servers: str, topic: str, min_partitions: int | None = None) -> dict[str, str]:
    """Options for reading a topic from the earliest offset, committed records only.

    ``min_partitions`` splits large topic partitions over more Spark tasks, so that a topic with
    few partitions still parses on every core.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "kafka.isolation.level": "read_committed",
        "failOnDataLoss": "true",
    }
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True, min_partitions: int | None = None
) -> DataFrame:
    """A topic as key, value text and message coordinates (the landed-table layout)."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**kafka_reader_options(bootstrap_servers, topic, min_partitions)).load()
    return from_kafka_frame(raw)


def from_kafka_frame(raw: DataFrame) -> DataFrame:
    """Map the Kafka source columns onto ``msg_partition, msg_offset, msg_time, msg_key, value``."""
    return raw.select(
        F.col("partition").alias(MSG_PARTITION),
        F.col("offset").alias(MSG_OFFSET),
        F.col("timestamp").alias(MSG_TIME),
        F.col("key").cast("string").alias(MSG_KEY),
        F.col("value").cast("string").alias("value"),
    )


def to_kafka_frame(records: DataFrame) -> DataFrame:
    """``topic, key, value`` as the Kafka sink expects (key as UTF-8 bytes, value as given)."""
    return records.select(
        F.col("topic"),
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.col("value"),
    )


def kafka_writer_options(bootstrap_servers: str) -> dict[str, str]:
    """Producer settings matching the statistics topics: all acks, idempotent, gzip."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.compression.type": "gzip",
    }


def write_records(records: DataFrame, bootstrap_servers: str) -> None:
    """Batch write of ``topic, key, value`` records, each row to the topic it names."""
    to_kafka_frame(records).write.format("kafka").options(**kafka_writer_options(bootstrap_servers)).save()
