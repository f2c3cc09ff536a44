"""Statistics messages read back, whole and damaged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logrollup.plans import jobs, queries
from logrollup.schema import BYTES_TOPICS, HTTPCODE_TOPICS
from logrollup.sinks import records

from .conftest import data_dir

NUMBERS = [0, 1, -1, 63, 64, -64, -65, 8191, 8192, 2**31 - 1, -(2**31)]
LONGS = [*NUMBERS, 2**31, 2**62, 2**63 - 1, -(2**63)]
TEXTS = ["", "h.example", "ä_ß中\U0001f600", "x" * 63, "x" * 64, "x" * 9000, "\x00"]


def test_every_number_and_text_comes_back(spark):
    rows = [("5m", TEXTS[i % len(TEXTS)], TEXTS[-i % len(TEXTS)], NUMBERS[i % len(NUMBERS)], LONGS[i % len(LONGS)]) for i in range(200)]
    stats = spark.createDataFrame(rows, "grain string, stat_date string, hostname string, httpcode int, count long")
    found = records.read_records(records.httpcode_records(stats, HTTPCODE_TOPICS, 300), 300, 0).collect()
    assert sorted((r.stat_date, r.hostname, r.httpcode, r.total) for r in found if r.readable) == sorted(r[1:] for r in rows)
    sums = stats.withColumnRenamed("count", "bytes").drop("httpcode")
    found = records.read_records(records.bytes_records(sums, BYTES_TOPICS, 0), 300, 0).collect()
    assert sorted((r.stat_date, r.hostname, r.total) for r in found if r.readable) == sorted((d, h, n) for _, d, h, _, n in rows)
    assert {r.httpcode for r in found} == {None}


def test_damaged_messages_are_told_apart(spark):
    stats = spark.createDataFrame([("5m", "202503031515", "h", 200, 300)], "grain string, stat_date string, hostname string, httpcode int, count long")
    good = bytes(records.httpcode_records(stats, HTTPCODE_TOPICS, 1).first()["value"])
    topic = HTTPCODE_TOPICS["5m"]
    # made-up damage: every shorter prefix, other frames, a text that is not UTF-8, a negative and a huge length
    bad = [None, *[good[:n] for n in range(len(good))], b"\x01" + good[1:], good[:4] + b"\x09" + good[5:], good[:6] + b"\xff" + good[7:]]
    bad += [good[:5] + b"\x01" + good[6:], good[:5] + b"\xfe\xff\xff\xff\xff\xff\xff\xff\xff\x01", good[:5] + b"\xff" * 30]
    rows = [(topic, i, v) for i, v in enumerate([good, good + b"more", *bad])] + [("OTHER", -1, good), (BYTES_TOPICS["5m"], -2, good), (None, -3, good)]
    found = records.read_records(spark.createDataFrame(rows, "topic string, msg_offset long, value binary"))
    found = {r.msg_offset: tuple(r)[3:] for r in found.collect()}
    assert found.pop(0) == found.pop(1) == (True, "202503031515", "h", 200, 300)
    assert set(found.values()) == {(False, None, None, None, None)} and len(found) == len(rows) - 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_published_statistics_come_back(spark, folder):
    tables = data_dir(folder)
    found = records.read_records(queries.stats_topic_records(spark, tables, 7, 8), 7, 8)
    assert found.where(~F.col("readable")).count() == 0
    columns = ["topic", "stat_date", "hostname", "httpcode", "total"]
    for kind, query in ((jobs.HTTPCODE, queries.httpcode_stats_job), (jobs.BYTES, queries.bytes_stats_job)):
        wanted = query(spark, tables).withColumn("topic", records.topic_of_grain(kind.grain_outputs)).withColumnRenamed(kind.measure, "total")
        wanted = wanted.withColumn("httpcode", F.col("httpcode") if kind is jobs.HTTPCODE else F.lit(None).cast("int")).select(*columns)
        own = found.where(F.col("topic").isin(*kind.grain_outputs.values())).select(*columns)
        assert sorted(map(tuple, own.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)
