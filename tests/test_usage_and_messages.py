"""Usage reports on small made-up requests, and the messages that both jobs publish."""

from __future__ import annotations

import collections
import datetime

from pyspark.sql import functions as F

from logrollup import streaming
from logrollup.operators import usage
from logrollup.plans import jobs, queries
from logrollup.schema import BYTES_REJECT_TOPIC, HTTPCODE_REJECT_TOPIC
from logrollup.sources.tables import read_log_messages

from .conftest import data_dir

SCHEMA = "event_time timestamp, host string, ip string, user_agent string, status int, bytes long"
START = datetime.datetime(2025, 1, 31, 14, 50, tzinfo=datetime.timezone.utc)


def requests(spark, rows):
    """Made-up requests as (seconds after START, status, bytes)."""
    return spark.createDataFrame([(START + datetime.timedelta(seconds=s), "h", "i", "", code, n) for s, code, n in rows], SCHEMA)


def test_a_visit_crosses_midnight_and_ends_at_the_gap(spark):
    seconds = [0, 0, 1799, 32_000, 33_700, 35_500]  # 33,000 seconds after START is midnight
    rows = usage.visitor_sessions(requests(spark, [(s, 200, 1) for s in seconds])).orderBy("session_start").collect()
    assert [(r.requests, (r.session_end - r.session_start).seconds) for r in rows] == [(3, 1799), (2, 1700), (1, 0)]


def test_an_incident_needs_a_tenth_and_no_gap(spark):
    bucket = [(0, 500, 1)] + [(0, 200, 1)] * 9
    rows = [(s + 300 * b, code, n) for b in (0, 1, 3) for s, code, n in bucket] + [(600, 200, 1)]
    found = usage.error_incidents(requests(spark, rows)).orderBy("first_bucket").collect()
    assert [tuple(r)[1:] for r in found] == [("202501312350", "202501312355", 2, 20, 2), ("202502010005", "202502010005", 1, 10, 1)]


def test_billing_discards_the_highest_samples_of_a_local_month(spark):
    # 446 samples of January are discarded; the one after midnight local time is in February.
    rows = [(-300 * i, 200, 1000 - i) for i in range(448)] + [(600, 200, 7)]
    found = usage.billed_bandwidth(requests(spark, rows)).orderBy("month").collect()
    assert [tuple(r)[:5] for r in found] == [("202501", "h", 8928, 554, 1000), ("202502", "h", 8064, 0, 7)]


def test_published_messages_are_all_statistics_and_every_reject_twice(spark):
    tables = data_dir("odd")
    sent = queries.topic_publication_job(spark, tables, 1, 2)
    dead = F.col("topic").isin(HTTPCODE_REJECT_TOPIC, BYTES_REJECT_TOPIC)

    def counted(frame):
        return collections.Counter((r.topic, r.key, None if r.value is None else bytes(r.value)) for r in frame.collect())

    assert counted(sent.where(~dead)) == counted(queries.stats_topic_records(spark, tables).select("topic", "key", "value"))
    rejects = queries.rejected_logs(spark, tables).select("msg_key", "value").collect()
    expected = [(t, r.msg_key, None if r.value is None else r.value.encode()) for t in (HTTPCODE_REJECT_TOPIC, BYTES_REJECT_TOPIC) for r in rejects]
    assert counted(sent.where(dead)) == collections.Counter(expected)


def test_a_continuous_job_hands_its_rejects_to_the_publisher(spark, scratch_dir):
    tables, sent = data_dir("odd"), []
    jobs.message_verdicts(read_log_messages(spark, tables)).write.parquet(f"{scratch_dir}/verdicts")
    query = streaming.start_dead_letters_from_verdicts(
        spark, f"{scratch_dir}/verdicts", f"{scratch_dir}/unused", f"{scratch_dir}/progress", {"availableNow": True},
        publisher=lambda batch, batch_id: sent.extend(tuple(r) for r in batch.select("msg_partition", "msg_offset").collect()),
    )
    streaming.await_all([query])
    expected = queries.rejected_logs(spark, tables).select("msg_partition", "msg_offset").collect()
    assert sorted(sent) == sorted(tuple(r) for r in expected)
