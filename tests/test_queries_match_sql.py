"""Every query with a DuckDB statement returns exactly the statement's rows (as a multiset)."""

from __future__ import annotations

import collections
import datetime

import pytest

from logrollup.plans import check_sql, queries

from .conftest import data_dir, duck

# query -> DuckDB statement stating its result
CHECKS = {
    "decode_log_messages": "DECODED_MESSAGES_SQL",
    "coerce_log_fields": "COERCED_FIELDS_SQL",
    "required_field_check": "MISSING_FIELDS_SQL",
    "ipv4_filter": "IPV4_MESSAGES_SQL",
    "status_range_filter": "STATUS_IN_RANGE_SQL",
    "bytes_range_filter": "BYTES_IN_RANGE_SQL",
    "event_time_normalise": "EVENT_TIMES_SQL",
    "validate_logs": "VERDICTS_SQL",
    "valid_logs": "VALID_LOGS_SQL",
    "rejected_logs": "REJECTED_LOGS_SQL",
    "reject_summary": "REJECTS_BY_REASON_SQL",
    "time_buckets": "TIME_LABELS_SQL",
    "httpcode_projection": "HTTPCODE_PROJECTION_SQL",
    "bytes_projection": "BYTES_PROJECTION_SQL",
    "httpcode_1m": "REQUESTS_PER_MINUTE_SQL",
    "httpcode_5m": "REQUESTS_PER_5_MINUTES_SQL",
    "httpcode_1h": "REQUESTS_PER_HOUR_SQL",
    "httpcode_1d": "REQUESTS_PER_DAY_SQL",
    "httpcode_1d_local": "REQUESTS_PER_LOCAL_DAY_SQL",
    "bytes_1m": "BYTES_PER_MINUTE_SQL",
    "bytes_5m": "BYTES_PER_5_MINUTES_SQL",
    "bytes_1h": "BYTES_PER_HOUR_SQL",
    "bytes_1d": "BYTES_PER_DAY_SQL",
    "bytes_1d_local": "BYTES_PER_LOCAL_DAY_SQL",
    "rollup_custom": "HOURLY_BY_HOST_AND_METHOD_SQL",
    "host_traffic_1h": "HOST_TRAFFIC_PER_HOUR_SQL",
    "grain_totals": "GRAIN_TOTALS_SQL",
    "minute_stats_table": "MINUTE_STATS_SQL",
    "reject_rate_hourly": "HOURLY_REJECT_RATE_SQL",
    "throughput_5s": "VALID_PER_5_SECONDS_SQL",
    "lateness_profile": "LATENESS_CLASSES_SQL",
    "redelivered_messages": "REDELIVERED_SQL",
    "merge_code_deltas": "MERGED_CODE_DELTAS_SQL",
    "merge_byte_deltas": "MERGED_BYTE_DELTAS_SQL",
    "delta_rollup_httpcode": "CODE_DELTAS_PER_GRAIN_SQL",
    "delta_rollup_bytes": "BYTE_DELTAS_PER_GRAIN_SQL",
    "latest_httpcode_totals": "LATEST_REQUEST_TOTALS_SQL",
    "latest_bytes_totals": "LATEST_BYTE_TOTALS_SQL",
    "stat_time_recover": "STAT_TIMES_SQL",
    "rollup_httpcode_from_stats": "HOURLY_DAILY_FROM_5M_REQUESTS_SQL",
    "rollup_bytes_from_stats": "HOURLY_DAILY_FROM_5M_BYTES_SQL",
    "deltas_vs_totals_check": "DELTAS_VS_PUBLISHED_SQL",
    "published_vs_recomputed": "LOGS_VS_PUBLISHED_SQL",
    "httpcode_stats_job": "PUBLISHED_REQUEST_COUNTS_SQL",
    "bytes_stats_job": "PUBLISHED_BYTE_SUMS_SQL",
    "httpcode_avro_export": "PUBLISHED_REQUEST_COUNTS_SQL",
    "bytes_avro_export": "PUBLISHED_BYTE_SUMS_SQL",
    "httpcode_stream_job": "PUBLISHED_REQUEST_COUNTS_SQL",
    "bytes_stream_job": "PUBLISHED_BYTE_SUMS_SQL",
    "dead_letter_stream": "REJECTED_LOGS_SQL",
    "bytes_relay_job": "RELAYED_BYTE_SUMS_SQL",
    "dead_letter_replay_job": "REPLAYED_REQUESTS_SQL",
    "backfill_handover_job": "BACKFILLED_AND_STREAMED_REQUESTS_SQL",
    "delta_rollup_stream_httpcode": "CODE_DELTAS_PER_GRAIN_SQL",
    "delta_rollup_stream_bytes": "BYTE_DELTAS_PER_GRAIN_SQL",
    "current_httpcode_totals_stream": "LATEST_REQUEST_TOTALS_SQL",
    "current_bytes_totals_stream": "LATEST_BYTE_TOTALS_SQL",
    "host_error_rate_1h": "HOURLY_HOST_ERROR_RATES_SQL",
    "top_hosts_1d": "TOP_HOSTS_PER_DAY_SQL",
    "host_reject_rate_daily": "DAILY_HOST_REJECT_RATES_SQL",
    "bandwidth_billing": "BILLED_BANDWIDTH_SQL",
    "error_incidents": "ERROR_INCIDENTS_SQL",
    "visitor_sessions": "VISITOR_SESSIONS_SQL",
}


def normalise(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(records):
    return collections.Counter(tuple(normalise(v) for v in r) for r in records)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_sql(spark, folder, name):
    tables = data_dir(folder)
    df = getattr(queries, name)(spark, tables)
    cur = duck(tables).execute(getattr(check_sql, CHECKS[name]))
    expected_cols = [c[0] for c in cur.description]
    expected = rows_of(cur.fetchall())
    got = rows_of(df.collect())
    assert df.columns == expected_cols
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])


def test_every_query_is_checked_or_has_no_fixed_result():
    unchecked = {"minute_delta_stream", "bounded_state_stream", "stats_topic_records", "topic_publication_job"}
    public = {n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))}
    assert set(CHECKS) | unchecked <= public


@pytest.mark.parametrize("name", ["time_buckets", "reject_rate_hourly", "host_reject_rate_daily", "stat_time_recover"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    tables = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = rows_of(getattr(queries, name)(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == rows_of(duck(tables).execute(getattr(check_sql, CHECKS[name])).fetchall())
