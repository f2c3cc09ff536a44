"""Physical plans: one JSON parse per message, no Python evaluation, partial aggregation before
every shuffle, pruned scans."""

from __future__ import annotations

import pytest

from logrollup.plans import queries

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_document_is_parsed_once(spark):
    for name in ("httpcode_5m", "validate_logs", "valid_logs", "rejected_logs", "reject_rate_hourly"):
        df = getattr(queries, name)(spark, data_dir("sf0.001"))
        assert optimized_text(df).count("from_json(") == 1, name


def test_checks_are_not_copied_into_filters(spark):
    df = queries.httpcode_5m(spark, data_dir("sf0.001"))
    text = optimized_text(df)
    # the time fix-up and the whole parts of status and bytes, once each
    assert text.count("regexp_replace(") == 1
    assert text.count("rpad(") == 2


def test_no_python_evaluation(spark):
    for name in ("httpcode_5m", "bytes_1h", "grain_totals", "latest_httpcode_totals", "stats_topic_records"):
        text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_partial_aggregate_before_each_shuffle(spark):
    df = queries.httpcode_5m(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # dedup by message id and the bucket count: both hash aggregates, each split into partial and final
    assert text.count("HashAggregate") >= 4
    assert "SortAggregate" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(queries.redelivered_messages(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint>" in text
    text = plan_text(queries.httpcode_5m(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint,value:string>" in text


def test_no_shuffle_between_scan_and_parse(spark):
    text = plan_text(queries.decode_log_messages(spark, data_dir("sf0.001")))
    assert "RoundRobinPartitioning" not in text


@pytest.mark.parametrize("dimension", ["status", "ip", "event_time", "bytes", "path"])
def test_rollup_accepts_every_column_of_valid_requests(spark, dimension):
    rolled = queries.rollup_custom(spark, data_dir("sf0.001"), dimensions=(dimension,))
    assert rolled.agg({"count": "sum"}).first()[0] == queries.valid_logs(spark, data_dir("sf0.001")).count()
