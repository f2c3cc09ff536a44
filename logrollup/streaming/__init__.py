"""Structured Streaming jobs: running totals, dead letters, minute deltas, partial rollups,
current published totals and the opt-in bounded-state variant."""

from logrollup.streaming.jobs import (
    await_all,
    bounded_totals,
    compact_current_totals,
    compact_published_totals,
    delta_id,
    kafka_reject_publisher,
    kafka_stats_publisher,
    observe_ingest,
    trigger_throughput,
    published_totals,
    read_current_totals,
    read_dead_letters,
    read_minute_deltas,
    running_totals,
    start_bounded_stats_streams,
    start_current_totals_stream,
    start_dead_letters_from_verdicts,
    start_delta_rollup_stream,
    start_minute_delta_stream,
    start_reject_stream,
    start_stats_stream,
    start_stats_stream_job,
    start_stats_stream_jobs,
    start_totals_from_verdicts,
    start_verdict_stream,
    stats_records,
    stream_minute_deltas,
    stream_verdicts,
    valid_request_stream,
)

__all__ = [
    "await_all",
    "bounded_totals",
    "compact_current_totals",
    "compact_published_totals",
    "delta_id",
    "kafka_reject_publisher",
    "kafka_stats_publisher",
    "observe_ingest",
    "trigger_throughput",
    "published_totals",
    "read_current_totals",
    "read_dead_letters",
    "read_minute_deltas",
    "running_totals",
    "start_bounded_stats_streams",
    "start_current_totals_stream",
    "start_dead_letters_from_verdicts",
    "start_delta_rollup_stream",
    "start_minute_delta_stream",
    "start_reject_stream",
    "start_stats_stream",
    "start_stats_stream_job",
    "start_stats_stream_jobs",
    "start_totals_from_verdicts",
    "start_verdict_stream",
    "stats_records",
    "stream_minute_deltas",
    "stream_verdicts",
    "valid_request_stream",
]
