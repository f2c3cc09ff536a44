"""Table operators: decoding and validation, deduplication, rollups, latest values and audits."""

from logrollup.operators.audit import (
    compare_totals,
    grain_totals,
    lateness_profile,
    redelivered,
    reject_rate_hourly,
    throughput,
)
from logrollup.operators.latest import latest_per_key
from logrollup.operators.rollup import (
    bytes_served,
    merge_partials,
    minute_table,
    relabel_rollup,
    request_counts,
    time_rollup,
)
from logrollup.operators.validate import (
    decode,
    distinct_messages,
    rejected_logs,
    rejected_rows,
    reject_summary,
    valid_logs,
    valid_requests,
    valid_rows,
    validated,
    with_verdict,
)

__all__ = [
    "bytes_served",
    "compare_totals",
    "decode",
    "distinct_messages",
    "grain_totals",
    "latest_per_key",
    "lateness_profile",
    "merge_partials",
    "minute_table",
    "redelivered",
    "reject_rate_hourly",
    "rejected_logs",
    "rejected_rows",
    "reject_summary",
    "relabel_rollup",
    "request_counts",
    "time_rollup",
    "throughput",
    "valid_logs",
    "valid_requests",
    "valid_rows",
    "validated",
    "with_verdict",
]
