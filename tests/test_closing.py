"""Days that close: late requests, restarts, repeated triggers and requests from the far future."""

from __future__ import annotations

import datetime

from logrollup import streaming
from logrollup.sources.tables import stream_table
from logrollup.streaming import closing

from .landing import LOG_SCHEMA, land, log_row, request
from .test_streaming import forget_last_commit


def arrival(offset, day, ts, size, value=None):
    time = datetime.datetime(2025, 3, day, 12, offset, tzinfo=datetime.timezone.utc)
    return {**log_row(0, offset, value or request(ts, size)), "msg_time": time}


def test_closed_days_never_change(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"

    def run():
        raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
        streaming.await_all([closing.start_day_closing_stream(spark, raw, out, trigger={"availableNow": True}, state_partitions=2)])
        closing.close_days(spark, out)
        return {r.stat_date[:8]: tuple(r)[2:] for r in closing.daily_traffic(spark, out).collect()}

    first = [arrival(0, 3, "2025-03-03T06:00:00Z", 10), arrival(1, 3, "2099-01-01T00:00:00Z", 1)]
    land(tables, "log_messages", 0, first, LOG_SCHEMA)
    land(tables, "log_messages", 1, [arrival(2, 4, "2025-03-03T23:59:59Z", 5), arrival(2, 4, "2025-03-03T23:59:59Z", 5)], LOG_SCHEMA)
    assert run() == {"20250303": (False, 2, 15, 0, 0), "20990101": (False, 1, 1, 0, 0)}
    forget_last_commit(f"{out}/_checkpoints")
    # an invalid message moves the clock past the closing time of 3 March, midnight after the 4th
    land(tables, "log_messages", 2, [arrival(3, 5, "", 0, "[")], LOG_SCHEMA)
    assert run() == {"20250303": (True, 2, 15, 0, 0), "20990101": (False, 1, 1, 0, 0)}
    land(tables, "log_messages", 3, [arrival(4, 6, "2025-03-03T06:00:00Z", 7), arrival(5, 6, "2025-03-02T06:00:00Z", 0)], LOG_SCHEMA)
    assert run() == {"20250303": (True, 2, 15, 1, 7), "20250302": (True, 0, 0, 1, 0), "20990101": (False, 1, 1, 0, 0)}
    assert run()["20250303"] == (True, 2, 15, 1, 7)
