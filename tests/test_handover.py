"""Continuous jobs that carry on from a batch backfill."""

from __future__ import annotations

import pytest

from logrollup import streaming
from logrollup.plans import jobs, queries
from logrollup.sources.tables import read_log_messages, stream_table

from .conftest import data_dir
from .landing import LOG_SCHEMA, land, log_row, request
from .test_streaming import forget_last_commit


@pytest.mark.parametrize("kind", [jobs.HTTPCODE, jobs.BYTES])
def test_totals_carry_on_through_restarts_and_repeated_triggers(spark, scratch_dir, kind):
    history, live, out = f"{scratch_dir}/history", f"{scratch_dir}/live", f"{scratch_dir}/out"
    land(history, "log_messages", 0, [log_row(0, i, request("2025-03-03T06:19:01Z", 10, h)) for i, h in enumerate("aab")], LOG_SCHEMA)
    jobs.run_stats_job(spark, read_log_messages(spark, history), f"{out}/batch", kind, history_dir=f"{out}/minutes")

    def run():
        raw = stream_table(spark, live, "log_messages")
        started = streaming.start_stats_stream_job(
            spark, raw, kind, f"{out}/stream", trigger={"availableNow": True}, state_partitions=2, history_dir=f"{out}/minutes"
        )
        streaming.await_all(started)
        rows = streaming.published_totals(spark, f"{out}/stream/statistics", kind).collect()
        return {(r.grain, r.hostname): r[kind.measure] for r in rows}

    size = 1 if kind is jobs.HTTPCODE else 10
    land(live, "log_messages", 1, [log_row(0, 3, request("2025-03-03T06:18:00Z", 10, "a"))], LOG_SCHEMA)  # late
    assert run() == {(g, h): n * size for g in ("5m", "1h", "1d") for h, n in (("a", 3), ("b", 1))}
    forget_last_commit(f"{out}/stream/_checkpoints/statistics")
    land(live, "log_messages", 2, [log_row(0, 4, request("2025-03-03T06:18:00Z", 10, "c"))] * 2, LOG_SCHEMA)
    assert run() == {(g, h): n * size for g in ("5m", "1h", "1d") for h, n in (("a", 3), ("b", 1), ("c", 1))}


@pytest.mark.parametrize("cut_over", ["2000-01-01T00:00:00Z", "2025-03-05T12:00:00Z", "2100-01-01T00:00:00Z"])
def test_totals_do_not_depend_on_the_cut_over(spark, cut_over):
    tables = data_dir("sf0.001")
    rows = queries.backfill_handover_job(spark, tables, cut_over).collect()
    wanted = {tuple(r) for r in queries.httpcode_stats_job(spark, tables).collect()}
    assert {(r.grain, r.stat_date, r.hostname, r.httpcode, r["count"]) for r in rows} == wanted
    assert len(rows) == len(wanted) and all(r.backfilled >= 0 and r.streamed >= 0 for r in rows)
