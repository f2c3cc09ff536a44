"""Dead letters replayed into the statistics of a finished job: once, and through interruptions."""

from __future__ import annotations

import json

import pytest

from logrollup.plans import jobs, replay
from logrollup.sources.tables import read_log_messages

from .landing import LOG_SCHEMA, land, log_row, request

KIND = jobs.HTTPCODE


def without_host(ts: str, **members) -> str:
    """A made-up request that lacks its host name."""
    document = json.loads(request(ts, 10)) | members
    del document["host"]
    return json.dumps(document)


def made_up_messages():
    return [
        log_row(0, 0, request("2025-03-03T06:19:01Z", 10, "a.example")),
        log_row(0, 1, without_host("2025-03-03T06:19:30Z"), "a.example"),  # joins the key above
        log_row(0, 2, without_host("2025-03-03T06:19:30Z"), ""),  # an empty key is an empty host
        log_row(0, 3, without_host("2025-03-03T06:19:30Z"), None),  # nothing to take the host from
        log_row(0, 4, without_host("yesterday"), "a.example"),  # has another fault behind the first
        log_row(0, 5, "{", "a.example"),
    ]


@pytest.fixture
def job(spark, scratch_dir):
    land(scratch_dir, "log_messages", 0, made_up_messages(), LOG_SCHEMA)
    return jobs.run_stats_job(spark, read_log_messages(spark, scratch_dir), f"{scratch_dir}/out", KIND)


def state(spark, folders):
    stats = {tuple(r) for r in jobs.published_stats(spark, folders, KIND).collect()}
    letters = sorted((r.msg_offset, r.error_code, r.error_field, r.error_value) for r in jobs.published_rejects(spark, folders).collect())
    return stats, letters


WANTED = (
    {("5m", "202503031515", "a.example", 200, 2), ("1h", "202503031500", "a.example", 200, 2), ("1d", "202503030000", "a.example", 200, 2),
     ("5m", "202503031515", "", 200, 1), ("1h", "202503031500", "", 200, 1), ("1d", "202503030000", "", 200, 1)},
    [(3, "JSON_E_0001", "host", None), (4, "JSON_E_0002", "timestamp", "yesterday"), (5, "MALFORMED_JSON", None, None)],
)


def test_replayed_messages_count_once_and_leave_the_dead_letters(spark, job):
    replay.replay_dead_letters(spark, job, KIND)
    assert state(spark, job) == WANTED
    added = {(r.grain, r.hostname): r["count"] for r in replay.replayed_stats(spark, job, KIND).collect()}
    assert added == {(g, h): 1 for g in ("5m", "1h", "1d") for h in ("", "a.example")}
    replay.replay_dead_letters(spark, job, KIND)
    assert state(spark, job) == WANTED


@pytest.mark.parametrize("written", [0, 1, 2, 3])
def test_an_interrupted_replay_is_completed_by_the_next(spark, job, monkeypatch, written):
    write, calls = replay.write_version, []

    def failing(df, table, **options):
        calls.append(table)
        if len(calls) == written + 2:  # the record comes first
            raise OSError("made-up failure")
        return write(df, table, **options)

    monkeypatch.setattr(replay, "write_version", failing)
    with pytest.raises(OSError):
        replay.replay_dead_letters(spark, job, KIND)
    monkeypatch.setattr(replay, "write_version", write)
    replay.replay_dead_letters(spark, job, KIND)
    assert state(spark, job) == WANTED


def test_a_new_backfill_is_replayed_anew(spark, job, scratch_dir):
    replay.replay_dead_letters(spark, job, KIND)
    again = jobs.run_stats_job(spark, read_log_messages(spark, scratch_dir), f"{scratch_dir}/out", KIND)
    assert again == job and state(spark, job) != WANTED
    replay.replay_dead_letters(spark, job, KIND)
    assert state(spark, job) == WANTED
