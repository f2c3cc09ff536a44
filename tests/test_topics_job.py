"""Both continuous jobs publishing to all topics together."""

from __future__ import annotations

from logrollup import streaming
from logrollup.plans import queries
from logrollup.sinks.records import read_records
from logrollup.sources.tables import stream_table
from logrollup.streaming import topics

from .conftest import data_dir
from .landing import LOG_SCHEMA, land, log_row, request
from .test_streaming import forget_last_commit


def run(spark, tables, out, files_per_trigger=1):
    raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=files_per_trigger)
    started = topics.start_topics_job(
        spark, raw, topics.table_sender(f"{out}/messages"), out, {"httpcode": 300, "bytes": 0}, trigger={"availableNow": True}, state_partitions=2
    )
    streaming.await_all(started)


def test_triggers_restarts_and_repeats(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    first = [log_row(0, 0, request("2025-03-03T06:19:01Z", 10)), log_row(0, 1, request("2025-03-03T06:19:01Z", 5, status=404)), log_row(0, 2, "[", None)]
    land(tables, "log_messages", 0, first, LOG_SCHEMA)
    land(tables, "log_messages", 1, [log_row(0, 2, "[", None), log_row(0, 3, None, "")], LOG_SCHEMA)  # a copy, and no valid message
    run(spark, tables, out)
    forget_last_commit(f"{out}/_checkpoints/statistics")
    forget_last_commit(f"{out}/_checkpoints/rejects")
    land(tables, "log_messages", 2, [log_row(0, 4, request("2025-03-03T06:19:01Z", 0))] + first, LOG_SCHEMA)
    run(spark, tables, out)

    messages = topics.sent_messages(spark, f"{out}/messages")
    found = {(r.topic, r.batch_id, r.key): r.total for r in read_records(messages, 300, 0).collect() if r.readable}
    assert found == {
        (f"T_JOB_{g}_{kind}", batch, f"{label}_h.example{code}"): total
        for g, label in (("5M", "202503031515"), ("1H", "202503031500"), ("1D", "202503030000"))
        for kind, batch, code, total in (
            ("HTTPCODE", 0, "_200", 1), ("HTTPCODE", 0, "_404", 1), ("HTTPCODE", 2, "_200", 2), ("BYTES", 0, "", 15), ("BYTES", 2, "", 15))
    }
    letters = [(r.topic, r.batch_id, r.key, r.value) for r in messages.where("topic like '%FAILED'").collect()]
    assert sorted(letters, key=str) == sorted(
        [(t, b, k, v) for t in ("HTTPCODE_VALIDATOR_FAILED", "BYTES_VALIDATOR_FAILED") for b, k, v in ((0, None, b"["), (1, "", None))], key=str
    )
    assert {r.batch_id: r.valid_messages for r in topics.trigger_history(spark, out).collect()} == {0: 2, 2: 1}


def test_last_messages_equal_the_batch_publication(spark, scratch_dir):
    tables = data_dir("sf0.001")
    run(spark, tables, scratch_dir)
    found = topics.sent_messages(spark, f"{scratch_dir}/messages").drop("batch_id")  # one trigger
    wanted = queries.topic_publication_job(spark, tables)
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
