"""Streaming jobs: late data, only changed keys per trigger, restarts and replayed batches."""

from __future__ import annotations

import datetime
import glob
import os

from pyspark.sql import functions as F

import pytest

from logrollup import streaming
from logrollup.plans import jobs
from logrollup.sinks.publish import current_paths, read_current
from logrollup.sources import stream_table

from .landing import CODE_DELTA_SCHEMA, LOG_SCHEMA, T0, UPDATE_SCHEMA, land, log_row, request

ONCE = {"availableNow": True}

# One host, one arrival per trigger: (time, bytes) of each request.
ARRIVALS = [
    [("2024-12-30T06:19:01Z", 100), ("2024-12-30T06:19:30Z", 200)],
    [("2025-01-02T06:19:01Z", 5)],
    [("2025-01-05T06:19:01Z", 7)],
    [("2024-12-30T06:16:00Z", 50)],  # late: reopens the first buckets
]


def land_logs(tables, seqs, start_offset=0):
    offset = start_offset
    for seq in seqs:
        rows = []
        for ts, size in ARRIVALS[seq]:
            rows.append(log_row(0, offset, request(ts, size)))
            offset += 1
        land(tables, "log_messages", seq, rows, LOG_SCHEMA)


def run_bytes_job(spark, tables, out):
    """Running totals straight from the raw stream: one trigger per landed file."""
    raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
    q = streaming.start_stats_stream(
        spark, raw, jobs.BYTES, f"{out}/statistics", f"{out}/_checkpoints/statistics", trigger=ONCE, state_partitions=2
    )
    streaming.await_all([q])


def forget_last_commit(checkpoint_dir):
    """Remove the newest commit entry (and its checksum) so that a restart replays that batch."""
    commits = sorted(glob.glob(f"{checkpoint_dir}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def batch_rows(spark, out, kind):
    schema = jobs.BYTES_STATS_SCHEMA if kind is jobs.BYTES else jobs.HTTPCODE_STATS_SCHEMA
    from pyspark.sql import types as T

    full = T.StructType([T.StructField("grain", T.StringType()), *schema.fields, T.StructField("key", T.StringType())])
    rows = read_current(spark, f"{out}/statistics", full, partition_by=["topic", "batch_id"]).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(int(r.batch_id), set()).add((r.grain, r.stat_date, r.bytes))
    return by_batch


def test_each_trigger_publishes_changed_keys_with_true_totals(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, range(4))
    run_bytes_job(spark, tables, out)
    by_batch = batch_rows(spark, out, jobs.BYTES)
    assert by_batch[0] == {("5m", "202412301515", 300), ("1h", "202412301500", 300), ("1d", "202412300000", 300)}
    assert by_batch[1] == {("5m", "202501021515", 5), ("1h", "202501021500", 5), ("1d", "202501020000", 5)}
    assert by_batch[2] == {("5m", "202501051515", 7), ("1h", "202501051500", 7), ("1d", "202501050000", 7)}
    # the late request updates all three of the first buckets, and nothing else
    assert by_batch[3] == {("5m", "202412301515", 350), ("1h", "202412301500", 350), ("1d", "202412300000", 350)}
    totals = {(r.grain, r.stat_date): r.bytes for r in streaming.published_totals(spark, f"{out}/statistics", jobs.BYTES).collect()}
    assert totals[("1h", "202412301500")] == 350
    assert len(totals) == 9


def test_state_rows_are_not_counted(spark, scratch_dir):
    """Counting them takes one more lookup per changed key; the session's own settings stay as they were."""
    tables, before = f"{scratch_dir}/tables", spark.conf.getAll
    land_logs(tables, range(2))
    raw = stream_table(spark, tables, "log_messages")
    q = streaming.start_stats_stream(spark, raw, jobs.BYTES, f"{scratch_dir}/out", f"{scratch_dir}/progress", trigger=ONCE, state_partitions=2)
    assert spark.conf.getAll == before
    streaming.await_all([q])
    state = [operator for progress in q.recentProgress for operator in progress.stateOperators]
    assert sum(operator.numRowsUpdated for operator in state) > 0
    assert {operator.numRowsTotal for operator in state} == {0}


def test_restart_resumes_without_loss_or_double_counting(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, [0, 1])
    run_bytes_job(spark, tables, out)
    land_logs(tables, [2, 3], start_offset=3)
    run_bytes_job(spark, tables, out)
    totals = {(r.grain, r.stat_date): r.bytes for r in streaming.published_totals(spark, f"{out}/statistics", jobs.BYTES).collect()}
    assert totals[("5m", "202412301515")] == 350
    assert totals[("1d", "202501050000")] == 7
    assert sum(v for (g, _), v in totals.items() if g == "1d") == 362


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, range(4))
    run_bytes_job(spark, tables, out)
    before = batch_rows(spark, out, jobs.BYTES)
    # lose the record that the last batch was committed: the restart runs that batch again
    forget_last_commit(f"{out}/_checkpoints/statistics")
    run_bytes_job(spark, tables, out)
    assert batch_rows(spark, out, jobs.BYTES) == before


def test_redelivered_copy_in_later_trigger_adds_nothing(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land(tables, "log_messages", 0, [log_row(3, 9, request("2024-12-30T06:19:01Z", 100))], LOG_SCHEMA)
    land(tables, "log_messages", 1, [log_row(3, 9, request("2024-12-30T06:19:01Z", 100))], LOG_SCHEMA)
    run_bytes_job(spark, tables, out)
    totals = streaming.published_totals(spark, f"{out}/statistics", jobs.BYTES).collect()
    assert {r.bytes for r in totals} == {100}


def test_dead_letters_once_across_restart(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land(tables, "log_messages", 0, [log_row(0, 0, "[1]"), log_row(0, 1, request("x", 1)), log_row(0, 2, None)], LOG_SCHEMA)

    def run():
        raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
        q = streaming.start_reject_stream(spark, raw, f"{out}/rejects", f"{out}/_ck", trigger=ONCE, state_partitions=2)
        streaming.await_all([q])

    run()
    # a redelivered reject and a valid message arrive after the restart
    land(tables, "log_messages", 1, [log_row(0, 0, "[1]"), log_row(0, 3, request("2024-12-30T06:19:01Z", 1))], LOG_SCHEMA)
    run()
    rows = streaming.read_dead_letters(spark, f"{out}/rejects").collect()
    assert sorted((r.msg_offset, r.error_code, r.error_field) for r in rows) == [
        (0, "MALFORMED_JSON", None), (1, "JSON_E_0002", "timestamp"), (2, "MALFORMED_JSON", None)
    ]


def test_minute_deltas_replace_a_rewritten_trigger(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, range(4))

    def run():
        raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
        q = streaming.start_minute_delta_stream(spark, raw, f"{out}/deltas", f"{out}/_ck", trigger=ONCE, state_partitions=2)
        streaming.await_all([q])

    run()
    forget_last_commit(f"{out}/_ck")
    run()
    deltas = streaming.read_minute_deltas(spark, f"{out}/deltas")
    sums = {r.stat_date: r["sum(count)"] for r in deltas.groupBy("stat_date").agg(F.sum("count")).collect()}
    assert sums == {"202412301519": 2, "202501021519": 1, "202501051519": 1, "202412301516": 1}
    assert deltas.where("count = 0").count() == 0


def test_delta_rollup_stream_counts_each_partial_once(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"

    def delta(offset, minute, count):
        return {"msg_partition": 0, "msg_offset": offset, "msg_time": None, "msg_key": "h", "stat_date": minute,
                "hostname": "h", "httpcode": 200, "count": count}

    land(tables, "code_deltas", 0, [delta(0, "202412301519", 2), delta(1, "202412301516", 3)], CODE_DELTA_SCHEMA)
    # a redelivered partial, a late partial and an invalid label
    land(tables, "code_deltas", 1, [delta(0, "202412301519", 2), delta(2, "202412301501", 4), delta(3, "2024123015xx", 9)], CODE_DELTA_SCHEMA)
    deltas = stream_table(spark, tables, "code_deltas", max_files_per_trigger=1)
    q = streaming.start_delta_rollup_stream(spark, deltas, jobs.HTTPCODE, f"{out}/stats", f"{out}/_ck", trigger=ONCE, state_partitions=2)
    streaming.await_all([q])
    totals = {(r.grain, r.stat_date): r["count"] for r in streaming.published_totals(spark, f"{out}/stats", jobs.HTTPCODE).collect()}
    assert totals == {("5m", "202412301515"): 5, ("5m", "202412301500"): 4, ("1h", "202412301500"): 9, ("1d", "202412300000"): 9}


def test_current_totals_upsert(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"

    def upd(offset, count, partition=0, seconds=None):
        time = None if seconds is None else T0 + datetime.timedelta(seconds=seconds)
        return {"msg_partition": partition, "msg_offset": offset, "msg_time": time, "topic": "T_JOB_5M_HTTPCODE",
                "msg_key": "k", "stat_date": "202412301515", "hostname": "h", "httpcode": 200, "count": count}

    land(tables, "httpcode_updates", 0, [upd(0, 5), upd(1, 9)], UPDATE_SCHEMA)
    land(tables, "httpcode_updates", 1, [upd(2, 7), upd(1, 9)], UPDATE_SCHEMA)  # a smaller total replaces a larger one

    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField(n, t) for n, t in [("topic", T.StringType()), ("stat_date", T.StringType()), ("hostname", T.StringType()),
                                          ("httpcode", T.IntegerType()), ("count", T.LongType()), ("msg_time", T.TimestampType())]]
    )
    keys = ["topic", "stat_date", "hostname", "httpcode"]
    updates = stream_table(spark, tables, "httpcode_updates", max_files_per_trigger=1)
    q = streaming.start_current_totals_stream(spark, updates, keys, ["count"], f"{out}/cur", f"{out}/_ck", trigger=ONCE, state_partitions=2)
    streaming.await_all([q])
    rows = streaming.read_current_totals(spark, f"{out}/cur", schema, keys).collect()
    assert [(r["count"]) for r in rows] == [7]

    # over partitions the latest message of each competes by time, not one that its partition has replaced
    land(tables, "httpcode_updates", 2, [upd(3, 111, 0, 40), upd(4, 222, 0, 10), upd(0, 333, 1, 20)], UPDATE_SCHEMA)
    updates = stream_table(spark, tables, "httpcode_updates", max_files_per_trigger=1)
    q = streaming.start_current_totals_stream(spark, updates, keys, ["count"], f"{out}/cur", f"{out}/_ck", trigger=ONCE, state_partitions=2)
    streaming.await_all([q])
    streaming.compact_current_totals(spark, f"{out}/cur", schema, keys)
    rows = streaming.read_current_totals(spark, f"{out}/cur", schema, keys).collect()
    assert [(r["count"]) for r in rows] == [333]


def test_bounded_state_drops_rows_past_the_lateness_limit(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land(tables, "log_messages", 0, [log_row(0, 0, request("2025-01-05T06:19:01Z", 1))], LOG_SCHEMA)
    land(tables, "log_messages", 1, [log_row(0, 3, request("2025-01-05T06:20:01Z", 1))], LOG_SCHEMA)
    # Late rows are judged against the watermark of the previous trigger, so they arrive third:
    # two days late with a one-hour limit is dropped, ten minutes late is counted.
    land(tables, "log_messages", 2, [log_row(0, 1, request("2025-01-03T06:19:01Z", 1)),
                                     log_row(0, 2, request("2025-01-05T06:09:01Z", 1))], LOG_SCHEMA)
    raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
    qs = streaming.start_bounded_stats_streams(spark, raw, jobs.HTTPCODE, out, lateness="1 hour", trigger=ONCE, state_partitions=2)
    streaming.await_all(qs)
    totals = {(r.grain, r.stat_date): r["count"] for r in streaming.published_totals(spark, f"{out}/statistics", jobs.HTTPCODE).collect()}
    assert totals[("1d", "202501050000")] == 3
    assert ("1d", "202501030000") not in totals


def test_throughput_is_observed_per_trigger(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, range(4))
    raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
    q = streaming.start_stats_stream(spark, raw, jobs.BYTES, f"{out}/s", f"{out}/_ck", trigger=ONCE, state_partitions=2)
    streaming.await_all([q])
    counts = [streaming.trigger_throughput(p, 5)["valid_messages"] for p in q.recentProgress if p.numInputRows]
    assert counts == [2, 1, 1, 1]
    assert streaming.trigger_throughput({"observedMetrics": {"ingest": {"valid_messages": 12}}}, 5) == {"valid_messages": 12, "per_second": 2}


def test_minute_delta_stream_laws_on_landed_tables(spark):
    from logrollup.plans import queries

    from .conftest import data_dir

    tables = data_dir("sf0.001")
    deltas = queries.minute_delta_stream(spark, tables)
    assert deltas.where("count = 0").count() == 0
    summed = deltas.groupBy("stat_date", "hostname", "httpcode").agg(F.sum("count").alias("count"))
    minute = queries.httpcode_1m(spark, tables)
    assert summed.exceptAll(minute).count() == 0 and minute.exceptAll(summed).count() == 0


def test_bounded_state_stream_counts_at_most_the_true_totals(spark):
    from logrollup.plans import queries

    from .conftest import data_dir

    tables = data_dir("sf0.001")
    bounded = queries.bounded_state_stream(spark, tables)
    true = queries.httpcode_stats_job(spark, tables)
    joined = bounded.join(true.withColumnRenamed("count", "true_count"), ["grain", "stat_date", "hostname", "httpcode"], "left")
    assert joined.where("true_count IS NULL OR count > true_count").count() == 0


def test_whole_job_parses_once_and_survives_a_restart(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"

    def run():
        raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
        streaming.await_all(streaming.start_stats_stream_job(spark, raw, jobs.BYTES, out, trigger=ONCE, state_partitions=2))

    land_logs(tables, [0, 1])
    land(tables, "log_messages", 10, [log_row(1, 0, "[1]")], LOG_SCHEMA)
    run()
    land_logs(tables, [2, 3], start_offset=3)
    # a redelivered reject and a redelivered valid message after the restart
    land(tables, "log_messages", 11, [log_row(1, 0, "[1]"), log_row(0, 0, request("2024-12-30T06:19:01Z", 100))], LOG_SCHEMA)
    run()
    totals = {(r.grain, r.stat_date): r.bytes for r in streaming.published_totals(spark, f"{out}/statistics", jobs.BYTES).collect()}
    assert totals[("5m", "202412301515")] == 350
    assert sum(v for (g, _), v in totals.items() if g == "1d") == 362
    letters = streaming.read_dead_letters(spark, f"{out}/BYTES_VALIDATOR_FAILED").collect()
    assert [(r.msg_partition, r.msg_offset, r.error_code) for r in letters] == [(1, 0, "MALFORMED_JSON")]
    verdicts = spark.read.parquet(f"{out}/verdicts")
    assert verdicts.count() == verdicts.select("msg_partition", "msg_offset").distinct().count() == 6


def test_published_totals_are_read_without_sorting(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, [0, 3])
    run_bytes_job(spark, tables, out)
    totals = streaming.published_totals(spark, f"{out}/statistics", jobs.BYTES)
    assert {(r.grain, r.bytes) for r in totals.collect()} == {("5m", 350), ("1h", 350), ("1d", 350)}
    assert "SortAggregate" not in totals._jdf.queryExecution().executedPlan().toString()


def test_compaction_keeps_totals_and_skips_covered_batches(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, [0, 1])
    run_bytes_job(spark, tables, out)
    table = f"{out}/statistics"
    before = sorted(tuple(r) for r in streaming.published_totals(spark, table, jobs.BYTES).collect())
    covered = streaming.compact_published_totals(spark, table, jobs.BYTES)
    assert streaming.compact_published_totals(spark, table, jobs.BYTES) == covered
    assert current_paths(spark, table, ["topic", "batch_id"], after=covered) == []
    assert sorted(tuple(r) for r in streaming.published_totals(spark, table, jobs.BYTES).collect()) == before
    # after the snapshot, only the snapshot rows are read
    schema, _ = streaming.jobs._stats_layout(jobs.BYTES)
    assert streaming.jobs.batch_rows(spark, table, schema, ["topic", "batch_id"]).count() == len(before)

    land_logs(tables, [2, 3], start_offset=3)
    run_bytes_job(spark, tables, out)
    totals = {(r.grain, r.stat_date): r.bytes for r in streaming.published_totals(spark, table, jobs.BYTES).collect()}
    assert totals[("5m", "202412301515")] == 350
    assert sum(v for (g, _), v in totals.items() if g == "1d") == 362
    assert streaming.compact_published_totals(spark, table, jobs.BYTES) > covered
    assert {(r.grain, r.stat_date): r.bytes for r in streaming.published_totals(spark, table, jobs.BYTES).collect()} == totals


def test_both_jobs_from_one_verdict_stream(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, range(4))
    land(tables, "log_messages", 10, [log_row(1, 0, "[1]")], LOG_SCHEMA)
    raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
    queries = streaming.start_stats_stream_jobs(spark, raw, out, [jobs.HTTPCODE, jobs.BYTES], trigger=ONCE, state_partitions=2)
    streaming.await_all(queries)
    byts = {(r.grain, r.stat_date): r.bytes for r in streaming.published_totals(spark, f"{out}/bytes/statistics", jobs.BYTES).collect()}
    codes = {(r.grain, r.stat_date): r["count"] for r in streaming.published_totals(spark, f"{out}/httpcode/statistics", jobs.HTTPCODE).collect()}
    assert byts[("1h", "202412301500")] == 350 and codes[("1h", "202412301500")] == 3
    for name in ("HTTPCODE_VALIDATOR_FAILED", "BYTES_VALIDATOR_FAILED"):
        assert streaming.read_dead_letters(spark, f"{out}/{name}").count() == 1


def test_stats_records_of_a_trigger(spark):
    # the rows a trigger publishes, as keyed topic records (the Kafka send itself needs a broker)
    batch = spark.createDataFrame([("1h", "202412301500", "h_x", 350)], "grain string, stat_date string, hostname string, bytes long")
    rec = streaming.stats_records(batch, jobs.BYTES, jobs.BYTES.grain_outputs).first()
    assert (rec.topic, rec.key) == ("T_JOB_1H_BYTES", "202412301500_h_x")
    assert bytes(rec.value)[:5] == b"\x00\x00\x00\x00\x02"
    assert callable(streaming.kafka_stats_publisher("localhost:9092", jobs.BYTES))


def test_totals_go_to_the_given_publisher(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    land_logs(tables, range(2))
    seen = []

    def collect(batch, batch_id):
        seen.extend(tuple(r) for r in streaming.stats_records(batch, jobs.BYTES, jobs.BYTES.grain_outputs).select("topic", "key").collect())

    raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
    streaming.await_all(streaming.start_stats_stream_job(spark, raw, jobs.BYTES, out, trigger=ONCE, state_partitions=2, publisher=collect))
    assert ("T_JOB_1D_BYTES", "202412300000_h.example") in seen and len(seen) == 6


def test_a_failing_query_ends_the_whole_job(spark, scratch_dir):
    source = spark.readStream.format("rate").load()

    def fail(batch, batch_id):
        raise ValueError("publishing failed")

    endless = source.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/a").start()
    broken = source.writeStream.foreachBatch(fail).option("checkpointLocation", f"{scratch_dir}/b").start()
    with pytest.raises(Exception, match="publishing failed"):
        streaming.await_all([endless, broken])
    assert not endless.isActive


def test_linked_jobs_survive_restarts_and_repeated_triggers(spark, scratch_dir):
    tables, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    once = {"trigger": ONCE, "state_partitions": 2}

    def run():
        raw = stream_table(spark, tables, "log_messages", max_files_per_trigger=1)
        first = streaming.start_minute_delta_stream(spark, raw, f"{out}/partials", f"{out}/_ck/partials", kind=jobs.BYTES, **once)
        streaming.await_all([first])
        partials = streaming.stream_minute_deltas(spark, f"{out}/partials", jobs.BYTES)
        second = streaming.start_delta_rollup_stream(
            spark, partials, jobs.BYTES, f"{out}/statistics", f"{out}/_ck/statistics", ids=streaming.delta_id(jobs.BYTES), **once
        )
        streaming.await_all([second])
        totals = streaming.published_totals(spark, f"{out}/statistics", jobs.BYTES).collect()
        return {(r.grain, r.stat_date): r.bytes for r in totals}

    land_logs(tables, [0, 1])
    assert run()["5m", "202412301515"] == 300
    for name in ("partials", "statistics"):  # the partials of the last trigger are published again
        forget_last_commit(f"{out}/_ck/{name}")
    land_logs(tables, [2, 3], start_offset=3)
    totals = run()
    assert totals["5m", "202412301515"] == 350 and totals["5m", "202501021515"] == 5
    for grain in ("5m", "1h", "1d"):
        assert sum(v for (g, _), v in totals.items() if g == grain) == 362
    assert sum(r.bytes for r in streaming.read_minute_deltas(spark, f"{out}/partials", jobs.BYTES).collect()) == 362
