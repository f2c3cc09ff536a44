"""Versioned publication, batch job reruns, exports and topic records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.operators import validate
from logrollup.plans import jobs, queries
from logrollup.sinks import records
from logrollup.sinks.publish import read_current, write_version
from logrollup.sources import from_kafka_frame, read_log_messages, to_kafka_frame

from .conftest import data_dir
from .test_functions import py_varint

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def test_newest_version_replaces_the_table(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    write_version(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), table)
    write_version(spark.createDataFrame([("a", 5)], SCHEMA), table)
    assert [tuple(r) for r in read_current(spark, table, SCHEMA).collect()] == [("a", 5)]


def test_partition_rewrite_replaces_only_that_partition(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    df = spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d2")], "k string, n long, day string")
    write_version(df, table, partition_by=["day"])
    write_version(spark.createDataFrame([("c", 3, "d2")], "k string, n long, day string"), table, partition_by=["day"])
    got = sorted(tuple(r) for r in read_current(spark, table, SCHEMA, partition_by=["day"]).collect())
    assert got == [("a", 1, "d1"), ("c", 3, "d2")]


def test_uncommitted_version_is_ignored(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    write_version(spark.createDataFrame([("a", 1)], SCHEMA), table)
    # a version folder without a commit marker, as a failed write leaves it
    os.makedirs(f"{table}/v=99999999999999999999-dead")
    assert [tuple(r) for r in read_current(spark, table, SCHEMA).collect()] == [("a", 1)]


def test_missing_table_reads_empty(spark, scratch_dir):
    assert read_current(spark, f"{scratch_dir}/none", SCHEMA).count() == 0


def test_stats_job_rerun_replaces_output_and_rejects_match(spark, scratch_dir):
    tables = data_dir("odd")
    raw = read_log_messages(spark, tables)
    out = f"{scratch_dir}/out"
    first = jobs.run_stats_job(spark, raw, out, jobs.HTTPCODE)
    once = sorted(tuple(r) for r in jobs.published_stats(spark, first, jobs.HTTPCODE).collect())
    second = jobs.run_stats_job(spark, raw, out, jobs.HTTPCODE)
    assert first == second
    twice = sorted(tuple(r) for r in jobs.published_stats(spark, second, jobs.HTTPCODE).collect())
    assert once == twice
    rejects = jobs.published_rejects(spark, second)
    expected = validate.rejected_logs(raw)
    assert rejects.exceptAll(expected).count() == 0 and expected.exceptAll(rejects).count() == 0
    assert sorted(os.listdir(out)) == ["HTTPCODE_VALIDATOR_FAILED", "T_JOB_1D_HTTPCODE", "T_JOB_1H_HTTPCODE", "T_JOB_5M_HTTPCODE"]


def test_stats_job_counts_every_valid_message_once_per_grain(spark, scratch_dir):
    raw = read_log_messages(spark, data_dir("sf0.001"))
    folders = jobs.run_stats_job(spark, raw, f"{scratch_dir}/out", jobs.BYTES)
    stats = jobs.published_stats(spark, folders, jobs.BYTES)
    total = validate.valid_logs(raw).agg(F.sum("bytes")).first()[0]
    per_grain = {r.grain: r.total for r in stats.groupBy("grain").agg(F.sum("bytes").alias("total")).collect()}
    assert per_grain == {"5m": total, "1h": total, "1d": total}


def test_minute_table_rerun_of_a_day_replaces_that_day(spark, scratch_dir):
    table = f"{scratch_dir}/minutes"
    minutes = queries.minute_stats_table(spark, data_dir("sf0.001"))
    jobs.write_minute_table(minutes, table)
    one_day = minutes.where(F.col("stat_date").startswith("20250305")).withColumn("count", F.lit(0).cast("long"))
    jobs.write_minute_table(one_day, table)
    stored = jobs.read_minute_table(spark, table)
    assert stored.count() == minutes.count()
    assert stored.where(F.col("stat_date").startswith("20250305")).agg(F.sum("count")).first()[0] == 0
    assert stored.where(~F.col("stat_date").startswith("20250305")).agg(F.sum("count")).first()[0] == (
        minutes.where(~F.col("stat_date").startswith("20250305")).agg(F.sum("count")).first()[0]
    )


def decode_record(value: bytes, kinds: list[str]):
    """Decode a registry-framed flat Avro record (the inverse of the encoder, for tests)."""
    assert value[0] == 0
    schema_id = int.from_bytes(value[1:5], "big")
    pos, out = 5, []

    def read_long():
        nonlocal pos
        shift = z = 0
        while True:
            b = value[pos]
            pos += 1
            z |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return (z >> 1) ^ -(z & 1)

    for kind in kinds:
        if kind == "string":
            n = read_long()
            out.append(value[pos : pos + n].decode())
            pos += n
        else:
            out.append(read_long())
    assert pos == len(value)
    return schema_id, tuple(out)


def test_topic_records_round_trip(spark):
    tables = data_dir("sf0.001")
    recs = queries.stats_topic_records(spark, tables).collect()
    codes = jobs.log_stats(read_log_messages(spark, tables), jobs.HTTPCODE).collect()
    byts = jobs.log_stats(read_log_messages(spark, tables), jobs.BYTES).collect()
    topics = {"T_JOB_5M_HTTPCODE": "5m", "T_JOB_1H_HTTPCODE": "1h", "T_JOB_1D_HTTPCODE": "1d",
              "T_JOB_5M_BYTES": "5m", "T_JOB_1H_BYTES": "1h", "T_JOB_1D_BYTES": "1d"}
    decoded_codes, decoded_bytes = set(), set()
    for r in recs:
        if r.topic.endswith("HTTPCODE"):
            sid, rec = decode_record(bytes(r.value), ["string", "string", "int", "long"])
            assert sid == records.DEFAULT_HTTPCODE_SCHEMA_ID
            assert r.key == f"{rec[0]}_{rec[1]}_{rec[2]}"
            decoded_codes.add((topics[r.topic], *rec))
        else:
            sid, rec = decode_record(bytes(r.value), ["string", "string", "long"])
            assert sid == records.DEFAULT_BYTES_SCHEMA_ID
            assert r.key == f"{rec[0]}_{rec[1]}"
            decoded_bytes.add((topics[r.topic], *rec))
    assert decoded_codes == {tuple(r) for r in codes}
    assert decoded_bytes == {tuple(r) for r in byts}
    assert len(recs) == len(codes) + len(byts)


def test_avro_files_use_the_fixed_record_schema(spark, scratch_dir):
    table = f"{scratch_dir}/avro"
    stats = jobs.log_stats(read_log_messages(spark, data_dir("sf0.001")), jobs.BYTES)
    jobs.write_avro_stats(stats, jobs.BYTES, table)
    files = [os.path.join(root, f) for root, _, fs in os.walk(table) for f in fs if f.endswith(".avro")]
    assert files and {os.path.basename(os.path.dirname(f)) for f in files} == {"grain=5m", "grain=1h", "grain=1d"}
    with open(files[0], "rb") as fh:
        head = fh.read(2000)
    assert b'"name":"stat_date","type":"string"' in head.replace(b" ", b"")
    assert py_varint(0) is not None


def test_kafka_frames_without_a_broker(spark):
    raw = spark.createDataFrame(
        [(b"k", b'{"ip":"1.2.3.4"}', "access-logs", 3, 17, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    landed = from_kafka_frame(raw).first()
    assert (landed.msg_partition, landed.msg_offset, landed.msg_key, landed.value) == (3, 17, "k", '{"ip":"1.2.3.4"}')
    out = to_kafka_frame(spark.createDataFrame([("T_JOB_5M_BYTES", "a_b", bytearray(b"\x00"))], "topic string, key string, value binary"))
    assert out.dtypes == [("topic", "string"), ("key", "binary"), ("value", "binary")]


def test_reject_records_keep_raw_key_and_value(spark):
    rejects = queries.rejected_logs(spark, data_dir("odd"))
    recs = records.reject_records(rejects, "HTTPCODE_VALIDATOR_FAILED")
    got = {(r.key, None if r.value is None else bytes(r.value).decode()) for r in recs.collect()}
    assert got == {(r.msg_key, r.value) for r in rejects.collect()}


def test_stats_job_with_no_valid_message(spark, scratch_dir):
    # made-up input in which every message is rejected
    from logrollup.schema import LOG_MESSAGES_SCHEMA

    raw = spark.createDataFrame([(0, 0, None, None, "[1]"), (0, 1, None, None, None)], LOG_MESSAGES_SCHEMA)
    folders = jobs.run_stats_job(spark, raw, f"{scratch_dir}/out", jobs.HTTPCODE)
    assert jobs.published_stats(spark, folders, jobs.HTTPCODE).count() == 0
    assert jobs.published_rejects(spark, folders).count() == 2


def test_both_jobs_from_one_pass_match_separate_runs(spark, scratch_dir):
    raw = read_log_messages(spark, data_dir("odd"))
    together = jobs.run_stats_jobs(spark, raw, f"{scratch_dir}/both")
    for kind in (jobs.HTTPCODE, jobs.BYTES):
        alone = jobs.run_stats_job(spark, raw, f"{scratch_dir}/{kind.name}", kind)
        a = jobs.published_stats(spark, together[kind.name], kind)
        b = jobs.published_stats(spark, alone, kind)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        ra, rb = jobs.published_rejects(spark, together[kind.name]), jobs.published_rejects(spark, alone)
        assert ra.exceptAll(rb).count() == 0 and rb.exceptAll(ra).count() == 0
    assert sorted(os.listdir(f"{scratch_dir}/both")) == [
        "BYTES_VALIDATOR_FAILED", "HTTPCODE_VALIDATOR_FAILED", "T_JOB_1D_BYTES", "T_JOB_1D_HTTPCODE",
        "T_JOB_1H_BYTES", "T_JOB_1H_HTTPCODE", "T_JOB_5M_BYTES", "T_JOB_5M_HTTPCODE",
    ]


def test_only_folders_made_in_this_run_can_be_removed(spark, scratch_dir):
    import pytest

    from logrollup.session import new_run_dir, remove_own_folder

    with pytest.raises(ValueError):
        remove_own_folder(spark, scratch_dir)
    assert os.path.isdir(scratch_dir)
    mine = new_run_dir(spark, "removal-check")
    write_version(spark.createDataFrame([("a", 1)], SCHEMA), f"{mine}/t")
    remove_own_folder(spark, mine)
    assert not os.path.exists(mine.replace("file:", ""))
