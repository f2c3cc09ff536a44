"""The command-line entry point: named outputs, publication on topics, and options that contradict each other."""

from __future__ import annotations

import itertools
import os
import subprocess
import sys

import pytest

from logrollup.__main__ import main
from logrollup.plans import queries

from .conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_stats_job_from_the_command_line(scratch_dir):
    out = os.path.join(scratch_dir, "out")
    cmd = [
        sys.executable, "-m", "logrollup", "stats-job", "--job", "bytes", "--tables-dir", data_dir("sf0.001"),
        "--output-dir", out, "--output", "1d=DAILY_BYTES", "--reject-output", "DEAD", "--master", "local[2]",
        "--day-boundary", "local",
    ]
    env = {**os.environ, "PYTHONPATH": ROOT}
    done = subprocess.run(cmd, cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert sorted(os.listdir(out)) == ["DAILY_BYTES", "DEAD", "T_JOB_1H_BYTES", "T_JOB_5M_BYTES"]
    for name in os.listdir(out):
        versions = [v for v in os.listdir(os.path.join(out, name)) if v.startswith("v=")]
        assert len(versions) == 1 and os.path.exists(os.path.join(out, name, versions[0], "_SUCCESS"))


@pytest.mark.parametrize(
    "options",
    [["--job", "bytes", "--schema-id", "3"], ["--job", "both", "--kafka-output", "b:1", "--schema-id", "3"],
     ["--job", "bytes", "--kafka-output", "b:1", "--schema-id", "httpcode=3"], ["--job", "both", "--output", "5m=X"],
     ["--job", "bytes", "--kafka-output", "b:1", "--schema-id", "4294967296"], ["--job", "bytes", "--output", "2h=X"]],
)
@pytest.mark.parametrize("command", ["stats-job", "stream-job"])
def test_options_that_cannot_be_honoured_are_refused(command, options):
    with pytest.raises(SystemExit):
        main([command, "--tables-dir", "none", "--output-dir", "none", *options])


@pytest.mark.parametrize(("command", "extra"), [("stats-job", []), ("stream-job", ["--once"])])
def test_both_jobs_publish_on_all_topics(spark, scratch_dir, monkeypatch, command, extra):
    """A table stands in for Kafka, whose connector the tests don't need."""
    sent, numbers = [], itertools.count()

    def keep(messages, bootstrap):
        assert bootstrap == "broker:9092"
        folder = f"{scratch_dir}/sent-{next(numbers)}"  # two queries send at the same time
        messages.write.parquet(folder)
        sent.append(folder)

    monkeypatch.setattr("logrollup.sources.kafka.write_records", keep)
    monkeypatch.setattr("logrollup.streaming.topics.write_records", keep)
    tables = data_dir("sf0.001")
    ids = ["--schema-id", "httpcode=300", "--schema-id", "bytes=0"]
    main([command, "--job", "both", "--tables-dir", tables, "--output-dir", f"{scratch_dir}/out", "--kafka-output", "broker:9092", *ids, *extra])
    found, wanted = spark.read.parquet(*sent), queries.topic_publication_job(spark, tables, 300, 0)
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
