"""Command line for the statistics jobs.

Batch backfill of one job from a landed log table (or a Kafka topic):

    python -m logrollup stats-job --job httpcode --tables-dir /data/landed --output-dir /data/stats

Continuous job (runs until stopped; add --once to process what is there and stop):

    python -m logrollup stream-job --job bytes --tables-dir /data/landed --output-dir /data/stream

Output names, label offset and day boundary are arguments; the working folder for checkpoints is
the cluster's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from logrollup.plans import jobs
from logrollup.schema import PUBLISHED_GRAINS
from logrollup.session import build_session
from logrollup.sources import kafka, tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logrollup", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("stats-job", "stream-job"):
        s = sub.add_parser(name)
        s.add_argument("--job", choices=[*sorted(jobs.KINDS), "both"], required=True,
                       help="httpcode, bytes, or both (both jobs from one pass over the logs)")
        src = s.add_mutually_exclusive_group(required=True)
        src.add_argument("--tables-dir", help="folder holding log_messages.parquet")
        src.add_argument("--kafka-bootstrap", help="Kafka bootstrap servers; reads --topic")
        s.add_argument("--topic", default="access-logs")
        s.add_argument("--output-dir", required=True)
        s.add_argument("--reject-output", help="dead-letter output name")
        s.add_argument("--output", action="append", default=[], metavar="GRAIN=NAME", help="output name of a grain (5m, 1h, 1d)")
        s.add_argument("--label-offset", default="+09:00")
        s.add_argument("--day-boundary", choices=["utc", "local"], default="utc")
        s.add_argument("--kafka-output", metavar="BOOTSTRAP", help="publish statistics and rejects to their topics")
        s.add_argument("--schema-id", action="append", default=[], metavar="[JOB=]ID",
                       help="registry schema id of a job's published records; with --job both once per job")
        s.add_argument("--master")
        if name == "stream-job":
            s.add_argument("--trigger-seconds", type=int, default=10)
            s.add_argument("--once", action="store_true", help="process the available input, then stop")
    return p


def _schema_ids(args: argparse.Namespace) -> dict[str, int]:
    """Schema ids by job name."""
    if args.schema_id and not args.kafka_output:
        raise SystemExit("--schema-id belongs to published records: give --kafka-output too")
    ids = {}
    for item in args.schema_id:
        job, _, number = item.rpartition("=")
        job = job or args.job
        if job not in jobs.KINDS or args.job not in (job, "both") or not number.isdecimal() or int(number) >= 2**31:
            raise SystemExit(f"--schema-id {item}: expected ID, or JOB=ID with a job that runs")
        ids[job] = int(number)
    return ids


def _outputs(args: argparse.Namespace) -> dict[str, str]:
    """Output names by grain of a single job."""
    outputs = dict(jobs.KINDS[args.job].grain_outputs)
    for item in args.output:
        grain, _, name = item.partition("=")
        if grain not in PUBLISHED_GRAINS or not name:
            raise SystemExit(f"--output expects GRAIN=NAME with GRAIN in {PUBLISHED_GRAINS}")
        outputs[grain] = name
    return outputs


def _batch(spark: SparkSession, args: argparse.Namespace, raw: DataFrame, ids: dict[str, int]) -> None:
    labels = {"label_offset": args.label_offset, "day_boundary": args.day_boundary}
    if args.job == "both":
        done = jobs.run_stats_jobs(spark, raw, args.output_dir, **labels)
    else:
        done = {args.job: jobs.run_stats_job(spark, raw, args.output_dir, jobs.KINDS[args.job], args.reject_output, _outputs(args), **labels)}
    for job, folders in done.items():
        for grain, folder in folders.items():
            print(f"{job}\t{grain}\t{folder}")
        if args.kafka_output:
            kind = jobs.KINDS[job]
            topics = kind.grain_outputs if args.job == "both" else _outputs(args)
            messages = jobs.job_messages(spark, folders, kind, topics, args.reject_output or kind.reject_output, ids.get(job))
            kafka.write_records(messages, args.kafka_output)


def _stream(spark: SparkSession, args: argparse.Namespace, raw: DataFrame, ids: dict[str, int]) -> None:
    from logrollup import streaming
    from logrollup.streaming import topics

    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    common = {"label_offset": args.label_offset, "day_boundary": args.day_boundary, "trigger": trigger}
    if args.job == "both" and args.kafka_output:
        queries = topics.start_topics_job(spark, raw, topics.kafka_sender(args.kafka_output), args.output_dir, ids, **common)
    elif args.job == "both":
        queries = streaming.start_stats_stream_jobs(spark, raw, args.output_dir, list(jobs.KINDS.values()), **common)
    else:
        kind, outputs = jobs.KINDS[args.job], _outputs(args)
        publishers = {}
        if args.kafka_output:
            publishers = {
                "publisher": streaming.kafka_stats_publisher(args.kafka_output, kind, outputs, ids.get(args.job)),
                "reject_publisher": streaming.kafka_reject_publisher(args.kafka_output, args.reject_output or kind.reject_output),
            }
        queries = streaming.start_stats_stream_job(
            spark, raw, kind, args.output_dir, topics=outputs, reject_output=args.reject_output, **common, **publishers
        )
    streaming.await_all(queries)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    ids = _schema_ids(args)
    if args.job == "both" and (args.output or args.reject_output):
        raise SystemExit("--job both uses the default output names")
    if args.job != "both":
        _outputs(args)
    spark = build_session(f"logrollup-{args.command}-{args.job}", master=args.master)
    streamed = args.command == "stream-job"
    if args.kafka_bootstrap:
        raw = kafka.read_topic(spark, args.kafka_bootstrap, args.topic, streaming=streamed)
    elif streamed:
        raw = tables.stream_table(spark, args.tables_dir, "log_messages")
    else:
        raw = tables.read_log_messages(spark, args.tables_dir)
    (_stream if streamed else _batch)(spark, args, raw, ids)
    return 0


if __name__ == "__main__":
    sys.exit(main())
