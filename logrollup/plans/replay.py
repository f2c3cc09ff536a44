"""Repair dead letters and replay them into the published statistics.

A replay works on the outputs of ``run_stats_job``. The verdicts on the repaired messages are recorded
first, as a version of a table of their own; then every output gets a version of the same id. A run
that was interrupted is completed by the next one from its record, which skips the outputs that already
have that version, so no message counts twice or gets lost. A new backfill starts afresh: it brings its own
dead letters, and older records no longer count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.functions.timebuckets import DEFAULT_LABEL_OFFSET
from logrollup.operators import rollup, validate
from logrollup.plans.jobs import REJECT_COLUMNS, REJECT_SCHEMA, VERDICT_SCHEMA, StatsKind, grain_stats, verdict_columns
from logrollup.schema import MESSAGE_ID, MISSING_FIELD
from logrollup.sinks.publish import committed_versions, new_version, read_current, write_version

Repair = Callable[[DataFrame], DataFrame]


def lacks_only_host(letters: DataFrame) -> DataFrame:
    """Dead letters whose first fault is a missing host name, and that have a key to take it from."""
    host_missing = (F.col("error_code") == MISSING_FIELD) & (F.col("error_field") == "host")
    return letters.where(host_missing & F.col("msg_key").isNotNull())


def host_from_key(decoded: DataFrame) -> DataFrame:
    """Decoded messages with the message key, unchanged, as their host name."""
    return decoded.withColumn("host", F.col("msg_key"))


def _record_dir(folders: Mapping[str, str]) -> str:
    return f"{folders['rejects']}_REPLAYS"


def _records(spark: SparkSession, folders: Mapping[str, str]) -> list[str]:
    """Versions of the replays since the last backfill, oldest first."""
    replays = committed_versions(spark, _record_dir(folders))
    backfill = max((v for v in committed_versions(spark, folders["rejects"]) if v not in replays), default="")
    return [v for v in replays if v > backfill]


def _record(spark: SparkSession, folders: Mapping[str, str], version: str) -> DataFrame:
    return spark.read.schema(VERDICT_SCHEMA).parquet(f"{_record_dir(folders)}/v={version}")


def _publish(spark: SparkSession, folders: Mapping[str, str], kind: StatsKind, version: str, label_offset: str, day_boundary: str) -> None:
    """Bring all outputs that lack this replay up to date with its record."""
    record = _record(spark, folders, version)
    minutes = rollup.minute_counts(record.where(F.col("error_code").isNull()))
    keys = [f for f in kind.schema.fieldNames() if f != kind.measure]
    for grain, table in folders.items():
        if version in committed_versions(spark, table):
            continue
        if grain == "rejects":
            letters = read_current(spark, table, REJECT_SCHEMA)
            again = record.where(F.col("error_code").isNotNull()).select(*REJECT_COLUMNS)
            out = letters.join(record.select(*MESSAGE_ID), list(MESSAGE_ID), "left_anti").select(*REJECT_COLUMNS).unionByName(again)
        else:
            added = grain_stats(minutes, kind, (grain,), label_offset, day_boundary).drop("grain")
            totals = read_current(spark, table, kind.schema).unionByName(added)
            out = totals.groupBy(*keys).agg(F.sum(kind.measure).cast(T.LongType()).alias(kind.measure))
        write_version(out, table, version=version)


def replay_dead_letters(
    spark: SparkSession,
    folders: Mapping[str, str],
    kind: StatsKind,
    repairable: Repair = lacks_only_host,
    repair: Repair = host_from_key,
    label_offset: str = DEFAULT_LABEL_OFFSET,
    day_boundary: str = "utc",
) -> None:
    """Repair dead letters of a finished job, add those now valid to its statistics and clear them away.

    ``folders`` are the job's outputs as ``run_stats_job`` returns them. ``repairable`` picks dead letters
    and ``repair`` changes their decoded members. Repaired messages are validated like new ones: valid ones are
    counted at every grain and leave the dead-letter table, the others stay there with their present reason.
    Without repairable letters nothing is written, so a second run changes nothing.
    """
    for version in _records(spark, folders):
        _publish(spark, folders, kind, version, label_offset, day_boundary)
    letters = repairable(read_current(spark, folders["rejects"], REJECT_SCHEMA))
    if letters.isEmpty():
        return
    decoded = repair(validate.decode(letters.select(*MESSAGE_ID, "msg_time", "msg_key", "value")))
    version = write_version(verdict_columns(decoded), _record_dir(folders), version=new_version())
    _publish(spark, folders, kind, version, label_offset, day_boundary)


def replayed_stats(
    spark: SparkSession, folders: Mapping[str, str], kind: StatsKind, label_offset: str = DEFAULT_LABEL_OFFSET, day_boundary: str = "utc"
) -> DataFrame:
    """What all replays since the last backfill added to the statistics: ``grain, stat_date, <dims>, <measure>``."""
    replayed = spark.createDataFrame([], VERDICT_SCHEMA)
    for version in _records(spark, folders):
        replayed = replayed.unionByName(_record(spark, folders, version))
    minutes = rollup.minute_counts(replayed.where(F.col("error_code").isNull()))
    return grain_stats(minutes, kind, [g for g in folders if g != "rejects"], label_offset, day_boundary)
