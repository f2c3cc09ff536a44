"""Write small landed topic tables as one Parquet file per arrival, for stream tests."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

LOG_SCHEMA = pa.schema(
    [
        ("msg_partition", pa.int32()),
        ("msg_offset", pa.int64()),
        ("msg_time", pa.timestamp("us", tz="UTC")),
        ("msg_key", pa.string()),
        ("value", pa.string()),
    ]
)
CODE_DELTA_SCHEMA = pa.schema(
    [
        ("msg_partition", pa.int32()),
        ("msg_offset", pa.int64()),
        ("msg_time", pa.timestamp("us", tz="UTC")),
        ("msg_key", pa.string()),
        ("stat_date", pa.string()),
        ("hostname", pa.string()),
        ("httpcode", pa.int32()),
        ("count", pa.int64()),
    ]
)
UPDATE_SCHEMA = pa.schema(
    [
        ("msg_partition", pa.int32()),
        ("msg_offset", pa.int64()),
        ("msg_time", pa.timestamp("us", tz="UTC")),
        ("topic", pa.string()),
        ("msg_key", pa.string()),
        ("stat_date", pa.string()),
        ("hostname", pa.string()),
        ("httpcode", pa.int32()),
        ("count", pa.int64()),
    ]
)

T0 = datetime.datetime(2025, 1, 6, tzinfo=datetime.timezone.utc)


def request(ts: str, size: int, host: str = "h.example", status: int = 200) -> str:
    """A made-up access-log request for tests."""
    return json.dumps(
        {"ip": "192.0.2.1", "timestamp": ts, "method": "GET", "path": "/", "status": status, "bytes": size,
         "user_agent": "test", "host": host}
    )


def land(tables_dir: str, table: str, seq: int, rows: list[dict], schema: pa.Schema) -> str:
    """Write one arrival as ``<tables_dir>/<table>.parquet/part-<seq>.parquet`` with a later mtime."""
    folder = os.path.join(tables_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{seq:05d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = 1_700_000_000 + seq * 10
    os.utime(path, (stamp, stamp))
    return path


def log_row(partition: int, offset: int, value: str | None, key: str | None = "k") -> dict:
    return {"msg_partition": partition, "msg_offset": offset, "msg_time": T0 + datetime.timedelta(seconds=offset),
            "msg_key": key, "value": value}
