"""Sinks: versioned table publication (Parquet or Avro) and keyed statistics messages."""

from logrollup.sinks.publish import AVRO_FORMAT, current_paths, new_version, read_current, write_version
from logrollup.sinks.records import bytes_records, httpcode_records, reject_records

__all__ = [
    "AVRO_FORMAT",
    "bytes_records",
    "current_paths",
    "httpcode_records",
    "new_version",
    "read_current",
    "reject_records",
    "write_version",
]
