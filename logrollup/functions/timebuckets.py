"""Time buckets and their twelve-digit labels.

Buckets are computed on whole epoch seconds (a BIGINT), so grouping stays numeric; the label
``yyyyMMddHHmm`` is rendered only for output rows. Rendering goes through a TIMESTAMP_NTZ and a
fixed offset in seconds, so the session time zone and daylight saving never matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LABEL_OFFSET = "+09:00"


def offset_seconds(offset: str) -> int:
    """'+09:00' -> 32400; accepts Z/UTC, +h, +hh, +h:mm, +hh:mm and +hhmm (or with -)."""
    text = offset.strip().upper()
    if text in ("Z", "UTC"):
        return 0
    match = re.fullmatch(r"([+-])(\d{1,2})(?::?(\d{2}))?", text)
    if not match or int(match.group(2)) > 18 or int(match.group(3) or 0) > 59:
        raise ValueError(f"not a UTC offset: {offset!r}")
    sign = -1 if match.group(1) == "-" else 1
    return sign * (int(match.group(2)) * 3600 + int(match.group(3) or 0) * 60)


@dataclass(frozen=True)
class Grain:
    """A tumbling bucket: its length, where buckets start, and the offset its label is shown at.

    ``align`` shifts bucket starts (0 is epoch-aligned); ``render`` is the offset in seconds at
    which the bucket start is written as yyyyMMddHHmm.
    """

    name: str
    seconds: int
    align: int
    render: int

    def start(self, epoch: Column) -> Column:
        """Start of the bucket holding ``epoch`` (whole seconds), as epoch seconds."""
        if self.align == 0:
            return epoch - F.pmod(epoch, F.lit(self.seconds))
        return epoch - F.pmod(epoch + F.lit(self.align), F.lit(self.seconds))

    def label(self, start: Column) -> Column:
        """The twelve-digit label of a bucket start."""
        return render_label(start, self.render)


def grains(label_offset: str = DEFAULT_LABEL_OFFSET, day_boundary: str = "utc") -> dict[str, Grain]:
    """The grains by name for a label offset.

    Minute, five-minute and hour buckets are epoch-aligned and labelled at the offset. The ``1d``
    grain follows ``day_boundary``: ``"utc"`` labels the UTC calendar date followed by 0000 (the
    published day, which turns at 09:00 local time for +09:00), ``"local"`` starts days at local
    midnight. ``1d_local`` is always the local-midnight day.
    """
    off = offset_seconds(label_offset)
    utc_day = Grain("1d", 86400, 0, 0)
    local_day = Grain("1d", 86400, off, off)
    if day_boundary not in ("utc", "local"):
        raise ValueError(f"day_boundary must be 'utc' or 'local', not {day_boundary!r}")
    return {
        "1m": Grain("1m", 60, 0, off),
        "5m": Grain("5m", 300, 0, off),
        "1h": Grain("1h", 3600, 0, off),
        "1d": utc_day if day_boundary == "utc" else local_day,
        "1d_local": Grain("1d_local", 86400, off, off),
    }


def render_label(epoch: Column, offset: int | Column) -> Column:
    """Render epoch seconds at a fixed offset (seconds) as yyyyMMddHHmm."""
    shift = F.lit(offset) if isinstance(offset, int) else offset
    ntz = F.timestamp_add("SECOND", epoch + shift, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()))
    # 'yyyy-MM-dd HH:mm:ss' -> 'yyyyMMddHHmm'
    return F.translate(F.substring(ntz.cast(T.StringType()), 1, 16), "- :", "")


def label_epoch(label: Column, label_offset: str = DEFAULT_LABEL_OFFSET) -> Column:
    """Read a twelve-digit yyyyMMddHHmm label at a fixed offset back into epoch seconds.

    Null when the text is not exactly twelve ASCII digits or names no real date and time.
    """
    off = offset_seconds(label_offset)
    # Read the digits as a UTC wall clock, then undo the label offset.
    wall = F.try_to_timestamp(F.concat(label, F.lit("+00:00")), F.lit("yyyyMMddHHmmXXX"))
    return F.when(label.rlike(r"^\d{12}\z"), F.unix_seconds(wall) - F.lit(off))
