"""Message keys of published statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stats_key(stat_date: Column, hostname: Column, *dims: Column) -> Column:
    """``<stat_date>_<hostname>[_<dim>...]``; host names are not escaped.

    Consumers must treat the key as opaque: a host name may itself contain underscores.
    """
    return F.concat_ws("_", stat_date, hostname, *[d.cast("string") for d in dims])
