"""Invariants over generated messages (copies, late and malformed rows included)."""

from __future__ import annotations

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logrollup.functions import grains
from logrollup.operators import rollup, validate
from logrollup.plans import jobs
from logrollup.schema import LOG_MESSAGES_SCHEMA

HOSTS = ["a.example", "A.EXAMPLE", " a.example", "b_x.example", ""]
# Made-up request payloads; some deliberately broken.
payload = st.one_of(
    st.builds(
        lambda host, minute, sec, status, size: json.dumps(
            {"ip": "192.0.2.7", "timestamp": f"2025-03-0{3 + minute // 1440}T{(minute // 60) % 24:02d}:{minute % 60:02d}:{sec:02d}Z",
             "method": "GET", "path": "/", "status": status, "bytes": size, "user_agent": "t", "host": host}
        ),
        st.sampled_from(HOSTS),
        st.integers(0, 3 * 1440 - 1),
        st.integers(0, 59),
        st.sampled_from([200, 404, 500, "301", 200.9, 1000]),
        st.sampled_from([0, 1, 512, "12.7", True, -1]),
    ),
    st.sampled_from([None, "", "[1]", '{"ip":', '{"ip":"1.2.3.4"}']),
)
messages = st.lists(st.tuples(st.integers(0, 2), payload, st.integers(1, 3)), min_size=1, max_size=40)


def build(spark, msgs, seed):
    rows = []
    for offset, (partition, value, copies) in enumerate(msgs):
        rows += [(partition, offset, None, None, value)] * copies
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, LOG_MESSAGES_SCHEMA)


def bag(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(msgs=messages, seed=st.integers(0, 1000))
def test_laws(spark, msgs, seed):
    raw = build(spark, msgs, seed)
    valid = validate.valid_logs(raw)
    rejected = validate.rejected_logs(raw)
    n_valid, n_rejected = valid.count(), rejected.count()
    assert n_valid + n_rejected == len(msgs)

    requests = validate.valid_requests(raw)
    g = grains()
    minutes = rollup.minute_counts(requests)
    cascade = jobs.grain_stats(minutes, jobs.HTTPCODE, ("5m", "1h", "1d"))
    for name in ("1m", "5m", "1h", "1d", "1d_local"):
        direct = rollup.request_counts(requests, g[name])
        assert (direct.agg(F.sum("count")).first()[0] or 0) == n_valid
        if name in ("5m", "1h", "1d"):
            assert bag(direct) == bag(cascade.where(F.col("grain") == name).drop("grain"))

    # input order and partitioning do not matter
    shuffled = build(spark, msgs, seed + 1).repartition(3)
    assert bag(rollup.bytes_served(validate.valid_requests(shuffled), g["1h"])) == bag(rollup.bytes_served(requests, g["1h"]))
