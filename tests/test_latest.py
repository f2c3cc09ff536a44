"""Latest value per key against a brute-force winner, including keys that span partitions."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logrollup.operators import latest

T0 = datetime.datetime(2025, 3, 3, tzinfo=datetime.timezone.utc)

updates = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", "k3"]),  # key
        st.integers(0, 2),  # partition
        st.integers(0, 6),  # offset
        st.integers(0, 4),  # msg_time in seconds (ties on purpose, not following offsets)
        st.integers(0, 100),  # value
    ),
    min_size=1,
    max_size=25,
)


def brute_force(rows):
    by_id = {}
    for key, p, o, t, v in rows:
        by_id[(p, o)] = (key, p, o, t, v)  # a message id keeps one payload
    out = {}
    for key in {r[0] for r in by_id.values()}:
        latest = {}
        for r in sorted((r for r in by_id.values() if r[0] == key), key=lambda r: r[2]):
            latest[r[1]] = r  # the highest offset of each partition, whatever its time
        win = max(latest.values(), key=lambda r: (r[3], r[1]))
        out[key] = (win[4], win[3])
    return out


def frame(spark, rows):
    by_id = {}
    for key, p, o, t, v in rows:
        by_id.setdefault((p, o), (key, p, o, t, v))
    data = []
    for key, p, o, t, v in by_id.values():
        data += [(key, p, o, T0 + datetime.timedelta(seconds=t), v)] * (1 + o % 2)  # some copies
    return spark.createDataFrame(data, "k string, msg_partition int, msg_offset long, msg_time timestamp, count long")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=updates)
def test_latest_matches_brute_force(spark, rows):
    rows = list({(p, o): (k, p, o, t, v) for k, p, o, t, v in rows}.values())
    expected = brute_force(rows)
    df = frame(spark, rows)
    got = {
        r.k: (r["count"], int((r.msg_time.replace(tzinfo=datetime.timezone.utc) - T0).total_seconds()))
        for r in latest.latest_per_key(df, ["k"], ["count"]).collect()
    }
    assert got == expected


def test_outdated_message_of_a_partition_never_wins(spark):
    # the newest time belongs to a message that its own partition has replaced since
    df = frame(spark, [("k", 0, 1, 4, 111), ("k", 0, 2, 1, 222), ("k", 1, 1, 2, 333)])
    assert [r["count"] for r in latest.latest_per_key(df, ["k"], ["count"]).collect()] == [333]


def test_batch_form_has_no_sort_aggregate(spark):
    df = frame(spark, [("k", 0, 1, 1, 5), ("k", 1, 2, 1, 6)])
    plan = latest.latest_per_key(df, ["k"], ["count"])._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan
