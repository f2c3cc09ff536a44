"""Column functions: time parsing, buckets and labels, number coercion, addresses, Avro encoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logrollup.functions import grains, is_ipv4, iso_event_time, label_epoch, whole_number
from logrollup.functions.avro_binary import avro_string, encode_record, registry_frame, varint_long
from logrollup.functions.timebuckets import offset_seconds


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


# ISO-8601 and twelve-digit label golden vectors: (input, epoch seconds).
ISO_GOLDEN = [
    ("2024-12-30T06:19:01Z", 1735539541),
    ("2024-12-31T00:00:00Z", 1735603200),
    ("2024-12-31T23:59:00Z", 1735689540),
]
LABEL_GOLDEN = [
    ("202412300619", 1735507140),
    ("202412310000", 1735570800),
    ("202412312359", 1735657140),
]


def test_iso_golden_values(spark):
    got = one_column(spark, [v for v, _ in ISO_GOLDEN], lambda c: F.unix_seconds(iso_event_time(c)))
    assert got == [e for _, e in ISO_GOLDEN]


def test_label_golden_values(spark):
    got = one_column(spark, [v for v, _ in LABEL_GOLDEN], lambda c: label_epoch(c))
    assert got == [e for _, e in LABEL_GOLDEN]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-12-30T15:19:01+09:00", 1735539541),
        ("2024-12-30T15:19:01+09", 1735539541),
        ("2024-12-30T15:19:01+09:00:00", 1735539541),
        ("2024-12-30t06:19:01z", 1735539541),
        ("2024-12-30T06:19:01.123456789Z", 1735539541),
        ("2024-12-30T06:19Z", 1735539540),
        ("2024-12-30T06:19:01.5-01:30", 1735544941),
        ("2024-12-30T06:19:01", None),
        ("2024-12-30T15:19:01+0900", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-12-30T24:00:00Z", None),
        ("30/Dec/2024:06:19:01 +0000", None),
        ("not-a-time", None),
        (" 2024-12-30T06:19:01Z", None),
        ("2024-12-30T06:19:01Z\n", None),
        ("", None),
    ],
)
def test_iso_event_time_cases(spark, text, expected):
    assert one_column(spark, [text], lambda c: F.unix_seconds(iso_event_time(c))) == [expected]


def test_event_time_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one_column(spark, ["2025-03-09T02:30:00Z", "2024-12-30T15:19:01+09:00"], lambda c: F.unix_seconds(iso_event_time(c)))
        labels = one_column(spark, [1741487400], lambda c: grains()["1m"].label(c), "long")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1741487400, 1735539541]
    assert labels == ["202503091130"]


# Bucket labels: timestamp -> 1m, 5m, 1h, 1d (UTC date), 1d_local.
BUCKETS = [
    ("2024-12-30T06:19:01Z", "202412301519", "202412301515", "202412301500", "202412300000", "202412300000"),
    ("2024-12-30T14:59:59Z", "202412302359", "202412302355", "202412302300", "202412300000", "202412300000"),
    ("2024-12-30T15:00:00Z", "202412310000", "202412310000", "202412310000", "202412300000", "202412310000"),
    ("2024-12-30T23:59:59Z", "202412310859", "202412310855", "202412310800", "202412300000", "202412310000"),
    ("2024-12-31T00:00:00Z", "202412310900", "202412310900", "202412310900", "202412310000", "202412310000"),
    ("2024-12-31T23:59:00Z", "202501010859", "202501010855", "202501010800", "202412310000", "202501010000"),
]


@pytest.mark.parametrize("row", BUCKETS)
def test_bucket_labels(spark, row):
    g = grains()
    e = F.unix_seconds(iso_event_time(F.col("c")))
    df = spark.createDataFrame([(row[0],)], "c string")
    got = df.select(*[g[n].label(g[n].start(e)) for n in ("1m", "5m", "1h", "1d", "1d_local")]).first()
    assert tuple(got) == row[1:]


def test_local_day_boundary_option(spark):
    g = grains(day_boundary="local")
    df = spark.createDataFrame([("2024-12-30T15:00:00Z",)], "c string")
    e = F.unix_seconds(iso_event_time(F.col("c")))
    assert df.select(g["1d"].label(g["1d"].start(e))).first()[0] == "202412310000"


def test_offset_parsing():
    assert offset_seconds("+09:00") == 32400
    assert offset_seconds("-05:30") == -19800
    assert offset_seconds("Z") == 0
    assert offset_seconds("+0900") == 32400
    assert offset_seconds("+5:30") == 19800
    assert offset_seconds("+9") == 32400
    for bad in ("09:00", "+25:00", "+09:75", "nine"):
        with pytest.raises(ValueError):
            offset_seconds(bad)


@pytest.mark.parametrize(
    "label,ok",
    [("202402300000", False), ("20241231000", False), ("2024123100001", False), ("abcd12310000", False), ("202412312359", True)],
)
def test_label_epoch_rejects_bad_labels(spark, label, ok):
    got = one_column(spark, [label], lambda c: label_epoch(c))[0]
    assert (got is not None) == ok


@pytest.mark.parametrize(
    "text,expected",
    [
        ("200", 200),
        ("404", 404),
        ("200.9", 200),
        ("12.7", 12),
        ("-12.7", -12),
        ("1e3", 1000),
        ("1000.0", 1000),
        ("-0.0", 0),
        ("0.9999999999999999999", 0),
        ("-12.99999999999999999999", -12),
        ("1.5e1", 15),
        ("true", 1),
        ("false", 0),
        ("TRUE", -1),
        ("-", -1),
        ("abc", -1),
        ("NaN", -1),
        ("Infinity", -1),
        ("", -1),
        ("[1]", -1),
        ('{"a":1}', -1),
        ("99999999999999999999", -1),
        ("9223372036854775807", 9223372036854775807),
        ("2147483648", 2147483648),
        (None, None),
    ],
)
def test_whole_number(spark, text, expected):
    assert one_column(spark, [text], whole_number) == [expected]


@pytest.mark.parametrize(
    "ip,ok",
    [
        ("192.0.2.1", True),
        ("0.0.0.0", True),
        ("255.255.255.255", True),
        ("10.0.0.256", False),
        ("10.0.0.01", False),
        ("127.1", False),
        ("::1", False),
        ("localhost", False),
        ("", False),
        ("1.2.3.4\n", False),
        (" 1.2.3.4", False),
        ("1.2.3.4:80", False),
    ],
)
def test_ipv4(spark, ip, ok):
    assert one_column(spark, [ip], is_ipv4) == [ok]


def py_varint(n: int) -> bytes:
    """Avro long encoding written out in plain Python."""
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


@pytest.mark.parametrize("n", [0, 1, -1, 63, 64, -64, -65, 200, 300, 2**31 - 1, -(2**31), 2**62, 2**63 - 1, -(2**63)])
def test_varint_matches_plain_python_encoding(spark, n):
    got = one_column(spark, [n], varint_long, "long")[0]
    assert bytes(got) == py_varint(n)


def test_avro_record_round_trip(spark):
    df = spark.createDataFrame([("202412301515", "a_b.example", 200, 7)], "s string, h string, c int, n long")
    body = encode_record([(F.col("s"), "string"), (F.col("h"), "string"), (F.col("c"), "int"), (F.col("n"), "long")])
    value = bytes(df.select(registry_frame(1, body)).first()[0])
    assert value[:5] == b"\x00\x00\x00\x00\x01"
    expected = b"".join(
        [py_varint(12), b"202412301515", py_varint(11), b"a_b.example", py_varint(200), py_varint(7)]
    )
    assert value[5:] == expected


def test_avro_string_counts_utf8_bytes(spark):
    got = bytes(one_column(spark, ["é"], avro_string)[0])
    assert got == py_varint(2) + "é".encode()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1e-99999999", 0),
        ("1e99999999", -1),
        ("0e99999999", 0),
        ("0.0000000000000000002e21", 200),
        ("9.99999999999999999999e-1", 0),
        ("-1.99999999999999999999e0", -1),
        ("12.99999999999999999999999", 12),
        ("9223372036854775807.9", 9223372036854775807),
        ("9223372036854775808.0", -1),
        ("123456789e-3", 123456),
        ("+.5e1", 5),
        ("5.e2", 500),
    ],
)
def test_whole_number_is_exact_for_any_exponent(spark, text, expected):
    assert one_column(spark, [text], whole_number) == [expected]


@pytest.mark.parametrize(
    ("text", "good"),
    [("9999-12-29T23:59:59-18:00", True), ("9999-12-30T00:00:00Z", False), ("9999-12-31T23:59:59Z", False),
     ("0000-01-01T00:00:00Z", False), ("0000-01-03T00:00:00+18:00", True)],
)
def test_accepted_times_have_labels_of_twelve_digits_at_every_offset(spark, text, good):
    for offset in ("-18:00", "+00:00", "+18:00"):
        minute = grains(offset)["1m"]
        label = one_column(spark, [text], lambda c, m=minute: m.label(m.start(F.unix_seconds(iso_event_time(c)))))[0]
        assert (label is not None) == good and (not good or (len(label) == 12 and label.isdigit()))
