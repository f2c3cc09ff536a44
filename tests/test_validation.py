"""Validation rules, their order, and the split into valid and rejected messages."""

from __future__ import annotations

import json

import pytest

from logrollup.operators import validate
from logrollup.schema import LOG_MESSAGES_SCHEMA

# A made-up, well-formed request for the tests; each case below changes it.
BASE = {
    "ip": "192.0.2.1",
    "timestamp": "2024-12-30T06:19:01Z",
    "method": "GET",
    "path": "/",
    "status": 200,
    "bytes": 100,
    "user_agent": "curl/8",
    "host": "a.example.com",
}
ABSENT = object()


def message(**changes):
    doc = dict(BASE)
    for k, v in changes.items():
        if v is ABSENT:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


CASES = [
    # (value, expected code, expected field)
    (message(), None, None),
    (message(extra="x"), None, None),
    (message(path=""), None, None),
    (message(host=""), None, None),
    (message(ip=ABSENT), "JSON_E_0001", "ip"),
    (message(bytes=None), "JSON_E_0001", "bytes"),
    (message(method=ABSENT, bytes=ABSENT), "JSON_E_0001", "bytes"),
    (message(user_agent=None), "JSON_E_0001", "user_agent"),
    (message(ip="0.0.0.0"), None, None),
    (message(ip="255.255.255.255"), None, None),
    (message(ip="10.0.0.256"), "JSON_E_0002", "ip"),
    (message(ip="10.0.0.01"), "JSON_E_0002", "ip"),
    (message(ip="127.1"), "JSON_E_0002", "ip"),
    (message(ip="::1"), "JSON_E_0002", "ip"),
    (message(ip="localhost"), "JSON_E_0002", "ip"),
    (message(ip=""), "JSON_E_0002", "ip"),
    (message(ip="1.2.3.4\n"), "JSON_E_0002", "ip"),
    (message(status=0), None, None),
    (message(status=999), None, None),
    (message(status="404"), None, None),
    (message(status=1000), "JSON_E_0002", "status"),
    (message(status=-1), "JSON_E_0002", "status"),
    (message(status="abc"), "JSON_E_0002", "status"),
    (message(status=200.9), None, None),
    (message(bytes=0), None, None),
    (message(bytes=2147483647), None, None),
    (message(bytes="12.7"), None, None),
    (message(bytes=True), None, None),
    (message(bytes=2147483648), "JSON_E_0002", "bytes"),
    (message(bytes="-"), "JSON_E_0002", "bytes"),
    (message(bytes=[1]), "JSON_E_0002", "bytes"),
    (message(status=1000, bytes=-1), "JSON_E_0002", "status"),
    (message(ip="localhost", status=1000), "JSON_E_0002", "ip"),
    (message(host=ABSENT), "JSON_E_0001", "host"),
    (message(host=None), "JSON_E_0001", "host"),
    (message(host={"name": "x"}), None, None),
    (message(timestamp="2024-12-30T15:19:01+09:00"), None, None),
    (message(timestamp="2024-12-30T06:19Z"), None, None),
    (message(timestamp="2024-12-30T06:19:01"), "JSON_E_0002", "timestamp"),
    (message(timestamp="2024-12-30T15:19:01+0900"), "JSON_E_0002", "timestamp"),
    (message(timestamp="2024-02-30T00:00:00Z"), "JSON_E_0002", "timestamp"),
    (message(timestamp="30/Dec/2024:06:19:01 +0000"), "JSON_E_0002", "timestamp"),
    (message(host=ABSENT, timestamp="x"), "JSON_E_0001", "host"),
    ('{"ip":', "MALFORMED_JSON", None),
    (None, "MALFORMED_JSON", None),
    ("", "MALFORMED_JSON", None),
    ("[1]", "MALFORMED_JSON", None),
    ("7", "MALFORMED_JSON", None),
    ('"GET / HTTP/1.1"', "MALFORMED_JSON", None),
    ("{'ip': 'x'}", "MALFORMED_JSON", None),
    ('{"status": NaN}', "MALFORMED_JSON", None),
    (" " + message() + " ", None, None),
    (message() + "\n", None, None),
    (message() + " trailing", "MALFORMED_JSON", None),
    (message().replace('"ip"', '"IP"'), "JSON_E_0001", "ip"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(1, i, None, None, v) for i, (v, _, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, LOG_MESSAGES_SCHEMA)
    out = validate.validated(raw).select("msg_offset", "error_code", "error_field", "error_value", "status_num", "bytes_num", "host")
    return {r.msg_offset: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule(verdicts, i):
    value, code, field = CASES[i]
    got = verdicts[i]
    assert (got.error_code, got.error_field) == (code, field), value


def test_coerced_values_of_valid_cases(verdicts):
    idx = {v: i for i, (v, _, _) in enumerate(CASES)}
    assert verdicts[idx[message(status=200.9)]].status_num == 200
    assert verdicts[idx[message(bytes="12.7")]].bytes_num == 12
    assert verdicts[idx[message(bytes=True)]].bytes_num == 1
    assert verdicts[idx[message(host={"name": "x"})]].host == '{"name":"x"}'


def test_bad_value_is_reported(verdicts):
    idx = {v: i for i, (v, _, _) in enumerate(CASES)}
    assert verdicts[idx[message(ip="10.0.0.256")]].error_value == "10.0.0.256"
    assert verdicts[idx[message(status="abc")]].error_value == "abc"


def test_split_is_exact_and_copies_collapse(spark):
    # two copies of message 0, one distinct message with an identical payload, one reject
    rows = [(0, 0, None, "k", message()), (0, 0, None, "k", message()), (0, 1, None, "k", message()), (0, 2, None, None, "7")]
    raw = spark.createDataFrame(rows, LOG_MESSAGES_SCHEMA)
    valid = validate.valid_logs(raw)
    rejected = validate.rejected_logs(raw)
    assert valid.count() == 2
    assert rejected.collect()[0].asDict() | {"msg_time": None} == {
        "msg_partition": 0, "msg_offset": 2, "msg_time": None, "msg_key": None, "value": "7",
        "error_code": "MALFORMED_JSON", "error_field": None, "error_value": None,
    }
    assert valid.join(rejected, ["msg_partition", "msg_offset"]).count() == 0


def test_members_keep_text_unchanged(spark):
    # made-up payload with odd but valid text: spaces, case, unicode escapes, nested values
    value = '{"ip":"1.2.3.4","host":" WWW.A.EXAMPLE. ","path":"/caf\\u00e9 x","status":"404","bytes":1e3,"method":"get","timestamp":"t","user_agent":[1, {"a": 2}]}'
    raw = spark.createDataFrame([(0, 0, None, None, value)], LOG_MESSAGES_SCHEMA)
    row = validate.decode(raw).first()
    assert row.host == " WWW.A.EXAMPLE. "
    assert row.path == "/café x"
    assert row.status == "404"
    assert float(row.bytes) == 1000.0
    assert row.user_agent == '[1,{"a":2}]'
    assert row.malformed is False


@pytest.mark.parametrize(
    ("behind", "malformed"),
    [("", False), (" \n", False), (message(), True), ("\n" + message(), True), (" xx }", True), ("]", True), ("] junk }", True), (",", True)],
)
def test_nothing_may_follow_the_document(spark, behind, malformed):
    """Made-up messages with something behind a good document, such as joined records."""
    rows = [(0, 0, None, None, message() + behind)]
    decoded = validate.decode(spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp, msg_key string, value string"))
    found = decoded.first()
    assert found.malformed is malformed
    assert found.host == (None if malformed else BASE["host"])


@pytest.mark.parametrize("value", [None, "", "null", "3", "[]", "[" + message() + "]", "{'ip':'1'}", '{"ip":', '"x"'])
def test_other_json_is_malformed(spark, value):
    schema = "msg_partition int, msg_offset long, msg_time timestamp, msg_key string, value string"
    assert validate.decode(spark.createDataFrame([(0, 0, None, None, value)], schema)).first().malformed
