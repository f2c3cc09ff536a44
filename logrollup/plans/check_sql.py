"""DuckDB SQL that states what each query returns, over the landed tables registered as views.

These statements are an independent second implementation used by the tests: they decode JSON with
DuckDB's own parser and apply the same rules with DuckDB functions. Each constant is one complete
statement named for what it computes. Times are returned as UTC wall-clock TIMESTAMPs.
"""

from __future__ import annotations

# Canonical IPv4 dotted quad, ISO-8601 event time with offset (hours 00-23, minutes and seconds
# 00-59), integer text and decimal/exponent text. RE2 syntax; used with regexp_full_match.
_IPV4 = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}"
_ISO = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d\d(:\d\d(:\d\d)?)?)"
_INT = r"\s*[+-]?\d+\s*"
_DEC = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _num(t: str) -> str:
    return (
        f"CASE WHEN {t} IS NULL THEN NULL WHEN {t} = 'true' THEN 1 WHEN {t} = 'false' THEN 0 "
        f"WHEN regexp_full_match({t}, '{_INT}') THEN coalesce(TRY_CAST(trim({t}) AS BIGINT), -1) "
        f"WHEN regexp_full_match({t}, '{_DEC}') "
        f"THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(trim({t}), '(\\.\\d{{18}})\\d+', '\\1') AS DECIMAL(38,18))) AS BIGINT), -1) "
        f"ELSE -1 END"
    )


def _label(e: str, offset: int = 32400) -> str:
    return f"strftime(make_timestamp(CAST(({e} + {offset}) AS BIGINT) * 1000000), '%Y%m%d%H%M')"


def _day_label(e: str) -> str:
    return f"strftime(make_timestamp(CAST({e} AS BIGINT) * 1000000), '%Y%m%d') || '0000'"


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


# One row per message with the eight members as text and the verdict.
_VERDICT_CTES = f"""
msg AS (
  SELECT DISTINCT msg_partition, msg_offset, {_utc('msg_time')} AS msg_time, msg_key, value
  FROM log_messages
),
parsed AS (
  SELECT *,
    CASE WHEN value IS NULL THEN true WHEN NOT json_valid(value) THEN true
         ELSE json_type(value) <> 'OBJECT' END AS malformed
  FROM msg
),
members AS (
  SELECT msg_partition, msg_offset, msg_time, msg_key, value, malformed,
    CASE WHEN NOT malformed THEN value->>'$.ip' END AS ip,
    CASE WHEN NOT malformed THEN value->>'$.timestamp' END AS "timestamp",
    CASE WHEN NOT malformed THEN value->>'$.method' END AS method,
    CASE WHEN NOT malformed THEN value->>'$.path' END AS path,
    CASE WHEN NOT malformed THEN value->>'$.status' END AS status,
    CASE WHEN NOT malformed THEN value->>'$.bytes' END AS bytes,
    CASE WHEN NOT malformed THEN value->>'$.user_agent' END AS user_agent,
    CASE WHEN NOT malformed THEN value->>'$.host' END AS host
  FROM parsed
),
checked AS (
  SELECT *,
    {_num('status')} AS status_num,
    {_num('bytes')} AS bytes_num,
    CASE WHEN regexp_full_match(upper("timestamp"), '{_ISO}') AND NOT regexp_matches("timestamp", '^(0000-01-0[12]|9999-12-3[01])')
         THEN CAST(floor(epoch_us(TRY_CAST(regexp_replace(upper("timestamp"), '(T\\d\\d:\\d\\d)([Z+-])', '\\1:00\\2')
                                          AS TIMESTAMPTZ)) / 1000000.0) AS BIGINT)
    END AS e,
    CASE WHEN ip IS NULL THEN 'ip' WHEN bytes IS NULL THEN 'bytes' WHEN method IS NULL THEN 'method'
         WHEN path IS NULL THEN 'path' WHEN status IS NULL THEN 'status'
         WHEN "timestamp" IS NULL THEN 'timestamp' WHEN user_agent IS NULL THEN 'user_agent' END AS missing
  FROM members
),
verdict AS (
  SELECT *,
    CASE WHEN malformed THEN 'MALFORMED_JSON'
         WHEN missing IS NOT NULL THEN 'JSON_E_0001'
         WHEN NOT regexp_full_match(ip, '{_IPV4}') THEN 'JSON_E_0002'
         WHEN status_num NOT BETWEEN 0 AND 999 THEN 'JSON_E_0002'
         WHEN bytes_num NOT BETWEEN 0 AND 2147483647 THEN 'JSON_E_0002'
         WHEN host IS NULL THEN 'JSON_E_0001'
         WHEN e IS NULL THEN 'JSON_E_0002' END AS error_code,
    CASE WHEN malformed THEN NULL
         WHEN missing IS NOT NULL THEN missing
         WHEN NOT regexp_full_match(ip, '{_IPV4}') THEN 'ip'
         WHEN status_num NOT BETWEEN 0 AND 999 THEN 'status'
         WHEN bytes_num NOT BETWEEN 0 AND 2147483647 THEN 'bytes'
         WHEN host IS NULL THEN 'host'
         WHEN e IS NULL THEN 'timestamp' END AS error_field,
    CASE WHEN malformed THEN NULL
         WHEN missing IS NOT NULL THEN NULL
         WHEN NOT regexp_full_match(ip, '{_IPV4}') THEN ip
         WHEN status_num NOT BETWEEN 0 AND 999 THEN status
         WHEN bytes_num NOT BETWEEN 0 AND 2147483647 THEN bytes
         WHEN host IS NULL THEN NULL
         WHEN e IS NULL THEN "timestamp" END AS error_value
  FROM checked
),
valid AS (
  SELECT msg_partition, msg_offset, msg_time, ip, make_timestamp(e * 1000000) AS event_time, e,
         method, path, CAST(status_num AS INTEGER) AS status, bytes_num AS bytes, user_agent, host
  FROM verdict WHERE error_code IS NULL
)"""


def _with(body: str) -> str:
    return f"WITH {_VERDICT_CTES}\n{body}"


DECODED_MESSAGES_SQL = _with(
    """SELECT msg_partition, msg_offset, msg_time, msg_key, malformed, ip, "timestamp", method, path,
       status, bytes, user_agent, host FROM members"""
)

COERCED_FIELDS_SQL = _with(
    "SELECT msg_partition, msg_offset, status_num, bytes_num FROM checked WHERE NOT malformed"
)

MISSING_FIELDS_SQL = _with(
    """SELECT msg_partition, msg_offset, 'JSON_E_0001' AS error_code, missing AS missing_field
FROM checked WHERE NOT malformed AND missing IS NOT NULL"""
)

IPV4_MESSAGES_SQL = _with(
    f"SELECT msg_partition, msg_offset, ip FROM members WHERE NOT malformed AND regexp_full_match(ip, '{_IPV4}')"
)

STATUS_IN_RANGE_SQL = _with(
    """SELECT msg_partition, msg_offset, CAST(status_num AS INTEGER) AS status
FROM checked WHERE NOT malformed AND status_num BETWEEN 0 AND 999"""
)

BYTES_IN_RANGE_SQL = _with(
    """SELECT msg_partition, msg_offset, bytes_num AS bytes
FROM checked WHERE NOT malformed AND bytes_num BETWEEN 0 AND 2147483647"""
)

EVENT_TIMES_SQL = _with(
    """SELECT msg_partition, msg_offset, "timestamp", e AS epoch_seconds, make_timestamp(e * 1000000) AS event_time
FROM checked WHERE NOT malformed AND "timestamp" IS NOT NULL"""
)

VERDICTS_SQL = _with("SELECT msg_partition, msg_offset, error_code, error_field FROM verdict")

VALID_LOGS_SQL = _with(
    """SELECT msg_partition, msg_offset, ip, event_time, method, path, status, bytes, user_agent, host
FROM valid"""
)

REJECTED_LOGS_SQL = _with(
    """SELECT msg_partition, msg_offset, msg_time, msg_key, value, error_code, error_field, error_value
FROM verdict WHERE error_code IS NOT NULL"""
)

REJECTS_BY_REASON_SQL = _with(
    """SELECT error_code, error_field, count(*) AS rejects
FROM verdict WHERE error_code IS NOT NULL GROUP BY error_code, error_field"""
)

TIME_LABELS_SQL = _with(
    f"""SELECT msg_partition, msg_offset, event_time,
  {_label('e - e % 60')} AS label_1m,
  {_label('e - e % 300')} AS label_5m,
  {_label('e - e % 3600')} AS label_1h,
  {_day_label('e - e % 86400')} AS label_1d,
  {_label('e - (e + 32400) % 86400')} AS label_1d_local
FROM valid"""
)

HTTPCODE_PROJECTION_SQL = _with(
    "SELECT msg_partition, msg_offset, event_time AS stat_time, host AS hostname, status AS httpcode FROM valid"
)

BYTES_PROJECTION_SQL = _with(
    "SELECT msg_partition, msg_offset, event_time AS stat_time, host AS hostname, bytes FROM valid"
)

# Bucket label of each grain, over epoch seconds e.
_GRAIN_LABEL = {
    "1m": _label("e - e % 60"),
    "5m": _label("e - e % 300"),
    "1h": _label("e - e % 3600"),
    "1d": _day_label("e - e % 86400"),
    "1d_local": _label("e - (e + 32400) % 86400"),
}


def _code_counts(grain: str) -> str:
    return _with(
        f"""SELECT {_GRAIN_LABEL[grain]} AS stat_date, host AS hostname, status AS httpcode, count(*) AS count
FROM valid GROUP BY ALL"""
    )


def _byte_sums(grain: str) -> str:
    return _with(
        f"""SELECT {_GRAIN_LABEL[grain]} AS stat_date, host AS hostname, CAST(sum(bytes) AS BIGINT) AS bytes
FROM valid GROUP BY ALL"""
    )


REQUESTS_PER_MINUTE_SQL = _code_counts("1m")
REQUESTS_PER_5_MINUTES_SQL = _code_counts("5m")
REQUESTS_PER_HOUR_SQL = _code_counts("1h")
REQUESTS_PER_DAY_SQL = _code_counts("1d")
REQUESTS_PER_LOCAL_DAY_SQL = _code_counts("1d_local")
BYTES_PER_MINUTE_SQL = _byte_sums("1m")
BYTES_PER_5_MINUTES_SQL = _byte_sums("5m")
BYTES_PER_HOUR_SQL = _byte_sums("1h")
BYTES_PER_DAY_SQL = _byte_sums("1d")
BYTES_PER_LOCAL_DAY_SQL = _byte_sums("1d_local")

HOURLY_BY_HOST_AND_METHOD_SQL = _with(
    f"""SELECT {_GRAIN_LABEL['1h']} AS stat_date, host AS hostname, method, count(*) AS count,
  CAST(sum(bytes) AS BIGINT) AS bytes
FROM valid GROUP BY ALL"""
)

HOST_TRAFFIC_PER_HOUR_SQL = _with(
    f"""SELECT {_GRAIN_LABEL['1h']} AS stat_date, host AS hostname, count(*) AS requests,
  CAST(sum(bytes) AS BIGINT) AS bytes
FROM valid GROUP BY ALL"""
)

MINUTE_STATS_SQL = _with(
    f"""SELECT {_GRAIN_LABEL['1m']} AS stat_date, host AS hostname, status AS httpcode, count(*) AS count,
  CAST(sum(bytes) AS BIGINT) AS bytes
FROM valid GROUP BY ALL"""
)

_GRAIN_ROWS = ",\n".join(
    f"""g_{name} AS (
  SELECT '{name}' AS grain,
    (SELECT count(*) FROM (SELECT DISTINCT {label}, host, status FROM valid)) AS code_rows,
    (SELECT count(*) FROM (SELECT DISTINCT {label}, host FROM valid)) AS byte_rows,
    (SELECT count(*) FROM valid) AS requests,
    (SELECT CAST(sum(bytes) AS BIGINT) FROM valid) AS bytes
)"""
    for name, label in _GRAIN_LABEL.items()
)

GRAIN_TOTALS_SQL = (
    f"WITH {_VERDICT_CTES},\n{_GRAIN_ROWS}\n"
    + "\nUNION ALL\n".join(f"SELECT * FROM g_{name}" for name in _GRAIN_LABEL)
)

PUBLISHED_REQUEST_COUNTS_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{g}' AS grain, {_GRAIN_LABEL[g]} AS stat_date, host AS hostname, status AS httpcode,
  count(*) AS count FROM valid GROUP BY ALL"""
        for g in ("5m", "1h", "1d")
    )
)

PUBLISHED_BYTE_SUMS_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{g}' AS grain, {_GRAIN_LABEL[g]} AS stat_date, host AS hostname,
  CAST(sum(bytes) AS BIGINT) AS bytes FROM valid GROUP BY ALL"""
        for g in ("5m", "1h", "1d")
    )
)

HOURLY_REJECT_RATE_SQL = _with(
    """SELECT time_bucket(INTERVAL 1 HOUR, msg_time) AS hour_start, count(*) AS messages,
  count(*) FILTER (WHERE error_code IS NULL) AS valid,
  count(*) FILTER (WHERE error_code IS NOT NULL) AS rejected
FROM verdict GROUP BY ALL"""
)

VALID_PER_5_SECONDS_SQL = _with(
    """SELECT make_timestamp((epoch_us(msg_time) // 5000000) * 5000000) AS window_start,
  count(*) AS valid_count, count(*) // 5 AS per_second
FROM valid GROUP BY ALL"""
)

LATENESS_CLASSES_SQL = _with(
    """, late AS (SELECT epoch_us(msg_time) - e * 1000000 AS us FROM valid)
SELECT CASE WHEN us < 0 THEN 'early' WHEN us <= 10000000 THEN 'up_to_10s' WHEN us <= 300000000 THEN 'up_to_5m'
            WHEN us <= 3600000000 THEN 'up_to_1h' WHEN us <= 86400000000 THEN 'up_to_1d' ELSE 'over_1d' END
         AS lateness_class,
  count(*) AS messages, CAST(floor(max(us) / 1000000.0) AS BIGINT) AS max_lateness_s
FROM late GROUP BY ALL"""
)

REDELIVERED_SQL = """SELECT msg_partition, msg_offset, count(*) AS copies
FROM log_messages GROUP BY ALL HAVING count(*) > 1"""

# --- partial and published statistics --------------------------------------------------------

MERGED_CODE_DELTAS_SQL = """SELECT stat_date, hostname, httpcode, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT DISTINCT msg_partition, msg_offset, stat_date, hostname, httpcode, count FROM code_deltas)
GROUP BY ALL"""

MERGED_BYTE_DELTAS_SQL = """SELECT stat_date, hostname, CAST(sum(bytes) AS BIGINT) AS bytes
FROM (SELECT DISTINCT msg_partition, msg_offset, stat_date, hostname, bytes FROM byte_deltas)
GROUP BY ALL"""


def _label_time(col: str = "stat_date") -> str:
    """Epoch seconds of a twelve-digit label at +09:00, null when not a real time."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{12}}') "
        f"THEN CAST(epoch(try_strptime({col}, '%Y%m%d%H%M')) AS BIGINT) - 32400 END"
    )


def _relabelled(source: str, dims: str, measure: str, grains_: tuple[str, ...]) -> str:
    parts = []
    for g in grains_:
        parts.append(
            f"SELECT '{g}' AS grain, {_GRAIN_LABEL[g]} AS stat_date, {dims}, CAST(sum({measure}) AS BIGINT) AS {measure} "
            f"FROM t GROUP BY ALL"
        )
    return f"WITH t AS (SELECT {_label_time()} AS e, {dims}, {measure} FROM ({source}) WHERE {_label_time()} IS NOT NULL)\n" + (
        "\nUNION ALL\n".join(parts)
    )


CODE_DELTAS_PER_GRAIN_SQL = _relabelled(
    "SELECT DISTINCT msg_partition, msg_offset, stat_date, hostname, httpcode, count FROM code_deltas",
    "hostname, httpcode",
    "count",
    ("5m", "1h", "1d"),
)

BYTE_DELTAS_PER_GRAIN_SQL = _relabelled(
    "SELECT DISTINCT msg_partition, msg_offset, stat_date, hostname, bytes FROM byte_deltas",
    "hostname",
    "bytes",
    ("5m", "1h", "1d"),
)


def _latest(table: str, dims: str, measure: str) -> str:
    return f"""SELECT topic, {dims}, {measure}, {_utc('msg_time')} AS msg_time FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, {dims} ORDER BY msg_time DESC, msg_partition DESC) AS place
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, {dims}, msg_partition ORDER BY msg_offset DESC) AS age
        FROM {table})
  WHERE age = 1
) WHERE place = 1"""


LATEST_REQUEST_TOTALS_SQL = _latest("httpcode_updates", "stat_date, hostname, httpcode", "count")
LATEST_BYTE_TOTALS_SQL = _latest("bytes_updates", "stat_date, hostname", "bytes")

STAT_TIMES_SQL = f"""SELECT msg_partition, msg_offset, topic, stat_date,
  make_timestamp(({_label_time()}) * 1000000) AS stat_time
FROM (SELECT DISTINCT msg_partition, msg_offset, topic, stat_date FROM httpcode_updates)"""

HOURLY_DAILY_FROM_5M_REQUESTS_SQL = _relabelled(
    f"SELECT * FROM ({LATEST_REQUEST_TOTALS_SQL}) WHERE topic = 'T_JOB_5M_HTTPCODE'",
    "hostname, httpcode",
    "count",
    ("1h", "1d"),
)

HOURLY_DAILY_FROM_5M_BYTES_SQL = _relabelled(
    f"SELECT * FROM ({LATEST_BYTE_TOTALS_SQL}) WHERE topic = 'T_JOB_5M_BYTES'",
    "hostname",
    "bytes",
    ("1h", "1d"),
)

_TOPIC_GRAIN = """CASE topic WHEN 'T_JOB_5M_HTTPCODE' THEN '5m' WHEN 'T_JOB_1H_HTTPCODE' THEN '1h'
  WHEN 'T_JOB_1D_HTTPCODE' THEN '1d' END"""


def _disagreements(ours_sql: str, ours_name: str) -> str:
    return f"""WITH ours AS ({ours_sql}),
pub AS (SELECT {_TOPIC_GRAIN} AS grain, stat_date, hostname, httpcode, count
        FROM ({LATEST_REQUEST_TOTALS_SQL}) WHERE {_TOPIC_GRAIN} IS NOT NULL)
SELECT coalesce(o.grain, p.grain) AS grain, coalesce(o.stat_date, p.stat_date) AS stat_date,
  coalesce(o.hostname, p.hostname) AS hostname, coalesce(o.httpcode, p.httpcode) AS httpcode,
  o.count AS {ours_name}, p.count AS published
FROM ours o FULL OUTER JOIN pub p
  ON o.grain = p.grain AND o.stat_date = p.stat_date AND o.hostname = p.hostname AND o.httpcode = p.httpcode
WHERE o.count IS DISTINCT FROM p.count"""


DELTAS_VS_PUBLISHED_SQL = _disagreements(CODE_DELTAS_PER_GRAIN_SQL, "from_deltas")
LOGS_VS_PUBLISHED_SQL = _disagreements(PUBLISHED_REQUEST_COUNTS_SQL, "recomputed")

_PUBLISHED_LABELS = {g: _GRAIN_LABEL[g] for g in ("5m", "1h", "1d")}

BACKFILLED_AND_STREAMED_REQUESTS_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{grain}' AS grain, {label} AS stat_date, host AS hostname, status AS httpcode,
  count(*) FILTER (WHERE msg_time < TIMESTAMP '2025-03-10 04:32:00') AS backfilled,
  count(*) FILTER (WHERE msg_time >= TIMESTAMP '2025-03-10 04:32:00') AS streamed, count(*) AS count
FROM valid GROUP BY ALL"""
        for grain, label in _PUBLISHED_LABELS.items()
    )
)

REPLAYED_REQUESTS_SQL = _with(
    """, counted AS (
  SELECT e, host, status, 0 AS replayed FROM valid
  UNION ALL
  SELECT e, msg_key, CAST(status_num AS INTEGER), 1 FROM verdict
  WHERE error_code = 'JSON_E_0001' AND error_field = 'host' AND msg_key IS NOT NULL AND e IS NOT NULL
)
"""
    + "\nUNION ALL\n".join(
        f"""SELECT '{grain}' AS grain, {label} AS stat_date, host AS hostname, status AS httpcode,
  CAST(sum(replayed) AS BIGINT) AS added, count(*) AS count
FROM counted GROUP BY ALL HAVING sum(replayed) > 0"""
        for grain, label in _PUBLISHED_LABELS.items()
    )
)

RELAYED_BYTE_SUMS_SQL = f"SELECT '1m' AS grain, * FROM ({BYTES_PER_MINUTE_SQL}) UNION ALL SELECT * FROM ({PUBLISHED_BYTE_SUMS_SQL})"

HOURLY_HOST_ERROR_RATES_SQL = _with(
    f"""SELECT {_GRAIN_LABEL['1h']} AS stat_date, host AS hostname, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS DOUBLE) / count(*) AS error_share
FROM valid GROUP BY ALL"""
)

TOP_HOSTS_PER_DAY_SQL = _with(
    f""", per_host AS (
  SELECT {_GRAIN_LABEL['1d']} AS stat_date, host AS hostname, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
  FROM valid GROUP BY ALL
)
SELECT stat_date, rank, hostname, requests, bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY stat_date ORDER BY bytes DESC, requests DESC, hostname ASC) AS rank
  FROM per_host
) WHERE rank <= 10"""
)

DAILY_HOST_REJECT_RATES_SQL = _with(
    """SELECT CAST(msg_time AS DATE) AS arrival_date, host AS hostname, count(*) AS messages,
  count(*) FILTER (WHERE error_code IS NOT NULL) AS rejected,
  CAST(count(*) FILTER (WHERE error_code IS NOT NULL) AS DOUBLE) / count(*) AS reject_share
FROM verdict GROUP BY ALL"""
)

BILLED_BANDWIDTH_SQL = _with(
    """, buckets AS (
  SELECT host, date_trunc('month', make_timestamp((e - e % 300 + 32400) * 1000000)) AS month_start, sum(bytes) AS bytes
  FROM valid GROUP BY host, e - e % 300
), ranked AS (
  SELECT *, day(last_day(month_start)) * 288 AS samples,
    row_number() OVER (PARTITION BY host, month_start ORDER BY bytes DESC) AS place
  FROM buckets
)
SELECT strftime(month_start, '%Y%m') AS month, host AS hostname, CAST(samples AS BIGINT) AS samples,
  CAST(coalesce(max(bytes) FILTER (place = samples * 5 // 100 + 1), 0) AS BIGINT) AS billed_bytes,
  CAST(max(bytes) AS BIGINT) AS peak_bytes, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ranked GROUP BY month_start, host, samples"""
)

# A failing bucket opens an incident unless the bucket just before it failed too.
ERROR_INCIDENTS_SQL = _with(
    f""", failing AS (
  SELECT host, e - e % 300 AS b, count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS errors
  FROM valid GROUP BY host, e - e % 300
  HAVING count(*) FILTER (status BETWEEN 500 AND 599) * 10 >= count(*)
), opened AS (
  SELECT *, CASE WHEN lag(b) OVER (PARTITION BY host ORDER BY b) = b - 300 THEN 0 ELSE 1 END AS opens FROM failing
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY b) AS incident FROM opened
)
SELECT host AS hostname, {_label('min(b)')} AS first_bucket, {_label('max(b)')} AS last_bucket, count(*) AS buckets,
  CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(errors) AS BIGINT) AS errors
FROM numbered GROUP BY host, incident"""
)

VISITOR_SESSIONS_SQL = _with(
    """, opened AS (
  SELECT *, CASE WHEN e - lag(e) OVER visits < 1800 THEN 0 ELSE 1 END AS opens
  FROM valid WINDOW visits AS (PARTITION BY host, ip, user_agent ORDER BY e)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY host, ip, user_agent ORDER BY e) AS visit FROM opened
)
SELECT host AS hostname, ip, user_agent, min(event_time) AS session_start, max(event_time) AS session_end,
  count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY host, ip, user_agent, visit"""
)
