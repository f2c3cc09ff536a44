"""Column expressions that read and check the members of an access-log document.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.schema import LOG_FIELDS

# Every member is read as text: numbers and booleans keep their literal text, arrays and objects
# their compact JSON text, so that coercion can decide later what a value means.
DOCUMENT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in LOG_FIELDS])

# Strict JSON: no single quotes, comments, unquoted names, NaN/Infinity literals, leading zeros,
# stray backslash escapes or raw control characters. Anything else reads as null.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Canonical IPv4 dotted quad: four parts 0-255 without leading zeros, nothing before or after.
# `\z` rather than `$`, because `$` also matches before a trailing line end.
IPV4_PATTERN = r"^(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}\z"

# ISO-8601 event time with a mandatory offset: date, T, hh:mm, optional :ss and up to nine
# fraction digits, then Z or +hh, +hh:mm or +hh:mm:ss. Applied to upper-cased text so that a lower
# case t or z is accepted. The first and last two days of the years 0000 to 9999 are left out: at another
# offset they can fall in a year that bucket labels of twelve digits cannot hold.
ISO_TIME_PATTERN = r"^(?!0000-01-0[12]|9999-12-3[01])\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:\d\d(:\d\d)?)?)\z"
# hh:mm directly followed by the zone gets its missing seconds.
_MISSING_SECONDS = r"(T\d\d:\d\d)(?=[Z+-])"

# Decimal or exponent number text (ASCII digits only), optionally padded with white space.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# The same in parts: sign, digits before and after the point, exponent.
_DECIMAL_PARTS = r"^\s*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*\z"

# Stands behind a document to show that reading came to its end. Drawn anew by every process, so that no
# message can hold it.
_END_MARK = uuid.uuid4().hex


def parse_document(value: Column) -> Column:
    """Parse JSON text together with an end mark behind it; ``whole_document`` takes the result apart.

    Spark's reader stops after the first complete value. As the first element of an array whose last
    element is the mark, a document with anything behind it is told from a good one in a single parse.
    """
    marked = F.concat(F.lit("["), value, F.lit(f',{{"{LOG_FIELDS[0]}":"{_END_MARK}"}}]'))
    return F.from_json(marked, T.ArrayType(DOCUMENT_SCHEMA), STRICT_JSON_OPTIONS)


def whole_document(parsed: Column) -> Column:
    """The eight members as text, or null unless the text was one strict JSON object and nothing else."""
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[LOG_FIELDS[0]] == _END_MARK)
    return F.when(whole, F.get(parsed, F.lit(0)))


def whole_number(text: Column) -> Column:
    """Read loosely typed number text as a whole number.

    Integers give their value, decimals and exponents are truncated toward zero, ``true`` and
    ``false`` give 1 and 0, null stays null, and anything else (other text, arrays, objects, NaN,
    Infinity, empty text, values outside 64 bits) gives -1.
    """
    # The whole part is spelled out from the digits, so nothing is rounded. The magnitude is looked at
    # first: an exponent can ask for any number of digits, and one message must not stall a task.
    sign, before, after, exponent = (F.regexp_extract(text, _DECIMAL_PARTS, i) for i in (1, 2, 3, 4))
    places = F.length(before) + F.coalesce(exponent.try_cast(T.IntegerType()), F.lit(0))
    digits = F.rpad(F.substring(F.concat(before, after), F.lit(1), places), places, F.lit("0"))
    spelled = F.when(places < 1, F.lit(0).cast(T.LongType())).otherwise(F.concat(sign, digits).try_cast(T.LongType()))
    magnitude = F.abs(text.try_cast(T.DoubleType()))
    decimal = F.when(
        text.rlike(_DECIMAL_TEXT),
        F.when(magnitude < 0.5, F.lit(0).cast(T.LongType())).when(magnitude < 1e19, spelled),
    )
    return (
        F.when(text.isNull(), F.lit(None).cast(T.LongType()))
        .when(text == "true", F.lit(1).cast(T.LongType()))
        .when(text == "false", F.lit(0).cast(T.LongType()))
        .otherwise(F.coalesce(text.try_cast(T.LongType()), decimal, F.lit(-1).cast(T.LongType())))
    )


def is_ipv4(text: Column) -> Column:
    """True when the text is a canonical IPv4 dotted quad."""
    return text.rlike(IPV4_PATTERN)


def iso_event_time(text: Column) -> Column:
    """Parse ISO-8601 text with an offset into a timestamp, or null when it is not acceptable.

    Impossible dates and times (30 February, hour 24) give null. The session time zone plays no
    part because an offset is always present.
    """
    upper = F.upper(text)
    with_seconds = F.regexp_replace(upper, _MISSING_SECONDS, "$1:00")
    return F.when(upper.rlike(ISO_TIME_PATTERN), with_seconds.try_cast(T.TimestampType()))


def epoch_seconds(ts: Column) -> Column:
    """Whole Unix seconds of a timestamp, rounded down."""
    return F.unix_seconds(ts)
