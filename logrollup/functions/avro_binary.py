"""Avro binary encoding of flat records, written and read with Spark expressions.

Statistics messages carry their value as one byte 0, a four-byte big-endian schema id and the
record in Avro binary encoding. The records are flat (string, int and long members), so the
encoding is a concatenation of zig-zag variable-length integers and length-prefixed UTF-8 text,
which built-in expressions can produce without an Avro library on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def zigzag(n: Column) -> Column:
    """Zig-zag mapping of a signed long onto an unsigned one (as a signed 64-bit bit pattern)."""
    n = n.cast(T.LongType())
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint_from_zigzag(z: Column) -> Column:
    """Little-endian groups of seven bits of a zig-zag value, high bit = more groups follow.

    A 64-bit value needs at most ten groups; groups above the highest set bit are left out (the
    first group is always written). ``z`` is best a plain column: it is referenced many times.
    """
    hex_parts = []
    for i in range(10):
        group = F.shiftrightunsigned(z, 7 * i).bitwiseAND(F.lit(127))
        # the tenth group is the last one (and a shift by 70 would wrap around to 6)
        more = F.lit(False) if i == 9 else (F.shiftrightunsigned(z, 7 * (i + 1)) != 0)
        byte = group + F.when(more, F.lit(128)).otherwise(F.lit(0))
        present = F.lit(True) if i == 0 else (F.shiftrightunsigned(z, 7 * i) != 0)
        hex_parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.unhex(F.concat(*hex_parts))


def varint_long(n: Column) -> Column:
    """Avro ``long``/``int``: zig-zag, then variable-length groups of seven bits."""
    return varint_from_zigzag(zigzag(n))


def avro_string(s: Column) -> Column:
    """Avro ``string``: byte length as a long, then the UTF-8 bytes."""
    utf8 = F.encode(s, "UTF-8")
    return F.concat(varint_long(F.octet_length(utf8)), utf8)


def registry_frame(schema_id: int, body: Column) -> Column:
    """Prefix an encoded record with the magic byte 0 and the schema id as four big-endian bytes."""
    if not 0 <= schema_id < 2**31:
        raise ValueError("schema id must fit in a non-negative 32-bit integer")
    header = bytes([0]) + schema_id.to_bytes(4, "big")
    return F.concat(F.lit(bytearray(header)), body)


def encode_record(members: list[tuple[Column, str]]) -> Column:
    """Encode a flat record given (column, avro type) pairs in schema order."""
    parts = []
    for col, kind in members:
        if kind == "string":
            parts.append(avro_string(col))
        elif kind in ("int", "long"):
            parts.append(varint_long(col))
        else:
            raise ValueError(f"unsupported Avro type {kind}")
    return F.concat(*parts)


def encode_records(df: DataFrame, members: list[tuple[str, str]], out: str = "record") -> DataFrame:
    """Add column ``out``: the Avro encoding of the named columns, in two steps.

    The zig-zag values and UTF-8 bytes are computed as columns first, so the (large) variable-length
    encoding refers to plain columns instead of repeating their expressions.
    """
    staged, parts = [], []
    for i, (name, kind) in enumerate(members):
        if kind == "string":
            utf8 = F.encode(F.col(name), "UTF-8")
            staged += [utf8.alias(f"_utf8_{i}"), zigzag(F.octet_length(utf8)).alias(f"_z_{i}")]
            parts += [varint_from_zigzag(F.col(f"_z_{i}")), F.col(f"_utf8_{i}")]
        elif kind in ("int", "long"):
            staged.append(zigzag(F.col(name)).alias(f"_z_{i}"))
            parts.append(varint_from_zigzag(F.col(f"_z_{i}")))
        else:
            raise ValueError(f"unsupported Avro type {kind}")
    helper = [c for i in range(len(members)) for c in (f"_utf8_{i}", f"_z_{i}")]
    with_parts = df.select("*", *staged)
    return with_parts.withColumn(out, F.concat(*parts)).drop(*[c for c in helper if c in with_parts.columns])


def _with_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a generator, which keeps the optimizer from copying them to where they are used."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _with_number(df: DataFrame, value: str, start: Column) -> DataFrame:
    """Add ``_number``, the variable-length number at a position (from 1) of binary data, and ``_next``, the position behind it.

    Its bytes but the last have their high bit set. Both are null when the data ends before the number does.
    """
    digits = F.regexp_extract(F.hex(F.substring(F.col(value), start, F.lit(10))), "^(?:[89A-F][0-9A-F])*[0-7][0-9A-F]", 0)
    df = _with_columns(df, _digits=F.nullif(digits, F.lit("")), _start=start)
    zigzagged = F.lit(0).cast(T.LongType())
    for i in range(10):
        byte = F.conv(F.substring(F.rpad("_digits", 20, "0"), 2 * i + 1, 2), 16, 10).cast(T.LongType())
        zigzagged = zigzagged.bitwiseOR(F.shiftleft(byte.bitwiseAND(F.lit(127)), 7 * i))
    df = _with_columns(df, _zigzagged=zigzagged, _next=F.col("_start") + (F.length("_digits") / 2).cast(T.IntegerType()))
    number = F.shiftrightunsigned("_zigzagged", 1).bitwiseXOR(-F.col("_zigzagged").bitwiseAND(F.lit(1)))
    return df.withColumn("_number", number).drop("_digits", "_start", "_zigzagged")


def decode_records(df: DataFrame, value: str, members: list[tuple[str, str]], out: str = "record") -> DataFrame:
    """Add column ``out``: the record in the binary column ``value`` as a struct of the named members.

    ``out`` is null when the data is null, ends before the record does, or holds a text that is not UTF-8 or a
    number too large for its type. Data behind the record is ignored.
    """
    names, start = [f"_member_{i}" for i in range(len(members))], F.lit(1)
    for name, (_, kind) in zip(names, members, strict=True):
        df = _with_number(df, value, start)
        if kind == "string":
            size = F.when(F.col("_number").between(0, F.octet_length(value)), F.col("_number").cast(T.IntegerType()))
            df = _with_columns(df, _size=size, _text=F.substring(F.col(value), F.col("_next"), size))
            whole = F.octet_length("_text") == F.col("_size")
            member = F.when(whole, F.try_validate_utf8(F.col("_text").cast(T.StringType())))
            df = _with_columns(df, **{name: member, f"{name}_end": F.col("_next") + F.col("_size")}).drop("_size", "_text")
        elif kind in ("int", "long"):
            df = _with_columns(df, **{name: F.col("_number").try_cast("int" if kind == "int" else "bigint"), f"{name}_end": F.col("_next")})
        else:
            raise ValueError(f"unsupported Avro type {kind}")
        df, start = df.drop("_number", "_next"), F.col(f"{name}_end")
    present = F.lit(True)
    for name in names:
        present = present & F.col(name).isNotNull()
    record = F.struct(*[F.col(name).alias(member) for name, (member, _) in zip(names, members, strict=True)])
    return df.withColumn(out, F.when(present, record)).drop(*names, *[f"{name}_end" for name in names])
