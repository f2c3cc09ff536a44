"""Reading of embedding tables that the vector operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The usable vectors as (vec_id long, embedding array of doubles), their length and their number.

    Left out are vectors that are null or empty, hold null or non-finite entries, or have another length than most
    vectors have (of equally frequent lengths the longest counts). Without any, length and number are 0.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    given = given.where(~bad & (F.size("embedding") > 0))
    lengths = given.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimension, count = lengths or (0, 0)
    return given.where(F.size("embedding") == dimension), dimension, count
