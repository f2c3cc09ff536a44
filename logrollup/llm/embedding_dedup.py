"""Find near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random directions make its key in each of several tables; the
closer two vectors are, the likelier they share a key. Vectors that do are compared exactly. With the
default tables, two vectors at cosine 0.93 meet with a chance of over 99.8 percent, closer ones
practically always. Equal vectors are compared once. Crowded keys are dealt out in pairs of blocks,
and what leaves a task is a number of links per vector and one link per vector to a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.llm.components import connected_components, stars
from logrollup.llm.working import settled

TABLES = 48
BITS = 16
#: Vectors of a crowded key that a task compares with as many others.
BLOCK_VECTORS = 512
_SEED = 20_240_229


@cache
def _directions(dimension: int) -> np.ndarray:
    return np.random.default_rng((_SEED, dimension)).standard_normal((dimension, TABLES * BITS))


def table_keys(vectors: np.ndarray) -> np.ndarray:
    """The key of each vector (row) in each table."""
    signs = (vectors @ _directions(vectors.shape[1]) > 0).reshape(len(vectors), TABLES, BITS)
    return signs @ (1 << np.arange(BITS))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length 1 with their table keys."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        flat, ends = batch["embedding"].flatten().to_numpy(), np.cumsum(sizes)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            vectors = flat[(ends[rows] - size)[:, None] + np.arange(size)]
            vectors = vectors / np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            keys = table_keys(vectors).astype(np.int32)
            own = batch.take(pa.array(rows))
            columns = [own[name] for name in ("vec_id", "copies", "kind")]
            columns += [pa.array(list(keys), pa.list_(pa.int32())), pa.array([v.tobytes() for v in vectors], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "copies", "kind", "keys", "vector"])


def _links(rows: pa.Table, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of one key and block pair that are close enough, each in the first table where they meet."""
    unit = np.stack([rows[name].to_numpy() for name in ("bucket", "left", "right", "kind")], 1)
    keys = np.stack(rows["keys"].to_numpy())
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(len(unit), -1)
    table, block = rows["table"].to_numpy(), rows["block"].to_numpy()
    far = 1
    while True:
        a = np.flatnonzero((unit[far:] == unit[:-far]).all(1))
        if not len(a):
            return
        pair = a, a + far
        pair = tuple(x[(unit[a, 1] == unit[a, 2]) | (block[a] != block[a + far])] for x in pair)
        close = np.einsum("ij,ij->i", vectors[pair[0]], vectors[pair[1]]) >= least_cosine
        a, b = pair[0][close], pair[1][close]
        first = (keys[a] == keys[b]).argmax(1) == table[a]
        yield a[first], b[first]
        far += 1


def _compare(least_cosine: float):
    """Links among rows in order of bucket, left and right, which keep whole units together."""

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        vec_id, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        for size in np.unique(rows["bytes"].to_numpy()):
            own = np.flatnonzero(rows["bytes"].to_numpy() == size)
            pairs = list(_links(rows.take(pa.array(own)), least_cosine))
            if not pairs:
                continue
            a, b = (own[np.concatenate(x)] for x in zip(*pairs, strict=True))
            links = np.bincount(a, copies[b], len(vec_id)) + np.bincount(b, copies[a], len(vec_id))
            linked = np.flatnonzero(links)
            nodes, roots = stars(vec_id[a], vec_id[b])
            root = roots[np.searchsorted(nodes, vec_id[linked])]
            yield pa.RecordBatch.from_pydict({"vec_id": vec_id[linked], "links": links[linked].astype(np.int64), "root": root})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            unit = np.stack([held[name].to_numpy() for name in ("bucket", "left", "right")])
            done = np.flatnonzero((unit[:, 1:] != unit[:, :-1]).any(0))
            if len(done):
                yield from found(held[: done[-1] + 1])
                held = held[done[-1] + 1 :]
        if held is not None and len(held):
            yield from found(held)

    return compare


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Per row of vectors: vec_id, n_links, component_id and kept.

    vectors needs vec_id (long), embedding (array of numbers) and label; other columns are ignored.
    Only vectors with the same label and dimension are compared. n_links counts the other rows within
    least_cosine that hashing found, component_id is the smallest vec_id reachable over links, and kept
    says whether that is the row's own. A vector links with nothing if it or its label is null, if it
    is empty or all zero, or if it holds a null or non-finite number. Repeated rows link with each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    same = rows.where("embedding is not null").groupBy("label", "embedding")
    same = settled(same.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    size = F.size("embedding").alias("size")
    hashed = same.select(F.col("first_id").alias("vec_id"), "copies", F.xxhash64("label", size).alias("kind"), size, "embedding")
    hashed = settled(hashed.mapInArrow(_hashed, "vec_id long, copies long, kind long, keys array<int>, vector binary"))

    met = hashed.select("vec_id", F.posexplode("keys").alias("table", "key"), "kind")
    met = met.withColumn("bucket", F.xxhash64("kind", "table", "key")).select("vec_id", "kind", "table", "bucket")
    crowds = met.groupBy("bucket").agg(F.count("*").alias("vectors")).where("vectors > 1")
    crowds = settled(crowds.select("bucket", F.ceil(F.col("vectors") / BLOCK_VECTORS).alias("blocks")))
    met = met.join(crowds, "bucket").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    met = met.drop("blocks", "other").join(hashed.drop("kind"), "vec_id").withColumn("bytes", F.octet_length("vector"))
    unit = ["bucket", "left", "right"]
    linked = met.repartition(*unit).sortWithinPartitions(*unit, "kind")
    linked = settled(linked.mapInArrow(_compare(least_cosine), "vec_id long, links long, root long"))

    roots = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    same = settled(same.join(links, "first_id", "left").join(roots.withColumnRenamed("node", "first_id"), "first_id", "left"))
    component = F.coalesce("root", "first_id", "vec_id")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return rows.join(same, ["label", "embedding"], "left").select(
        "vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
