"""Find the nearest embeddings by inner product with multi-index hashing.

Every vector gets a binary code: the signs of its coordinates after a rotation that is learned so that
signs lose little. An extra coordinate makes all vectors equally long, so the largest inner product is the
smallest angle, and the share of different bits estimates the angle. Codes are cut into bytes, and each byte
has an index of its own. Two codes that differ in few bits agree closely in at least one byte, so looking up
similar bytes finds every code within a radius. What is found is ranked by exact inner products.

The radius belongs to the query: vectors that share a byte with it come first, and the angle to the last of the
nearest among them tells how far closer ones can be. So dense and sparse regions get the same recall.

The vectors are dealt out in blocks with an index each, and every block answers all queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrollup.llm.vectors import finite_vectors
from logrollup.llm.working import settled

CODE_BYTES = 8
#: Vectors that the rotation is learned from, and how many of them serve as queries to measure how far codes stray.
SAMPLE, TRIALS = 20_000, 500
LEARNING_ROUNDS = 30
#: Share of near neighbours whose codes must lie within the radius, in the sample.
COVERED = 0.98
#: Most vectors and queries that one task holds.
BLOCK_VECTORS, BLOCK_QUERIES = 200_000, 20_000

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
#: For each byte, all bytes by falling similarity, and how many there are within each distance (-1 to 8).
_SIMILAR = np.argsort(_DISTANCE, axis=1, kind="stable")
_WITHIN = np.array([sum(math.comb(8, i) for i in range(d + 1)) for d in range(-1, 9)])


@dataclass(frozen=True)
class Coder:
    """Turns vectors to binary codes; longest is the largest length of any vector."""

    rotation: np.ndarray
    longest: float
    spread: float = 0.0

    def directions(self, x: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that makes them all equally long, at length 1."""
        x = x / self.longest
        return np.column_stack((x, np.sqrt(np.maximum(0, 1 - np.square(x).sum(1)))))

    def codes(self, directions: np.ndarray) -> np.ndarray:
        return np.packbits(directions @ self.rotation > 0, axis=1)

    def radius(self, cosine: float) -> int:
        """Bits in which the codes of vectors at this cosine or above differ at most, save for a few."""
        bits, share = 8 * CODE_BYTES, math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return min(bits, math.ceil(bits * share + self.spread * math.sqrt(bits * share * (1 - share) + 1)))


def learn_coder(sample: np.ndarray, longest: float, neighbours: int) -> Coder:
    """A coder whose rotations turn the sample's main directions so that signs describe it best."""
    rng = np.random.default_rng(7)
    x = Coder(np.empty(0), longest).directions(sample)
    main = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, : 8 * CODE_BYTES]
    turned, parts = x @ main, []
    while sum(p.shape[1] for p in parts) < 8 * CODE_BYTES:
        rotation = np.linalg.qr(rng.standard_normal((main.shape[1],) * 2))[0]
        for _ in range(LEARNING_ROUNDS):
            left, _, right = np.linalg.svd(turned.T @ np.sign(turned @ rotation))
            rotation = left @ right
        parts.append(main @ rotation)
    coder = Coder(np.hstack(parts)[:, : 8 * CODE_BYTES], longest)

    trials = sample[:TRIALS]
    trials = trials / np.linalg.norm(trials, axis=1, keepdims=True)
    asked = np.column_stack((trials, np.zeros(len(trials))))
    cosines = asked @ x.T
    cosines[np.arange(len(trials)), np.arange(len(trials))] = -1
    near = np.argsort(-cosines, axis=1)[:, :neighbours]
    share = np.arccos(np.clip(np.take_along_axis(cosines, near, 1), -1, 1)) / np.pi
    bits = np.bitwise_count(coder.codes(asked)[:, None] ^ coder.codes(x)[near]).sum(2)
    strayed = (bits - 8 * CODE_BYTES * share) / np.sqrt(8 * CODE_BYTES * share * (1 - share) + 1)
    return Coder(coder.rotation, longest, max(0.0, float(np.quantile(strayed, COVERED))))


class ByteIndex:
    """Codes of a block of vectors, listed by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T.ravel()
        counts = np.stack([np.bincount(column, minlength=256) for column in codes.T])
        ends = np.cumsum(counts.ravel())
        self.starts, self.counts = ends - counts.ravel(), counts.ravel()

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from the given one in at most radius bits.

        Such a code is within radius // 8 bits in one of the first radius % 8 + 1 bytes or closer still in another.
        """
        each, more = divmod(radius, CODE_BYTES)
        found = self.sharing(code, [each] * (more + 1) + [each - 1] * (CODE_BYTES - more - 1))
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1, dtype=int) <= radius]

    def sharing(self, code: np.ndarray, distances: list[int]) -> np.ndarray:
        """Rows that are within a distance of the code in at least one byte."""
        lists = np.concatenate([256 * i + _SIMILAR[code[i], : _WITHIN[min(d, 8) + 1]] for i, d in enumerate(distances)])
        counts = self.counts[lists]
        offsets = np.repeat(self.starts[lists] - np.cumsum(counts) + counts, counts)
        met = np.zeros(len(self.codes), bool)
        met[self.rows[offsets + np.arange(len(offsets))]] = True
        return np.flatnonzero(met)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores in order, equal ones by smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _searcher(coder: Coder, count: int):
    """Nearest vectors of one block for each query of another."""

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(block) and len(queries):
            ids, x = block["vec_id"].to_numpy(), _matrix(block["vector"])
            index = ByteIndex(coder.codes(coder.directions(x)))
            asked = _matrix(queries["vector"])
            lengths = np.linalg.norm(asked, axis=1)
            codes = coder.codes(np.column_stack((asked / lengths[:, None], np.zeros(len(asked)))))
            for own, query, length, code in zip(queries["vec_id"].to_numpy(), asked, lengths, codes, strict=True):

                def ranked(rows: np.ndarray, own=own, query=query) -> tuple[np.ndarray, np.ndarray]:
                    rows = rows[ids[rows] != own]
                    scores = np.einsum("ij,j->i", x[rows], query)  # equal vectors get equal scores
                    places = _best(ids[rows], scores, count)
                    return ids[rows[places]], scores[places]

                _, scores = ranked(index.sharing(code, [0] * CODE_BYTES))
                last = scores[-1] / length / coder.longest if len(scores) == count else -1.0
                near, scores = ranked(index.within(code, coder.radius(last) if last > -1 else 8 * CODE_BYTES))
                for values, new in zip(found, (np.full(len(near), own), near, scores), strict=True):
                    values.append(new)
        columns = [np.concatenate(v) if v else np.empty(0) for v in found]
        return pa.table(columns, ["query_id", "vec_id", "score"]).cast(
            pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        )

    return search


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([v.tobytes() for v in x], pa.binary())], ["vec_id", "vector"])


def _blocks(rows: int, most: int) -> int:
    """Number of blocks: it grows with the square root of the rows until blocks are full."""
    return math.ceil(max(math.sqrt(rows) / 32, rows / most, 1))


def nearest_vectors(vectors: DataFrame, asked: DataFrame, count: int = 20) -> DataFrame:
    """For each query the nearest vectors by inner product: query_id, rank (from 1), vec_id and score.

    vectors and asked (the queries) need vec_id (long) and embedding (array of numbers); other columns are ignored. Ties go to
    the smaller vec_id. Rows with the query's own vec_id are no neighbours of it. Vectors without an id, null, empty,
    all zero, with null or non-finite entries or of another length than most take no part on either side. A repeated vector is a
    neighbour each time; of queries with one id only the one with the least embedding counts. With fewer vectors than
    count a query gets them all.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.exists("embedding", lambda c: c != 0)
    given, dimension, _ = finite_vectors(vectors.where(usable))
    size = F.aggregate("embedding", F.lit(0.0), lambda total, c: total + c * c)
    n, longest = given.agg(F.count("*"), F.sqrt(F.max(size))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], schema)
    sample = given.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    sample = sample["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)
    coder = learn_coder(sample, longest * (1 + 1e-12), count)

    queries = asked.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    queries = queries.where(finite & (F.size("embedding") == dimension)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = settled(queries.mapInArrow(_as_bytes, "vec_id long, vector binary"))
    vector_blocks, query_blocks = _blocks(n, BLOCK_VECTORS), math.ceil(max(1, queries.count() / BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    index = dealt(given.mapInArrow(_as_bytes, "vec_id long, vector binary"), "a", vector_blocks, "b", query_blocks)
    queries = dealt(queries, "b", query_blocks, "a", vector_blocks)
    found = index.groupBy("a", "b").cogroup(queries.groupBy("a", "b"))
    found = found.applyInArrow(_searcher(coder, count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
