"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.llm.working import settled


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links a[i]-b[i] and the smallest node that each reaches through them."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = stars(batch["a"].to_numpy(), batch["b"].to_numpy())
        own = nodes != roots
        yield pa.RecordBatch.from_pydict({"a": nodes[own], "b": roots[own]})


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids: one row (node, root) per node with a smaller one in reach.

    root is the smallest id that the node reaches; it has no row itself. Every batch of links first shrinks to stars
    inside its task; then each node's neighbours are tied to the smallest of them, in turn for the
    larger and the smaller neighbours, until nothing changes. That takes a number of rounds
    logarithmic in the longest chain, and no step gathers a node's neighbours in one place. Links
    with a null end are ignored; a link of a node to itself yields no row.
    """
    ends = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    edges = settled(ends.mapInArrow(_local_stars, "a long, b long").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = settled(smaller.union(least).distinct())
