"""Source mixing against the rules it keeps."""

import random

import pytest
from pyspark.sql import functions as F

from logrollup.llm.mixing import copies_taken, mix_sources, mixing_plan, source_targets, word_count

SCHEMA = "doc_id long, text string, source string, size string"


def shared_out(sizes, most=3):
    """Targets by repeated sharing of what is above a source's limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, full = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def corpus():
    """Made-up rows: a source with most of the words, small ones, one without words, and no source."""
    rng = random.Random(3)
    rows = []
    for source, n in (("big", 400), ("b", 30), ("Z", 60), ("é", 5), (None, 40), ("empty", 3), ("", 25)):
        for _ in range(n):
            words = 0 if source == "empty" else rng.choice([0, 3, 20, 21, 50, 300])
            rows.append((len(rows), " \n".join(["w"] * words) or None, source, "clash"))
    return rows


def test_targets_and_takes(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1.0).alias("preference"))
    found = copies_taken(sized, mixing_plan(sized)).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    wanted = shared_out(sizes)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(wanted[source])
        taken = sum(r.copies * r.size for r in own)
        assert abs(taken - wanted[source]) <= max(r.size for r in own) / 2, source
        assert {r.copies for r in own} <= {0, 1, 2, 3}
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
    again = copies_taken(sized.repartition(2), mixing_plan(sized.repartition(2))).collect()
    assert sorted(found, key=str) == sorted(again, key=str)


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "a b c d", "s" if i < 2000 else "t", "") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    likes = F.when(F.col("doc_id") % 2 == 0, 1.8).otherwise(0.2)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), likes.alias("preference"))
    taken = copies_taken(sized, mixing_plan(sized)).where("source = 's'").groupBy(F.col("doc_id") % 2).sum("copies")
    odd_even = dict(taken.collect())
    assert odd_even[0] > 3 * odd_even[1]


def test_mixed_rows_keep_their_columns(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).collect() == []
    assert source_targets(docs.select("source", F.lit(0).cast("long").alias("size"))).collect() == []
