"""Benchmark search against edit distance computed cell by cell."""

import random

from logrollup.llm import decontaminate
from logrollup.llm.decontaminate import ItemSearch, benchmark_matches, closest, remove_contaminated

SCHEMA = "doc_id long, text string, item_id string, distance string"


def least_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice([[], ["x"], [chars[at], "y"]])
    return "".join(chars)


def test_closest_part():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randrange(0, 120)))
        distance, end = closest(pattern, text)
        assert distance == least_distance(pattern, text) == least_distance(pattern[::-1], text[:end][::-1])


def made_up_items(rng):
    return ["".join(rng.choices("abcdef ", k=rng.choice([5, 60, 200]))).strip() for _ in range(12)]


def test_search_finds_what_full_comparison_finds():
    rng = random.Random(2)
    items = [(i, " ".join(x.split())) for i, x in enumerate(made_up_items(rng))]
    search = ItemSearch(items)
    hits = 0
    for _ in range(120):
        _, item = rng.choice(items)
        text = "".join(rng.choices("abcdef ", k=80)) + edited(rng, item, rng.randrange(len(item) // 8 + 1))
        text = " ".join((text + "".join(rng.choices("abcdef ", k=50))).split())
        wanted = {i: d for i, x in items if (d := least_distance(x, text)) <= len(x) * 8 // 100}
        found = search.matches(text.upper().replace(" ", " \n"))
        assert {i: d for i, d, _, _ in found} == wanted
        for i, distance, begin, end in found:
            assert least_distance(items[i][1], text[begin:end]) == distance
        hits += len(found)
    assert hits > 40


def test_tables(spark, monkeypatch):
    """Made-up rows: an item with edits, long texts around it, null and empty texts, repeated rows."""
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 30)
    items = spark.createDataFrame(
        [(1, "The quick brown fox jumps over the lazy dog today", 0), (2, "Pack my box with five dozen liquor jugs", 0)]
        + [(3, None, 0), (4, "  ", 0), (2, "Pack my box with five dozen liquor jugs", 0)],
        "item_id long, text string, doc_id int",
    )
    rows = [
        (1, "word " * 50_000 + "the quick brown  fox jumped over the lazy dog TODAY" + " word" * 100, "", ""),
        (2, "pack my box with five dozen liquor jugs. The quick brown fox jumps over the lazy dog today", "", ""),
        (3, None, "", ""),
        (4, "", "", ""),
        (5, "the quick brown fox", "", ""),
        (2, "clean", "", ""),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id, r.item_id, r.distance) for r in benchmark_matches(docs, items).collect())
    assert found == [(1, 1, 2), (2, 1, 0), (2, 2, 0)]
    kept = remove_contaminated(docs, items)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows[2:], key=str)
    assert benchmark_matches(docs.limit(0), items).collect() == []
    assert remove_contaminated(docs, items.limit(0)).count() == len(rows)
