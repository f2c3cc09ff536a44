"""Shared passages in made-up texts, and compact windows against all stretches."""

import random

import numpy as np

from logrollup.llm.passage_dedup import compact_windows, repeated_passages

SCHEMA = "doc_id long, text string, other_id string, begin string"


def test_windows_stand_for_every_stretch():
    rng = np.random.default_rng(1)
    for _ in range(60):
        values = rng.permutation(1000)[: rng.integers(0, 60)]
        windows = compact_windows(values, 5)
        for i in range(len(values)):
            for j in range(i + 5, len(values) + 1):
                least = i + int(values[i:j].argmin())
                assert sum(at == least and begin <= i and j <= end for at, begin, end in windows) == 1
        assert all(end - begin >= 5 for _, begin, end in windows)


def made_up_texts():
    """Random words, with passages of 50 to 90 words that go to several texts, some changed in a few words."""
    rng = random.Random(7)

    def words(n):
        return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]

    line = " ".join(words(30))
    texts = {i: [line, *words(rng.randrange(20, 300))] for i in range(120)}
    holders = []
    for passage in range(12):
        own, ids = words(rng.choice([50, 60, 90])), rng.sample(range(100), 5)
        for i in ids:
            copy = list(own)
            if passage % 3 == 0 and i != ids[0]:
                copy[len(own) // 3] = "changed"
            at = rng.randrange(1, len(texts[i]))
            texts[i][at:at] = [" ".join(copy)]
        holders.append(ids)
    return {i: " ".join(parts) for i, parts in texts.items()}, holders


def test_passages_are_found_where_they_are(spark):
    texts, holders = made_up_texts()
    rows = [(i, text, "x", "y") for i, text in texts.items()] + [(900, None, "", ""), (901, "", "", ""), (None, texts[0], "", "")]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    shared = {frozenset((a, b)) for ids in holders for a in ids for b in ids if a != b}
    assert {frozenset((r.doc_id, r.other_id)) for r in found} <= shared
    for passage, ids in enumerate(holders):
        missing = set(ids) - {min(ids)} - {r.doc_id for r in found if r.other_id in ids}
        assert len(missing) <= (passage % 3 == 0), passage  # hashing may miss one of the changed copies
    for r in found:
        a, b = (" ".join(texts[i].split()[x:y]) for i, x, y in ((r.doc_id, r.begin, r.end), (r.other_id, r.other_begin, r.other_end)))
        assert a == b or "changed" in a + b
        assert len(a.split()) >= 50


def test_copies_that_each_have_their_own_change(spark):
    """Every copy is similar to the original, but hardly any to another copy."""
    rng = random.Random(11)

    def words(n):
        return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]

    rows = []
    for family in range(25):
        passage = words(50)
        for copy in range(10):
            own = list(passage)
            if copy:
                own[5 * copy - 1] = "changed"
            rows.append((10 * family + copy, " ".join([*words(40), *own, *words(40)]), "", ""))
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert all(r.doc_id // 10 == r.other_id // 10 and r.other_id < r.doc_id for r in found)
    assert len({r.doc_id for r in found}) >= 0.95 * 225


def test_similar_passages_are_tied_together_without_exception(spark):
    """In each made-up chain the middle copy is similar to both others, which are not similar to each other."""
    rng = random.Random(5)

    def words(n):
        return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]

    rows, chains = [], 150
    for chain in range(chains):
        passage = words(50)
        for place, changed in enumerate(([15], [35], [])):
            own = ["changed" if i in changed else word for i, word in enumerate(passage)]
            rows.append((3 * chain + place, " ".join([*words(40), *own, *words(40)]), "", ""))
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(3 * c + 2, 3 * c + i) for c in range(chains) for i in (0, 1)}


def test_repeated_words_in_other_numbers(spark):
    """Two made-up texts with the same shingles, but without a long run of positions in common."""
    rng, rows = random.Random(3), []
    for pair in range(20):
        words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(9)]
        rows += [(2 * pair + i, " ".join(word for word in words for _ in range(times)), "", "") for i, times in enumerate((7, 9))]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(2 * p + 1, 2 * p) for p in range(20)}


def test_whole_copies_and_empty_table(spark):
    text = " ".join(str(i) for i in range(80))
    docs = spark.createDataFrame([(i, text, "", "") for i in range(30)] + [(99, "in " * 5000, "", ""), (98, "in " * 900, "", "")], SCHEMA)
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {*range(1, 30), 99}
    assert {(r.begin, r.end) for r in found if r.doc_id < 30} == {(0, 80)}
    assert repeated_passages(docs.limit(0)).collect() == []
