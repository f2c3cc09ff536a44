"""The Jaccard self-join against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from logrollup.llm import ngram_join
from logrollup.llm.ngram_join import jaccard_groups, overlaps

SCHEMA = "doc_id long, text string, n_links string"


def shingle_set(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows, percent=80):
    sets = {i: shingle_set(text) for i, text, _ in rows}
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    pairs = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in sets:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], links[i]) for i in sets}


def corpus():
    """Made-up texts: copies, chains of edits, a line that most texts share, and odd rows."""
    rng = random.Random(5)
    def word():
        return "".join(rng.choices("abcdeé", k=4))

    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d e f", "x " * 40, "one two three four five"]
    line = " ".join(word() for _ in range(12))
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 90]))]
        for step in range(6):
            texts.append(line + "\n" * (step % 2) + " " + " ".join(base))
            base[rng.randrange(len(base))] = word()
        texts.append(texts[-1].upper())
    rng.shuffle(texts)
    return [(i * 3 - 40, text, "clash") for i, text in enumerate(texts)]


@pytest.mark.parametrize(("block", "crowd"), [(ngram_join.BLOCK_TEXTS, ngram_join.CROWD), (3, 2), (512, 1000)])
def test_groups_match_all_pairs(spark, monkeypatch, block, crowd):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    rows = corpus()
    found = jaccard_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == all_pairs(rows)
    assert len(found) == len(rows)


def test_texts_that_share_lines_by_chance_are_not_compared_in_full(spark, monkeypatch):
    """Made-up texts in a ring, each sharing lines with its neighbours; only two of them are similar."""
    compared, settled = [], ngram_join.settled

    def recorded(frame):
        stored = settled(frame)
        if {"left", "right"} <= set(stored.columns):
            compared.extend(row.doc_id for row in stored.collect())
        return stored

    monkeypatch.setattr(ngram_join, "settled", recorded)
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(ngram_join, "CROWD", 2)
    lines = [" ".join(f"line{i}word{j}" for j in range(60)) for i in range(40)]
    rows = [(i, f"{lines[i]} {lines[i - 1]} {lines[i - 2]} {lines[i - 3]}", "") for i in range(40)]
    rows.append((40, rows[7][1] + " more", ""))
    found = jaccard_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == all_pairs(rows)
    assert sorted(compared) == [7, 40]


def test_a_line_in_many_texts_ties_only_similar_ones(spark, monkeypatch):
    """Made-up texts that all share a line, and a group that grew by up to a quarter in different ways."""
    compared, settled = set(), ngram_join.settled

    def recorded(frame):
        stored = settled(frame)
        if {"left", "right"} <= set(stored.columns):
            compared.update(row.doc_id for row in stored.collect())
        return stored

    monkeypatch.setattr(ngram_join, "settled", recorded)
    monkeypatch.setattr(ngram_join, "FREQUENT", 1)
    monkeypatch.setattr(ngram_join, "CROWD", 2)
    line = " ".join(f"shared{j}" for j in range(12))
    texts = [f"{line} {' '.join(f'own{i}word{j}' for j in range(400))}" for i in range(20)]
    texts += [f"{texts[0]} {' '.join(f'more{i}word{j}' for j in range(9 * i))}" for i in range(1, 13)]
    rows = [(i, text, "") for i, text in enumerate(texts)]
    found = jaccard_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == all_pairs(rows)
    assert compared == {0, *range(20, 32)}


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_each_get_a_row(spark):
    text = "a b c d e f g"
    found = jaccard_groups(spark.createDataFrame([(1, text, ""), (1, text, ""), (2, text, "")], SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2]
    assert {r.component_id for r in found} == {1}


def test_overlaps_over_many_cuts(monkeypatch):
    monkeypatch.setattr(ngram_join, "CUT_SHINGLES", 7)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 40)) for _ in range(9)] + [np.empty(0, np.int64)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    found = overlaps(sets)
    np.fill_diagonal(found, 0)
    np.fill_diagonal(expected := np.array(expected), 0)
    assert (found == expected).all()
