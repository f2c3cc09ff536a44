"""Collocations against plain counting."""

import random
import re
from collections import Counter

import pytest

from logrollup.llm import phrases
from logrollup.llm.phrases import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, count string, phrase string"


def made_up_docs():
    """Random words with fixed phrases among them, and odd texts, made up for the test."""
    rng = random.Random(5)
    words = ["New", "York", "city", "of", "the", "a", "ÄRGER", "naïve", "x y", "#1", "tea"]
    docs = []
    for i in range(300):
        text = ""
        for _ in range(rng.randrange(60)):
            text += rng.choice([*words, "new york city", "strong tea", "by and large"]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "!"])
        docs.append((i, text, rng.choice(["en", "de", None]), "clash", "clash"))
    odd = [None, "", " \t", "...", "the", "the " * 5000, "tea.tea.tea", "a\vb\fc\rd"]
    return docs + [(1000 + i, t, "en", "clash", None) for i, t in enumerate(odd)] + docs[:20]


def plain_counts(docs, longest=3):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    key = lang or "und", tuple(words[i : i + n])
                    counts[key] = counts.get(key, 0) + 1
    return counts, totals


def plain_collocations(docs, least, top):
    counts, totals = plain_counts(docs)
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    rows = {}
    for (lang, p), a in frequent.items():
        cuts = [(1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        inside = any(
            other == lang and len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
            for (other, q), b in frequent.items()
        )
        if not inside:
            rows.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, found in rows.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.mark.parametrize(("shards", "places"), [(2, 2**24), (3, 64)])
def test_counts_are_exact_for_any_number_of_shards(spark, monkeypatch, shards, places):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
    docs = made_up_docs()
    counts, totals = phrase_counts(spark.createDataFrame(docs, SCHEMA).repartition(3), 3, 10, shards)
    wanted, words = plain_counts(docs)
    assert {(r.lang, tuple(r.phrase.split(" "))): r["count"] for r in counts.collect()} == {k: a for k, a in wanted.items() if a >= 10}
    assert {r.lang: r.n for r in totals.collect()} == {k: n for k, n in words.items() if n}


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_plain_search(spark, top):
    docs = made_up_docs()
    found = collocations(spark.createDataFrame(docs, SCHEMA), least=10, top=top).collect()
    wanted = plain_collocations(docs, 10, top)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 10


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
