"""The clause grammar by example, and what it learns from labelled texts it has not seen."""

import random

from pyspark.sql import functions as F

from logrollup.llm.toxicity import TOXIC_SCORE, ToxicityGrammar, learn_grammar, remove_toxic

SCHEMA = "doc_id long, text string, toxic string, score string"


def test_clauses_are_weighed_not_words():
    """Made-up sentences for each pattern."""
    grammar = ToxicityGrammar()

    def score(text):
        return grammar.score_of(grammar.found(text))

    plain, aimed = score("what an idiot"), score("you are such an idiot")
    assert aimed > plain > score("not an idiot") > score("hello") == score("") == score(None)
    assert score("she said what an idiot") < plain
    assert score("i will hurt you") > score("hello") < score("you i will hurt")
    assert score("i will not hurt you") == score("i don't hurt you") == score("they said i will hurt you") == score("hello")
    assert score("you aren't an idiot") == score("you are not an idiot") < plain
    assert score("you. idiot") == plain


def labelled(n, seed):
    """Made-up texts; toxic ones hold an invented insult with changing endings, copies hold a shared rare word."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 7))) for _ in range(80)]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "zorgl" + rng.choice(["en", "o", "ist", "heit", "ung"]))
        rows.append((i, " ".join(words), str(int(toxic)), "x"))
    return rows + [(n + i, "one quirkle text that is here often", "1", "x") for i in range(n // 10)]


def test_learned_grammar_finds_unseen_toxic_texts(spark):
    docs = spark.createDataFrame(labelled(600, 1) + [(None, None, None, None), (9999, "", "0", "")], SCHEMA)
    labels = docs.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    grammar = learn_grammar(docs, labels)
    assert grammar.stems == ["zorgl"]
    assert not any("quirkle" in word for word in grammar.insults)
    unseen = [row for row in labelled(500, 2) if row[0] < 500]
    assert [grammar.score_of(grammar.found(t)) >= TOXIC_SCORE for _, t, _, _ in unseen] == [x == "1" for _, _, x, _ in unseen]
    kept = remove_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {None, 9999, 1, 2, 3}
    assert kept.where("text like '%zorgl%'").count() == 0


def test_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = empty.select("doc_id", F.lit(1).alias("toxic"))
    assert remove_toxic(empty, labels).collect() == []
    docs = spark.createDataFrame([(1, "you idiot, you moron", "", ""), (2, "fine", "", "")], SCHEMA)
    assert [r.doc_id for r in remove_toxic(docs, labels).collect()] == [2]
