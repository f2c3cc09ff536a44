"""Formatted conversations give back every turn and mask exactly the assistant's words."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from logrollup.llm.chat_format import Template, conversation_digests, format_conversations, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments string, in_order string"


def made_up_turns():
    """Made-up turns full of marks, half marks and backslashes, with odd roles and nulls."""
    rng = random.Random(1)
    parts = [*Template().marks(), "[", "<", "\\", "[\\INST]", "<\\\\/s>", "INST]", "/s>", "\n", "é", "$1", "a", ""]
    roles = ["system", "user", "assistant", "tool[SAYS]", None, "", "a\nb"]
    return [
        (conv, turn, rng.choice(roles), "".join(rng.choices(parts, k=rng.randrange(8))) if rng.random() > 0.1 else None, "", "")
        for conv in range(150)
        for turn in range(rng.randrange(1, 9))
    ]


def test_round_trip_and_loss(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = format_conversations(turns)
    found = found.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    digests = {r.conv_id: r for r in conversation_digests(turns).collect()}
    found = found.collect()
    assert len(found) == len(digests) == 150
    for r in found:
        own = [(role or "", text or "") for conv, _, role, text, *_ in rows if conv == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")
        assert "".join(s.text for s in r.segments) == r.formatted
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert digests[r.conv_id].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert digests[r.conv_id].loss_chars == len(r.learned)


@pytest.mark.parametrize(
    ("roles", "valid"),
    [("su", False), ("sua", True), ("uaua", True), ("au", False), ("uua", False), ("usa", False), ("", None)],
)
def test_turn_order(spark, roles, valid):
    names = {"s": "system", "u": "user", "a": "assistant"}
    turns = spark.createDataFrame([(1, i, names[r], "x", "", "") for i, r in enumerate(roles)], SCHEMA)
    assert [r.in_order for r in format_conversations(turns).collect()] == ([] if valid is None else [valid])


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, 2, "user", "b"), (1, 2, "user", "b"), (1, None, "user", "z"), (1, 1, "user", "a")]
    turns = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    found = format_conversations(turns).select(read_turns(F.col("formatted")).alias("turns")).first()
    assert [t.text for t in found.turns] == ["a", "b", "b", "z"]
