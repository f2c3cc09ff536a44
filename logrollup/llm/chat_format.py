"""Turn conversations into training text with a loss flag per segment.

A template says how each role's turns are marked and which roles are learned from, and a finite-state
machine which role may follow which. Strings of a text that look like the template's own marks get a
backslash after their first character (one more if they have some), so that marks stay unique and
texts can be read back as they were.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """The marks around a role's text, and whether the text counts in the loss."""

    begin: str
    end: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marks start with [ or < and hold neither of them again. Any other role uses ``other`` and names itself."""

    roles: dict[str, Turn] = field(
        default_factory=lambda: {
            "system": Turn("[SYS]", "[/SYS]"),
            "user": Turn("[INST]", "[/INST]"),
            "assistant": Turn("[ANS]", "</s>", loss=True),
        }
    )
    other: Turn = Turn("[ROLE]", "[/ROLE]")
    other_text: str = "[SAYS]"
    #: The roles that may come after each role; "" is the start, and a conversation may end after ``last``.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)

    def marks(self) -> list[str]:
        turns = [*self.roles.values(), self.other]
        return [self.other_text, *(mark for turn in turns for mark in (turn.begin, turn.end))]


def _like_marks(template: Template) -> str:
    return rf"([\[<])(\\*)({'|'.join(re.escape(mark[1:]) for mark in template.marks())})"


def escaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, _like_marks(template), r"$1\\$2$3")


def unescaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, _like_marks(template).replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def _segments(turn: Column, template: Template) -> Column:
    """The segments of one turn: begin mark, text, end mark."""

    def marked(marks: Turn, text: Column) -> Column:
        parts = ((F.lit(marks.begin), False), (text, marks.loss), (F.lit(marks.end), False))
        return F.array(*(F.struct(part.alias("text"), F.lit(loss).alias("loss")) for part, loss in parts))

    text = escaped(turn["text"], template)
    found = marked(template.other, F.concat(escaped(turn["role"], template), F.lit(template.other_text), text))
    for role, marks in template.roles.items():
        found = F.when(turn["role"] == role, marked(marks, text)).otherwise(found)
    return found


def _in_order(turns: Column, template: Template) -> Column:
    """Whether the machine accepts the roles of a conversation."""
    steps = [(f"{before}>{role}", role) for before, after in template.follows.items() for role in after]
    allowed = F.create_map(*(F.lit(x) for step in steps for x in step))
    end = F.aggregate(
        turns, F.lit(""), lambda state, turn: F.coalesce(F.try_element_at(allowed, F.concat(state, F.lit(">"), turn["role"])), F.lit("!"))
    )
    return end.isin(*template.last)


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation: conv_id, in_order, segments (text, loss) and formatted, all segments joined.

    turns needs conv_id, turn, role and text; other columns are ignored. Null roles and texts are
    empty. Rows are ordered by turn, null last, then by role and text; repeated rows are repeated
    turns. Conversations out of order are formatted all the same and have in_order false.
    """
    template = template or Template()
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: _segments(t, template)))
    whole = whole.select("conv_id", _in_order(F.col("turns"), template).alias("in_order"), segments.alias("segments"))
    return whole.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    template = template or Template()
    turns = [*template.roles.values(), template.other]
    pattern = "|".join(f"{re.escape(t.begin)}.*?{re.escape(t.end)}" for t in turns)

    def inner(text: Column, begin: str | Column, end: str) -> Column:
        return F.substring(text, F.lit(len(begin) + 1), F.length(text) - len(begin) - len(end))

    def read(text: Column) -> Column:
        own = inner(text, template.other.begin, template.other.end)
        role = F.substring_index(own, template.other_text, 1)
        said = F.substring(own, F.length(role) + len(template.other_text) + 1, F.length(own))
        found = F.struct(unescaped(role, template).alias("role"), unescaped(said, template).alias("text"))
        for name, marks in template.roles.items():
            said = unescaped(inner(text, marks.begin, marks.end), template)
            found = F.when(text.startswith(marks.begin), F.struct(F.lit(name).alias("role"), said.alias("text"))).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){pattern}"), F.lit(0)), read)


def learned_text(segments: Column, template: Template | None = None) -> Column:
    """All text under the loss mask, as it was before formatting."""
    template = template or Template()
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"], template)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, checksums of what can be read back from its formatted form."""
    found = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = found.withColumn("learned", learned_text(F.col("segments")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
