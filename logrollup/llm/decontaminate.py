"""Find benchmark items inside texts, small edits included.

An item of n characters may differ from its place in a text by ERROR_PERCENT of n edits. If it is
split into one more piece than edits are allowed, at least one piece is left untouched, so every
match shows up as an exact hit of a piece. An automaton finds the hits of all pieces in one pass over
a text; around each hit, bit-parallel edit distance (Myers) decides. Case and the amount of white
space make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.llm.working import in_small_batches

#: Edits allowed in a match, in percent of the item's characters.
ERROR_PERCENT = 8
#: Characters of items that tasks hold at once; larger benchmarks take more than one pass.
BLOCK_CHARS = 8_000_000

MATCHES = "array<struct<item_id: long, distance: int, begin: int, end: int>>"


def normal(text: str | None) -> str:
    """Lower-cased text with single spaces."""
    return " ".join((text or "").lower().split())


def closest(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of pattern to any part of text, and where the first such part ends."""
    top, ones = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    more, less, distance = ones, 0, len(pattern)
    best = distance, 0
    for end, char in enumerate(text, 1):
        same = places.get(char, 0) | less
        diagonal = (((same & more) + more) ^ more) | same
        up, down = less | ~(diagonal | more), more & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        more, less = (down | ~(diagonal | up)) & ones, up & diagonal & ones
        if distance < best[0]:
            best = distance, end
    return best


@dataclass
class ItemSearch:
    """Searches texts for a block of normalised (item_id, text) items."""

    items: list[tuple[int, str]]
    error_percent: int = ERROR_PERCENT

    def _prepare(self) -> None:
        self._pieces = ahocorasick.Automaton()
        for number, (_, item) in enumerate(self.items):
            pieces = len(item) * self.error_percent // 100 + 1
            for k in range(pieces):
                begin, end = len(item) * k // pieces, len(item) * (k + 1) // pieces
                piece = item[begin:end]
                self._pieces.add_word(piece, [*self._pieces.get(piece, []), (number, end)])
        self._pieces.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Per item in the text: item_id, edit distance, and the span in the normalised text.

        The span is that of the closest match, the first one if several are equally close.
        """
        if not hasattr(self, "_pieces"):
            self._prepare()
        text = normal(text)
        best: dict[int, tuple[int, int, int]] = {}
        searched: set[tuple[int, int]] = set()
        for last, hits in self._pieces.iter(text) if self.items else ():
            for number, end in hits:
                item_id, item = self.items[number]
                begin, edits = last + 1 - end, len(item) * self.error_percent // 100
                # Places that begin within one stretch of the text are searched together, and once.
                width = edits + 1
                stretch = begin // width
                if (number, stretch) in searched or best.get(item_id, (1,))[0] == 0:
                    continue
                if begin >= 0 and text.startswith(item, begin):
                    found = 0, begin, begin + len(item)
                else:
                    searched.add((number, stretch))
                    start = max(0, stretch * width - edits)
                    distance, stop = closest(item, text[start : (stretch + 1) * width + len(item) + edits])
                    if distance > edits:
                        continue
                    stop += start
                    backwards = closest(item[::-1], text[max(0, stop - len(item) - edits) : stop][::-1])
                    found = distance, stop - backwards[1], stop
                if found < best.get(item_id, (len(item) + 1, 0, 0)):
                    best[item_id] = found
        return [(item_id, *found) for item_id, found in sorted(best.items())]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Distinct items that have text, BLOCK_CHARS at a time."""
    block, chars = [], 0
    for item_id, text in benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        if item := normal(text):
            block.append((item_id, item))
            chars += len(item)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _matches(search: ItemSearch):
    return F.pandas_udf(lambda texts: pd.Series([search.matches(text) for text in texts], texts.index, object), MATCHES)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document and benchmark item found in it: doc_id, item_id, distance, begin and end.

    docs needs doc_id and text, benchmark item_id (long) and text; other columns are ignored. The
    distance is in edits, the span in characters of the text after lower-casing and with single
    spaces. Null and empty texts match nothing, nor do items without text; rows that repeat a doc_id
    are searched one by one.
    """
    docs, found = in_small_batches(docs), None
    for block in _item_blocks(benchmark):
        rows = docs.select("doc_id", F.explode(_matches(ItemSearch(block))("text")).alias("match")).select("doc_id", "match.*")
        found = rows if found is None else found.union(rows)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs in which no benchmark item is found, unchanged."""
    docs = in_small_batches(docs)
    for block in _item_blocks(benchmark):
        docs = docs.where(F.size(_matches(ItemSearch(block))("text")) == 0)
    return docs
