"""Count the tokens of texts by byte-pair merging, without producing them.

A word starts as one symbol per byte. Its symbols form a linked list, and a heap holds the adjacent
pairs that can merge; the pair of lowest rank merges first, the leftmost of several. Each merge takes
one symbol away, so the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
from functools import cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from logrollup.llm.byte_level import words_apart

#: How byte-level tokenizers split text before merging; white space is the Unicode property.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
#: Distinct words whose counts a Python worker keeps.
KEPT_WORDS = 1_000_000
TEXTS_AT_ONCE = 1000


def _byte_letters() -> dict[int, str]:
    """Tokenizer files write printable bytes as themselves and the others as letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """The number of symbols left when no adjacent pair can merge any more."""
    left = len(symbols)
    after, before = list(range(1, left + 1)), list(range(-1, left - 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, first, second = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != first or j >= len(symbols) or symbols[j] != second:
            continue  # one of the two has merged with another neighbour
        symbols[i], symbols[j] = first + second, ""
        left -= 1
        after[i] = j = after[j]
        if j < len(symbols):
            before[j] = i
            if (pair := (symbols[i], symbols[j])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, *pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], h, *pair))
    return left


class TokenCounter:
    """Counts what a byte-level BPE tokenizer file gives for a text, without added special tokens.

    The string of a special token inside a text is one token, as in the tokenizer's own reading.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        before = settings.get("pre_tokenizer") or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or settings.get("normalizer"):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in settings["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.letters = _byte_letters()
        self.special = [token["content"] for token in settings.get("added_tokens", [])]
        self.any_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _count_plain(self, text: str) -> int:
        words = WORDS.findall(text)
        if len(words) > 1:
            return sum(self.known.get(word) or self._count_plain(word) for word in words)
        return merged_length([self.letters[byte] for byte in text.encode()], self.ranks)

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text.

        Texts are taken apart into words, and the counts of words seen before are looked up.
        """
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        words = [None if self.any_special.search(text) else words_apart(text) for text in texts]
        for word in set().union(*filter(None, words)) - self.known.keys():
            self.known[word] = self._count_plain(word)
        known = self.known.__getitem__
        return [sum(map(known, own)) if own else self._count(text) for own, text in zip(words, texts, strict=True)]

    def _count(self, text: str) -> int:
        return sum(map(self._count_plain, self.any_special.split(text))) + len(self.any_special.findall(text))


@cache
def counter(tokenizer: str) -> TokenCounter:
    """The counter for a tokenizer file, one per Python worker."""
    return TokenCounter(tokenizer)


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of a text column by a tokenizer file; null and empty texts have none."""

    def count(texts: pd.Series) -> pd.Series:
        whole = texts.fillna("").tolist()
        some = (whole[i : i + TEXTS_AT_ONCE] for i in range(0, len(whole), TEXTS_AT_ONCE))
        return pd.Series([n for part in some for n in counter(tokenizer).counts(part)], texts.index, "int64")

    return F.pandas_udf(count, "long")(text)
