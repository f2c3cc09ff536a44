"""Token counts equal those of the tokenizer library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logrollup.llm.token_counts import TokenCounter, merged_length, token_count

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(3)
    parts = [",", ".", "a, b. c", "x.\n", " ", "  ", "\n", "\t", "it's", "'ll", "words", "é!", "12a", "\x1c", "\x85", "\0", "<|endoftext|>", "日本", "...", "　", "²"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(10))) for _ in range(3000)]
    return texts + [" ".join("".join(rng.choices("abcdeinorstß", k=rng.randrange(1, 25))) for _ in range(300)), "a" * 5000, " " * 300]


def test_counts_equal_the_library():
    texts, library = made_up_texts(), Tokenizer.from_file(PATH)
    for text, n in zip(texts, TokenCounter(PATH).counts(texts), strict=True):
        assert n == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_lowest_rank_merges_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2}
    assert merged_length(list("abc"), ranks) == 1
    assert merged_length(list("abab"), ranks) == 2
    assert merged_length(list("aaa"), {("a", "a"): 0}) == 2
    assert merged_length([], ranks) == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_column(spark):
    rows = [(1, "Hello world", "x"), (1, None, "x"), (2, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    assert [r[0] for r in docs.select(token_count(F.col("text"), PATH)).collect()] == [2, 0, 0]
    assert docs.limit(0).select(token_count(F.col("text"), PATH)).collect() == []
