"""Token files give back what the tokenizer library says."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logrollup.llm.token_files import Encoder, pack, read_token_files, token_index, unpack, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, file string"


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(100, 140), min_size=1, max_size=3000))
@settings(deadline=None, max_examples=60)
def test_blocks_round_trip(ids):
    payload, starts = pack(np.array(ids, np.uint32))
    assert unpack(payload, starts).tolist() == ids


def test_typical_ids_take_few_bits():
    ids = np.arange(1024, dtype=np.uint32) % 200 + 70_000
    ids[5] = 2**31
    assert len(pack(ids)[0]) < 1024 + 40


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, library, rng = Encoder(path), Tokenizer.from_file(path), random.Random(2)
    parts = [",", ".", "a, b. c", "x.\n", " ", "  ", "\n", "\t", "it's", "word", "é!", "12a", " ", " ", "\x1c", "\x85", "<|endoftext|>", "日本", "..."]
    texts = ["".join(rng.choices([*parts, "\0"], k=rng.randrange(9))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_text_in_order(spark, scratch_dir):
    """Made-up rows: null and empty texts, a long one, repeated ids, negative ids, clashing columns."""
    rng = random.Random(4)
    texts = [None, "", "!", "a !" * 70_000, *(" ".join(rng.choices(["the", "of!", "Straße"], k=rng.randrange(60))) for _ in range(60))]
    rows = [(i - 7, text, "x", "y") for i, text in enumerate(texts)] + [(3, "again", "x", "y"), (3, "again", "x", "y")]
    rng.shuffle(rows)
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(6), f"{scratch_dir}/out", PATH)
    library = Tokenizer.from_file(PATH)
    wanted = {i: sorted([*library.encode(t or "", add_special_tokens=False).ids, 0] for j, t, *_ in rows if j == i) for i, *_ in rows}
    stored = {}
    for r in read_token_files(spark, f"{scratch_dir}/out").collect():
        stored.setdefault(r.doc_id, []).append(r.ids)
    assert {i: sorted(x) for i, x in stored.items()} == wanted
    index = sorted(token_index(spark, f"{scratch_dir}/out").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in index] == sorted(i for i, *_ in rows)
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1].tolist()]
    for r in index:
        assert r.ids_crc32 in [zlib.crc32(np.array(x, "<u4").tobytes()) for x in wanted[r.doc_id]]


def test_empty_table(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/out", PATH)
    assert token_index(spark, f"{scratch_dir}/out").collect() == []
