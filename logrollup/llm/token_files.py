"""Write token ids of texts to compact files and read them back.

The output folder holds one row per segment of consecutive documents, in Parquet so that Spark
commits it as a whole and any number of tasks can read it. A segment's ``payload`` is binary: ids in
blocks of BLOCK_IDS, each stored as patched frame of reference. A block keeps its least id, packs
every id's distance from it into as many bits as PACKED_PERCENT of the ids need, and lists the
others (outliers) separately with their position. ``block_starts`` gives the byte at which each
block begins, so a reader can seek to any id.

Block layout, little-endian: least id (4 bytes), number of ids (2), bits per id (1), spare (1),
number of outliers (2), spare (2), outlier positions (2 each), outlier distances (4 each), packed
distances (lowest bit first).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrollup.llm.byte_level import words_apart
from logrollup.llm.working import in_small_batches

BLOCK_IDS = 1024
PACKED_PERCENT = 95
#: Texts that are encoded together.
TEXTS_AT_ONCE = 250
#: A segment is closed once it holds this many ids; a document is never split.
SEGMENT_IDS = 16_384
#: Distinct words whose ids a Python worker keeps.
KEPT_WORDS = 400_000

_HEAD = np.dtype([("least", "<u4"), ("n", "<u2"), ("bits", "u1"), ("spare", "u1"), ("outliers", "<u2"), ("spare2", "<u2")])


def pack_block(ids: np.ndarray) -> bytes:
    """One block of 1 to BLOCK_IDS ids as bytes."""
    least = ids.min()
    away = (ids - least).astype("<u4")
    typical = np.partition(away, at := (len(away) - 1) * PACKED_PERCENT // 100)[at]
    bits = int(typical).bit_length()
    outliers = np.flatnonzero(away >> np.uint32(bits)) if bits < 32 else np.empty(0, np.int64)
    head = np.array([(least, len(ids), bits, 0, len(outliers), 0)], _HEAD).tobytes()
    exceptions = outliers.astype("<u2").tobytes() + away[outliers].tobytes()
    if not bits:
        return head + exceptions
    planes = np.unpackbits(away.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return head + exceptions + np.packbits(planes.reshape(-1), bitorder="little").tobytes()


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of the block at the start of data."""
    head = np.frombuffer(data, _HEAD, 1)[0]
    n, bits, outliers, at = int(head["n"]), int(head["bits"]), int(head["outliers"]), _HEAD.itemsize
    places = np.frombuffer(data, "<u2", outliers, at)
    distances = np.frombuffer(data, "<u4", outliers, at + 2 * outliers)
    away = np.zeros(n, np.uint32)
    if bits:
        packed = np.frombuffer(data, np.uint8, (n * bits + 7) // 8, at + 6 * outliers)
        planes = np.zeros((n, 32), np.uint8)
        planes[:, :bits] = np.unpackbits(packed, count=n * bits, bitorder="little").reshape(n, bits)
        away = np.packbits(planes, axis=1, bitorder="little").view("<u4").reshape(-1).copy()
    away[places] = distances
    return away + head["least"]


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All ids as consecutive blocks, and the byte at which each begins."""
    blocks = [pack_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join(blocks), starts.tolist()


def unpack(payload: bytes, starts: list[int]) -> np.ndarray:
    view = memoryview(payload)
    return np.concatenate([np.empty(0, np.uint32), *(unpack_block(view[s:]) for s in starts)])


class Encoder:
    """Token ids of texts, as the tokenizer file gives them without added special tokens.

    Byte-level tokenizers encode each word with the space before it by itself, so the ids of words
    seen before are looked up. Texts with a special token's string, or with other white space beside
    a space, go to the library whole, and so does everything with any other kind of tokenizer.
    """

    def __init__(self, path: str):
        import json

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, "rb") as file:
            settings = file.read()
        self.tokenizer = Tokenizer.from_str(settings.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(settings)
        before = settings.get("pre_tokenizer") or {}
        by_word = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        tab = self.tokenizer.encode("\t", add_special_tokens=False).ids
        self.tab = tab[0] if by_word and not settings.get("normalizer") and len(tab) == 1 else None
        self.special = [token["content"] for token in settings.get("added_tokens", [])]
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: list[str]) -> None:
        """Look up new words in one call, as a text with tabs between them: a tab is always a token."""
        odd = [word for word in words if "\t" in word or not word]
        self.known.update(zip(odd, self._whole(odd), strict=True))
        words = [word for word in words if "\t" not in word and word]
        if words:
            ids = np.frombuffer(self._whole(["\t".join(words)])[0], "<u4")
            tabs = 4 * np.flatnonzero(ids == self.tab)
            parts, begins, ends = ids.tobytes(), [0, *(tabs + 4).tolist()], [*tabs.tolist(), 4 * len(ids)]
            self.known.update((word, parts[a:b]) for word, a, b in zip(words, begins, ends, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words: list[list[str] | None] = []
        for text in texts:
            words.append(words_apart(text) if self.tab and not any(s in text for s in self.special) else None)
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        self._learn(list(set().union(*filter(None, words)) - self.known.keys()))
        known = self.known.__getitem__
        return [b"".join(map(known, own)) if own else self._whole([text])[0] for own, text in zip(words, texts, strict=True)]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder for a tokenizer file, one per Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


SEGMENTS = (
    "file int, segment int, first_id long, doc_ids array<long>, lengths array<int>, "
    "block_starts array<int>, payload binary"
)


def _segments(tokenizer: str, end_id: int):
    """Segments of a task's documents, which come in the order of their ids."""
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema(
        [("file", pa.int32()), ("segment", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
        + [("lengths", pa.list_(pa.int32())), ("block_starts", pa.list_(pa.int32())), ("payload", pa.binary())]
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file = encoder(tokenizer).encode, TaskContext.get().partitionId()
        segment, first, held = 0, 0, 0
        doc_ids: list[int] = []
        parts: list[bytes] = []

        def closed() -> pa.RecordBatch:
            payload, starts = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = [file, segment, first, doc_ids, [len(x) // 4 for x in parts], starts, payload]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for some in (batch[i : i + TEXTS_AT_ONCE] for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
                texts = [text or "" for text in some["text"].to_pylist()]
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encode(texts), strict=True):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield closed()
                        segment, first, held, doc_ids, parts = segment + 1, first + held, 0, [], []
        if doc_ids:
            yield closed()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of every text, each followed by end_id, to a new folder in ascending doc_id order.

    docs needs doc_id and text; a null text is empty and has only the end id. Rows that repeat a
    doc_id stay separate and lie next to each other; rows without doc_id come first. ``file`` counts
    ranges of doc_id upwards, ``segment`` the segments within one, and ``first_id`` says how many ids
    of the file lie before the segment. A lost task writes its range again, and Spark commits each once.
    """
    texts = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_segments(tokenizer, end_id), SEGMENTS).write.option("compression", "none").parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["payload"], row["block_starts"]).astype("<u4", copy=False)
            ends = np.cumsum(row["lengths"])
            begins = ends - np.array(row["lengths"])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            columns = {"doc_id": row["doc_ids"], "file": [row["file"]] * len(ends), "start": row["first_id"] + begins}
            columns |= {"n_tokens": row["lengths"], "ids_crc32": sums}
            kinds = {"file": pa.int32()}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items()})


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder of token files: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, n_tokens its own with the end id, and ids_crc32
    is the checksum of its ids as little-endian unsigned 32-bit integers, all from the stored blocks.
    """
    stored = in_small_batches(spark.read.schema(SEGMENTS).parquet(folder))
    held = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = stored.groupBy("file").agg(F.sum(held).alias("ids"))
    before = totals.select("file", (F.sum("ids").over(Window.orderBy("file")) - F.col("ids")).alias("before"))
    found = stored.mapInArrow(_documents, "doc_id long, file int, start long, n_tokens long, ids_crc32 long")
    # One row per file that a task wrote, so the totals are small however many ids there are.
    found = found.join(F.broadcast(before), "file")
    return found.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["payload"], row["block_starts"])
            offsets = pa.array(np.concatenate(([0], np.cumsum(row["lengths"]))), pa.int32())
            ids = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), ids], ["doc_id", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder of token files, its doc_id and ids (the end id included)."""
    return in_small_batches(spark.read.schema(SEGMENTS).parquet(folder)).mapInArrow(_ids, "doc_id long, ids array<long>")
