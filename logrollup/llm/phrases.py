"""Find collocations: short word sequences that occur together far more often than apart.

Phrases are counted by dynamic itemset counting. The documents form a few shards that are read in turn,
over and over. Words are counted from the first shard on; a longer phrase joins in as soon as both
phrases that it consists of, without its last and without its first word, have reached the least count.
Every phrase is counted for exactly one cycle of shards, whenever it started, so all counts are exact.

Tasks know which phrases have reached the least count from an array of fixed size that maps a phrase's
hash to the step in which that happened. Two phrases may share a place in it; then some phrases are
counted that need not be, and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrollup.llm.shingles import mixed
from logrollup.session import new_run_dir

SHARDS = 2
#: Places of the array that tells when phrases became frequent (one byte each).
PLACES = 2**24
#: Text that a task splits into words at once.
CHUNK_BYTES = 8_000_000
NEVER = 255

_BREAKS = b".,;:!?\n\v\f\r"
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(b" \t" + _BREAKS)] = False
_BREAK = np.zeros(256, bool)
_BREAK[list(_BREAKS)] = True


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of the texts in order, the text each is from, and a number for the piece it stands in.

    A-Z are lower-cased. Pieces end at . , ; : ! ? and line breaks and with the text, words also at spaces
    and tabs. Null texts have no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = pa.concat_arrays([texts])  # without an offset into shared buffers
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _LOWERED[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    in_word = _IN_WORD[data]
    starts, ends = in_word.copy(), np.zeros(len(data) + 1, bool)
    starts[1:] &= ~in_word[:-1]
    ends[1:] = in_word
    ends[1:-1] &= ~in_word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges], ends[edges] = in_word[edges], in_word[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(_BREAK[data])[starts] + text
    letters, bounds = data[in_word], np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode(), text, piece


def _joined_hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the phrases that two overlapping or adjacent phrases make up together."""
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + last)


def _word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(PLACES)).astype(np.int64)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct hash, and how often it occurs."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    bounds = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
    return order[bounds[:-1]], np.diff(bounds)


def _tallied(texts: pa.Table, step: int, shards: int, longest: int, since: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each phrase that is counted in this step stands in the texts, and all words per language.

    Within these texts, phrases with equal 64-bit hashes count as equal.
    """
    lang, texts = texts["lang"].combine_chunks().dictionary_encode(), texts["text"].combine_chunks()
    words, text, piece = split_words(texts)
    lang_of, ids = lang.indices.to_numpy()[text], words.indices.to_numpy()
    hashes = _joined_hash(_word_hashes(lang.dictionary.cast(pa.binary()))[lang_of], _word_hashes(words.dictionary)[ids])
    started = np.zeros(len(ids), np.uint8)
    if step <= shards:
        n = np.bincount(lang_of, minlength=len(lang.dictionary))
        yield _keyed([0] * len(n), lang.dictionary, pa.array([""] * len(n)), n)
    for length in range(1, longest + 1):
        if length > 1:
            # phrases that begin at each word, from the two in them that are one word shorter
            whole = piece[: len(piece) - length + 1] == piece[length - 1 :]
            frequent = since[_places(hashes)]
            started = np.where(whole, np.maximum(frequent[:-1], frequent[1:]), NEVER)
            hashes = _joined_hash(hashes[:-1], hashes[1:])
        counted = np.flatnonzero((started < step) & (started >= step - min(shards, step)))
        if len(counted):
            first, count = _distinct(hashes[counted])
            first = counted[first]
            phrase = [words.dictionary.take(pa.array(ids[first + i])) for i in range(length)]
            yield _keyed(started[first], lang.dictionary.take(pa.array(lang_of[first])), pc.binary_join_element_wise(*phrase, b" "), count)
        if len(hashes) < 2:
            return


def _keyed(started: np.ndarray, lang: pa.Array, phrase: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    """Counts by a single text: the step before a phrase's first one (three digits), language, tab, phrase."""
    digits = pa.array([b"%03d" % i for i in range(256)]).take(pa.array(started, pa.uint8()))
    key = pc.binary_join_element_wise(pc.binary_join_element_wise(digits, lang.cast(pa.binary()), b""), phrase.cast(pa.binary()), b"\t")
    return pa.RecordBatch.from_arrays([key.cast(pa.string()), pa.array(count, pa.int64())], ["key", "count"])


def _counter(step: int, shards: int, longest: int, since):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                held.append(part)
                size += part["text"].nbytes
                if size >= CHUNK_BYTES:
                    yield from _tallied(pa.Table.from_batches(held), step, shards, longest, since.value)
                    held, size = [], 0
        if held:
            yield from _tallied(pa.Table.from_batches(held), step, shards, longest, since.value)

    return count


def _frequent_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of phrases in the array of frequent ones, from their text."""
    for batch in batches:
        hashes = np.empty(len(batch), np.uint64)
        size = batch["words"].to_numpy()
        lang = _word_hashes(batch["lang"].cast(pa.binary()))
        words = pc.split_pattern(batch["phrase"], " ")
        for length in np.unique(size):
            own = np.flatnonzero(size == length)
            each = words.take(pa.array(own)).flatten().cast(pa.binary())
            level = _joined_hash(lang[own][:, None], _word_hashes(each).reshape(-1, length))
            while level.shape[1] > 1:
                level = _joined_hash(level[:, :-1], level[:, 1:])
            hashes[own] = level[:, 0]
        yield pa.RecordBatch.from_pydict({"place": _places(hashes)})


def _mark(since: np.ndarray, frequent: DataFrame, step: int) -> bool:
    """Note the step for phrases that were not frequent before; says whether there are any."""
    places = frequent.select("lang", "phrase", "words").mapInArrow(_frequent_places, "place long")
    bits = places.groupBy(F.shiftright("place", 5).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 31 as int)))").alias("bits"))
    bits = bits.toArrow()  # one row for 32 places at most
    given = bits["bits"].to_numpy()[:, None] >> np.arange(32) & 1
    row, bit = np.nonzero(given)
    places = bits["word"].to_numpy()[row] * 32 + bit
    new = places[since[places] == NEVER]
    since[new] = step
    return len(new) > 0


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all frequent phrases of one word up to longest words, and all words per language.

    docs needs doc_id, text and lang (null: und). Returns (lang, phrase, words, count) for the phrases that
    stand at least least times in the texts of a language, and (lang, n) with n the number of all words.
    """
    spark = docs.sparkSession
    lang, shard = F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.pmod(F.xxhash64("doc_id"), F.lit(shards))
    docs = docs.select(lang.alias("lang"), "text", shard.alias("shard")).where("text != ''")
    started, phrase = F.substring("key", 1, 3).cast("int"), F.substring_index("key", "\t", -1)
    since = np.full(PLACES, NEVER, np.uint8)
    folder, finished, unfinished = new_run_dir(spark, "phrases"), [], None
    step, last_new = 0, 0
    while step < last_new + shards:
        step += 1
        known = spark.sparkContext.broadcast(since)
        rows = docs.where(F.col("shard") == (step - 1) % shards).select("lang", "text")
        rows = rows.mapInArrow(_counter(step, shards, longest, known), "key string, count long")
        if unfinished is not None:
            rows = rows.unionByName(unfinished)
        rows = rows.groupBy("key").agg(F.sum("count").alias("count"))
        # what has been counted for a full cycle without getting frequent is done with
        done = started + shards <= step
        rows.where(~done | (F.col("count") >= least) | (phrase == "")).write.parquet(f"{folder}/{step}")
        known.destroy()
        rows = spark.read.schema("key string, count long").parquet(f"{folder}/{step}")
        unfinished, complete = rows.where(~done), rows.where(done)
        finished.append(complete)
        named = rows.where((F.col("count") >= least) & (phrase != "")).select(*_named(phrase), "count")
        if _mark(since, named.where(F.col("words") < longest), step):
            last_new = step
    counts = finished[0]
    for part in finished[1:]:
        counts = counts.unionByName(part)
    words = counts.where(phrase == "").select(_named(phrase)[0], F.col("count").alias("n")).where("n > 0")
    return counts.where(phrase != "").select(*_named(phrase), "count"), words


def _named(phrase: Column) -> tuple[Column, Column, Column]:
    """Language, phrase and its number of words from a key."""
    lang = F.expr("substring(key, 4, length(key) - length(substring_index(key, '\t', -1)) - 4)")
    return lang.alias("lang"), phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("words")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The top phrases of two words up to longest words of each language.

    docs needs doc_id, text and lang (null: und); other columns are ignored and null texts are empty. Columns: lang,
    rank, phrase, a (its count), l and r (counts of its first part and of the rest), n (all words of the
    language), score = floor(1,000,000 * a * a / (l * r)) at the cut where that is lowest (ties: shortest
    first part). Phrases that stand in a longer one for at least half of their count are left out. Order: score, a,
    then phrase by its bytes. Repeated documents count each time.
    """
    counts, totals = phrase_counts(docs, longest, least)
    word = F.split("phrase", " ")
    phrases = counts.where("words > 1").withColumnRenamed("count", "a").withColumn("word", word)

    part = lambda start, size: F.array_join(F.slice("word", start, size), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns({"over": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact["l"] * exact["r"]})
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").select("lang", F.col("a").alias("outer"), "words", "word")
    inner = inner.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("outer").alias("outer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("outer is null or 100 * outer < 50 * a")

    best = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
