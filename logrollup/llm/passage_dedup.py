"""Find passages that several documents share, small changes included.

Each position of a text stands for the five-word shingle that begins there. Two passages of 50 words with
80 percent of their shingles in common differ in one place at most, and longer ones in few, so they share
a run of COMMON_RUN positions word for word. Every stretch of that length has a least hash value, and a
text's compact windows name a position with this value for each of its stretches. So both texts have a
window with the same value inside the run, and windows with equal values are all that need comparing.
Where a text repeats itself, passages can have the same shingles without such a run. These texts also get
the windows of whole passages, for several hash functions.

Exact copies among them are tied by a fingerprint. The others are compared until every window has a
similar one in a smaller document, if there is any, and no two similar windows are left in different
classes. The passages around the shared positions are then measured in the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.llm.components import stars
from logrollup.llm.shingles import WORDS_PER_SHINGLE, mixed, shingle_positions
from logrollup.llm.working import in_small_batches, known_small, settled

PASSAGE_WORDS = 50
HASHES = 3
#: Positions that similar passages share without a change between them.
COMMON_RUN = 21
#: Share of shingles that two passages have in common.
SIMILARITY = 0.8
#: Groups of min-hash values that are searched one by one.
FRAGMENTS = 256
#: Pairs of windows that are compared at once.
PAIRS_AT_ONCE = 256
#: Places in the table of a window's shingles.
_PLACES = 512
_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64))
#: Windows that are searched at once, unless more have the same least value.
_WINDOWS_AT_ONCE = 20_000

WINDOW = np.dtype([("value", "<u8"), ("doc_id", "<i8"), ("at", "<i4"), ("content", "<u8")])


def compact_windows(values: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(least position, begin, end) windows, from the top of the tree, so that each stretch of width has its least value.

    Of equal least values as many stand as it takes for every such stretch to hold one.
    """
    found, ranges = [], [(0, len(values))] if len(values) >= width else []
    ordered = np.sort(values)
    repeated = set(ordered[1:][ordered[1:] == ordered[:-1]].tolist())
    while ranges:
        begin, end = ranges.pop()
        part = values[begin:end]
        taken = [int(part.argmin())]
        if repeated and int(part[taken[0]]) in repeated:
            equal = np.flatnonzero(part == part[taken[0]])
            while taken[-1] != equal[-1]:
                after, beyond = np.searchsorted(equal, (taken[-1], taken[-1] + width), "right").tolist()
                taken.append(int(equal[max(after, beyond - 1)]))
        edges = [begin - 1, *[begin + i for i in taken], end]
        for i in range(1, len(edges)):
            if i < len(edges) - 1:
                found.append((edges[i], edges[i - 1] + 1, edges[i + 1]))
            if edges[i] - edges[i - 1] > width:
                ranges.append((edges[i - 1] + 1, edges[i]))
    return found


def _windows_of(doc_id: int, shingles: np.ndarray, width: int) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)))
    found = [(shingles, min(COMMON_RUN, width))]
    if len(np.unique(shingles)) < len(shingles):
        found += [(mixed(shingles ^ seed), width) for seed in _SEEDS]
    places = [np.array([at for at, _, _ in compact_windows(values, least)], np.int64) for values, least in found]
    at = np.concatenate(places)
    rows = np.zeros(len(at), WINDOW)
    rows["value"] = np.concatenate([values[i] for (values, _), i in zip(found, places, strict=True)])
    rows["doc_id"], rows["at"] = doc_id, at
    # What lies within a passage's reach of the least position, at least width shingles.
    rows["content"] = sums[np.minimum(len(shingles), at + width)] - sums[np.maximum(0, at - width + 1)]
    return rows


def _by_fragment(rows: np.ndarray) -> pa.RecordBatch:
    fragment = mixed(rows["value"]) // np.uint64(2**64 // FRAGMENTS)  # as they are, least values crowd at the low end
    order = np.argsort(fragment, kind="stable")
    rows, ends = rows[order], np.searchsorted(fragment[order], np.arange(FRAGMENTS + 1, dtype=np.uint64))
    some = [f for f in range(FRAGMENTS) if ends[f + 1] > ends[f]]
    packed = [rows[ends[f] : ends[f + 1]].tobytes() for f in some]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(packed, pa.binary())], ["fragment", "windows"])


def _packed_windows(width: int):
    """A batch's windows as one row per fragment of the min-hash values."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, WINDOW)]
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_positions(batch["text"]), strict=True):
                if doc_id is not None and len(shingles) >= width:
                    found.append(_windows_of(doc_id, shingles, width))
            yield _by_fragment(np.concatenate(found))

    return pack


MEETING = "doc_id long, at int, other_id long, other_at int, value long"


def _meetings(table: pa.Table) -> pa.Table:
    """Windows whose least value other documents have too.

    Of windows with the same content, each is tied to that of the next smaller document. The smallest
    has no other_id yet if the value also comes with other contents.
    """
    rows = np.frombuffer(b"".join(table["windows"].to_pylist()), WINDOW)
    rows = rows[np.lexsort((rows["at"], rows["doc_id"], rows["content"], rows["value"]))]
    # Of a document's windows with the same content, the first is kept.
    rows = rows[np.sort(np.unique(rows[["value", "content", "doc_id"]], return_index=True)[1])]
    copy = np.zeros(len(rows), bool)
    copy[1:] = (rows["value"][1:] == rows["value"][:-1]) & (rows["content"][1:] == rows["content"][:-1])
    first = rows[~copy]
    _, group, contents = np.unique(first["value"], return_inverse=True, return_counts=True)
    first = first[contents[group] > 1]
    a, b = np.concatenate((rows[copy], first)), rows[np.flatnonzero(copy) - 1]
    columns = [pa.array(np.ascontiguousarray(a[name])) for name in ("doc_id", "at")]
    columns += [pa.concat_arrays([pa.array(np.ascontiguousarray(b[name])), pa.nulls(len(first), kind)]) for name, kind in (("doc_id", pa.int64()), ("at", pa.int32()))]
    columns.append(pa.array(a["value"].astype(np.int64)))
    return pa.table(columns, [x.split()[0] for x in MEETING.split(", ")])


#: Two sets of n shingles with similarity s have 2 * s / (1 + s) * n in common. Where changes lie close
#: together, a stretch that allows more of them can still be similar enough.
_SHARES = (2 * SIMILARITY / (1 + SIMILARITY), SIMILARITY)


def _stretches(known: np.ndarray, outside: np.ndarray | bool, at: int, share: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """In every row the stretch around position at, of width or more, that has most known positions above share.

    No stretch reaches outside the text if width positions around at lie in it.
    """
    gain = np.where(known, round(10_000 * (1 - share)), round(-10_000 * share)) - np.int64(10**9) * outside
    score = np.pad(np.cumsum(gain, axis=1), ((0, 0), (1, 0)))
    best_after = np.maximum.accumulate(score[:, ::-1], axis=1)[:, ::-1]
    begins = np.arange(min(at, known.shape[1] - width), -1, -1)
    begin = begins[(best_after[:, np.maximum(at + 1, begins + width)] - score[:, begins]).argmax(1)]
    least_end = np.maximum(at + 1, begin + width)
    reached = (score == np.take_along_axis(best_after, least_end[:, None], 1)) & (np.arange(score.shape[1]) >= least_end[:, None])
    return begin, reached.argmax(1)


def _surroundings(width: int) -> np.dtype:
    return np.dtype([("value", "<u8"), ("doc_id", "<i8"), ("at", "<i4"), ("near", "<u4", (2 * width - 1,))])


def _packed_surroundings(width: int):
    """The shingles around each window's least position, as one row per fragment; 0 lies outside the text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, _surroundings(width))]
            for doc_id, windows, shingles in zip(batch["doc_id"].to_pylist(), batch["windows"], shingle_positions(batch["text"]), strict=True):
                rows = np.zeros(len(windows), _surroundings(width))
                rows["value"] = windows.values.field("value").to_numpy().view(np.uint64)
                rows["doc_id"], rows["at"] = doc_id, windows.values.field("at").to_numpy()
                padded = np.pad(shingles.astype(np.uint32) | np.uint32(1), width - 1)
                rows["near"] = np.lib.stride_tricks.sliding_window_view(padded, 2 * width - 1)[rows["at"]]
                found.append(rows)
            yield _by_fragment(np.concatenate(found))

    return pack


def _distinct(values: np.ndarray) -> np.ndarray:
    """The number of different values from 0 in every row."""
    values = np.sort(values, axis=1)
    return ((values[:, 1:] != values[:, :-1]) & (values[:, 1:] >= 0)).sum(1) + (values[:, 0] >= 0)


def _similar(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether the middles of a[i] and b[i] lie in similar passages, measured as in shared_passages().

    -1 stands for places outside the text.
    """
    same = (a[:, :, None] == b[:, None, :]) & (a >= 0)[:, :, None]
    found, places = np.zeros(len(a), bool), np.arange(a.shape[1])

    def stretch(known: np.ndarray, text: np.ndarray, share: float) -> np.ndarray:
        begin, end = _stretches(known, text < 0, width - 1, share, width)
        return (places >= begin[:, None]) & (places < end[:, None])

    for share in _SHARES:
        in_b = stretch(same.any(1), b, share)
        in_a = stretch((same & in_b[:, None, :]).any(2), a, share)
        in_b = stretch((same & in_a[:, :, None]).any(1), b, share)
        one, two = np.where(in_a, a, -1), np.where(in_b, b, -1)
        either = _distinct(np.concatenate((one, two), axis=1))
        found |= _distinct(one) + _distinct(two) - either >= SIMILARITY * either
    return found


def _least_distinct(shingle: np.ndarray, width: int) -> np.ndarray:
    """The fewest different shingles that a stretch of width around each row's middle can have."""
    least = np.full(len(shingle), width)
    repeats = np.flatnonzero(_distinct(shingle) < (shingle >= 0).sum(1))
    for start in range(0, len(repeats), PAIRS_AT_ONCE):
        rows = repeats[start : start + PAIRS_AT_ONCE]
        for begin in range(width):
            part = shingle[rows, begin : begin + width]
            least[rows] = np.minimum(least[rows], np.where((part < 0).any(1), width, _distinct(part)))
    return least


def _same_around(a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether the middles of a[i] and b[i] lie in width or more places that are equal one by one."""
    other = np.pad((a != b) | (a < 0), ((0, 0), (1, 1)), constant_values=True)
    return other[:, width:].argmax(1) + other[:, width::-1].argmax(1) > width


def _pairs_similar(shingle: np.ndarray, table: np.ndarray, least: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether windows a[i] and b[i] lie in similar passages; table says which places a window's shingles take.

    least is the number of different shingles that any passage around a window has.
    """
    found = np.zeros(len(a), bool)
    for start in range(0, len(a), 16 * PAIRS_AT_ONCE):
        i = np.arange(start, min(start + 16 * PAIRS_AT_ONCE, len(a)))
        one, two = shingle[a[i]], shingle[b[i]]
        found[i] = _same_around(one, two, width)
        # Similar passages have at least this many positions in common; the table never counts too few.
        known = [(table[x[i][:, None], y % _PLACES] & (y >= 0)).sum(1) for x, y in ((a, two), (b, one))]
        open_ = np.flatnonzero(~found[i] & (np.minimum(*known) >= SIMILARITY * width))
        for first in range(0, len(open_), PAIRS_AT_ONCE):
            j = open_[first : first + PAIRS_AT_ONCE]
            common = _distinct(np.where((one[j][:, :, None] == two[j][:, None, :]).any(2), one[j], -1))
            j = j[common >= SIMILARITY * np.maximum(least[a[i[j]]], least[b[i[j]]])]
            if len(j):
                found[i[j]] = _similar(one[j], two[j], width)
    return found


def _similar_links(group: np.ndarray, doc_id: np.ndarray, shingle: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (window, window of a smaller document) between similar windows of a group.

    Rows are ordered by group and document. In turn, each window of a group is compared with the later ones, but for
    those that already have a link to a smaller document and are tied to it through others.
    """
    table = np.zeros((len(shingle), _PLACES), bool)
    np.put_along_axis(table, shingle % _PLACES, True, axis=1)
    least = _least_distinct(shingle, width)
    source, rows = np.searchsorted(group, group), np.arange(len(group))
    tied, linked = np.arange(len(group)), np.zeros(len(group), bool)
    links, sources = [np.zeros((2, 0), np.int64)], 1
    while len(rows := rows[rows > source[rows]]):
        asked = [np.zeros((2, 0), np.int64)]
        for of in (source[rows] + i for i in range(sources)):
            open_ = (of < rows) & (doc_id[np.minimum(of, rows)] != doc_id[rows])
            open_[open_] = ~(linked[rows[open_]] & (tied[rows[open_]] == tied[of[open_]]))
            asked.append(np.stack((rows[open_], of[open_])))
        a, b = np.concatenate(asked, axis=1)
        similar = _pairs_similar(shingle, table, least, a, b, width)
        a, b = a[similar], b[similar]
        if len(a):
            # One link to each class is enough.
            first = np.unique(np.stack((a, tied[b])), axis=1, return_index=True)[1]
            a, b = a[first], b[first]
            links.append(np.stack((a, b)))
            linked[a] = True
            into = np.arange(len(group))
            nodes, roots = stars(tied[a], tied[b])
            into[nodes] = roots
            tied = into[tied]
        source[rows] += sources
        sources = max(1, min(2 * sources, 32, 500_000 // len(rows)))
        # A group is done when all its later windows have a link and are tied together.
        begins = np.flatnonzero(np.diff(group[rows], prepend=-1))
        sizes = np.diff(begins, append=len(rows))
        left = ~linked[rows] | (tied[rows] != np.repeat(tied[rows[begins]], sizes))
        rows = rows[np.repeat(np.logical_or.reduceat(left, begins), sizes)]
    a, b = np.concatenate(links, axis=1)
    return a, b


def _partners(width: int):
    """Links between windows with the same least value and similar passages around it.

    They tie all similar windows together, and each to one of a smaller document if any is similar.
    """

    def links(rows: np.ndarray) -> np.ndarray:
        group = np.unique(rows["value"], return_inverse=True)[1].astype(np.uint64)
        _, shingle, counts = np.unique((group[:, None] << np.uint64(32)) | rows["near"], return_inverse=True, return_counts=True)
        shingle = np.where(rows["near"] > 0, shingle.reshape(rows["near"].shape), -1).astype(np.int32)
        # A shingle that no other window of the group has can't be shared.
        some = ((shingle >= 0) & (counts[shingle] > 1)).sum(1) >= SIMILARITY * width
        rows = rows[["doc_id", "at"]][some]
        return rows[np.stack(_similar_links(group[some].astype(np.int64), rows["doc_id"], shingle[some], width))]

    def find(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["windows"].to_pylist()), _surroundings(width))
        rows = rows[np.lexsort((rows["at"], rows["doc_id"], rows["value"]))]
        cuts = np.unique(np.searchsorted(rows["value"], rows["value"][::_WINDOWS_AT_ONCE]))
        a, b = np.concatenate([links(part) for part in np.split(rows, cuts[1:])], axis=1)
        columns = [np.ascontiguousarray(x[name]) for x in (a, b) for name in ("doc_id", "at")]
        return pa.table(columns, ["doc_id", "at", "other_id", "other_at"])

    return find


def _passage_around(a: np.ndarray, b: np.ndarray, at: int, other: int, width: int) -> tuple[int, int, int, int, float] | None:
    """The passage around one shared position, if it is similar enough."""

    def stretch(text: np.ndarray, other_text: np.ndarray, place: int, share: float) -> tuple[int, int]:
        begin, end = _stretches(np.isin(text, other_text)[None], False, place, share, width)
        return int(begin[0]), int(end[0])

    for share in _SHARES:
        other_begin, other_end = stretch(b, a, other, share)
        begin, end = stretch(a, b[other_begin:other_end], at, share)
        other_begin, other_end = stretch(b, a[begin:end], other, share)
        one, two = np.unique(a[begin:end]), np.unique(b[other_begin:other_end])
        common = len(np.intersect1d(one, two, assume_unique=True))
        similarity = common / (len(one) + len(two) - common)
        if similarity >= SIMILARITY:
            return begin, end, other_begin, other_end, similarity
    return None


def _equal_around(a: np.ndarray, b: np.ndarray, at: int, other: int, width: int) -> bool:
    """Whether a shared position lies in width or more that are equal one by one."""
    before, after = min(at, other, width), min(len(a) - at, len(b) - other, width)
    changes = np.flatnonzero(a[at - before : at + after] != b[other - before : other + after])
    i = int(np.searchsorted(changes, before))
    return (changes[i] if i < len(changes) else before + after) - (changes[i - 1] + 1 if i else 0) >= width


def shared_passages(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int]], width: int) -> list[tuple[int, int, int, int, float]]:
    """Passages (begin, end, other begin, other end, similarity) around shared positions of two texts.

    Where the longest stretch is not similar enough, what lies within width of the position is measured.
    Equal passages come first; what is only similar with one of them inside is not a further passage.
    """
    found: list[tuple[int, int, int, int, float]] = []
    equal = [_equal_around(a, b, at, other, width) for at, other in places]
    for changed, (at, other) in sorted(zip((not e for e in equal), places, strict=True)):
        if any(begin <= at < end for begin, end, *_ in found):
            continue
        passage = _passage_around(a, b, at, other, width)
        if not passage:
            x, y = max(0, at - width + 1), max(0, other - width + 1)
            passage = _passage_around(a[x : at + width], b[y : other + width], at - x, other - y, width)
            passage = passage and (passage[0] + x, passage[1] + x, passage[2] + y, passage[3] + y, passage[4])
        if passage and not (changed and any(begin < passage[1] and passage[0] < end for begin, end, *_ in found)):
            found.append(passage)
    return found


PASSAGE = "doc_id long, begin int, end int, other_id long, other_begin int, other_end int, similarity double"


def _measured(width: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids = zip(batch["doc_id"].to_pylist(), batch["other_id"].to_pylist(), batch["places"].to_pylist(), strict=True)
            texts = zip(shingle_positions(batch["text"]), shingle_positions(batch["other_text"]), strict=True)
            for (doc_id, other_id, places), (a, b) in zip(ids, texts, strict=True):
                for begin, end, other_begin, other_end, similarity in shared_passages(a, b, list(zip(places[::2], places[1::2], strict=True)), width):
                    more = WORDS_PER_SHINGLE - 1
                    rows.append((doc_id, begin, end + more, other_id, other_begin, other_end + more, similarity))
            names = [x.split()[0] for x in PASSAGE.split(", ")]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return measure


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least passage_words words that also stand in another document.

    docs needs doc_id (long, not repeated) and text; other columns are ignored. A row says that words
    begin to end of doc_id repeat words other_begin to other_end of other_id, a smaller id, with at
    least SIMILARITY of their shingles in common. Where many documents share a passage, each has a row
    with a smaller one that is similar to it, but not with all of them; the rows still tie together all that
    are similar. Null, empty and shorter texts
    have no passages; rows without doc_id are left out; repeats within one document don't count.
    """
    width = passage_words - WORDS_PER_SHINGLE + 1
    docs = in_small_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    packed = docs.mapInArrow(_packed_windows(width), "fragment int, windows binary")
    meetings = settled(packed.groupBy("fragment").applyInArrow(_meetings, MEETING))
    single = meetings.where("other_id is null").groupBy("doc_id").agg(F.collect_list(F.struct("value", "at")).alias("windows"))
    around = docs.join(known_small(settled(single)), "doc_id").select("doc_id", "windows", "text").mapInArrow(_packed_surroundings(width), "fragment int, windows binary")
    partners = around.groupBy("fragment").applyInArrow(_partners(width), "doc_id long, at int, other_id long, other_at int")
    pairs = meetings.where("other_id is not null").drop("value").union(partners).groupBy("doc_id", "other_id")
    pairs = settled(pairs.agg(F.flatten(F.sort_array(F.collect_set(F.array("at", "other_at")))).alias("places")))
    texts = docs.join(known_small(settled(pairs.select("doc_id").union(pairs.select("other_id")).distinct())), "doc_id")
    both = pairs.join(texts, "doc_id").join(texts.toDF("other_id", "other_text"), "other_id")
    return both.select("doc_id", "other_id", "places", "text", "other_text").mapInArrow(_measured(width), PASSAGE)
