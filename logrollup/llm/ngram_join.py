"""Exact self-join of texts on the Jaccard similarity of their word n-gram sets.

All distinct shingles have one global order: those that many texts share come last, the rest by
fingerprint. The order is cut into fragments. Each fragment counts on its own how many of the first
``n - ceil(t * n) + 1 + n // MARGIN`` shingles of two sets it finds in both; these partial overlaps are
summed per pair, and a pair whose sum is too small for a similarity of t is dropped. What remains ties texts to
families. Within a family every pair is compared by its whole sets, again by vertical cuts: overlaps
are counted over one range of shingles at a time and summed. Large families are dealt out in blocks,
and only links leave a task, as stars. Nothing is capped or sampled, so the links are all there are.

A shingle that more than CROWD sets have among their first yields no pairs. Two similar sets of n shingles
have over ``n // MARGIN`` first ones in common, so if crowds hide that they are similar, both sets are in many. Only
such sets are searched once more, by themselves, and what still crowds is chained in order of size, which ties any
two that may be similar. A line that texts share by chance thus ties few of them, however many texts there are.
Wide families are split all the same: a signature of about one bit per shingle tells which sets differ too
much, and only texts that it can't tell apart stay in one family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrollup.llm.components import connected_components, stars
from logrollup.llm.shingles import mixed, shingle_sets
from logrollup.llm.working import in_small_batches, known_small, settled

#: Shingles that the order treats as frequent: the most common ones, 16 bytes each on every executor.
FREQUENT = 2**19
#: Shingles among which a task counts repeats at a time.
COUNTED_SHINGLES = 1_500_000
#: Shingles that one fragment of the order holds, on average.
FRAGMENT_SHINGLES = 200_000
#: Sets with the same shingle up to which the overlap of every two of them is counted.
CROWD = 8
#: A set has one more first shingle for this many of its own, so that similar sets have several in common.
MARGIN = 32
#: Texts of a family that one task compares with as many others.
BLOCK_TEXTS = 512
#: Distinct shingles for which overlaps are counted at once.
CUT_SHINGLES = 4096
#: Binary logarithm of the bits in the shortest signature.
LEAST_LEVEL = 9
#: Signatures of up to 2**13 bits that one task compares with as many others; of longer ones, as many bits.
BLOCK_SIGNATURES = 4096
#: Bits of signatures that are compared at once.
COMPARED_BITS = 2**22


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def repeats() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
        held.clear()
        seen = counts > 1
        return pa.RecordBatch.from_pydict({"shingle": values[seen].view(np.int64), "texts": counts[seen]})

    size = 0
    for batch in batches:
        for shingles in shingle_sets(batch["text"]):
            held.append(shingles)
            size += len(shingles)
            if size > COUNTED_SHINGLES:
                yield repeats()
                size = 0
    yield repeats()


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most shared shingles in ascending order, and in how many texts each was counted.

    Each task reports what repeats among its own texts, so a shingle that is rare everywhere may be
    missed. The counts only order the shingles; any order gives the same links.
    """
    counted = docs.select("text").mapInArrow(_repeated, "shingle long, texts long")
    top = counted.groupBy("shingle").agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "shingle").limit(FREQUENT)
    rows = top.toArrow()
    shingles, texts = rows["shingle"].to_numpy().view(np.uint64), rows["texts"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], texts[order]


def _needed(n, percent: int, whole: int = 100):
    """percent / whole of n, rounded up."""
    return -(-n * percent // whole)


def _firsts(n, percent: int):
    """How many shingles of a set of n count as its first."""
    return np.minimum(n, n - _needed(n, percent) + 1 + n // MARGIN)


def _many_crowds(n):
    """In how many crowds a set of n shingles is, at least, if they can hide a similar set."""
    return 1 + n // MARGIN * 3 // 4


def _first_in_order(shingles: np.ndarray, wanted: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The wanted first of a set of shingles in the global order."""
    values, texts = frequent
    if not len(values):
        return shingles[:wanted]
    at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
    weight = np.where(values[at] == shingles, texts[at], 0)
    return shingles[np.argsort(weight, kind="stable")[:wanted]]


def _profiles(frequent, percent: int):
    """Per text its set's size, a 128-bit fingerprint of the set, and the set's first shingles."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, first = [], [], [], []
            for shingles in shingle_sets(batch["text"]):
                n = len(shingles)
                sizes.append(n)
                low.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                high.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                first.append(_first_in_order(shingles, int(_firsts(n, percent)), frequent).tobytes())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(first, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_low", "set_high", "first"])

    return profile


def _flat(columns: list[np.ndarray], order: np.ndarray) -> list[np.ndarray]:
    return [column[order] for column in columns]


def _distinct(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Columns in the order of the first, then the second and so on, each combination of values once."""
    columns = _flat(columns, np.lexsort(columns[::-1]))
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return _flat(columns, new)


def _places(new: np.ndarray) -> np.ndarray:
    """The place of each row in its run, counted from 0; new marks where runs begin."""
    rows = np.arange(len(new))
    return rows - np.maximum.accumulate(np.where(new, rows, 0))


def _cut_order(bits: int):
    """First shingles packed by fragment of the order, with the size and fingerprint of their sets.

    Of a task's sets with the same size and shingle just enough are sent on to make a crowd, and the
    others are linked to the first: set, first set, their size, number of such shingles.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x, np.uint64) for x in batch["first"].to_pylist()]
            lengths = [len(x) for x in sets]
            columns = [np.concatenate([np.empty(0, np.uint64), *sets])]
            columns += [np.repeat(batch[name].to_numpy(), lengths) for name in ("n_shingles", "set_low")]
            shingles, sizes, owners = _distinct(columns)
            new = np.ones(len(shingles), bool)
            new[1:] = (shingles[1:] != shingles[:-1]) | (sizes[1:] != sizes[:-1])
            place = _places(new)
            spare = np.flatnonzero(place > CROWD)
            links = np.stack((owners[spare], owners[spare - place[spare]], sizes[spare]), 1)
            links = np.column_stack(np.unique(links, axis=0, return_counts=True))
            shingles, sizes, owners = _flat([shingles, sizes, owners], place <= CROWD)
            begin = np.searchsorted(shingles >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
            share = np.linspace(0, len(links), 2**bits + 1).astype(int)
            rows = [
                (f, *(x[s:e].tobytes() for x in (shingles, sizes.astype(np.int32), owners)), links[x:y].tobytes())
                for f, (s, e, x, y) in enumerate(zip(begin[:-1], begin[1:], share[:-1], share[1:], strict=True))
                if e > s or y > x
            ]
            arrays = [pa.array([row[i] for row in rows], pa.binary() if i else pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays(arrays, ["fragment", "shingles", "sizes", "owners", "links"])

    return cut


def _needed_among_first(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """How many of their first shingles similar sets of a and b shingles have in common, at least.

    Of the common shingles, those outside the first of a set are no more than the set has left. The
    set whose first shingles end earlier in the order has all others among the first of both.
    """
    common = _needed(a + b, percent, 100 + percent)
    return common - np.maximum(a - _firsts(a, percent), b - _firsts(b, percent))


def _meet(percent: int, chained: bool):
    """Partial overlaps of one fragment: pairs of sets, their common first shingles, and how many they need in all.

    If chained, crowds give links that need none: among the sets with a shingle, in order of size, neighbours are
    linked if the smaller one has enough shingles to be similar to the larger. Otherwise a set in crowds is paired
    with itself, with their number and how many can hide a similar set. Pairs then need fewer common shingles, as
    some may be in crowds.
    """

    def meet(table: pa.Table) -> pa.Table:
        kinds = {"shingles": np.uint64, "sizes": np.int32, "owners": np.int64, "links": np.int64}
        read = {name: np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()}
        shingles, sizes, owners = _distinct([read["shingles"], read["sizes"].astype(np.int64), read["owners"]])
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        crowd = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1] > CROWD if len(new) else new

        def pairs(distance: int, crowded: bool) -> np.ndarray:
            low, high = slice(None, -distance), slice(distance, None)
            met = (shingles[low] == shingles[high]) & (crowd[low] == crowded) & (100 * sizes[low] >= percent * sizes[high])
            return np.stack([x[part][met] for x in (owners, sizes) for part in (low, high)])

        links = read["links"].reshape(-1, 4)
        if chained:
            chain = pairs(1, True)
            nodes, roots = stars(np.concatenate((links[:, 0], chain[0])), np.concatenate((links[:, 1], chain[1])))
            crowds = enough = np.zeros_like(nodes)
        else:
            nodes, row, at = np.unique(np.concatenate((links[:, 0], owners[crowd])), return_index=True, return_inverse=True)
            roots, enough = nodes, _many_crowds(np.concatenate((links[:, 2], sizes[crowd]))[row])
            crowds = np.bincount(at, np.concatenate((links[:, 3], np.ones(crowd.sum()))), len(nodes)).astype(np.int64)
        found = np.concatenate([pairs(distance, False) for distance in range(1, CROWD)], axis=1)
        found[:2] = np.sort(found[:2], axis=0)
        found = found[:, np.lexsort(found[:2])]
        first = np.ones(found.shape[1], bool)
        first[1:] = (found[:2, 1:] != found[:2, :-1]).any(0)
        common = np.diff(np.append(np.flatnonzero(first), len(first)))
        a, b, size_a, size_b = found[:, first]
        needed = _needed_among_first(size_a, size_b, percent)
        if not chained:
            needed += 1 - _many_crowds(np.maximum(size_a, size_b))
        columns = (nodes, a), (roots, b), (crowds, common), (enough, needed)
        return pa.table(dict(zip(("a", "b", "common", "needed"), map(np.concatenate, columns), strict=True)))

    return meet


def _ties(profiles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets, by set_low, that tie together all that are similar."""
    shingles = profiles.agg(F.sum(F.octet_length("first") / 8)).first()[0] or 0
    bits = max(4, int(np.ceil(np.log2(max(1, shingles / FRAGMENT_SHINGLES)))))

    def met(sets: DataFrame, chained: bool) -> DataFrame:
        packed = sets.select("n_shingles", "set_low", "first").mapInArrow(
            _cut_order(bits), "fragment long, shingles binary, sizes binary, owners binary, links binary"
        )
        partial = packed.groupBy("fragment").applyInArrow(_meet(percent, chained), "a long, b long, common long, needed long")
        summed = partial.groupBy("a", "b").agg(F.sum("common").alias("common"), F.min("needed").alias("needed"))
        return settled(summed.where("common >= needed").select("a", "b"))

    ties = met(profiles, False)
    crowded = known_small(ties.where("a = b").select(F.col("a").alias("set_low")))
    return ties.where("a != b").union(met(profiles.join(crowded, "set_low", "left_semi"), True))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set, whether an odd number of its shingles falls on each of 2**level places."""
    for batch in batches:
        own, bits = [], []
        numbers = zip(batch["set_low"].to_pylist(), batch["level"].to_pylist(), shingle_sets(batch["text"]), strict=True)
        for row, (set_low, level, shingles) in enumerate(numbers):
            if int(shingles.sum(dtype=np.uint64).view(np.int64)) == set_low:
                places = (shingles & np.uint64(2**level - 1)).astype(np.int64)
                own.append(row)
                bits.append(np.packbits(np.bincount(places, minlength=2**level) & 1 == 1).tobytes())
        rows = batch.select(["family", "set_low", "n_shingles"]).take(pa.array(own, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(bits, pa.binary())], [*rows.schema.names, "signature"])


def _folded(signature: bytes, level: int) -> np.ndarray:
    """The signature that the same set has at a lower level."""
    bits = np.frombuffer(signature, np.uint8)
    while len(bits) > 2**level // 8:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _maybe_similar(percent: int):
    """Ties between the sets of two blocks whose signatures allow them to be similar, as stars.

    Where signatures differ, one of the sets has a shingle that the other lacks.
    """

    def compare(table: pa.Table) -> pa.Table:
        left, right, level = (table[name][0].as_py() for name in ("left", "right", "level"))
        set_low, sizes, block = (table[name].to_numpy() for name in ("set_low", "n_shingles", "block"))
        signatures = np.stack([_folded(x, level) for x in table["signature"].to_pylist()])
        step = max(1, COMPARED_BITS >> level)

        def parts(number: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            rows = np.flatnonzero(block == number)
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                yield part, np.unpackbits(signatures[part], axis=1).astype(np.float32)

        ties = [np.zeros((2, 0), np.int64)]
        for one, a in parts(left):
            for two, b in parts(right):
                if left == right and two[-1] < one[0]:
                    continue
                differ = a.sum(1)[:, None] + b.sum(1) - 2 * (a @ b.T)
                both = sizes[one][:, None] + sizes[two]
                common = _needed(both, percent, 100 + percent)
                i, j = np.nonzero((differ <= both - 2 * common) & (common <= np.minimum(sizes[one][:, None], sizes[two])))
                ties.append(np.stack(stars(set_low[one[i]], set_low[two[j]])))
        nodes, roots = stars(*np.concatenate(ties, axis=1))
        return pa.table({"a": nodes, "b": roots})

    return compare


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Every row once for each pair of blocks that its own is in; blocks is their number."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks"))).withColumn("other", other)
    return rows.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("blocks", "other")


def _level(n: Column) -> Column:
    """The level at which signatures of n shingles have one to two bits per shingle, or more for small sets."""
    return F.greatest(F.lit(LEAST_LEVEL), F.length(F.bin(n - 1)))


def _without_chance_ties(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The members of all families, those of more than one block split into sets that may be similar."""
    wide = settled(members.groupBy("family").agg(F.count("*").alias("texts")).where(F.col("texts") > BLOCK_TEXTS).select("family"))
    if wide.isEmpty():
        return members
    wide = known_small(wide)
    split = settled(members.join(wide, "family").select("family", "doc_id", "set_low", "n_shingles", _level(F.col("n_shingles")).alias("level")))
    # Sets meet at the level of the smaller one.
    least = _level(F.ceil(F.col("n_shingles") * percent / 100))
    levels = F.explode(F.sequence(least, _level(F.col("n_shingles")))).alias("level")
    blocks = F.ceil(F.count("*") * F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.col("level") - 13)) / BLOCK_SIGNATURES)
    blocks = settled(split.select("family", levels).groupBy("family", "level").agg(blocks.alias("blocks")))

    texts = docs.join(known_small(split), "doc_id")
    signed = texts.mapInArrow(_signatures, "family long, set_low long, n_shingles long, signature binary")
    signed = _in_blocks(signed.select("*", levels).join(known_small(blocks), ["family", "level"]), "set_low")
    ties = signed.groupBy("family", "level", "left", "right").applyInArrow(_maybe_similar(percent), "a long, b long")
    found = connected_components(ties)
    found = found.union(found.select("root", "root").distinct()).toDF("set_low", "family")
    return members.join(wide, "family", "left_anti").unionByName(members.drop("family").join(found, "set_low"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common shingles of every two sets, summed over cuts of the shingle order."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int((counts > 1).sum()), CUT_SHINGLES):
        a, b = np.searchsorted(column, (start, start + CUT_SHINGLES))
        cut = np.zeros((len(sets), min(CUT_SHINGLES, int(column[b - 1]) - start + 1)), np.float32)
        cut[owner[a:b], column[a:b] - start] = 1
        total += (cut @ cut.T).astype(np.int64)
    return total


def _compare(percent: int):
    """Links within one pair of blocks of a family: per text their number and the smallest text reached."""

    def compare(table: pa.Table) -> pa.Table:
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        sets = [shingles for chunk in table["text"].chunks for shingles in shingle_sets(chunk)]
        doc_id, set_low, copies, block = (table[c].to_numpy() for c in ("doc_id", "set_low", "copies", "block"))
        # Of rows that repeat a doc_id, only one with the member's own set stands for it.
        own = [int(x.sum(dtype=np.uint64).view(np.int64)) == low for x, low in zip(sets, set_low.tolist(), strict=True)]
        rows = np.flatnonzero(own)
        rows = rows[np.sort(np.unique(np.stack((doc_id[rows], set_low[rows])), axis=1, return_index=True)[1])]
        doc_id, copies, block, sets = doc_id[rows], copies[rows], block[rows], [sets[i] for i in rows]
        sizes = np.array([len(x) for x in sets])
        common = overlaps(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block[None, :]
        a, b = np.nonzero(linked)
        nodes, roots = stars(doc_id[a], doc_id[b])
        reached = dict(zip(nodes.tolist(), roots.tolist(), strict=True))
        found = linked.any(1)
        root = [reached[x] for x in doc_id[found].tolist()]
        return pa.table({"doc_id": doc_id[found], "n_links": (linked @ copies)[found], "root": pa.array(root, pa.int64())})

    return compare


def jaccard_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of at least percent / 100.

    docs needs doc_id (long, not repeated) and text; other columns are ignored. Returns per row
    doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable over links,
    itself included) and n_links (other texts linked directly, exact copies included). A null or
    empty text has an empty set and links with nothing. Rows that repeat a doc_id each get a row, and
    count as one document where their texts differ.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, set_low long, set_high long, first binary"
    profiles = settled(docs.mapInArrow(_profiles(frequent_shingles(docs), percent), schema))
    families = connected_components(_ties(profiles, percent))

    same_set = ["set_low", "set_high", "n_shingles"]
    sets = profiles.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    sets = settled(sets)
    families = families.union(families.select("root", "root").distinct()).toDF("set_low", "family")
    members = sets.join(families, "set_low").withColumnRenamed("first_id", "doc_id")
    members = settled(members.select("family", "doc_id", "set_low", "copies", "n_shingles"))
    members = settled(_without_chance_ties(docs, members, percent).drop("n_shingles"))
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    members = settled(_in_blocks(members.join(blocks, "family"), "doc_id"))
    texts = docs.join(known_small(members), "doc_id")
    linked = settled(
        texts.groupBy("family", "left", "right").applyInArrow(_compare(percent), "doc_id long, n_links long, root long")
    )

    reached = connected_components(linked.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    sets = sets.join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    sets = settled(sets.join(reached.withColumnRenamed("node", "first_id"), "first_id", "left"))
    return profiles.select("doc_id", *same_set).join(sets, same_set, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "first_id", "doc_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
    )
