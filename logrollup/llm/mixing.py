"""Mix sources to target shares by whole copies and Pareto order sampling.

Every document of a source is taken floor(target / source size) times. For the rest each document
gets a random number; its odds, divided by the odds of its inclusion, rank the documents of the
source, and the first ones are taken once more until the target is filled. Random numbers come from
the document's id, so reruns agree. Running totals are made in buckets of the ranks, each starting
from the total of those before it: no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrollup.llm.working import known_small, settled

WORD = r"[^\x20\x09-\x0D]+"
#: Most copies of one document in a mix.
MOST_COPIES = 3
#: Buckets into which the order of each source is cut for running totals.
BUCKETS = 4096
#: Times that later documents fill what the document at the cut would have overrun.
FILLS = 5


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and the controls 9 to 13; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source its size and target in words.

    Sources by code point, null last, weigh 1, 2, 3 and so on in turn, and share the total size by
    weight. No target exceeds MOST_COPIES times the source's size; what is above that goes to the
    others by weight. This is the level at which water stands in vessels as wide as the weights:
    the vessels that fill up come first in the order of height.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = ((F.row_number().over(order) - 1) % 3 + 1).cast("double")
    most = F.col("source_size") * float(MOST_COPIES)
    sources = sources.withColumn("weight", weight).withColumn("most", most).withColumn("height", most / F.col("weight"))
    by_height = Window.orderBy("height", F.col("source").isNull(), "source")
    full = F.sum("most").over(by_height.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most")
    width = F.sum("weight").over(by_height.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / width
    sources = sources.withColumn("level", level)
    reached = F.min(F.when(F.col("height") >= F.col("level"), F.struct("height", "level"))).over(everything)
    target = F.least("most", F.coalesce(reached["level"], F.col("height")) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _place(share: Column) -> Column:
    """A document's place in the Pareto order, 0 to 1: its random odds over its inclusion odds."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(2**52)) + 0.5) / 2.0**52
    share = F.least(F.greatest(share, F.lit(1e-12)), F.lit(1 - 1e-12))
    odds = (uniform / (1 - uniform)) / (share / (1 - share))
    return odds / (1 + odds)


def _with_source(frame: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's plan and their place in its order."""
    plan = known_small(plan.withColumnRenamed("source", "plan_source"))
    frame = frame.join(plan, frame["source"].eqNullSafe(plan["plan_source"]), "left").drop("plan_source")
    return frame.withColumn("place", _place(F.col("share") * F.greatest(F.col("preference"), F.lit(0.0))))


def _cut(pool: DataFrame) -> DataFrame:
    """Per source, how far its pool goes into what is left: the last place and id, and the words used."""
    pool = pool.withColumn("bucket", F.floor(F.col("place") * BUCKETS))
    upto = Window.partitionBy("number").orderBy("bucket")
    before = pool.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    before = before.select("number", "bucket", (F.sum("words").over(upto) - F.col("words")).alias("before"))
    inside = Window.partitionBy("number", "bucket").orderBy("place", "doc_id")
    used = F.col("before") + F.sum("size").over(inside)
    fitting = pool.join(before, ["number", "bucket"]).withColumn("used", used).where("used <= left")
    last = F.max(F.struct("place", "doc_id")).alias("last")
    return fitting.groupBy("number").agg(F.first("left").alias("limit"), last, F.max("used").alias("used"))


def mixing_plan(sized: DataFrame) -> DataFrame:
    """Per source: source_size, target, whole copies of every document, and the cuts of its order.

    sized has doc_id, source, size in words, and preference: how much likelier than others of its
    source a document is to be taken once more (1 everywhere for equal chances).
    """
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = source_targets(sized).withColumn("whole", F.floor(share).cast("int"))
    left = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    plan = plan.withColumns({"share": share - F.col("whole"), "left": left, "number": number})
    plan = settled(plan)
    order = settled(
        _with_source(sized, plan).where("size > 0 and left > 0").select("number", "doc_id", "size", "place", "left")
    )
    pool, cuts, state = order, [], plan.select("number", "left")
    for _ in range(FILLS):
        cut = settled(_cut(pool))
        cuts.append(cut.select("number", F.struct("limit", "last", F.lit(False).alias("alone")).alias("cut")))
        after = cut.select("number", "last", (F.col("limit") - F.col("used")).alias("left"))
        pool = order.drop("left").join(known_small(after), "number")
        pool = pool.where("size <= left and struct(place, doc_id) > last").drop("last")
        state = state.join(after.select("number", F.col("left").alias("now")), "number", "left")
        state = state.select("number", F.coalesce("now", "left").alias("left"))
    taken = _cuts_per_source(cuts)
    # One more document closes the gap if that brings the source nearer to its target.
    rest = order.drop("left").join(known_small(settled(state.join(taken, "number", "left"))), "number")
    rest = rest.where(~_is_cut_in() & (F.col("size") > F.col("left")) & (F.col("size") < 2 * F.col("left")))
    nearest = rest.groupBy("number").agg(F.min(F.struct("size", "place", "doc_id")).alias("least"))
    last = F.struct("least.place", "least.doc_id").alias("last")
    cuts.append(nearest.select("number", F.struct(F.col("least.size").alias("limit"), last, F.lit(True).alias("alone")).alias("cut")))
    return settled(plan.join(_cuts_per_source(cuts), "number", "left").drop("number", "left"))


def _cuts_per_source(cuts: list[DataFrame]) -> DataFrame:
    """At most FILLS + 1 cuts for each source."""
    every = cuts[0]
    for cut in cuts[1:]:
        every = every.union(cut)
    return every.groupBy("number").agg(F.collect_list("cut").alias("cuts"))


def _is_cut_in() -> Column:
    """Whether a document lies before a cut of its source that it was small enough for."""
    own = F.struct("place", "doc_id")

    def taken(cut: Column) -> Column:
        return (F.col("size") <= cut["limit"]) & F.when(cut["alone"], own == cut["last"]).otherwise(own <= cut["last"])

    return F.coalesce(F.exists("cuts", taken), F.lit(False))


def copies_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of sized with their source's source_size and target, and the copies the mix takes."""
    extra = F.when(F.col("size") > 0, _is_cut_in().cast("int")).otherwise(0)
    rows = _with_source(sized, plan).withColumn("copies", F.col("whole") + extra)
    return rows.drop("preference", "whole", "share", "cuts", "place")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every row of docs as often as the mix takes it, with the columns of docs.

    docs needs doc_id, source and text. Rows without words count nothing: they are kept as often as
    their source is taken whole, and at least once. Rows that repeat a doc_id stand or fall together.
    """
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = sized.withColumn("preference", F.lit(1.0))
    plan = mixing_plan(sized.drop("row"))
    taken = copies_taken(sized, plan)
    copies = F.when(F.col("size") == 0, F.greatest("copies", F.lit(1))).otherwise(F.col("copies"))
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
