"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source's documents are shuffled and queued.  A document's virtual finish
time is the number of words its source has served up to its end, divided by
the source's target.  Serving all queues in the order of that time interleaves
the sources at their target rates.  The mix ends where all of them together have
served the total budget, which is about time 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.llm.common import WORD_PATTERN, row_key, stored

#: Documents of one source that are summed up together.
QUEUE_STRETCH = 1024
#: Parts into which virtual time 0 to 1 is cut to find where the budget runs out.
TIME_SLOTS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: adds ``number`` and ``target`` to (source, source_size).

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    ``share`` times all words in proportion.  No target exceeds ``most`` times
    its source's size; what is left over goes to the others by weight.  The
    table has one row per source, so single-task windows over it stay small.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("number", F.row_number().over(in_order))
        .withColumn("weight", turn[(F.col("number") - 1) % len(weights)])
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        # Served to their limits, the sources before this one leave that much for each weight.
        # It rises as long as limits bind and falls after, so the greatest is the true level.
        .withColumn("level", F.max((F.col("budget") - before) / left).over(everything))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .select("source", "source_size", "number", "target"))


def budget_cut(turns: DataFrame, budget: float) -> float:
    """The virtual time by which ``turns`` (at, size) of all queues together have served ``budget`` words.

    Times are first summed in narrow slots, and only the turns of the slot in
    which the budget runs out are put in order one by one.
    """
    slotted = turns.withColumn("slot", F.least(F.floor(F.col("at") * TIME_SLOTS), F.lit(2 * TIME_SLOTS)))
    slots = slotted.groupBy("slot").agg(F.sum("size").alias("words"))
    served = slots.withColumn("until", F.sum("words").over(Window.orderBy("slot")))
    last = served.where(F.col("until") >= budget).orderBy("slot").first()
    if last is None:
        return float("inf")
    until = F.lit(last.until - last.words) + F.sum("size").over(
        Window.orderBy("at", "size").rowsBetween(Window.unboundedPreceding, 0))
    within = slotted.where(F.col("slot") == last.slot).withColumn("until", until)
    # A turn that the budget ends in is served if more than half of it is paid for.
    return within.where(F.col("until") - F.col("size") / 2 <= budget).agg(
        F.coalesce(F.max("at"), F.lit(last.slot / TIME_SLOTS))).first()[0]


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each row: id, size, source_size, target, taken, passes, finish, key.

    ``size`` counts words (runs of anything but ASCII white space; NULL: 0),
    ``taken`` is ``size`` times ``passes`` and ``finish`` the first pass's
    virtual finish time.  Turns are served in the global order of the time at which
    half of them is done, until the targets' total is spent; so a source misses
    its target by about half a document.
    Where a target exceeds the source's size, the queue starts again, ``most``
    times at most.  The shuffle depends on ``seed``, ids and texts only, so
    reruns agree; equal rows are interchangeable.  A source without words has
    nothing to serve and keeps its rows once.
    """
    key = row_key(id_col, text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"), key.alias("key"), F.struct(F.col(source_col).alias("source")).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))).alias("place")), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes.select("source.source", "source_size"), weights, share, most)
    sources = stored(targets.withColumn("source", F.struct("source")).join(
        sizes.select("source", F.ceil(F.col("rows") / QUEUE_STRETCH).alias("stretches")), "source"), "mix-sources")
    # A source may hold most of the corpus, so its queue is cut into stretches that are summed apart.
    queued = stored(rows.join(sources, "source").withColumn(
        "stretch", F.floor(F.col("place") * F.col("stretches"))).drop("source", "stretches"), "mix-queue")
    stretches = queued.groupBy("number", "stretch").agg(F.sum("size").alias("words"))
    ahead = stretches.select("number", "stretch", (F.sum("words").over(
        Window.partitionBy("number").orderBy("stretch")) - F.col("words")).alias("ahead"))
    within = Window.partitionBy("number", "stretch").orderBy("place", "key").rowsBetween(Window.unboundedPreceding, 0)
    served = stored(queued.withColumn("served", F.sum("size").over(within)).join(ahead, ["number", "stretch"]), "mix-served")
    end = F.col("served") + F.col("ahead")
    halfway = F.array(*[F.try_divide(end + i * F.col("source_size") - F.col("size") / 2, F.col("target")) for i in range(most)])
    budget = sources.agg(F.sum("target")).first()[0]
    cut = budget_cut(served.select(F.explode(halfway).alias("at"), "size").where("at IS NOT NULL"), budget or 0.0)
    passes = F.size(F.filter(halfway, lambda at: at <= cut))
    return served.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.when(F.col("source_size") == 0, 1).otherwise(passes).alias("passes"),
        F.coalesce(F.try_divide(end, F.col("target")), F.lit(0.0)).alias("finish"), "key"
    ).withColumn("taken", F.col("size") * F.col("passes"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: rows of ``docs`` in the order of their virtual finish time.

    A row that the mix takes twice appears twice, the second time a whole round
    of its source later.  Columns stay as they are.
    """
    plan = mix_plan(docs, id_col, text_col, source_col, weights, share, most, seed).where("passes > 0")
    # Equal rows may differ in their turns; each of them takes one of the group's passes.
    turns = plan.groupBy("key").agg(F.collect_list(F.struct(
        "finish", "passes", F.coalesce(F.try_divide(F.col("source_size"), F.col("target")), F.lit(0.0)).alias("round")
    )).alias("turns"))
    found = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key")).join(turns, "key")
    times = F.flatten(F.transform("turns", lambda t: F.transform(
        F.sequence(F.lit(0), t.passes - 1), lambda i: t.finish + i * t["round"])))
    return found.select("row", "key", F.explode(times).alias("at")).orderBy("at", "key").select("row.*")
