"""Mix sources to target weights by weighted fair queueing.

Every source serves its documents in a shuffled but repeatable order.  A
document's virtual finish time is the number of words that its source has
served up to and including it, divided by the source's target.  Taking
documents in order of finish time keeps all sources level with their targets
at every moment, so the mix is what was served before the total budget ran
out.  A source whose target exceeds its size is served a second time.

All work is DataFrame operations.  Running sums are split: documents fall
into hashed slots, slot totals are accumulated in a table of a few rows for
each source, and only the sum within one slot is a window over documents.
No source is ever held by one task, however large it is, and texts stay where they are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, stage, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
#: Virtual time is added up in thousandths, then in millionths of one thousandth, then exactly.
TICKS = 1_000_000
#: Parts that a source is served in, one after the other; fixed, so that the mix doesn't depend on the session.
SLOTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources take the weights in turn, by code point and null last.  Targets
    add up to ``share`` times all sizes.  None exceeds twice its source's
    size; what that cuts off goes to the others by weight.  With one row per
    source, the windows here are small.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)) \
        .withColumn("most", F.col("source_size") * F.lit(float(MOST_COPIES))) \
        .withColumn("budget", F.lit(float(share)) * F.sum("source_size").over(everything))
    # Sources fill up in order of most/weight.  The level is what a weight of one
    # gets: of all levels at which those before are full, the first that fits.
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return weighted.withColumn("level", level) \
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)) \
        .select("source", "source_size",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))


def budget_end(visits: DataFrame, budget: float) -> float:
    """The first finish time that no longer fits the budget, when visits are taken by finish time.

    ``visits`` holds a size and a finish time for each document and copy.
    Each pass sums over coarse steps of time, then looks into one step only,
    so no task ever sorts more than a sliver of the visits.
    """
    tick = F.least(F.floor(F.col("finish") * TICKS), F.lit(8 * TICKS))
    left, room = visits.withColumn("tick", tick).withColumn("step", F.floor(F.col("tick") / 1000)), budget + 0.5
    for key in ("step", "tick", "finish"):
        sums = left.groupBy(key).agg(F.sum("size").alias("words")) \
            .withColumn("after", F.sum("words").over(Window.orderBy(key)))
        over = sums.where(F.col("after") > room).orderBy(key).first()
        if over is None:
            return float("inf")
        room -= over["after"] - over["words"]
        left = left.where(F.col(key) == over[key])
    return over["finish"]


def _with_copies(docs: DataFrame, size: Column, weights: tuple[int, ...], share: float, seed: int) -> DataFrame:
    """Add _mix_size, _mix_total, _mix_target and _mix_copies to ``docs``."""
    keyed = docs.withColumn("_mix_size", size.cast("long")) \
        .withColumn("_mix_order", F.xxhash64(F.lit(seed), "doc_id", "_mix_size")) \
        .withColumn("_mix_slot", F.pmod("_mix_order", F.lit(SLOTS)))
    light = stage(keyed.select("doc_id", "source", "_mix_size", "_mix_order", "_mix_slot"), "mix")

    totals = light.groupBy("source", "_mix_slot").agg(F.sum("_mix_size").alias("slot_size"))
    sizes = totals.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(sizes, weights, share).withColumnRenamed("source", "named")
    earlier = Window.partitionBy("source").orderBy("_mix_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(
        totals.withColumn("_mix_before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("named")))
        .select(F.col("source").alias("_mix_s"), F.col("_mix_slot").alias("_mix_k"), "_mix_before",
                F.col("source_size").alias("_mix_total"), F.col("target").alias("_mix_target")), "mix-starts")

    def served(df: DataFrame) -> DataFrame:
        within = Window.partitionBy("source", "_mix_slot").orderBy("_mix_order", "doc_id") \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn("_mix_running", F.sum("_mix_size").over(within)) \
            .join(starts, F.col("source").eqNullSafe(F.col("_mix_s")) & (F.col("_mix_slot") == F.col("_mix_k"))) \
            .withColumn("_mix_served", F.col("_mix_before") + F.col("_mix_running"))

    def finish(copy: Column) -> Column:
        return (F.col("_mix_served") + copy * F.col("_mix_total")) / F.col("_mix_target")

    visits = served(light.where("_mix_size > 0")) \
        .withColumn("copy", F.explode(F.array(*map(F.lit, range(MOST_COPIES))))) \
        .select(F.col("_mix_size").alias("size"), finish(F.col("copy")).alias("finish"))
    budget = light.agg(F.sum("_mix_size")).first()[0]
    end = budget_end(stage(visits, "mix-visits"), share * (budget or 0))
    fits = [F.when(finish(F.lit(k)) < F.lit(end), 1).otherwise(0) for k in range(MOST_COPIES)]

    # A source serves in a fixed order, so the last document served in each round tells all that were.
    place = ["_mix_slot", "_mix_order", "doc_id"]
    rows = served(light.where("_mix_size > 0")).select("source", *place, *(f.alias(f"fit{k}") for k, f in enumerate(fits))) \
        .groupBy("source", *place).agg(F.count("*").alias("rows"), *(F.sum(f"fit{k}").alias(f"fit{k}") for k in range(MOST_COPIES)))
    last = rows.groupBy(F.col("source").alias("_mix_s")).agg(*(
        F.max(F.when(F.col(f"fit{k}") > 0, F.struct(F.struct(*place).alias("place"), F.col(f"fit{k}").alias("n"), "rows"))).alias(f"_mix_last{k}")
        for k in range(MOST_COPIES)))
    last = stage(targets.join(last, F.col("named").eqNullSafe(F.col("_mix_s")), "left").select(
        F.col("named").alias("_mix_s"), F.col("source_size").alias("_mix_total"), F.col("target").alias("_mix_target"),
        *(f"_mix_last{k}" for k in range(MOST_COPIES))), "mix-last")
    found = keyed.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("_mix_s")))
    at, lasts = F.struct(*place), [F.col(f"_mix_last{k}") for k in range(MOST_COPIES)]

    def copies(turn: Column) -> Column:
        taken = [F.when((F.col("_mix_size") > 0) & ((at < e["place"]) | (at.eqNullSafe(e["place"]) & (turn <= e["n"]))), 1).otherwise(0) for e in lasts]
        return sum(taken[1:], taken[0])

    # Repeated rows share a place; if the budget ends among them, they are told apart by number.
    torn = lambda e: F.coalesce(e["n"] < e["rows"], F.lit(False))
    if last.where(reduce(or_, map(torn, lasts))).isEmpty():
        return found.withColumn("_mix_copies", copies(F.lit(1)))
    among = reduce(or_, (torn(e) & at.eqNullSafe(e["place"]) for e in lasts)) & (F.col("_mix_size") > 0)
    turn = F.row_number().over(Window.partitionBy("source", *place).orderBy("_mix_size"))
    return found.where(~among).withColumn("_mix_copies", copies(F.lit(1))) \
        .unionByName(found.where(among).withColumn("_mix_turn", turn).withColumn("_mix_copies", copies(F.col("_mix_turn"))).drop("_mix_turn"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                seed: int = 7) -> DataFrame:
    """Say how often the mix takes each document.

    ``docs`` needs doc_id and source; ``size`` counts a document's words or
    tokens and must not be null.  Returns the columns of ``docs`` with
    source_size, target and copies (0, 1 or 2), which replace columns of the
    same name.  Null sources are a source of their own.  Repeated rows count
    one by one.  Documents of size 0 take no room and are never taken.  An
    empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    return _with_copies(docs, size, weights, share, seed).select(
        *kept, F.col("_mix_total").alias("source_size"), F.col("_mix_target").alias("target"),
        F.col("_mix_copies").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                    seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs`` (doc_id, source, text and any others), each as often as it is taken."""
    return _with_copies(docs, word_count(F.col("text")), weights, share, seed).where("_mix_copies > 0") \
        .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), "_mix_copies"))).select(*docs.columns)


def mix_by_source_weight(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, next to its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs, F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
