"""Mixing sources to target weights with a curriculum that changes over training.

Each source has a weight that moves in a straight line from ``start_weight`` to
``end_weight`` while training runs from 0 to 1. The integral of that line is the
source's share of all words; how much of the integral has passed by a moment is
the share of the source's words demanded by then. Inverting that gives each
document the moment at which it is due, and sorting by it gives the training order.

All steps are DataFrame operations. A source may hold any share of the rows: its
documents are put in a fixed shuffled order by the hash of their ids, and running
totals are taken per slice of hashes and then over the slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


def source_targets(sources: DataFrame, share: float, least: float = 0.0, most: float = 2.0) -> DataFrame:
    """Add ``target``, the words to take, to ``sources`` (``size``, ``weight`` and any other columns).

    The targets add up to ``share`` times all sizes, in proportion to the weights,
    but none is under ``least`` or over ``most`` times its source's size; what a
    limit cuts off goes to the other sources by weight. So each target is the
    weight times one common level, held within its limits. The level is found by
    walking over the levels at which a source meets a limit, two for each source;
    only these rows, never documents, meet in one task.
    """
    one = Window.partitionBy()
    low, high = F.col("size") * least, F.col("size") * most
    bounds = sources.withColumns(
        {"_low": low, "_high": high, "_floor": F.sum(low).over(one), "_total": F.sum("size").over(one) * share}
    )
    steps = bounds.withColumn(
        "_step",
        F.explode(
            F.array(
                F.struct((low / F.col("weight")).alias("at"), F.col("weight").alias("slope"), F.lit(False).alias("own")),
                F.struct((high / F.col("weight")).alias("at"), (-F.col("weight")).alias("slope"), F.lit(True).alias("own")),
            )
        ),
    ).select("*", "_step.*")
    in_order = Window.orderBy("at", F.desc("slope"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    walked = steps.withColumn("_slope", F.sum("slope").over(so_far)).withColumn(
        "_gain", F.coalesce(F.lag("_slope").over(in_order) * (F.col("at") - F.lag("at").over(in_order)), F.lit(0.0))
    )
    reached = F.col("_floor") + F.sum("_gain").over(so_far)
    rest = F.when(F.col("_slope") > 1e-12, (F.col("_total") - F.col("_reached")) / F.col("_slope")).otherwise(0.0)
    level = F.last(F.when(F.col("_reached") <= F.col("_total"), F.col("at") + rest), ignorenulls=True)
    leveled = walked.withColumn("_reached", reached).withColumn("_level", level.over(in_order.rowsBetween(*_ALL)))
    target = F.greatest("_low", F.least("_high", F.col("_level") * F.col("weight")))
    return leveled.where("own").select(*sources.columns, target.alias("target"))


def _due(share: Column, start: Column, end: Column) -> Column:
    """The moment from 0 to 1 by which ``share`` of a source's words are demanded."""
    return share * (start + end) / (start + F.sqrt(start * start + share * (end * end - start * start)))


def mix(docs: DataFrame, weights: DataFrame, share: float, least: float = 0.0, most: float = 2.0) -> DataFrame:
    """Plan how many words of each document the mix takes, and when.

    ``docs`` has a unique ``doc_id``, ``source`` (null is a source too) and ``size``
    in words; ``weights`` has ``source``, ``start_weight`` and ``end_weight``, both
    over 0, for every source. Returns per document ``doc_id, source, size,
    source_size, target, taken, positions``: the words taken, repeats counted, and
    the moment of each pass over the document. A source is passed over in its
    shuffled order again and again until its target is met, so of one document
    the last pass may take only the beginning. Documents without words take part
    in every full pass. Reruns give the same plan.

    ``docs`` is read three times; pass a stored table.
    """
    named = F.concat(F.lit("="), F.col("source"))  # a null source joins as ""
    place = F.xxhash64("doc_id")
    placed = docs.select("doc_id", "source", "size").withColumns(
        {"_key": F.coalesce(named, F.lit("")), "_place": place, "_slice": F.shiftrightunsigned(place, 48)}
    )
    fine = placed.groupBy("_key", "_slice").agg(F.sum("size").alias("words"))
    band = F.shiftright("_slice", 8)
    coarse = fine.groupBy("_key", band.alias("_band")).agg(F.sum("words").alias("words"))

    def before(keys: list[str], by: str) -> Column:
        return F.sum("words").over(Window.partitionBy(*keys).orderBy(by)) - F.col("words")

    bands = coarse.select("_key", "_band", before(["_key"], "_band").alias("_earlier"))
    slices = (
        fine.withColumn("_band", band)
        .withColumn("_within", before(["_key", "_band"], "_slice"))
        .join(bands, ["_key", "_band"])
        .select("_key", "_slice", (F.col("_earlier") + F.col("_within")).alias("_before"))
    )
    sizes = coarse.groupBy("_key").agg(F.sum("words").alias("size"))
    weighed = weights.select(F.coalesce(named, F.lit("")).alias("_key"), "start_weight", "end_weight")
    sources = sizes.join(weighed, "_key").withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2)
    targets = source_targets(sources, share, least, most).withColumnRenamed("size", "source_size")

    words = F.col("source_size")
    full = F.when(words > 0, F.floor(F.col("target") / words)).otherwise(F.ceil(F.lit(least)))
    rest = F.round(F.col("target") - F.col("_full") * words).cast("bigint")
    start = F.col("_before") + F.sum("size").over(Window.partitionBy("_key", "_slice").orderBy("_place", "doc_id")) - F.col("size")
    more = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - F.col("_start"))).cast("bigint")
    passes = F.col("_full") + F.when(F.col("_more") > 0, 1).otherwise(0)
    middle = F.col("_start") + F.col("size") / 2
    due = F.transform(
        F.when(passes > 0, F.sequence(F.lit(0).cast("bigint"), passes - 1)).otherwise(F.array().cast("array<bigint>")),
        lambda turn: _due(
            F.when(F.col("target") > 0, F.least(F.lit(1.0), (turn * words + middle) / F.col("target"))).otherwise(0.5),
            F.col("start_weight"),
            F.col("end_weight"),
        ),
    )
    return (
        placed.join(slices, ["_key", "_slice"])
        .withColumn("_start", start)
        .join(targets, "_key")
        .withColumn("_full", full)
        .withColumn("_rest", rest)
        .withColumn("_more", more)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("_full") * F.col("size") + F.col("_more")).alias("taken"),
            due.alias("positions"),
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents in training order, each as often as ``plan`` takes it.

    Only whole documents are given out: of a last, partial pass those of which at
    least half is taken. Returns the columns of ``docs``; ``doc_id`` must be unique.
    Documents without an id can't be told apart in the plan: each comes once, halfway.
    """
    whole = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(F.size("positions"))
    due = plan.select("doc_id", F.explode(F.slice("positions", 1, whole)).alias("_due"))
    unnamed = docs.where("doc_id IS NULL").select(*docs.columns, F.lit(0.5).alias("_due"))
    return docs.join(due, "doc_id").select(*docs.columns, "_due").union(unnamed).orderBy("_due", "doc_id").select(*docs.columns)
