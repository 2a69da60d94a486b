"""Links between documents that share a band but still lie in different components.

Such documents come in families: many edits of one text, most of them linked, and some too far from all
others. Comparing each of those with the whole family would take the square of its size. Instead:

* Similar documents share one of their rarest shingles, so only documents that do are grouped.
* In a group, every document is compared with one leader, which shares the most with the others.
* A link that this misses joins two documents that share a shingle which the leader lacks, or one of them is
  smaller than the leader. For if all that two documents share is in a leader no larger than
  either, both are at least as similar to the leader as to each other.

So only documents of different components that share such a shingle, or are near enough to the leader for a smaller
partner, are compared in the end. A good leader lacks few shingles that others share, and two documents are
only looked for under the rarest shingle that they share, so these pairs are few. Nothing is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.tables import keep
from shopflow.llm.words import shingle_sets, text_slices

#: Groups of at most so many documents are compared in full.
SMALL_GROUP = 8


def _shingles(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingle``: the distinct shingles of each text."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, cuts = shingle_sets(batch.column("text"), size)
            doc_ids = np.repeat(batch.column("doc_id").to_numpy(), np.diff(cuts))
            yield pa.record_batch([pa.array(doc_ids), pa.array(hashes.view(np.int64))], names=["doc_id", "shingle"])

    return texts.mapInArrow(listed, "doc_id bigint, shingle bigint")


def _documents(apart: DataFrame, sets: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, n, shared``: its number of shingles, and those that others of ``apart`` have too, rarest first.

    A shingle's number begins with how many documents have it, so that numbers are in order of rarity.
    """
    shingles = keep(_shingles(texts.join(apart, "doc_id", "left_semi").select("doc_id", "text"), size), "shingles")
    often = shingles.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    number = F.shiftleft(F.least("often", F.lit((1 << 20) - 1)), 43).bitwiseOR(F.col("shingle").bitwiseAND(F.lit((1 << 43) - 1)))
    found = shingles.join(often, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(number)).alias("shared"))
    return keep(found.join(sets.select("doc_id", F.col("n_shingles").alias("n")), "doc_id"), "documents")


def links_across(
    placed: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int, compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Links ``a, b`` that connect all components between which there are links.

    ``placed`` has ``key, doc_id, component`` for every band ``key`` of a document, ``sets`` each document's
    ``n_shingles``, ``texts`` its ``text``. ``compare`` gives the linked ones among pairs ``a, b``.
    """

    def enough(common: Column, one: Column, other: Column) -> Column:
        """Whether sets of two sizes with so many common shingles are similar."""
        return common * (100 + percent) >= percent * (one + other)

    ends = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    homes = keep(placed.join(ends, "key", "left_semi").select("doc_id", "component").distinct(), "apart")
    docs = _documents(homes, sets, texts, size)
    sizes = docs.select("doc_id", "n", F.size("shared").alias("common"))

    least = F.ceil(percent * F.col("n") / 100)  # of a similar set, and of what it shares
    rare = F.slice("shared", 1, F.greatest(F.size("shared") - least + 1, F.lit(0)).cast("int"))
    rows = docs.select("doc_id", "n", F.size("shared").alias("common"), F.posexplode(rare).alias("at", "group"))
    rows = rows.where(enough(F.col("common") - F.col("at"), F.col("n"), least)).join(homes, "doc_id")
    sizes_in = rows.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("smallest"))
    rows = rows.join(sizes_in.where("low < high").select("group", "smallest"), "group")
    rows = rows.where(enough(F.col("common") - F.col("at"), F.col("n"), F.greatest("smallest", least)))
    groups = rows.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.min(F.struct(1 - F.col("common") / F.col("n"), "doc_id"))["doc_id"].alias("leader"),
    )
    rows = rows.select("group", "doc_id", "n", "common", "smallest").join(groups.where("low < high").drop("low", "high"), "group")
    rows = keep(rows, "groups")

    def compared(pairs: DataFrame, homes: DataFrame, tried: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """The pairs of different components that may be similar and weren't ``tried``, and those that are."""
        pairs = pairs.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).where("a < b").distinct()
        for x in "ab":
            own = homes.join(sizes, "doc_id").select(F.col("doc_id").alias(x), *[F.col(y).alias(f"{y}_{x}") for y in ("component", "n", "common")])
            pairs = pairs.join(own, x)
        pairs = pairs.where("component_a <> component_b").where(enough(F.least("common_a", "common_b"), F.col("n_a"), F.col("n_b")))
        pairs = keep((pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs).select("a", "b"), "pairs")
        return pairs, keep(compare(pairs), "links")

    few = rows.where(F.col("members") <= SMALL_GROUP)
    one, two = (few.select("group", F.col("doc_id").alias(x)) for x in ("one", "two"))
    led = rows.where(F.col("members") > SMALL_GROUP)
    tried, found = compared(one.join(two, "group").drop("group").union(led.select("doc_id", "leader")), homes)
    if not found.isEmpty():
        ends = [homes.select(F.col("doc_id").alias(x), F.col("component").alias(y)) for x, y in ("ac", "bd")]
        joined = connected_components(found.join(ends[0], "a").join(ends[1], "b").select(F.col("c").alias("a"), F.col("d").alias("b")))
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
        homes = keep(homes.join(joined, "component", "left").select("doc_id", F.coalesce("joined", "component").alias("component")), "apart")

    # what documents share that their leader lacks, once for each leader, however many groups it leads
    home = homes.select(F.col("doc_id").alias("leader"), F.col("component").alias("led_by"))
    led = led.join(homes, "doc_id").join(home, "leader")
    led = led.join(led.where("component <> led_by").select("group").distinct(), "group", "left_semi")
    led = led.groupBy("leader", "doc_id", "component", "led_by", "n", "common").agg(F.min("group").alias("group"), F.min("smallest").alias("smallest"))
    ahead = docs.select(F.col("doc_id").alias("leader"), F.col("n").alias("leader_n"), F.col("shared").alias("leader_shared"))
    lacking = F.array_except("shared", "leader_shared")
    led = led.join(docs.select("doc_id", "shared"), "doc_id").join(ahead, "leader").withColumn("lacking", lacking)
    largest = F.floor((F.col("common") - F.size("lacking")) * (100 + percent) / percent) - F.col("n")  # partner, if they share no more
    rest = F.filter("lacking", lambda x: x > F.col("group")).alias("lacking")
    led = keep(led.select("leader", "doc_id", "component", "led_by", "n", "smallest", "leader_n", largest.alias("largest"), rest), "led")

    parts = led.select("leader", "doc_id", "component", F.explode("lacking").alias("part"))
    several = parts.groupBy("leader", "part").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    parts = keep(parts.join(several, ["leader", "part"], "left_semi"), "parts")
    one, two = (parts.select("leader", "part", F.col("doc_id").alias(x), F.col("component").alias(f"{x}_in")) for x in ("one", "two"))
    sharing = one.join(two, ["leader", "part"]).where("one < two AND one_in <> two_in").select("one", "two")
    near = led.where("component <> led_by AND largest >= smallest").select("leader", F.col("doc_id").alias("one"), "component", "largest")
    smaller = led.where("n < leader_n").select("leader", F.col("doc_id").alias("two"), F.col("component").alias("two_in"), "n")
    smaller = near.join(smaller, "leader").where("n <= largest AND component <> two_in").select("one", "two")
    _, more = compared(sharing.union(smaller), homes, tried)
    return found.union(more)
