"""Page-to-page conversion inside visit sessions.

A session's valid actions (those with a readable action time) are ordered
by time, then page id. Each pair of consecutive actions is a transition from
one page to the next. The conversion rate of a transition is its count
divided by the number of valid actions on its first page: of the visits to
page ``a``, the share that went on to page ``b`` next.

Taking the previous action with a window over whole sessions would sort a
very long (crawler) session in one task. Instead actions are cut into
one-minute slabs: inside a (session, slab) group the previous action comes
from a window, and the first action of a slab pairs with the last action of
the session's previous non-empty slab, found from one summary row per
(session, slab). No window group holds more than one minute of one
session, or one row per minute of a session's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import strict_time_ms

SLAB_MS = 60_000


def page_actions(visits: DataFrame) -> DataFrame:
    """``session_id, ms, page_id`` for the actions with a valid action time."""
    ms = strict_time_ms("action_time")
    return visits.select("session_id", ms.alias("ms"), "page_id").where(F.col("ms").isNotNull())


def _numbered(actions: DataFrame, slab_ms: int) -> DataFrame:
    """Actions with ``slab``, their position ``_pos`` in it and the previous page ``from_page``."""
    slabbed = actions.withColumn("slab", F.floor(F.col("ms") / slab_ms).cast("bigint"))
    in_slab = Window.partitionBy("session_id", "slab").orderBy("ms", "page_id")
    return slabbed.withColumn("_pos", F.row_number().over(in_slab)).withColumn(
        "from_page", F.lag("page_id").over(in_slab)
    )


def _transitions(numbered: DataFrame) -> DataFrame:
    inside = numbered.where(F.col("_pos") > 1).select(
        "session_id", "from_page", F.col("page_id").alias("to_page")
    )
    # the slab ends are the lowest and highest positions; the window already
    # placed each (session, slab) in one partition, so no other shuffle is needed
    ends = numbered.groupBy("session_id", "slab").agg(
        F.min(F.struct("_pos", "page_id")).alias("first"), F.max(F.struct("_pos", "page_id")).alias("last")
    )
    across = (
        ends.withColumn("_prev", F.lag("last").over(Window.partitionBy("session_id").orderBy("slab")))
        .where(F.col("_prev").isNotNull())
        .select(
            "session_id",
            F.col("_prev.page_id").alias("from_page"),
            F.col("first.page_id").alias("to_page"),
        )
    )
    return inside.unionByName(across)


def session_transitions(actions: DataFrame, slab_ms: int = SLAB_MS) -> DataFrame:
    """``session_id, from_page, to_page``: one row per consecutive pair of a session's actions."""
    return _transitions(_numbered(actions, slab_ms))


def page_transitions(visits: DataFrame, slab_ms: int = SLAB_MS) -> DataFrame:
    """``from_page, to_page, transitions, from_visits, rate`` for every observed transition.

    ``from_visits`` counts all valid actions on ``from_page`` (a session's
    last action included), so ``rate`` is the share of those visits that
    were followed by ``to_page``. The transitions, the slab ends and the page
    visits all come from one numbered copy of the actions, whose shuffle
    Spark runs once and reuses.
    """
    numbered = _numbered(page_actions(visits), slab_ms)
    counted = _transitions(numbered).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions")
    )
    visits_per_page = numbered.groupBy(F.col("page_id").alias("from_page")).agg(
        F.count("_pos").cast("bigint").alias("from_visits")
    )
    return counted.join(visits_per_page, "from_page").select(
        "from_page",
        "to_page",
        "transitions",
        "from_visits",
        (F.col("transitions") / F.col("from_visits")).alias("rate"),
    )
