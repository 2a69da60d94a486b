"""When users are active: daily, weekly and monthly users, returning users, browsing sessions and searches.

All visits of a user, or of a session, may be a large share of the table (a crawler). So visits are
first counted per day or short cell of time, and whatever needs an order works on those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import has_click, strict_date, strict_time_ms

#: Days of the trailing windows in which active users are counted.
WINDOWS = (1, 7, 28)
#: A search counts as followed by a click within so many seconds.
FOLLOW_SECONDS = 300
SPACE = r"[ \t\n\x0B\f\r]+"


def active_users(visits: DataFrame) -> DataFrame:
    """``day, actions, sessions, users_1, users_7, users_28`` of each day with visits.

    A user active on some day counts until the window has passed, or until the next active
    day takes over. So each active day adds one user at its start and takes one off at its end, and
    running sums over the days give exact numbers of distinct users.
    """
    dated = visits.select(strict_date("date").alias("day"), "session_id", "user_id").where("day IS NOT NULL")
    sessions = dated.groupBy("day", "session_id").agg(F.count("*").alias("n"))
    days = sessions.groupBy("day").agg(F.sum("n").alias("actions"), F.count("*").alias("sessions"))

    own = dated.select("user_id", "day").distinct()
    later = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    ends = [F.least(F.date_add("day", n), F.coalesce("later", F.date_add("day", n))) for n in WINDOWS]
    steps = [F.struct(F.col("day").alias("day"), *[F.lit(1).alias(f"users_{n}") for n in WINDOWS])]
    steps += [F.struct(end.alias("day"), *[F.lit(-1 if n == m else 0).alias(f"users_{m}") for m in WINDOWS]) for n, end in zip(WINDOWS, ends)]
    changes = own.withColumn("later", later).select(F.explode(F.array(*steps)).alias("x")).groupBy("x.day")
    changes = changes.agg(*[F.sum(f"x.users_{n}").alias(f"users_{n}") for n in WINDOWS])
    sofar = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each day
    users = changes.select("day", *[F.sum(f"users_{n}").over(sofar).alias(f"users_{n}") for n in WINDOWS])
    return days.join(users, "day").select("day", "actions", "sessions", *[f"users_{n}" for n in WINDOWS])


def user_retention(visits: DataFrame) -> DataFrame:
    """``cohort_day, day_offset, users, share``: users by first active day who are active so many days later."""
    own = visits.select("user_id", strict_date("date").alias("day")).where("day IS NOT NULL").distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    days = own.select(first.alias("cohort_day"), "day").groupBy("cohort_day", "day").agg(F.count("*").alias("users"))
    everyone = F.first("users").over(Window.partitionBy("cohort_day").orderBy("day"))  # all are active on the first day
    return days.select("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset"), "users", (F.col("users") / everyone).alias("share"))


def inactivity_sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id, started_at, ended_at, actions, session_ids``: a user's actions, parted where more than the gap lies between two.

    Time is cut into cells as long as the gap. Two actions in one cell are never parted, so only the first
    and last action of each cell matter, and no user's actions are ever sorted.
    """
    gap = gap_minutes * 60_000
    timed = visits.select("user_id", "session_id", strict_time_ms("action_time").alias("ms")).where("ms IS NOT NULL")
    parts = timed.groupBy("user_id", F.floor(F.col("ms") / gap).alias("cell"), "session_id").agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.count("*").alias("n")
    )
    cells = parts.groupBy("user_id", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("cell")
    before = F.lag("last").over(by_time)
    begins = F.when(before.isNull() | (F.col("first") - before > gap), F.col("first"))
    started = F.last("begins", ignorenulls=True).over(by_time)
    cells = cells.withColumn("begins", begins).select("user_id", "cell", started.alias("started"))
    found = parts.join(cells, ["user_id", "cell"]).groupBy("user_id", "started", "session_id").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    return found.groupBy("user_id", "started").agg(F.max("last").alias("last"), F.sum("n").alias("actions"), F.count("*").alias("session_ids")).select(
        "user_id", F.timestamp_millis("started").alias("started_at"), F.timestamp_millis("last").alias("ended_at"), "actions", "session_ids"
    )


def search_terms(visits: DataFrame, within: int = FOLLOW_SECONDS) -> DataFrame:
    """``term, searches, sessions, followed, click_rate``: what is searched for, and how often a click soon follows.

    Terms are in lower case, with single spaces. A search is followed if its session has a click 1 to
    ``within`` seconds later. Time is cut into cells of that length: a click follows in the search's own cell if
    the cell's last click is later, or in the next if that cell's first click is near enough. So a session
    brings two times for each cell to the join, however many clicks it has.
    """
    second = F.floor(strict_time_ms("action_time") / 1000)
    cell = F.floor(F.col("second") / within)
    clicks = visits.where(has_click()).select("session_id", second.alias("second")).where("second IS NOT NULL")
    cells = clicks.groupBy("session_id", cell.alias("cell")).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    none = F.lit(None).cast("bigint")
    here = F.struct("cell", F.col("last").alias("own"), none.alias("next"))
    ahead = F.struct((F.col("cell") - 1).alias("cell"), none.alias("own"), F.col("first").alias("next"))
    near = cells.select("session_id", F.explode(F.array(here, ahead)).alias("x")).groupBy("session_id", "x.cell")
    near = near.agg(F.max("x.own").alias("own"), F.min("x.next").alias("next"))

    term = F.trim(F.regexp_replace(F.lower("search_keyword"), SPACE, " "))
    searches = visits.select("session_id", term.alias("term"), second.alias("second")).where("term <> ''")
    searches = searches.groupBy("session_id", "term", "second").agg(F.count("*").alias("n")).withColumn("cell", cell)
    soon = (F.col("own") > F.col("second")) | (F.col("next") <= F.col("second") + within)
    followed = F.when(F.coalesce(soon, F.lit(False)), F.col("n")).otherwise(0)
    by_session = searches.join(near, ["session_id", "cell"], "left").groupBy("term", "session_id")
    by_session = by_session.agg(F.sum("n").alias("n"), F.sum(followed).alias("followed"))
    return by_session.groupBy("term").agg(
        F.sum("n").alias("searches"), F.count("*").alias("sessions"), F.sum("followed").alias("followed")
    ).withColumn("click_rate", F.col("followed") / F.col("searches"))
