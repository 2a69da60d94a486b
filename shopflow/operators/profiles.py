"""Tables that bring sources together: clean visit facts, one profile for each user, and segments of buyers."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import id_list, strict_time_ms
from shopflow.operators.categories import action_kind, category_session_counts, category_totals


def _once(rows: DataFrame) -> DataFrame:
    """The distinct ``rows``, dealt out before repeats are looked for.

    Hardly any row is a repeat, so a task that reads a large file would otherwise hold nearly all of its rows in memory.
    """
    return rows.repartition(*rows.columns).distinct()


def untimed_visits(visits: DataFrame) -> DataFrame:
    """The distinct visit rows without a valid action time, which :func:`visit_facts` leaves out."""
    return _once(visits.where(strict_time_ms("action_time").isNull()))


def _ids(kind: Column, clicked: str, ordered: str, paid: str) -> Column:
    click = F.when(F.col(clicked) != -1, F.array(clicked))
    ids = F.when(kind == "click", click).when(kind == "order", id_list(ordered)).when(kind == "pay", id_list(paid))
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def _agreed(column: str) -> Column:
    """The value that all rows of a group have, else NULL."""
    same = (F.count(column) == F.count("*")) & (F.min(column) == F.max(column))
    return F.when(same, F.min(column)).alias(column)


def visit_facts(visits: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Every visit action with a valid time, once, with its kind, its items, and what is known of the city and the user.

    Rows equal in all columns are one action. Items are the ids that the action's kind names, in order.
    A user's age or gender is NULL if its rows in ``users`` disagree about it. Visits are filtered
    before repeats are removed, and the two lookups are small tables that Spark may broadcast.
    """
    kind = action_kind()
    ts = F.timestamp_millis(strict_time_ms("action_time"))
    actions = _once(visits.where(strict_time_ms("action_time").isNotNull())).select(
        ts.alias("action_ts"),
        F.to_date(ts).alias("day"),
        "user_id",
        "session_id",
        "page_id",
        kind.alias("kind"),
        "search_keyword",
        _ids(kind, "click_category_id", "order_category_ids", "pay_category_ids").alias("category_ids"),
        _ids(kind, "click_product_id", "order_product_ids", "pay_product_ids").alias("product_ids"),
        "city_id",
    )
    known = users.groupBy("user_id").agg(_agreed("age"), _agreed("gender"))
    return actions.join(cities, "city_id", "left").join(known, "user_id", "left").select(
        "action_ts", "day", "user_id", "session_id", "page_id", "kind", "search_keyword", "category_ids", "product_ids", "city_name", "area", "age", "gender"
    )


def _most_frequent(counts: DataFrame, item: str, n: str) -> DataFrame:
    """Each user's ``item`` with the largest ``n``; of equal ones the smallest."""
    return counts.groupBy("user_id").agg(F.min_by(item, F.struct(-F.col(n), F.col(item))).alias(item))


def user_profiles(users: DataFrame, visits: DataFrame, cities: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row for each user of ``users``, ``visits`` or ``purchases``, with what each table knows about it.

    ``user_id, registered, actions, sessions, last_seen, city_id, category_id, ad_clicks, orders, paid_cents``. The
    city and category are the most frequent ones. Ad clicks (parsed, their user as text) add to known users
    only. Each source is summed up by user first; the sums are stacked and meet in a single grouping.
    """
    by_session = visits.groupBy("user_id", "session_id").agg(F.count("*").alias("n"), F.max(strict_time_ms("action_time")).alias("ms"))
    by_city = visits.join(cities, "city_id", "left_semi").groupBy("user_id", "city_id").agg(F.count("*").alias("n"))
    touched = category_totals(category_session_counts(visits, ["user_id"]), ["user_id"])
    clicked = clicks.groupBy("user_id").agg(F.count("*").alias("ad_clicks"))
    number = F.col("user_id").try_cast("bigint")
    in_tables = F.lit(True).alias("known")
    sources = [
        users.select("user_id").distinct().select("user_id", F.lit(True).alias("registered"), in_tables),
        by_session.groupBy("user_id").agg(
            F.sum("n").alias("actions"), F.count("*").alias("sessions"), F.timestamp_millis(F.max("ms")).alias("last_seen")
        ).select("*", in_tables),
        _most_frequent(by_city, "city_id", "n"),
        _most_frequent(touched, "category_id", "category_total"),
        clicked.where(number.cast("string") == F.col("user_id")).select(number.alias("user_id"), "ad_clicks"),
        purchases.groupBy("user_id").agg(
            F.count_if(F.col("kind") == "order").alias("orders"), F.sum(F.when(F.col("kind") == "pay", F.col("amount_cents"))).alias("paid_cents")
        ).select("*", in_tables),
    ]
    stacked = sources[0]
    for source in sources[1:]:
        stacked = stacked.unionByName(source, allowMissingColumns=True)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    merged = stacked.groupBy("user_id").agg(
        F.coalesce(F.bool_or("registered"), F.lit(False)).alias("registered"),
        total("actions"),
        total("sessions"),
        F.max("last_seen").alias("last_seen"),
        F.max("city_id").alias("city_id"),
        F.max("category_id").alias("category_id"),
        total("ad_clicks"),
        total("orders"),
        total("paid_cents"),
        F.bool_or("known").alias("known"),
    )
    return merged.where("known").drop("known")


#: How many k-means runs share the cluster at a time; each keeps a copy of the buyers' vectors.
PARALLEL_RUNS = 4


def customer_segments(purchases: DataFrame, segments: int = 10, starts: int = 8) -> DataFrame:
    """``user_id, segment, category_id``: buyers grouped by the categories that they order from.

    A buyer is described by each category's share of the pieces it ordered, so large and small buyers weigh the
    same. Of several k-means runs the one with the closest groups is taken. Segment 1 has the most
    users; ``category_id`` is the segment's strongest category. The driver holds the ids of the shop's categories, the
    dimensions of the space, and the centres, but no users.
    """
    pieces = purchases.where("kind = 'order'").select("user_id", F.explode("category_ids").alias("category_id")).where("category_id IS NOT NULL")
    counts = pieces.groupBy("user_id", "category_id").agg(F.count("*").alias("n"))
    categories = sorted(row.category_id for row in pieces.select("category_id").distinct().collect())
    if not categories:
        return counts.selectExpr("user_id", "0 AS segment", "category_id")
    held = F.map_from_entries(F.collect_list(F.struct("category_id", "n")))
    users = counts.groupBy("user_id").agg(held.alias("held"), F.sum("n").alias("all"))
    share = F.transform(F.lit(categories).cast("array<bigint>"), lambda c: F.coalesce(F.try_element_at("held", c), F.lit(0)) / F.col("all"))
    profiles = users.select("user_id", share.alias("shares"), array_to_vector(share).alias("features")).persist()
    try:
        # given the vectors alone, KMeans keeps them as it needs them, and doesn't unpack the stored profiles in every step
        vectors = profiles.select("features")

        def fit(seed: int) -> KMeansModel:
            return KMeans(k=segments, seed=seed, maxIter=100, tol=1e-6).fit(vectors)

        with ThreadPool(PARALLEL_RUNS) as pool:
            models = pool.map(inheritable_thread_target(purchases.sparkSession)(fit), range(starts))
        best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
        sizes = best.summary.clusterSizes
    finally:
        profiles.unpersist()
    order = sorted((i for i, size in enumerate(sizes) if size), key=lambda i: -sizes[i])
    number = F.element_at(F.lit([order.index(i) + 1 if i in order else 0 for i in range(len(sizes))]), F.col("prediction") + 1)
    placed = best.transform(profiles).select("user_id", number.cast("int").alias("segment"), "shares")
    sums = placed.select("segment", F.posexplode("shares").alias("i", "share")).groupBy("segment", "i").agg(F.sum("share").alias("share"))
    first = Window.partitionBy("segment").orderBy(F.desc("share"), "i")
    strongest = sums.withColumn("place", F.row_number().over(first)).where("place = 1")
    category = F.element_at(F.lit(categories).cast("array<bigint>"), F.col("i") + 1)
    return placed.join(strongest.select("segment", category.alias("category_id")), "segment").select("user_id", "segment", "category_id")
