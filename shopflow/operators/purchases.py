"""What is bought together, by whom, and what to offer next, from the log of orders and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Products of a basket that one row pairs up. Larger baskets are dealt over several rows.
BLOCK = 64
#: The day from which on orders are not learned from.
CUT = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)
#: Weight of a product's overall share of orders, beside its share in the categories that the user buys from.
OVERALL = 0.01


def order_status(limit_minutes: int = 15) -> Column:
    """Whether an order (``ordered_at``, ``paid_at``) was ``paid`` within the limit, ``late``, ``unpaid``, or there is ``no_order``.

    A payment stamped before its order, by a clock that runs behind, is in time.
    """
    in_time = F.col("paid_at") <= F.col("ordered_at") + F.make_dt_interval(mins=F.lit(limit_minutes))
    return F.when(F.isnull("ordered_at"), "no_order").when(F.isnull("paid_at"), "unpaid").when(in_time, "paid").otherwise("late")


def _baskets(purchases: DataFrame) -> DataFrame:
    """``basket, items``: the distinct products of each order that has any, in order."""
    items = F.array_sort(F.array_distinct(F.array_compact("product_ids")))
    return purchases.where("kind = 'order'").select(F.col("purchase_id").alias("basket"), items.alias("items")).where(F.size("items") > 0)


def products_bought_together(purchases: DataFrame, min_baskets: int = 5, block: int = BLOCK) -> DataFrame:
    """``product_a, product_b, baskets, confidence_ab, confidence_ba, lift`` of pairs ordered together more often than by chance.

    Only pairs in at least ``min_baskets`` orders count, so products in fewer orders are left out before any
    pair is made. A basket is cut into blocks, and each two of them make a row of their own, so
    the pairs of a very large basket are made by many tasks.
    """
    baskets = _baskets(purchases)
    bought = baskets.select("basket", F.explode("items").alias("product"))
    counts = bought.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    often = F.array_sort(F.collect_set("product")).alias("items")
    kept = bought.join(counts.select("product"), "product", "left_semi").groupBy("basket").agg(often).where("size(items) > 1")

    last = F.floor((F.size("items") - 1) / block).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("items", i * block + 1, F.lit(block)))
    small = kept.where(F.size("items") <= block).select(F.col("items").alias("one"), F.col("items").alias("two"))
    large = kept.where(F.size("items") > block).select("basket", blocks.alias("blocks")).select("basket", "blocks", F.posexplode("blocks").alias("i", "one"))
    large = large.select("basket", "i", "one", F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("j", "two"))
    dealt = small.union(large.repartition("basket", "i", "j").select("one", "two"))
    pairs = dealt.select("two", F.explode("one").alias("product_a")).select("product_a", F.explode("two").alias("product_b"))
    pairs = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))

    n = baskets.agg(F.count("*")).scalar()
    one, two = (counts.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    found = pairs.where(F.col("baskets") >= min_baskets).join(one, "product_a").join(two, "product_b").withColumn("n", n)
    exact = {x: F.col(x).cast("decimal(19,0)") for x in ("baskets", "n", "n_a", "n_b")}
    return found.where(exact["baskets"] * exact["n"] > exact["n_a"] * exact["n_b"]).select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (F.col("baskets").cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def _boundaries(values: DataFrame, names: list[str], parts: int, buckets: int = 256) -> dict[str, list[int]]:
    """For each column, the values that a row must exceed to have at least 1/parts, 2/parts, ... of all rows below it.

    Equal values are counted first. The distinct ones are dealt into buckets at approximate quantiles and
    summed up within each, so no task sorts them all. Only the boundaries themselves reach the driver.
    """
    long = values.select(F.explode(F.array(*[F.struct(F.lit(x).alias("name"), F.col(x).alias("value")) for x in names])).alias("x")).select("x.*")
    counts = long.groupBy("name", "value").agg(F.count("*").alias("n"))
    cuts = counts.groupBy("name").agg(F.percentile_approx("value", [i / buckets for i in range(1, buckets)], 4 * buckets).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "name").select(  # a row for each column
        "name", "value", "n", F.size(F.filter("cuts", lambda x: x < F.col("value"))).alias("bucket")
    )
    sums = placed.groupBy("name", "bucket").agg(F.sum("n").alias("total"))
    by_bucket = Window.partitionBy("name").orderBy("bucket")
    sums = sums.select("name", "bucket", (F.sum("total").over(by_bucket) - F.col("total")).alias("before"), F.sum("total").over(Window.partitionBy("name")).alias("all"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("name", "bucket").orderBy("value"))
    ranked = placed.join(F.broadcast(sums), ["name", "bucket"]).select("name", "value", "n", "all", upto.alias("upto"))
    needed = F.explode(F.transform(F.sequence(F.lit(1), F.lit(parts - 1)), lambda k: F.ceil(k * F.col("all") / parts))).alias("needed")
    found = ranked.select("name", "value", "n", "upto", needed).where("needed <= upto AND needed > upto - n").collect()
    return {name: [row.value for row in found if row.name == name] for name in names}


def customer_value_scores(purchases: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Paying customers with scores from 1 to 5 for how recently, how often and how much they paid.

    ``user_id, last_paid, payments, amount_cents, recency_score, frequency_score, amount_score``. A score is 1 and
    one more for each fifth of the customers with a smaller value, so equal values have equal scores.
    """
    paid = purchases.where("kind = 'pay'")
    paid = paid if as_of is None else paid.where(F.col("action_ts") <= F.lit(as_of))
    users = paid.groupBy("user_id").agg(
        F.max("action_ts").alias("last_paid"), F.count("*").alias("payments"), F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("amount_cents")
    )
    measures = {"recency": F.unix_micros("last_paid"), "frequency": F.col("payments"), "amount": F.col("amount_cents")}
    found = _boundaries(users.select(*[x.alias(name) for name, x in measures.items()]), list(measures), parts=5)
    scores = [sum(((value > x).cast("int") for x in found[name]), F.lit(1)).alias(f"{name}_score") for name, value in measures.items()]
    return users.select("*", *scores)


def category_top_products(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """``kind, category_id, rank, product_id, product_name, pieces``: each category's most ordered and most paid products."""
    pieces = purchases.where("kind IN ('order', 'pay')").select("kind", F.explode(F.arrays_zip("category_ids", "product_ids")).alias("x"))
    pieces = pieces.select("kind", F.col("x.category_ids").alias("category_id"), F.col("x.product_ids").alias("product_id")).dropna()
    counts = pieces.groupBy("kind", "category_id", "product_id").agg(F.count("*").alias("pieces"))
    order = Window.partitionBy("kind", "category_id").orderBy(F.desc("pieces"), "product_id")
    top = counts.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    return top.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "kind", "category_id", "rank", "product_id", "product_name", "pieces"
    )


def recommend_products(purchases: DataFrame, cut: dt.datetime = CUT, k: int = 10) -> DataFrame:
    """``user_id, rank, product_id, score``: ``k`` products for each buyer that it has not ordered before ``cut``.

    A product scores by its share of the orders in each category, weighted by how much of the user's orders fall
    in it, and a little by its share of all orders. A user with ``h`` products of a category needs
    no more than the first ``k + h`` of it to find ``k`` new ones, so candidates grow with the orders.
    """
    past = purchases.where("kind = 'order'").where(F.col("action_ts") < F.lit(cut))
    bought = past.select("user_id", F.explode(F.arrays_zip("product_ids", "category_ids")).alias("x")).select(
        "user_id", F.col("x.product_ids").alias("product_id"), F.col("x.category_ids").alias("category_id")
    ).where("product_id IS NOT NULL")
    own = bought.groupBy("user_id", "product_id", "category_id").agg(F.count("*").alias("n"))
    # every product also belongs to a list of all products, which has no category
    own = own.where("category_id IS NOT NULL").union(own.groupBy("user_id", "product_id").agg(F.lit(None).cast("bigint"), F.sum("n")))
    own = own.withColumn("category_id", F.coalesce("category_id", F.lit(-(2**63))))

    listed = own.groupBy("category_id", "product_id").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("category_id").orderBy(F.desc("n"), "product_id"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("category_id"))
    listed = listed.select("category_id", "product_id", place.alias("place"), share.alias("share"))

    overall = F.col("category_id") == -(2**63)
    tastes = own.groupBy("user_id", "category_id").agg(F.sum("n").alias("n"), F.count("*").alias("h"))
    total = F.max("n").over(Window.partitionBy("user_id"))  # the list of all products has the most
    weight = F.when(overall, OVERALL).otherwise(F.col("n") / total)
    wanted = tastes.select("user_id", "category_id", weight.alias("weight"), F.explode(F.sequence(F.lit(1), F.col("h").cast("int") + k)).alias("place"))
    offers = wanted.join(listed, ["category_id", "place"]).groupBy("user_id", "product_id").agg(F.sum(F.col("weight") * F.col("share")).alias("score"))
    fresh = offers.join(own.select("user_id", "product_id").distinct(), ["user_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return fresh.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")
