"""What the shop sells: the figures of every day, and how much of each product to expect next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.purchases import CUT

#: Days that a forecast learns from, and days that it covers.
PAST_DAYS = 21
NEXT_DAYS = 7


def daily_sales(purchases: DataFrame) -> DataFrame:
    """``day, orders, payments, revenue_cents, repaid_cents, buyers, new_buyers, week_ratio`` of every day with a row.

    An order is paid by its earliest payment; further ones are owed back to the buyer (``repaid_cents``).
    Payments that name no order all count. A buyer is new on the day of its first payment that counts.
    ``week_ratio`` compares the revenue with that of the same weekday before.
    """
    amount = F.coalesce("amount_cents", F.lit(0)).alias("amount")
    rows = purchases.where("kind IN ('order', 'pay')").select("purchase_id", "order_id", "kind", "user_id", "action_ts", amount)
    paid = rows.where("kind = 'pay'")
    first = F.min_by(F.struct("user_id", "action_ts", "amount"), F.struct("action_ts", "purchase_id")).alias("x")
    counted = paid.where("order_id IS NOT NULL").groupBy("order_id").agg(first).select("x.*")
    counted = counted.unionByName(paid.where("order_id IS NULL").select("user_id", "action_ts", "amount"))

    day = F.to_date("action_ts").alias("day")
    by_user = counted.groupBy("user_id", day).agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("user_id"))
    sold = by_user.withColumn("is_new", is_new).groupBy("day").agg(
        F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"), F.count("*").alias("buyers"), F.count_if("is_new").alias("new_buyers")
    )
    days = rows.groupBy(day).agg(
        F.count_if(F.col("kind") == "order").alias("orders"), F.sum(F.when(F.col("kind") == "pay", F.col("amount")).otherwise(0)).alias("all_paid")
    )
    days = days.join(sold, "day", "left").na.fill(0)
    week_ago = Window.orderBy(F.unix_date("day")).rangeBetween(-7, -7)  # one row a day
    before = F.first("revenue").over(week_ago)
    return days.select(
        "day",
        "orders",
        "payments",
        F.col("revenue").alias("revenue_cents"),
        (F.col("all_paid") - F.col("revenue")).alias("repaid_cents"),
        "buyers",
        "new_buyers",
        F.when(before != 0, F.col("revenue") / before).alias("week_ratio"),
    )


def _with_days(pieces: DataFrame, first: int, last: int) -> DataFrame:
    """Each product on each day ``first`` to ``last``, counted from the cut: ``product_id, total, back, same, seen``.

    ``same`` is what was ordered a week before that day and ``seen`` what was ordered on it; ``total`` is
    what was ordered in the ``PAST_DAYS`` before the cut, or before the day ``first`` if that is earlier.
    """
    before = F.col("back") < min(first, 0)
    on_days = F.map_from_entries(F.collect_list(F.struct("back", "n")))
    products = pieces.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).alias("total"), on_days.alias("on_days")
    )
    spread = products.select("product_id", "total", "on_days", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("back"))

    def on(day):
        return F.coalesce(F.try_element_at("on_days", day), F.lit(0))

    return spread.select("product_id", "total", "back", on(F.col("back") - 7).alias("same"), on(F.col("back")).alias("seen"))


def demand_forecast(purchases: DataFrame, cut: dt.datetime = CUT) -> DataFrame:
    """``product_id, day, pieces``: how many pieces of each product to expect on each of the seven days from ``cut`` on.

    The forecast lies between a product's daily mean over three weeks and its pieces on the same weekday of
    the last week. How far it leans to the latter is learned from all products: it is the weight that would
    have forecast the last week best from the two before it. So a shop with strong weekdays gets
    weekly patterns, and one without them isn't misled by chance. Products last ordered before these weeks get 0.
    """
    start = F.lit(cut)
    past = purchases.where("kind = 'order'").where(F.col("action_ts") < start)
    back = F.floor((F.unix_micros("action_ts") - F.unix_micros(start)) / 86_400_000_000).cast("int")
    pieces = past.select(F.greatest(back, F.lit(-PAST_DAYS - 1)).alias("back"), F.explode("product_ids").alias("product_id"))
    # at most one row a day and product; older days are summed up in one, which no forecast reads
    pieces = pieces.where("product_id IS NOT NULL").groupBy("product_id", "back").agg(F.count("*").alias("n"))
    recent = pieces.withColumn("n", F.when(F.col("back") >= -PAST_DAYS, F.col("n")).otherwise(0))

    trial = _with_days(recent, -NEXT_DAYS, -1)
    mean = F.col("total") / (PAST_DAYS - NEXT_DAYS)
    lean = F.col("same") - mean
    fit = trial.agg(F.sum(lean * (F.col("seen") - mean)).alias("along"), F.sum(lean * lean).alias("length")).first()
    weight = min(max(fit.along / fit.length, 0.0), 1.0) if fit.length else 0.0

    mean = F.col("total") / PAST_DAYS
    day = F.date_add(F.to_date(start), F.col("back")).alias("day")
    return _with_days(recent, 0, NEXT_DAYS - 1).select("product_id", day, (mean + weight * (F.col("same") - mean)).alias("pieces"))
