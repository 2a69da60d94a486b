"""Most clicked products per area.

Clicks are visit rows with a product click (``click_product_id`` present
and not -1). Each click is placed in the area of its city; clicks in a city
missing from the city table have no area and are left out. Products are
named from the product table, and ``channel`` is read from the product's
``extend_info`` JSON (NULL if absent or unreadable).

Counting is a partial aggregate per (area, product) before the shuffle, and
the top ``k`` per area is a ``row_number`` window that Spark limits per
area before its exchange, so a hot area or product costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_clicks(visits: DataFrame) -> DataFrame:
    """Visit rows that clicked a product."""
    return visits.where(F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1))


def area_product_clicks(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """``area, product_id, clicks`` over all product clicks in known cities."""
    areas = cities.select("city_id", "area")
    return (
        product_clicks(visits)
        .select("city_id", F.col("click_product_id").alias("product_id"))
        .join(areas, "city_id", "inner")
        .groupBy("area", "product_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("clicks"))
    )


def area_top_products(
    visits: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """``area, rank, product_id, product_name, channel, clicks``: the ``k`` most clicked per area.

    Ties break by ascending product id. A product missing from the product
    table keeps its row with a NULL name and channel.
    """
    counts = area_product_clicks(visits, cities)
    order = Window.partitionBy("area").orderBy(F.desc("clicks"), F.asc("product_id"))
    top = counts.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    names = products.select(
        "product_id",
        "product_name",
        F.get_json_object("extend_info", "$.channel").alias("channel"),
    )
    return top.join(names, "product_id", "left").select(
        "area", "rank", "product_id", "product_name", "channel", "clicks"
    )
