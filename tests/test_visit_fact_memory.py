"""Visits are dealt out before repeats are removed, so that no task holds all rows of a large file."""

from shopflow.operators.profiles import untimed_visits
from shopflow.schemas import TABLES


def test_repeats_are_looked_for_after_the_shuffle(spark, scratch):
    spark.createDataFrame([], TABLES["user_visit_info"]).write.parquet(f"{scratch}/visits")
    plan = untimed_visits(spark.read.schema(TABLES["user_visit_info"]).parquet(f"{scratch}/visits"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "HashAggregate" in plan.split("Exchange")[0] and "HashAggregate" not in plan.split("Exchange")[1]
