import random

from pyspark.sql import functions as F

from shopflow.operators import categories, tasks
from shopflow.operators.conditions import parse_job_conditions
from shopflow.operators.visits import filter_visits
from shopflow.schemas import TABLES
from tests.conftest import rows

CONDITIONS = {
    "all": "{}",
    "again": "{}",
    "days": '{"startDate": "2026-03-02", "endDate": "2026-03-03"}',
    "young": '{"startAge": "18", "endAge": "30"}',
}


def _inputs(spark):
    rnd = random.Random(3)
    names = TABLES["user_visit_info"].names
    visits = []
    for _ in range(1500):  # few sessions, so most of them lie on several days and belong to users of several ages
        row = dict.fromkeys(names) | {"date": f"2026-03-0{rnd.randint(1, 5)}", "user_id": rnd.randint(1, 9), "session_id": f"s{rnd.randint(1, 40)}"}
        row |= {"page_id": 1, "city_id": 1, "click_category_id": rnd.randint(1, 14), "click_product_id": 1}
        visits.append(tuple(row[name] for name in names))
    for i in range(200):  # and many that lie in one day
        row = dict.fromkeys(names) | {"date": "2026-03-02", "user_id": i % 9 + 1, "session_id": f"t{i}", "page_id": 1, "city_id": 1, "click_category_id": i % 14 + 1}
        visits += [tuple(row[name] for name in names)] * (i % 7)
    users = spark.createDataFrame([(i, age) for i, age in enumerate([20, 25, 30, 31, 50, None, 19, 40], 1)] + [(1, 60), (2, 25)], "user_id bigint, age int")
    conditions = spark.createDataFrame(list(CONDITIONS.items()), "task_id string, condition_json string")
    return spark.createDataFrame(visits, TABLES["user_visit_info"]), users, parse_job_conditions(conditions.withColumn("created_ts", F.current_timestamp()))


def test_report_equals_one_report_per_task(spark):
    visits, users, conditions = _inputs(spark)
    got = tasks.offline_report(visits, users, conditions)
    want = []
    for task in conditions.where("valid").collect():
        kept = filter_visits(visits, users, task.start_date, task.end_date, task.start_age, task.end_age)
        want += [(task.task_id, *row) for row in categories.top_category_sessions(kept).collect()]
    assert len({row[0] for row in want}) == len(CONDITIONS)
    assert rows(got) == sorted(want)


def test_dates_and_ages_of_the_same_tasks_are_one_set(spark):
    visits, users, conditions = _inputs(spark)
    sets = tasks.task_sets(tasks.task_days(visits, conditions), users).collect()
    assert len(sets) == 5 * 9
    assert len({row.task_set for row in sets}) == len({tuple(row.task_ids) for row in sets}) == 4
