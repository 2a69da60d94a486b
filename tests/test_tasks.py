import datetime as dt

from shopflow.operators import categories as cat
from shopflow.operators import tasks as tsk
from shopflow.operators.conditions import parse_job_conditions
from shopflow.operators.visits import filter_visits
from shopflow.schemas import TASK_CONDITIONS
from tests.conftest import rows
from tests.visit_rows import VISITS, users_df, visits_df

# made-up task conditions, one for each accepted and rejected form
TASKS = [
    ("t1", '{"startDate":"2018-11-26","endDate":"2018-11-27","startAge":"20","endAge":"50"}'),
    ("t2", '{"startAge":20,"endAge":50}'),
    ("t3", "{}"),
    ("t4", '{"startDate":" 2018-11-27 ","endDate":null,"startAge":" 21 ","extra":[1]}'),
    ("t5", '{"startDate":"2018-11-27","endDate":"2018-11-26"}'),
    ("t6", '{"startAge":"twenty"}'),
    ("t7", "startDate=2018-11-26"),
    ("t8", '{"startDate":"2018-02-30"}'),
    ("t9", '{"endAge":20.5}'),
    ("t10", '[{"startAge":1}]'),
    ("t11", '{"endAge":"99999999999"}'),
    ("t12", '{"startDate":20181126}'),
]


def conditions(spark):
    df = spark.createDataFrame(
        [(t, j, dt.datetime(2018, 12, 1)) for t, j in TASKS], TASK_CONDITIONS
    )
    return parse_job_conditions(df)


def test_condition_parsing(spark):
    got = {r["task_id"]: r for r in conditions(spark).collect()}
    assert got["t1"]["start_date"] == dt.date(2018, 11, 26) and got["t1"]["end_age"] == 50
    assert got["t2"]["start_age"] == 20 and got["t2"]["start_date"] is None and got["t2"]["valid"]
    assert got["t3"]["valid"] and got["t3"]["start_age"] is None
    assert got["t4"]["start_date"] == dt.date(2018, 11, 27) and got["t4"]["start_age"] == 21
    assert got["t4"]["end_date"] is None and got["t4"]["valid"]
    assert got["t5"]["valid"]
    for bad in ("t6", "t7", "t8", "t9", "t10", "t11", "t12"):
        assert not got[bad]["valid"], bad
        assert got[bad]["start_date"] is None and got[bad]["start_age"] is None


def test_task_visits_equal_one_filter_per_task(spark):
    # repeated user rows, a NULL age and a malformed date exercise every branch
    extra = list(VISITS[0])
    extra[0] = "2018/11/26"
    visits = visits_df(spark, VISITS + [tuple(extra)])
    users = users_df(spark).unionByName(
        spark.createDataFrame([(2, "u2", "Bo", 50, "ops", None), (9, "u9", "Ed", None, None, None)], users_df(spark).schema)
    )
    conds = conditions(spark)
    got = tsk.task_visits(visits, users, conds)
    for r in conds.where("valid").collect():
        expected = filter_visits(visits, users, r["start_date"], r["end_date"], r["start_age"], r["end_age"])
        assert rows(got.where(got.task_id == r["task_id"]).drop("task_id")) == rows(expected), r["task_id"]


def test_per_task_reports(spark):
    visits, users, conds = visits_df(spark), users_df(spark), conditions(spark)
    sizes = {r["task_id"]: tuple(r)[1:] for r in tsk.filter_visits_per_task(visits, users, conds).collect()}
    assert sizes["t1"] == (11, 2, 2)
    assert sizes["t5"] == (0, 0, 0)
    assert set(sizes) == {"t1", "t2", "t3", "t4", "t5"}
    one = filter_visits(visits, users, "2018-11-26", "2018-11-27", 20, 50)
    report = tsk.offline_report(visits, users, conds).where("task_id = 't1'").drop("task_id")
    assert rows(report) == rows(cat.top_category_sessions(one))
    top = tsk.task_top_categories(visits, users, conds).where("task_id = 't1'").drop("task_id")
    assert rows(top) == rows(cat.top_categories(cat.category_counts(one)).drop("task_id"))


def test_conditions_must_be_one_json_object(spark):
    texts = ['{"startAge":20}', "{'startAge':20}", '{"startAge":20} xyz', '{"a":1} {"b":2}', '{"a":1},{"b":2}', "[]", '{"startAge":"20\\n"}']
    tasks = spark.createDataFrame([(f"00{i}", text) for i, text in enumerate(texts)], "task_id string, condition_json string")
    valid = {row.task_id: row.valid for row in parse_job_conditions(tasks).collect()}
    assert [valid[f"00{i}"] for i in range(len(texts))] == [True, *[False] * 6]
