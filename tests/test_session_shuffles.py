"""The reports of all tasks shuffle the parts of a session once, not once per task."""

import re

from shopflow.operators import tasks
from shopflow.operators.conditions import parse_job_conditions
from shopflow.schemas import TABLES


def test_sessions_are_not_shuffled_again_for_each_task(spark):
    visits, users, conditions = (spark.createDataFrame([], TABLES[t]) for t in ("user_visit_info", "user_info", "task_conditions"))
    report = tasks.task_session_distribution(visits, users, parse_job_conditions(conditions))
    plan = report._jdf.queryExecution().sparkPlan().toString() + report._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(session_id#\d+,", plan)
    assert not re.search(r"hashpartitioning\(task_id#\d+, session_id#\d+,", plan)
