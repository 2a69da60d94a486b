"""Small hand-made visit and user rows with known report results."""

from shopflow.schemas import USER_INFO, USER_VISIT_INFO


def _visit(session, user, time, click=-1, orders=None, pays=None, search=None, date=None):
    return (
        date or time[:10], user, session, 1, time, search, click, -1 if click == -1 else 10,
        orders, orders, pays, pays, 1,
    )


VISITS = [
    _visit("s1", 1, "2018-11-26 10:00:00", click=1),
    _visit("s1", 1, "2018-11-26 10:00:02", click=1),
    _visit("s1", 1, "2018-11-26 10:00:04", click=2),
    _visit("s1", 1, "2018-11-26 10:00:06", orders="1,2"),
    _visit("s1", 1, "2018-11-26 10:00:10", pays="2"),
    _visit("s_2", 2, "2018-11-27 09:00:00", search="shoes"),
    _visit("s_2", 2, "2018-11-27 09:00:01", click=2),
    _visit("s_2", 2, "2018-11-27 09:00:02", click=3, orders="9"),
    _visit("s_2", 2, "2018-11-27 09:00:03", orders="4", pays="3"),
    _visit("s_2", 2, "2018-11-27 09:00:04", orders="", pays=""),
    _visit("s_2", 2, "2018-11-27 09:00:11", orders="5,5,"),
    _visit("s3", 3, "2018-11-26 11:00:00", click=1),
    _visit("s4", 1, "2018-11-28 00:00:00", click=1),
    _visit("s5", 9, "2018-11-26 12:00:00", click=1),
]

USERS = [
    (1, "u1", "Ann", 20, "eng", "F"),
    (2, "u2", "Bo", 50, "ops", None),
    (3, "u3", "Cy", 51, "eng", "male"),
]

CONDITIONS = dict(start_date="2018-11-26", end_date="2018-11-27", start_age=20, end_age=50)


def visits_df(spark, rows=VISITS):
    return spark.createDataFrame(rows, USER_VISIT_INFO)


def users_df(spark, rows=USERS):
    return spark.createDataFrame(rows, USER_INFO)
