import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions.parsing import has_bad_piece, strict_date, strict_time_ms
from shopflow.operators.ads import classify_ad_log, format_ad_log, parse_ad_log


def test_bad_piece_flags_non_digit_pieces_only(spark):
    df = spark.createDataFrame([("1,2",), ("1,,2, ",), ("n/a",), (None,), ("3,x",)], "v string")
    assert [r[0] for r in df.select(has_bad_piece("v")).collect()] == [False, False, True, False, True]


def test_strict_date_and_time(spark):
    df = spark.createDataFrame(
        [
            ("2026-03-05", "2026-03-05 10:00:02"),
            ("2026-3-5", "2026-03-05T10:00:02Z"),
            ("2026-02-30", "2026-03-05 25:00:00"),
            (None, "2026/03/05 10:00:02"),
            ("2026-03-05 ", ""),
        ],
        "d string, t string",
    )
    got = df.select(strict_date("d"), strict_time_ms("t")).collect()
    assert got[0][0] == dt.date(2026, 3, 5)
    assert got[0][1] == int(dt.datetime(2026, 3, 5, 10, 0, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert [r[0] for r in got[1:]] == [None, None, None, None]
    assert [r[1] for r in got[1:]] == [None, None, None, None]


def test_ad_log_classification(spark):
    # made-up ad-log lines covering each accepted and rejected shape
    lines = [
        (1, "1547114400000 N a u1 1"),
        (2, "1547114400000 N a u1 1 ref=feed"),
        (3, "1547114400000 N a u1 1 "),
        (4, " 1547114400000 N a u1 1"),
        (5, "NaN N a u1 1"),
        (6, "99999999999999999999 N a u1 1"),
        (7, "1547114400 N a u1 1"),
        (8, ""),
        (9, "1547114400000 N a"),
        (10, "253402300799999 N a u1 007"),
        (11, "253402300800000 N a u1 1"),
        (12, "1547114400000 n  u1 1"),
    ]
    log = spark.createDataFrame(lines, "log_id long, value string")
    got = {r["log_id"]: r["reason"] for r in classify_ad_log(log).collect()}
    assert got == {
        1: None, 2: None, 3: None, 4: "bad_time", 5: "bad_time", 6: "bad_time", 7: None,
        8: "too_few_fields", 9: "too_few_fields", 10: None, 11: "bad_time", 12: None,
    }
    clicks = {r["log_id"]: r for r in parse_ad_log(log).collect()}
    assert clicks[1]["day"] == dt.date(2019, 1, 10)
    assert clicks[10]["ad_id"] == "007"
    assert clicks[12]["city"] == "" and clicks[12]["user_id"] == "u1"
    assert clicks[7]["ts"] == dt.datetime(1970, 1, 18, 21, 45, 14, 400000)


def test_format_round_trip(spark):
    log = spark.createDataFrame(
        [(1, "1547114400000 N a u1 1"), (2, "1547114400001 Ñ b u2 10 extra"), (3, "0 x y z 1")],
        "log_id long, value string",
    )
    clicks = parse_ad_log(log)
    formatted = format_ad_log(clicks)
    assert dict(formatted.collect())[1] == "1547114400000 N a u1 1"
    again = parse_ad_log(formatted)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clicks.collect()))
    assert formatted.where(F.col("log_id") == 3).first()["value"] == "0 x y z 1"


def test_a_final_newline_is_no_part_of_a_value(spark):
    texts = spark.createDataFrame([("2026-03-05\n", "2026-03-05 10:00:00\n")], "d string, t string")
    row = texts.select(strict_date("d").alias("d"), strict_time_ms("t").alias("t")).first()
    assert (row.d, row.t) == (None, None)
