"""Report task conditions: JSON text to typed, validated bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import DATE_PATTERN

AGE_PATTERN = r"^-?[0-9]+\z"


def _date_bound(raw: Column) -> Column:
    text = F.trim(raw)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _age_bound(raw: Column) -> Column:
    text = F.trim(raw)
    return F.when(text.rlike(AGE_PATTERN), text.try_cast("int"))


def parse_job_conditions(tasks: DataFrame) -> DataFrame:
    """``task_id, start_date, end_date, start_age, end_age, valid`` per task row.

    The text must be one JSON object and nothing else; only ``startDate``, ``endDate``,
    ``startAge`` and ``endAge`` are read. A missing key or JSON null is an
    unbounded end. A date is ``yyyy-MM-dd`` naming a real date, an age a
    JSON integer or digit text within int range, both after trimming spaces.
    A task with any unreadable bound is invalid and gets no bounds at all.
    """
    text = F.col("condition_json")
    listed = F.concat(F.lit("["), text, F.lit("]"))  # strict about quotes, and about anything after the object
    one = F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 1)
    is_object = F.json_object_keys(text).isNotNull() & one
    raw = {
        key: F.get_json_object(text, f"$.{key}")
        for key in ("startDate", "endDate", "startAge", "endAge")
    }
    parsed = {
        "start_date": _date_bound(raw["startDate"]),
        "end_date": _date_bound(raw["endDate"]),
        "start_age": _age_bound(raw["startAge"]),
        "end_age": _age_bound(raw["endAge"]),
    }
    sources = dict(zip(parsed, raw.values()))
    valid = is_object
    for name, value in parsed.items():
        valid = valid & (sources[name].isNull() | value.isNotNull())
    valid = F.coalesce(valid, F.lit(False))
    return tasks.select(
        "task_id",
        *[F.when(valid, value).alias(name) for name, value in parsed.items()],
        valid.alias("valid"),
    )
