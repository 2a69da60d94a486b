"""Column expressions that parse the raw text fields strictly.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. None depends on the session time zone: times written as
text are read as UTC by arithmetic on their parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also accept a final newline.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DIGITS_PATTERN = r"^[0-9]+\z"
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar date, as a DATE; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_time_ms(c: Column | str) -> Column:
    """Epoch milliseconds of ``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL if not a real time.

    The text must match the pattern exactly (no ``T``, ``/`` or zone suffix),
    name a real date, and have hour 0-23, minute 0-59 and second 0-59.
    """
    c = _col(c)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hour = F.substring(c, 12, 2).try_cast("int")
    minute = F.substring(c, 15, 2).try_cast("int")
    second = F.substring(c, 18, 2).try_cast("int")
    ms = (
        F.unix_date(day).cast("long") * MS_PER_DAY
        + hour.cast("long") * 3_600_000
        + minute.cast("long") * 60_000
        + second.cast("long") * 1_000
    )
    valid = c.rlike(TIMESTAMP_PATTERN) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(valid & day.isNotNull(), ms)


def strict_time_day(c: Column | str) -> Column:
    """UTC day of a strictly valid ``yyyy-MM-dd HH:mm:ss`` text; else NULL."""
    ms = strict_time_ms(c)
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def is_present(c: Column | str) -> Column:
    """An id list is present when it is neither NULL nor the empty text."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def id_list(c: Column | str) -> Column:
    """The ids of a comma-separated list, in order: trimmed pieces of digits that fit a bigint."""
    pieces = F.transform(F.split(_col(c), ","), lambda p: F.trim(p))
    return F.array_compact(F.transform(pieces, lambda p: F.when(p.rlike(DIGITS_PATTERN), p.try_cast("bigint"))))


def has_bad_piece(c: Column | str) -> Column:
    """True when a comma-separated piece, trimmed, is non-empty and not all ASCII digits."""
    c = _col(c)
    pieces = F.transform(F.split(c, ","), lambda p: F.trim(p))
    return F.coalesce(
        F.exists(pieces, lambda p: (p != F.lit("")) & ~p.rlike(DIGITS_PATTERN)),
        F.lit(False),
    )


def has_click(click_category_id: Column | str = "click_category_id") -> Column:
    """A visit row is a click when its category is neither NULL nor -1."""
    c = _col(click_category_id)
    return c.isNotNull() & (c != F.lit(-1))
