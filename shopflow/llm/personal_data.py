"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything here is a column expression, so it runs inside Spark's own
execution, without Python. Patterns are written so that a match never has to be
searched for again from the middle of a run (possessive repeats), which keeps
the time linear in the text, however long its runs of letters or digits are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters on either side of a span in which context words count.
CONTEXT_CHARS = 40
#: Share of the score that a context word adds.
CONTEXT_WEIGHT = 0.3

SPAN = "struct<start:int,order:int,kind:string,end:int,value:string,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _letters_of(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.substr(value, i, F.lit(1)))


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` (at least one) pass the Luhn checksum."""

    def doubled(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(_letters_of(F.reverse(_digits(value))), doubled), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number (country, check digits, account) leaves 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(_letters_of(turned), F.lit(0), step) == 1


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A text without the character ``mark`` (any digit, for ``0``) holds none and is
    not searched. ``score`` is what a confirmed span scores without a context word nearby;
    spans that score less than ``least`` are dropped.
    """

    name: str
    mark: str
    pattern: str
    valid: Callable[[Column], Column] | None
    score: float
    context: str
    least: float = 0.0


#: In the order in which spans that begin together are listed.
KINDS = (
    Kind(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        0.7,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        "0",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(r"\A(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|\z)){4}\z"),
        0.6,
        "ip|host|server|address|login",
    ),
    Kind(
        "card",
        "0",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda v: _digit_count(14, 19)(v) & luhn(v),
        0.7,
        "card|visa|credit|debit|pay|cvv",
    ),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(10, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind(
        "iban",
        "0",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        mod97,
        0.7,
        "iban|account|bank|transfer",
        0.6,
    ),
    Kind(
        "local_phone",
        "0",
        r"(?<![0-9+(]|[0-9][\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        None,
        0.4,
        "phone|tel|call|mobile|fax",
        0.6,
    ),
)


#: Spans that are walked through at a time. A walk copies its list at every step, so long lists are cut up.
CHUNK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _walk(items: Column, after: Callable[[Column, Column], Column], step: Callable[[Column, Column], Column]) -> Column:
    """``step(chunk, at)`` of each chunk of ``items``, of which there is one at least.

    ``at`` is 0 for the first chunk; ``after(chunk, at)`` gives that of the next.
    """
    number = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))

    def walked(chunks: Column) -> Column:
        begun = F.aggregate(
            chunks,
            start,
            lambda done, chunk: F.struct(
                after(chunk, done["at"]).cast("int").alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all")
            ),
        )
        return F.zip_with(chunks, begun["all"], step)

    return _once(F.transform(number, lambda i: F.slice(items, i * CHUNK + 1, F.lit(CHUNK))), walked)


_FOUND = "struct<start:int,end:int,value:string,near:string>"


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches with their places, in code points.

    The pieces between matches and the matches alternate, so the running sum of
    their lengths gives each match's place. ``near`` is the text around a match,
    as far as the matches beside it.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast(f"array<{_FOUND}>")
    followed = F.zip_with(
        values,
        F.slice(gaps, 2, 2**31 - 1),
        lambda value, gap: F.struct(value.alias("value"), F.left(gap, F.lit(CONTEXT_CHARS)).alias("after")),
    )
    parts = F.zip_with(
        gaps,
        followed,
        lambda gap, x: F.struct(
            F.length(gap).alias("skip"),
            x["value"].alias("value"),
            F.concat_ws(" ", F.right(gap, F.lit(CONTEXT_CHARS)), x["after"]).alias("near"),
        ),
    )

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["skip"]
        end = start + F.length(x["value"])
        match = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), x["near"].alias("near"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

    def length(chunk: Column, at: Column) -> Column:
        return F.aggregate(chunk, at, lambda n, x: n + x["skip"] + F.length(x["value"]))

    def placed(chunk: Column, at: Column) -> Column:
        return F.aggregate(chunk, F.struct(at.alias("at"), none.alias("found")), step)["found"]

    return _once(
        F.filter(parts, lambda x: x["value"].isNotNull()),
        lambda found: F.when(F.size(found) > 0, F.flatten(_walk(found, length, placed))).otherwise(none),
    )


def _scored(text: Column, kind: Kind, order: int) -> Column:
    found = _matches(text, kind.pattern)
    if kind.valid:
        found = F.filter(found, lambda x: kind.valid(x["value"]))

    def scored(x: Column) -> Column:
        context = F.when(x["near"].rlike(rf"(?i)\b(?:{kind.context})"), CONTEXT_WEIGHT).otherwise(0.0)
        fields = (x["start"], F.lit(order), F.lit(kind.name), x["end"], x["value"], kind.score + context)
        return F.struct(*fields).cast(SPAN)

    spans = F.transform(found, scored)
    return F.filter(spans, lambda x: x["score"] >= kind.least) if kind.least else spans


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans of personal data in ``text``, by start and then by the order of ``kinds``.

    An array of ``start, order, kind, end, value, score``; places count code
    points from 0 and ``end`` is exclusive. Spans of different kinds may
    overlap. A null or empty text has an empty array.
    """
    whole = F.coalesce(text, F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")

    def found(marked: Column, mark: str) -> Column:
        spans = [_scored(whole, kind, order) for order, kind in enumerate(kinds) if kind.mark == mark]
        return F.when(marked, F.concat(*spans)).otherwise(none) if spans else none

    return F.array_sort(
        F.concat(
            found(F.contains(whole, F.lit("@")), "@"),
            found(F.contains(whole, F.lit("+")), "+"),
            found(whole.rlike("[0-9]"), "0"),
        )
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span of :func:`personal_data` replaced by its kind, as ``[EMAIL]``.

    Overlapping spans become one mark, of the kind that begins first. A null
    text stays null.
    """

    def last(chunk: Column, at: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(chunk, lambda x: x["end"])))

    def marked(chunk: Column, at: Column) -> Column:
        # the text of a chunk is cut out first, as finding a place in a text takes as long as the text before it
        part = F.substr(text, at + 1, last(chunk, at) - at)

        def step(done: Column, x: Column, part: Column) -> Column:
            mark = F.concat(F.substr(part, done["at"] - at + 1, x["start"] - done["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))
            return F.struct(
                F.greatest(done["at"], x["end"]).alias("at"),
                F.when(x["start"] < done["at"], done["pieces"]).otherwise(F.concat(done["pieces"], F.array(mark))).alias("pieces"),
            )

        start = F.struct(at.alias("at"), F.array().cast("array<string>").alias("pieces"))
        return _once(part, lambda part: F.array_join(F.aggregate(chunk, start, lambda done, x: step(done, x, part))["pieces"], ""))

    def whole(spans: Column) -> Column:
        return F.concat(F.array_join(_walk(spans, last, marked), ""), F.substr(text, last(spans, F.lit(0)) + 1))

    return _once(spans, lambda spans: F.when(F.size(spans) > 0, whole(spans)).otherwise(text))
