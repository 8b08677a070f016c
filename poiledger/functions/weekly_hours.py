"""The plain weekly form of opening hours, such as ``Mo-Fr 08:00-12:00,14:00-18:00; We off``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MINUTES = 1_440
WEEK_MINUTES = 7 * DAY_MINUTES
ALWAYS_OPEN = "24/7"
WEEKDAYS = ("Mo", "Tu", "We", "Th", "Fr", "Sa", "Su")

_DAY = f"(?:{'|'.join(WEEKDAYS)})"
_DAYS = f"{_DAY}(?:-{_DAY})?"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SPAN = f"{_TIME}-(?:{_TIME}|24:00)"
_RULE = f"{_DAYS}(?:,{_DAYS})*+ (?:off|{_SPAN}(?:,{_SPAN})*+)"
WEEKLY_PATTERN = rf"\A{_RULE}(?:; ?{_RULE})*+\z"


def weekly_minutes(text: Column) -> Column:
    """Return the open minutes per week, or null if the text does not fully match the weekly format.

    A later rule overrides the spans that start on its days. A span whose end is not after its start
    continues into the next day, with Sunday wrapping to Monday. Overlapping minutes are counted once.
    """
    rules = F.split(text, "; ?")
    spans = F.flatten(
        F.transform(F.lit(list(range(7))), lambda day: _spans_starting_on(day, rules))
    )
    wrapped_spans = F.transform(
        spans, lambda span: _span(F.lit(0), span["end"] - WEEK_MINUTES)
    )

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], F.least(span["end"], F.lit(WEEK_MINUTES)))
        minutes = acc["minutes"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(minutes.alias("minutes"), end.alias("end"))

    coverage = F.aggregate(
        F.sort_array(F.concat(spans, wrapped_spans)),
        F.expr("struct(0 AS minutes, 0 AS end)"),
        merge_span,
    )
    return F.when(text == ALWAYS_OPEN, WEEK_MINUTES).when(
        text.rlike(WEEKLY_PATTERN), coverage["minutes"]
    )


def _spans_starting_on(day: Column, rules: Column) -> Column:
    """Return the spans of the last rule matching a weekday, in minutes from the start of the week."""

    def includes_day(day_range: Column) -> Column:
        day_names = (F.substring_index(day_range, "-", side) for side in (1, -1))
        first_day, last_day = (
            F.array_position(F.lit(list(WEEKDAYS)), name) - 1 for name in day_names
        )
        return F.pmod(day - first_day, 7) <= F.pmod(last_day - first_day, 7)

    def parse_span(span: Column) -> Column:
        start, end = (
            span.substr(pos, 2).cast("int") * 60 + span.substr(pos + 3, 2).cast("int")
            for pos in (1, 7)
        )
        midnight = day * DAY_MINUTES
        return _span(
            midnight + start,
            midnight + end + F.when(end > start, 0).otherwise(DAY_MINUTES),
        )

    day_rules = F.filter(
        rules,
        lambda rule: F.exists(
            F.split(F.substring_index(rule, " ", 1), ","), includes_day
        ),
    )
    last_rule = F.coalesce(F.try_element_at(day_rules, F.lit(-1)), F.lit("off"))
    return F.transform(F.regexp_extract_all(last_rule, F.lit(_SPAN), 0), parse_span)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
