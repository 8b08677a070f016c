"""Evaluate whether places are open at a given local time.

Each distinct ``opening_hours`` string is parsed once and joined back, so evaluation only compares numbers.
If the UTC offset or the holidays are unknown, every case is evaluated and the state is definite only if all agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiledger.functions.almanac import easter_sunday, sun_event_minute
from poiledger.functions.opening_rules import (
    CLOSED,
    FALLS_BACK,
    OPEN,
    PUBLIC_HOLIDAY,
    REPLACES,
    UNKNOWN,
    parse_opening_rules,
)
from poiledger.functions.weekly_hours import DAY_MINUTES
from poiledger.workspace import prepare_lookup_table

# How long a place may still be open after an open-ended time such as ``22:00+``.
OPEN_END_MINUTES = 360


def with_open_state(places: DataFrame) -> DataFrame:
    """Add a ``state`` column: ``open``, ``closed``, ``unknown``, ``unreadable`` or ``untagged``.

    ``places`` has ``opening_hours``, ``lon``, ``lat``, ``utc_time`` (without time zone), the possible
    ``utc_offsets`` in minutes, and the date arrays ``public_holidays`` and ``school_holidays``, which
    are null if unknown. The state is ``unknown`` if the rules say so explicitly, or if it depends on
    missing information.
    """
    distinct_hours = places.select("opening_hours").dropna().distinct()
    parsed_rules = prepare_lookup_table(
        distinct_hours.withColumn("rules", parse_opening_rules(F.col("opening_hours")))
    )

    def evaluate_at_offset(offset: Column) -> Column:
        local_time = F.timestamp_add("MINUTE", offset, "utc_time")

        def build_moment(days_back: Column) -> Column:
            return F.struct(
                F.date_sub(local_time.cast("date"), days_back).alias("day"),
                (
                    F.hour(local_time) * 60
                    + F.minute(local_time)
                    + days_back * DAY_MINUTES
                ).alias("minute"),
                offset.alias("utc_offset"),
            )

        def merge_day_state(acc: Column, possible_states: Column) -> Column:
            state = _resolve_state(possible_states)
            return F.when((acc == OPEN) | (state == CLOSED), acc).otherwise(state)

        # Also evaluate the previous day's rules, since a span can run past midnight.
        return F.aggregate(
            F.transform(F.transform(F.lit([0, 1]), build_moment), _possible_states_at),
            F.lit(CLOSED),
            merge_day_state,
        )

    state = (
        F.when(F.col("opening_hours").isNull(), "untagged")
        .when(F.col("rules").isNull(), "unreadable")
        .otherwise(_resolve_state(F.col("states")))
    )
    states = F.when(
        F.col("rules").isNotNull(),
        F.array_distinct(F.transform("utc_offsets", evaluate_at_offset)),
    )
    evaluated = places.join(parsed_rules, "opening_hours", "left").withColumn(
        "states", states
    )
    return evaluated.select(*places.columns, state.alias("state"))


def _resolve_state(states: Column) -> Column:
    return F.when(F.array_size(states) == 1, states[0]).otherwise(UNKNOWN)


def _possible_states_at(moment: Column) -> Column:
    """Return the possible states at ``moment`` under that day's rules. Its minute may be past the end of the day."""
    minute = moment["minute"]

    def apply_rule(current_state: Column, rule: Column) -> Column:
        spans = F.transform(rule["spans"], lambda span: _span_to_minutes(span, moment))
        is_in_span = F.exists(
            spans, lambda span: (span["start"] <= minute) & (minute < span["end"])
        )
        is_in_open_end = F.exists(
            spans, lambda span: (span["end"] <= minute) & (minute < span["latest_end"])
        )
        return (
            F.when(
                (rule["joint"] == FALLS_BACK) & (current_state != CLOSED), current_state
            )
            .when(
                F.array_size(rule["spans"]) == 0,
                F.when(minute < DAY_MINUTES, rule["state"]).otherwise(CLOSED),
            )
            .when(is_in_span, rule["state"])
            .when(is_in_open_end, UNKNOWN)
            .when((rule["joint"] == REPLACES) & (rule["state"] != CLOSED), CLOSED)
            .otherwise(current_state)
        )

    def update_states(possible_states: Column, rule: Column) -> Column:
        def get_next_states(is_match: Column) -> Column:
            states_if_applied = F.transform(
                possible_states, lambda state: apply_rule(state, rule)
            )
            states_if_skipped = F.when(is_match, F.array()).otherwise(possible_states)
            return F.when(~is_match, possible_states).otherwise(
                F.array_union(states_if_applied, states_if_skipped)
            )

        return F.transform(F.array(_rule_matches_day(rule, moment)), get_next_states)[0]

    return F.aggregate("rules", F.lit([CLOSED]).cast("array<string>"), update_states)


def _rule_matches_day(rule: Column, moment: Column) -> Column:
    """Return whether a rule applies on the moment's day, or null if that depends on unknown holidays. Ranges may wrap."""
    day = moment["day"]

    def matches_years(years: Column) -> Column:
        return F.year(day).between(years["first"], years["last"])

    def matches_dates(dates: Column) -> Column:
        month_day = F.month(day) * 100 + F.day(day)
        wraps = (dates["last"] < dates["first"]).cast("int")
        first = (
            F.coalesce(dates["first_year"], dates["last_year"] - wraps) * 10_000
            + dates["first"]
        )
        last = (
            F.coalesce(dates["last_year"], dates["first_year"] + wraps) * 10_000
            + dates["last"]
        )
        is_in_absolute_range = (F.year(day) * 10_000 + month_day).between(first, last)
        return F.coalesce(
            dates["from_easter"] == _days_from_easter(day),
            is_in_absolute_range,
            _in_cyclic_range(month_day, dates, 1200),
        )

    def matches_weeks(weeks: Column) -> Column:
        week = F.weekofyear(day)
        return week.between(weeks["first"], weeks["last"]) & (
            (week - weeks["first"]) % weeks["step"] == 0
        )

    def matches_days(days: Column) -> Column:
        base_day = F.date_sub(day, days["shift"])
        nth_from_start = F.ceil(F.day(base_day) / 7)
        nth_from_end = -1 - F.floor(F.datediff(F.last_day(base_day), base_day) / 7)
        is_nth = _any_or_empty(
            days["nth"], lambda nth: (nth == nth_from_start) | (nth == nth_from_end)
        )
        return (
            F.when(
                days["holiday"].isNull(),
                _in_cyclic_range(F.weekday(base_day) + 1, days, 7) & is_nth,
            )
            .when(
                days["holiday"] == PUBLIC_HOLIDAY,
                F.array_contains("public_holidays", base_day),
            )
            .otherwise(F.array_contains("school_holidays", base_day))
        )

    return (
        F.forall(
            F.array(rule["days"], rule["holidays"]),
            lambda days: _any_or_empty(days, matches_days),
        )
        & _any_or_empty(rule["dates"], matches_dates)
        & _any_or_empty(rule["weeks"], matches_weeks)
        & _any_or_empty(rule["years"], matches_years)
    )


def _span_to_minutes(span: Column, moment: Column) -> Column:
    """Return a span's ``start``, ``end`` and ``latest_end`` in minutes since the start of the day."""

    def to_minutes(time: Column) -> Column:
        event_minute = (
            sun_event_minute(time["event"], moment["day"], F.col("lon"), F.col("lat"))
            + moment["utc_offset"]
        )
        return time["minutes"] + F.when(time["event"].isNull(), 0).otherwise(
            event_minute
        )

    def build_bounds(minutes: Column) -> Column:
        start, end = minutes[0], minutes[1]
        # Equal clock times mean a full day, but sunrise equals sunset only during polar night.
        uses_clock_times = (
            span["start"]["event"].isNull() & span["end"]["event"].isNull()
        )
        wraps = (end < start) | ((end == start) & uses_clock_times)
        end = F.when(wraps, end + DAY_MINUTES).otherwise(F.coalesce(end, start))
        latest_end = end + F.when(span["is_open_ended"], OPEN_END_MINUTES).otherwise(0)
        return F.struct(
            start.alias("start"), end.alias("end"), latest_end.alias("latest_end")
        )

    return F.transform(
        F.array(F.transform(F.array(span["start"], span["end"]), to_minutes)),
        build_bounds,
    )[0]


def _any_or_empty(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return (F.array_size(items) == 0) | F.exists(items, predicate)


def _in_cyclic_range(value: Column, bounds: Column, period: int) -> Column:
    return F.pmod(value - bounds["first"], period) <= F.pmod(
        bounds["last"] - bounds["first"], period
    )


def _days_from_easter(day: Column) -> Column:
    return F.datediff(day, easter_sunday(F.year(day)))
