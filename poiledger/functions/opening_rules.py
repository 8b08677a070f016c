"""Parse OpenStreetMap opening-hours syntax into structured rules.

Supports years, months, dates with or without a year, Easter, week numbers, weekdays and their nth
occurrence in a month, public and school holidays, day offsets, clock and solar times, open-ended spans,
comments, and the rule separators ``;`` (override), ``,`` (additional) and ``||`` (fallback). Parsing is
case-insensitive and accepts line breaks and hours without minutes. Out-of-range hours, days and weeks are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from poiledger.functions.almanac import SUN_EVENTS

REPLACES, ADDS, FALLS_BACK = "", ",", "|"
OPEN = "open"
CLOSED = "closed"
UNKNOWN = "unknown"
PUBLIC_HOLIDAY = "ph"
MAX_OFFSET_DAYS = 99


def _list_pattern(item: str) -> str:
    return f"(?:{item})(?:,(?:{item}))*+"


_WEEKDAY = "mo|tu|we|th|fr|sa|su"
_MONTH = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_SUN = "|".join(SUN_EVENTS)
_DAY_OF_MONTH = r"(?:[12]\d|3[01]|0?[1-9])(?![\d:])"
_MONTH_DAY = f"(?:{_MONTH})(?: {_DAY_OF_MONTH})?"
_DATE = rf"(?:\d{{4}} )?{_MONTH_DAY}"
_WEEK = r"(?:[1-4]\d|5[0-3]|0?[1-9])(?!\d)"
_SUN_TIME = rf"{_SUN}|\((?:{_SUN})[+-]\d\d:[0-5]\d\)"
_TIME = rf"(?:\d\d?(?::[0-5]\d)?|{_SUN_TIME})"
# A time span must start by 24:00 and end by 48:00 (the end of the next day).
_START = rf"(?:(?:24(?::00)?|(?:2[0-3]|[01]?\d)(?::[0-5]\d)?)(?![\d:])|{_SUN_TIME})"
_END = rf"(?:(?:48(?::00)?|(?:4[0-7]|[0-3]?\d)(?::[0-5]\d)?)(?![\d:])|{_SUN_TIME})"
_NTH = "-[1-5]|[1-5](?:-[1-5])?"
_DAY_OFFSET = r"(?: ?[+-]\d\d? days?)?"
_HOLIDAY = f"(?:ph|sh){_DAY_OFFSET}"

_YEARS = _list_pattern(r"\d{4}(?:-\d{4}|\+)?")
_DATES = _list_pattern(f"easter{_DAY_OFFSET}|{_DATE}(?:-(?:{_DATE}|{_DAY_OF_MONTH}))?")
_WEEKS = _list_pattern(rf"{_WEEK}(?:-{_WEEK}(?:/[1-9]\d?)?)?")
_DAYS = _list_pattern(
    rf"{_HOLIDAY}|(?:{_WEEKDAY})(?:-(?:{_WEEKDAY})|\[{_list_pattern(_NTH)}]{_DAY_OFFSET})?"
)
_SPANS = _list_pattern(rf"{_START}(?:-{_END}\+?|\+)")
_RULE = (
    # A year binds to its date rather than the whole rule when a range or another year follows.
    rf"\A([,|]?+)(?!\z)(?:24/7|((?!\d{{4}} {_MONTH_DAY}(?:-|,\d{{4}})){_YEARS})? ?({_DATES})? ?(?:week ({_WEEKS}))?:?"
    rf" ?(?:({_list_pattern(_HOLIDAY)}) (?=(?:{_WEEKDAY})\b))?({_DAYS})?:? ?({_SPANS})?)"
    r' ?(open|closed|off|unknown)? ?("")?\z'
)

# Applied in order to strip comment text and produce ";"-delimited rules, each prefixed with its ``joint`` marker.
_NORMALIZATION_RULES = (
    (r'"[^"]*"', '""'),
    (r"[\r\n]+", ";"),
    (r"\s+", " "),
    (r" ?[-–] ?", "-"),
    (r" ?([,;]|\|\|) ?", "$1"),
    (r"\|\|", f";{FALLS_BACK}"),
    (
        rf'(?<=:\d\d|[+)"]|{_SUN}|open|closed|off|unknown),(?=(?:{_WEEKDAY}|{_MONTH}|ph|sh|week|easter)\b)',
        f";{ADDS}",
    ),
)


def parse_opening_rules(text: Column) -> Column:
    """Parse ``text`` into an array of rules, or null if any part fails to parse.

    Each rule has a ``joint`` (how it combines with earlier rules), time ``spans``, a ``state``, and the selectors
    ``years``, ``dates``, ``weeks``, ``holidays`` and ``days``, which together determine the days it applies to.
    An empty list matches everything.
    """
    normalized = F.lower(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    rules = F.array_remove(F.split(F.trim(normalized), ";"), "")
    is_valid = (F.array_size(rules) > 0) & F.forall(
        rules, lambda rule: rule.rlike(_RULE)
    )
    return F.when(is_valid, F.transform(rules, _parse_rule))


def _parse_rule(text: Column) -> Column:
    separator, years, dates, weeks, holidays, days, spans, state, comment = (
        F.regexp_extract(text, _RULE, group) for group in range(1, 10)
    )
    return _struct(
        joint=separator,
        years=_parse_list(years, _parse_year_range),
        dates=_parse_list(dates, _parse_date_range),
        weeks=_parse_list(weeks, _parse_week_range),
        holidays=_parse_list(holidays, _parse_day_range),
        days=_parse_list(days, _parse_day_range),
        spans=_parse_list(spans, _parse_time_span),
        state=F.when(state == "off", CLOSED)
        .when(state != "", state)
        .when(comment != "", UNKNOWN)
        .otherwise(OPEN),
    )


def _parse_year_range(text: Column) -> Column:
    """Parse a year range such as ``2024``, ``2024-2026`` or ``2024+``."""
    return _struct(
        first=_extract_number(text, r"\A(\d+)"),
        last=_extract_number(text, r"(\d+)\z", 9999),
    )


def _parse_date_range(text: Column) -> Column:
    """Parse a date range such as ``apr-oct``, ``2024 dec 24-jan 05`` or ``easter -2 days``.

    Dates are encoded as month * 100 + day.
    """
    start = F.substring_index(text, "-", 1)
    end = F.substring_index(text, "-", -1)
    month = _first_match_position(_MONTH, start)
    return _struct(
        first=month * 100 + _extract_number(start, r" (\d+)", 1),
        last=F.coalesce(_first_match_position(_MONTH, end), month) * 100
        + _extract_number(end, r"(\d+)\z", 31),
        first_year=_extract_number(start, r"(\d{4})"),
        last_year=_extract_number(end, r"(\d{4})"),
        from_easter=F.when(
            text.startswith("easter"), _extract_number(text, r"([+-]\d+)", 0)
        ),
    )


def _parse_week_range(text: Column) -> Column:
    """Parse a week range such as ``12``, ``10-20`` or ``1-53/2``."""
    first = _extract_number(text, r"(\d+)")
    return _struct(
        first=first,
        last=F.coalesce(_extract_number(text, r"-(\d+)"), first),
        step=_extract_number(text, r"/(\d+)", 1),
    )


def _parse_day_range(text: Column) -> Column:
    """Parse a holiday or weekday selector such as ``ph -1 day``, ``fr-mo`` or ``sa[1-2,-1]``.

    Monday is 1, and a negative ``nth`` counts from the end of the month.
    """

    def expand_nth_range(nth: Column) -> Column:
        first = _extract_number(nth, r"(-?\d)")
        return F.sequence(first, F.coalesce(_extract_number(nth, r"\d-(\d)"), first))

    weekday = _first_match_position(_WEEKDAY, text)
    return _struct(
        holiday=F.when(weekday.isNull(), F.left(text, F.lit(2))),
        shift=_extract_number(text, r"([+-]\d+) day", 0),
        first=weekday,
        last=F.coalesce(
            _first_match_position(_WEEKDAY, F.substring(text, -2, 2)), weekday
        ),
        nth=F.flatten(
            F.transform(
                F.regexp_extract_all(F.substring_index(text, "]", 1), F.lit(_NTH), 0),
                expand_nth_range,
            )
        ),
    )


def _parse_time_span(text: Column) -> Column:
    """Parse a time span such as ``8-12:30``, ``(sunrise+01:00)-dusk`` or ``22:00+``. ``end`` is null if omitted."""
    times = F.transform(F.regexp_extract_all(text, F.lit(_TIME), 0), _parse_time)
    return _struct(
        start=F.get(times, 0), end=F.get(times, 1), is_open_ended=text.endswith("+")
    )


def _parse_time(text: Column) -> Column:
    """Parse a time as an offset in ``minutes`` from a solar ``event``, or from midnight if ``event`` is null."""
    minutes = _extract_number(text, r"(\d+)", 0) * 60 + _extract_number(
        text, r":(\d+)", 0
    )
    sign = F.when(text.contains("-"), -1).otherwise(1)
    return _struct(event=F.regexp_substr(text, F.lit(_SUN)), minutes=sign * minutes)


def _parse_list(items: Column, parse_item: Callable[[Column], Column]) -> Column:
    """Parse each item of a comma-separated list. Commas inside brackets are not delimiters."""
    return F.transform(
        F.regexp_extract_all(items, F.lit(r"(?:[^,\[]|\[[^\]]*])++"), 0), parse_item
    )


def _extract_number(text: Column, pattern: str, default: int | None = None) -> Column:
    number = F.regexp_extract(text, pattern, 1).try_cast("int")
    return number if default is None else F.coalesce(number, F.lit(default))


def _first_match_position(alternatives: str, text: Column) -> Column:
    """Return the 1-based index within ``alternatives`` of the first match in ``text``, or null if none matches."""
    return F.find_in_set(
        F.regexp_substr(text, F.lit(alternatives)),
        F.lit(alternatives.replace("|", ",")),
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
