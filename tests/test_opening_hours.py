"""Tests for evaluating the open state of POIs for each form of the ``opening_hours`` syntax."""

from datetime import UTC, date, datetime, timedelta

import pytest

from poiledger.operators.opening_hours import with_open_state
from poiledger.reports.hours import open_at_instant
from tests.support import brute_force
from tests.support.archives import make_edit, write_archive
from tests.support.frames import assert_rows_equal, create_df, collect_dicts

PLACE_SCHEMA = (
    "opening_hours string, utc_time timestamp_ntz, lon double, lat double, utc_offsets array<int>,"
    " public_holidays array<date>, school_holidays array<date>"
)
PUBLIC_HOLIDAYS = [date(2024, 3, 29), date(2024, 5, 9), date(2024, 10, 3)]
SCHOOL_HOLIDAYS = [date(2024, 7, 1) + timedelta(days) for days in range(46)]
SUMMER_UTC_OFFSET = timedelta(hours=2)
# Times are in 2024, when 2 September was a Monday and Easter fell on 31 March.
EXPECTED_STATES = {
    "24/7": {"09-02 03:00": "open"},
    "Mo-Fr 08:00-12:00,14:00-18:00": {
        "09-02 08:00": "open",
        "09-02 12:00": "closed",
        "09-07 09:00": "closed",
    },
    "Fr-Mo 10:00-11:00": {"09-01 10:30": "open", "09-03 10:30": "closed"},
    "mo-fr 9-18\nSa 9 - 12": {"09-07 11:59": "open", "09-07 12:00": "closed"},
    "Mo-Fr 08:00-18:00; We 14:00-16:00": {
        "09-04 09:00": "closed",
        "09-04 15:00": "open",
        "09-05 09:00": "open",
    },
    "Mo-Fr 08:00-12:00, We 14:00-16:00": {
        "09-04 09:00": "open",
        "09-04 15:00": "open",
        "09-05 15:00": "closed",
    },
    "Mo-Fr 08:00-18:00; We 12:00-13:00 off": {
        "09-04 09:00": "open",
        "09-04 12:30": "closed",
    },
    "Sa 22:00-03:00": {
        "09-07 02:00": "closed",
        "09-08 02:00": "open",
        "09-08 03:00": "closed",
    },
    "Sa 22:00-26:00; Su off": {"09-08 01:00": "open"},
    "Mo 10:00-10:00": {"09-03 09:59": "open"},
    "Mo": {"09-02 23:59": "open", "09-03 00:00": "closed"},
    "Mo-Fr 08:00-18:00; PH off": {
        "10-02 09:00": "open",
        "10-03 09:00": "closed",
        "03-29 09:00": "closed",
    },
    "Su,PH 10:00-12:00": {"05-09 11:00": "open", "05-10 11:00": "closed"},
    "08:00-18:00; SH off": {"07-15 09:00": "closed", "09-02 09:00": "open"},
    "Apr-Oct Mo-Su 10:00-20:00": {"10-31 11:00": "open", "11-01 11:00": "closed"},
    "Nov-Feb: 10:00-16:00": {"01-15 11:00": "open", "03-01 11:00": "closed"},
    "24/7; Dec 24-26,Dec 31-Jan 01 off": {
        "12-25 11:00": "closed",
        "12-27 11:00": "open",
        "01-01 11:00": "closed",
    },
    "24/7; easter -2 days off": {"03-29 11:00": "closed", "03-31 11:00": "open"},
    "2023 08:00-09:00; 2024+ 10:00-11:00": {
        "09-02 08:30": "closed",
        "09-02 10:30": "open",
    },
    "week 2-52/2 Mo 08:00-12:00": {"09-02 09:00": "open", "09-09 09:00": "closed"},
    "Sa[1-2,-1] 08:00-12:00": {
        "09-14 09:00": "open",
        "09-21 09:00": "closed",
        "09-28 09:00": "open",
    },
    "sunrise-sunset": {
        "06-21 04:30": "closed",
        "06-21 05:00": "open",
        "06-21 21:45": "closed",
    },
    "(sunrise+01:00)-(sunset-00:30)": {
        "06-21 05:30": "closed",
        "06-21 20:45": "open",
        "06-21 21:15": "closed",
    },
    "dusk-dawn": {"06-21 02:00": "open", "06-21 12:00": "closed"},
    "Fr 18:00-23:00+": {
        "09-06 22:00": "open",
        "09-07 01:00": "unknown",
        "09-07 09:00": "closed",
    },
    "Fr 20:00+": {"09-06 19:00": "closed", "09-06 21:00": "unknown"},
    'Mo 08:00-12:00 || "ring; or call"': {
        "09-02 09:00": "open",
        "09-02 13:00": "unknown",
    },
    'Mo 08:00-12:00 open "back door"': {"09-02 09:00": "open"},
    "SH Mo-Sa 09:00-18:00": {
        "07-15 10:00": "open",
        "07-14 10:00": "closed",
        "09-02 10:00": "closed",
    },
    "PH -1 day 09:00-12:00": {
        "10-02 10:00": "open",
        "10-03 10:00": "closed",
        "10-04 10:00": "closed",
    },
    "Sa[-1] +2 days 09:00-12:00": {"09-30 10:00": "open", "09-28 10:00": "closed"},
    "2024 Nov 01-2025 Jan 05 10:00-18:00": {
        "12-31 11:00": "open",
        "10-31 11:00": "closed",
        "01-03 11:00": "closed",
    },
    "2023 Dec 24-Jan 05": {"01-03 11:00": "open", "12-25 11:00": "closed"},
    "PH sunrise-sunset": {"10-03 12:00": "open", "10-04 12:00": "closed"},
    **{
        text: {"09-02 09:00": "unreadable"}
        for text in ("Mo-Su 08:00-99:00", "25:00-26:00", "Dec 32", "week 54")
    },
    "off": {"09-02 09:00": "closed"},
    **{
        text: {"09-02 09:00": "unreadable"}
        for text in ("", ";", ",", "by arrangement", "Mo 08:00-12:00; soon")
    },
    None: {"09-02 09:00": "untagged"},
}


def test_evaluates_each_opening_hours_syntax_form(spark):
    expected = [
        (text, datetime.fromisoformat(f"2024-{time}"), state)
        for text, states in EXPECTED_STATES.items()
        for time, state in states.items()
    ]
    berlin = (13.4, 52.52, [120], PUBLIC_HOLIDAYS, SCHOOL_HOLIDAYS)
    places_df = create_df(
        spark,
        [(text, time - SUMMER_UTC_OFFSET, *berlin) for text, time, _ in expected],
        PLACE_SCHEMA,
    )
    rows = collect_dicts(with_open_state(places_df))
    actual = [
        (row["opening_hours"], row["utc_time"] + SUMMER_UTC_OFFSET, row["state"])
        for row in rows
    ]
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_state_is_unknown_when_it_depends_on_missing_time_zone_or_holidays(
    spark, tmp_path
):
    berlin = 13.0
    paris = 2.0
    zurich = 8.0
    invalid_zone = 20.0
    no_zone = 30.0
    zones = [
        (berlin, "Europe/Berlin", 1),
        (paris, "Europe/Paris", None),
        (zurich, "Europe/Zurich", 2),
    ]
    zones += [(invalid_zone, "Europe/Atlantis", 1), (berlin, "Asia/Tokyo", 2)]
    # The instant is 12:30 on a Thursday in all three cities.
    cases = [
        (berlin, "08:00-18:00; PH off", "closed"),
        (zurich, "08:00-18:00; PH off", "open"),
        (paris, "08:00-18:00; PH off", "unknown"),
        (paris, "Th 09:00-12:00; PH off", "closed"),
        (paris, "08:00-18:00; PH 10:00-14:00", "open"),
        (berlin, "08:00-18:00; SH off", "unknown"),
        (invalid_zone, "08:00-12:00", "unknown"),
        (no_zone, "10:00-18:00", "unknown"),
        (no_zone, "06:00-20:00", "open"),
        (no_zone, "Sa 10:00-18:00", "closed"),
    ]
    archive_dir = write_archive(
        tmp_path,
        base_nodes=[
            make_edit(
                node_id, 1, lon=lon, tags=[("shop", "x"), ("opening_hours", text)]
            )
            for node_id, (lon, text, _) in enumerate(cases)
        ],
        calendar_areas=[
            (i, *area, lon - 1, 0.0, lon + 1, 60.0)
            for i, (lon, *area) in enumerate(zones)
        ],
        calendar_holidays=[
            (1, "PH", date(2024, 10, 3)),
            (2, "PH", date(2024, 8, 1)),
            (1, "SH", date(2023, 8, 1)),
        ],
    )
    states_df = open_at_instant(
        spark, archive_dir, datetime(2024, 10, 3, 10, 30, tzinfo=UTC)
    )
    local_times = dict.fromkeys((berlin, paris, zurich), "2024-10-03 12:30:00")
    expected = [
        (node_id, local_times.get(lon), state)
        for node_id, (lon, _, state) in enumerate(cases)
    ]
    assert_rows_equal(states_df.select("node_id", "local_time", "state"), expected)


def test_every_poi_has_state_and_parse_failures_are_rare(spark, sample_dir):
    rows = collect_dicts(open_at_instant(spark, sample_dir))
    assert sorted(row["node_id"] for row in rows) == sorted(
        poi["node_id"] for poi in brute_force.load_pois(sample_dir)
    )
    tagged_states = [row["state"] for row in rows if row["opening_hours"] is not None]
    assert tagged_states.count("unreadable") < 0.03 * len(tagged_states) and {
        "open",
        "closed",
    } <= set(tagged_states)
    open_flags_with_zone = [
        row["is_open"]
        for row in rows
        if row["opening_hours"] is not None and row["time_zone"]
    ]
    assert open_flags_with_zone.count(None) < 0.03 * len(open_flags_with_zone)


def test_open_at_instant_rejects_naive_datetime(spark, odd_dir):
    with pytest.raises(ValueError, match="time zone"):
        open_at_instant(spark, odd_dir, datetime(2024, 10, 3, 9))
