"""Test free gaps and availability against hand-computed results and brute-force SQL. All bookings are synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest

from roomledger import Database
from roomledger.operators.intervals import find_nearest_fits
from roomledger.reports.vacancy import (
    reservation_alternatives,
    reservation_availability,
    room_free_gaps,
    with_availability,
    with_alternative_dates,
)
from tests.support import (
    assert_matches_sql,
    request,
    rows,
    get_sql_path,
    write_database,
)

BRANCHES = [
    {"branch_number": branch, "rooms": [{"room_number": room} for room in (1, 2, 3)]}
    for branch in (0, 1)
]


def may(day, hour=0):
    return datetime(2019, 5, day, hour)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    intervals = [
        (1, may(1), may(9)),
        (1, may(2), may(3)),
        (1, may(20, 9), may(20, 9)),
        (1, may(25), None),
    ]
    intervals += [(2, may(16), may(12)), (9, may(1), may(2))]
    rentals = [
        {"branch_number": 1, "room_number": room, "start_time": start, "end_time": end}
        for room, start, end in intervals
    ]
    booking = {
        "branch_number": 1,
        "room_numbers": [1],
        "check_in": date(2019, 5, 9),
        "check_out": date(2019, 5, 11),
    }
    tables = {"branches": BRANCHES, "rentals": rentals, "reservations": [booking]}
    return write_database(tmp_path_factory.mktemp("vacancy"), tables)


def test_nested_and_adjacent_bookings_leave_no_gap(spark, small):
    assert rows(room_free_gaps(spark, small, branch=1).drop("branch_number")) == [
        (1, 1, None, may(1)),
        (1, 2, may(11), may(20, 9)),
        (1, 3, may(20, 9), None),
        (2, 1, None, None),
        (3, 1, None, None),
    ]


def test_availability_is_computed_for_every_input_window(spark, small):
    expected = {
        (1, 1, 11, 11): ("taken", 2, 5, 2),
        (1, 1, 12, 20): ("free", 2, 5, None),
        (1, 1, 12, 21): ("taken", 1, 4, 3),
        (1, 2, 13, 15): ("free", 3, 6, None),
        (1, 9, 26, 27): ("unknown_room", 3, 6, None),
        (None, 1, 1, 1): ("unknown_room", 0, 5, None),
        (1, 1, 13, 12): ("bad_window", None, None, None),
    }
    windows = [
        (n, branch, room, may(start).date(), may(end).date())
        for n, (branch, room, start, end) in enumerate(expected)
    ]
    schema = "n int, branch_number long, room_number int, check_in date, check_out date"
    windows_df = spark.createDataFrame(windows * 2, schema)
    actual = rows(with_availability(Database.open(spark, small), windows_df))
    assert (
        actual[::2]
        == actual[1::2]
        == [(*window, *result) for window, result in zip(windows, expected.values())]
    )


def test_alternative_dates_skip_gaps_shorter_than_the_stay(spark, small):
    expected = {
        (1, 1, 10, 12): (False, date(2019, 4, 28), date(2019, 5, 12)),
        (1, 1, 10, 18): (False, date(2019, 4, 22), date(2019, 5, 12)),
        (1, 1, 10, 19): (False, date(2019, 4, 21), date(2019, 5, 21)),
        (1, 1, 19, 22): (False, date(2019, 5, 17), date(2019, 5, 21)),
        (1, 2, 13, 15): (True, date(2019, 5, 13), date(2019, 5, 13)),
        (1, 9, 26, 27): (None, None, None),
        (None, 1, 1, 1): (None, None, None),
        (1, 1, 13, 12): (None, None, None),
    }
    windows = [
        (n, branch, room, may(start).date(), may(end).date())
        for n, (branch, room, start, end) in enumerate(expected)
    ]
    schema = "n int, branch_number int, room_number int, check_in date, check_out date"
    actual = rows(
        with_alternative_dates(
            Database.open(spark, small), spark.createDataFrame(windows * 2, schema)
        )
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [(*window, *result) for window, result in zip(windows, expected.values())]
    )


def test_permanently_booked_room_has_no_alternative_dates(spark, tmp_path):
    room = {"branch_number": 1, "room_number": 1}
    rental = room | {
        "start_time": datetime(1, 1, 2),
        "end_time": datetime(9999, 12, 30),
    }
    requests = [request(1, "reservation", event_time=may(1), end_time=may(2), **room)]
    source = write_database(
        tmp_path, {"branches": BRANCHES, "rentals": [rental], "desk_requests": requests}
    )
    assert rows(reservation_alternatives(spark, source)) == [
        (1, 1, 1, may(1).date(), may(2).date(), None, None)
    ]


def test_nearest_fits_match_brute_force_search(spark):
    rng = random.Random(1)

    def make_intervals(count, max_length):
        starts = (rng.randint(-150, 150) for _ in range(count))
        return [
            (rng.randint(0, 2), low, low + rng.randint(-2, max_length))
            for low in starts
        ]

    def find_nearest_starts(key, low, high):
        valid_starts = {
            day
            for gap_key, start, end in gaps
            if gap_key == key
            for day in range(start, end - (high - low) + 1)
        }
        return max((d for d in valid_starts if d <= low), default=None), min(
            (d for d in valid_starts if d >= low), default=None
        )

    windows = make_intervals(300, 33)
    gaps = make_intervals(40, 40)
    result_df = find_nearest_fits(
        *(
            spark.createDataFrame(data, "key int, low long, high long")
            for data in (windows, gaps)
        ),
        ["key"]
    )
    assert rows(result_df) == [
        (*window, *find_nearest_starts(*window))
        for window in sorted(set(windows))
        if window[1] <= window[2]
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "report", [room_free_gaps, reservation_availability, reservation_alternatives]
)
def test_reports_match_sql_with_skewed_bookings_around_unix_epoch(
    spark, tmp_path, report
):
    rng = random.Random(0)

    def make_booking():
        start = datetime(1970, 1, 1) + timedelta(hours=12 * rng.randint(-900, 900))
        room_key = rng.choice([(1, 1), (1, 1), (rng.randint(0, 2), rng.randint(1, 4))])
        end = start + timedelta(hours=6 * rng.randint(-12, 20))
        return {
            "branch_number": room_key[0],
            "room_number": room_key[1],
            "end_time": end,
        }, start

    rentals = [
        fields | {"start_time": start}
        for fields, start in (make_booking() for _ in range(900))
    ]
    requests = [
        request(n, "reservation", event_time=start, **fields)
        for n in range(400)
        for fields, start in [make_booking()]
    ]
    source = write_database(
        tmp_path,
        {"branches": BRANCHES, "rentals": rentals * 2, "desk_requests": requests},
    )
    min_rows = 100 if report is reservation_alternatives else 200
    assert (
        assert_matches_sql(
            report(spark, source), get_sql_path(report).read_text(), source
        )
        > min_rows
    )
