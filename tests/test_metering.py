"""Tests that each metered unit is billed exactly once, regardless of arrival order or which job processes it."""

from datetime import datetime
from decimal import Decimal

import pytest

from roomledger import Database
from roomledger.desk.utilities import utility_billing
from roomledger.plans.billing import billing_run
from roomledger.plans.replay import desk_request_replay
from roomledger.reports.payments import bill_totals
from roomledger.streaming.inbox import read_inbox
from roomledger.streaming.utilities import start_utility_billing
from tests.support import read_database, request, rows, write_database, write_rows

BILL = {
    "bill_number": 1,
    "rental_number": 1,
    "period_start": datetime(2019, 1, 1),
    "period_end": datetime(2020, 1, 1),
}
UNITS = {1: 100, 2: 110, 3: 130, 4: 131}


def reading(number, units, rate=2):
    meter = {
        "electricity_units": units,
        "electricity_rate": Decimal(rate),
        "water_units": 0,
        "water_rate": Decimal(1),
    }
    room = {"branch_number": 1, "room_number": 101, "rental_number": 1}
    return request(
        number,
        "meter_reading",
        event_time=datetime(2019, number, 1),
        meter=meter,
        **room,
    )


def process_requests(spark, db_path, job, requests):
    """Process the requests with a batch job, or with the streaming query if `job` is None."""
    if job:
        write_rows(db_path / "desk_requests.parquet", "desk_requests", requests)
        return job(spark, db_path, db_path)
    write_rows(
        db_path / f"inbox/{requests[0]['request_number']}.parquet",
        "desk_requests",
        requests,
    )
    stream_df = read_inbox(spark, db_path / "inbox", "desk_requests")
    return start_utility_billing(stream_df, db_path, db_path).awaitTermination()


@pytest.mark.parametrize(
    "steps",
    [
        [(utility_billing, [1, 3]), (utility_billing, [1, 2, 3, 4])],
        [(utility_billing, [1, 3]), (None, [2, 3, 4]), (billing_run, [])],
        [
            (None, [4, 2]),
            (desk_request_replay, [3, 4]),
            (None, [1]),
            (utility_billing, []),
        ],
    ],
    ids=["late reading", "stream after run", "in turns"],
)
def test_charges_are_independent_of_batch_boundaries(spark, tmp_path, steps):
    write_database(tmp_path, {"bills": [BILL]})
    for job, numbers in steps:
        process_requests(
            spark, tmp_path, job, [reading(number, UNITS[number]) for number in numbers]
        )
    db = Database.open(spark, tmp_path)
    expected = [(1, None), (2, 20), (3, 40), (4, 2)]
    lines_df = db.children("bill_lines").join(
        db["bill_line_employees"], ["bill_number", "line_number"], "full"
    )
    costs_df = db["utility_costs"].join(db["utility_cost_records"], "cost_number")
    costs_df = costs_df.join(db["meter_records"], "record_number", "full")
    assert rows(lines_df, "request_number", "amount") == expected
    assert rows(db["utility_charges"], "request_number", "amount") == expected
    assert rows(costs_df, "request_number", "electricity_fee") == expected
    assert (
        rows(costs_df, "record_number")
        == rows(lines_df, "line_number")
        == [(1,), (2,), (3,), (4,)]
    )


def test_out_of_order_incremental_runs_match_single_run_totals(spark, odd, tmp_path):
    tables = read_database(odd)
    utility_billing(spark, odd, tmp_path / "at once")
    write_database(tmp_path / "in parts", tables)
    for offset in (0, 1):
        process_requests(
            spark,
            tmp_path / "in parts",
            utility_billing,
            tables["desk_requests"][offset::2],
        )
    assert rows(bill_totals(spark, tmp_path / "in parts")) == rows(
        bill_totals(spark, tmp_path / "at once")
    )


def test_fee_decimal_overflow_records_warning(spark, tmp_path):
    write_database(tmp_path, {"bills": [BILL]})
    charges_df = process_requests(
        spark, tmp_path, utility_billing, [reading(1, 0), reading(2, 10**9, rate=10**9)]
    )
    assert rows(charges_df, "request_number", "amount") == [(1, None), (2, None)]
    assert rows(Database.open(spark, tmp_path)["posting_warnings"]) == [
        (2, "fee_out_of_range")
    ]
