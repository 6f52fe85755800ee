"""Tests for optional filters, non-default parameters, and result ordering."""

from datetime import date, datetime

import pytest

from roomledger.cli import discover_commands
from tests.support import records, rows

QUERIES = discover_commands()
YEAR_2019 = datetime(2019, 1, 1), datetime(2019, 12, 31)


@pytest.mark.parametrize(
    "name",
    [
        "free_rooms",
        "expiring_rentals",
        "recent_guest_rentals",
        "multi_branch_guests",
        "guest_feedback",
    ],
)
def test_rejects_date_range_with_start_after_end(spark, sample, name):
    with pytest.raises(ValueError, match="after its end"):
        QUERIES[name](spark, sample, start=YEAR_2019[1], end=YEAR_2019[0])


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("free_rooms", "room_code", True),
        ("multi_branch_guests", "branch_count", True),
        ("guest_feedback", "created_time", True),
        ("average_wage_by_position", "avg_daily_wage", False),
        ("branch_contacts", "province", False),
    ],
)
def test_results_are_sorted(spark, sample, name, column, descending):
    values = [
        row[column]
        for row in records(QUERIES[name](spark, sample))
        if row[column] is not None
    ]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)


def test_find_employees_requires_all_filters_to_match(spark, sample):
    def search_employees(**filters):
        employees_df = QUERIES["find_employees"](spark, sample, **filters)
        return rows(employees_df, "employee_num", "branch_number", "job_position")

    all_rows = search_employees()
    employee_num, branch, position = all_rows[0]
    assert search_employees(employee=employee_num) == [all_rows[0]]
    assert search_employees(branch=branch, position=position) == [
        row for row in all_rows if row[1:] == (branch, position)
    ]
    assert (
        search_employees(employee=employee_num, branch=branch + 1)
        == search_employees(birth_date=date(1800, 1, 1))
        == search_employees(last_name="")
        == []
    )


def test_province_filter_preserves_chain_wide_headcount(spark, sample):
    all_rows = records(QUERIES["branch_headcount"](spark, sample))
    province = next(row["province"] for row in all_rows if row["province"])
    filtered_rows = records(
        QUERIES["branch_headcount"](spark, sample, province=province)
    )
    assert sorted(filtered_rows, key=str) == sorted(
        (row for row in all_rows if row["province"] == province), key=str
    )


def test_guest_filter_counts_each_bill_line_once(spark, sample):
    rental_ids = {
        num
        for (num,) in rows(
            QUERIES["guest_rental_history"](spark, sample, guest=1), "rental_number"
        )
    }
    all_rows = rows(
        QUERIES["rental_bill_payments"](spark, sample), "rental_number", "billed"
    )
    statement_df = QUERIES["rental_bill_payments"](spark, sample, guest=1)
    assert rows(statement_df, "rental_number", "billed_weighted") == [
        row for row in all_rows if row[0] in rental_ids
    ]
