"""Test report edge cases against hand-computed results on a small synthetic database."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from roomledger.cli import discover_commands
from tests.support import rows, write_database


def rental(number, start, end, **overrides):
    defaults = {"branch_number": 1, "room_number": 101, "guest_num": 1}
    return (
        defaults
        | {"rental_number": number, "start_time": start, "end_time": end}
        | overrides
    )


def bill(number, rental_number, start, end, lines, **overrides):
    bill_lines = [
        {"line_number": n, "amount": Decimal(amount), "line_time": ts}
        for n, (amount, ts) in enumerate(lines)
    ]
    fields = {
        "created_time": start,
        "period_start": start,
        "period_end": end,
        "bill_lines": bill_lines,
    }
    return (
        fields
        | {"bill_number": number, "rental_number": rental_number, "guest_num": 1}
        | overrides
    )


def entry(number, entry_type, quantity, day, **supply_fields):
    fields = {
        "entry_type": entry_type,
        "quantity": quantity,
        "entry_time": datetime(2019, 1, day),
    }
    return (
        fields
        | {"entry_number": number, "branch_number": 1, "service_number": 1}
        | supply_fields
    )


def wage(number, employee_num, manager_num, amount):
    fields = {
        "employee_num": employee_num,
        "manager_num": manager_num,
        "amount": Decimal(amount),
    }
    return fields | {"transaction_number": number, "kind": "wage"}


JULY = datetime(2017, 7, 1)
LATE_JULY = datetime(2017, 7, 30, 10, 59)
AUGUST = datetime(2017, 8, 4)
NOVEMBER = datetime(2019, 11, 1)
DECEMBER = datetime(2019, 12, 1)
PASSPORTS = [
    {
        "passport_number": "old",
        "expiration_date": date(2020, 1, 1),
        "visas": [{"visa_number": "V"}],
    },
    {"passport_number": "new", "expiration_date": date(2030, 1, 1)},
]
PAYMENT = {
    "kind": "bill",
    "amount": Decimal(100),
    "transaction_time": datetime(2017, 1, 2),
    "created_time": AUGUST,
}
TABLES = {
    "catalog_entries": [{"catalog_number": 7, "kind": "supply"}],
    "branches": [{"branch_number": 1, "rooms": [{"room_number": 101}]}],
    "employees": [
        {"employee_num": 1, "branch_number": 1, "job_roles": ["Accountant", "Manager"]},
        {"employee_num": 2, "branch_number": 2, "job_roles": ["Manager"]},
        {"employee_num": 3, "shifts": [{"length_hours": hours} for hours in (7, 8, 8)]},
    ],
    "guests": [
        {
            "guest_num": 1,
            "nationality": "Rur",
            "gender": "F",
            "birth_date": date(1990, 11, 16),
            "passports": PASSPORTS,
        },
        {"guest_num": 2, "nationality": "Rur", "gender": "M"},
        {"guest_num": 3, "nationality": "Syl", "gender": "M"},
    ],
    "rentals": [
        rental(1, JULY, AUGUST, guest2_num=2),
        rental(2, NOVEMBER, DECEMBER),
        rental(3, NOVEMBER, None, guest_num=3),
    ],
    "bills": [
        bill(
            1,
            1,
            JULY,
            LATE_JULY,
            [(10, JULY), (20, JULY), (50, LATE_JULY)],
            transaction_number=1,
        ),
        bill(2, 1, LATE_JULY, AUGUST, []),
        bill(3, 2, NOVEMBER, DECEMBER, []),
        bill(4, 3, NOVEMBER, DECEMBER, [(5, NOVEMBER)], guest_num=3),
    ],
    "money_transactions": [
        PAYMENT | {"transaction_number": 1},
        wage(2, 3, 1, 90),
        wage(3, 2, 2, 90),
        wage(4, 1, 1, 9),
    ],
    "room_services": [{"service_number": 1, "rental_number": 1}],
    "inventory_entries": [
        entry(1, "W", 1, 5, supply_number=7),
        entry(2, "W", 2, 6, supply_number=7),
        entry(3, "W", 4, 6, returning_supply_number=8),
        entry(4, "R", 3, 7, returning_supply_number=8),
    ],
}

# Maps each rule description to (report name, columns to check, expected rows).
RULE_CASES = {
    "a mean of whole hours is cut, and manager goes before accountant": (
        "employee_details",
        "employee_num job_position avg_shift_hours",
        [(1, "Manager", None), (2, "Manager", None), (3, "Security", 7)],
    ),
    "weeks start on Sunday": (
        "weekly_supply_usage",
        "week quantity_used",
        [(1, 1), (2, 2)],
    ),
    "only a first rental shows as ongoing, and only a passport with a visa": (
        "guest_profile",
        "guest_num last_rental ongoing_rental latest_passport",
        [(1, 2, None, None), (2, 1, None, None), (3, 3, 3, None)],
    ),
    "a nationality needs both genders": (
        "payment_by_demographic",
        "nationality age total_billed guest_count",
        [("Rur", 28, 80, 2)],
    ),
    "a bill gives one payment for each time of its lines": (
        "monthly_payment_by_nationality",
        "nationality month max_payment avg_payment",
        [("Rur", 7, 50, 40), ("Syl", 11, 5, 5)],
    ),
    "rentals without an end have a row of their own": (
        "monthly_rental_frequency",
        "month started ended",
        [(None, 0, 1), (7, 1, 0), (8, 0, 1), (11, 2, 0), (12, 0, 1)],
    ),
    "a rental of two counts twice in the means": (
        "branch_rental_summary",
        "rental_count guest_count unique_guests avg_stay_days avg_party_size",
        [(3, 4, 3, 32, 1)],
    ),
    "weighted figures count each period and each guest": (
        "rental_supply_usage",
        "supply_number quantity_used quantity_weighted billed billed_weighted",
        [(7, 3, 6, 80, 160), (8, 4, 8, 80, 160)],
    ),
    "a weighted payment counts each guest and each line": (
        "rental_bill_payments",
        "bill_number billed billed_weighted transacted_weighted",
        [(1, 80, 160, 600), (4, 5, 5, None)],
    ),
    "returns count only after a purchase": (
        "returning_stock_on_hand",
        "returned withdrawn on_hand",
        [(3, 4, -4)],
    ),
    "four minutes across the hour are one hour": (
        "expiring_rentals",
        "room_code remaining_hours",
        [("1101", 1)],
    ),
    "an equal wage in another branch has no effect": (
        "top_wage_by_branch",
        "branch_number employee_num amount",
        [(1, 3, 90), (2, 2, 90)],
    ),
    "repaired times are made from the old ones": (
        "transaction_time_repair",
        "transaction_time created_time modified_time",
        [(None, None, None)] * 3
        + [(datetime(2017, 7, 1, 0, 30), datetime(2017, 1, 1, 23, 30), AUGUST)],
    ),
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    return write_database(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize(
    ("report", "columns", "expected"), RULE_CASES.values(), ids=RULE_CASES
)
def test_report_returns_expected_rows(spark, worked, report, columns, expected):
    assert (
        rows(discover_commands()[report](spark, worked), *columns.split()) == expected
    )
