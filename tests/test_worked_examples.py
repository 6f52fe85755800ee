"""Test reports against hand-calculated expected rows. All people and amounts are fictional."""

from datetime import datetime, timedelta
from decimal import Decimal

from roomledger.desk.upkeep import maintenance_task_intake
from roomledger.plans.billing import bill_line_recorders
from roomledger.reports.maintenance import maintenance_task_register
from roomledger.reports.payments import receivables_aging, top_monthly_transactions
from roomledger.reports.rooms import room_status
from roomledger.reports.supplies import overdue_supply_returns, supply_summary
from tests.support import request, rows, write_database, write_rows

NOW = datetime(2019, 6, 1, 12)
RENTAL = {"rental_number": 1, "branch_number": 5, "room_number": 101, "guest_num": 1}


def test_receivables_aging_applies_shared_payment_to_oldest_bill_first(spark, tmp_path):
    def make_bill(
        bill_number, age_days, transaction_number, *amounts, **last_line_overrides
    ):
        lines = [
            {"line_number": index, "amount": Decimal(amount)}
            for index, amount in enumerate(amounts)
        ]
        lines[-1] |= last_line_overrides
        extra_fields = {
            "created_time": NOW - timedelta(age_days),
            "transaction_number": transaction_number,
        }
        return {
            "bill_number": bill_number,
            "rental_number": 1,
            "guest_num": 1,
            "bill_lines": lines,
        } | extra_fields

    bills = [
        make_bill(3, 91, 1, 100),
        make_bill(2, 61, 1, 100),
        make_bill(1, 60, 1, 100, discount=Decimal(10)),
        make_bill(4, 30, None, 7, 1000, status="Void"),
        make_bill(5, 0, None, 1, 1000, line_time=NOW + timedelta(seconds=1)),
        make_bill(6, 400, 2, 20),
        make_bill(7, -1, None, 1000),
        make_bill(8, 5, None, 3) | {"rental_number": 9},
    ]
    payments = [
        {"transaction_number": 1, "amount": Decimal(150)},
        {
            "transaction_number": 2,
            "amount": Decimal(20),
            "transaction_time": NOW + timedelta(1),
        },
    ]
    source = write_database(
        tmp_path, {"rentals": [RENTAL], "bills": bills, "money_transactions": payments}
    )
    assert rows(receivables_aging(spark, source, as_of=NOW)) == [
        (None, 1, 1, 3, 3, 0, 0, 0),
        (5, 1, 5, 168, 8, 90, 50, 20),
    ]


def test_supply_return_is_due_one_hour_after_last_withdrawal(spark, tmp_path):
    movements_by_service = {
        1: [
            ("W", 2, -300),
            ("W", 3, -200),
            ("R", 1, -140),
            ("R", 1, -139),
            ("R", 9, 1),
        ],
        2: [("W", 2, -300), ("R", 2, -240)],
        3: [("W", 2, -60)],
        4: [("W", 1, -61), ("R", 5, 0)],
    }
    entries = [
        {
            "service_number": service,
            "returning_supply_number": 7,
            "entry_type": entry_type,
            "quantity": quantity,
        }
        | {"entry_time": NOW + timedelta(minutes=offset_minutes)}
        for service, movements in movements_by_service.items()
        for entry_type, quantity, offset_minutes in movements
    ]
    tables = {
        "catalog_entries": [
            {"catalog_number": 7, "return_minutes": 60, "unit_price": 10}
        ],
        "room_services": [{"service_number": 1, "cleaner_num": 8}],
        "inventory_entries": entries,
    }
    assert rows(
        overdue_supply_returns(spark, write_database(tmp_path, tables), as_of=NOW)
    ) == [
        (1, 7, 8, NOW - timedelta(minutes=140), 5, 1, 1, 3, 30),
        (4, 7, None, NOW - timedelta(minutes=1), 1, 0, 5, 0, 0),
    ]


def test_maintenance_register_lists_nested_published_and_pending_tasks_once(
    spark, tmp_path
):
    task = {"maintenance_number": 4, "status": "Finished", "employee_nums": [9, 3]}
    damages = [
        {"damage_number": 1, "object_number": 70, "maintenance": task},
        {"damage_number": 2},
    ]
    requests = [
        request(1, "maintenance", employee_num=3, object_numbers=[10, 9, None, 9]),
        request(2, "maintenance"),
    ]
    tables = {
        "rentals": [RENTAL],
        "inspections": [
            {
                "inspection_number": 2,
                "rental_number": 1,
                "branch_number": 99,
                "damages": damages,
            }
        ],
        "employees": [{"employee_num": 3, "branch_number": 6}],
        "desk_requests": requests,
    }
    database_dir = write_database(tmp_path, tables)
    maintenance_task_intake(spark, database_dir, database_dir)
    requests.append(request(0, "maintenance", object_numbers=[1]))
    write_rows(tmp_path / "desk_requests.parquet", "desk_requests", requests)
    columns = (
        "maintenance_number",
        "origin",
        "branch_number",
        "inspection_number",
        "requestor_num",
        "objects",
    )
    assert rows(maintenance_task_register(spark, database_dir), *columns) == [
        (4, "inspection", 5, 2, 3, "70"),
        (5, "standalone", 6, None, 3, "9;10"),
        (6, "standalone", None, None, None, "1"),
    ]
    assert rows(
        maintenance_task_register(spark, database_dir, branch=6, status="Not Started"),
        columns[0],
    ) == [(5,)]


def test_bill_line_recorders_identifies_employee_for_each_new_line(spark, tmp_path):
    cases = [(7, 1, 3), (5, 1, 4), (6, 2, 3)]
    requests = [
        request(num, "bill_line", bill_number=bill, employee_num=employee)
        for num, bill, employee in cases
    ]
    tables = {
        "bills": [{"bill_number": 1, "bill_lines": [{"line_number": 4}]}],
        "employees": [{"employee_num": 3, "first_name": "Ann ", "last_name": "Lee"}],
        "desk_requests": requests * 2,
    }
    result_df = bill_line_recorders(spark, write_database(tmp_path, tables))
    assert [row[:6] for row in rows(result_df)] == [
        (1, 5, 5, "bill_line", 4, None),
        (1, 6, 7, "bill_line", 3, "Ann  Lee"),
    ]


def test_room_status_filters_to_free_unreserved_rooms(spark, tmp_path):
    stay_dates = {"check_in": NOW.date(), "check_out": NOW.date() + timedelta(1)}
    tables = {
        "branches": [
            {
                "branch_number": 5,
                "rooms": [{"room_number": number} for number in (101, 102, 103)],
            }
        ],
        "rentals": [RENTAL | {"start_time": NOW - timedelta(1), "end_time": NOW}],
        "reservations": [
            {"reservation_number": 1, "branch_number": 5, "room_numbers": [102]}
            | stay_dates
        ],
    }
    source = write_database(tmp_path, tables)
    result_df = room_status(
        spark, source, as_of=NOW, occupancy="Free", reservation="Not Reserved"
    )
    assert rows(result_df, "room_code") == [("5103",)]


def test_top_monthly_transactions_ranks_largest_payments_in_month(spark, tmp_path):
    payments = {
        1: (30, NOW),
        2: (50, NOW),
        3: (30, NOW),
        4: (99, NOW - timedelta(1)),
        5: (99, NOW.replace(year=2018)),
    }
    tables = {
        "rentals": [RENTAL],
        "guests": [{"guest_num": 1}],
        "bills": [
            RENTAL | {"bill_number": number, "transaction_number": number or None}
            for number in range(6)
        ],
        "money_transactions": [
            {
                "transaction_number": number,
                "amount": Decimal(amount),
                "transaction_time": timestamp,
            }
            for number, (amount, timestamp) in payments.items()
        ],
    }
    result_df = top_monthly_transactions(
        spark, write_database(tmp_path, tables), top=2, year=2019, month=6
    )
    assert rows(result_df, "ranking", "bill_number", "amount") == [
        (1, 2, 50),
        (2, 1, 30),
    ]


def test_supply_summary_counts_stock_on_hand_across_all_branches(spark, tmp_path):
    columns = "branch_number", "supply_number", "entry_type", "quantity"
    movements = [
        (5, 1, "P", 10),
        (5, 1, "W", 4),
        (None, 1, "R", 1),
        (6, 1, "W", 2),
        (5, 2, "P", 10),
    ]
    tables = {
        "branches": [{"branch_number": 5}],
        "catalog_entries": [
            {"catalog_number": number, "kind": "supply"} for number in (1, 2)
        ],
        "inventory_entries": [dict(zip(columns, movement)) for movement in movements],
    }
    assert [
        row[:5] for row in rows(supply_summary(spark, write_database(tmp_path, tables)))
    ] == [(5, 1, 2, 14, 5)]
