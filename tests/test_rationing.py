"""Compare stock allocation and insufficient-stock rejections with sequential processing, using synthetic data."""

import random
from datetime import datetime

import pytest

from roomledger import Database
from roomledger.desk.inventory import stock_checked_withdrawals
from roomledger.operators import rationing
from roomledger.sources.files import Scratch
from tests.support import (
    assert_matches_sql,
    request,
    rows,
    get_sql_path,
    write_database,
    write_rows,
)


@pytest.mark.parametrize("block_bits", [0, 4, 16])
def test_allocation_matches_sequential_result_for_any_row_order_and_block_size(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(rationing, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    opening_stock = {0: 500, 1: -20, 2: 10**12, 3: 0, 9: 5}
    quantities = [None, 0, 1, 2, 3, 9, 9, 40, 2**31 - 1, -7]
    requests = [
        (n, rng.choice([0, rng.randrange(6)]), rng.choice(quantities))
        for n in range(-6000, 6000)
    ]
    stock_by_shelf, expected = dict(opening_stock), []
    for number, shelf, quantity in requests:
        expected.append((number, stock := stock_by_shelf.get(shelf, 0)))
        if quantity is not None and (quantity <= 0 or quantity <= stock):
            stock_by_shelf[shelf] = stock - quantity

    requests_df = spark.createDataFrame(
        rng.sample(requests, len(requests)), "number long, shelf int, quantity int"
    )
    stock_df = spark.createDataFrame(
        list(opening_stock.items()), "shelf int, stock long"
    )
    with Scratch(spark) as scratch:
        assert (
            rows(
                rationing.allocate_stock(
                    requests_df, stock_df, ["shelf"], "number", scratch.write
                )
            )
            == expected
        )


@pytest.mark.usefixtures("as_if_large")
def test_withdrawals_match_sql_on_edge_case_requests(spark, odd):
    sql = get_sql_path(stock_checked_withdrawals).read_text()
    assert assert_matches_sql(stock_checked_withdrawals(spark, odd), sql, odd) > 0


def test_rejected_withdrawal_leaves_stock_for_later_requests_and_runs(spark, tmp_path):
    purchase = {
        "entry_number": 10,
        "entry_time": datetime(2019, 1, 1),
        "entry_type": "P",
        "quantity": 5,
    }
    tables = {
        "catalog_entries": [
            {"catalog_number": 7, "kind": "supply", "supply_type": "R"}
        ],
        "employees": [
            {"employee_num": 3, "branch_number": 1, "job_roles": ["Accountant"]}
        ],
        "inventory_entries": [
            purchase | {"branch_number": 1, "returning_supply_number": 7}
        ],
    }
    details = {
        "employee_num": 3,
        "catalog_number": 7,
        "helper_nums": [4],
        "service_number": 8,
    }
    requests = [
        request(n, "withdrawal", quantity=quantity, **details)
        for n, quantity in enumerate([3, 4, 1, 2, 1])
    ]
    folder = write_database(tmp_path, tables | {"desk_requests": requests[:3]})
    columns = "request_number", "reject", "entry_number", "stock_before", "stock_after"
    first_run = rows(stock_checked_withdrawals(spark, folder, folder), *columns)
    assert first_run == [
        (0, None, 11, 5, 2),
        (1, "short_stock", None, 2, 2),
        (2, None, 12, 2, 1),
    ]

    write_rows(tmp_path / "desk_requests.parquet", "desk_requests", requests)
    second_run = rows(stock_checked_withdrawals(spark, folder, folder), *columns)
    assert second_run == [(3, "short_stock", None, 1, 1), (4, None, 13, 1, 0)]
    assert rows(stock_checked_withdrawals(spark, folder, folder)) == []
    db = Database.open(spark, folder)
    withdrawals = db["inventory_entries"].filter("entry_type = 'W'")
    assert rows(
        withdrawals, "quantity", "service_number", "accountant_num", "recorder_nums"
    ) == [(quantity, 8, 3, [3, 4]) for quantity in (1, 1, 3)]
    assert rows(db["rejected_requests"], "request_number", "reject") == [
        (1, "short_stock"),
        (3, "short_stock"),
    ]
