"""Test stock transfer planning against a unit-by-unit reference allocation. All stock data is synthetic."""

import random
from collections import Counter
from itertools import zip_longest

import pytest

from roomledger import Database
from roomledger.operators.matching import match_balances
from roomledger.plans.restocking import stock_transfer_plan
from roomledger.sources.files import Scratch
from roomledger.sources.schemas import JOURNAL_TABLE
from tests.support import (
    assert_matches_sql,
    request,
    rows,
    get_sql_path,
    write_database,
)


@pytest.mark.usefixtures("as_if_large")
def test_match_balances_equals_unit_allocation_with_hot_key(spark):
    rng, expected = random.Random(0), Counter()
    balances = [
        (rng.choice([0, rng.randrange(40)]), party, rng.randint(-6, 6))
        for party in range(300)
    ]
    for key in range(40):
        ranked = sorted(
            (-abs(balance), party, balance)
            for row_key, party, balance in balances
            if row_key == key
        )
        deficit, surplus = (
            [party for _, party, balance in ranked for _ in range(sign * balance)]
            for sign in (-1, 1)
        )
        expected.update(
            (key, *pair) for pair in zip_longest(deficit, surplus[: len(deficit)])
        )
    balances_df = spark.createDataFrame(
        [*balances, (0, 300, None)], "key int, party long, balance long"
    )
    with Scratch(spark) as scratch:
        transfers = rows(match_balances(balances_df, ["key"], "party", scratch.write))
    assert {row[:3]: row[3] for row in transfers} == expected and len(transfers) == len(
        expected
    ) <= len(balances)


def test_branch_reserves_stock_for_its_peak_demand(spark, tmp_path):
    def make_purchase(branch, quantity):
        return {
            "entry_type": "P",
            "branch_number": branch,
            "returning_supply_number": 7,
            "quantity": quantity,
        }

    withdrawals = [(1, 8), (1, -8), (1, 3), (2, 9), (3, 4), (3, None), (4, -5), (4, 2)]
    tables = {
        "catalog_entries": [
            {"catalog_number": 7, "kind": "supply", "supply_type": "R"}
        ],
        "employees": [
            {"employee_num": n, "branch_number": n, "job_roles": ["Accountant"]}
            for n in range(1, 5)
        ],
        "inventory_entries": [
            make_purchase(1, 10),
            make_purchase(2, 2),
            make_purchase(4, 1),
            make_purchase(5, 6),
            make_purchase(None, 99),
        ],
        "desk_requests": [
            request(
                n,
                "withdrawal",
                catalog_number=7,
                employee_num=employee,
                quantity=quantity,
            )
            for n, (employee, quantity) in enumerate(withdrawals)
        ],
    }
    expected = [(7, 2, 1, 1), (7, 2, 5, 6), (7, 3, None, 2), (7, 3, 1, 1), (7, 3, 4, 1)]
    assert (
        rows(
            stock_transfer_plan(
                spark, write_database(tmp_path, tables), tmp_path / "out"
            )
        )
        == expected
    )
    published_db = Database.open(spark, tmp_path / "out")
    assert (
        rows(published_db["stock_transfers"]) == expected
        and JOURNAL_TABLE not in published_db
    )


def test_transfer_plan_matches_sql_on_edge_case_and_empty_tables(spark, odd, empty):
    sql = get_sql_path(stock_transfer_plan).read_text()
    assert assert_matches_sql(stock_transfer_plan(spark, odd), sql, odd) > 0
    assert assert_matches_sql(stock_transfer_plan(spark, empty), sql, empty) == 0
