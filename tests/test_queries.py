"""Check that every query with reference SQL returns the same columns, types and rows as that SQL."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from roomledger import analyst, quality, reports
from roomledger.cli import discover_commands
from tests.support import (
    assert_matches_sql,
    read_database,
    get_sql_path,
    write_database,
)


def parametrize_sql_queries(*packages):
    queries = {
        name: query
        for name, query in discover_commands(*packages).items()
        if get_sql_path(query).exists()
    }
    return pytest.mark.parametrize("query", queries.values(), ids=queries)


def assert_query_matches_sql(spark, query, source) -> int:
    return assert_matches_sql(
        query(spark, source), get_sql_path(query).read_text(), source
    )


@parametrize_sql_queries()
def test_matches_sql_on_sample_data(spark, sample, query):
    assert assert_query_matches_sql(spark, query, sample) > 0


@parametrize_sql_queries(reports, quality, analyst)
def test_matches_sql_on_edge_case_data(spark, odd, query):
    assert assert_query_matches_sql(spark, query, odd) > 0


@parametrize_sql_queries(reports, quality, analyst)
def test_matches_sql_on_empty_tables(spark, empty, query):
    assert_query_matches_sql(spark, query, empty)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "room_double_bookings",
        "feedback_with_branch",
        "shift_intake",
        "supply_withdrawal_posting",
    ],
)
def test_matches_sql_with_hot_key_splitting(spark, odd, name):
    assert assert_query_matches_sql(spark, discover_commands()[name], odd) > 0


@pytest.mark.parametrize(
    "name", ["monthly_payment_by_nationality", "rental_bill_payments", "bill_totals"]
)
def test_matches_sql_with_large_bill_lines_array(spark, odd, tmp_path, name):
    tables = read_database(odd)
    lines = [
        {
            "line_number": n,
            "amount": Decimal(n),
            "line_time": datetime(2019, 1, 1) + timedelta(minutes=n % 60_000),
        }
        for n in range(100_000)
    ]
    tables["bills"][0] |= {"guest_num": 2, "rental_number": 2, "bill_lines": lines}
    assert (
        assert_query_matches_sql(
            spark, discover_commands()[name], write_database(tmp_path, tables)
        )
        > 0
    )
