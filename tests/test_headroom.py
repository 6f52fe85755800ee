"""Tests for profiling how much of its data type's range each numeric column uses. The rates are synthetic."""

from collections import defaultdict
from decimal import Decimal

import pytest

from roomledger import Database
from roomledger.plans.migration import ColumnChange, change_column
from roomledger.quality.headroom import column_headroom
from roomledger.sources.constraints import ConstraintError
from roomledger.sources.release import Release
from tests.support import read_database, rows

SCHEMA = "id int, edge bigint, unused int, lines array<struct<rate: decimal(6,4), share: decimal(38,4)>>"
RATE_ROWS = [
    (-128, -(2**63), None, [(Decimal("-75.5"), Decimal("0.125")), (None, None), None]),
    (127, 0, None, [(Decimal("8.25"), Decimal(0))]),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def rates(spark):
    tables = {
        "rates": spark.createDataFrame(RATE_ROWS, SCHEMA),
        "notes": spark.sql("SELECT 'no numbers' AS note"),
    }
    return Release(spark, None, Database.open(spark, tables)).publish()


def test_column_headroom_returns_expected_stats(spark, rates):
    assert rows(column_headroom(spark, rates).drop("table_name")) == [
        ("edge", "bigint", 2, str(-(2**63)), "0", 1.0, "bigint", "decimal(38,0)"),
        ("id", "int", 2, "-128", "127", 2**-24, "tinyint", None),
        (
            "lines.rate",
            "decimal(6,4)",
            2,
            "-75.5000",
            "8.2500",
            0.755,
            "decimal(4,2)",
            "decimal(19,4)",
        ),
        (
            "lines.share",
            "decimal(38,4)",
            2,
            "0.0000",
            "0.1250",
            0.125 / 1e34,
            "decimal(3,3)",
            None,
        ),
        ("unused", "int", 0, None, None, None, None, None),
    ]


def test_migration_accepts_proposed_types_and_rejects_narrower_types(spark, rates):
    def change_rate_type(to_type):
        return change_column(rates, None, "rates", ColumnChange("lines.rate", to_type))

    headroom = (
        column_headroom(spark, rates).filter("column_name = 'lines.rate'").first()
    )
    assert (
        change_rate_type(headroom.wider_type).stored["rates"].paths
        == rates.stored["rates"].paths
    )
    assert rows(change_rate_type(headroom.narrowest_type)["rates"]) == rows(
        rates["rates"]
    )
    for narrower_type in ("decimal(3,2)", "decimal(3,1)"):
        with pytest.raises(ConstraintError):
            change_rate_type(narrower_type)


def test_profiles_all_numeric_values_in_edge_case_tables(spark, odd):
    def collect_numeric_values(value, table, *path):
        if isinstance(value, dict):
            for name, field in value.items():
                collect_numeric_values(field, table, *path, name)
        elif isinstance(value, list):
            for element in value:
                collect_numeric_values(element, table, *path)
        elif isinstance(value, int | Decimal):
            values_by_column[table, ".".join(path)].append(value)

    values_by_column = defaultdict(list)
    for table, records in read_database(odd).items():
        collect_numeric_values(records, table)
    expected = sorted(
        (*column, len(values), str(min(values)), str(max(values)))
        for column, values in values_by_column.items()
    )
    populated_df = column_headroom(spark, odd).filter("value_count > 0")
    assert (
        rows(
            populated_df,
            "table_name",
            "column_name",
            "value_count",
            "least",
            "greatest",
        )
        == expected
    )
