"""Use Spark metrics to check how many rows reports, jobs and micro-batches scan."""

from datetime import datetime
from decimal import Decimal

import pytest

from roomledger import Database
from roomledger.desk.lines import bill_line_posting
from roomledger.plans.layout import table_clustering
from roomledger.plans.repair import database_repair_run
from roomledger.reports.payroll import period_payroll
from roomledger.reports.rentals import expiring_rentals
from roomledger.reports.rooms import room_status
from roomledger.reports.supplies import supply_summary
from roomledger.sources.schemas import BRANCHES_PER_PARTITION
from roomledger.streaming.inbox import key_pushdown_filter, read_inbox
from roomledger.streaming.rentals import start_rental_opening
from roomledger.streaming.stock import start_stock_balances
from roomledger.streaming.utilities import start_utility_billing
from tests.support import (
    assert_matches_sql,
    read_database,
    request,
    rows,
    rows_scanned,
    get_sql_path,
    write_database,
    write_rows,
)


@pytest.fixture(scope="module")
def sizes(sample):
    return {name: len(table) for name, table in read_database(sample).items()}


@pytest.fixture(scope="module")
def clustered(spark, sample, tmp_path_factory):
    """Cluster the sample database, merge into most monthly bill partitions and return the target directory."""
    target = tmp_path_factory.mktemp("clustered")
    table_clustering(spark, sample, target)
    bill_line_posting(spark, target, target)
    return target


@pytest.mark.parametrize(
    ("report", "table", "share"),
    [
        (expiring_rentals, "bills", 0.1),
        (room_status, "rentals", 0.3),
        (period_payroll, "money_transactions", 0.4),
    ],
)
def test_time_filter_prunes_clustered_table_scan(
    spark, sample, sizes, clustered, report, table, share
):
    with rows_scanned(spark) as scanned:
        assert (
            assert_matches_sql(
                report(spark, clustered), get_sql_path(report).read_text(), sample
            )
            > 0
        )
    assert 0 < scanned[table] < share * sizes[table]


def test_repair_preserves_monthly_partitioning(spark, sizes, clustered, tmp_path):
    database_repair_run(spark, clustered, tmp_path)
    with rows_scanned(spark) as scanned:
        assert rows(room_status(spark, tmp_path))
    assert 0 < scanned["rentals"] < 0.3 * sizes["rentals"]


def test_meter_reading_batch_scans_only_potentially_open_bills(
    spark, sizes, clustered, tmp_path
):
    late_reading = request(10**9, "meter_reading", rental_number=1) | {
        "requested_at": datetime(2019, 12, 1)
    }
    write_rows(tmp_path / "inbox/0.parquet", "desk_requests", [late_reading])
    with rows_scanned(spark) as scanned:
        stream = read_inbox(spark, tmp_path / "inbox", "desk_requests")
        start_utility_billing(stream, clustered, tmp_path / "out").awaitTermination()
    assert 0 < scanned["bills"] < 0.3 * sizes["bills"]


def test_outlier_key_does_not_widen_pushdown_filter(spark):
    keys_df = spark.sql(f"VALUES (NULL), ({-(2**63) + 1}), (3), (99998), (99999)").toDF(
        "id"
    )
    assert rows(spark.range(100_000).filter(key_pushdown_filter(keys_df))) == [
        (3,),
        (99_998,),
        (99_999,),
    ]


def measure_rows_read_per_batch(spark, base_dir, table, batches, start_query):
    """Stream the batches in order and return the number of previously written rows each one scanned."""
    rows_read = []
    for batch_id, batch in enumerate(batches):
        write_rows(base_dir / f"inbox/{batch_id}.parquet", table, batch)
        # Before its first batch, a posting stream publishes the source as release 1.
        with rows_scanned(
            spark,
            but_release=max(Database.open(spark, base_dir / "out").version, 1) + 1,
        ) as scanned:
            start_query(
                read_inbox(spark, base_dir / "inbox", table), base_dir / "out"
            ).awaitTermination()
        rows_read.append(
            sum(
                count
                for name, count in scanned.items()
                if not name.endswith(".parquet")
            )
        )
    return rows_read


def assert_reads_do_not_grow(rows_read):
    """Assert that no later batch scans more rows than the maximum of the first three."""
    assert max(rows_read[3:]) <= max(rows_read[:3])


@pytest.mark.parametrize(
    ("kind", "start"),
    [("rental", start_rental_opening), ("meter_reading", start_utility_billing)],
)
def test_posting_batch_scans_do_not_grow_with_history(spark, tmp_path, kind, start):
    start_time = datetime(2019, 1, 1)
    rooms = [{"branch_number": 1, "room_number": number} for number in range(10)]
    bill = {
        "bill_number": 1,
        "rental_number": 1,
        "period_start": start_time,
        "period_end": datetime(2020, 1, 1),
    }
    tables = {
        "branches": [{"branch_number": 1, "rooms": rooms}],
        "guests": [{"guest_num": 1}],
        "bills": [bill],
    }
    source = write_database(tmp_path / "source", tables)

    def make_batch(index):
        meter = {
            "electricity_units": index,
            "electricity_rate": Decimal(2),
            "water_units": 0,
            "water_rate": Decimal(1),
        }
        fields = {
            "guest_num": 1,
            "rental_number": 1,
            "type_code": "M",
            "event_time": start_time.replace(month=1 + index),
        }
        return [
            request(
                10 * index + room["room_number"], kind, meter=meter, **fields, **room
            )
            for room in rooms
        ]

    batches = [*map(make_batch, range(6)), make_batch(0)]
    rows_read = measure_rows_read_per_batch(
        spark,
        tmp_path,
        "desk_requests",
        batches,
        lambda stream, target: start(stream, source, target),
    )
    assert_reads_do_not_grow(rows_read[:-1])
    db = Database.open(spark, tmp_path / "out")
    if kind == "rental":
        assert rows(db["rentals"], "rental_number") == [
            (number,) for number in range(1, 61)
        ]
    else:
        assert rows(db["utility_charges"], "amount") == [(None,)] * 10 + [(2,)] * 50


def test_stock_batch_rewrites_only_affected_branch_partitions(spark, tmp_path):
    entry = {
        "entry_time": datetime(2019, 1, 1),
        "entry_type": "P",
        "supply_number": 1,
        "quantity": 1,
    }
    other_branches = [number * BRANCHES_PER_PARTITION for number in range(1, 7)]
    batches = [
        [entry | {"branch_number": branch} for branch in (0, other_branch)]
        for other_branch in other_branches
    ]
    assert_reads_do_not_grow(
        measure_rows_read_per_batch(
            spark, tmp_path, "inventory_entries", batches, start_stock_balances
        )
    )
    balances_df = Database.open(spark, tmp_path / "out")["stock_balances"]
    assert rows(balances_df, "branch_number", "on_hand") == [
        (0, 6),
        *((branch, 1) for branch in other_branches),
    ]
    assert spark.read.parquet(*balances_df.inputFiles()).count() == 7
