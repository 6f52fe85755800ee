"""Test the published output and resume behavior of the repair, report refresh and clustering jobs."""

import inspect
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from roomledger import Database
from roomledger.cli import discover_commands
from roomledger.desk.inventory import purchase_receiving
from roomledger.desk.rentals import rental_opening
from roomledger.plans.layout import SORT_ORDERS, table_clustering
from roomledger.plans.refresh import create_views, get_standard_reports
from roomledger.plans.repair import database_repair_run
from roomledger.plans.resume import ReleaseCheckpoint
from roomledger.quality import repairs
from roomledger.quality.audits import key_constraint_audit
from roomledger.sources.release import Release
from roomledger.sources.views import tasks
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_records,
    read_database,
    records,
    request,
    rows,
    get_sql_path,
    stopping_at,
    write_database,
    write_rows,
)

REPAIRED_TABLES = [
    "inspections",
    "guests",
    "employees",
    "inventory_entries",
    "money_transactions",
    "rentals",
]


def count_table_versions(target, table_name):
    return len(list((target / table_name).iterdir()))


def interrupt_before_write(table_name):
    return stopping_at(Release, "write", lambda _, name, df: name == table_name)


@pytest.fixture(scope="module")
def repaired(spark, odd, tmp_path_factory):
    """Return the target directory of a repair run that was interrupted once and then resumed."""
    target = tmp_path_factory.mktemp("repaired")
    with interrupt_before_write("rentals"), pytest.raises(Stop):
        database_repair_run(spark, odd, target)
    assert Database.open(spark, target).version == 0
    database_repair_run(spark, odd, target)
    return target


def test_resumed_repair_writes_each_table_once_and_preserves_row_counts(
    spark, odd, repaired
):
    before = read_database(odd)
    after = Database.open(spark, repaired)
    for name in REPAIRED_TABLES:
        assert (count_table_versions(repaired, name), after[name].count()) == (
            1,
            len(before[name]),
        )
        assert after[name].columns == list(before[name][0])
    report_df = after["repair_report"].drop("last_key")
    assert (
        assert_matches_sql(
            report_df, get_sql_path(database_repair_run).read_text(), odd
        )
        == 9
    )


@pytest.mark.parametrize(
    ("table", "repair", "columns"),
    [
        (
            "rentals",
            repairs.rental_end_repair,
            ["rental_number", "new_end_time AS end_time"],
        ),
        (
            "inspections",
            repairs.inspection_room_repair,
            ["inspection_number", "branch_number", "room_number"],
        ),
        (
            "money_transactions",
            repairs.transaction_time_repair,
            ["transaction_number", "transaction_time", "created_time", "modified_time"],
        ),
    ],
)
def test_published_tables_include_each_repair(
    spark, odd, repaired, table, repair, columns
):
    published_df = Database.open(spark, repaired)[table].select(
        [column.split()[-1] for column in columns]
    )
    assert_matches_sql(
        published_df,
        f"SELECT {', '.join(columns)} FROM ({get_sql_path(repair).read_text()})",
        odd,
    )


def test_quantities_are_repaired_after_relabelling(spark, odd, repaired):
    new_types = dict(
        rows(repairs.inventory_relabel_sample(spark, odd), "entry_number", "new_type")
    )
    expected = []
    for entry in read_database(odd)["inventory_entries"]:
        entry_type = new_types[entry["entry_number"]]
        quantity = entry["quantity"]
        if entry["supply_number"] is None:
            quantity = entry["returning_supply_number"] and 7
        expected.append(
            (
                entry["entry_number"],
                entry_type,
                quantity and quantity * (2 if entry_type == "R" else 1),
            )
        )
    entries_df = Database.open(spark, repaired)["inventory_entries"]
    assert rows(entries_df, "entry_number", "entry_type", "quantity") == sorted(
        expected
    )


@pytest.mark.parametrize("alone", [False, True])
def test_maintenance_and_phone_repairs_are_published(
    spark, odd, repaired, tmp_path, alone
):
    if alone:
        repairs.maintenance_repair(spark, odd, tmp_path)
        repairs.phone_limit_repair(spark, tmp_path, tmp_path)
    db = Database.open(spark, tmp_path if alone else repaired)
    sql = get_sql_path(repairs.maintenance_repair).read_text()
    tasks_df = tasks(db["inspections"], "requestor_num", "category").drop(
        "inspection_number", "rental_number"
    )
    assert assert_matches_sql(
        tasks_df,
        f"SELECT maintenance_number, requestor_num, category FROM ({sql})",
        odd,
    )
    no_requestor_df = db["tasks_without_requestor"].select("maintenance_number")
    assert assert_matches_sql(
        no_requestor_df,
        f"SELECT maintenance_number FROM ({sql}) WHERE lacks_requestor",
        odd,
    )
    for owner, table in repairs.PHONE_OWNER_TABLES.items():
        expected = {
            row[f"{owner}_num"]: sorted(row["phones"] or [])[:3]
            for row in read_database(odd)[table]
        }
        assert {
            number: sorted(phones or [])
            for number, phones in rows(db[table], f"{owner}_num", "phones")
        } == expected


def test_second_repair_processes_new_rows_without_reapplying_repairs(
    spark, repaired, tmp_path
):
    before = Database.open(spark, repaired)
    opened_count = (
        rental_opening(spark, repaired, tmp_path).filter("reject IS NULL").count()
    )
    received_count = (
        purchase_receiving(spark, tmp_path, tmp_path).filter("reject IS NULL").count()
    )
    end_repairs = rows(
        repairs.rental_end_repair(spark, tmp_path),
        "rental_number",
        "new_end_time",
        "changed",
    )
    report = {
        section: counts
        for section, *counts in rows(database_repair_run(spark, tmp_path, tmp_path))
    }
    after = Database.open(spark, tmp_path)
    changed_count = sum(row[2] for row in end_repairs)
    assert (
        report["rental_end"]
        == [before["rentals"].count() + opened_count, changed_count]
        and 0 < changed_count <= opened_count
    )
    assert rows(after["rentals"], "rental_number", "end_time") == [
        row[:2] for row in end_repairs
    ]
    assert (
        report["entry_type"] == [received_count, -(-received_count * 54 // 100)]
        and received_count > 0
    )
    assert rows(after["inventory_entries"])[:-received_count] == rows(
        before["inventory_entries"]
    )
    assert rows(after["money_transactions"]) == rows(before["money_transactions"])


def test_phone_limit_validation_rejects_unrepaired_table(spark, odd):
    with pytest.raises(repairs.RepairValidationError):
        repairs.require_phone_limit(Database.open(spark, odd)["guests"])


def test_checkpoint_is_not_reused_when_input_or_parameters_change(spark, tmp_path):
    def run_with_checkpoint(row_count, **parameters):
        checkpoint = ReleaseCheckpoint(
            Release(spark, tmp_path / "out"),
            Database.open(spark, tmp_path / "in"),
            **parameters,
        )
        return checkpoint.table("numbers", lambda: spark.range(row_count)).count()

    write_database(tmp_path / "in", {})
    assert [
        run_with_checkpoint(1, seed=1),
        run_with_checkpoint(2, seed=1),
        run_with_checkpoint(3, seed=2),
    ] == [1, 1, 3]
    write_rows(
        tmp_path / "in/desk_requests.parquet", "desk_requests", [request(1, "guest")]
    )
    assert run_with_checkpoint(2, seed=1) == 1
    write_database(tmp_path / "in", {"guests": [{"guest_num": 1}]})
    assert run_with_checkpoint(4, seed=1) == 4


def test_standard_reports_use_the_given_as_of_time(spark, odd):
    as_of = datetime(2030, 1, 1)
    db = Database.open(spark, odd)
    create_views(db, as_of=as_of)
    for name in get_standard_reports(db, as_of):
        report = discover_commands()[name]
        report_kwargs = (
            {"as_of": as_of} if "as_of" in inspect.signature(report).parameters else {}
        )
        assert_same_records(
            records(spark.table(name)), records(report(spark, db, **report_kwargs))
        )


def test_clustering_sorts_every_table_and_preserves_rows(spark, odd, tmp_path):
    counts = dict(rows(table_clustering(spark, odd, tmp_path)))
    before = read_database(odd)
    assert counts == {
        name: len(before[name]) for name in before.keys() & SORT_ORDERS.keys()
    }
    for name in counts:
        sort_keys = [(column, "ascending") for column in SORT_ORDERS[name]]
        for arrow_table in (
            pq.ParquetFile(path).read() for path in (tmp_path / name).rglob("*.parquet")
        ):
            assert arrow_table == arrow_table.sort_by(
                sort_keys, null_placement="at_start"
            )
        assert_same_records(records(Database.open(spark, tmp_path)[name]), before[name])


def test_key_audit_detects_duplicate_and_null_keys(spark, tmp_path):
    entries = [
        {"catalog_number": number, "kind": "supply"} for number in (1, 1, 1, None, None)
    ]
    source = write_database(
        tmp_path, {"catalog_entries": [*entries, {"catalog_number": 2}]}
    )
    assert ("catalog_entries", 6, 2, 3) in rows(key_constraint_audit(spark, source))
