"""Tests for the state readers and later jobs see after interrupted, repeated or incremental runs. Data is synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from roomledger import Database
from roomledger.desk.corrections import guest_update_merge, record_update_merge
from roomledger.desk.guests import guest_intake, reservation_intake
from roomledger.desk.lines import bill_line_posting
from roomledger.desk.upkeep import damage_charging, maintenance_task_intake
from roomledger.plans.layout import table_clustering
from roomledger.quality.repairs import maintenance_repair
from roomledger.sources.files import Location, Scratch, get_checkpoint_dir
from roomledger.sources.release import Release, export_tables
from roomledger.sources.schemas import INPUT_SCHEMAS
from roomledger.sources.views import tasks
from tests.support import Stop, request, rows, stopping_at, write_database, write_rows

BILL = {
    "bill_number": 1,
    "rental_number": 1,
    "created_time": datetime(2019, 1, 1),
    "period_start": datetime(2019, 1, 1),
    "period_end": datetime(2020, 1, 1),
    "bill_lines": [{"line_number": 4}],
}
BILL_LINE_REQUESTS = [
    request(1, "bill_line", bill_number=1),
    request(2, "bill_line", bill_number=9),
]


def read_line_numbers(spark, folder):
    return [
        number
        for (number,) in rows(
            Database.open(spark, folder).children("bill_lines"), "line_number"
        )
    ]


def write_request_log(folder, requests):
    write_rows(Path(folder) / "desk_requests.parquet", "desk_requests", requests)


def test_interrupted_job_publishes_nothing_and_retry_publishes_exactly_once(
    spark, tmp_path
):
    folder = write_database(
        tmp_path, {"bills": [BILL], "desk_requests": BILL_LINE_REQUESTS}
    )
    with stopping_at(Release, "append"), pytest.raises(Stop):
        bill_line_posting(spark, folder, folder)
    assert read_line_numbers(spark, folder) == [4]
    assert rows(Database.open(spark, folder)["request_journal"]) == []

    bill_line_posting(spark, folder, folder)
    published_db = Database.open(spark, folder)
    assert rows(bill_line_posting(spark, folder, folder)) == []
    assert Database.open(spark, folder).stored == published_db.stored
    assert read_line_numbers(spark, folder) == [4, 5]
    assert rows(
        published_db["rejected_requests"], "request_number", "reject", "bill_number"
    ) == [(2, "unknown_bill", 9)]


def test_rerun_from_same_source_replaces_output_and_leaves_source_unchanged(
    spark, tmp_path
):
    source = write_database(
        tmp_path / "in put", {"bills": [BILL], "desk_requests": BILL_LINE_REQUESTS}
    )
    first_run, second_run = (
        rows(bill_line_posting(spark, source, tmp_path / "out put")) for _ in range(2)
    )
    assert first_run == second_run
    assert read_line_numbers(spark, tmp_path / "out put") == [4, 5]
    assert read_line_numbers(spark, source) == [4]


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def write_partitioned_database(spark, tmp_path, table, records, *partition_columns):
    folder = tmp_path / "100% a+b ö"
    unpartitioned_db = Database.open(
        spark, write_database(tmp_path / "plain", {table: records})
    )
    for other_table in INPUT_SCHEMAS.keys() - {table}:
        write_rows(folder / f"{other_table}.parquet", other_table, [])
    unpartitioned_db[table].write.partitionBy(*partition_columns).parquet(
        f"{folder}/{table}.parquet"
    )
    return folder


@pytest.mark.usefixtures("any_size")
def test_merge_preserves_partition_columns_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    columns = ["transaction_number", "kind", "manager_num", "amount"]
    kinds = ["wage", "wage", "bill", "a/b %41"]
    expected = [
        [number, kind, number % 2 or None, None] for number, kind in enumerate(kinds)
    ]
    records = [dict(zip(columns, row)) for row in expected]
    folder = write_partitioned_database(
        spark, tmp_path, "money_transactions", records, "kind", "manager_num"
    )
    for number, transaction in enumerate([0, 99, 1]):
        write_request_log(
            folder,
            [
                request(
                    number,
                    "set_wage",
                    transaction_number=transaction,
                    amount=Decimal(5),
                )
            ],
        )
        record_update_merge(spark, folder, folder)
        expected = [[*row[:3], 5] if row[0] == transaction else row for row in expected]
        db = Database.open(spark, folder)
        assert rows(db["money_transactions"], *columns) == list(map(tuple, expected))
        *unchanged_paths, merged_path = db.stored["money_transactions"].paths
        assert Location(spark, merged_path).partition_columns() == [
            "kind",
            "manager_num",
        ]
        assert [Path(path).name for path in unchanged_paths] == [
            "kind=a%2Fb %2541",
            "kind=bill",
        ]


@pytest.mark.usefixtures("any_size")
def test_append_to_partitioned_table_preserves_schema(spark, tmp_path):
    folder = write_partitioned_database(
        spark,
        tmp_path,
        "guests",
        [{"guest_num": 7, "nationality": "007"}],
        "nationality",
    )
    write_request_log(
        folder, [request(1, "guest", phone="01", person={"nationality": "Rur"})]
    )
    guest_intake(spark, folder, tmp_path / "out")
    guests = Database.open(spark, tmp_path / "out")["guests"]
    assert rows(guests, "guest_num", "nationality") == [(7, "007"), (8, "Rur")]
    assert guests.schema == Database.open(spark, tmp_path / "plain")["guests"].schema


def test_job_cannot_overwrite_changes_from_another_job(spark, tmp_path):
    source = write_database(
        tmp_path / "in", {"bills": [BILL], "desk_requests": BILL_LINE_REQUESTS}
    )
    bill_line_posting(spark, source, tmp_path / "a")
    with pytest.raises(FileExistsError, match="bill_line"):
        guest_intake(spark, source, tmp_path / "a")
    guest_intake(spark, tmp_path / "a", tmp_path / "b")
    guest_intake(spark, tmp_path / "b", tmp_path / "a")
    assert read_line_numbers(spark, tmp_path / "a") == [4, 5]


def test_export_preserves_journal_and_widened_types(spark, tmp_path):
    folder = write_database(
        tmp_path / "db", {"bills": [BILL], "desk_requests": BILL_LINE_REQUESTS}
    )
    bill_line_posting(spark, folder, folder)
    release = Release(spark, folder, Database.open(spark, folder))
    release.replace("inventory_entries", spark.range(2**40, 2**40 + 1).toDF("quantity"))
    export_tables(spark, release.publish(), tmp_path / "copy")
    assert rows(bill_line_posting(spark, tmp_path / "copy", tmp_path / "copy")) == []
    assert read_line_numbers(spark, tmp_path / "copy") == [4, 5]
    assert rows(Database.open(spark, tmp_path / "copy")["inventory_entries"]) == [
        (2**40,)
    ]


def test_merge_reports_published_values_after_late_and_replayed_requests(
    spark, tmp_path
):
    wage = {"transaction_number": 1, "kind": "wage", "amount": Decimal(100)}
    requests = [
        request(number, "set_wage", transaction_number=1, amount=Decimal(100 * number))
        for number in (9, 3)
    ]
    folder = write_database(tmp_path, {"money_transactions": [wage]})
    for batch in (requests[:1], requests, requests):
        write_request_log(folder, batch)
        assert rows(record_update_merge(spark, folder, folder)) == [
            ("set_wage", "1", "amount", "100.0000", "900.0000")
        ]
        assert rows(Database.open(spark, folder)["money_transactions"], "amount") == [
            (900,)
        ]


def test_lossy_price_conversion_records_warning(spark, tmp_path):
    room = {"branch_number": 1, "room_number": 101}
    prices = [None, Decimal(1234), Decimal("1234.56"), Decimal(2**40)]
    requests = [
        request(number, "reservation", amount=price, **room)
        for number, price in enumerate(prices)
    ]
    folder = write_database(
        tmp_path, {"branches": [room | {"rooms": [room]}], "desk_requests": requests}
    )
    reservation_intake(spark, folder, folder)
    assert rows(Database.open(spark, folder)["posting_warnings"]) == [
        (2, "price_altered"),
        (3, "price_altered"),
    ]


@pytest.mark.parametrize("meanwhile", [[], [guest_intake, table_clustering]])
def test_late_arriving_update_does_not_overwrite_newer_update(
    spark, tmp_path, meanwhile
):
    newer = request(9, "set_guest", guest_num=1, person={"email": "new"})
    older = request(
        3, "set_guest", guest_num=1, person={"email": "old", "profession": "cook"}
    )
    folder = write_database(
        tmp_path,
        {"guests": [{"guest_num": 1}], "desk_requests": [newer, request(1, "guest")]},
    )
    for job in (guest_update_merge, *meanwhile):
        job(spark, folder, folder)
    write_request_log(folder, [newer, older])
    for _ in range(2):
        assert rows(guest_update_merge(spark, folder, folder)) == [
            (1, "cook", "new", 2)
        ]


def test_clustering_compacts_journal_into_one_directory_and_preserves_rows(
    spark, tmp_path
):
    folder = write_database(
        tmp_path,
        {"bills": [BILL], "desk_requests": [*BILL_LINE_REQUESTS, request(3, "guest")]},
    )
    for job in (bill_line_posting, guest_intake):
        job(spark, folder, folder)
    expected = rows(Database.open(spark, folder)["request_journal"])
    table_clustering(spark, folder, folder)
    clustered_db = Database.open(spark, folder)
    assert (
        rows(clustered_db["request_journal"]) == expected
        and len(clustered_db.stored["request_journal"].paths) == 1
    )


def test_chained_jobs_share_task_number_sequence_and_preserve_added_field(
    spark, tmp_path
):
    requests = [
        request(1, "maintenance", object_numbers=[7]),
        request(2, "damage", inspection_number=1, object_numbers=[7], employee_num=5),
    ]
    inspection = {"inspection_number": 1, "rental_number": 1}
    folder = write_database(
        tmp_path, {"inspections": [inspection], "desk_requests": requests}
    )
    for job in (
        maintenance_repair,
        maintenance_task_intake,
        damage_charging,
        maintenance_repair,
    ):
        job(spark, folder, folder)
    tasks_df = tasks(Database.open(spark, folder)["inspections"], "requestor_num")
    assert rows(tasks_df, "maintenance_number", "requestor_num") == [(2, 5)]


def test_dataframe_inputs_are_published_and_exported_in_full(spark, tmp_path):
    tables = {
        "guests": [{"guest_num": 7}],
        "desk_requests": [request(1, "guest", phone="01")],
    }
    db = Database.open(spark, write_database(tmp_path / "in", tables))
    guest_intake(spark, {name: db[name] for name in tables}, tmp_path / "out")
    export_tables(spark, tmp_path / "out", tmp_path / "plain")
    assert rows(
        spark.read.parquet(f"{tmp_path}/plain/guests.parquet"), "guest_num"
    ) == [(7,), (8,)]


def test_only_first_concurrent_release_publishes(spark, tmp_path):
    first = Release(spark, tmp_path)
    second = Release(spark, tmp_path)
    first.replace("numbers", spark.range(1))
    second.replace("numbers", spark.range(2))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert rows(Database.open(spark, tmp_path)["numbers"]) == [(0,)]


def test_database_snapshot_is_isolated_from_later_releases(spark, tmp_path):
    snapshots = []
    for size in (1, 2):
        release = Release(spark, tmp_path)
        release.replace("numbers", spark.range(size))
        release.publish()
        snapshots.append(Database.open(spark, tmp_path))
    assert [db["numbers"].count() for db in snapshots] == [1, 2]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(KeyError, match="has no table rentals"):
        Database.open(spark, tmp_path)["rentals"]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_directory(spark):
    with Scratch(spark) as scratch:
        assert scratch.write(spark.range(3)).count() == 3
    checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
    assert (
        str(scratch).startswith(f"{checkpoint_dir}/")
        and checkpoint_dir.exists()
        and not scratch.exists()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
