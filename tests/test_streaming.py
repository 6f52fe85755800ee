"""Test that streams match the batch jobs despite out-of-order input and failures before and after publishing."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from roomledger import Database
from roomledger.desk.rentals import rental_opening
from roomledger.desk.utilities import utility_billing
from roomledger.sources.release import Release
from roomledger.streaming.inbox import read_inbox
from roomledger.streaming.rentals import first_bills, start_rental_opening
from roomledger.streaming.stock import start_stock_balances
from roomledger.streaming.utilities import start_utility_billing
from tests.support import (
    assert_matches_sql,
    read_database,
    rows,
    get_sql_path,
    stopping_at,
    write_rows,
)


def run_stream_with_restarts(
    spark, source, table, base_dir, start_query
) -> tuple[Database, Database]:
    """Stream a table as three files with injected failures; return snapshots after the first and last files."""
    input_rows = read_database(source)[table]
    inbox = base_dir / "inbox"
    target = base_dir / "target"

    def process_available_files():
        start_query(
            read_inbox(spark, inbox, table, files_per_batch=1), target
        ).awaitTermination()

    write_rows(inbox / "0.parquet", table, input_rows[0::3])
    with stopping_at(
        Release,
        "publish",
        lambda release: release.tables.keys() - read_database(source),
        after=True,
    ):
        with pytest.raises(StreamingQueryException):
            process_available_files()
    first_snapshot = Database.open(spark, target)
    process_available_files()
    for file_index in (1, 2):
        write_rows(inbox / f"{file_index}.parquet", table, input_rows[file_index::3])
    with stopping_at(Release, "publish"), pytest.raises(StreamingQueryException):
        process_available_files()
    process_available_files()
    return first_snapshot, Database.open(spark, target)


def assert_matches_batch(df, job, source, condition="reject IS NULL"):
    sql = f"SELECT {', '.join(df.columns)} FROM ({get_sql_path(job).read_text()}) WHERE {condition}"
    assert assert_matches_sql(df, sql, source) > 0


def assert_rejects_match_batch(db, job, source):
    assert_matches_batch(
        db["rejected_requests"].select("request_number", "reject"),
        job,
        source,
        "reject IS NOT NULL",
    )


def test_late_readings_correct_earlier_charges(spark, odd, tmp_path):
    first_snapshot, db = run_stream_with_restarts(
        spark,
        odd,
        "desk_requests",
        tmp_path,
        lambda stream, target: start_utility_billing(stream, odd, target),
    )
    charges_df = db["utility_charges"]
    assert_matches_batch(
        charges_df.select("request_number", "bill_number", "amount"),
        utility_billing,
        odd,
    )
    assert_rejects_match_batch(db, utility_billing, odd)
    assert set(rows(first_snapshot["utility_charges"].drop("previous"))) - set(
        rows(charges_df.drop("previous"))
    )

    last_request_by_room = {}
    sorted_charges = rows(
        charges_df,
        "branch_number",
        "room_number",
        "recorded_time",
        "request_number",
        "previous_request",
    )
    for branch, room, _, request_number, previous_request in sorted_charges:
        assert previous_request == last_request_by_room.get((branch, room))
        last_request_by_room[branch, room] = request_number

    links = rows(db["meter_records"], "record_number", "request_number")
    assert links == rows(charges_df, "record_number", "request_number")
    assert [record_number for record_number, _ in links] == list(
        range(1, len(links) + 1)
    )


def test_each_rental_gets_one_bill_with_a_stable_number(spark, odd, tmp_path):
    first_snapshot, db = run_stream_with_restarts(
        spark,
        odd,
        "desk_requests",
        tmp_path,
        lambda stream, target: start_rental_opening(stream, odd, target),
    )
    first_bills_df = first_bills(db)
    assert_matches_batch(
        first_bills_df.drop("rental_number", "bill_number", "guest_num"),
        rental_opening,
        odd,
    )
    assert_rejects_match_batch(db, rental_opening, odd)
    assert set() < set(rows(first_bills(first_snapshot))) < set(rows(first_bills_df))

    max_source_bill_number = max(
        bill["bill_number"] for bill in read_database(odd)["bills"]
    )
    new_bills_df = db["bills"].filter(
        f"bill_number > {max_source_bill_number} AND bill_lines[0].item_name = 'Rental Fee'"
    )
    bills_with_fee_df = new_bills_df.selectExpr("*", "bill_lines[0].amount AS fee")
    assert rows(bills_with_fee_df, *first_bills_df.columns[1:]) == rows(
        first_bills_df.drop("request_number")
    )
    assert max(Counter(rows(db["bills"], "bill_number")).values()) == 1


def test_stock_balances_count_every_entry_once(spark, odd, tmp_path):
    _, db = run_stream_with_restarts(
        spark, odd, "inventory_entries", tmp_path, start_stock_balances
    )
    movements_by_key = defaultdict(list)
    for entry in read_database(odd)["inventory_entries"]:
        delta = {"P": 1, "R": 1, "W": -1}.get(entry["entry_type"], 0) * (
            entry["quantity"] or 0
        )
        supply_number = entry["supply_number"] or entry["returning_supply_number"]
        movements_by_key[entry["branch_number"], supply_number].append(
            (entry["entry_time"], delta)
        )
    assert rows(db["stock_balances"]) == sorted(
        (*key, len(movements), sum(delta for _, delta in movements), max(movements)[0])
        for key, movements in movements_by_key.items()
        if None not in key
    )


def test_stream_can_reuse_another_streams_target(spark, odd, tmp_path):
    def make_input_stream(table):
        write_rows(tmp_path / table / "0.parquet", table, read_database(odd)[table])
        return read_inbox(spark, tmp_path / table, table)

    start_stock_balances(
        make_input_stream("inventory_entries"), tmp_path / "out"
    ).awaitTermination()
    balances = rows(Database.open(spark, tmp_path / "out")["stock_balances"])
    start_rental_opening(
        make_input_stream("desk_requests"), odd, tmp_path / "out"
    ).awaitTermination()
    db = Database.open(spark, tmp_path / "out")
    assert rows(db["stock_balances"]) == balances != []
    assert_rejects_match_batch(db, rental_opening, odd)
