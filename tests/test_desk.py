"""Compare each desk job's result with its SQL, and its published tables with the sequential reference model."""

import pyarrow as pa
import pytest

from roomledger import Database
from roomledger.cli import discover_commands
from roomledger.desk.posting import Posting
from roomledger.plans.replay import desk_request_replay
from roomledger.sources.schemas import LOG_SCHEMAS
from tests.desk_model import DeskModel
from tests.odd_database import EdgeCaseDataGenerator
from tests.support import (
    Stop,
    assert_same_records,
    read_database,
    records,
    request,
    rows,
    stopping_at,
    write_database,
)

REQUEST_KIND_BY_JOB = {
    "branch_intake": "branch",
    "room_intake": "room",
    "employee_intake": "employee",
    "shift_intake": "shift",
    "guest_intake": "guest",
    "travel_paper_intake": "passport visa",
    "reservation_intake": "reservation",
    "rental_opening": "rental",
    "monthly_period_billing": "next_period",
    "bill_line_posting": "bill_line",
    "utility_billing": "meter_reading",
    "service_request_billing": "service_request",
    "routine_service_intake": "routine_service",
    "service_action_logging": "requested_action routine_action",
    "supply_withdrawal_posting": "withdrawal",
    "purchase_receiving": "purchase_receipt",
    "inspection_intake": "inspection",
    "maintenance_task_intake": "maintenance",
    "damage_charging": "damage",
    "guest_update_merge": "set_guest",
    "record_update_merge": "set_wage set_check_in set_maintenance set_feedback set_room set_supply set_employee",
    "billing_run": "bill_line meter_reading service_request damage",
    "bill_line_recorders": "bill_line meter_reading service_request damage",
}


def assert_published_matches_model(spark, source, target, model: DeskModel):
    published_db = Database.open(spark, target)
    source_tables = Database.open(spark, source).stored
    model_tables = model.tables()
    original_tables = read_database(source)
    for name in model_tables.keys() | published_db.stored.keys() - LOG_SCHEMAS.keys():
        if name in source_tables and published_db.stored[name] == source_tables[name]:
            assert model_tables[name] == original_tables[name], name
            continue
        actual = published_db[name].toArrow()
        expected = pa.Table.from_pylist(model_tables.get(name, []), actual.schema)
        assert_same_records(actual.to_pylist(), expected.to_pylist())


def test_travel_paper_intake_handles_many_documents_per_guest(spark, tmp_path):
    numbers = [f"P{number}" for number in range(40_000)]
    passports = [
        request(n, "passport", guest_num=1, paper={"passport_number": p})
        for n, p in enumerate(numbers)
    ]
    visas = [
        request(10**6 - n, "visa", paper={"passport_number": p, "visa_number": p})
        for n, p in enumerate(numbers)
    ]
    db_path = write_database(
        tmp_path, {"guests": [{"guest_num": 1}], "desk_requests": passports + visas}
    )
    discover_commands()["travel_paper_intake"](spark, db_path, db_path)
    (guest,) = records(Database.open(spark, db_path)["guests"])
    actual = [
        (passport["passport_number"], passport["visas"][0]["visa_number"])
        for passport in guest["passports"]
    ]
    assert actual == list(zip(numbers, numbers))


def assert_replay_matches_model(spark, source, target) -> DeskModel:
    model = DeskModel(read_database(source))
    assert_same_records(
        records(desk_request_replay(spark, source, target)), model.outcomes
    )
    assert_published_matches_model(spark, source, target, model)
    return model


@pytest.mark.usefixtures("as_if_large")
def test_replay_matches_sequential_model(spark, odd, tmp_path):
    model = assert_replay_matches_model(spark, odd, tmp_path)
    existing_bill_count = len(read_database(odd)["bills"])
    charges = [outcome for outcome in model.outcomes if outcome["line_number"]]
    new_bill_charge_kinds = {
        charge["kind"]
        for charge in charges
        if charge["bill_number"] > existing_bill_count
    }
    assert new_bill_charge_kinds == set(REQUEST_KIND_BY_JOB["billing_run"].split())


def test_replay_bootstraps_database_from_request_log(spark, tmp_path):
    tables = EdgeCaseDataGenerator(seed=2).tables()
    source = write_database(
        tmp_path / "in",
        {name: tables[name] for name in ("catalog_entries", "desk_requests")},
    )
    model = assert_replay_matches_model(spark, source, tmp_path / "out")
    assert all(
        model.tables()[name]
        for name in ("rentals", "meter_records", "inventory_entries", "inspections")
    )


def test_interrupted_replay_reuses_completed_phases_and_skips_absent_kinds(
    spark, tmp_path
):
    log = [
        request(1, "guest", phone="01"),
        request(2, "passport", guest_num=1, paper={"passport_number": "P"}),
    ]
    source = write_database(tmp_path / "in", {"desk_requests": log})
    target = tmp_path / "out"
    with stopping_at(
        Posting, "decide", lambda _, rule: "passport" in rule.kinds
    ), pytest.raises(Stop):
        desk_request_replay(spark, source, target)
    assert Database.open(spark, target).version == 0
    assert_replay_matches_model(spark, source, target)
    assert rows(desk_request_replay(spark, target, target)) == []
    assert len(list((target / "request_journal").iterdir())) == 2
