"""Tests for new columns, backfills, NOT NULL constraints and foreign keys in arrays, using synthetic data."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomledger import Database
from roomledger.cli import main
from roomledger.desk.lines import bill_line_posting
from roomledger.desk.upkeep import damage_charging
from roomledger.plans.new_columns import (
    add_column,
    fill_column,
    task_requestor_migration,
    with_new_column,
)
from roomledger.reports.maintenance import maintenance_task_register
from roomledger.sources.constraints import References, flag_violations
from roomledger.sources.database import StoredTable
from roomledger.sources.release import Release
from roomledger.sources.schemas import month_partitioning
from tests.support import (
    Stop,
    assert_matches_sql,
    request,
    rows,
    get_sql_path,
    stopping_at,
    write_database,
)

EMPLOYEES = [{"employee_num": number} for number in (1, 2, 3)]


def inspection(number, inspector, *crews):
    """Build an inspection with one damage record that has no maintenance task, plus one with a task per crew."""
    tasks = (
        {"maintenance_number": 10 * number + i, "employee_nums": crew}
        for i, crew in enumerate(crews, 1)
    )
    damages = [
        {"damage_number": task["maintenance_number"], "maintenance": task}
        for task in tasks
    ]
    return {
        "inspection_number": number,
        "employee_num": inspector,
        "damages": [{"damage_number": number}, *damages],
    }


def get_requestors_by_task(spark, folder):
    tasks = (
        Database.open(spark, folder)
        .children("damages")
        .filter("maintenance IS NOT NULL")
        .select("maintenance.*")
    )
    return dict(rows(tasks, "maintenance_number", "requestor_num"))


def test_migration_backfills_required_requestor_and_constrains_later_jobs(
    spark, tmp_path
):
    inspections = [inspection(1, 1, [3, 2], [], None), {"inspection_number": 2}]
    requests = [
        request(1, "damage", inspection_number=2, object_numbers=[5], employee_num=3)
    ]
    folder = write_database(
        tmp_path,
        {"employees": EMPLOYEES, "inspections": inspections, "desk_requests": requests},
    )
    steps = task_requestor_migration(spark, folder, folder)
    assert rows(steps) == [("add", 0, 3, 0), ("fill", 0, 3, 3), ("require", 0, 3, 3)]
    task_requestor_migration(spark, folder, folder)
    assert Database.open(spark, folder).version == 3

    damage_charging(spark, folder, folder)
    assert get_requestors_by_task(spark, folder) == {11: 2, 12: 1, 13: 1, 14: 3}
    register_rows = rows(
        maintenance_task_register(spark, folder), "maintenance_number", "requestor_num"
    )
    assert dict(register_rows) == get_requestors_by_task(spark, folder)
    release = Release(spark, folder, db := Database.open(spark, folder))
    release.replace("employees", db["employees"].filter("employee_num > 1"))
    assert list(release.violations().values()) == [2]


def test_unknown_employee_blocks_backfill_and_not_null_constraint(spark, tmp_path):
    folder = write_database(
        tmp_path, {"employees": EMPLOYEES, "inspections": [inspection(1, 1, [2], [9])]}
    )
    steps = task_requestor_migration(spark, folder, folder)
    assert rows(steps) == [("add", 0, 2, 0), ("fill", 1, 2, 0), ("require", 2, 2, 0)]
    assert get_requestors_by_task(spark, folder) == {11: None, 12: None}


def test_migration_matches_sql_on_edge_case_and_empty_tables(spark, odd, empty):
    for source in (odd, empty):
        sql = get_sql_path(task_requestor_migration).read_text()
        assert (
            assert_matches_sql(task_requestor_migration(spark, source), sql, source)
            == 3
        )


def test_adding_nested_field_is_metadata_only_and_compatible_with_later_jobs(
    spark, tmp_path
):
    bill = {
        "bill_number": 1,
        "bill_lines": [{"line_number": 1, "amount": Decimal(12)}, {"line_number": 2}],
    }
    requests = [request(1, "bill_line", bill_number=1, amount=Decimal(7))]
    folder = write_database(
        tmp_path, {"bills": [bill, {"bill_number": 2}], "desk_requests": requests}
    )
    original_paths = Database.open(spark, folder).stored["bills"].paths
    summary_df = add_column(
        spark,
        folder,
        folder,
        table="bills",
        column="bill_lines.quoted",
        of_type="decimal(20,4)",
    )
    assert (
        rows(summary_df) == [(2, 0)]
        and Database.open(spark, folder).stored["bills"].paths == original_paths
    )
    main(
        [
            "fill_column",
            folder,
            folder,
            *"--table bills --column bill_lines.quoted --using bill_lines.amount".split(),
        ]
    )
    bill_line_posting(spark, folder, folder)
    lines = Database.open(spark, folder).children("bill_lines")
    assert rows(lines, "line_number", "amount", "quoted") == [
        (1, 12, 12),
        (2, None, None),
        (3, 7, None),
    ]


def test_backfill_preserves_existing_values_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    payers = {1: (None, 5), 2: (7, 5), 3: (None, None)}
    bills = [
        {
            "bill_number": month,
            "period_end": datetime(2019, month, 1),
            "guest_num": payer,
            "manager_num": manager,
        }
        for month, (payer, manager) in payers.items()
    ]
    db = Database.open(spark, folder := write_database(tmp_path, {"bills": bills}))
    release = Release(spark, folder, db)
    release.tables["bills"] = release.write_split(
        "bills", db["bills"], month_partitioning("period_end")
    )
    original_files = set(release.publish()["bills"].inputFiles())
    fill_options = {"table": "bills", "column": "guest_num", "using": ["manager_num"]}
    with stopping_at(Release, "publish"), pytest.raises(Stop):
        fill_column(spark, folder, folder, **fill_options)
    assert set(Database.open(spark, folder)["bills"].inputFiles()) == original_files
    assert rows(fill_column(spark, folder, folder, **fill_options)) == [(3, 2)]
    backfilled_df = Database.open(spark, folder)["bills"]
    assert rows(backfilled_df, "bill_number", "guest_num") == [
        (1, 5),
        (2, 7),
        (3, None),
    ]
    assert len(original_files & set(backfilled_df.inputFiles())) == 2


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        (add_column, {"column": "period_fee", "of_type": "int"}, "exists as"),
        (
            add_column,
            {"column": "bill_lines.AMOUNT", "of_type": "int"},
            "another spelling",
        ),
        (
            fill_column,
            {"column": "bill_lines.line_number", "using": ["bill_number"]},
            "may not fit",
        ),
        (
            fill_column,
            {"column": "period_fee", "using": ["bill_lines.amount"]},
            "neither a column",
        ),
    ],
)
def test_rejects_potentially_lossy_operations(
    spark, empty, tmp_path, job, options, message
):
    with pytest.raises(ValueError, match=message):
        job(spark, empty, tmp_path / "out", table="bills", **options)
    assert not (tmp_path / "out").exists()


def test_rejects_new_column_already_present_in_data_files(spark, tmp_path):
    spark.range(2).withColumn("note", F.lit("old")).write.parquet(f"{tmp_path}/files")
    db = Database(spark, {"notes": StoredTable("id bigint", [f"{tmp_path}/files"])})
    with pytest.raises(ValueError, match="already hold"):
        with_new_column(db, tmp_path / "out", "notes", "note", "string")


@pytest.mark.usefixtures("as_if_large")
def test_foreign_key_applies_to_every_nested_array_element(spark, tmp_path):
    inspections = [
        inspection(1, 1, [1, 2], None),
        inspection(2, 1, [3, 9], [8, 9]),
        {"inspection_number": 3},
    ]
    db = Database.open(
        spark,
        write_database(tmp_path, {"employees": EMPLOYEES, "inspections": inspections}),
    )
    rule = References(
        "crew_known",
        "inspections",
        "damages.maintenance.employee_nums",
        "employees",
        "employee_num",
    )
    release = Release(spark, tmp_path / "out", db)
    release.enforce(rule)
    assert release.violations() == {"crew_known": 3}
    flagged_df = flag_violations(db["inspections"], [rule], db)
    assert rows(flagged_df, "inspection_number", "broken_rules") == [
        (1, []),
        (2, ["crew_known"]),
        (3, []),
    ]
