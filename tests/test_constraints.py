"""Tests for constraint enforcement when publishing a release. All names and phone numbers are synthetic."""

from datetime import datetime

import pytest

from roomledger import Database
from roomledger.desk.guests import guest_intake
from roomledger.quality.enforcement import (
    constraint_declaration,
    constraint_gated_publish,
)
from roomledger.sources.constraints import (
    Check,
    ConstraintError,
    References,
    Required,
    Unique,
    required,
)
from roomledger.sources.release import Release, export_tables
from tests.support import request, rows, rows_scanned, write_database

RULES = [
    Required("owner_required", "pets", "owner"),
    Check("age_positive", "pets", "age > 0"),
    Unique("name_unique", "pets", ["name"]),
    References("owner_known", "pets", "owner", parent="owners", key="id"),
]


def pets(spark, values):
    return spark.sql(
        f"SELECT string(col1) AS name, bigint(col2) AS owner, int(col3) AS age FROM VALUES {values}"
    )


def create_next_release(spark, db_path):
    return Release(spark, db_path, Database.open(spark, db_path))


def get_publish_violations(release):
    with pytest.raises(ConstraintError) as exc_info:
        release.publish()
    assert all(name in str(exc_info.value) for name in exc_info.value.violations)
    return exc_info.value.violations


def publish_pets(spark, db_path, constraints):
    release = Release(spark, db_path)
    release.enforce(*constraints)
    release.replace("owners", spark.range(3))
    release.replace("pets", pets(spark, "('Rex', 1, 3), (NULL, 2, NULL)"))
    return release.publish()


def test_not_null_and_check_violations_block_publish_without_scan(spark, tmp_path):
    before = publish_pets(spark, tmp_path, RULES[:2])
    release = create_next_release(spark, tmp_path)
    with rows_scanned(spark) as scan_counts:
        release.replace("owners", spark.range(9))
        release.replace(
            "pets", pets(spark, "('Tom', NULL, 0), ('Kit', NULL, 1), ('Bo', 1, 1)")
        )
        assert get_publish_violations(release) == {
            "owner_required": 2,
            "age_positive": 1,
        }
    assert not scan_counts
    after = Database.open(spark, tmp_path)
    assert (after.version, after.stored, after.constraints) == (
        1,
        before.stored,
        before.constraints,
    )


def test_append_validates_unique_and_foreign_keys_against_existing_rows(
    spark, tmp_path
):
    publish_pets(spark, tmp_path, RULES)
    invalid_release = create_next_release(spark, tmp_path)
    valid_release = create_next_release(spark, tmp_path)
    invalid_release.append(
        "pets",
        pets(
            spark,
            "('Rex', 1, 1), (NULL, 7, 1), ('Bo', 7, 1), ('Bo', 0, 1), ('rex', 0, 1)",
        ),
    )
    assert get_publish_violations(invalid_release) == {
        "name_unique": 3,
        "owner_known": 2,
    }
    valid_release.append("pets", pets(spark, "('Bo', 0, 1)"))
    valid_release.append("pets", pets(spark, "('Bo', NULL, 1)").limit(0))
    assert valid_release.publish()["pets"].count() == 3


def test_foreign_key_blocks_parent_delete_and_allows_parent_append_without_scan(
    spark, tmp_path
):
    publish_pets(spark, tmp_path, RULES)
    delete_release = create_next_release(spark, tmp_path)
    append_release = create_next_release(spark, tmp_path)
    delete_release.replace("owners", spark.range(2))
    assert get_publish_violations(delete_release) == {"owner_known": 1}
    with rows_scanned(spark) as scan_counts:
        append_release.append("owners", spark.range(3, 5))
        append_release.publish()
    assert not scan_counts


def test_new_constraint_validates_existing_nested_records(spark, tmp_path):
    tasks = [
        {"maintenance_number": 1},
        {"maintenance_number": 2},
        {"maintenance_number": 3, "status": "Failed"},
        None,
    ]
    inspections = [
        {"inspection_number": 1, "damages": [{"maintenance": task} for task in tasks]},
        {},
    ]
    release = create_next_release(
        spark, write_database(tmp_path, {"inspections": inspections})
    )
    release.enforce(required("inspections", "damages.maintenance.status"))
    assert get_publish_violations(release) == {
        "inspections.damages.maintenance.status is required": 2
    }


def test_declared_constraints_apply_to_later_jobs_after_export(spark, tmp_path):
    bill = {"bill_number": 1, "rental_number": 5, "created_time": datetime(2019, 1, 1)}
    tables = {"bills": [bill, bill], "desk_requests": [request(1, "guest", phone="01")]}
    db_path = write_database(tmp_path / "db", tables)
    assert rows(
        constraint_declaration(spark, db_path, db_path).filter("not enforced"),
        "rule_name",
        "violations",
    ) == [
        ("bills.bill_number is unique", 1),
        ("bills.rental_number is in rentals", 2),
    ]
    release = create_next_release(spark, db_path)
    assert "guests.guest_num is unique" in release.constraints
    release.enforce(required("guests", "last_name"))
    export_tables(spark, release.publish(), tmp_path / "copy")
    with pytest.raises(
        ConstraintError, match="guests.last_name is required: broken by 1 "
    ):
        guest_intake(spark, tmp_path / "copy", tmp_path / "out")
    assert Database.open(spark, tmp_path / "out").version == 0


def test_quarantines_invalid_rows_with_violations_and_publishes_valid_rows(
    spark, tmp_path
):
    noon = datetime(2019, 1, 1, 12)
    lines = [
        {"line_number": n, "line_time": time}
        for n, time in [(2, noon), (1, noon), (3, None), (4, None)]
    ]
    tasks = [
        {"maintenance_number": n, "employee_nums": staff}
        for n, staff in enumerate([[9, 5], [], [5, 4]])
    ]
    tables = {
        "branches": [
            {"branch_number": n, "branch_name": name}
            for n, name in enumerate(["A", "a", "A", None, None])
        ],
        "bills": [
            {"bill_number": 1, "bill_lines": lines},
            {"bill_number": 2, "bill_lines": lines[:1]},
        ],
        "inspections": [
            {
                "inspection_number": 1,
                "damages": [{"maintenance": task} for task in [*tasks, None]],
            }
        ],
        "employees": [{"employee_num": 5}],
    }
    metrics_df = constraint_gated_publish(
        spark, write_database(tmp_path / "in", tables), tmp_path / "out"
    )
    assert rows(metrics_df.filter("attempt = 'full'").drop("attempt")) == [
        ("branch_name_unique", 5, 2, False, 3),
        ("line_time_unique", 5, 2, False, 3),
        ("requestor_known", 3, 1, False, 1),
        ("requestor_required", 3, 1, False, 1),
    ]
    db = Database.open(spark, tmp_path / "out")
    assert rows(db["branches"], "branch_number") == [(0,), (1,), (3,)]
    assert rows(db["lines"], "bill_number", "line_number") == [(1, 1), (1, 3), (2, 2)]
    assert rows(db["quarantined_tasks"], "maintenance_number", "broken_rules") == [
        (1, ["requestor_required"]),
        (2, ["requestor_known"]),
    ]
