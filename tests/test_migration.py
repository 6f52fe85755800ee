"""Tests for column type and nullability migrations, using synthetic data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from roomledger import Database
from roomledger.cli import main
from roomledger.desk.lines import bill_line_posting
from roomledger.plans.migration import ColumnChange, alter_column, migrate, is_widening
from roomledger.sources.constraints import ConstraintError
from roomledger.sources.database import StoredTable
from roomledger.sources.release import Release
from tests.support import Stop, request, rows, rows_scanned, stopping_at, write_database


def test_type_widening_preserves_boundary_values_in_existing_files(spark, tmp_path):
    extremes = {
        "tinyint": -128,
        "smallint": -32768,
        "int": -(2**31),
        "bigint": 2**63 - 1,
        "float": 0.1,
        "double": 0.1,
    }
    extremes |= {
        "decimal(6,4)": "-99.9999",
        "decimal(12,2)": "9" * 10,
        "decimal(19,4)": 1,
        "decimal(38,10)": 1,
    }
    extremes |= {"date": "2019-03-10", "timestamp_ntz": "2019-03-10", "string": "1"}
    types = {name: DataType.fromDDL(name) for name in extremes}
    pairs = [
        (old, new)
        for old in types
        for new in types
        if old != new and is_widening(types[old], types[new])
    ]
    assert ("decimal(6,4)", "decimal(19,4)") in pairs and len(pairs) == 20
    values = (
        F.lit(extremes[old]).cast(old).alias(f"c{n}")
        for n, (old, _) in enumerate(pairs)
    )
    original_df = spark.range(1).select(*values)
    original_df.write.parquet(f"{tmp_path}/old")
    widened_table = StoredTable(
        ", ".join(f"c{n} {new}" for n, (_, new) in enumerate(pairs)),
        [f"{tmp_path}/old"],
    )
    expected_df = original_df.select(
        *(F.col(f"c{n}").cast(new) for n, (_, new) in enumerate(pairs))
    )
    assert rows(widened_table.read(spark)) == rows(expected_df)


def test_widening_nested_column_is_metadata_only_and_compatible_with_later_jobs(
    spark, tmp_path
):
    bill = {
        "bill_number": 1,
        "bill_lines": [{"line_number": 1, "amount": Decimal("12.3456")}],
    }
    requests = [request(1, "bill_line", bill_number=1, amount=Decimal(7))]
    folder = write_database(
        tmp_path, {"bills": [bill, {"bill_number": 2}], "desk_requests": requests}
    )
    original_paths = Database.open(spark, folder).stored["bills"].paths
    with rows_scanned(spark) as scanned:
        for _ in range(2):
            alter_column(
                spark,
                folder,
                folder,
                table="bills",
                column="bill_lines.amount",
                to_type="decimal(30,6)",
            )
    db = Database.open(spark, folder)
    assert not scanned and (db.version, db.stored["bills"].paths) == (1, original_paths)
    bill_line_posting(spark, folder, folder)
    lines = Database.open(spark, folder).children("bill_lines")
    assert dict(lines.dtypes)["amount"] == "decimal(30,6)" and rows(
        lines, "amount"
    ) == [(7,), (Decimal("12.3456"),)]


@pytest.mark.parametrize(
    ("table", "column", "change", "misfits"),
    [
        ("branches", "postal_code", {"to_type": "int"}, 2),
        ("branches", "branch_number", {"to_type": "int"}, 1),
        ("branches", "branch_number", {"to_type": "double"}, 1),
        ("branches", "rooms.room_number", {"to_type": "tinyint"}, 2),
        ("branches", "postal_code", {"required": True}, 1),
        ("bills", "period_fee", {"to_type": "decimal(19,2)"}, 1),
        ("bills", "created_time", {"to_type": "date"}, 1),
    ],
)
def test_rejects_lossy_column_change(spark, tmp_path, table, column, change, misfits):
    postal_codes = {1: "10110", 2: "01234", 3: "n/a", 2**53 + 1: None}
    branches = [
        {"branch_number": number, "postal_code": code}
        for number, code in postal_codes.items()
    ]
    branches[0]["rooms"] = [{"room_number": number} for number in (101, 201, 202)]
    bill = {
        "bill_number": 1,
        "period_fee": Decimal("0.005"),
        "created_time": datetime(2019, 1, 1, 0, 0, 1),
    }
    folder = write_database(tmp_path, {"branches": branches, "bills": [bill]})
    with pytest.raises(ConstraintError, match=column) as exc_info:
        alter_column(spark, folder, folder, table=table, column=column, **change)
    assert (
        list(exc_info.value.violations.values()) == [misfits]
        and Database.open(spark, folder).version == 0
    )


def test_interrupted_rewrite_leaves_table_unchanged_and_cli_retry_succeeds(
    spark, tmp_path
):
    folder = write_database(
        tmp_path, {"bills": [{"bill_number": 1, "created_time": datetime(2019, 3, 10)}]}
    )
    with stopping_at(Release, "publish"), pytest.raises(Stop):
        alter_column(
            spark, folder, folder, table="bills", column="created_time", to_type="date"
        )
    assert rows(Database.open(spark, folder)["bills"], "created_time") == [
        (datetime(2019, 3, 10),)
    ]
    main(
        [
            "alter_column",
            folder,
            folder,
            *"--table bills --column created_time --to-type date --required".split(),
        ]
    )
    db = Database.open(spark, folder)
    assert rows(db["bills"], "created_time") == [(date(2019, 3, 10),)]
    assert list(db.constraints) == ["bills.created_time is required"]


def test_each_migration_step_loads_newly_valid_backlog_records(spark, tmp_path):
    release = Release(spark, tmp_path)
    release.attach("rates", StoredTable("id int, rate decimal(6,4)"))
    backlog = spark.sql(
        "SELECT * FROM VALUES (1, 99.9999), (2, -100), (3, NULL), (4, 0.00001) AS backlog(id, rate)"
    )
    steps = {
        "1 require": [ColumnChange("rate", required=True)],
        "2 widen": [ColumnChange("rate", "decimal(19,4)")],
        "3 relax": [ColumnChange("rate", required=False)],
        "4 narrow": [ColumnChange("rate", "decimal(6,4)")],
    }
    assert rows(
        migrate(release.publish(), "rates", steps, backlog).drop("column_name")
    ) == [
        ("1 require", 0, "decimal(6,4)", True, 1, Decimal("99.9999")),
        ("2 widen", 0, "decimal(19,4)", True, 2, Decimal("-0.0001")),
        ("3 relax", 0, "decimal(19,4)", False, 3, Decimal("-0.0001")),
        ("4 narrow", 1, "decimal(19,4)", False, 3, Decimal("-0.0001")),
    ]
