"""Constraints on the chain's tables, and the jobs that enforce them."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.frames import union_by_name
from roomledger.session import run_concurrently
from roomledger.sources.constraints import (
    VIOLATIONS_COLUMN,
    Constraint,
    ConstraintError,
    References,
    Required,
    Unique,
    required,
    flag_violations,
)
from roomledger.sources.database import Database, DirPath, Source, StoredTable
from roomledger.sources.release import Release
from roomledger.sources.schemas import PRIMARY_KEYS, REQUIRED_COLUMNS, STORED_SCHEMAS
from roomledger.sources.views import tasks

log = logging.getLogger(__name__)

FLAT_TABLE_CONSTRAINTS = [
    Unique("branch_name_unique", "branches", ["branch_name"], order="branch_number"),
    Unique(
        "line_time_unique", "lines", ["bill_number", "line_time"], order="line_number"
    ),
    Required("requestor_required", "tasks", "requestor_num"),
    References(
        "requestor_known",
        "tasks",
        "requestor_num",
        parent="employees",
        key="employee_num",
    ),
]

# Foreign keys validated by the desk jobs, as child table -> parent tables.
ENFORCED_FOREIGN_KEYS = {
    "reservations": ["branches", "guests"],
    "rentals": ["branches", "guests"],
    "bills": ["rentals"],
    "room_services": ["rentals"],
    "inspections": ["rentals"],
}


def get_table_constraints(table: str) -> list[Constraint]:
    """Return the primary key, not-null and foreign key constraints that the library relies on for a stored table."""
    key = PRIMARY_KEYS[table]

    def foreign_key(parent: str) -> Constraint:
        return References(
            f"{table}.{PRIMARY_KEYS[parent]} is in {parent}",
            table,
            PRIMARY_KEYS[parent],
            parent,
            PRIMARY_KEYS[parent],
        )

    return [
        Unique(f"{table}.{key} is unique", table, [key]),
        *(
            required(table, column)
            for column in (key, *REQUIRED_COLUMNS.get(table, ()))
        ),
        *map(foreign_key, ENFORCED_FOREIGN_KEYS.get(table, ())),
    ]


def constraint_declaration(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Enforce the stored tables' primary key, not-null and foreign key constraints so later jobs can't violate them.

    No rows are copied. Returns each constraint with its `violations` count. A constraint is `enforced` only if it has
    no violations; otherwise it is skipped until the job is rerun on repaired data.
    """
    db = Database.open(spark, source)
    release = Release(spark, target, db, "constraint_declaration")
    rules = [rule for table in STORED_SCHEMAS for rule in get_table_constraints(table)]
    release.enforce(*rules)
    violations = release.violations()
    release.lift(*violations)
    release.publish()
    results = [
        (
            rule.name,
            rule.table,
            violations.get(rule.name, 0),
            rule.name not in violations,
        )
        for rule in rules
    ]
    return spark.createDataFrame(
        results,
        "rule_name string, table_name string, violations long, enforced boolean",
    )


def replace_with_quarantine(release: Release, name: str, df: DataFrame) -> None:
    """Replace the table with the rows that satisfy the release's constraints; the rest go to `quarantined_<name>`.

    Both tables are written in one pass. Quarantined rows list the constraints they violate in `broken_rules`.
    """
    rules = [rule for rule in release.constraints.values() if rule.table == name]
    flagged = flag_violations(df, rules, Database(release.spark, dict(release.tables)))
    partition_dirs = release.write_partitions(
        name, flagged.withColumn("sound", F.array_size(VIOLATIONS_COLUMN) == 0), "sound"
    )
    release.tables[name] = StoredTable(
        df.schema.toDDL(), partition_dirs.get("true", [])
    )
    release.tables[f"quarantined_{name}"] = StoredTable(
        flagged.schema.toDDL(), partition_dirs.get("false", [])
    )


def build_flat_tables(db: Database) -> dict[str, DataFrame]:
    """Build flat tables of branches, bill lines and maintenance tasks.

    A task's requestor is its lowest-numbered employee.
    """
    task_fields = (
        "status",
        "category",
        "description",
        "start_time",
        "finish_time",
        "employee_nums",
        "operative_nums",
    )
    tasks_df = tasks(db["inspections"], *task_fields).withColumn(
        "requestor_num", F.array_min("employee_nums")
    )
    return {
        "branches": db["branches"],
        "lines": db.children("bill_lines"),
        "tasks": tasks_df,
    }


def _try_publish(
    attempt: str, release: Release, rules: Sequence[Constraint]
) -> DataFrame:
    """Try to publish, then report the candidate rows, violations and rows visible to readers for each constraint."""
    try:
        release.publish()
        violations: Mapping[str, int] = {}
    except ConstraintError as error:
        log.warning("the %s attempt was refused: %s", attempt, error)
        violations = error.violations
    published_db = Database.open(release.spark, str(release.folder))

    def rule_metrics(rule: Constraint) -> DataFrame:
        staged = (
            release.tables[rule.table]
            .read(release.spark)
            .select(F.lit(True).alias("offered"))
        )
        visible = (
            [published_db[rule.table].select(F.lit(False).alias("offered"))]
            if rule.table in published_db
            else []
        )
        return union_by_name([staged, *visible]).select(
            F.lit(attempt).alias("attempt"),
            F.lit(rule.name).alias("rule_name"),
            F.count_if("offered").alias("offered_rows"),
            F.lit(violations.get(rule.name, 0)).cast("long").alias("violations"),
            F.lit(not violations).alias("published"),
            F.count_if(~F.col("offered")).alias("visible_rows"),
        )

    return union_by_name(map(rule_metrics, rules))


def constraint_gated_publish(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Publish `branches`, `lines` and `tasks` under their constraints: valid rows first, then all rows if possible.

    Branch names must be unique, line times must be unique within a bill, and every task needs a requestor who is an
    employee. The `screened` attempt quarantines invalid rows. The `full` attempt validates all rows against the same
    constraints; if it fails, readers still see all three screened tables. Returns one row per attempt and constraint.

    The target holds only these tables, their quarantine tables and `employees`, so it must differ from the source.
    """
    db = Database.open(spark, source)
    job = "constraint_gated_publish"
    tables = build_flat_tables(db)
    parent_tables = [
        {name: catalog[name] for name in catalog.keys() & {"employees"}}
        for catalog in (db.stored, db.frames)
    ]
    screened_release = Release(spark, target, Database(spark, *parent_tables), job)
    if str(screened_release.folder) == db.folder:
        raise ValueError("the flat tables need a target of their own")
    screened_release.enforce(*FLAT_TABLE_CONSTRAINTS)
    run_concurrently(
        spark,
        lambda name: replace_with_quarantine(screened_release, name, tables[name]),
        tables,
    )
    screened_report = _try_publish("screened", screened_release, FLAT_TABLE_CONSTRAINTS)

    full_release = Release(
        spark,
        str(screened_release.folder),
        Database.open(spark, str(screened_release.folder)),
        job,
    )
    run_concurrently(
        spark, lambda name: full_release.replace(name, tables[name]), tables
    )
    return screened_report.union(
        _try_publish("full", full_release, FLAT_TABLE_CONSTRAINTS)
    )
