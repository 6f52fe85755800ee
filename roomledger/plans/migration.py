"""Lossless migrations of a stored column's type or nullability.

Widening to a type that the existing Parquet files can be read as, such as a wider decimal, is a metadata-only change:
no file is read or written, and old and new files read as one table. For any other type, every stored value must first
pass a round-trip cast check, and then the table is rewritten. A required column is a NOT NULL constraint (see
`sources.constraints`), so it is enforced on every later job.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from roomledger.functions.money import TOTAL_TYPE
from roomledger.operators.frames import union_by_name
from roomledger.operators.nested import (
    transform_nested_field,
    count_nested_values,
    get_nested_type,
)
from roomledger.sources import constraints
from roomledger.sources.constraints import (
    Constraint,
    ConstraintError,
    Required,
    RowRule,
)
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.release import Release

JOB_NAME = "column migration"

# Widenings supported by Spark's Parquet reader for each stored type, and the decimal types it treats integers as.
SAFE_TYPE_WIDENINGS = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
    "date": {"timestamp_ntz"},
}
INTEGER_DECIMALS = {"int": DecimalType(10, 0), "bigint": DecimalType(20, 0)}


@dataclass(frozen=True)
class ColumnChange:
    """A column, or a path like "bill_lines.amount", with its new SQL type and nullability. None leaves either as is."""

    column: str
    to_type: str | None = None
    required: bool | None = None


def is_widening(old_type: DataType, new_type: DataType) -> bool:
    """Return whether files written with the old type can be read as the new type without data loss."""
    if old_type == new_type or new_type.simpleString() in SAFE_TYPE_WIDENINGS.get(
        old_type.simpleString(), ()
    ):
        return True
    old_type = INTEGER_DECIMALS.get(old_type.simpleString(), old_type)
    both_decimal = isinstance(old_type, DecimalType) and isinstance(
        new_type, DecimalType
    )
    return (
        both_decimal
        and new_type.precision - old_type.precision
        >= new_type.scale - old_type.scale
        >= 0
    )


def is_lossless_cast(value: Column, old_type: DataType, new_type: DataType) -> Column:
    """Return whether a value survives a round-trip cast without being truncated, rounded, reformatted or nulled."""
    return value.try_cast(new_type).try_cast(old_type).eqNullSafe(value)


def change_column(
    db: Database, target: DirPath | None, table: str, change: ColumnChange
) -> Database:
    """Apply a column change and publish the database, or raise `ConstraintError` with the violation count.

    A rejected or interrupted change leaves the table unmodified. Nothing is published if the target already has it.
    """
    release = Release(db.spark, target, db, JOB_NAME)
    df = db[table]
    column = change.column
    old_type = get_nested_type(df.schema, column)
    new_type = DataType.fromDDL(change.to_type) if change.to_type else old_type
    not_null_names = _not_null_constraint_names(db.constraints, table, column)
    if change.required and not not_null_names:
        release.enforce(constraints.required(table, column))
    elif change.required is False:
        release.lift(*not_null_names)

    cast_df = transform_nested_field(df, column, lambda value: value.cast(new_type))
    if not is_widening(old_type, new_type):
        lossy_count = count_nested_values(
            df.schema,
            column,
            lambda value: ~is_lossless_cast(value, old_type, new_type),
        )
        if violation_count := df.agg(F.sum(lossy_count)).first()[0]:
            raise ConstraintError(
                {f"{table}.{column} fits {new_type.simpleString()}": violation_count}
            )
        release.replace(table, cast_df)
    elif new_type != old_type:
        release.tables[table] = replace(
            release.tables[table], schema=cast_df.schema.toDDL()
        )
    return publish_if_changed(release, db)


def publish_if_changed(release: Release, db: Database) -> Database:
    """Publish a release based on `db` and return the new database, or return `db` if nothing changed."""
    unchanged = (str(release.folder), release.tables, release.constraints) == (
        db.folder,
        db.stored,
        db.constraints,
    )
    return db if unchanged else release.publish()


def append_valid_records(db: Database, table: str, records_df: DataFrame) -> Database:
    """Append the records that have a new key and satisfy the table's types and row constraints, and publish in place.

    The key is the table's first column, and must be unique within `records_df`.
    """
    existing_df = db[table]
    rules = [
        rule
        for rule in db.constraints.values()
        if rule.table == table and isinstance(rule, RowRule)
    ]
    type_checks = (
        is_lossless_cast(
            F.col(field.name), records_df.schema[field.name].dataType, field.dataType
        )
        for field in existing_df.schema
    )
    valid_df = records_df.filter(
        reduce(and_, [*type_checks, *(rule.faults(records_df) == 0 for rule in rules)])
    )
    new_df = valid_df.join(existing_df, existing_df.columns[0], "left_anti")
    release = Release(db.spark, db.folder, db, JOB_NAME)
    release.append(
        table,
        new_df.select(
            *(F.col(field.name).cast(field.dataType) for field in existing_df.schema)
        ),
    )
    return release.publish()


def migrate(
    db: Database,
    table: str,
    steps: Mapping[str, Sequence[ColumnChange]],
    backlog_df: DataFrame,
) -> DataFrame:
    """Apply named migration steps to a table in place, loading backlog records as they become valid.

    Each change is applied or rejected independently, and each step ends by appending the now valid rows of
    `backlog_df`. Returns the `alter_column` summary for each step and change, plus the `step` name and the number of
    violations that caused a rejection (`misfits`).
    """
    summaries = []
    for step, changes in steps.items():
        violation_counts = dict.fromkeys(changes, 0)
        for change in changes:
            try:
                db = change_column(db, db.folder, table, change)
            except ConstraintError as error:
                violation_counts[change] = sum(error.violations.values())
        db = append_valid_records(db, table, backlog_df)
        for change, count in violation_counts.items():
            summary_df = _describe_column(db, table, change.column)
            name_col, *detail_cols = summary_df.columns
            summaries.append(
                summary_df.select(
                    F.lit(step).alias("step"),
                    name_col,
                    _long_literal(count).alias("misfits"),
                    *detail_cols,
                )
            )
    return union_by_name(summaries)


def alter_column(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    table: str,
    column: str,
    to_type: str | None = None,
    required: bool | None = None,
) -> DataFrame:
    """Change the type or nullability of a column in any stored table, rejecting changes that would lose data.

    `column` may be a nested path through arrays and structs, such as "bill_lines.amount". Numeric widening is
    metadata-only. Returns a summary of the published column: its type, whether it is `required`, the table's row count
    and, for a decimal column, its `total`.
    """
    change = ColumnChange(column, to_type, required)
    return _describe_column(
        change_column(Database.open(spark, source), target, table, change),
        table,
        column,
    )


def _not_null_constraint_names(
    constraints_by_name: Mapping[str, Constraint], table: str, column: str
) -> list[str]:
    rules = (
        rule for rule in constraints_by_name.values() if isinstance(rule, Required)
    )
    return [rule.name for rule in rules if (rule.table, rule.column) == (table, column)]


def _long_literal(count: int) -> Column:
    return F.lit(count).cast("long")


def _describe_column(db: Database, table: str, column: str) -> DataFrame:
    data_type = get_nested_type(db[table].schema, column)
    total = (
        F.zeroifnull(F.sum(column))
        if isinstance(data_type, DecimalType) and "." not in column
        else F.lit(None)
    )
    return db[table].agg(
        F.lit(column).alias("column_name"),
        F.lit(data_type.simpleString()).alias("column_type"),
        F.lit(bool(_not_null_constraint_names(db.constraints, table, column))).alias(
            "required"
        ),
        F.count("*").alias("row_count"),
        total.cast(TOTAL_TYPE).alias("total"),
    )
