"""Adding a column to a stored table: add it as nullable, backfill it from existing fields, then make it required.

Each step is a separate release, so readers and desk jobs can run between steps, and a rejected or interrupted step
leaves the table as the previous step left it. Adding the column is metadata-only, since a column missing from a Parquet
file is read as null. The backfill rewrites only the partitions in which a null is filled.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from roomledger.operators.frames import union_by_name
from roomledger.operators.nested import (
    FieldAccessor,
    count_nested_values,
    set_nested_field,
    get_nested_type,
)
from roomledger.plans.migration import (
    JOB_NAME,
    ColumnChange,
    change_column,
    publish_if_changed,
    is_widening,
)
from roomledger.sources.constraints import ConstraintError, References
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.release import Release

REQUESTOR_PATH = "damages.maintenance.requestor_num"
REQUESTOR_SOURCES = ("damages.maintenance.employee_nums", "employee_num")


def with_new_column(
    db: Database,
    target: DirPath | None,
    table: str,
    column: str,
    of_type: str,
    references: str | None = None,
) -> Database:
    """Add an all-null column, optionally as a foreign key to the `references` table, and publish the database.

    An existing column of the same type is left unchanged. Raises `ValueError` if it exists with another type, or if
    the table's files already contain values for a column of that name that is not in the table's schema.
    """
    release = Release(db.spark, target, db, JOB_NAME)
    data_type = DataType.fromDDL(of_type)
    if (existing_type := _type_or_none(db[table].schema, column)) is None:
        if _has_case_conflict(db[table].schema, column):
            raise ValueError(f"{table} has {column} in another spelling")
        extended_df = set_nested_field(
            db[table], column, lambda _: F.lit(None).cast(data_type)
        )
        release.tables[table] = replace(
            release.tables[table], schema=extended_df.schema.toDDL()
        )
        stored_df = release.tables[table].read(db.spark)
        if not stored_df.filter(
            count_nested_values(stored_df.schema, column, F.isnotnull) > 0
        ).isEmpty():
            raise ValueError(f"the files of {table} already hold values of {column}")
    elif existing_type != data_type:
        raise ValueError(
            f"{table}.{column} exists as {existing_type.simpleString()}; use alter_column to change its type"
        )
    if references:
        referenced_key = db[references].columns[0]
        release.enforce(
            References(
                f"{table}.{column} is in {references}",
                table,
                column,
                references,
                referenced_key,
            )
        )
    return publish_if_changed(release, db)


def with_nulls_filled(
    db: Database, target: DirPath | None, table: str, column: str, using: Sequence[str]
) -> Database:
    """Backfill a column's nulls with the first non-null field in `using`, and publish the database.

    Source fields must be top-level columns or siblings of `column`; an array supplies its minimum element. Raises
    `ValueError` if a source type cannot be safely widened, and `ConstraintError` if a value would violate a constraint.
    """
    release = Release(db.spark, target, db, JOB_NAME)
    schema = db[table].schema
    field_name = column.rpartition(".")[2]
    selectors = [_make_value_selector(schema, column, path) for path in using]

    def fill_nulls(df: DataFrame) -> DataFrame:
        return set_nested_field(
            df,
            column,
            lambda get_field: F.coalesce(
                get_field(field_name), *(selector(get_field) for selector in selectors)
            ),
        )

    null_count = count_nested_values(schema, column, F.isnull)
    changed_df = fill_nulls(db[table].withColumn("_nulls", null_count)).filter(
        null_count < F.col("_nulls")
    )
    release.rewrite(table, changed_df.select(schema.names[0]), fill_nulls)
    return publish_if_changed(release, db)


def add_column(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    table: str,
    column: str,
    of_type: str,
    references: str | None = None,
) -> DataFrame:
    """Add an all-null column, optionally a foreign key, to any stored table without writing data files.

    `column` may be a nested path through arrays and structs, such as "bill_lines.tax". Returns the number of records
    that have the column, and how many of them are non-null.
    """
    db = with_new_column(
        Database.open(spark, source), target, table, column, of_type, references
    )
    return _compute_fill_counts(db[table], column)


def fill_column(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    table: str,
    column: str,
    using: Sequence[str],
) -> DataFrame:
    """Backfill a column's nulls with the first non-null field in `using`; an array supplies its minimum element.

    Existing values are preserved, so the backfill is idempotent. Returns the same counts as `add_column`.
    """
    db = with_nulls_filled(Database.open(spark, source), target, table, column, using)
    return _compute_fill_counts(db[table], column)


def task_requestor_migration(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Add a required `requestor_num` foreign key to `employees` to every damage's maintenance task.

    Three steps are each published or rejected: "add" creates the field and its foreign key, "fill" backfills it with
    the task's lowest employee number, falling back to the inspector, and "require" makes it NOT NULL. Returns, per
    step, the violation count (`misfits`) and the number of tasks visible to readers, in total and with a requestor.
    """
    steps = {
        "add": partial(
            with_new_column,
            column=REQUESTOR_PATH,
            of_type="bigint",
            references="employees",
        ),
        "fill": partial(
            with_nulls_filled, column=REQUESTOR_PATH, using=REQUESTOR_SOURCES
        ),
        "require": partial(
            change_column, change=ColumnChange(REQUESTOR_PATH, required=True)
        ),
    }
    db, summaries = Database.open(spark, source), []
    for step, apply_step in steps.items():
        try:
            db, violation_count = apply_step(db, target, "inspections"), 0
            target = db.folder
        except ConstraintError as error:
            violation_count = sum(error.violations.values())
        status_cols = F.lit(step).alias("step"), F.lit(violation_count).cast(
            "long"
        ).alias("misfits")
        summaries.append(
            _compute_fill_counts(db["inspections"], REQUESTOR_PATH).select(
                *status_cols, "*"
            )
        )
    return union_by_name(summaries)


def _type_or_none(schema: StructType, path: str) -> DataType | None:
    try:
        return get_nested_type(schema, path)
    except KeyError:
        return None


def _has_case_conflict(schema: StructType, path: str) -> bool:
    """Return whether `path` exists ignoring case. Spark is case-insensitive, so adding it would replace that column."""
    return (
        _type_or_none(StructType.fromDDL(schema.toDDL().lower()), path.lower())
        is not None
    )


def _make_value_selector(
    schema: StructType, column: str, path: str
) -> Callable[[FieldAccessor], Column]:
    """Return a function that derives a record's backfill value for `column` from the field at `path`."""
    (parent_path, _, field_name), source_type, target_type = (
        path.rpartition("."),
        get_nested_type(schema, path),
        get_nested_type(schema, column),
    )
    use_array_min = isinstance(source_type, ArrayType) and source_type != target_type
    if parent_path not in ("", column.rpartition(".")[0]):
        raise ValueError(
            f"{path} is neither a column of the table nor a field beside {column}"
        )
    if not is_widening(
        source_type.elementType if use_array_min else source_type, target_type
    ):
        raise ValueError(
            f"values of {path} may not fit {column}, which is {target_type.simpleString()}"
        )

    def select_value(get_field: FieldAccessor) -> Column:
        value = get_field(field_name) if parent_path else F.col(field_name)
        return (F.array_min(value) if use_array_min else value).cast(target_type)

    return select_value


def _compute_fill_counts(df: DataFrame, column: str) -> DataFrame:
    filled_count, null_count = (
        F.zeroifnull(F.sum(count_nested_values(df.schema, column, predicate)))
        for predicate in (F.isnotnull, F.isnull)
    )
    return df.agg(
        (filled_count + null_count).alias("record_count"),
        filled_count.alias("filled_count"),
    )
