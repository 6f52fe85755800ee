"""Data quality constraints that every published row of a table must satisfy.

A constraint is declared once, with `Release.enforce`, and is published with the tables. It then applies to every
downstream job: a release that would violate it is rejected, and readers keep seeing the previous one. To filter out
invalid rows instead, a job can identify them first with `flag_violations`.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.frames import build_lookup_table
from roomledger.operators.nested import count_nested_values, get_nested_values

VIOLATIONS_COLUMN = "broken_rules"

Tables = Mapping[str, DataFrame]


class ConstraintError(Exception):
    """Raised when a change is rejected. `violations` maps each violated constraint to its invalid record count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{name}: broken by {count} records"
                for name, count in violations.items()
            )
        )
        self.violations = dict(violations)


@dataclass(frozen=True)
class Constraint(ABC):
    name: str
    table: str

    @abstractmethod
    def mark(self, df: DataFrame, tables: Tables, flag_column: str) -> DataFrame:
        """Add `flag_column`, which is true for rows that violate the constraint."""

    @abstractmethod
    def tallies(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return one column of counts that sum to the total violations. Reads only the constraint's columns."""

    def to_json(self) -> dict:
        return {"kind": type(self).__name__} | vars(self)

    @staticmethod
    def from_json(spec: dict) -> "Constraint":
        classes = {
            subclass.__name__: subclass
            for subclass in (Check, Required, Unique, References)
        }
        return classes[spec["kind"]](
            **{name: value for name, value in spec.items() if name != "kind"}
        )


class RowRule(Constraint):
    """A constraint evaluated on each row independently, so violations can be counted during the write."""

    @abstractmethod
    def faults(self, df: DataFrame) -> Column:
        """Return the number of records within each row that violate the constraint."""

    def mark(self, df: DataFrame, tables: Tables, flag_column: str) -> DataFrame:
        return df.withColumn(flag_column, self.faults(df) > 0)

    def tallies(self, df: DataFrame, tables: Tables) -> DataFrame:
        return df.select(self.faults(df))


@dataclass(frozen=True)
class Check(RowRule):
    """A CHECK constraint: the SQL condition must not be false. As in SQL, null passes."""

    condition: str

    def faults(self, df: DataFrame) -> Column:
        return F.expr(self.condition).eqNullSafe(False).cast("int")


@dataclass(frozen=True)
class Required(RowRule):
    """A column that must not be null. A path like "bill_lines.amount" asks that of every child record."""

    column: str

    def faults(self, df: DataFrame) -> Column:
        return count_nested_values(df.schema, self.column, F.isnull)


@dataclass(frozen=True)
class Unique(Constraint):
    """A unique constraint on `columns`, using null-safe equality.

    Among duplicates, every row is a violation except the one with the lowest value in the tiebreaker column `order`.
    """

    columns: Sequence[str]
    order: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "columns", tuple(self.columns))

    def key(self) -> Column:
        return F.struct(*self.columns)

    def mark(self, df: DataFrame, tables: Tables, flag_column: str) -> DataFrame:
        if self.order is None:
            raise ValueError(
                f"{self.name} has no order that tells which of equal rows to keep"
            )
        sort_key = F.struct(self.order)
        groups_df = build_lookup_table(
            df,
            self.columns,
            F.min(sort_key).alias("_first"),
            F.count("*").alias("_rows"),
        )
        duplicate_keys_df = groups_df.filter(F.col("_rows") > 1).select(
            self.key().alias("_key"), "_first"
        )
        joined_df = df.withColumn("_key", self.key()).join(
            duplicate_keys_df, "_key", "left"
        )
        return joined_df.withColumn(flag_column, sort_key > F.col("_first")).drop(
            "_key", "_first"
        )

    def tallies(self, df: DataFrame, tables: Tables) -> DataFrame:
        return (
            df.groupBy(*self.columns)
            .agg((F.count("*") - 1).alias("_repeats"))
            .select("_repeats")
        )


@dataclass(frozen=True)
class References(Constraint):
    """A foreign key constraint: every non-null value of `column` must match a `key` in the `parent` table.

    `column` may be an array, or a path into nested arrays such as "damages.maintenance.employee_nums". Each value is
    counted separately.
    """

    column: str
    parent: str
    key: str

    def mark(self, df: DataFrame, tables: Tables, flag_column: str) -> DataFrame:
        with_values_df = df.withColumn(
            "_values", get_nested_values(df.schema, self.column)
        )
        exploded_df = (
            with_values_df.select("_values")
            .distinct()
            .withColumn("_value", F.explode("_values"))
        )
        orphans_df = exploded_df.join(self._dangling(df, tables), "_value", "left_semi")
        flags_df = build_lookup_table(
            orphans_df, ["_values"], (F.count("*") > 0).alias(flag_column)
        )
        return with_values_df.join(flags_df, "_values", "left").select(
            *df.columns, flag_column
        )

    def tallies(self, df: DataFrame, tables: Tables) -> DataFrame:
        return self._dangling(df, tables).select("_rows")

    def _dangling(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return orphaned foreign key values with their counts. Aggregates first so each is looked up only once."""
        values_df = df.select(
            F.explode(get_nested_values(df.schema, self.column)).alias("_value")
        )
        counts_df = values_df.groupBy("_value").agg(F.count("*").alias("_rows"))
        return counts_df.join(
            tables[self.parent].select(F.col(self.key).alias("_value")),
            "_value",
            "left_anti",
        )


def required(table: str, column: str) -> Required:
    return Required(f"{table}.{column} is required", table, column)


def flag_violations(
    df: DataFrame, constraints: Sequence[Constraint], tables: Tables
) -> DataFrame:
    """Add `broken_rules`, the names of the constraints each row violates. `tables` supplies the parent tables."""
    constraints_by_flag = {
        f"_breaks_{index}": constraint for index, constraint in enumerate(constraints)
    }
    for flag_column, constraint in constraints_by_flag.items():
        df = constraint.mark(df, tables, flag_column)
    names = F.array(
        *(
            F.when(F.col(flag), constraint.name)
            for flag, constraint in constraints_by_flag.items()
        )
    )
    return df.withColumn(
        VIOLATIONS_COLUMN, F.array_compact(names).cast("array<string>")
    ).drop(*constraints_by_flag)
