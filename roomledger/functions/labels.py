"""Display formatting of people, rooms and codes for reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MANAGER = "Manager"
ACCOUNTANT = "Accountant"
CLEANER = "CleaningPersonnel"

# Job roles mapped to their display names, in order of precedence.
POSITIONS = {
    MANAGER: "Manager",
    ACCOUNTANT: "Accountant",
    CLEANER: "Cleaning Personnel",
}


def full_name(struct_column: str | None = None) -> Column:
    """Concatenate first, middle and last name, optionally from a struct. Null if the first or last name is null."""
    prefix = f"{struct_column}." if struct_column else ""
    first, middle, last = (
        F.col(f"{prefix}{part}_name") for part in ("first", "middle", "last")
    )
    name = F.when(
        first.isNotNull() & last.isNotNull(), F.concat_ws(" ", first, middle, last)
    )
    return name.alias("full_name")


def room_code() -> Column:
    """Concatenate the branch and room numbers. For display only: (1, 1101) and (11, 101) collide."""
    return F.concat(
        F.col("branch_number").cast("string"), F.col("room_number").cast("string")
    ).alias("room_code")


def collate_label(text: Column | str) -> Column:
    """Apply a collation that ignores case and trailing spaces in comparisons, joins and grouping. Accent-sensitive."""
    return F.collate(text, "UTF8_LCASE_RTRIM")


def has_role(role: str) -> Column:
    return F.array_contains("job_roles", role)


def job_position() -> Column:
    """Return the display name of an employee's highest-precedence role, defaulting to "Security"."""
    role_cases = (
        F.when(has_role(role), position) for role, position in POSITIONS.items()
    )
    return F.coalesce(*role_cases, F.lit("Security")).alias("job_position")


def label(
    column: str, labels: Mapping[str, str], default: Column | str | None = None
) -> Column:
    """Map codes to labels by exact match. Null and unmapped codes return `default`."""
    cases = (F.when(F.col(column) == code, text) for code, text in labels.items())
    return F.coalesce(*cases, F.lit(default))
