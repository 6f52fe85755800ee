"""Employee and branch staffing reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.defaults import AS_OF
from roomledger.functions import lists
from roomledger.functions.filters import equals, matches_pattern
from roomledger.functions.labels import (
    ACCOUNTANT,
    MANAGER,
    full_name,
    has_role,
    job_position,
)
from roomledger.functions.times import age
from roomledger.operators.frames import build_lookup_table
from roomledger.sources.database import Database, Source


def employee_details(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    employee: int | None = None,
) -> DataFrame:
    """Return each employee's branch, position, wage and average shift length in whole hours."""
    db = Database.open(spark, source)
    shift_hours = F.array_compact("shifts.length_hours")
    hours_worked = F.aggregate(
        shift_hours, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    branches = db["branches"].select(
        "branch_number", F.col("branch_number").alias("known_branch"), "branch_name"
    )
    return (
        db["employees"]
        .filter(equals("employee_num", employee))
        .withColumn(
            "avg_shift_hours",
            F.try_divide(hours_worked, lists.length(shift_hours)).cast("int"),
        )
        .join(branches, "branch_number", "left")
        .select(
            "employee_num",
            "citizen_id",
            full_name(),
            "gender",
            age(as_of).alias("age"),
            F.col("known_branch").alias("branch_number"),
            "branch_name",
            job_position(),
            "daily_wage",
            "avg_shift_hours",
        )
    )


def find_employees(
    spark: SparkSession,
    source: Source,
    *,
    employee: int | None = None,
    first_name: str = "%",
    last_name: str = "%",
    branch: int | None = None,
    position: str | None = None,
    birth_date: date | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return employees of existing branches who match all the given criteria.

    Name filters are case-insensitive LIKE patterns with `%` and `_`. A null first or last name never matches.
    """
    db = Database.open(spark, source)
    return (
        db["employees"]
        .filter(
            matches_pattern("first_name", first_name)
            & matches_pattern("last_name", last_name)
        )
        .filter(
            equals("employee_num", employee)
            & equals("branch_number", branch)
            & equals("birth_date", birth_date)
        )
        .join(db["branches"].select("branch_number", "branch_name"), "branch_number")
        .select(
            "employee_num",
            full_name(),
            age(as_of).alias("age"),
            "branch_number",
            "branch_name",
            job_position(),
        )
        .filter(equals("job_position", position))
    )


def employee_search(
    spark: SparkSession, source: Source, *, first_name: str = "ka%", **criteria: object
) -> DataFrame:
    """Run `find_employees` as a saved search, defaulting to first names that start with "ka"."""
    return find_employees(spark, source, first_name=first_name, **criteria)


def branch_headcount(
    spark: SparkSession, source: Source, *, province: str | None = None
) -> DataFrame:
    """Return each staffed branch with its accountant and the branch, province and chain headcounts."""
    db = Database.open(spark, source)
    employees = db["employees"]
    staffing = employees.groupBy("branch_number").agg(
        F.count("*").alias("employee_count"),
        F.min(F.when(has_role(ACCOUNTANT), F.col("employee_num"))).alias(
            "accountant_num"
        ),
    )
    branches = (
        db["branches"]
        .filter(equals("province", province))
        .select("branch_number", "branch_name", "email", "district", "province")
        .join(staffing, "branch_number")
    )
    province_counts = build_lookup_table(
        branches, ["province"], F.sum("employee_count")
    ).toDF("area", "province_count")
    return (
        branches.join(province_counts, F.col("province").eqNullSafe(F.col("area")))
        .drop("area")
        .withColumn("chain_count", employees.select(F.count("*")).scalar())
    )


def branch_signatories(
    spark: SparkSession, source: Source, *, branch: int | None = None
) -> DataFrame:
    """Return each branch with the manager who signs its bills and the accountant who signs its withdrawals.

    Each is the lowest-numbered employee in that role. A branch without an accountant can't withdraw supplies.
    """
    db = Database.open(spark, source)
    signatory_aggs = (
        F.min(F.when(has_role(role), F.col("employee_num"))).alias(
            f"{role.lower()}_num"
        )
        for role in (MANAGER, ACCOUNTANT)
    )
    return (
        db["branches"]
        .filter(equals("branch_number", branch))
        .select("branch_number", "branch_name")
        .join(
            db["employees"].groupBy("branch_number").agg(*signatory_aggs),
            "branch_number",
            "left",
        )
    )


def branch_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per branch manager with the branch's address and lowest phone number, sorted by address."""
    db = Database.open(spark, source)
    branches = db["branches"].select(
        "branch_number",
        "branch_name",
        "street",
        "district",
        "province",
        "postal_code",
        F.col("email").alias("branch_email"),
        F.array_min("phones").alias("phone"),
    )
    return (
        branches.filter(F.col("phone").isNotNull())
        .join(db["employees"].filter(has_role(MANAGER)), "branch_number")
        .select(
            "branch_number",
            F.col("employee_num").alias("manager_num"),
            *branches.columns[1:],
            full_name(),
            "nickname",
            F.col("email").alias("manager_email"),
        )
        .orderBy(
            "province",
            "district",
            "street",
            "postal_code",
            "branch_number",
            "manager_num",
        )
    )


def average_wage_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average daily wage by branch, position and gender, in ascending order."""
    return (
        Database.open(spark, source)["employees"]
        .groupBy("branch_number", job_position(), "gender")
        .agg(
            F.count("*").alias("employee_count"),
            F.avg("daily_wage").alias("avg_daily_wage"),
        )
        .orderBy("avg_daily_wage", "branch_number", "job_position", "gender")
    )
