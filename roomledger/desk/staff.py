"""Intake of new employees and their shifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.desk.checks import (
    set_reject_reason,
    join_lookup,
    missing,
    select_results,
    reject_duplicates,
)
from roomledger.desk.posting import Posting, Rule, post_requests
from roomledger.functions import lists
from roomledger.functions.labels import POSITIONS, full_name, job_position
from roomledger.operators.running import order_by_number, running
from roomledger.sources.database import Database, DirPath, Source

SHIFT_COLUMNS = [
    "employee_num",
    "working_day",
    "start_hour",
    "start_minute",
    "length_hours",
]


def _validate_employees(posting: Posting, requests: DataFrame) -> DataFrame:
    roles = F.when(F.col("type_code").isin(*POSITIONS), F.array("type_code")).otherwise(
        F.array()
    )
    employees = requests.withColumns(
        {"job_roles": roles, "daily_wage": F.col("quantity")}
    )
    employees = join_lookup(
        employees, "_branch", posting.records("branches"), ["branch_number"]
    )
    return set_reject_reason(
        employees, unknown_branch=missing("_branch"), no_phone=missing("phone")
    )


def _write_employees(posting: Posting, requests: DataFrame) -> None:
    posting.add("employees", requests.select("*", "person.*"), phones=F.array("phone"))


EMPLOYEE_RULE = Rule(
    kinds=["employee"],
    arguments=["branch_number", "person", "phone", "type_code", "quantity"],
    check=_validate_employees,
    record=_write_employees,
    draws=["employee_num"],
)


def employee_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Insert employees with their phone number and role. An unknown role defaults to security staff.

    Reject reasons: `unknown_branch`, `no_phone`.
    """
    detail_columns = [full_name("person"), job_position(), "daily_wage", "phone"]
    processed = post_requests(Database.open(spark, source), target, EMPLOYEE_RULE)
    return select_results(processed, "employee_num", "branch_number", *detail_columns)


def _validate_shifts(posting: Posting, requests: DataFrame) -> DataFrame:
    stored_count = lists.length("shifts.working_day").alias("stored_shifts")
    shifts = join_lookup(
        requests,
        "_employee",
        posting.records("employees"),
        ["employee_num"],
        [stored_count],
    )
    validated = set_reject_reason(
        shifts.select("*", "shift.*", "_employee.stored_shifts"),
        unknown_employee=missing("_employee"),
        no_shift=missing("working_day"),
    )
    validated = posting.scratch.write(
        reject_duplicates(
            validated, posting.db.children("shifts"), SHIFT_COLUMNS, "shift_exists"
        )
    )
    running_aggs = {"shift_count": (F.sum, missing("reject").cast("int"))}
    return running(
        validated, ["employee_num"], order_by_number("request_number"), running_aggs
    ).withColumn(
        "shift_count", F.col("stored_shifts") + F.zeroifnull("shift_count") + 1
    )


def _write_shifts(posting: Posting, requests: DataFrame) -> None:
    posting.add("shifts", requests)


SHIFT_RULE = Rule(["shift"], ["employee_num", "shift"], _validate_shifts, _write_shifts)


def shift_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Add shifts to employees. `shift_count` is the employee's total after each insert. Shifts may overlap.

    Reject reasons: `unknown_employee`, `no_shift` (no working day), `shift_exists` (duplicate on all four fields).
    """
    processed = post_requests(Database.open(spark, source), target, SHIFT_RULE)
    return select_results(processed, *SHIFT_COLUMNS, "shift_count")
