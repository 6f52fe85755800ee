"""Apply the SQL lookup functions in bulk to a DataFrame of arguments.

A lateral join behaves like one call per row, and each lookup can use the output of the previous one. Catalyst
decorrelates it into regular joins on the arguments, so each lookup table is scanned once regardless of the call count.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.analyst.catalog import register_views_and_functions
from roomledger.defaults import AS_OF
from roomledger.sources.database import Database, Source


def apply_lateral_lookups(
    db: Database,
    arguments_df: DataFrame,
    lookups: Sequence[str],
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply lookups such as "open_bill(rental_number, event_time)" in order, appending their columns to each row.

    Uses left join semantics: a row is repeated for each match, and kept with nulls if there is none.
    """
    lateral_joins = " ".join(f"LEFT JOIN LATERAL {lookup}" for lookup in lookups)
    register_views_and_functions(db, as_of=as_of, only_for=lateral_joins)
    return db.spark.sql(f"SELECT * FROM {{calls}} {lateral_joins}", calls=arguments_df)


def _get_request_arguments(db: Database, kind: str, *argument_exprs: str) -> DataFrame:
    return (
        db["desk_requests"]
        .filter(F.col("kind") == kind)
        .selectExpr("request_number", *argument_exprs)
        .distinct()
    )


def service_call_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the stored rental and bill that each service request would be charged to, and the bill's last line."""
    db = Database.open(spark, source)
    arguments_df = _get_request_arguments(
        db,
        "service_request",
        "guest_num",
        "coalesce(event_time, requested_at) AS service_time",
    )
    lookups = [
        "current_rental(guest_num, date(service_time))",
        "open_bill(rental_number, service_time)",
        "last_bill_line(bill_number)",
    ]
    return apply_lateral_lookups(db, arguments_df, lookups)


def withdrawal_call_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the employee's branch, its accountant and any stored stock of the supply for each withdrawal request."""
    db = Database.open(spark, source)
    lookups = [
        "branch_of_employee(employee_num)",
        "accountant_of_branch(branch_number)",
        "stock_on_hand(catalog_number, branch_number)",
    ]
    return apply_lateral_lookups(
        db,
        _get_request_arguments(db, "withdrawal", "employee_num", "catalog_number"),
        lookups,
    )
