"""Expose a database to `spark.sql` through temporary views and functions.

The functions are defined in SQL and inlined by Catalyst, so queries that use them run entirely in the JVM. Lookups are
table-valued functions, called either with constants or, via `LATERAL`, with the columns of a table of arguments.
"""

import re
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.defaults import AS_OF
from roomledger.functions.times import as_date
from roomledger.operators.running import order_by_time, running
from roomledger.plans.refresh import get_standard_reports
from roomledger.reports.guests import guest_rental_history, rental_guest_list
from roomledger.reports.payments import rental_bill_payments
from roomledger.reports.payroll import top_wage_by_branch
from roomledger.reports.services import rental_service_actions
from roomledger.reports.staff import branch_headcount
from roomledger.reports.supplies import returning_stock_on_hand
from roomledger.session import run_concurrently
from roomledger.sources.database import Database
from roomledger.sources.schemas import JOB_SCHEMAS
from roomledger.sources.views import explode_stays

# Reports that the table-valued functions select from, in addition to the standard reports.
LOOKUP_REPORTS = (
    branch_headcount,
    guest_rental_history,
    rental_bill_payments,
    rental_service_actions,
    returning_stock_on_hand,
    top_wage_by_branch,
)


def parse_named_statements(script: str) -> dict[str, str]:
    """Split a script into statements keyed by name. Each must follow a header like "-- name: wages_of_week"."""
    _, *parts = re.split(r"^-- name: *(\w+) *\r?$", script, flags=re.MULTILINE)
    statements = dict(zip(parts[::2], map(str.strip, parts[1::2])))
    if not parts or 2 * len(statements) != len(parts):
        raise ValueError(
            'each statement needs a name of its own, in a line like "-- name: my_result" before it'
        )
    return statements


def read_packaged_script(name: str) -> str:
    return (files(__package__) / "spark_sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def register_views_and_functions(
    db: Database, *, as_of: datetime = AS_OF, only_for: str | None = None
) -> None:
    """Create or replace the temporary views and functions in the database's Spark session.

    Each view takes time to build, so pass SQL text as `only_for` to register only the objects it references.
    """

    def filter_referenced(objects: Mapping, text: str) -> dict:
        tokens = set(re.findall(r"\w+", text.lower()))
        return {
            name: obj
            for name, obj in objects.items()
            if only_for is None or name.lower() in tokens
        }

    routines = filter_referenced(
        parse_named_statements(read_packaged_script("routines")), only_for or ""
    )
    view_builders = filter_referenced(
        _get_view_builders(db, as_of), " ".join([only_for or "", *routines.values()])
    )
    run_concurrently(
        db.spark,
        lambda name: view_builders[name]().createOrReplaceTempView(name),
        view_builders,
    )
    for definition in routines.values():
        db.spark.sql(definition)


def query(
    db: Database, text: str, *, as_of: datetime = AS_OF, **parameters: object
) -> DataFrame:
    """Run one SQL statement. Named parameters such as `:branch` and `:as_of` are bound, never string-interpolated."""
    register_views_and_functions(db, as_of=as_of, only_for=text)
    return db.spark.sql(text, to_sql_parameters(parameters | {"as_of": as_of}))


def to_sql_parameters(parameters: Mapping[str, object]) -> dict[str, Column]:
    """Convert values to literals for `spark.sql`. Datetimes become TIMESTAMP_NTZ, ignoring the session time zone."""

    def to_literal(value: object) -> Column:
        if isinstance(value, datetime):
            return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
        return (
            F.array(*map(to_literal, value))
            if isinstance(value, (list, tuple))
            else F.lit(value)
        )

    return {name: to_literal(value) for name, value in parameters.items()}


def _get_view_builders(
    db: Database, as_of: datetime
) -> dict[str, Callable[[], DataFrame]]:
    """Map view names to builders. Reports are always recomputed, even if a refresh stored a table of the same name."""
    builders = {
        name: partial(db.__getitem__, name)
        for name in (*JOB_SCHEMAS, *db.stored, *db.frames)
    }
    builders |= {
        report.__name__: partial(report, db.spark, db) for report in LOOKUP_REPORTS
    }
    builders |= {
        "rental_guest_list": partial(rental_guest_list, db.spark, db, as_of=as_of)
    }
    builders |= {
        "stay_days": partial(_stay_days, db),
        "open_periods": partial(_open_periods, db),
    }
    return builders | get_standard_reports(db, as_of)


def _stay_days(db: Database) -> DataFrame:
    """Return one row per rental, guest and day, so stays can be looked up by date with an equi-join."""
    start_date = as_date("start_time")
    end_date = as_date("end_time")
    stay_day = F.explode(F.sequence(start_date, end_date)).alias("stay_day")
    return explode_stays(db["rentals"].filter(start_date <= end_date)).select(
        "guest_num", "rental_number", stay_day
    )


def _open_periods(db: Database) -> DataFrame:
    """Return the interval in which each bill accepts its rental's charges, with one row per month it spans.

    A bill opens only after all periods that started before it have ended, so at most one is open at a time. It can
    then be found with a filter, whereas ranking the periods would require joining every lookup call with every bill.
    """
    start, end, opens, closes = map(
        F.col, ("period_start", "period_end", "opens", "closes")
    )
    periods_df = (
        db["bills"]
        .filter(start <= end)
        .select("rental_number", "bill_number", start, end.alias("closes"))
    )
    running_max_df = running(
        periods_df,
        ["rental_number"],
        order_by_time("period_start", "bill_number"),
        {"reach": (F.max, closes)},
    )
    trimmed_df = running_max_df.withColumn(
        "opens", F.greatest(start, F.col("reach") + F.expr("INTERVAL 1 MICROSECOND"))
    )
    months = F.sequence(
        *(F.trunc(as_date(bound), "month") for bound in ("opens", "closes")),
        F.expr("INTERVAL 1 MONTH"),
    )
    open_month = F.explode(F.when(opens <= closes, months)).alias("open_month")
    return trimmed_df.select("rental_number", "bill_number", opens, closes, open_month)
