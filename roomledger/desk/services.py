"""Intake of requested and routine room services, and logging of the actions performed in them."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.desk.checks import (
    set_reject_reason,
    join_lookup,
    missing,
    select_results,
    reject_duplicates,
)
from roomledger.desk.lines import build_requested_bill_line, record_lines
from roomledger.desk.lookups import (
    with_charge_time,
    with_current_rental,
    with_open_bill,
)
from roomledger.desk.posting import Posting, Rule, post_requests
from roomledger.functions.labels import CLEANER, has_role, label
from roomledger.functions.times import make_duration
from roomledger.operators.merge import append_children
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import catalog

SERVICE_HOURS = 1
SERVICE_ARGUMENTS = ["event_time", "type_code", "description", "cleaner_num"]
BILL_LINE_KEY = ["bill_number", "line_number"]

# Required service origin for each kind of action request.
ACTION_ORIGINS = {"requested_action": "requested", "routine_action": "routine"}


def _with_service_columns(requests: DataFrame) -> DataFrame:
    start = F.col("event_time")
    end = start + make_duration(hours=SERVICE_HOURS)
    return requests.withColumns(
        {"service_type": F.col("type_code"), "start_time": start, "end_time": end}
    )


def _look_up_rentals(posting: Posting, requests: DataFrame) -> DataFrame:
    return with_charge_time(
        with_current_rental(posting, requests, F.col("event_time")), "event_time"
    )


def _finalize_requested_services(_: Posting, billed: DataFrame) -> DataFrame:
    validated = set_reject_reason(
        billed, no_rental=missing("rental_number"), no_bill=missing("bill_number")
    )
    return _with_service_columns(validated).select("*", build_requested_bill_line())


def _write_requested_services(posting: Posting, requests: DataFrame) -> None:
    posting.add("room_services", requests, origin=F.lit("requested"))
    posting.add("guest_service_requests", requests)
    record_lines(posting, requests)


REQUESTED_SERVICE_RULE = Rule(
    kinds=["service_request"],
    arguments=[
        "guest_num",
        *SERVICE_ARGUMENTS,
        "employee_num",
        "item_name",
        "amount",
        "discount",
        "status",
    ],
    check=_look_up_rentals,
    search=with_open_bill,
    settle=_finalize_requested_services,
    record=_write_requested_services,
    draws=["service_number", "line_number"],
)


def service_request_billing(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Create guest-requested services and charge them to the open bill of the guest's rental.

    `guest_service_requests` links each service to the guest who requested it.

    Reject reasons: `no_rental` (the guest had no active rental that day), `no_bill`.
    """
    processed = post_requests(
        Database.open(spark, source), target, REQUESTED_SERVICE_RULE
    )
    return select_results(
        processed,
        "service_number",
        "rental_number",
        *BILL_LINE_KEY,
        "end_time",
        "amount"
    )


def _validate_routine_services(posting: Posting, requests: DataFrame) -> DataFrame:
    cleaners = posting.records("employees").filter(has_role(CLEANER))
    services = join_lookup(
        requests, "_rental", posting.records("rentals"), ["rental_number"]
    )
    services = join_lookup(
        services, "_cleaner", cleaners, {"employee_num": "cleaner_num"}
    )
    return set_reject_reason(
        _with_service_columns(services),
        unknown_rental=missing("_rental"),
        not_cleaner=missing("_cleaner"),
    )


def _write_routine_services(posting: Posting, requests: DataFrame) -> None:
    posting.add("room_services", requests, origin=F.lit("routine"))


ROUTINE_SERVICE_RULE = Rule(
    kinds=["routine_service"],
    arguments=["rental_number", *SERVICE_ARGUMENTS],
    check=_validate_routine_services,
    record=_write_routine_services,
    draws=["service_number"],
)


def routine_service_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Insert routine room services, which last one hour and are not billed.

    Reject reasons: `unknown_rental`, `not_cleaner`.
    """
    detail_columns = [
        "rental_number",
        "cleaner_num",
        "service_type",
        "start_time",
        "end_time",
    ]
    processed = post_requests(
        Database.open(spark, source), target, ROUTINE_SERVICE_RULE
    )
    return select_results(processed, "service_number", *detail_columns)


def _with_action_number(posting: Posting, requests: DataFrame) -> DataFrame:
    def normalize_name(column: str) -> Column:
        return F.lower(F.rtrim(column))

    actions_by_name = (
        catalog(posting.db, "action")
        .groupBy(normalize_name("entry_name").alias("_spelling"))
        .agg(F.min("catalog_number").alias("_named"))
    )
    return (
        requests.withColumn(
            "_spelling",
            F.when(F.col("kind") == "requested_action", normalize_name("item_name")),
        )
        .join(actions_by_name, "_spelling", "left")
        .withColumn("action_number", F.coalesce("catalog_number", "_named"))
    )


def _validate_actions(posting: Posting, requests: DataFrame) -> DataFrame:
    action_catalog = posting.records("catalog_entries").filter(
        F.col("kind") == "action"
    )
    services = posting.records("room_services")
    actions = _with_action_number(posting, requests)
    actions = join_lookup(
        actions,
        "_action",
        action_catalog,
        {"catalog_number": "action_number"},
        ["entry_name"],
    )
    actions = join_lookup(
        actions, "_service", services, ["service_number"], ["origin", *BILL_LINE_KEY]
    )
    validated = set_reject_reason(
        actions.select(
            "*", "_action.entry_name", "_service.bill_number", "_service.line_number"
        ),
        unknown_action=missing("_action"),
        unknown_service=~F.col("_service.origin").eqNullSafe(
            label("kind", ACTION_ORIGINS)
        ),
    )
    existing = services.select(
        "service_number", F.explode("action_numbers").alias("action_number")
    )
    return reject_duplicates(
        posting.scratch.write(validated), existing, existing.columns, "already_logged"
    )


def _write_actions(posting: Posting, requests: DataFrame) -> None:
    append_options = {
        "key": "service_number",
        "column": "action_numbers",
        "order": "request_number",
    }
    posting.edit(
        "room_services",
        requests,
        partial(append_children, element=F.col("action_number"), **append_options),
    )


ACTION_RULE = Rule(
    kinds=list(ACTION_ORIGINS),
    arguments=["service_number", "catalog_number", "item_name"],
    check=_validate_actions,
    record=_write_actions,
)


def service_action_logging(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Log the actions performed in services. Requested services accept an action name instead of a catalog number.

    Name matching ignores case and trailing spaces.

    Reject reasons: `unknown_action`, `unknown_service` (no such service with the origin that the request kind
    requires), `already_logged`.
    """
    action_name = F.col("entry_name").alias("action_name")
    processed = post_requests(Database.open(spark, source), target, ACTION_RULE)
    return select_results(
        processed, "service_number", "action_number", action_name, *BILL_LINE_KEY
    )
