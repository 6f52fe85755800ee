"""Intake of inspections, damages and maintenance tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import tariffs
from roomledger.desk.checks import (
    accepted,
    set_reject_reason,
    join_lookup,
    missing,
    select_results,
)
from roomledger.desk.lines import bill_line, record_lines
from roomledger.desk.lookups import with_charge_time, with_open_bill
from roomledger.desk.numbering import assign_ids
from roomledger.desk.posting import Posting, Rule, get_pending_requests, post_requests
from roomledger.functions import lists
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import ROOM_KEY

NOT_STARTED = "Not Started"
TASK_ARGUMENTS = ["employee_num", "category", "description", "object_numbers"]
DAMAGE_ARGUMENTS = [
    "inspection_number",
    "event_time",
    "catalog_number",
    "type_code",
    "amount",
    "discount",
]


def _validate_inspections(posting: Posting, requests: DataFrame) -> DataFrame:
    inspections = join_lookup(
        requests, "_rental", posting.records("rentals"), ["rental_number"], ROOM_KEY
    ).select(
        "*",
        "_rental.branch_number",
        "_rental.room_number",
        F.col("requested_at").alias("inspection_time"),
    )
    return set_reject_reason(
        inspections,
        no_rental=missing("rental_number"),
        no_employee=missing("employee_num"),
        no_description=missing("description"),
        unknown_rental=missing("_rental"),
    )


def _write_inspections(posting: Posting, requests: DataFrame) -> None:
    posting.add("inspections", requests)


INSPECTION_RULE = Rule(
    kinds=["inspection"],
    arguments=["rental_number", "employee_num", "description"],
    check=_validate_inspections,
    record=_write_inspections,
    draws=["inspection_number"],
)


def inspection_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Insert inspections, looking up each one's room from its rental.

    Reject reasons: `no_rental`, `no_employee`, `no_description`, `unknown_rental`.
    """
    processed = post_requests(Database.open(spark, source), target, INSPECTION_RULE)
    return select_results(
        processed,
        "inspection_number",
        "inspection_time",
        "rental_number",
        "employee_num",
        *ROOM_KEY,
    )


def _with_task_columns(requests: DataFrame) -> DataFrame:
    return requests.select(
        "*",
        F.get("object_numbers", 0).alias("object_number"),
        F.lit(NOT_STARTED).alias("status"),
        F.col("requested_at").alias("created_time"),
        F.col("employee_num").alias("requestor_num"),
    )


def _validate_tasks(requests: DataFrame) -> DataFrame:
    return set_reject_reason(
        _with_task_columns(requests), no_object=missing("object_number")
    )


def _write_tasks(posting: Posting, requests: DataFrame) -> None:
    exploded_objects = F.explode(lists.distinct_values("object_numbers"))
    posting.add("maintenance_tasks", requests)
    posting.add(
        "maintenance_objects", requests.withColumn("object_number", exploded_objects)
    )


TASK_RULE = Rule(
    kinds=["maintenance"],
    arguments=TASK_ARGUMENTS,
    check=lambda _, requests: _validate_tasks(requests),
    record=_write_tasks,
    draws=["maintenance_number"],
)


def get_pending_tasks(db: Database) -> DataFrame:
    """Return the tasks that `maintenance_task_intake` would create now, with the IDs it would assign."""
    return assign_ids(
        db,
        accepted(_validate_tasks(get_pending_requests(db, TASK_RULE))),
        {"maintenance_number": TASK_RULE.kinds},
    )


def maintenance_task_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Insert tasks unrelated to damages into `maintenance_tasks`, and their object links into `maintenance_objects`.

    Reject reasons: `no_object` (the first object is required).
    """
    task_columns = [
        "maintenance_number",
        "status",
        "created_time",
        "requestor_num",
        "category",
    ]
    objects = lists.join_sorted(lists.distinct_values("object_numbers")).alias(
        "objects"
    )
    processed = post_requests(Database.open(spark, source), target, TASK_RULE)
    return select_results(processed, *task_columns, objects)


def _is_charged() -> Column:
    return F.col("amount") > 0


def _look_up_inspections(posting: Posting, requests: DataFrame) -> DataFrame:
    inspections = posting.records("inspections")
    damages = join_lookup(
        requests, "_inspection", inspections, ["inspection_number"], ["rental_number"]
    )
    rental_number = F.when(_is_charged(), F.col("_inspection.rental_number"))
    return with_charge_time(
        damages.withColumn("rental_number", rental_number), "event_time"
    )


def _finalize_damages(posting: Posting, damages: DataFrame) -> DataFrame:
    is_charged = _is_charged()
    models = posting.records("catalog_entries").filter(F.col("kind") == "object_model")
    damages = _with_task_columns(
        join_lookup(damages, "_model", models, ["catalog_number"], ["category"])
    )
    object_label = F.concat(
        "_model.category", F.lit(" objId: "), F.col("object_number").cast("string")
    )
    item_name = F.concat(F.lit(f"{tariffs.DAMAGE_ITEM} for "), object_label)
    return set_reject_reason(
        damages.withColumn(
            "line",
            F.when(
                is_charged,
                bill_line(item_name, F.col("amount"), F.lit(tariffs.PENDING)),
            ),
        ),
        unknown_inspection=missing("_inspection"),
        no_object=missing("object_number"),
        no_bill=is_charged & missing("bill_number"),
    )


def _write_damages(posting: Posting, requests: DataFrame) -> None:
    task = F.struct(
        "maintenance_number", "status", "category", "description", "requestor_num"
    )
    posting.add("damages", requests, severity="type_code", maintenance=task)
    posting.add("maintenance_objects", requests)
    posting.add(
        "damage_approvals",
        requests,
        approved_time=F.coalesce("event_time", "requested_at"),
    )
    record_lines(posting, requests)


DAMAGE_RULE = Rule(
    kinds=["damage"],
    arguments=DAMAGE_ARGUMENTS + TASK_ARGUMENTS,
    check=_look_up_inspections,
    search=with_open_bill,
    settle=_finalize_damages,
    record=_write_damages,
    draws=["damage_number", "maintenance_number", "line_number"],
)


def damage_charging(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Add damages to inspections, create a task for each, and charge any fee to the bill open at approval time.

    `damage_approvals` links each damage to its approver and bill line.

    Reject reasons: `unknown_inspection`, `no_object`, `no_bill` (only if there is a fee).
    """
    line_columns = ["bill_number", "line_number", "line.item_name", "line.amount"]
    processed = post_requests(Database.open(spark, source), target, DAMAGE_RULE)
    return select_results(
        processed, "damage_number", "maintenance_number", *line_columns
    )
