"""Inspection, damage and maintenance reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.defaults import AS_OF
from roomledger.desk.upkeep import get_pending_tasks
from roomledger.functions import lists
from roomledger.functions.filters import equals
from roomledger.functions.labels import room_code
from roomledger.functions.times import elapsed_hours, timestamp_literal
from roomledger.operators.frames import (
    build_lookup_table,
    salted_null_join_condition,
    union_by_name,
)
from roomledger.sources.database import Database, Source
from roomledger.sources.views import ROOM_KEY, catalog, tasks, get_withdrawals


def inspection_maintenance(
    spark: SparkSession,
    source: Source,
    *,
    branch: int | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return each inspection with its damages, their maintenance tasks and the room of its rental.

    An inspection without damages produces one row. Inspections with no matching rental get room code 0.
    """
    db = Database.open(spark, source)
    task_fields = [
        "maintenance_number",
        "status",
        "category",
        "description",
        "start_time",
        "finish_time",
    ]
    return (
        db["inspections"]
        .select(
            "inspection_number",
            "rental_number",
            "employee_num",
            F.inline_outer("damages"),
        )
        .join(db["rentals"].select("rental_number", *ROOM_KEY), "rental_number", "left")
        .select(
            "inspection_number",
            "damage_number",
            "rental_number",
            F.col("employee_num").alias("inspector_num"),
            "branch_number",
            F.coalesce(room_code(), F.lit("0")).alias("room_code"),
            *(f"maintenance.{field}" for field in task_fields),
        )
        .filter(equals("branch_number", branch) & equals("status", status))
    )


def slow_maintenance(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    limit_hours: float = 72,
) -> DataFrame:
    """Return finished or running tasks whose elapsed time at `as_of` exceeds `limit_hours`."""
    db = Database.open(spark, source)
    as_of_ts = timestamp_literal(as_of)
    status = F.col("status")
    finish_time = F.col("finish_time")
    is_finished = (status == "Finished") & (finish_time <= as_of_ts)
    is_running = (finish_time > as_of_ts) | (
        finish_time.isNull() & (status == "In Progress")
    )
    return (
        tasks(db["inspections"], "status", "category", "start_time", "finish_time")
        .withColumn(
            "elapsed_hours",
            elapsed_hours(F.col("start_time"), F.least(finish_time, as_of_ts)),
        )
        .filter(
            (F.col("start_time") <= as_of_ts)
            & (is_finished | is_running)
            & (F.col("elapsed_hours") > limit_hours)
        )
        .join(
            db["rentals"].select("rental_number", "branch_number"),
            "rental_number",
            "left",
        )
        .select(
            "maintenance_number",
            "branch_number",
            "category",
            F.when(is_finished, "finished").otherwise("running").alias("progress"),
            "start_time",
            "elapsed_hours",
        )
    )


def maintenance_supply_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate supply withdrawals by branch and supply for rentals that needed maintenance.

    There is no join key between tasks and supplies, so the damaged rental's room services are used as a proxy.
    """
    db = Database.open(spark, source)
    has_task = F.exists(
        "damages.maintenance.maintenance_number", lambda number: number.isNotNull()
    )
    inspected_rentals = (
        db["inspections"]
        .filter(has_task)
        .select("rental_number")
        .join(db["rentals"], "rental_number")
    )
    damaged_rentals = build_lookup_table(
        inspected_rentals,
        ["rental_number"],
        F.min("branch_number").alias("branch_number"),
    )
    services = (
        db["room_services"]
        .select("service_number", "rental_number")
        .join(damaged_rentals, "rental_number")
    )
    return (
        get_withdrawals(db)
        .select("service_number", "supply_number", "quantity")
        .join(services, "service_number")
        .groupBy("branch_number", "supply_number")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("rental_number").alias("rental_count"),
            F.zeroifnull(F.sum("quantity")).alias("quantity_used"),
        )
    )


def engaged_operatives(spark: SparkSession, source: Source) -> DataFrame:
    """Return external operatives assigned to any maintenance task, with their task count and latest start time."""
    db = Database.open(spark, source)
    task_stats = (
        tasks(db["inspections"], "operative_nums", "start_time")
        .select(F.explode("operative_nums").alias("operative_num"), "start_time")
        .groupBy("operative_num")
        .agg(F.count("*").alias("task_count"), F.max("start_time").alias("last_start"))
    )
    operatives = catalog(db, "operative").select("catalog_number", "entry_name")
    return operatives.toDF("operative_num", "operative_name").join(
        task_stats, "operative_num"
    )


def maintenance_task_register(
    spark: SparkSession,
    source: Source,
    *,
    branch: int | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return all inspection and standalone maintenance tasks with their branch and status.

    Inspection tasks use the branch of the inspected rental; standalone tasks use the requestor's branch. Pending task
    requests are included, with the maintenance numbers that `maintenance_task_intake` would assign to them.
    """
    db = Database.open(spark, source)
    damage_tasks = (
        db["inspections"]
        .select(
            "inspection_number",
            "rental_number",
            lists.explode_fields("damages", "object_number", "maintenance"),
        )
        .filter(F.col("maintenance").isNotNull())
        .join(
            db["rentals"].select("rental_number", "branch_number"),
            "rental_number",
            "left",
        )
        .select("maintenance.*", "branch_number", "inspection_number", "object_number")
        .withColumn("objects", F.col("object_number").cast("string"))
    )
    # These tasks only have requestor_num after a repair or migration. Fall back to the lowest employee number.
    requestor_cols = [name for name in damage_tasks.columns if name == "requestor_num"]
    inspection_tasks = damage_tasks.withColumn(
        "requestor_num", F.coalesce(*requestor_cols, F.array_min("employee_nums"))
    )
    task_objects = db["maintenance_objects"].groupBy("maintenance_number")
    task_objects = task_objects.agg(
        F.collect_set("object_number").alias("object_numbers")
    )
    requested_tasks = union_by_name(
        [
            db["maintenance_tasks"].join(task_objects, "maintenance_number", "left"),
            get_pending_tasks(db),
        ]
    )
    requestors = db["employees"].select(
        F.col("employee_num").alias("requestor"), "branch_number"
    )
    tasks_with_branch = requested_tasks.join(
        requestors,
        salted_null_join_condition(
            requested_tasks, "requestor_num", requestors.requestor, "maintenance_number"
        ),
        "left",
    )
    standalone_tasks = tasks_with_branch.withColumn(
        "objects", lists.join_sorted(lists.distinct_values("object_numbers"))
    )
    tasks_by_origin = {"inspection": inspection_tasks, "standalone": standalone_tasks}
    task_cols = [
        "status",
        "category",
        "description",
        "requestor_num",
        "objects",
        "start_time",
        "finish_time",
    ]
    return (
        union_by_name(
            df.withColumn("origin", F.lit(origin))
            for origin, df in tasks_by_origin.items()
        )
        .filter(equals("branch_number", branch) & equals("status", status))
        .select(
            "maintenance_number",
            "origin",
            "branch_number",
            "inspection_number",
            *task_cols,
        )
    )
