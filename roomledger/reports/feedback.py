"""Reports on guest feedback and its attribution to branches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.filters import equals, in_time_window
from roomledger.functions.labels import label
from roomledger.functions.lists import explode_fields
from roomledger.operators.frames import union_by_name
from roomledger.operators.running import as_of, order_by_time
from roomledger.sources.database import Database, Source
from roomledger.sources.views import explode_stays

# Feedback status codes and their display names.
STATUSES = {"I": "Ignored", "H": "High Priority", "L": "Low Priority", "R": "Reviewed"}


def guest_feedback(
    spark: SparkSession,
    source: Source,
    *,
    guest: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return feedback with a readable status, newest first."""
    return (
        Database.open(spark, source)
        .children("feedback")
        .select(
            "feedback_number",
            "guest_num",
            "created_time",
            F.col("status").alias("raw_status"),
            label("status", STATUSES, "Unknown").alias("status"),
            "satisfaction",
            "description",
            "employee_num",
        )
        .filter(equals("guest_num", guest) & in_time_window("created_time", start, end))
        .orderBy(F.desc("created_time"), "feedback_number")
    )


def feedback_with_branch(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each feedback record to the rental and branch of its guest's latest check-in; null if there is none."""
    db = Database.open(spark, source)
    feedback_fields = explode_fields(
        "feedback", "feedback_number", "created_time", "status"
    )
    feedback = db["guests"].select("guest_num", feedback_fields)
    check_ins = explode_stays(db["rentals"]).select(
        "guest_num",
        F.col("start_time").alias("created_time"),
        F.struct("start_time", "rental_number", "branch_number").alias("stay"),
    )
    return as_of(
        feedback, check_ins, ["guest_num"], order_by_time("created_time"), "stay"
    ).select(
        "feedback_number",
        "guest_num",
        "created_time",
        "status",
        "stay.rental_number",
        "stay.branch_number",
    )


def branch_feedback_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each branch's feedback by status and per rental. Feedback unmatched by `feedback_with_branch` has a null branch."""
    db = Database.open(spark, source)
    feedback = feedback_with_branch(spark, db).select(
        "branch_number", "feedback_number", "status"
    )
    rentals = db["rentals"].select("branch_number", F.lit(1).alias("rentals"))
    status_counts = [
        F.count_if(F.col("status") == code).alias(name.lower().replace(" ", "_"))
        for code, name in STATUSES.items()
    ]
    return (
        union_by_name([feedback, rentals])
        .groupBy("branch_number")
        .agg(
            F.count("feedback_number").alias("feedback_count"),
            *status_counts,
            (
                F.count("feedback_number") - F.count_if(F.col("status").isin(*STATUSES))
            ).alias("other_status"),
            F.sum("rentals").alias("rental_count"),
        )
        .withColumn(
            "feedback_per_rental", F.col("feedback_count") / F.col("rental_count")
        )
    )
