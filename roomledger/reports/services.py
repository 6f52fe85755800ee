"""Reports on room services and the actions performed during them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions import lists
from roomledger.functions.filters import equals
from roomledger.functions.labels import CLEANER, has_role, label, room_code
from roomledger.functions.times import count_minute_boundaries
from roomledger.sources.database import Database, Source
from roomledger.sources.views import ROOM_KEY, catalog

# Maps a service's origin to its report label.
CATEGORIES = {"requested": "Requested Service", "routine": "Routine Service"}
UNDEFINED = "Undefined"


def _staffed_services(db: Database) -> DataFrame:
    """Return services performed by a cleaner for an existing rental, with their sorted catalog actions in `done`.

    The catalog doesn't grow with the chain, so its actions are attached to each row as the `action_texts` map.
    This avoids exploding and regrouping each service's action array.
    """
    action_text = F.concat(
        F.lit("{"),
        F.col("catalog_number").cast("string"),
        F.lit(':"'),
        "entry_name",
        F.lit('"}'),
    )
    action_text_map = F.map_from_entries(
        F.collect_list(F.struct("catalog_number", action_text))
    )
    valid_actions = F.filter(
        "action_numbers", lambda number: F.map_contains_key("action_texts", number)
    )
    cleaners = (
        db["employees"]
        .filter(has_role(CLEANER))
        .select(F.col("employee_num").alias("cleaner_num"))
    )
    return (
        db["room_services"]
        .join(cleaners, "cleaner_num", "left_semi")
        .join(db["rentals"].select("rental_number", *ROOM_KEY), "rental_number")
        .withColumn(
            "action_texts", catalog(db, "action").select(action_text_map).scalar()
        )
        .withColumn("done", F.sort_array(valid_actions))
    )


def room_service_detail(
    spark: SparkSession,
    source: Source,
    *,
    branch: int | None = None,
    room: int | None = None
) -> DataFrame:
    """Return each room service with its room, category and action numbers. Actions are omitted for unknown origins."""
    has_actions = F.col("origin").isin(*CATEGORIES) & (lists.length("done") > 0)
    return (
        _staffed_services(Database.open(spark, source))
        .filter(equals("branch_number", branch) & equals("room_number", room))
        .select(
            "service_number",
            "rental_number",
            room_code(),
            label("origin", CATEGORIES, UNDEFINED).alias("service_category"),
            label("service_type", {"R": "Resupply"}, "Cleaning").alias("service_type"),
            F.when(has_actions, lists.length("done")).alias("action_count"),
            F.when(has_actions, lists.join_sorted("done"))
            .otherwise(UNDEFINED)
            .alias("actions"),
            "start_time",
            "end_time",
        )
    )


def rental_service_actions(
    spark: SparkSession, source: Source, *, rental: int | None = None
) -> DataFrame:
    """Return each rental's services that have actions, formatted as `{number:"name"}`, with the duration in minutes."""
    return (
        _staffed_services(Database.open(spark, source))
        .filter(
            F.col("origin").isin(*CATEGORIES)
            & (lists.length("done") > 0)
            & equals("rental_number", rental)
        )
        .withColumn(
            "named",
            F.array_compact(
                F.transform("done", lambda number: F.col("action_texts")[number])
            ),
        )
        .select(
            "service_number",
            "rental_number",
            label("origin", CATEGORIES).alias("service_category"),
            lists.length("named").alias("action_count"),
            F.when(lists.length("named") > 0, F.array_join("named", ",")).alias(
                "actions"
            ),
            "start_time",
            count_minute_boundaries("start_time", "end_time").alias("duration_minutes"),
        )
    )
