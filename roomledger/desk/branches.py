"""Intake jobs for new branches and rooms."""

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
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import ROOM_KEY


def _validate_branches(posting: Posting, requests: DataFrame) -> DataFrame:
    validated_df = set_reject_reason(
        requests.select("*", "place.*"),
        incomplete=missing("branch_name") | missing("phone"),
    )
    return reject_duplicates(
        validated_df, posting.db["branches"], ["branch_name"], "name_taken"
    )


def _write_branches(posting: Posting, requests: DataFrame) -> None:
    posting.add("branches", requests, phones=F.array("phone"))


BRANCH_RULE = Rule(
    ["branch"],
    ["place", "phone"],
    _validate_branches,
    _write_branches,
    draws=["branch_number"],
)


def branch_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Add branches with their address and first phone number.

    Reject reasons: `incomplete` (missing name or phone), `name_taken` (a branch with that exact name exists).
    """
    processed_df = post_requests(Database.open(spark, source), target, BRANCH_RULE)
    return select_results(
        processed_df, "branch_number", "branch_name", "province", "postal_code", "phone"
    )


def _validate_rooms(posting: Posting, requests: DataFrame) -> DataFrame:
    first_digit = F.left(F.col("room_number").cast("string"), F.lit(1)).try_cast("int")
    rooms_df = requests.withColumns(
        {"room_size": F.col("type_code"), "room_floor": first_digit}
    )
    validated_df = set_reject_reason(
        join_lookup(
            rooms_df, "_branch", posting.records("branches"), ["branch_number"]
        ),
        unknown_branch=missing("_branch"),
        bad_room=missing("room_number") | (F.col("room_number") < 0),
    )
    return reject_duplicates(
        validated_df, posting.db.children("rooms"), ROOM_KEY, "room_exists"
    )


def _write_rooms(posting: Posting, requests: DataFrame) -> None:
    posting.add("rooms", requests)


ROOM_RULE = Rule(["room"], [*ROOM_KEY, "type_code"], _validate_rooms, _write_rooms)


def room_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Add rooms to branches. A room's floor is the first digit of its number.

    Reject reasons: `unknown_branch`, `bad_room` (null or negative room number), `room_exists`.
    """
    processed_df = post_requests(Database.open(spark, source), target, ROOM_RULE)
    return select_results(processed_df, *ROOM_KEY, "room_size", "room_floor")
