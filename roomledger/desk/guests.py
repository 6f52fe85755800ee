"""Intake jobs for new guests, travel documents and reservations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.desk.checks import (
    accepted,
    set_reject_reason,
    join_lookup,
    missing,
    select_results,
    reject_duplicates,
)
from roomledger.desk.posting import Posting, Rule, post_requests
from roomledger.functions import lists
from roomledger.functions.labels import full_name
from roomledger.functions.times import as_date
from roomledger.operators.frames import union_by_name
from roomledger.operators.merge import collect_children, patch_children
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import ROOM_KEY


def _validate_guests(_: Posting, requests: DataFrame) -> DataFrame:
    return set_reject_reason(requests, no_phone=missing("phone"))


def _write_guests(posting: Posting, requests: DataFrame) -> None:
    posting.add("guests", requests.select("*", "person.*"), phones=F.array("phone"))


GUEST_RULE = Rule(
    ["guest"], ["person", "phone"], _validate_guests, _write_guests, draws=["guest_num"]
)


def guest_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Add guests with their first phone number. Requests for the same person are not deduplicated.

    Reject reasons: `no_phone`.
    """
    detail_columns = [
        full_name("person"),
        "person.birth_date",
        "person.nationality",
        "phone",
    ]
    processed_df = post_requests(Database.open(spark, source), target, GUEST_RULE)
    return select_results(processed_df, "guest_num", *detail_columns)


def _validate_travel_documents(posting: Posting, requests: DataFrame) -> DataFrame:
    documents_df = requests.select("*", "paper.*")
    existing_passports_df = posting.records("passports")
    is_passport = F.col("kind") == "passport"

    passports = join_lookup(
        documents_df.filter(is_passport),
        "_guest",
        posting.records("guests"),
        ["guest_num"],
    )
    passports = set_reject_reason(
        passports.withColumns(
            {"holder_num": F.col("guest_num"), "valid_until": F.col("expiration_date")}
        ),
        unknown_guest=missing("_guest"),
        no_number=missing("passport_number"),
    ).drop("visa_number")
    passports = posting.scratch.write(
        reject_duplicates(
            passports, existing_passports_df, ["passport_number"], "exists"
        )
    )

    all_passports_df = union_by_name(
        [
            existing_passports_df,
            accepted(passports).withColumnRenamed("request_number", "since"),
        ]
    )
    visas = join_lookup(
        documents_df.filter(~is_passport),
        "_held",
        all_passports_df,
        ["passport_number"],
        ["guest_num"],
    )
    visas = set_reject_reason(
        visas.withColumns(
            {
                "holder_num": F.col("_held.guest_num"),
                "valid_until": F.col("departure_date"),
            }
        ),
        unknown_passport=missing("_held"),
        no_number=missing("visa_number"),
    )
    existing_visas_df = existing_passports_df.select(
        "passport_number", F.explode("visas.visa_number").alias("visa_number")
    )
    return union_by_name(
        [
            passports,
            reject_duplicates(
                visas, existing_visas_df, existing_visas_df.columns, "exists"
            ),
        ]
    )


def _append_visas(guests: DataFrame, visas: DataFrame) -> DataFrame:
    def append_to_passport(passport: Column, new_visas: Column) -> Column:
        return passport.withField(
            "visas", lists.extend_array(passport.visas, new_visas)
        )

    visa_struct = F.struct(
        "visa_number", "visa_class", "arrival_date", "departure_date"
    )
    visas_by_passport_df = collect_children(
        visas, ["guest_num", "passport_number"], visa_struct, "request_number"
    )
    return patch_children(guests, visas_by_passport_df, "passports", append_to_passport)


def _write_travel_documents(posting: Posting, requests: DataFrame) -> None:
    documents_df = requests.withColumn("guest_num", F.col("holder_num"))
    posting.add("passports", documents_df.filter(F.col("kind") == "passport"))
    posting.edit("guests", documents_df.filter(F.col("kind") == "visa"), _append_visas)


TRAVEL_DOCUMENT_RULE = Rule(
    kinds=["passport", "visa"],
    arguments=["guest_num", "paper"],
    ignores={"visa": ["guest_num"]},
    check=_validate_travel_documents,
    record=_write_travel_documents,
)


def travel_paper_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Add passports to guests, and visas to passports that are stored or were added earlier in the log.

    Reject reasons: `unknown_guest` or `unknown_passport`, `no_number`, `exists` (the passport already belongs to
    any guest, or the visa is already on that passport).
    """
    processed_df = post_requests(
        Database.open(spark, source), target, TRAVEL_DOCUMENT_RULE
    )
    holder_num = F.col("holder_num").alias("guest_num")
    return select_results(
        processed_df, holder_num, "passport_number", "visa_number", "valid_until"
    )


def _validate_reservations(posting: Posting, requests: DataFrame) -> DataFrame:
    reservations_df = requests.select(
        "*",
        F.col("requested_at").alias("created_time"),
        as_date("event_time").alias("check_in"),
        as_date("end_time").alias("check_out"),
    )
    reservations_df = join_lookup(
        reservations_df, "_room", posting.records("rooms"), ROOM_KEY
    )
    reservations_df = join_lookup(
        reservations_df, "_guest", posting.records("guests"), ["guest_num"]
    )
    is_unknown_guest = ~missing("guest_num") & missing("_guest")
    return set_reject_reason(
        reservations_df, unknown_room=missing("_room"), unknown_guest=is_unknown_guest
    )


def _write_reservations(posting: Posting, requests: DataFrame) -> None:
    price = F.col("amount").try_cast("int")
    posting.add(
        "reservations",
        requests.select("*", "person.*"),
        contact="phone",
        rental_type="type_code",
        proposed_price=price,
        proposed_deposit="quantity",
        manager_num="employee_num",
        room_numbers=F.array("room_number"),
    )
    posting.warn(requests.filter(~price.eqNullSafe(F.col("amount"))), "price_altered")


BOOKING_TERMS = ["event_time", "end_time", "type_code", "amount", "quantity"]
RESERVATION_RULE = Rule(
    kinds=["reservation"],
    arguments=[
        *ROOM_KEY,
        "guest_num",
        "employee_num",
        "person",
        "phone",
        *BOOKING_TERMS,
    ],
    check=_validate_reservations,
    record=_write_reservations,
    draws=["reservation_number"],
)


def reservation_intake(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Reserve rooms for existing guests, or new ones if `guest_num` is null. Room availability is not checked.

    Prices are stored as ints. A price that is truncated or overflows to null adds a row to `posting_warnings`.

    Reject reasons: `unknown_room`, `unknown_guest`.
    """
    processed_df = post_requests(Database.open(spark, source), target, RESERVATION_RULE)
    return select_results(
        processed_df,
        "reservation_number",
        *ROOM_KEY,
        "guest_num",
        "created_time",
        "check_in",
        "check_out"
    )
