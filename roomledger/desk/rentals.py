"""Create rentals and bill their first and subsequent periods."""

from dataclasses import replace
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import tariffs
from roomledger.desk.checks import (
    accepted,
    set_reject_reason,
    join_lookup,
    missing,
    select_results,
)
from roomledger.desk.lookups import with_employee_by_role
from roomledger.desk.posting import Posting, Rule, post_requests
from roomledger.functions.labels import MANAGER
from roomledger.functions.money import MONEY_TYPE
from roomledger.functions.times import make_duration
from roomledger.operators.frames import union_by_name
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import ROOM_KEY, party

PERIOD_COLUMNS = ["period_start", "period_end", "fee"]
RENTAL_TERMS = ["event_time", "end_time", "type_code", "quantity"]


def _write_rent_bills(posting: Posting, requests: DataFrame) -> None:
    """Add one unpaid bill per period, dated at its start, with the rent as line 1, recorded by the bill's manager."""
    rent_line = F.struct(
        F.lit(1).alias("line_number"),
        F.lit(tariffs.RENT_ITEM).alias("item_name"),
        F.col("fee").alias("amount"),
        F.lit(0).alias("discount"),
        F.lit(tariffs.PENDING).alias("status"),
        F.col("period_start").alias("line_time"),
    )
    posting.add(
        "bills",
        requests,
        description=F.lit(tariffs.RENT_ITEM),
        created_time="period_start",
        period_fee="fee",
        bill_lines=F.array(rent_line),
    )
    posting.add(
        "bill_line_employees",
        requests,
        line_number=F.lit(1),
        employee_num="manager_num",
    )


def _validate_rentals(posting: Posting, requests: DataFrame) -> DataFrame:
    guests = posting.records("guests")
    rentals = join_lookup(requests, "_room", posting.records("rooms"), ROOM_KEY)
    rentals = join_lookup(rentals, "_guest", guests, ["guest_num"])
    rentals = join_lookup(rentals, "_companion", guests, {"guest_num": "guest2_num"})
    is_valid_type = F.col("type_code").isin(tariffs.DAILY, tariffs.MONTHLY)
    return set_reject_reason(
        rentals,
        unknown_guest=missing("_guest")
        | (~missing("guest2_num") & missing("_companion")),
        unknown_room=missing("_room"),
        bad_terms=missing("event_time") | missing("type_code") | ~is_valid_type,
    )


def _with_first_period(
    posting: Posting, rentals: DataFrame, first_period_months: int
) -> DataFrame:
    rental_type = F.col("type_code")
    start = F.col("event_time")
    is_monthly = rental_type == tariffs.MONTHLY
    monthly_end = start + F.make_ym_interval(months=F.lit(first_period_months))
    daily_fee_total = F.datediff("end_time", start) * tariffs.DAILY_FEE
    first_period_cols = {
        "period_type": rental_type,
        "period_start": start,
        "period_end": F.when(is_monthly, monthly_end).otherwise(F.col("end_time")),
        "fee": F.when(is_monthly, tariffs.MONTHLY_FEE)
        .otherwise(daily_fee_total)
        .cast(MONEY_TYPE),
    }
    return with_employee_by_role(posting, rentals, MANAGER, "manager_num").withColumns(
        first_period_cols
    )


def _write_rentals(posting: Posting, requests: DataFrame) -> None:
    posting.add(
        "rentals",
        requests,
        rental_type="type_code",
        deposit="quantity",
        start_time="event_time",
    )
    _write_rent_bills(posting, requests)


def build_rental_rule(first_period_months: int = tariffs.FIRST_PERIOD_MONTHS) -> Rule:
    def validate(posting: Posting, requests: DataFrame) -> DataFrame:
        return _with_first_period(
            posting, _validate_rentals(posting, requests), first_period_months
        )

    return Rule(
        kinds=["rental"],
        arguments=[
            *ROOM_KEY,
            "guest_num",
            "guest2_num",
            "reservation_number",
            *RENTAL_TERMS,
        ],
        check=validate,
        record=_write_rentals,
        draws=["rental_number", "bill_number"],
    )


def rental_opening(
    spark: SparkSession,
    source: Source,
    target: DirPath | None = None,
    *,
    first_period_months: int = tariffs.FIRST_PERIOD_MONTHS,
) -> DataFrame:
    """Create rentals, each with a bill for its first period, attributed to the branch's manager.

    A monthly rental's first period lasts `first_period_months` at the flat monthly fee. A daily rental's first
    period lasts until the rental ends, at the daily fee times the number of days between the start and end dates.

    Reject reasons: `unknown_guest` (either guest), `unknown_room`, `bad_terms` (no start time, or a type that is
    neither daily nor monthly).
    """
    decisions = post_requests(
        Database.open(spark, source), target, build_rental_rule(first_period_months)
    )
    guest_count = F.size(party()).alias("guest_count")
    return select_results(
        decisions,
        "rental_number",
        "bill_number",
        guest_count,
        *PERIOD_COLUMNS,
        "manager_num",
    )


def _validate_periods(
    posting: Posting, requests: DataFrame, opened: DataFrame | None = None
) -> DataFrame:
    rentals = posting.records("rentals")
    if opened is not None:
        rentals = union_by_name(
            [rentals, opened.withColumnRenamed("request_number", "since")]
        )
    periods = join_lookup(
        requests, "_rental", rentals, ["rental_number"], ["guest_num", "branch_number"]
    ).select(
        "*",
        "_rental.guest_num",
        "_rental.branch_number",
        F.lit(tariffs.MONTHLY).alias("period_type"),
        F.col("event_time").alias("period_start"),
        (F.col("event_time") + make_duration(days=tariffs.PERIOD_DAYS)).alias(
            "period_end"
        ),
        F.col("amount").alias("fee"),
    )
    periods = with_employee_by_role(posting, periods, MANAGER, "manager_num")
    return set_reject_reason(
        periods, unknown_rental=missing("_rental"), no_start=missing("event_time")
    )


PERIOD_RULE = Rule(
    kinds=["next_period"],
    arguments=["rental_number", "event_time", "amount"],
    check=_validate_periods,
    record=_write_rent_bills,
    draws=["bill_number"],
)


def monthly_period_billing(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Create a bill for each requested 30-day follow-on period. Overlap with other periods isn't checked.

    Reject reasons: `unknown_rental`, `no_start`.
    """
    decisions = post_requests(Database.open(spark, source), target, PERIOD_RULE)
    return select_results(
        decisions,
        "bill_number",
        "rental_number",
        *PERIOD_COLUMNS,
        "guest_num",
        "manager_num",
    )


def build_rental_and_period_rules(
    posting: Posting, first_period_months: int
) -> tuple[Rule, Rule]:
    """Build the rental and period rules for a single `apply` call, in which periods may extend the new rentals.

    The rules share the bill number sequence, so rentals can't be applied first; their IDs are previewed instead.
    """
    rental_rule = build_rental_rule(first_period_months)
    lock = Lock()

    @cache
    def compute_preview() -> DataFrame:
        return posting.scratch.write(
            posting.preview(replace(rental_rule, check=_validate_rentals))
        )

    def get_preview() -> DataFrame:
        with lock:
            return compute_preview()

    def validate_from_preview(*_: object) -> DataFrame:
        return _with_first_period(
            posting, get_preview().drop(*rental_rule.draws), first_period_months
        )

    period_rule = replace(
        PERIOD_RULE,
        check=lambda _, requests: _validate_periods(
            posting, requests, accepted(get_preview())
        ),
    )
    return replace(rental_rule, check=validate_from_preview), replace(
        period_rule, foresight=get_preview
    )
