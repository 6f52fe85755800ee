"""Streaming job that creates rentals and their first bills as requests arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger import tariffs
from roomledger.desk.checks import accepted
from roomledger.desk.posting import read_journal
from roomledger.desk.rentals import build_rental_rule
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import explode_stays
from roomledger.streaming.inbox import key_pushdown_filter, start_posting

FIRST_BILL_SCHEMA = """
    request_number bigint, rental_number bigint, bill_number bigint, guest_num bigint, period_start timestamp_ntz,
    period_end timestamp_ntz, fee decimal(19,4), manager_num bigint, kind string, reject string"""


def _load_referenced_records(db: Database, batch: DataFrame) -> dict[str, DataFrame]:
    guest_keys = explode_stays(batch).select("guest_num")
    branch_filter = key_pushdown_filter(batch.select("branch_number"))
    return {
        "guests": db["guests"]
        .filter(key_pushdown_filter(guest_keys))
        .join(guest_keys, "guest_num", "left_semi"),
        "branches": db["branches"].filter(branch_filter),
        "employees": db["employees"].filter(branch_filter),
    }


def start_rental_opening(
    requests: DataFrame,
    source: Source,
    target: DirPath,
    *,
    first_period_months: int = tariffs.FIRST_PERIOD_MONTHS,
    every: str | None = None,
) -> StreamingQuery:
    """Run `rental_opening` on each batch of desk requests, appending rentals and their first bills.

    Rental and bill numbers are assigned per batch and never change, so a late-arriving request gets higher numbers.
    """
    rule = build_rental_rule(first_period_months)
    return start_posting(
        requests,
        "rental_opening",
        rule,
        _load_referenced_records,
        source,
        target,
        every,
    )


def first_bills(db: Database) -> DataFrame:
    """Return the rental, bill, payer, period, fee and manager for each accepted rental request."""
    return (
        accepted(read_journal(db, FIRST_BILL_SCHEMA))
        .filter(F.col("kind") == "rental")
        .drop("kind", "reject")
    )
