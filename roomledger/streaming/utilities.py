"""Streaming job that computes utility charges from meter readings and corrects them for late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger.desk.utilities import CHARGES_TABLE, UNBILLED_READING_RULE
from roomledger.sources.database import Database, DirPath, Source
from roomledger.streaming.inbox import start_posting


def _load_open_bills(db: Database, batch: DataFrame) -> dict[str, DataFrame]:
    (first_day,) = batch.agg(
        F.min(F.coalesce("meter.cost_time", "requested_at")).cast("date")
    ).first()
    return {"bills": db.around("bills", "period_end", first_day)}


def start_utility_billing(
    requests: DataFrame, source: Source, target: DirPath, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each reading's charge, with its bill and meter record, into `utility_charges`.

    When a late reading falls between two existing ones, the following charge is recalculated. Bills aren't rewritten
    per batch: the next `billing_run` or `utility_billing` on the target adds the lines and corrects earlier ones.
    """
    return start_posting(
        requests,
        CHARGES_TABLE,
        UNBILLED_READING_RULE,
        _load_open_bills,
        source,
        target,
        every,
    )
