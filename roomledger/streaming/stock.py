"""Streaming job that maintains stock balances per branch and supply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger.sources.database import Database, DirPath
from roomledger.sources.release import Release
from roomledger.sources.views import get_stock_movements, stock_change
from roomledger.streaming.inbox import start_micro_batches

BALANCES_TABLE = "stock_balances"
STOCK_KEY = ["branch_number", "supply_number"]


def stock_balances(entries: DataFrame) -> DataFrame:
    """Aggregate entry count, stock on hand and last entry time per branch and supply, for batch or streaming input."""
    return (
        get_stock_movements(entries)
        .filter(F.col("branch_number").isNotNull())
        .groupBy(*STOCK_KEY)
        .agg(
            F.count("*").alias("entry_count"),
            F.sum(stock_change()).alias("on_hand"),
            F.max("entry_time").alias("last_entry_time"),
        )
    )


def start_stock_balances(
    entries: DataFrame, target: DirPath, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the balances changed by each batch of inventory entries into `stock_balances`.

    State is bounded at one row per branch and supply, regardless of the number of entries. No watermark is needed,
    so late entries are never dropped. Batches contain full balances rather than deltas, so retries are idempotent.
    """
    spark = entries.sparkSession

    def upsert_balances(updated_balances: DataFrame) -> None:
        release = Release(
            spark, target, Database.open(spark, target), f"{BALANCES_TABLE} stream"
        )
        release.upsert(BALANCES_TABLE, updated_balances)
        release.publish()

    return start_micro_batches(
        stock_balances(entries), BALANCES_TABLE, target, upsert_balances, every
    )
