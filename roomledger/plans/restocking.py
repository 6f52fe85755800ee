"""Planning stock transfers between branches so that no pending withdrawal is rejected for insufficient stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.desk.inventory import compute_stock_balances
from roomledger.desk.posting import open_posting
from roomledger.operators.matching import match_balances
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.release import Release


def stock_transfer_plan(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Plan transfers of returnable supplies between branches so that all pending withdrawals can be fulfilled.

    A branch receives the minimum quantity that avoids a `short_stock` rejection in `stock_checked_withdrawals`, and
    sends only on-hand stock that its own requests don't need. The largest shortfalls are filled first, from the largest
    surpluses, with ties broken by lowest branch number. `from_branch` is null for stock that must be purchased.

    The plan is published as `stock_transfers`. No request is accepted or rejected, and no inventory entry is posted.
    """
    db = Database.open(spark, source)
    with open_posting(db, Release(spark, target, db, "stock_transfer_plan")) as posting:
        transfers_df = match_balances(
            compute_stock_balances(posting),
            ["catalog_number"],
            "branch_number",
            posting.scratch.write,
        )
        plan_df = transfers_df.toDF(
            "supply_number", "to_branch", "from_branch", "quantity"
        )
        return posting.release.replace("stock_transfers", plan_df)
