"""Inventory withdrawals and purchase receipts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.desk.checks import (
    accepted,
    set_reject_reason,
    join_lookup,
    missing,
    select_results,
)
from roomledger.desk.lookups import with_employee, with_employee_by_role
from roomledger.desk.posting import Posting, Rule, post_requests
from roomledger.functions import lists
from roomledger.functions.labels import ACCOUNTANT
from roomledger.operators.frames import union_by_name
from roomledger.operators.rationing import exceeds_stock, allocate_stock
from roomledger.operators.running import order_by_number, running
from roomledger.reports.supplies import returning_stock_on_hand
from roomledger.sources.database import Database, DirPath, Source
from roomledger.sources.views import PURCHASED, WITHDRAWN

RETURNING_SUPPLY = "R"
RESUPPLY_PURCHASE = "R"
SHORT_STOCK = "short_stock"
STOCK_KEY = ["branch_number", "catalog_number"]


def _validate_withdrawal_requests(posting: Posting, requests: DataFrame) -> DataFrame:
    returning_supplies = posting.records("catalog_entries").filter(
        F.col("supply_type") == RETURNING_SUPPLY
    )
    withdrawals = with_employee(posting, requests, "employee_num").select(
        "*", "_employee.branch_number"
    )
    withdrawals = with_employee_by_role(
        posting, withdrawals, ACCOUNTANT, "accountant_num"
    )
    validated = set_reject_reason(
        join_lookup(withdrawals, "_supply", returning_supplies, ["catalog_number"]),
        unknown_employee=missing("_employee"),
        no_accountant=missing("accountant_num"),
        unknown_supply=missing("_supply"),
    )
    recorders = lists.distinct_values(
        lists.extend_array(F.array("employee_num"), F.col("helper_nums"))
    )
    return posting.scratch.write(validated.withColumn("recorder_nums", recorders))


def _get_opening_stock(db: Database, output_col: str) -> DataFrame:
    stock = returning_stock_on_hand(db.spark, db)
    return stock.select("branch_number", "returning_supply_number", "on_hand").toDF(
        *STOCK_KEY, output_col
    )


def _build_stock_ledger(posting: Posting, requests: DataFrame) -> DataFrame:
    """Union the `opening` stock rows with the validated requests and compute a running balance.

    `on_hand` is the balance before each request, assuming that all valid requests are fulfilled.
    """
    # Opening stock rows have a null request number, so they sort first and seed the running balance.
    opening_stock = posting.scratch.write(_get_opening_stock(posting.db, "opening"))
    ledger = union_by_name(
        [_validate_withdrawal_requests(posting, requests), opening_stock]
    )
    delta = F.coalesce(
        "opening", F.when(missing("reject"), -F.col("quantity").cast("long"))
    )
    balances = running(
        ledger,
        STOCK_KEY,
        order_by_number("request_number"),
        {"on_hand": (F.sum, delta)},
    )
    return balances.withColumn("on_hand", F.zeroifnull("on_hand"))


def _validate_withdrawals(posting: Posting, requests: DataFrame) -> DataFrame:
    return (
        _build_stock_ledger(posting, requests)
        .filter(~missing("request_number"))
        .drop("opening")
    )


def _validate_withdrawals_against_stock(
    posting: Posting, requests: DataFrame
) -> DataFrame:
    validated = _validate_withdrawal_requests(posting, requests)
    stock = _get_opening_stock(posting.db, "stock")
    allocations = allocate_stock(
        accepted(validated), stock, STOCK_KEY, "request_number", posting.scratch.write
    )
    is_short = exceeds_stock(F.col("quantity"), F.col("stock_before"))
    return set_reject_reason(
        validated.join(allocations, "request_number", "left"), **{SHORT_STOCK: is_short}
    )


def _write_withdrawals(posting: Posting, requests: DataFrame) -> None:
    posting.add(
        "inventory_entries",
        requests,
        entry_time="requested_at",
        entry_type=F.lit(WITHDRAWN),
        returning_supply_number="catalog_number",
    )


WITHDRAWAL_RULE = Rule(
    kinds=["withdrawal"],
    arguments=[
        "catalog_number",
        "quantity",
        "service_number",
        "description",
        "employee_num",
        "helper_nums",
    ],
    check=_validate_withdrawals,
    record=_write_withdrawals,
    draws=["entry_number"],
)
STOCK_CHECKED_WITHDRAWAL_RULE = replace(
    WITHDRAWAL_RULE, check=_validate_withdrawals_against_stock
)


def compute_stock_balances(posting: Posting) -> DataFrame:
    """Compute the stock `balance` per branch and supply.

    A negative balance is the shortfall against all pending withdrawals; otherwise it is the surplus available now.
    """
    ledger = accepted(
        _build_stock_ledger(posting, *posting.pending([WITHDRAWAL_RULE]))
    ).dropna(subset=STOCK_KEY)
    min_balance = F.min(
        F.when(F.col("quantity") > 0, F.col("on_hand") - F.col("quantity"))
    )
    return ledger.groupBy(STOCK_KEY).agg(
        F.least(min_balance, F.greatest(F.max("opening"), F.lit(0))).alias("balance")
    )


def supply_withdrawal_posting(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Withdraw returning supplies from the stock of the employee's branch, attributed to the branch's accountant.

    `on_hand` is the stock just before the withdrawal. A shortage is flagged but does not reject the request.

    Reject reasons: `unknown_employee`, `no_accountant`, `unknown_supply` (not a returning supply).
    """
    return select_results(
        post_requests(Database.open(spark, source), target, WITHDRAWAL_RULE),
        "entry_number",
        "branch_number",
        "accountant_num",
        "on_hand",
        (F.col("quantity") <= F.col("on_hand")).alias("enough_stock"),
        lists.length("recorder_nums").alias("recorder_count"),
    )


def stock_checked_withdrawals(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Like `supply_withdrawal_posting`, but reject withdrawals that exceed the branch's remaining stock.

    There is no partial fulfillment: a rejected request consumes no stock, so a later, smaller one may still succeed.
    A null quantity leaves the stock unchanged, and a negative one increases it. Requests that reach the stock check
    report the stock before and after.

    Reject reasons: `unknown_employee`, `no_accountant`, `unknown_supply`, `short_stock`.
    """
    decisions = post_requests(
        Database.open(spark, source), target, STOCK_CHECKED_WITHDRAWAL_RULE
    )
    remaining = F.col("stock_before") - F.zeroifnull(
        F.when(missing("reject"), F.col("quantity"))
    )
    supply = F.col("catalog_number").alias("supply_number")
    details = F.struct(
        "entry_number",
        "branch_number",
        supply,
        "quantity",
        "stock_before",
        remaining.alias("stock_after"),
    )
    results = decisions.select(
        "request_number",
        "reject",
        F.when(~missing("stock_before"), details).alias("shelf"),
    )
    return results.select("request_number", "reject", "shelf.*")


def _validate_receipts(posting: Posting, requests: DataFrame) -> DataFrame:
    purchases = posting.records("money_transactions").filter(
        F.col("kind") == "purchase"
    )
    receipts = join_lookup(
        requests,
        "_line",
        purchases.select("*", F.inline("purchase_lines")),
        on={"transaction_number": "transaction_number", "line_number": "child_number"},
        fields=[
            "purchase_type",
            "employee_num",
            "buyer_nums",
            "supply_number",
            "quantity",
        ],
    ).withColumn("_requestor", F.col("_line.employee_num"))
    receipts = with_employee(posting, receipts, "_requestor").select(
        "*",
        "_employee.branch_number",
        "_line.supply_number",
        "_line.quantity",
        F.col("employee_num").alias("accountant_num"),
        F.sort_array("_line.buyer_nums").alias("recorder_nums"),
    )
    is_resupply = F.col("_line.purchase_type").eqNullSafe(RESUPPLY_PURCHASE)
    return set_reject_reason(
        receipts, unknown_line=missing("_line"), not_resupply=~is_resupply
    )


def _write_receipts(posting: Posting, requests: DataFrame) -> None:
    posting.add(
        "inventory_entries",
        requests,
        entry_time="requested_at",
        entry_type=F.lit(PURCHASED),
    )


RECEIPT_RULE = Rule(
    kinds=["purchase_receipt"],
    arguments=["transaction_number", "child_number", "employee_num", "description"],
    check=_validate_receipts,
    record=_write_receipts,
    draws=["entry_number"],
)


def purchase_receiving(
    spark: SparkSession, source: Source, target: DirPath | None = None
) -> DataFrame:
    """Add delivered purchase lines to the stock of the requestor's branch, with the buyers as recorders.

    Receipts are not deduplicated by purchase line: a line that is received twice is posted twice.

    Reject reasons: `unknown_line`, `not_resupply`.
    """
    entry_columns = [
        "entry_number",
        "branch_number",
        "supply_number",
        "quantity",
        "accountant_num",
    ]
    recorders = lists.join_sorted("recorder_nums").alias("recorders")
    decisions = post_requests(Database.open(spark, source), target, RECEIPT_RULE)
    return select_results(decisions, *entry_columns, recorders)
