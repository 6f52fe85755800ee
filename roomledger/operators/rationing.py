"""Allocate stock to requests in order, rejecting any request that exceeds the remaining stock.

A rejection affects every later balance, so a running sum is not enough. Instead, each key's requests are sorted and
packed into bounded blocks in parallel. A scan over the blocks then computes their opening stock, and each block is
allocated from its opening stock, again in parallel. Only the scan is sequential. It streams just the quantities and
handles a fully accepted or fully rejected block in one step.

Both Arrow functions are nested in `allocate_stock` so they are serialized with the tasks; executors only need pyarrow.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16


def exceeds_stock(quantity: Column, stock: Column) -> Column:
    """Return whether `quantity` is positive and exceeds `stock`. Such requests are rejected, never partially filled."""
    return F.coalesce(quantity > F.greatest(stock, F.lit(0)), F.lit(False))


def allocate_stock(
    requests: DataFrame,
    stocks: DataFrame,
    keys: Sequence[str],
    position: str,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each request's `position` and `stock_before`, the balance before it is processed.

    Requests have non-null keys, a unique integer `position` that orders them, and a `quantity`: null counts as 0 and a
    negative value adds stock. `stocks` has each key's opening `stock`, which may be negative and defaults to 0.
    `keep` materializes a DataFrame that is read more than once.
    """

    def compute_balances(stock: int, quantities: list[int]) -> list[int]:
        return list(
            accumulate(
                quantities,
                lambda balance, qty: (
                    balance if qty > 0 and qty > balance else balance - qty
                ),
                initial=stock,
            )
        )

    def compute_opening_stock(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, stock = None, 0
        for batch in batches:
            opening_stocks = []
            for i, block in enumerate(batch.drop_columns("quantities").to_pylist()):
                if block["key"] != current_key:
                    current_key, stock = block["key"], block["stock"]
                opening_stocks.append(stock)
                if block["demand"] <= max(stock, 0):
                    stock -= block["total"]
                elif block["least"] <= max(stock, 0):
                    stock = compute_balances(
                        stock, batch["quantities"][i].values.to_numpy().tolist()
                    )[-1]
            yield pa.record_batch(
                {
                    "start": batch["start"],
                    "opening": pa.array(opening_stocks, pa.int64()),
                }
            )

    def allocate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_balances = map(
                compute_balances,
                batch["opening"].to_pylist(),
                (block.as_py() for block in batch["quantities"]),
            )
            stock_before = pa.array(
                (stock for block in block_balances for stock in block[:-1]), pa.int64()
            )
            yield pa.record_batch(
                {position: batch["positions"].flatten(), "stock_before": stock_before}
            )

    quantity = F.zeroifnull("quantity")
    position_col = F.col(position).cast("long")
    packed = requests.groupBy(*keys, F.shiftright(position_col, BLOCK_BITS)).agg(
        F.sort_array(
            F.collect_list(
                F.struct(position_col.alias("positions"), quantity.alias("quantities"))
            )
        ).alias("claims"),
        F.min(position_col).alias("start"),
        F.sum(quantity).alias("total"),
        F.sum(F.greatest(quantity, F.lit(0))).alias("demand"),
        F.min(F.when(quantity != 0, quantity)).alias("least"),
    )
    summary_cols = ["start", "total", "demand", "least"]
    blocks = keep(
        packed.select(*keys, *summary_cols, "claims.positions", "claims.quantities")
    )
    sorted_blocks = (
        blocks.join(stocks, list(keys), "left")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "start")
    )
    sorted_blocks = sorted_blocks.select(
        F.struct(*keys).alias("key"),
        F.zeroifnull("stock").alias("stock"),
        *summary_cols,
        "quantities",
    )
    opening_stocks = sorted_blocks.mapInArrow(
        compute_opening_stock, "start long, opening long"
    )
    with_opening_stock = blocks.select("start", "positions", "quantities").join(
        opening_stocks, "start"
    )
    return with_opening_stock.mapInArrow(
        allocate_blocks, f"{position} long, stock_before long"
    )
