"""Match deficits to surpluses without a pairwise join."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.operators.running import order_by_number, running


def match_balances(
    balances: DataFrame,
    keys: Sequence[str],
    party_col: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the `quantity` each `taker` receives from each `giver` per key. `giver` is null for unmet demand.

    Each key and integer party ID has one integer `balance`: a deficit if negative, a surplus if positive. Each side is
    sorted by descending size, then by party, and mapped to cumulative ranges. Overlapping ranges become transfers,
    so the output has at most as many rows as there are parties. `materialize` writes out a DataFrame that is reused.
    """
    nonzero = balances.filter("balance != 0").withColumns(
        {"_gives": F.col("balance") > 0, "_size": F.abs("balance")}
    )
    largest_first = replace(
        order_by_number("_size", descending=True), ties=(party_col,)
    )
    with_offsets = running(
        materialize(nonzero),
        [*keys, "_gives"],
        largest_first,
        {"_start": (F.sum, F.col("_size"))},
    )

    start = F.zeroifnull("_start")
    is_giver = F.col("_gives")
    boundary = F.col("_cut")
    party_range = F.struct(
        (start + F.col("_size")).alias("end"), F.col(party_col).alias("party")
    )
    endpoints = with_offsets.withColumn(
        "_cut", F.explode(F.array(start, party_range["end"]))
    )
    side_filters = {"taker": ~is_giver, "giver": is_giver}
    starting_ranges = (
        F.max(F.when(is_side & (boundary == start), party_range)).alias(f"_{name}")
        for name, is_side in side_filters.items()
    )
    boundaries = materialize(endpoints.groupBy(*keys, boundary).agg(*starting_ranges))
    with_previous = running(
        boundaries,
        keys,
        order_by_number("_cut"),
        {name: (F.max, F.col(f"_{name}")) for name in side_filters},
    )

    def get_active_range(name: str) -> Column:
        latest = F.coalesce(f"_{name}", name)
        return F.when(boundary < latest["end"], latest)

    taker, giver = map(get_active_range, side_filters)
    quantity = F.least(taker["end"], giver["end"]) - boundary
    transfers = with_previous.filter(taker.isNotNull()).select(
        *keys, taker["party"], giver["party"], quantity
    )
    return transfers.toDF(*keys, "taker", "giver", "quantity")
