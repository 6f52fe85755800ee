"""Skew-resistant running aggregates and as-of joins.

A window over `partitionBy(key).orderBy(...)` sends all rows of a key to one task, or the whole table if there
is no key. Here, hot keys are range-partitioned into blocks at sampled split points, which can separate even rows
with the same timestamp. Each block is aggregated map-side, a window over the block totals gives each block's
initial value, and rows are only sorted within their block. Split points are literals in the query plan, so task
retries are deterministic.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.times import timestamp_literal
from roomledger.operators.frames import union_by_name
from roomledger.operators.sizing import detect_hot_keys

AggregateFunction = Callable[[Column | str], Column]
AggregateSpecs = Mapping[str, tuple[AggregateFunction, Column]]


@dataclass(frozen=True)
class SortOrder:
    """Ordering by `column`, encoded as the integer `number`, with integer or boolean tiebreaker columns `ties`."""

    column: str
    number: Column
    descending: bool = False
    ties: tuple[str, ...] = ()

    def position(self) -> list[Column]:
        """Return integer sort keys that produce this order when sorted ascending, nulls first."""
        return [
            F.bitwise_not(self.number) if self.descending else self.number,
            *map(_as_long, self.ties),
        ]


def _as_long(column: str) -> Column:
    return F.col(column).cast("long")


def order_by_number(column: str, descending: bool = False) -> SortOrder:
    return SortOrder(column, _as_long(column), descending)


def order_by_time(
    column: str, *tiebreakers: str, descending: bool = False
) -> SortOrder:
    return SortOrder(
        column,
        F.timestamp_diff("MICROSECOND", timestamp_literal(date(1970, 1, 1)), column),
        descending,
        tiebreakers,
    )


def running(
    df: DataFrame, keys: Sequence[str], order: SortOrder, aggregates: AggregateSpecs
) -> DataFrame:
    """For each `name: (agg_fn, value)`, add a column aggregating `value` over the key's preceding rows.

    `agg_fn` is `F.sum`, `F.min` or `F.max`. The current row is excluded, so each key's first row gets null.
    `df` may be evaluated more than once; materialize it first if it is expensive to compute.
    """
    return make_running_aggregator(df, keys, order)(df, aggregates)


def make_running_aggregator(
    reference_df: DataFrame, keys: Sequence[str], order: SortOrder
) -> Callable[[DataFrame, AggregateSpecs], DataFrame]:
    """Return a reusable `running` with split points sampled once from `reference_df`. Inputs need all its columns."""
    block_id = hot_key_block_id(reference_df, keys, order)

    def aggregate_preceding(df: DataFrame, aggregates: AggregateSpecs) -> DataFrame:
        def apply_window(
            input_df: DataFrame,
            partition_cols: Sequence[str],
            *order_cols: Column | str,
        ) -> DataFrame:
            window = (
                Window.partitionBy(*partition_cols)
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return input_df.withColumns(
                {
                    name: agg_fn(name).over(window)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )

        value_cols = {name: value for name, (_, value) in aggregates.items()}
        if block_id is None:
            return apply_window(df.withColumns(value_cols), keys, *order.position())
        df = df.withColumns(value_cols | {"_block": block_id, "_is_row": F.lit(True)})
        block_totals = df.dropna(subset="_block").groupBy(*keys, "_block")
        block_totals = block_totals.agg(
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
        )
        # Prepend the aggregate of all preceding blocks as a seed row in each block to avoid a join.
        seeded = union_by_name(
            [
                df,
                apply_window(block_totals, keys, "_block").withColumn(
                    "_is_row", F.lit(False)
                ),
            ]
        )
        aggregated = apply_window(
            seeded, [*keys, "_block"], "_is_row", *order.position()
        )
        return aggregated.filter("_is_row").drop("_is_row", "_block")

    return aggregate_preceding


def hot_key_block_id(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> Column | None:
    """Return a block ID that is non-decreasing in `order` for hot keys and null otherwise, or None if no key is hot."""
    hot_keys = detect_hot_keys(df, keys)
    if hot_keys is None:
        return None
    sort_key = F.array(hot_keys.key, *order.position(), F.xxhash64(*df.columns))
    sampled_rows = (
        df.filter(hot_keys.holds)
        .sample(hot_keys.cut_chance, seed=1)
        .select(sort_key)
        .collect()
    )
    return F.when(
        hot_keys.holds,
        bucket_index(
            sort_key, [split_point for (split_point,) in sampled_rows], "array<bigint>"
        ),
    )


def bucket_index(value: Column, split_points: Sequence, data_type: str) -> Column:
    """Count the `split_points` (literals of `data_type`) less than or equal to `value`, using binary search."""
    sorted_points = F.sort_array(
        F.from_json(F.lit(json.dumps(split_points)), f"array<{data_type}>")
    )
    steps = F.lit([2**power for power in range(len(split_points).bit_length(), -1, -1)])

    def binary_search(value: Column) -> Column:
        def bisect(index: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_points, index + step - 1) <= value, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), bisect)

    # Bind the value as a lambda argument so it is evaluated once rather than at every search step.
    return F.transform(F.array(value), binary_search)[0]


def as_of(
    probes: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: str,
    pick: AggregateFunction = F.max,
) -> DataFrame:
    """As-of join: add to each probe the `pick` aggregate of `value` over its key's `marks` at or before its position.

    Both DataFrames must have `keys` and `order.column`. To get the latest record, make `value` a struct whose
    first field is that column. Null keys and positions never match. The inputs are unioned and processed in
    one ordered pass instead of being joined pairwise.
    """
    valid_marks = marks.select(*keys, order.column, value).dropna(
        subset=[*keys, order.column]
    )
    combined = union_by_name(
        [
            probes.withColumn("_is_probe", F.lit(True)),
            valid_marks.withColumn("_is_probe", F.lit(False)),
        ]
    )
    matched = running(
        combined,
        keys,
        replace(order, ties=("_is_probe",)),
        {value: (pick, F.col(value))},
    )
    return matched.filter("_is_probe").drop("_is_probe")
