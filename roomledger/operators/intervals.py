"""Interval lookups that scale with input and output size rather than quadratically on hot keys.

`probes` have a `point` column and `spans` are closed intervals with `low` and `high` columns. An interval
with a null bound, or with `low > high`, is treated as empty.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.times import epoch_seconds
from roomledger.operators.frames import build_lookup_table, union_by_name
from roomledger.operators.running import (
    AggregateSpecs,
    as_of,
    order_by_time,
    running,
    make_running_aggregator,
)

Scale = Callable[[Column], Column]

# Cell widths of adjacent grid levels differ by a factor of 2 ** GRID_STEP.
GRID_STEP = 4

# Bounds for any date expressed as days since the Unix epoch.
EPOCH_DAY_BITS = 31
FIRST_DAY = -(2**EPOCH_DAY_BITS)
LAST_DAY = 2**EPOCH_DAY_BITS - 1


def grid_cell_index(number: Column, level: Column) -> Column:
    """Return the index of the cell containing `number` in a grid with cell width 2 ** `level`."""
    return F.call_function("shiftright", number, level)


def round_down(number: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", grid_cell_index(number, bits), bits)


def bit_length(number: Column) -> Column:
    return F.length(F.bin(number))


def _filter_valid_intervals(spans: DataFrame) -> DataFrame:
    return spans.filter(F.col("low") <= F.col("high"))


def earliest_covering(
    probes: DataFrame, spans: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add a `match` struct with `low` and `value` of the earliest-starting time interval containing each point.

    Ties are broken by the smallest value. In descending time order, the earliest start among intervals ending
    at or after the point is a running minimum. If that start is after the point, no interval contains it.
    """
    interval_ends = _filter_valid_intervals(spans).select(
        *keys, F.col("high").alias("point"), F.struct("low", value).alias("match")
    )
    matched = as_of(
        probes,
        interval_ends,
        keys,
        order_by_time("point", descending=True),
        "match",
        F.min,
    )
    return matched.withColumn(
        "match", F.when(F.col("match.low") <= F.col("point"), F.col("match"))
    )


def _join_candidate_intervals(
    probes: DataFrame, spans: DataFrame, keys: Sequence[str], scale: Scale
) -> DataFrame:
    """Join probes to the intervals that may contain their point, without duplicate pairs.

    This is a binned range join. Each interval is assigned to the one or two cells it overlaps at a grid level
    matching its length, and each point is looked up in its cell at every level in use. Intervals therefore only
    join nearby points, and hot keys are distributed across cells. `scale` converts a position to an integer.
    """
    low = scale(F.col("low"))
    high = scale(F.col("high"))
    level = F.col("_level")
    with_level = spans.withColumn(
        "_level", (F.ceil(bit_length(high - low) / GRID_STEP) * GRID_STEP).cast("int")
    )
    binned = with_level.withColumn(
        "_cell",
        F.explode(
            F.sequence(grid_cell_index(low, level), grid_cell_index(high, level))
        ),
    )
    return (
        probes.withColumn(
            "_levels", with_level.select(F.collect_set("_level")).scalar()
        )
        .withColumn("_level", F.explode("_levels"))
        .withColumn("_cell", grid_cell_index(scale(F.col("point")), level))
        .join(binned, [*keys, "_level", "_cell"])
    )


def highest_covering(
    probes: DataFrame, spans: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add a `match` column with the maximum `value` among the date intervals containing each probe's date.

    Probes are deduplicated by key and date first, so an interval matches at most once per day it covers.
    """
    join_keys = [*keys, "point"]
    candidates = _join_candidate_intervals(
        probes.select(join_keys).distinct(),
        _filter_valid_intervals(spans),
        keys,
        F.unix_date,
    )
    matches = candidates.filter(F.col("point").between(F.col("low"), F.col("high")))
    return probes.join(
        build_lookup_table(matches, join_keys, F.max(value).alias("match")),
        join_keys,
        "left",
    )


def find_overlapping_pairs(
    spans: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each overlapping pair of time intervals per key once, as structs `earlier` and `later` by start time.

    Two intervals overlap if and only if the later one starts inside the earlier one. A running maximum of the
    end times identifies the intervals that start inside another, and only those are used to probe the join.
    """
    spans = _filter_valid_intervals(spans)
    span = F.struct("low", id_col, "high")
    overlapping_starts = (
        running(
            spans,
            keys,
            order_by_time("low", id_col),
            {"_reach": (F.max, F.col("high"))},
        )
        .filter(F.col("low") <= F.col("_reach"))
        .select(*keys, F.col("low").alias("point"), span.alias("later"))
    )
    return (
        _join_candidate_intervals(overlapping_starts, spans, keys, epoch_seconds)
        .filter((span < F.col("later")) & (F.col("point") <= F.col("high")))
        .select(*keys, span.alias("earlier"), "later")
    )


def gaps(spans: DataFrame, entities: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the time ranges not covered by any interval for each row of `entities`, with a 1-based `gap_number`.

    `after` is the end of the preceding interval and `before` the start of the next; null means unbounded. In start
    order, an interval closes a gap if it starts after all earlier ones have ended. A sentinel row closes the last gap.
    """
    spans = _filter_valid_intervals(spans).select(*keys, "low", "high")
    entities = entities.select(*keys)
    by_start = order_by_time("low")
    nulls_last = replace(by_start, number=F.coalesce(by_start.number, F.lit(2**63 - 1)))
    aggregate_preceding = make_running_aggregator(spans, keys, nulls_last)
    with_sentinels = union_by_name(
        [spans.join(entities, list(keys), "left_semi"), entities]
    )
    with_max_end = aggregate_preceding(
        with_sentinels, {"after": (F.max, F.col("high"))}
    )
    gap_ends = with_max_end.filter(
        F.coalesce(F.col("low") > F.col("after"), F.lit(True))
    )
    gap_number = (F.zeroifnull("_earlier") + 1).alias("gap_number")
    numbered = aggregate_preceding(gap_ends, {"_earlier": (F.sum, F.lit(1))})
    return numbered.select(*keys, gap_number, "after", F.col("low").alias("before"))


def _explode_pivots(max_level: Column, pivot_fn: Callable[[Column], Column]) -> Column:
    return F.explode(
        F.array_distinct(F.transform(F.sequence(F.lit(0), max_level), pivot_fn))
    ).alias("_pivot")


def aggregate_enclosing_intervals(
    windows: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    aggregates: AggregateSpecs,
) -> DataFrame:
    """For each distinct key and window, compute `aggregates` (as in `running`) over the intervals that fully contain it.

    Both inputs have `low` and `high` as epoch days of type long. No range join is needed: interval starts are rounded
    up, and window starts down, to multiples of each power of two, so they share a pivot if and only if the interval
    starts no later than the window. A running aggregate by descending end then handles the upper bound. Both sides are
    pre-aggregated to one row per pivot and end, so a group has at most two rows per day regardless of key skew.
    """
    low = F.col("low")
    high = F.col("high")
    group_keys = [*keys, "_pivot"]
    value_cols = (value.alias(name) for name, (_, value) in aggregates.items())
    span_pivot = _explode_pivots(
        bit_length(high - low), lambda bits: -round_down(-low, bits)
    )
    span_rows = (
        _filter_valid_intervals(spans)
        .select(*keys, high, *value_cols, span_pivot)
        .filter(F.col("_pivot") <= high)
    )
    window_rows = windows.select(
        *keys,
        high,
        low,
        _explode_pivots(F.lit(EPOCH_DAY_BITS), lambda bits: round_down(low, bits))
    )

    agg_exprs = [agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
    # Aggregate the many intervals separately from the collect_set, so they use a codegen hash aggregate and avoid a sort.
    span_rows = span_rows.groupBy(*group_keys, high).agg(*agg_exprs)
    combined = union_by_name(
        [
            span_rows,
            window_rows.groupBy(*group_keys, high).agg(
                F.collect_set(low).alias("_lows")
            ),
        ]
    )
    by_end_desc = (
        Window.partitionBy(*group_keys)
        .orderBy(high.desc())
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    partial_aggs = combined.withColumns(
        {
            name: agg_fn(name).over(by_end_desc)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return (
        partial_aggs.withColumn("low", F.explode("_lows"))
        .groupBy(*keys, low, high)
        .agg(*agg_exprs)
    )


def find_nearest_fits(
    windows: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each distinct key and window, find the nearest `earlier` and `later` starts where it fits in one interval.

    Both inputs have `low` and `high` as epoch days of type long. A window that already fits gets its own start in both
    columns, and a direction with no long enough interval gets null. No range join is needed: window lengths are rounded
    up, and interval lengths down, to multiples of each power of two, so they share a pivot if and only if the interval
    is long enough. Within a pivot, running aggregates find the nearest intervals over at most two rows per day,
    regardless of key skew.
    """
    low = F.col("low")
    high = F.col("high")
    max_length = F.col("_longest")
    group_keys = [*keys, "_pivot"]
    days, windows = high - low + 1, _filter_valid_intervals(windows)
    max_window_days = windows.select(F.max(days)).scalar()
    windows, spans = (
        df.withColumn("_longest", max_window_days)
        for df in (windows, _filter_valid_intervals(spans))
    )
    window_pivot = _explode_pivots(
        bit_length(max_length), lambda bits: -round_down(-days, bits)
    )
    span_pivot = _explode_pivots(
        bit_length(F.least(days, max_length)) - 1,
        lambda bits: round_down(F.least(days, max_length), bits),
    )
    window_rows = windows.select("*", window_pivot).filter(
        F.col("_pivot") <= max_length
    )
    window_rows = window_rows.groupBy(*group_keys, low).agg(
        F.collect_set(high).alias("_highs")
    )
    span_rows = (
        spans.select("*", span_pivot)
        .groupBy(*group_keys, low)
        .agg(F.max(high).alias("_end"))
    )

    by_start_asc, by_start_desc = (
        Window.partitionBy(*group_keys).orderBy(order) for order in (low, low.desc())
    )
    next_start = F.min(F.when(F.col("_end").isNotNull(), low)).over(by_start_desc)
    with_neighbors = union_by_name([span_rows, window_rows]).withColumns(
        {"_reach": F.max("_end").over(by_start_asc), "_next": next_start}
    )
    overrun_days = high - F.max("_reach")
    earlier = (
        F.when(overrun_days <= 0, low).otherwise(low - overrun_days).alias("earlier")
    )
    later = F.when(overrun_days <= 0, low).otherwise(F.min("_next")).alias("later")
    return (
        with_neighbors.withColumn("high", F.explode("_highs"))
        .groupBy(*keys, low, high)
        .agg(earlier, later)
    )
