"""Compare operators with brute-force results on skewed data (hot key 0) with some null keys and bounds."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomledger.operators import sampling, sizing
from roomledger.operators.frames import (
    build_list_chunks,
    salted_null_join_condition,
    rank_by_count,
    concat_list_chunks,
)
from roomledger.operators.history import assign_eras
from roomledger.operators.intervals import (
    earliest_covering,
    highest_covering,
    find_overlapping_pairs,
)
from roomledger.operators.running import (
    as_of,
    hot_key_block_id,
    order_by_number,
    order_by_time,
    running,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("as_if_large")

EPOCH = datetime(1970, 1, 1)


@pytest.fixture
def dice():
    return random.Random(7)


def random_key(rng):
    return rng.choice([0, 0, None, rng.randint(1, 40), rng.randint(1, 40)])


def make_dataframe(spark, data, schema):
    columns = [pa.array(column) for column in zip(*data)]
    names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(pa.table(columns, names), schema).repartition(3)


def random_intervals(rng, count):
    """Generate intervals starting near the epoch, from zero length to years long; some are reversed or have no end."""
    intervals = []
    for interval_id in range(count):
        low = EPOCH + timedelta(hours=rng.randint(-60, 60))
        length = rng.choice([0, 1e-6, 3600, 3600, 7200, 86400, -3600, 1e8, None])
        intervals.append(
            (
                random_key(rng),
                interval_id,
                low,
                None if length is None else low + timedelta(seconds=length),
            )
        )
    return intervals


def filter_valid_intervals(intervals):
    return [
        interval
        for interval in intervals
        if None not in interval and interval[2] <= interval[3]
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_all_preceding_rows(spark, dice, keys, descending):
    data = [
        (n, random_key(dice), dice.choice([None, *range(-5, 50)]))
        for n in dice.sample(range(-(10**6), 10**6), 300)
    ]
    aggs = {"total": (F.sum, F.col("value")), "least": (F.min, F.col("value"))}
    result_df = running(
        make_dataframe(spark, data, "n long, key int, value int"),
        keys,
        order_by_number("n", descending),
        aggs,
    )
    expected = []
    for n, key, _ in sorted(data):
        group_rows = [
            (m, v) for m, k, v in data if (k == key or not keys) and v is not None
        ]
        preceding = [v for m, v in group_rows if (m > n if descending else m < n)]
        expected.append(
            (n, sum(preceding) if preceding else None, min(preceding, default=None))
        )
    assert rows(result_df, "n", "total", "least") == expected


def test_running_count_handles_sort_keys_across_64_bit_range(spark, dice):
    numbers = sorted(
        {
            dice.getrandbits(dice.choice([20, 40, 63])) * dice.choice([-1, 1])
            for _ in range(200)
        }
    )
    result_df = running(
        make_dataframe(spark, zip(numbers), "n long"),
        [],
        order_by_number("n"),
        {"before": (F.sum, F.lit(1))},
    )
    assert rows(result_df) == [
        (number, index or None) for index, number in enumerate(numbers)
    ]


@pytest.mark.parametrize("ties", [["id"], []])
def test_rows_with_same_key_and_timestamp_are_distributed_across_tasks(spark, ties):
    df = spark.range(300).withColumns(
        {"key": F.lit(0), "time": F.lit("2019-01-01").cast("timestamp_ntz")}
    )
    order = order_by_time("time", *ties)
    block_sizes = Counter(rows(df.select(hot_key_block_id(df, ["key"], order))))
    assert len(block_sizes) > 20 and max(block_sizes.values()) < 50
    running_counts = rows(
        running(df, ["key"], order, {"before": (F.sum, F.lit(1))}), *ties, "before"
    )
    assert [row[-1] for row in running_counts] == [None, *range(1, 300)]


def test_null_outer_join_keys_are_salted_and_never_match(spark):
    left = spark.range(400).withColumn("key", F.when(F.col("id") == 0, F.hash("id")))
    right = spark.range(400).select(F.hash("id").alias("other"))
    joined_df = left.join(
        right, salted_null_join_condition(left, "key", right.other, "id"), "left"
    )
    assert (
        rows(joined_df.filter("other is not null"), "id") == [(0,)]
        and joined_df.count() == 400
    )
    assert (
        "hashpartitioning(coalesce(key"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_detect_hot_keys_flags_only_frequent_keys(spark, monkeypatch):
    df = spark.range(100).select(
        F.when(F.col("id") >= 40, F.col("id") % 20).alias("key")
    )
    assert rows(df.filter(sizing.detect_hot_keys(df, ["key"]).holds).distinct()) == [
        (None,)
    ]
    assert sizing.detect_hot_keys(df.dropna(), ["key"]) is None
    monkeypatch.setattr(sizing, "LISTED_HOT_KEYS", 0)
    assert df.filter(sizing.detect_hot_keys(df, ["key"]).holds).count() == 100


def test_as_of_join_includes_exact_matches(spark, dice):
    events = [
        (random_key(dice), dice.randint(0, 20) * 50_000, value) for value in range(150)
    ]
    probes = [
        (n, random_key(dice), dice.choice([None, dice.randint(0, 20) * 50_000]))
        for n in range(150)
    ]
    result_df = as_of(
        make_dataframe(spark, probes, "n int, key int, at long"),
        make_dataframe(spark, events, "key int, at long, value int"),
        ["key"],
        order_by_number("at"),
        "value",
    )
    assert rows(result_df, "n", "value") == [
        (
            n,
            max(
                (
                    v
                    for k, p, v in events
                    if None not in (key, position) and k == key and p <= position
                ),
                default=None,
            ),
        )
        for n, key, position in probes
    ]


def test_earliest_covering(spark, dice):
    intervals = random_intervals(dice, 200)
    probes = [
        (n, random_key(dice), EPOCH + timedelta(hours=dice.randint(-70, 70)))
        for n in range(300)
    ]
    result_df = earliest_covering(
        make_dataframe(spark, probes, "n int, key int, point timestamp_ntz"),
        make_dataframe(
            spark, intervals, "key int, id int, low timestamp_ntz, high timestamp_ntz"
        ),
        ["key"],
        "id",
    )
    for (_, key, point), match in zip(
        probes, rows(result_df, "n", "match.low", "match.id"), strict=True
    ):
        covering = [
            (low, i)
            for k, i, low, high in filter_valid_intervals(intervals)
            if k == key and low <= point <= high
        ]
        assert match[1:] == min(covering, default=(None, None))


def test_highest_covering(spark, dice):
    def random_date():
        return EPOCH.date() + timedelta(
            dice.choice([dice.randint(-20, 20), dice.randint(-300, 300)])
        )

    intervals = [
        (
            random_key(dice),
            n,
            random_date(),
            dice.choice([random_date(), random_date(), None, date.max]),
        )
        for n in range(200)
    ]
    probes = [(n, random_key(dice), random_date()) for n in range(300)]
    result_df = highest_covering(
        make_dataframe(spark, probes, "n int, key int, point date"),
        make_dataframe(spark, intervals, "key int, id int, low date, high date"),
        ["key"],
        "id",
    )
    assert rows(result_df, "n", "match") == [
        (
            n,
            max(
                (
                    i
                    for k, i, low, high in filter_valid_intervals(intervals)
                    if k == key and low <= point <= high
                ),
                default=None,
            ),
        )
        for n, key, point in probes
    ]


def test_find_overlapping_pairs(spark, dice):
    intervals = random_intervals(dice, 250)
    schema = "key int, id int, low timestamp_ntz, high timestamp_ntz"
    pairs = find_overlapping_pairs(
        make_dataframe(spark, intervals, schema), ["key"], "id"
    )
    assert rows(pairs.select(F.col("earlier.id").alias("first"), "later.id")) == [
        (earlier_id, later_id)
        for key, earlier_id, low, high in filter_valid_intervals(intervals)
        for other_key, later_id, start, _ in filter_valid_intervals(intervals)
        if key == other_key and (low, earlier_id) < (start, later_id) and start <= high
    ]


def test_probe_shares_exactly_one_era_with_each_earlier_record(spark, dice):
    events = [
        (dice.choice([0, 0, dice.randint(1, 30)]), n)
        for n in dice.sample(range(10**6), 400)
    ]
    probes, records = (
        make_dataframe(spark, half, "key int, n long")
        for half in (events[:200], events[200:])
    )
    probe_eras, record_eras = assign_eras(
        probes, records, ["key"], "n", keep=lambda x: x
    )
    joined_df = probe_eras.join(record_eras.withColumnRenamed("n", "m"), ["key", "era"])
    assert rows(joined_df, "n", "m") == sorted(
        (n, m) for key, n in events[:200] for k, m in events[200:] if k == key and m < n
    )
    assert probe_eras.filter("era = 0").count() == 200
    assert max(Counter(rows(probe_eras.union(record_eras), "n")).values()) <= 9


def test_rank_by_count_assigns_same_rank_to_ties(spark):
    ranked_df = rank_by_count(
        make_dataframe(spark, [(5,), (0,), (5,), (2,)], "free long"), "free", "rank"
    )
    assert rows(ranked_df) == [(0, 4), (2, 3), (5, 1), (5, 1)]


def test_number_list_is_sorted_across_chunks(spark):
    numbers = [10**12, 70_000, -1, 9, None, 10, 9]
    df = make_dataframe(
        spark, [(1, number) for number in numbers] + [(3, 1)], "key int, number long"
    )
    grouped_chunks = build_list_chunks(
        df, "key", "number", F.count("*").alias("rows")
    ).groupBy("key")
    assert rows(
        grouped_chunks.agg(concat_list_chunks(), F.sum("number_count"), F.sum("rows"))
    ) == [
        (1, "-1;9;10;70000;1000000000000", 5, 7),
        (3, "1", 1, 1),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "wanted"),
    [(0, 54, 0), (1, 54, 1), (50, 54, 27), (101, 54, 55), (9, 100, 9)],
)
def test_exact_sample_size_rounds_up(spark, size, percent, wanted):
    df = spark.range(size)
    assert (
        df.filter(sampling.exact_sample_predicate(df, "id", percent, seed=1)).count()
        == wanted
    )


def test_exact_sample_depends_only_on_seed(spark, monkeypatch):
    def sample_rows(df, seed):
        return rows(df.filter(sampling.exact_sample_predicate(df, "id", 54, seed)))

    df = spark.range(50_000)
    baseline = sample_rows(df, seed=1)
    monkeypatch.setattr(sampling, "FINAL_BUCKET_ROWS", 0)
    assert sample_rows(df.repartition(5), seed=1) == baseline != sample_rows(df, seed=2)
