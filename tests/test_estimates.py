"""Tests that the approximate count and random sampling queries stay within their error bounds."""

from collections import Counter, defaultdict
from math import sqrt

import pytest
from pyspark.sql import functions as F

from roomledger.quality.repairs import inventory_relabel_sample
from roomledger.reports.guests import unique_visitor_estimate
from tests.support import read_database, records, rows


@pytest.mark.parametrize("database", ["sample", "odd", "empty"])
def test_visitor_estimates_match_exact_counts_within_tolerance(
    spark, request, database
):
    source = request.getfixturevalue(database)
    rental_counts = Counter({(None, None): 0})
    distinct_guests = defaultdict(set)
    for rental in read_database(source)["rentals"]:
        for branch in (rental["branch_number"], None):
            for year in (rental["start_time"].year, None):
                rental_counts[branch, year] += 1
                distinct_guests[branch, year] |= {
                    rental["guest_num"],
                    rental["guest2_num"],
                } - {None}
    estimates = rows(unique_visitor_estimate(spark, source))
    assert len(estimates) == len(rental_counts)
    for branch, year, rental_count, visitors in estimates:
        exact_count = len(distinct_guests[branch, year])
        assert rental_count == rental_counts[branch, year]
        assert abs(visitors - exact_count) <= max(0.05 * exact_count, 3)


def test_visitor_estimates_stay_within_tolerance_at_high_cardinality(spark):
    rentals_df = spark.range(600_000).select(
        (F.col("id") % 3).alias("branch_number"),
        F.lit("2019-01-01").cast("timestamp_ntz").alias("start_time"),
        (F.col("id") % 100_000).alias("guest_num"),
        F.lit(None).cast("long").alias("guest2_num"),
    )
    estimates = rows(
        unique_visitor_estimate(spark, {"rentals": rentals_df}), "visitors"
    )
    assert [visitors for (visitors,) in estimates] == pytest.approx(
        [100_000] * 8, rel=0.05
    )


@pytest.mark.parametrize("database", ["sample", "odd"])
def test_relabel_sample_has_exact_size_and_is_uniform(spark, request, database):
    source = request.getfixturevalue(database)
    entries = {
        entry["entry_number"]: entry
        for entry in read_database(source)["inventory_entries"]
    }
    relabelled = records(inventory_relabel_sample(spark, source))
    flags_by_group = defaultdict(list)
    assert sorted(row["entry_number"] for row in relabelled) == sorted(entries)
    assert sum(row["chosen"] for row in relabelled) == -(-54 * len(entries) // 100)
    for row in relabelled:
        entry = entries[row["entry_number"]]
        assert row["old_type"] == entry["entry_type"]
        assert row["new_type"] == ("W" if row["chosen"] else row["old_type"])
        for group in (entry["entry_type"], entry["entry_time"].year):
            flags_by_group[group].append(row["chosen"])
    for sampled_flags in flags_by_group.values():
        assert abs(sum(sampled_flags) / len(sampled_flags) - 0.54) <= 2.5 / sqrt(
            len(sampled_flags)
        )
