import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomledger.llm.queries import importance_draw
from roomledger.llm.resampling import (
    FeatureHasher,
    sample_by_weight,
    top_n_condition,
    fit_importance,
    filter_sampled,
    add_importance_weights,
)
from tests.llm.corpus import documents, get_executed_plan, generate_text

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_sample(docs, target, hasher=FeatureHasher(), percent=10, min_words=20):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        words = tokenize(text)
        sizes = range(1, hasher.longest_run + 1)
        ngrams = (
            " ".join(words[i : i + size])
            for size in sizes
            for i in range(len(words) - size + 1)
        )
        return [crc32(ngram.encode()) % hasher.buckets for ngram in ngrams]

    def gumbel_noise(doc_id):
        digest = sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )

    doc_buckets = [hash_ngrams(text) for _, text in docs]
    source_counts, target_counts = (
        Counter(b for buckets in corpus for b in buckets)
        for corpus in (doc_buckets, map(hash_ngrams, target))
    )
    totals = (
        source_counts.total() + hasher.buckets,
        target_counts.total() + hasher.buckets,
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }
    weights = [sum(map(log_ratios.get, buckets)) for buckets in doc_buckets]
    rows = [
        [doc_id, len(b), w, w + gumbel_noise(doc_id), None]
        for (doc_id, _), b, w in zip(docs, doc_buckets, weights)
    ]
    eligible = [
        row for row, (_, text) in zip(rows, docs) if len(tokenize(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def run_resampling(spark, rows, target, hasher=FeatureHasher(), **options):
    docs = documents(spark, rows)
    importance = fit_importance(docs, documents(spark, enumerate(target)), hasher)
    return sample_by_weight(add_importance_weights(docs, importance), **options)


@pytest.mark.parametrize(
    ("features", "percent"),
    [(FeatureHasher(), 35), (FeatureHasher(longest_run=3, buckets=97), 100)],
)
def test_sampling_matches_full_sort_on_edge_case_rows(spark, features, percent):
    rng = random.Random(0)
    rows = [
        (
            7 * n - 300,
            generate_text(rng, rng.randint(1, 60), rng.choice(["north", "south"])),
        )
        for n in range(120)
    ]
    rows += [
        (900, None),
        (901, ""),
        (902, "?!"),
        (903, "ÉCOLE École_x2\0İ 😀 a " * 9),
        (904, generate_text(rng, 90_000)),
    ]
    rows += [(None, generate_text(rng, 30, "south"))] * 2 + rows[:30]
    target = [generate_text(rng, 300, "south"), None, ""]
    actual = (
        run_resampling(spark, rows, target, features, percent=percent)
        .select(COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == reference_sample(
        rows, target, features, percent
    )


def test_sampling_matches_full_sort_on_realistic_corpus(spark, sample):
    docs = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
    result = importance_draw(spark, sample)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    target = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    assert Counter(map(tuple, result.collect())) == reference_sample(docs, target)


@pytest.mark.parametrize("count", [0, 1, 333, 500, 1000])
def test_top_n_condition_breaks_ties_exactly_across_int64_range(spark, count):
    sort_keys = [(F.col("id") % 3 - 1) * (2**63 - 1), F.col("id") % 7, F.col("id")]
    df = spark.range(1000, numPartitions=2)
    expected = sorted(range(1000), key=lambda n: (n % 3, n % 7, n))[:count]
    assert {
        row.id for row in df.filter(top_n_condition(df, sort_keys, count)).collect()
    } == set(expected)


def test_ranks_are_consecutive_across_partitions_and_duplicates(spark, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    duplicates_df = spark.range(3000).selectExpr(
        "id % 3 as doc_id", "20 as n_words", "20 as n_features", "0 as weight"
    )
    ranked = (
        sample_by_weight(duplicates_df, percent=50).dropna().orderBy("rank").collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 1501))
    assert sorted(Counter(row.doc_id for row in ranked).values()) == [500, 1000]
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )


def test_sample_follows_target_distribution_and_preserves_columns(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 40, "east" if doc_id % 5 == 0 else "north"))
        for doc_id in range(100)
    ]
    docs = documents(spark, rows)
    target = [generate_text(rng, 5000, "east")]
    sampled_df = filter_sampled(docs, run_resampling(spark, rows, target, percent=20))
    assert sampled_df.columns == docs.columns and {
        row.doc_id for row in sampled_df.collect()
    } == set(range(0, 100, 5))
    assert "Exchange" not in get_executed_plan(
        add_importance_weights(docs, fit_importance(docs, docs))
    )


def test_empty_tables(spark):
    assert run_resampling(spark, [], ["word"]).collect() == []
    rows = [(1, "word " * 20), (2, None)]
    actual = run_resampling(spark, rows, [], percent=100).select(COLUMNS).collect()
    assert Counter(map(tuple, actual)) == reference_sample(rows, [], percent=100)
