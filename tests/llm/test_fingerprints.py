import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roomledger.llm.fingerprints import (
    SamplingConfig,
    add_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpus import documents, get_executed_plan, generate_text, split_words


def generalised_jaccard(left, right, weight_fn=np.log1p):
    term_counts = [Counter(split_words(text.lower())) for text in (left, right)]
    weights = np.array(
        [
            [weight_fn(counts[term]) for counts in term_counts]
            for term in term_counts[0] | term_counts[1]
        ]
        or [[1, 1]]
    )
    return weights.min(1).sum() / weights.max(1).sum()


@pytest.mark.parametrize("weigh", [np.log1p, np.float64, lambda counts: counts / 1000])
def test_collision_rate_matches_generalised_jaccard_similarity(weigh):
    rng = random.Random(0)
    config = SamplingConfig(samples=4000, weigh=weigh)
    text = generate_text(rng, 150)
    pairs = [
        ("a", "a a a"),
        ("a " * 90 + "b", "a " + "b " * 90),
        ("a b", "c d"),
        ("a b b", "B A b"),
    ]
    pairs += [
        (text, f"{text[:prefix_len]} {generate_text(rng, 40)}")
        for prefix_len in (0, 400, 1000)
    ] + [(text, f"{text} {text}")]
    fingerprints = config.fingerprints(
        pa.array([text for pair in pairs for text in pair])
    )
    expected = np.array([generalised_jaccard(*pair, weigh) for pair in pairs])
    errors = np.abs((fingerprints[0::2] == fingerprints[1::2]).mean(1) - expected)
    assert (errors <= 4 * np.sqrt(expected * (1 - expected) / config.samples)).all()


def test_fingerprint_similarity_is_unbiased(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 200)) for _ in range(300)]
    rows = [
        (doc_id, text, text[: rng.randrange(len(text))] + generate_text(rng, 9))
        for doc_id, text in enumerate(texts)
    ]
    docs = add_fingerprints(
        documents(spark, rows, "other string"),
        SamplingConfig(256),
        columns={"text": "a", "other": "b"},
    )
    actual = docs.select("text", "other", fingerprint_similarity("a", "b")).collect()
    errors = np.array(
        [
            estimate - generalised_jaccard(text, other)
            for text, other, estimate in actual
        ]
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.5 / 16
    assert get_executed_plan(docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(docs)


def test_fingerprint_depends_only_on_text_and_seed(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 300) for _ in range(200)]
    actual = add_fingerprints(documents(spark, enumerate(texts))).collect()
    assert all(
        row.fingerprint
        == SamplingConfig().fingerprints(pa.array([row.text]))[0].tolist()
        for row in actual[::20]
    )
    assert not set(actual[0].fingerprint) & set(
        SamplingConfig(seed=1).fingerprints(pa.array([actual[0].text]))[0]
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 600_000)
    rows = [(1, None), (2, ""), (3, " \n"), (None, "kari"), (None, "kari")]
    docs = documents(
        spark,
        [
            *rows,
            (4, long_text),
            (5, f"{long_text} {generate_text(rng, 100_000, 'east')}"),
        ],
    )
    result = add_fingerprints(docs)
    null, empty, blank, original, duplicate, shorter, longer = (
        row.fingerprint for row in result.collect()
    )
    assert (
        null == empty == blank == [0] * 64
        and original == duplicate
        and 0 not in original
    )
    assert 0.4 < np.mean(np.equal(shorter, longer)) < 0.85
    assert (
        result.columns == docs.columns
        and add_fingerprints(documents(spark, [])).collect() == []
    )
