import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from roomledger.llm.components import connected_components
from roomledger.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_fingerprint_links,
    find_near_duplicate_groups,
)
from roomledger.sources.files import Scratch
from tests.llm.corpus import documents, get_executed_plan, generate_text, split_words


@pytest.fixture(params=["plain", "salted"])
def either_plan(request):
    if request.param == "salted":
        request.getfixturevalue("as_if_large")


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_of(nodes, links):
    group_by_node = {node: {node} for node in nodes}
    for a, b in links:
        if group_by_node[a] is not group_by_node[b]:
            group_by_node |= dict.fromkeys(
                merged := group_by_node[a] | group_by_node[b], merged
            )
    return group_by_node


def brute_force_links(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_every_difference_within_hamming_radius(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


def test_tiled_buckets_give_same_components_as_brute_force(spark):
    rng, fingerprints = random.Random(0), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        bit_flips = (
            rng.sample([63, *range(17)], rng.randrange(12)) for _ in range(150)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    with Scratch(spark) as scratch:
        links = find_fingerprint_links(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"), 4, 3, scratch
        ).collect()
    assert groups_of(fingerprints, links) == groups_of(
        fingerprints, brute_force_links(fingerprints)
    )


@pytest.mark.usefixtures("either_plan")
def test_connected_components_of_chain_star_and_cycle(spark):
    links = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(2, 3000)]
        + [(900, 901), (901, 900), (900, 900)]
    )
    with Scratch(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(links, "a long, b long"), scratch
        ).collect()
    assert sorted(Counter(row.component for row in actual).values()) == [2, 201, 2999]
    component_by_node = dict(actual)
    assert all(component_by_node[a] == component_by_node[b] for a, b in links)


@pytest.mark.usefixtures("either_plan")
def test_groups_match_reference_and_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "a b c",
        "a\tb c d",
        "a b c d e",
        "a " * 50,
    ]
    texts.append(generate_text(rng, 150_000))
    for _ in range(6):
        words = generate_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = "changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 9])
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows += [
        (None, "one"),
        (None, "nameless"),
        (None, "unnamed"),
        (1000, "twice"),
        (1000, "twice"),
        (1000, "other"),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    groups = groups_of(
        fingerprints.values(), brute_force_links(set(fingerprints.values()))
    )

    def min_id_in_group(text):
        ids = (
            doc_id
            for doc_id, other in rows
            if doc_id is not None and fingerprints[other] in groups[fingerprints[text]]
        )
        return min(ids, default=None)

    docs_df = documents(spark, rows)
    actual = [
        (doc_id, fingerprint % 2**64, min_id)
        for doc_id, fingerprint, min_id in find_near_duplicate_groups(docs_df).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, fingerprints[text], min_id_in_group(text)) for doc_id, text in rows
    )
    assert max(map(len, groups.values())) > 3

    deduped_rows = drop_near_duplicates(docs_df).collect()
    assert set(deduped_rows) <= set(docs_df.collect()) and all(
        row.doc_id == min_id_in_group(row.text) for row in deduped_rows
    )
    assert sorted(
        min(groups[fingerprints[row.text]]) for row in deduped_rows
    ) == sorted(set(map(min, groups.values())))


@pytest.mark.usefixtures("as_if_large")
def test_texts_are_shuffled_once_without_duplicate_rows(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [(3, "same text"), (1, "Same text"), (2, "another one")])
    )
    plan = get_executed_plan(deduped_df)
    # One exchange for each side of the join.
    assert plan.count("Exchange") == 2 and "Aggregate" not in plan
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
