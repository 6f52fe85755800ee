import random
from collections import Counter
from itertools import permutations

import pytest

from roomledger.llm.letter_trie import find_similar_words
from roomledger.llm.spelling import count_words, group_variants
from tests.llm.corpus import documents


def reference_variant_groups(counts, ratio=5):
    """Return the expected (word, form, root, n, n_near, form_n) rows, computed by brute force."""
    alphabet = {letter for word in counts for letter in word}

    def find_neighbors(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + letter + tail[n_deleted:]
            for head, tail in splits
            for letter in ["", *alphabet]
            for n_deleted in (0, 1)
        }
        return sorted(
            (other for other in edits - {word} if other in counts),
            key=lambda other: (-counts[other], other),
        )

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    neighbors = {word: find_neighbors(word) for word in counts}
    forms = {
        word: candidates[0]
        for word, candidates in neighbors.items()
        if candidates and counts[candidates[0]] >= ratio * counts[word]
    }
    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def make_vocabulary_df(spark, rows):
    words_df = spark.createDataFrame(list(rows), "word string, n long").coalesce(3)
    return words_df.selectExpr("*", "1 as form", "1 as turn")


def run_group_variants(spark, rows, **options):
    return sorted(
        map(tuple, group_variants(make_vocabulary_df(spark, rows), **options).collect())
    )


@pytest.mark.parametrize("shard_words", [40, 10**6])
def test_dense_vocabulary_groups_match_brute_force(spark, shard_words):
    rng = random.Random(0)
    # "a" and "p" share a letter group, and a group's count wraps around to 0 at 16.
    words = {"".join(rng.choices("apbé😀", k=rng.randint(1, 6))) for _ in range(4000)}
    words |= {
        "a" * length + suffix
        for length in range(13, 35)
        for suffix in ("", "p", "b", "bp")
    }
    counts = {word: rng.choice([1, 1, 5, 24, 25, 125, 700]) for word in sorted(words)}
    assert run_group_variants(
        spark, counts.items(), shard_words=shard_words
    ) == reference_variant_groups(counts)


def test_forms_ties_and_roots_match_hand_computed_values(spark):
    counts = {
        "colour": 500,
        "color": 100,
        "colr": 20,
        "clr": 5,
        "dolor": 100,
        "olor": 1,
        "cloour": 1,
    }
    assert run_group_variants(spark, counts.items()) == [
        ("cloour", None, "cloour", 1, 0, None),
        ("clr", None, "clr", 5, 1, None),
        ("color", "colour", "colour", 100, 4, 500),
        ("colour", None, "colour", 500, 1, None),
        ("colr", "color", "colour", 20, 2, 100),
        ("dolor", None, "dolor", 100, 2, None),
        ("olor", "color", "colour", 1, 2, 100),
    ]


def test_long_variant_chain_resolves_to_single_root(spark):
    actual = run_group_variants(
        spark, [("x" * length, 2**length) for length in range(1, 41)], ratio=2
    )
    assert {root for _, _, root, *_ in actual} == {"x" * 40}


def test_skewed_trie_leaf_is_split_without_losing_pairs(spark):
    anagrams = ["".join(letters) for letters in permutations("abcdefgh")]
    words_df = make_vocabulary_df(
        spark, [(word, 1) for word in [*anagrams, "abcdefg", "abcdefgw"]]
    )
    insertions = {"abcdefg"[:i] + "h" + "abcdefg"[i:] for i in range(8)} | {"abcdefgw"}
    pairs = {("abcdefg", word) for word in insertions} | {("abcdefgh", "abcdefgw")}
    actual = Counter(
        (row.word, row.near)
        for row in find_similar_words(words_df, shard_words=8000).collect()
    )
    assert actual == Counter(pairs | {pair[::-1] for pair in pairs})


def test_edge_case_words_empty_input_and_invalid_ratio(spark):
    long_word = "kari" * 100_000
    rows = [
        (None, 9),
        ("", 9),
        ("lost", None),
        ("lost", 0),
        (long_word, 2),
        (long_word, 3),
        (long_word[1:], 1),
    ]
    assert run_group_variants(spark, rows) == [
        (long_word[1:], long_word, long_word, 1, 1, 5),
        (long_word, None, long_word, 5, 1, None),
    ]
    assert run_group_variants(spark, []) == []
    with pytest.raises(ValueError, match="ratio"):
        run_group_variants(spark, rows, ratio=1)


def test_counts_words_across_full_texts(spark):
    rows = [
        (1, "Détail DÉTAIL, détail7détail"),
        (None, "short " * 200_000 + "détail"),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows + [(4, "dÉtailжdétails")] * 2)
    assert dict(count_words(docs_df, min_count=3).collect()) == {
        "détail": 4,
        "dÉtail": 3,
    }
    assert dict(
        count_words(docs_df, letter=r"\p{L}", min_length=7, min_count=1).collect()
    ) == {"dÉtailжdétails": 2}
    assert count_words(documents(spark, [])).collect() == []
