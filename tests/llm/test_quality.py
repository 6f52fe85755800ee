import math
import random
import re
from collections import Counter

from roomledger.llm.quality import (
    Condition,
    apply_rules,
    first_matching_rule,
    learn_rules,
    add_text_statistics,
)
from tests.llm.corpus import documents, get_executed_plan, generate_text, split_words

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "\n \n \n",
        "a " * 8,
        "a " * 9,
        "😀# <\n😀# <\r\n😀# <",
        generate_text(rng, 60_000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "|\x0b"], [9, 9, 2, 1], k=size))
        for size in range(120)
    ]
    rows = [(rng.choice([1, 2, None]), text) for text in [*texts, texts[4]]]
    stats_df = add_text_statistics(documents(spark, rows))
    actual = (
        stats_df.where("n_repeat_words >= 0").select("doc_id", *COUNT_COLUMNS).collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(stats_df))


def test_character_classes_are_counted_in_any_script(spark):
    texts = ["Ab É ж Ж 12, #\n\t漢 e\u0301 😀", "plain words", None]
    stats_df = add_text_statistics(documents(spark, enumerate(texts))).orderBy("doc_id")
    counts = stats_df.select(
        "n_words", "n_capitals", "n_non_letters", "n_symbols"
    ).collect()
    assert list(map(tuple, counts)) == [(9, 3, 5, 1), (2, 0, 0, 0), (0, 0, 0, 0)]


def test_base_thresholds_and_rule_precedence(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        "a " * 9 + make_distinct_words(21),
        "a " * 9 + make_distinct_words(20),
        make_distinct_words(20) + " #",
        None,
    ]
    rules = [
        (Condition("symbols_per_char", True, 0.01),),
        (Condition("symbols_per_char", True, 0.0),),
    ]
    actual = (
        apply_rules(add_text_statistics(documents(spark, enumerate(texts))), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in actual] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert [row.kept for row in actual] == [False, True, True, False, False, False]
    assert actual[4].rule == "symbols_per_char > 0.01"


def test_recovers_known_rules_despite_label_noise(spark):
    rng = random.Random(1)

    def generate_rows(count, noise_rate):
        for _ in range(count):
            x, y, z = (rng.uniform(-1, 1) for _ in range(3))
            yield x, y, z, int(
                (x > 0.3 and y <= -0.2 or z > 0.8) == (rng.random() < noise_rate)
            )

    schema = "x double, y double, z double, quality int"
    labelled_df = spark.createDataFrame(
        [*generate_rows(3000, 0.02), (0.0, 0.0, 0.0, None), (None, 0.0, 0.0, 0)], schema
    )
    rules = learn_rules(labelled_df, ["x", "y", "z"])
    assert {"x", "y"} in [
        {condition.feature for condition in rule} for rule in rules
    ] and len(rules) <= 4
    held_out_df = spark.createDataFrame(
        list(generate_rows(2000, 0)), schema
    ).withColumn("rule", first_matching_rule(rules))
    assert held_out_df.where("(rule is null) = (quality = 1)").count() >= 0.98 * 2000


def test_first_condition_maximizes_foil_gain(spark):
    rng, features = random.Random(2), ["x", "y"]
    points = [(float(rng.randint(1, 9)), float(rng.randint(1, 9))) for _ in range(600)]
    rows = [(x, y, int(rng.random() > (x + 2 * (9 - y)) / 20)) for x, y in points]
    labelled_df = spark.createDataFrame(rows, "x double, y double, quality int")
    grow_set = labelled_df.where("pmod(xxhash64(x, y), 3) != 0").collect()

    def foil_gain(condition):
        covered = [
            row.quality
            for row in grow_set
            if (row[condition.feature] > condition.threshold) == condition.above
        ]
        covered_bad = covered.count(0)
        total_bad = sum(row.quality == 0 for row in grow_set)
        return covered_bad and covered_bad * math.log2(
            covered_bad / len(covered) * len(grow_set) / total_bad
        )

    candidates = [
        Condition(name, above, value + 0.5)
        for name in features
        for above in (False, True)
        for value in range(1, 9)
    ]
    rules = learn_rules(
        labelled_df, features, max_rules=1, max_conditions=1, min_precision=0.5
    )
    assert rules == [(max(candidates, key=foil_gain),)]


def test_learns_no_rules_from_empty_or_uninformative_data(spark):
    for rows in ([], [(0.1, 1), (0.2, 1)], [(0.5, 0), (0.5, 1)] * 5):
        assert (
            learn_rules(spark.createDataFrame(rows, "x double, quality int"), ["x"])
            == []
        )
    assert apply_rules(add_text_statistics(documents(spark, [])), []).collect() == []
