"""Learn human-readable quality rules from labelled data, using only built-in Spark functions.

Sequential covering (Cohen, 1995) grows a conjunction of thresholds on two thirds of the labelled rows, prunes it on
the remaining third, removes the rows it covers and repeats. Every step is an aggregation over all labelled rows, and
only a histogram is collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roomledger.llm.frames import (
    once,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from roomledger.sources.files import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
BINS_PER_DOUBLING = 16

# Maps each feature to its (numerator, denominator) columns.
FEATURES = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "non_letters_per_char": ("n_non_letters", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"

    def holds(self) -> Column:
        return (
            F.col(self.feature) > self.threshold
            if self.above
            else F.col(self.feature) <= self.threshold
        )


Rule = tuple[Condition, ...]


def _matches_rule(rule: Rule) -> Column:
    return F.coalesce(
        reduce(and_, (condition.holds() for condition in rule), F.lit(True)),
        F.lit(False),
    )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(_matches_rule(rule), " AND ".join(map(str, rule)))
    return case_expr


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the features in `FEATURES` and their underlying counts, without a shuffle.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters
    #*$%&|<>, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in
    any 8-gram that occurs more than once. Null or empty texts get all zeros, and long texts are never truncated.
    Rows are processed independently, so ids may be null or duplicated. Existing columns with these names are
    overwritten.
    """
    text = text_or_empty()

    def build_counts(words: Column, lines: Column, other_chars: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(other_chars, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _may_have_repeats(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(other_chars, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(other_chars, F.lit(r"[^\p{L}\p{M}\s]")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most characters are in none of the counted classes, so strip them before running the three regex counts.
    other_chars = F.regexp_replace(text, "[a-z ]++", "")
    counts = once(
        words,
        lambda words: once(
            lines,
            lambda lines: once(
                other_chars, lambda chars: build_counts(words, lines, chars)
            ),
        ),
    )
    # Passing the counts through a generator stops Spark from inlining their expression into downstream filters.
    temp_col = temp_column_name()
    counts_df = with_struct_fields(
        docs.withColumn(temp_col, F.explode_outer(F.array(counts))), F.col(temp_col)
    ).drop(temp_col)
    return counts_df.withColumns(
        {
            name: F.col(num) / F.greatest(denom, F.lit(1))
            for name, (num, denom) in FEATURES.items()
        }
    )


def learn_rules(
    labelled_df: DataFrame,
    features: Sequence[str] = tuple(FEATURES),
    *,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_support: int = 2,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the rows whose `quality` is 0.

    Learning stops at the first rule that covers fewer than `min_support` such rows, or falls below `min_precision` on
    either the pruning holdout or all rows. Rows with a null label or feature are dropped, duplicates are kept, and
    empty input produces no rules. Ties in information gain are broken by widest margin, then by feature order.
    """
    df = labelled_df.select(
        *(F.col(name).cast("double") for name in features),
        (F.col("quality") == 0).alias("bad"),
    )
    rules = []
    with Scratch(labelled_df.sparkSession) as scratch:
        df = scratch.write(
            df.dropna().withColumn(
                "held_back", F.pmod(F.xxhash64(*features), F.lit(3)) == 0
            )
        )
        while len(rules) < max_rules and (
            unpruned := _grow_rule(df.filter("not held_back"), features, max_conditions)
        ):
            rule, holdout_counts, total_counts = _prune_rule(
                df, unpruned, min_precision
            )
            low_precision = any(
                bad < min_precision * (bad + good)
                for bad, good in (holdout_counts, total_counts)
            )
            if low_precision or total_counts.bad < min_support:
                break
            rules.append(rule)
            df = df.filter(~_matches_rule(rule))
    return rules


def apply_rules(stats_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed` (under 20 words, or over 30% repeated), the first matching `rule`, and `kept`.

    Rows are processed independently. Existing columns with these names are overwritten; all others are preserved.
    """
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    rule = first_matching_rule(rules)
    return stats_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & rule.isNull(), "rule": rule}
    )


def _may_have_repeats(words: Column) -> Column:
    """Check for duplicate n-gram hashes. This has no false negatives and avoids building n-grams for most texts."""

    def double_window(hashes: Column, length: int) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return F.shiftleft(left, length).bitwiseXOR(right)

        return once(
            hashes,
            lambda arr: F.zip_with(
                arr, F.slice(arr, length + 1, F.size(arr)), combine_hashes
            ),
        )

    lengths = (2**step for step in range(REPEAT_WINDOW.bit_length() - 1))
    hashes = reduce(
        double_window, lengths, F.transform(words, lambda word: F.xxhash64(word))
    )
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1
    return F.when(
        n_ngrams > 1, F.size(F.array_distinct(F.slice(hashes, 1, n_ngrams))) < n_ngrams
    )


def _count_repeated_words(words: Column) -> Column:
    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, i - 1).words) | (
                ngram.words == F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def ngram_at(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1), ngram_at)
    )
    return once(once(sorted_ngrams, find_repeat_starts), count_covered_words)


def _count_labels(predicate: Column) -> Column:
    return F.struct(
        F.count_if(predicate & F.col("bad")).alias("bad"),
        F.count_if(predicate & ~F.col("bad")).alias("good"),
    )


def _grow_rule(df: DataFrame, features: Sequence[str], max_conditions: int) -> Rule:
    """Greedily add up to `max_conditions` conditions by information gain, until the rule covers no good rows."""
    rule, value = (), F.col("value")
    # Bins have equal width on a log scale, so their number doesn't grow with the row count.
    bin_keys = (
        "feature",
        F.signum(value),
        F.floor(F.log2(F.abs(value)) * BINS_PER_DOUBLING),
    )
    aggs = (
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        _count_labels(F.lit(True)).alias("tally"),
    )
    while len(rule) < max_conditions:
        values_df = df.filter(_matches_rule(rule)).select(
            "bad", F.posexplode(F.array(*features)).alias("feature", "value")
        )
        condition, n_good = _find_best_condition(
            values_df.groupBy(*bin_keys).agg(*aggs).collect(), features
        )
        rule += (condition,) if condition else ()
        if not n_good:
            break
    return rule


def _find_best_condition(
    histogram: list[Row], features: Sequence[str]
) -> tuple[Condition | None, int]:
    """Return the highest-gain split between bins and how many good rows it covers, or (None, 0) if no gain is positive."""
    best, best_score = (None, 0), (0.0, math.inf)
    for feature, bins in groupby(
        sorted(histogram, key=lambda row: (row.feature, row.low)),
        lambda row: row.feature,
    ):
        bins = list(bins)
        total_bad, total_good = (
            sum(counts) for counts in zip(*(row.tally for row in bins))
        )
        left_bad = left_good = 0
        for lower, upper in pairwise(bins):
            left_bad = left_bad + lower.tally.bad
            left_good = left_good + lower.tally.good
            margin = (upper.low - lower.high) / (bins[-1].high - bins[0].low)
            for above, bad, good in (
                (False, left_bad, left_good),
                (True, total_bad - left_bad, total_good - left_good),
            ):
                gain = bad and bad * math.log2(
                    bad * (total_bad + total_good) / (total_bad * (bad + good))
                )
                if (gain, margin) > best_score:
                    best = (
                        Condition(
                            features[feature],
                            above,
                            _round_between(lower.high, upper.low),
                        ),
                        good,
                    )
                    best_score = gain, margin
    return best


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    df: DataFrame, unpruned: Rule, min_precision: float
) -> tuple[Rule, Row, Row]:
    """Return the best subset of conditions, with its label counts on the holdout and on all rows.

    The best subset covers the most bad rows in excess of what `min_precision` requires. Ties go to the shortest rule.
    """
    rules = [
        rule
        for size in range(1, len(unpruned) + 1)
        for rule in combinations(unpruned, size)
    ]
    aggs = (
        F.array(
            _count_labels(_matches_rule(rule) & F.col("held_back")),
            _count_labels(_matches_rule(rule)),
        )
        for rule in rules
    )
    candidates = [(rule, *counts) for rule, counts in zip(rules, df.agg(*aggs).first())]
    return max(
        candidates,
        key=lambda candidate: [
            bad - min_precision * (bad + good) for bad, good in candidate[1:]
        ],
    )
