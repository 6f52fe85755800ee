"""Group the spelling variants in a corpus under their canonical forms."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.frames import stage, text_or_empty
from roomledger.llm.letter_trie import find_similar_words
from roomledger.sources.files import Scratch

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def count_words(
    docs: DataFrame,
    *,
    letter: str = LATIN_LETTER,
    min_length: int = 6,
    min_count: int = 5,
) -> DataFrame:
    """Return each `word` with at least `min_length` code points and `min_count` occurrences, and its count `n`.

    A word is a maximal run of the character class `letter`, and only A-Z are lowercased. Texts are never truncated,
    and duplicate rows are all counted. Null and empty texts have no words. Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{letter}{{{max(min_length, 1)},}}+"), 0
    )
    word = F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    word_counts = (
        docs.select(F.explode(tokens).alias("run"))
        .groupBy(word)
        .agg(F.count("*").alias("n"))
    )
    return word_counts.filter(F.col("n") >= min_count)


def group_variants(
    word_counts: DataFrame, *, ratio: float = 5, shard_words: int = 50_000
) -> DataFrame:
    """Map each `word`, with count `n`, to the more frequent spelling it is likely a variant of.

    A word's neighbours are the words at Levenshtein distance 1 in code points, and `n_near` counts them. `form` is the
    most frequent neighbour, with ties broken by code point order, provided its count `form_n` is at least `ratio`
    times `n`; otherwise both are null. `root` is the end of the chain of forms, or the word itself if it has no form.

    Rows with a null or empty word, or without a positive count, are dropped, and counts for duplicate words are
    summed. Words may be of any length. Empty input gives empty output, and other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    valid_counts = word_counts.select(
        F.make_valid_utf8("word").alias("word"), "n"
    ).filter("word != '' and n > 0")
    with Scratch(word_counts.sparkSession) as scratch:
        vocabulary = stage(
            valid_counts.groupBy("word").agg(F.sum("n").cast("long").alias("n")),
            scratch,
        )
        most_frequent = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias(
            "best"
        )
        neighbour_stats = (
            find_similar_words(vocabulary, shard_words=shard_words)
            .groupBy("word")
            .agg(most_frequent, F.count("*"))
        )
        best_form = F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best"))
        with_forms = vocabulary.join(
            neighbour_stats.toDF("word", "best", "n_near"), "word", "left"
        ).select(
            "word",
            best_form.near.alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            best_form.near_n.alias("form_n"),
        )
        with_forms = stage(with_forms, scratch)
        with_roots = with_forms.join(
            _resolve_roots(with_forms.dropna(subset="form"), ratio, scratch),
            "word",
            "left",
        )
        return stage(
            with_roots.select(
                "word",
                "form",
                F.coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )


def _resolve_roots(variants: DataFrame, ratio: float, scratch: Scratch) -> DataFrame:
    """Resolve each variant's root by pointer jumping, where each self-join doubles the number of hops followed.

    Counts grow by a factor of at least `ratio` per hop, which bounds the chain depth.
    """
    min_count, max_count = variants.agg(F.min("n"), F.max("form_n")).first()
    max_depth = math.ceil(math.log(max_count / min_count, ratio)) if max_count else 1
    roots = variants.select("word", F.col("form").alias("root"))
    for _ in range((max_depth - 1).bit_length()):
        joined = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = stage(
            joined.select("word", F.coalesce("further", "root").alias("root")), scratch
        )
    return roots
