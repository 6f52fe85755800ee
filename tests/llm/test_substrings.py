import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomledger.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpus import documents, generate_text, split_words


def reference_remove_passages(rows, window):
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(words[start : start + window])] < doc_id
            ):
                removed.update(range(start, start + window))
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def assert_matches_reference(spark, rows, window=13, period=7):
    actual = remove_repeated_passages(
        documents(spark, rows), window=window, period=period
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_remove_passages(rows, window)
    )
    return actual


@pytest.mark.parametrize(("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5)])
def test_difference_cover_has_common_shift_for_any_two_positions(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for a in range(period):
        for b in range(period):
            assert any(
                (a + shift) % period in cover and (b + shift) % period in cover
                for shift in range(period)
            )


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(spark):
    rows = []
    for length in (12, 13):
        for a in range(7):
            for b in range(7):
                passage = " ".join(f"w{length}-{a}-{b}-{i}" for i in range(length))
                rows += [
                    (len(rows), "x " * a + passage),
                    (len(rows) + 1, "y\t" * b + passage + "\nend"),
                ]
    random.Random(0).shuffle(rows)
    assert (
        sum(row.n_removed for row in assert_matches_reference(spark, rows)) == 49 * 13
    )


@pytest.mark.parametrize(("window", "period"), [(13, 7), (9, 3), (13, 13)])
def test_two_word_vocabulary_with_many_random_repeats(spark, window, period):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-50, 50), " ".join(rng.choices("ab", k=rng.randrange(70))))
        for _ in range(60)
    ]
    assert_matches_reference(spark, rows, window, period)


def test_edge_case_rows_and_passage_shared_by_most_documents(spark):
    rng = random.Random(1)
    shared_passage = generate_text(rng, 20)
    long_text = generate_text(rng, 150_000, "south")
    rows = [
        (
            doc_id,
            f"{generate_text(rng, doc_id % 9)} {shared_passage} {generate_text(rng, 3)}",
        )
        for doc_id in range(300, 100, -1)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \x0b\r\n"),
        (None, shared_passage),
        (None, None),
        (4, long_text),
        (5, long_text[1000:]),
    ]
    rows += [(6, "a b " * 40)] * 2 + [
        (7, "a b " * 13),
        (7, "a b " * 13),
        (900, shared_passage),
        (900, "other"),
    ]
    assert_matches_reference(spark, rows)


def test_empty_input(spark):
    assert assert_matches_reference(spark, []) == []


def test_positions_are_tracked_per_row_for_duplicate_ids(spark):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 40)
    unique_text = generate_text(rng, 40, "south")
    actual = assert_matches_reference(
        spark, [(1, duplicate_text), (2, duplicate_text), (2, unique_text)]
    )
    assert sorted(row.n_removed for row in actual) == [0, 0, 40]


def test_first_document_keeps_its_own_repeated_passage(spark):
    passage = generate_text(random.Random(3), 15)
    actual = assert_matches_reference(
        spark, [(1, f"{passage} then {passage}"), (2, f"again {passage}")]
    )
    assert {row.doc_id: row.n_removed for row in actual} == {1: 0, 2: 15}


def test_ignores_input_columns_that_collide_with_internal_names(spark):
    rows = [(doc_id, generate_text(random.Random(4), 20)) for doc_id in (1, 2)]
    colliding_columns = dict.fromkeys(
        ["lone_anchors", "own_windows", "digest", "start", "count", "n_words"],
        F.lit("x"),
    )
    actual = remove_repeated_passages(
        documents(spark, rows).withColumns(colliding_columns)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_remove_passages(rows, 13))


def test_plan_shuffles_texts_once_and_has_no_window_operator(
    spark, sample, as_if_large
):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    deduped_df = remove_repeated_passages(docs_df)
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        reference_remove_passages(docs_df.collect(), 13)
    )
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert "Window" not in plan
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text#", plan)) == 1
    # One scan feeds the reused shuffle, and the other reads the rows with a null doc_id.
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#", plan)) == 2
    # One shuffle each for the texts, the lone anchors, the windows and the documents that own them.
    assert plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange") == 4
