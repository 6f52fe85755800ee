import random
import re
from collections import Counter

import pytest

from roomledger.llm import contamination
from roomledger.llm.contamination import (
    MatchConfig,
    drop_contaminated,
    count_leaks_by_item,
    mark_leaks,
)
from tests.llm.corpus import documents, get_executed_plan, generate_text
from tests.support import rows_scanned


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def edit_distance(passage, text, anywhere):
    """Return the Levenshtein distance from the passage to the text, or to its closest substring if `anywhere`."""
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != passage_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(rng, text, num_edits, alphabet):
    """Return a synthetic corrupted copy of the text, with random deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet), rng.choice(alphabet) + text[pos]])
            + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize(("letters", "block_chars"), [("ab", 10**6), ("abcdé😀", 100)])
def test_filter_finds_same_matches_as_full_alignment(
    spark, monkeypatch, letters, block_chars
):
    monkeypatch.setattr(contamination, "HITS_AT_ONCE", 500)
    rng = random.Random(0)
    config = MatchConfig(passage_chars=40, error_rate=0.2, q=4, min_chars=20)

    def random_text(min_len, max_len):
        return "".join(rng.choices(letters, k=rng.randint(min_len, max_len)))

    items = [random_text(20, 40) for _ in range(8)]
    copies = (
        apply_random_edits(rng, rng.choice(items), rng.randrange(14), letters)
        for _ in range(150)
    )
    texts = [
        random_text(0, rng.choice([0, 30])) + copy + random_text(0, rng.choice([0, 30]))
        for copy in copies
    ]
    docs = documents(spark, enumerate(texts))
    actual = mark_leaks(
        docs, benchmark(spark, enumerate(items)), config, block_chars=block_chars
    ).collect()
    assert 50 < sum(bool(row.leaks) for row in actual) < len(actual) == 150
    for row in actual:
        distances = [
            (item_id, edit_distance(item, row.text, anywhere=True))
            for item_id, item in enumerate(items)
        ]
        expected = [
            (item_id, edits)
            for item_id, edits in distances
            if edits <= len(items[item_id]) // 5
        ]
        assert [(leak.item_id, leak.edits) for leak in row.leaks] == expected
        for leak in row.leaks:
            assert (
                edit_distance(
                    items[leak.item_id], row.text[leak.start : leak.end], anywhere=False
                )
                == leak.edits
            )


def test_drops_partial_edited_and_reformatted_copies_and_keeps_clean_documents(spark):
    rng = random.Random(1)
    # "kari" is itself a benchmark item, so remove chance occurrences from the generated text.
    item, long_text = (
        re.sub(r"\bkari\b", "rika", generate_text(rng, n_words))
        for n_words in (60, 200_000)
    )
    items = benchmark(
        spark,
        [
            (7, item),
            (7, item),
            (8, None),
            (9, "kari"),
            (10, "-" * 50),
            (None, "z" * 30),
        ],
    )
    contaminated = [
        f"{long_text} {item}",
        item[100:260],
        apply_random_edits(rng, item, 15, "xyz"),
    ]
    contaminated += [
        item.upper().replace(" ", ",\n "),
        "z" * 999,
        item[:70],
        item[70:140],
        "kari",
    ]
    clean = [None, "", long_text, item[:50], item[70:120], "karika", "-" * 50]
    docs = documents(
        spark, [(rng.choice([1, None]), text) for text in contaminated + clean + clean]
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and Counter(
        row.text for row in clean_df.collect()
    ) == Counter(clean * 2)
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )
    passages = [
        leak.passage
        for leak in mark_leaks(documents(spark, [(1, item)]), items).first().leaks
    ]
    assert passages == list(range(len(passages))) and len(passages) > 3


def test_detects_quotes_at_any_item_offset(spark):
    rng = random.Random(3)
    item = generate_text(rng, 40)
    filler = generate_text(rng, 20, "south")
    words = ["".join(rng.choices("abcdefgh", k=2)) for _ in range(40)]
    quotes = [
        (1, item[i : i + size])
        for size in (64, 100)
        for i in range(len(item) - size + 1)
    ]
    quotes += [(2, " ".join(words[i : i + 13])) for i in range(28)]
    quotes += [(None, " ".join(words[i : i + 12])) for i in range(29)]
    docs = documents(
        spark, [(item_id, f"{filler} {quote} {filler}") for item_id, quote in quotes]
    )
    actual = mark_leaks(
        docs, benchmark(spark, [(1, item), (2, " ".join(words))])
    ).collect()
    assert len(actual) == len(quotes)
    assert all(
        {leak.item_id for leak in row.leaks} == {row.doc_id} - {None} for row in actual
    )


@pytest.mark.parametrize("letters", ["ab", "abcdé😀"])
def test_edited_excerpts_match_brute_force_substring_alignment(spark, letters):
    rng = random.Random(4)
    config = MatchConfig(passage_chars=24, error_rate=0.125, q=4, min_chars=20)

    def random_text(size):
        return "".join(rng.choices(letters, k=size))

    def iter_match_distances(item, text):
        for start in range(len(item) - 23):
            row = [0] * (len(text) + 1)
            for size, item_char in enumerate(item[start:], 1):
                prev_row, row = row, [size]
                for i, text_char in enumerate(text):
                    row.append(
                        min(
                            prev_row[i] + (text_char != item_char),
                            prev_row[i + 1] + 1,
                            row[i] + 1,
                        )
                    )
                if size >= 24 and min(row) <= size // 8:
                    yield min(row)

    items = [random_text(70), random_text(55)]
    excerpts = (
        rng.choice(items)[rng.randrange(35) :][: rng.randint(18, 60)] for _ in range(80)
    )
    texts = [
        random_text(rng.randrange(6))
        + apply_random_edits(rng, excerpt, rng.randrange(10), letters)
        for excerpt in excerpts
    ]
    actual = mark_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items)), config
    ).collect()
    assert 20 < sum(bool(row.leaks) for row in actual) < len(actual)
    for row in actual:
        for item_id, item in enumerate(items):
            min_edits = min(
                (leak.edits for leak in row.leaks if leak.item_id == item_id),
                default=None,
            )
            assert min_edits == min(iter_match_distances(item, row.text), default=None)


def test_short_items_require_exact_whole_word_match(spark):
    items = [
        (1, "Who is Ann?"),
        (2, "who is"),
        (3, "é"),
        (4, "WHO" + "-" * 30 + "IS"),
        (5, "?!"),
        (6, ""),
    ]
    expected = {
        "so: who  IS\nann, then": [(1, "who  IS\nann"), (2, "who  IS"), (4, "who  IS")],
        "who is anna": [(2, "who is"), (4, "who is")],
        "É": [(3, "É")],
        **dict.fromkeys(
            ["who", "is ann", "who isn't", "café", "who as ann", "?!", ""], []
        ),
    }
    actual = mark_leaks(
        documents(spark, enumerate(expected), partitions=1), benchmark(spark, items)
    ).collect()
    assert {
        row.text: [
            (leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks
        ]
        for row in actual
    } == expected


def test_multiple_blocks_match_single_block_without_materializing_text(spark):
    rng = random.Random(2)
    items = [generate_text(rng, 12) for _ in range(6)]
    texts = [None, "", generate_text(rng, 40), " ".join(items), *items, *items]
    docs = documents(spark, [(rng.choice([1, None]), text) for text in texts])
    single_block_df = mark_leaks(docs, benchmark(spark, enumerate(items)))
    multi_block_df = mark_leaks(
        docs, benchmark(spark, enumerate(items)), block_chars=150
    )
    assert multi_block_df.columns == single_block_df.columns == docs.columns
    assert Counter(map(repr, multi_block_df.collect())) == Counter(
        map(repr, single_block_df.collect())
    )
    assert multi_block_df.filter("size(leaks) > 0").count() == 13
    assert "text" not in spark.read.parquet(*multi_block_df.inputFiles()).columns


def test_raises_with_item_id_when_item_exceeds_max_share(spark):
    docs = documents(
        spark, enumerate(["Read the rest", "The end", "Other", "Zanzibar"])
    )
    items = benchmark(spark, [(7, "The"), (8, "Zanzibar")])
    assert dict(count_leaks_by_item(docs, items).collect()) == {7: 2, 8: 1}
    with pytest.raises(ValueError, match="^item 7 is in 2 documents;"):
        drop_contaminated(docs, items)
    assert [
        row.text for row in drop_contaminated(docs, items, max_share=0.5).collect()
    ] == ["Other"]


def test_multiple_indexes_scan_documents_once(spark, tmp_path):
    rng = random.Random(5)
    items = [generate_text(rng, 30) for _ in range(20)]
    documents(spark, enumerate([*items, generate_text(rng, 99)])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    with rows_scanned(spark) as scanned:
        clean_rows = drop_contaminated(
            docs, benchmark(spark, enumerate(items)), index_chars=1
        ).collect()
    assert [row.doc_id for row in clean_rows] == [20] and scanned == {
        "documents.parquet": 21
    }


def test_empty_tables(spark):
    docs = documents(spark, [(1, "text")])
    for items in ([], [(1, "!" * 40)]):
        assert (
            drop_contaminated(docs, benchmark(spark, items)).collect() == docs.collect()
        )
    assert (
        mark_leaks(documents(spark, []), benchmark(spark, [(1, "item " * 9)])).collect()
        == []
    )
