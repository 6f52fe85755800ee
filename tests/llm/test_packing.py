import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomledger.llm.packing import (
    assemble_sequences,
    fill_gaps,
    pack_documents,
    pack_sum_of_squares,
)
from roomledger.llm.tokenizing import Vocabulary
from tests.llm.corpus import documents, get_executed_plan, generate_text

EDGE_CASE_TEXTS = [
    "It'S <|endoftext|>x",
    "a \u0301e\u0301 ΟΔΟΣ İ J\u030c",
    "a\xa0b\x1cc\u2003d\x0be",
    "3.5%! 日本語 😀",
    " ",
    "",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def fill(sequence):
    return sum(piece.length for piece in sequence)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(path))
    random_text = "".join(
        rng.choices([*map(chr, range(0x190)), *" " * 90, *"'sS\u0301" * 4], k=40_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(EDGE_CASE_TEXTS),
        random_text,
        generate_text(rng, 9000, "south"),
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encode = Vocabulary.load(path).encoder()
    assert encode(pa.array(texts)).to_pylist() == expected
    assert encode(pa.array(texts)[3:]).to_pylist() == expected[3:]


@given(st.lists(st.integers(1, 11), max_size=40))
@settings(deadline=None, database=None)
def test_each_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(levels):
        return sum(count**2 for level, count in Counter(levels).items() if level < 12)

    levels = []
    for size in sizes:
        candidates = [
            levels[:i] + [level + size] + levels[i + 1 :]
            for i, level in enumerate([*levels, 0])
        ]
        levels = sorted(
            min(
                (candidate for candidate in candidates if max(candidate) <= 12),
                key=sum_of_squares,
            ),
            reverse=True,
        )
    assert sorted(map(fill, pack_sum_of_squares(sizes, 12)), reverse=True) == levels


@given(st.lists(st.integers(1, 40), max_size=30))
@settings(deadline=None, database=None)
def test_fill_gaps_preserves_tokens_and_leaves_at_most_one_partial_sequence(sizes):
    sequences = fill_gaps(pack_sum_of_squares(sizes, 16), 16)
    assert (
        len(sequences) == -(-sum(sizes) // 16)
        and sum(fill(sequence) != 16 for sequence in sequences) <= 1
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    tokens = sorted(
        (doc_index, start + i)
        for doc_index, start, length in pieces
        for i in range(length)
    )
    assert tokens == [
        (doc_index, i) for doc_index, size in enumerate(sizes) for i in range(size)
    ]


@pytest.mark.parametrize("top_up", [True, False])
def test_documents_round_trip_through_packed_sequences(spark, vocabulary, top_up):
    rng = random.Random(2)
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *(generate_text(rng, rng.randrange(60)) for _ in range(300)),
    ]
    packed = pack_documents(
        documents(spark, enumerate(texts)), vocabulary, capacity=256, top_up=top_up
    )
    assert "Exchange" not in get_executed_plan(packed)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, capacity=256, pad_id=7).collect()
    }
    tokens_by_doc = defaultdict(list)
    pieces = packed.orderBy("doc_id", "start").collect()
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and piece.length > 0
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (256 - row.n_tokens)
        assert (
            row.n_tokens <= 256
            and np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding
        )
    if top_up:
        assert sum(row.n_tokens < 256 for row in sequences.values()) <= 3
    else:
        assert all(
            piece.length == piece.doc_tokens
            for piece in pieces
            if piece.doc_tokens <= 256
        )


def test_partition_is_packed_in_batches_independent_of_row_order(spark, vocabulary):
    rows = [(doc_id, " " * 1_500_000 + "word " * doc_id) for doc_id in range(9)]
    forward, backward = (
        pack_documents(
            documents(spark, ordered_rows, partitions=1), vocabulary, run_tokens=1
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward and len({piece.sequence_id for piece in forward}) == 3


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    # The invalid UTF-8 is synthetic test data.
    docs = spark.sql(
        "VALUES (1, CAST(X'61FF' AS string)), (2, 'a\ufffd') AS documents (doc_id, text)"
    )
    invalid, replaced = pack_documents(docs, vocabulary).collect()
    assert invalid.ids == replaced.ids


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    pieces = pack_documents(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a"), (None, None)]),
        vocabulary,
    )
    lengths = Counter((piece.doc_id, piece.length) for piece in pieces.collect())
    assert lengths == {(1, 3): 2, (None, 2): 1, (None, 1): 1}
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
