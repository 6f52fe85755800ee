"""Test the queries and pipeline on a realistic corpus, and the pipeline stages on edge-case rows."""

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from roomledger.llm import queries
from roomledger.llm.frames import stage
from roomledger.llm.tokenizing import Vocabulary
from roomledger.sources.files import Location
from tests.llm.corpus import documents, generate_text, split_words
from tests.support import Stop, assert_same_records, records, get_sql_path


def read_column_by_id(data_dir, table, column):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("query", [queries.repeated_passages])
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{sample}/documents.parquet'"
        )
        expected = (
            connection.sql(get_sql_path(query).read_text()).to_arrow_table().to_pylist()
        )
    assert_same_records(records(query(spark, sample)), expected)


def test_quality_verdicts_match_labels(spark, sample):
    labels = read_column_by_id(sample, "labels", "quality")
    labelled_rows = [
        row
        for row in queries.quality_verdicts(spark, sample).collect()
        if row.doc_id in labels
    ]
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in labelled_rows
                if not row.base_failed
            ]
        )
        > 0.99
    )


def test_toxicity_f1_score_on_held_out_set(spark, sample):
    labels = read_column_by_id(sample, "labels", "toxic")
    scored = queries.toxicity_scores(spark, sample).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored)
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )


def test_language_accuracy_on_held_out_set(spark, sample):
    languages = read_column_by_id(sample, "documents", "lang")
    predictions = queries.language_predictions(spark, sample).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] and not row.rejected
        for row in predictions
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_benchmark_leaks_flags_only_documents_containing_an_item(spark, sample):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    texts = read_column_by_id(sample, "documents", "text")
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = queries.benchmark_leaks(spark, sample).collect()
    assert {row.doc_id for row in actual if row.contaminated} == expected_ids != set()


def test_piece_checksums_match_reference(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    assert all(
        piece.ids_crc32 == crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))


def test_hex_fingerprints_match_reference_simhash(spark, sample):
    def compute_simhash(text):
        words = split_words(text.encode().lower().decode())
        shingles = [
            " ".join(words[i : i + 4]).encode() for i in range(max(len(words) - 3, 1))
        ]
        bits = np.unpackbits(
            np.frombuffer(
                b"".join(xxhash.xxh64_digest(shingle, 42) for shingle in shingles),
                np.uint8,
            )
        )
        return np.packbits(bits.reshape(-1, 64).mean(0) > 0.5).tobytes().hex()

    expected = {
        doc_id: compute_simhash(text)
        for doc_id, text in read_column_by_id(sample, "documents", "text").items()
    }
    assert {
        row.doc_id: row.fingerprint
        for row in queries.near_duplicates(spark, sample).collect()
    } == expected


def test_corpus_without_language_labels_is_kept_with_warning(spark):
    docs = documents(
        spark,
        [(1, "kari stoven", None), (2, "12", None), (3, None, None)],
        "lang string",
    )
    with pytest.warns(UserWarning, match="no document has a lang"):
        filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]


def test_page_texts_contain_no_markup_or_scripts(spark, sample):
    texts = [row.text for row in queries.page_texts(spark, sample).collect()]
    assert texts and all(
        "©" in text and not re.search(r"</?\w+>|track\(|margin:|&amp;", text)
        for text in texts
    )


def test_pipeline_applies_each_stage_to_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 20)
    ]
    clean += [
        (None, generate_text(rng, 50), "north"),
        (40, generate_text(rng, 30_000), None),
    ]
    item = generate_text(rng, 30)
    filler = generate_text(rng, 50)
    # The password below is a dummy test value.
    rows_to_drop = [
        (41, None, "north"),
        (42, "", None),
        (43, "12 34", "south"),
        (44, clean[0][1].upper(), "north"),
        clean[1],
    ]
    rows = [
        *clean,
        *rows_to_drop,
        (45, f"{filler} {item}", "north"),
        (46, f"password=made-up-1 {filler}", None),
    ]
    docs = documents(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in rows],
        "lang string, n_chars long",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    expected = {doc_id: text for doc_id, text, _ in clean} | {
        46: f"[REDACTED] {filler}"
    }
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    token_ids = {doc_id: [] for doc_id in expected}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }

    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).collect()
    assert len(masked) == len(rows) and all(
        row.n_chars == (len(row.text or "") or None) for row in masked
    )


def test_stages_accept_empty_input_and_preserve_schema(spark, sample):
    empty_df = queries.read_table(spark, sample, "documents").limit(0)
    for name, stage_fn in corpus_pipeline.STAGES:
        result = stage_fn(spark, stage(empty_df), sample)
        assert result.collect() == [] and (
            name == "packing" or result.dtypes == empty_df.dtypes
        )


def test_pipeline_deletes_intermediate_files(spark, tmp_path, monkeypatch):
    def passthrough_stage(spark, docs, data_dir):
        input_files.append(Location(spark, docs.inputFiles()[0]))
        if len(input_files) == 5:
            raise Stop
        return docs

    input_files = []
    documents(spark, [(1, "one")]).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", passthrough_stage)] * 3)
    result = corpus_pipeline.run(spark, str(tmp_path))
    with pytest.raises(Stop):
        corpus_pipeline.run(spark, str(tmp_path))
    assert [file.exists() for file in input_files] == [True, False, False, True, False]
    assert [row.text for row in result.collect()] == ["one"]
