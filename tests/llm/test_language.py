import random
from collections import Counter

import numpy as np
import pytest

from roomledger.llm.batches import to_code_points, hash_shape
from roomledger.llm.frames import collect_training_sample
from roomledger.llm.language import (
    HASH_BITS,
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import SYLLABLES, documents, get_executed_plan, generate_text


def make_labelled_docs(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


TRAINING_ROWS = [
    *make_labelled_docs(0, 300),
    (300, None, "north"),
    (301, "", "void"),
    (302, "text", None),
    (None, "text", "other"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_ROWS, "lang string"), draws_per_language=1
    )


def test_identifies_and_accepts_unseen_texts(spark, model):
    assert model.languages == ["east", "north", "south"]
    predictions_df = identify_languages(
        documents(spark, make_labelled_docs(1, 400), "lang string"), model
    )
    predictions = predictions_df.collect()
    assert all(
        row.lang_pred == row.lang and 0.6 <= row.score <= 1 for row in predictions
    )
    assert sum(row.rejected for row in predictions) <= 2
    plan = get_executed_plan(predictions_df.filter("not rejected"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 ́",
        "τίποτα από αυτά",
        "日本語の文章です",
        "zzyzx qwxp pyjq wyxq",
    ]
    docs = documents(spark, enumerate(texts))
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert all(row.lang_pred in model.languages for row in predictions[3:]) and all(
        row.rejected for row in predictions
    )
    assert drop_rejected(docs, model).collect() == []


def test_does_not_truncate_long_text_and_preserves_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = (
        f"{generate_text(rng, 20_000, 'north')} {generate_text(rng, 280_000, 'south')}"
    )
    docs = documents(
        spark,
        [
            (1, long_text),
            (None, "шако" * 50_000),
            (2, "kari stoven"),
            (2, "kari stoven"),
        ],
    )
    predictions = (
        identify_languages(docs, model).select("doc_id", "lang_pred").collect()
    )
    assert Counter(map(tuple, predictions)) == {
        (1, "south"): 1,
        (None, "east"): 1,
        (2, "north"): 2,
    }
    assert drop_rejected(docs, model).collect() == docs.collect()


def test_scores_are_calibrated_under_label_noise(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, text, rng.choices([lang, "rare"], [3, 1])[0])
        for doc_id, text, lang in make_labelled_docs(3, 900)
    ]
    docs = documents(spark, rows, "lang string")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("doc_id < 600"), draws_per_language=1)
    ).collect()[600:]
    assert np.mean(
        [row.score - (row.lang_pred == row.lang) for row in predictions]
    ) == pytest.approx(0, abs=0.1)


def test_untrained_model_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang string")
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    (row,) = identify_languages(
        documents(spark, [(1, "text")]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
    assert (
        drop_rejected(
            documents(spark, [(1, "123"), (2, None)]), untrained_model
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="knows no language"):
        drop_rejected(documents(spark, [(1, "text")]), untrained_model)


def test_learns_language_seen_only_in_long_texts(spark):
    rng = random.Random(4)
    rows = [(doc_id, generate_text(rng, 30, "north"), "north") for doc_id in range(40)]
    rows += [
        (doc_id, generate_text(rng, 20_000, "south"), "south") for doc_id in (40, 41)
    ]
    docs = documents(spark, rows, "lang string")
    predictions = identify_languages(
        docs, fit_language_model(docs, max_chars=40_000, draws_per_language=1)
    ).collect()
    assert all(
        row.lang_pred == row.lang and not row.rejected for row in predictions[-2:]
    )


def test_scores_match_mean_subword_embedding_reference(spark, model):
    def predict_proba(text):
        padded_words = [
            f"<{letters}>"
            for word in text.lower().split()
            if (letters := "".join(filter(str.isalpha, word)))
        ]
        ngrams = [
            word[i : i + size]
            for word in padded_words
            for size in (1, 2, 3, 4)
            for i in range(len(word) - size + 1)
        ]
        buckets = [
            hash_shape(to_code_points(ngram), tuple(range(len(ngram))), HASH_BITS)[0]
            for ngram in ngrams
        ]
        logits = (
            model.embeddings[buckets].astype(float).mean(0)
            @ model.weights
            * model.scale
            * len(buckets) ** model.growth
        )
        return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()

    texts = [
        "Kari, 12 lami!",
        "ra",
        "dorfi шако",
        "karilami" * 20,
        "x" + "karilami" * 20,
    ]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        expected = predict_proba(row.text)
        assert row.lang_pred == model.languages[expected.argmax()]
        assert row.score == pytest.approx(expected.max(), abs=1e-4)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, TRAINING_ROWS, "lang string")
    baseline, repartitioned = (
        collect_training_sample(
            df, df.selectExpr("doc_id", "lang as label"), max_texts=80, max_chars=8000
        )
        for df in (docs, docs.repartition(5))
    )
    assert (
        baseline == repartitioned
        and len(baseline) <= 80
        and 4000 < sum(len(text) for text, _ in baseline) <= 8000
    )
    assert set(baseline) <= {(text, lang) for _, text, lang in TRAINING_ROWS}
