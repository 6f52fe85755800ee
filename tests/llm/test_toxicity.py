import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roomledger.llm.batches import sizes_to_offsets, to_code_points
from roomledger.llm.queries import read_table
from roomledger.llm.string_kernel import (
    DECAY,
    MAX_GAPS,
    SUBSEQUENCE_LENGTH,
    LandmarkKernel,
    fit_svm,
)
from roomledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, get_executed_plan, generate_text

# These insults are made up for the test.
INSULTS = ["blatherskite", "dorkfish", "gnashwit", "stomper"]


def make_labelled_docs(seed, count, longest):
    rng = random.Random(seed)
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(3, longest)).split()
        toxic = int(doc_id % 4 == 0)
        words[rng.randrange(len(words)) : 0] = [rng.choice(INSULTS)] * toxic
        yield doc_id, " ".join(words), toxic


def fit_model(spark, rows):
    docs_df = documents(spark, rows, "toxic int")
    return fit_toxicity(docs_df, docs_df, n_landmarks=96)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (900, None, 1),
        (901, "", 1),
        (902, "kari", None),
        (None, "kari", 1),
        (903, "?", 0),
        (903, "?", 0),
    ]
    return fit_model(spark, [*make_labelled_docs(0, 400, longest=10), *edge_case_rows])


def score_texts(spark, model, texts):
    return (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def subsequence_weights(string):
    """Return gap-weighted subsequence counts, L2-normalized as if every subsequence were distinct."""
    weights, sum_of_squares = Counter(), 0
    for first in range(len(string)):
        for rest in combinations(
            range(first + 1, min(first + SUBSEQUENCE_LENGTH + MAX_GAPS, len(string))),
            SUBSEQUENCE_LENGTH - 1,
        ):
            weight = DECAY ** (rest[-1] - first + 1 - SUBSEQUENCE_LENGTH)
            weights[tuple(string[i] for i in (first, *rest))] += weight
            sum_of_squares += weight**2
    return Counter(
        {key: weight / math.sqrt(sum_of_squares) for key, weight in weights.items()}
    )


def sparse_dot_product(left, right):
    return sum(weight * right[key] for key, weight in left.items())


def test_kernel_matches_brute_force_subsequence_counts():
    landmarks = ["banana", " band ana ", "ананас", "banana"]
    words = ["bananana", "a band on", "ананасы", "a", "banana"]
    expected = [
        [
            sparse_dot_product(subsequence_weights(a), subsequence_weights(b))
            for b in landmarks
        ]
        for a in words
    ]
    offsets = sizes_to_offsets([len(word) for word in words])
    kernel = LandmarkKernel(landmarks)
    coefficients = np.array([1.0, -2.0, 3.0, 0.5])
    assert next(kernel.blocks(words)) == pytest.approx(np.array(expected), abs=1e-6)
    expanded = kernel.expansion(coefficients)(
        to_code_points("".join(words)), offsets[:-1], offsets[1:]
    )
    assert expanded == pytest.approx(expected @ coefficients, abs=1e-6)
    features = next(kernel.blocks(landmarks)) @ kernel.whitening()
    assert features @ features.T == pytest.approx(
        next(kernel.blocks(landmarks)), abs=1e-5
    )


def test_svm_solver_converges_to_optimum():
    features = np.random.default_rng(0).normal(size=(200, 5)).astype(np.float32)
    labels = np.where(features[:, 0] + features[:, 1] ** 2 > 1, 1, -1)
    costs = np.full(200, 2.0)
    weights = fit_svm(features, labels, costs)
    slack = (1 - labels * (features @ weights - 1)).clip(0)
    assert weights == pytest.approx(costs * labels * slack @ features, abs=1e-2)


@pytest.mark.parametrize("longest", [10, 300], ids=["sentences", "documents"])
def test_classifies_unseen_texts(spark, model, longest):
    model = (
        model
        if longest == 10
        else fit_model(spark, make_labelled_docs(0, 300, longest))
    )
    scored_df = score_toxicity(
        documents(spark, make_labelled_docs(1, 400, longest), "toxic int"), model
    )
    assert all((row.score >= 0.5) == row.toxic for row in scored_df.collect())
    assert "Exchange" not in get_executed_plan(scored_df)


def test_detects_insults_obfuscated_by_gaps_and_inserted_characters(spark, model):
    obfuscated_insults = [
        "DORKFISH!",
        "d.o.r.k.f.i.s.h",
        "d o r k f i s h",
        "gnaashwit",
        "blathxerskite",
        "blaatherskiite",
    ]
    assert all(
        row.score > 0.5
        for row in score_texts(
            spark, model, [f"kari {word} venul" for word in obfuscated_insults]
        )
    )
    assert all(
        row.score < 0.5
        for row in score_texts(
            spark, model, ["dorfi gnahus", "fish and dork", "stoven"]
        )
    )


def test_score_matches_brute_force_kernel_over_all_spans(spark, model):
    primal_weights = Counter()
    for landmark, coefficient in zip(model.landmarks, model.weights):
        primal_weights.update(
            {
                key: coefficient * weight
                for key, weight in subsequence_weights(landmark).items()
            }
        )

    def reference_score(text):
        normalized = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
        space_positions, spans = [
            i for i, character in enumerate(normalized) if character == " "
        ], []
        for start, last in [
            *zip(space_positions, space_positions[1:]),
            *zip(space_positions, space_positions[2:]),
        ]:
            spans += (
                [(start, last + 1)]
                if last - start < 40
                else [(i, i + 12) for i in range(start, last - 10)]
            )
        margins = {
            span: sparse_dot_product(
                subsequence_weights(normalized[slice(*span)]), primal_weights
            )
            - 1
            for span in spans
        }
        top_span = max(margins, key=margins.get)
        disjoint_margins = [
            margin
            for (start, stop), margin in margins.items()
            if stop - 1 <= top_span[0] or start >= top_span[1] - 1
        ]
        return 1 / (
            1
            + math.exp(
                -model.calibration
                @ np.clip(
                    [margins[top_span], max(disjoint_margins, default=-1), 1], -1, 1
                )
            )
        )

    texts = [
        "Dorkfi",
        "kari, gnash-wit stompy",
        "sto mper ven gnashit",
        "venul" * 9 + "dorkfish" + "kari" * 5,
        "ri ka",
    ]
    assert [row.score for row in score_texts(spark, model, texts)] == pytest.approx(
        list(map(reference_score, texts)), abs=0.01
    )


def test_learns_toxic_bigram_of_benign_words(spark):
    def make_bigram_docs(seed):
        rng = random.Random(seed)
        for doc_id in range(200):
            before, between, after = (
                generate_text(rng, rng.randint(2, 6)) for _ in range(3)
            )
            phrase = (
                f"{between} soggy turnip" if doc_id % 2 else f"soggy {between} turnip"
            )
            yield doc_id, f"{before} {phrase} {after}", doc_id % 2

    scored_rows = score_toxicity(
        documents(spark, make_bigram_docs(1), "toxic int"),
        fit_model(spark, make_bigram_docs(0)),
    ).collect()
    assert all((row.score >= 0.5) == row.toxic for row in scored_rows)


def test_detects_90_percent_of_obfuscations_when_trained_on_realistic_labels(spark):
    def detection_rate(variants):
        texts = [
            f"The erin of {variant} and thonat was {variant} hean."
            for variant in variants
        ]
        return np.mean([row.score >= 0.5 for row in score_texts(spark, model, texts)])

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rng = random.Random(0)
    model = fit_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    insults = [landmark.strip() for landmark in model.landmarks[:10]]
    splits = [(word[:i], word[i:]) for word in insults for i in range(1, len(word))]
    assert (
        detection_rate(
            head + rng.choice("abcdefghijklmnopqrstuvwxyz") + tail
            for head, tail in splits
        )
        >= 0.9
    )
    assert detection_rate(f"{head} {tail}" for head, tail in splits) >= 0.9
    assert detection_rate(f"on,{word},the" for word in insults) == 1


def test_long_text_does_not_dilute_score_of_trailing_insult(spark, model):
    long_text = generate_text(random.Random(2), 200_000) + " " + "kari" * 50_000
    clean, toxic, short, empty, null = score_texts(
        spark, model, [long_text, f"{long_text} gnashwit", "gnashwit", "", None]
    )
    assert (
        0
        <= null.score
        == empty.score
        <= clean.score
        < 0.5
        < short.score
        <= toxic.score
        <= 1
    )
    assert (toxic.worst_word, clean.worst_word, null.worst_word) == (
        "gnashwit",
        None,
        None,
    )


def test_edge_case_rows_and_degenerate_training_sets(spark, model):
    actual = score_toxicity(
        documents(spark, [(1, "Stomper stomper")] * 2 + [(None, "")]), model
    ).collect()
    assert [(row.doc_id, row.worst_word, row.label) for row in actual] == [
        (1, "Stomper", "extra")
    ] * 2 + [(None, None, "extra")]
    assert score_toxicity(documents(spark, []), model).collect() == []
    for rows in ([], [(1, "stomper", 1)], [(1, "kari", 0)]):
        assert score_texts(spark, fit_model(spark, rows), ["stomper"])[0].score < 0.1
