from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.quality.additive_model import AdditiveModel
from millrace.llm.quality.classifier import classify, drop_low_quality, train_classifier
from millrace.llm.quality.features import FEATURES, extract_text_features
from tests.llm.corpora import (
    documents,
    collect_filtered_documents,
    edge_case_rows,
    generate_text,
    row_multiset,
    with_clashing_columns,
    words_of,
)


def make_example(seed):
    """Generate clean prose, or one of three kinds of synthetic low-quality text for every fourth seed."""
    text = generate_text(seed, 40 + seed % 200)
    low_quality_texts = [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        " ".join(words_of(text)[:5] * 20),
    ]
    return low_quality_texts[seed % 3] if seed % 4 == 0 else text


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(doc_id, make_example(doc_id)) for doc_id in range(400)])
    return train_classifier(
        docs,
        labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]),
        300,
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "go go go go.\nHi 42!\n\ngo go go go.",
        "",
        "go.",
        " \n",
        generate_text(1, 50),
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features
        == np.vstack([extract_text_features(pa.array([text])) for text in texts])
    ).all()
    assert not batch_features[[1, 3]].any()
    actual = dict(zip(FEATURES, batch_features[0], strict=True))
    expected = {
        "digits": 2 / 23,
        "doubled_words": 0.4,
        "repeated_words": 0.6,
        "repeated_triples": 0.2,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "closed_lines": 1,
        "line_length": 10 / 3,
        "word_length": 2.3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 5))
    targets = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def held_out_accuracy(fitted_model):
        return (
            (fitted_model.probabilities(features[4000:]) >= 0.5) == targets[4000:]
        ).mean()

    main_effects_model, interaction_model = (
        AdditiveModel.fit(features[:4000], targets[:4000], pairs=pairs)
        for pairs in (0, 1)
    )
    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        held_out_accuracy(interaction_model)
        > 0.95
        > 0.6
        > held_out_accuracy(main_effects_model)
    )


def test_unseen_documents_are_classified_correctly(spark, model):
    scores = classify(
        documents(
            spark, [(doc_id, make_example(doc_id)) for doc_id in range(1000, 1200)]
        ),
        model,
    )
    assert row_multiset(scores, "doc_id", "predicted") == Counter(
        (n, int(n % 4 > 0)) for n in range(1000, 1200)
    )


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, model):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    scores = model.probabilities(
        extract_text_features(pa.array([row[1] or "" for row in edge_case_rows()]))
    )
    assert ((scores >= 0) & (scores <= 1)).all()
    expected = Counter(
        (row[0], int(score >= 0.5)) for row, score in zip(edge_case_rows(), scores)
    )
    assert row_multiset(classify(docs, model), "doc_id", "predicted") == expected
    expected_retained = Counter(
        row for row, score in zip(edge_case_rows(), scores) if score >= 0.5
    )
    assert (
        collect_filtered_documents(drop_low_quality(docs, model)) == expected_retained
    )


def test_training_ignores_invalid_labels_and_counts_duplicates_once(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    positive_only_model = train_classifier(
        docs,
        labels(spark, [(1, 1), (1, 1), (2, 1), (3, None), (None, 0), (999, 0), (4, 7)]),
    )
    assert positive_only_model == AdditiveModel(np.log(4))
    assert train_classifier(docs, labels(spark, [(2, 1), (2, 0), (7, 0)])).terms


def test_empty_inputs_produce_neutral_model_and_no_rows(spark):
    neutral_model = train_classifier(documents(spark, []), labels(spark, []))
    assert row_multiset(classify(documents(spark, [(1, "text")]), neutral_model)) == {
        (1, 0.5, 1): 1
    }
    assert classify(documents(spark, []), neutral_model).collect() == []
