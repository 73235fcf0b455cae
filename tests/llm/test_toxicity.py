"""Tests for the toxicity classifier chain on held-out documents. The offensive terms are made-up nonsense words."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from docklake.llm import toxicity
from docklake.llm.queries import read_table, classify_document_toxicity
from docklake.llm.toxicity import (
    TermMatrix,
    drop_toxic_documents,
    fit_classifiers,
    score_toxicity,
    train_classifier_chain,
)
from tests.llm.corpus import (
    create_documents_df,
    with_doc_ids,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, create_df

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rng, texts, labels = Random(0), [], []
    for doc_id in range(600):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_terms = [f"Blorf{rng.choice('aeiou')}{doc_id}"] * is_insult + [
            rng.choice(["zwug", "quib"])
        ] * is_threat
        texts.append(" ".join([generate_text(rng, 30), *toxic_terms]))
        labels.append(
            (
                doc_id,
                int(is_insult),
                None if doc_id % 7 == 0 else int(is_threat),
                int(is_insult or is_threat),
            )
        )
    edge_case_labels = [
        labels[0],
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (1, None, None, None),
        (600, 0, 0, 0),
    ]
    documents_df = create_documents_df(
        spark, [*with_doc_ids([*texts, None]), (None, "no id")], ["toxic", "label0"]
    )
    return train_classifier_chain(
        documents_df,
        create_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
        CATEGORIES,
        max_examples=500,
    )


def test_distinguishes_categories_for_unseen_word_forms_and_at_end_of_long_texts(
    spark, chain
):
    long_text = generate_text(Random(9), 40_000)
    cases = {
        "you BLORFISH one": (1, 0, 1),
        "zwug!": (0, 1, 1),
        long_text: (0, 0, 0),
        f"{long_text} quib blorfs": (1, 1, 1),
    }
    scored_df = score_toxicity(
        create_documents_df(spark, with_doc_ids(cases), ["toxic_probability"]), chain
    )
    flag_cols = ((col(f"{name}_probability") > 0.5).cast("int") for name in CATEGORIES)
    assert_same_rows(
        scored_df.select("doc_id", *flag_cols),
        [(n, *expected) for n, expected in enumerate(cases.values())],
    )


def test_preserves_non_toxic_edge_case_rows_and_their_columns(spark, chain):
    documents_df = create_documents_df(
        spark, [*edge_case_rows(), (7, "zwug"), (None, "blorfy")], ["toxic_probability"]
    )
    assert_same_rows(
        drop_toxic_documents(documents_df, chain),
        [(*row, "extra") for row in edge_case_rows()],
    )
    assert (
        drop_toxic_documents(documents_df, chain, ["threat"]).count()
        == len(edge_case_rows()) + 1
    )


def test_learns_term_that_is_toxic_only_when_repeated(spark):
    rng = Random(1)
    texts = [
        " ".join([generate_text(rng, 30), *["snerk"] * (doc_id % 3)])
        for doc_id in range(150)
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id % 3 == 2)) for doc_id in range(150)],
        "doc_id long, toxic int",
    )
    model = train_classifier_chain(
        create_documents_df(spark, with_doc_ids(texts)), labels_df, ["toxic"]
    )
    documents_df = create_documents_df(
        spark, with_doc_ids(["", "snerk", "snerk", "Snerk and snerk", "snerk " * 9])
    )
    assert_same_rows(
        drop_toxic_documents(documents_df, model).select("doc_id"), [(0,), (1,), (2,)]
    )


def test_learns_sparsely_labelled_category_from_previous_classifier():
    row_ids = np.arange(2000)
    matrix = TermMatrix(row_ids[:1000], row_ids[:1000] // 20, (2000, 50))
    target = (row_ids < 1000).astype(float)
    _, second_classifier = fit_classifiers(
        matrix, [target, np.where(row_ids % 20 == 0, target, np.nan)], row_ids % 3
    )
    assert not second_classifier.term_weights.any()
    assert (
        second_classifier.chain_weights[0] < -1
        and second_classifier.chain_weights.sum() > 1
    )


def test_downstream_classifiers_train_only_on_out_of_fold_predictions(monkeypatch):
    captured_inputs, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda *args: captured_inputs.append(args[1]) or original_fit(*args),
    )
    # The only term occurs in a single fold, so only a model trained on that fold can confidently flag its rows.
    row_ids = np.arange(200)
    target = (row_ids < 20).astype(float)
    first_classifier, _ = fit_classifiers(
        TermMatrix(row_ids[:20], row_ids[:20] * 0, (200, 1)),
        [target, target],
        row_ids // 40,
    )
    assert first_classifier.term_weights[0] + first_classifier.chain_weights[0] > 2
    assert captured_inputs[-1][:20, 1].max() < 0.1


def test_holdout_recall_and_false_positive_rate_on_full_tables(spark, data_root):
    documents_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_classifier_chain(
        documents_df, labels_df.filter("doc_id % 5 > 0"), ["toxic"]
    )
    scored_df = score_toxicity(
        documents_df.join(labels_df.filter("doc_id % 5 = 0"), "doc_id"), model
    )
    flag_rates = dict(
        scored_df.groupBy("toxic")
        .agg(avg((col("toxic_probability") > 0.5).cast("int")))
        .collect()
    )
    assert flag_rates[1] >= 0.85 and flag_rates[0] <= 0.01


def test_classifies_every_document(spark, sample):
    classified_df = classify_document_toxicity(spark, sample).filter(
        "toxic = (toxic_probability > 0.5) AND spam_probability <= 1"
    )
    assert_same_rows(
        classified_df.select("doc_id"), read_table_rows(sample, "documents", "doc_id")
    )


def test_empty_tables(spark, chain):
    assert score_toxicity(create_documents_df(spark, []), chain).isEmpty()
    documents_df = create_documents_df(spark, with_doc_ids(["zwug"]))
    assert (
        drop_toxic_documents(
            documents_df,
            train_classifier_chain(
                documents_df, create_df(spark, [], LABELS_SCHEMA), CATEGORIES
            ),
        ).count()
        == 1
    )
