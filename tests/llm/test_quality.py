"""Test text statistics against a brute-force reference, and the label model against known accuracies and labels."""

import re
from collections import Counter
from random import Random

import numpy as np

from docklake.llm.quality import (
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
    filter_by_quality,
    compute_text_statistics,
)
from docklake.llm.queries import score_document_quality
from tests.llm.corpus import (
    WORD_PATTERN,
    create_documents_df,
    with_doc_ids,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, get_query_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    words = [f"w{n}" for n in range(60)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    rows = edge_case_rows() + with_doc_ids(
        [
            *map(" ".join, boundary_cases),
            "a a a",
            "a a a a",
            "ab c d a bc d",
            "la " * 50_000,
        ]
    )
    scored_df = score_quality(
        create_documents_df(spark, rows, ["words", "keys", "kept", "n_words", "votes"])
    )
    assert_same_rows(
        scored_df.select(BASE_COLUMNS), [reference_base_metrics(*row) for row in rows]
    )
    assert scored_df.filter(
        "kept IS NULL OR kept AND base_failed OR NOT quality_probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_sample_data_matches_reference_metrics_and_held_out_labels(spark, sample):
    scored_df = score_document_quality(spark, sample)
    expected = [
        reference_base_metrics(*row)
        for row in read_table_rows(sample, "documents", "doc_id", "text")
    ]
    assert_same_rows(scored_df.select(BASE_COLUMNS), expected)
    predictions = dict(
        scored_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    for quality in (0, 1):
        labelled_ids = [
            doc_id
            for doc_id, label in read_table_rows(sample, "labels", "doc_id", "quality")
            if label == quality
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id in labelled_ids
                    if doc_id in predictions
                ]
            )
            >= 0.98
        )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.99, 0.95, 0.9, 0.8, 0.6])
    specificity = np.array([0.9, 0.6, 0.8, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_good == is_correct, GOOD, BAD) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        np.hstack(model), np.hstack([0.7, sensitivity, specificity]), atol=0.06
    )


def test_filter_tolerates_one_failed_rule_but_drops_low_quality_documents(spark):
    rng = Random(3)
    good_texts = [generate_text(rng, 120) for _ in range(60)] + [
        generate_text(rng, 120) + " unfinished"
    ]
    bad_texts = [
        generate_text(rng, 120).replace(" ", separator)
        for separator in (" | ", "### ")
        for _ in range(5)
    ]
    rows = [*with_doc_ids([*good_texts, *bad_texts, None]), (0, good_texts[0])]
    input_df = create_documents_df(spark, rows, ["kept", "document"])
    filtered_df = filter_by_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [*with_doc_ids(good_texts), (0, good_texts[0])],
    )
    assert (
        score_quality(input_df).filter("doc_id = 60").first().votes.finished_lines
        == BAD
    )


def test_filter_keeps_all_documents_of_a_clean_corpus(spark, sample):
    clean_df = filter_by_quality(spark.read.parquet(f"{sample}/documents.parquet"))
    assert filter_by_quality(clean_df).count() == clean_df.count() > 0


def test_statistics_plan_has_no_shuffle_or_python_udfs_and_splits_text_once(
    spark, sample
):
    documents_df = spark.read.parquet(f"{sample}/documents.parquet")
    plan = get_query_plan(compute_text_statistics(documents_df, documents_df.doc_id))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("array_remove(") == 1


def test_empty_input_returns_no_rows(spark):
    assert score_quality(create_documents_df(spark, [])).isEmpty()
