"""Test that the fingerprint collision rate approximates the generalised Jaccard similarity."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from docklake.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_documents,
    estimate_jaccard_similarity,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, configured, create_df, get_query_plan


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng, num_samples = Random(0), 512
    base_text = generate_text(rng, 3000)
    pairs = [
        *(
            (
                base_text,
                base_text[:prefix_len] + generate_text(rng, 3000 - prefix_len // 7),
            )
            for prefix_len in (0, 5_000, 15_000)
        ),
        *(
            ("a " * a_count + "b " * b_count, "a b b")
            for a_count, b_count in ((1, 2), (2, 4), (9, 1), (1, 0))
        ),
        ("left side", "other words"),
        ("Any ORDER and case", "case and\norder any"),
    ]
    pairs_df = create_df(spark, pairs, "one string, other string")
    for side in ("one", "other"):
        pairs_df = fingerprint_documents(pairs_df, side, f"{side}_print", num_samples)
    for left, right, estimate in pairs_df.select(
        "one",
        "other",
        estimate_jaccard_similarity(pairs_df.one_print, pairs_df.other_print),
    ).collect():
        left = Counter(left.lower().split())
        right = Counter(right.lower().split())
        exact = (left & right).total() / (left | right).total()
        assert estimate == pytest.approx(
            exact, abs=3.5 * (exact * (1 - exact) / num_samples) ** 0.5
        )


def test_fingerprint_depends_only_on_text(spark):
    input_df = create_documents_df(spark, edge_case_rows(), ["fingerprint"])
    single_batch_result = fingerprint_documents(input_df.coalesce(1)).toArrow()
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(fingerprint_documents(input_df), single_batch_result)
    for row in single_batch_result.to_pylist():
        assert (row["fingerprint"] == bytes(4 * NUM_SAMPLES)) == (
            not (row["text"] or "").split()
        )
    assert len(single_batch_result) == len(edge_case_rows())


def test_plan_has_no_shuffle_and_empty_input_returns_no_rows(spark, sample):
    fingerprints_df = fingerprint_documents(
        spark.read.parquet(f"{sample}/documents.parquet").filter(col("doc_id") < 0)
    )
    assert (
        "Exchange" not in get_query_plan(fingerprints_df) and fingerprints_df.isEmpty()
    )
