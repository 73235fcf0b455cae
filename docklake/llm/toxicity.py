"""Toxicity classification with a classifier chain (Read et al., 2011).

Categories are predicted in sequence by logistic regressions. Each uses binary term features and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those probabilities, so they have
the same uncertainty as at inference time.

Terms are lowercase words, runs of punctuation, and word prefixes, which match inflected forms. A repeated term is a
separate feature, since a non-toxic text may contain a suspicious prefix once by chance, but rarely twice. Term weights
are non-negative, so padding a toxic text with benign words does not evade detection.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    posexplode,
    row_number,
    xxhash64,
)

from docklake.llm.texts import (
    extract_terms,
    to_list_array,
    sizes_to_offsets,
    map_text_slices,
    offsets_to_segment_ids,
    with_struct_fields,
)
from docklake.scratch import materialize_with_metric

MAX_EXAMPLES = 20_000
MAX_TERMS = 4_096
FOLDS = 5

_STEM_LENGTHS = (4, 5, 6, 7)
_REPEAT_BIT = 1

# G statistic thresholds for feature selection: a loose one on all examples, and a strict one on each fit's training rows.
_CANDIDATE_EVIDENCE, _FITTED_EVIDENCE = 8.0, 12.0
_LASSO, _RIDGE, _STEPS = 0.1, 0.5, 150


class CategoryClassifier(NamedTuple):
    """One category's weights: for each term, and for the intercept and each preceding category's probability."""

    term_weights: np.ndarray
    chain_weights: np.ndarray


class ClassifierChain(NamedTuple):
    """A trained chain. ``terms`` is the vocabulary of term hashes shared by the classifiers in ``links``."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[CategoryClassifier, ...]


class TermMatrix(NamedTuple):
    """A sparse binary document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def sum_by_text(self, term_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, term_weights[self.columns], self.shape[0])

    def sum_by_term(self, text_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, text_weights[self.rows], self.shape[1])


def train_classifier_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    folds: int = FOLDS,
) -> ClassifierChain:
    """Train a chain over ``categories``, in order, from the 0/1 columns of the same names in ``labels``.

    Labels are joined to the ``text`` of ``documents`` on ``doc_id``. Training uses the full text of at most
    ``max_examples`` labelled documents, sampled by a hash of the id. Spark counts all their terms and selects the top
    ``max_terms`` per category; the regressions are fitted to that bounded matrix.

    A null label excludes an example from that category only. Examples are deduplicated by id and by text, and
    conflicting labels resolve to 1. Null ids match nothing, and other columns are ignored. A category without a
    positive example is never predicted.
    """
    label_cols = [f"label{i}" for i in range(len(categories))]
    max_labels = [F.max(label_col).alias(label_col) for label_col in label_cols]
    sampled_labels = (
        labels.select(
            "doc_id",
            *(
                col(name).cast("int").alias(label_col)
                for name, label_col in zip(categories, label_cols)
            ),
        )
        .dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*max_labels)
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*max_labels)
    )
    label_counts = array(
        *(
            array(count_if(col(label_col) == 1), F.count(label_col))
            for label_col in label_cols
        )
    )
    examples, label_totals = materialize_with_metric(examples, "examples", label_counts)

    terms = _select_top_terms(examples, label_counts, label_totals, max_terms)
    term_indices = map_text_slices(
        partial(_term_indices_by_text, terms), "text", "array<int>"
    )
    featurized = examples.select(
        xxhash64("text").alias("key"), term_indices.alias("columns"), *label_cols
    )
    sample = featurized.limit(max_examples).toArrow().sort_by("key")
    columns = sample["columns"].combine_chunks()
    matrix = TermMatrix(
        offsets_to_segment_ids(columns.offsets.to_numpy()),
        columns.flatten().to_numpy(),
        (len(sample), len(terms)),
    )
    targets = [
        sample[label_col].cast(pa.float64()).to_numpy() for label_col in label_cols
    ]
    return ClassifierChain(
        tuple(categories),
        terms,
        fit_classifiers(matrix, targets, sample["key"].to_numpy() % folds),
    )


def score_toxicity(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``<category>_probability`` for each category, scored on the full ``text``. Requires no shuffle.

    Null or empty text is scored as text with no vocabulary terms. All rows are preserved, and existing columns with
    those names are replaced.
    """
    return with_struct_fields(documents, _predict_chain_probabilities(chain))


def drop_toxic_documents(
    documents: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows with a probability above ``threshold`` in any of ``categories`` (default: all). The schema is unchanged."""
    probabilities = _predict_chain_probabilities(chain)
    selected_probabilities = array(
        *(
            probabilities[f"{name}_probability"]
            for name in categories or chain.categories
        )
    )
    return documents.filter(array_max(selected_probabilities) <= threshold)


def fit_classifiers(
    matrix: TermMatrix, targets: Sequence[np.ndarray], fold_ids: np.ndarray
) -> tuple[CategoryClassifier, ...]:
    """Fit one chained classifier for each of ``targets``, where NaN marks a missing label."""
    classifiers = []
    inputs = np.ones((matrix.shape[0], 1))
    for target in targets:
        has_label = ~np.isnan(target)
        classifiers.append(_fit(matrix, inputs, target, has_label))
        if len(classifiers) < len(targets):
            out_of_fold = np.zeros(len(target))
            for fold in np.unique(fold_ids):
                held_out = fold_ids == fold
                out_of_fold[held_out] = _predict_proba(
                    _fit(matrix, inputs, target, has_label & ~held_out), matrix, inputs
                )[held_out]
            inputs = np.column_stack([inputs, out_of_fold])
    return tuple(classifiers)


def _fit(
    matrix: TermMatrix, inputs: np.ndarray, target: np.ndarray, used: np.ndarray
) -> CategoryClassifier:
    """Fit a logistic regression on the ``used`` rows with Rprop, applying an L1 penalty to the term weights."""
    is_positive = used & (target == 1)
    n_terms = matrix.shape[1]
    positive_freq = matrix.sum_by_term(is_positive)
    doc_freq = matrix.sum_by_term(used)
    is_significant = (
        _signed_g_statistic(
            positive_freq, doc_freq, is_positive.sum(), used.sum(), np.log, np.sign
        )
        >= _FITTED_EVIDENCE
    )
    entry_mask = is_significant[matrix.columns] & used[matrix.rows]
    matrix = TermMatrix(
        matrix.rows[entry_mask], matrix.columns[entry_mask], matrix.shape
    )

    # Without evidence, the weights stay at the prior: zero coefficients and an intercept biased towards non-toxic.
    prior_weights = np.zeros(n_terms + inputs.shape[1])
    prior_weights[n_terms] = math.log(
        (is_positive.sum() + 0.5) / (used.sum() - is_positive.sum() + 1)
    )
    weights = prior_weights.copy()
    step_sizes = np.full(len(prior_weights), 0.1)
    prev_sign = np.zeros(len(prior_weights))
    for _ in range(_STEPS):
        errors = (
            _predict_proba(
                CategoryClassifier(*np.split(weights, [n_terms])), matrix, inputs
            )
            - is_positive
        ) * used
        l2_grad = _RIDGE * (weights - prior_weights)[n_terms:]
        grad_sign = np.sign(
            np.concatenate(
                [matrix.sum_by_term(errors) + _LASSO, errors @ inputs + l2_grad]
            )
        )
        sign_flipped = grad_sign * prev_sign < 0
        step_sizes = np.where(
            sign_flipped,
            step_sizes / 2,
            step_sizes * np.where(grad_sign == prev_sign, 1.2, 1),
        ).clip(1e-4, 0.5)
        prev_sign = np.where(sign_flipped, 0, grad_sign)
        weights -= prev_sign * step_sizes
        weights[:n_terms] = weights[:n_terms].clip(min=0)
    return CategoryClassifier(*np.split(weights, [n_terms]))


def _predict_proba(
    classifier: CategoryClassifier, matrix: TermMatrix, inputs: np.ndarray
) -> np.ndarray:
    log_odds = matrix.sum_by_text(classifier.term_weights) + (
        inputs * classifier.chain_weights
    ).sum(axis=1)
    return 1 / (1 + np.exp(-log_odds.clip(-50, 50)))


def _signed_g_statistic(
    positive_freq, doc_freq, n_positives: int, n_examples: int, log, sign
):
    """Compute the G statistic of terms that occur in ``doc_freq`` examples, ``positive_freq`` of them positive.

    Accepts NumPy arrays or Spark columns. The result is negative for terms negatively associated with the category.
    """

    def entropy(subset_size, total):
        return sum(
            -count * log((count + 1e-9) / (total + 1e-9))
            for count in (subset_size, total - subset_size)
        )

    base_entropy = entropy(0 * doc_freq + n_positives, 0 * doc_freq + n_examples)
    gain = (
        base_entropy
        - entropy(positive_freq, doc_freq)
        - entropy(n_positives - positive_freq, n_examples - doc_freq)
    )
    return 2 * gain * sign(positive_freq * n_examples - doc_freq * n_positives)


def _select_top_terms(
    examples: DataFrame, label_counts: Column, label_totals: list, max_terms: int
) -> np.ndarray:
    terms = examples.withColumn(
        "term", explode(map_text_slices(_extract_distinct_terms, "text", "array<long>"))
    )
    term_counts = terms.groupBy("term").agg(label_counts.alias("tallies"))
    g_statistics = [
        _signed_g_statistic(
            term_counts.tallies[i][0], term_counts.tallies[i][1], *totals, F.log, F.sign
        )
        for i, totals in enumerate(label_totals)
    ]
    term_scores = term_counts.select(
        "term", posexplode(array(*g_statistics)).alias("category", "evidence")
    )
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("evidence"), "term")
    )
    candidates = term_scores.filter(col("evidence") >= _CANDIDATE_EVIDENCE).withColumn(
        "rank", rank
    )
    return np.unique(
        candidates.filter(col("rank") <= max_terms)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )


def _extract_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, including repeats."""
    tokens = extract_terms(
        texts, lambda char: 0 if char.isspace() else 1 + char.isalnum()
    )
    rows = offsets_to_segment_ids(tokens.offsets)
    lengths = tokens.ends - tokens.starts
    occurrences = [(rows, tokens.hash_spans(tokens.starts, tokens.ends))]
    for length in _STEM_LENGTHS:
        indices = np.flatnonzero(lengths > length)
        occurrences.append(
            (
                rows[indices],
                ~tokens.hash_spans(
                    tokens.starts[indices], tokens.starts[indices] + length
                ),
            )
        )
    rows, hashes = map(np.concatenate, zip(*occurrences))
    return rows, hashes.view(np.int64) & ~_REPEAT_BIT


def _encode_term_occurrences(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two occurrences of each term per text, setting `_REPEAT_BIT` on the second."""
    terms = pa.array(hashes).dictionary_encode()
    packed_keys, counts = np.unique(
        (rows << 32) | terms.indices.to_numpy(), return_counts=True
    )
    packed_keys = np.repeat(packed_keys, counts.clip(max=2))
    is_repeat = np.diff(packed_keys, prepend=-1) == 0
    return (
        packed_keys >> 32,
        terms.dictionary.to_numpy()[packed_keys & (2**32 - 1)]
        | is_repeat * _REPEAT_BIT,
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.ListArray:
    rows, hashes = _encode_term_occurrences(*_extract_term_occurrences(texts))
    return _group_by_text(rows, hashes, len(texts))


def _build_term_matrix(terms: np.ndarray, texts: pa.Array) -> TermMatrix:
    rows, hashes = _extract_term_occurrences(texts)
    candidate_indices = pc.indices_nonzero(
        pc.is_in(hashes, pa.array(terms & ~_REPEAT_BIT))
    ).to_numpy()
    rows, hashes = _encode_term_occurrences(
        rows[candidate_indices], hashes[candidate_indices]
    )
    columns = pc.index_in(hashes, pa.array(terms))
    matched_indices = pc.indices_nonzero(columns.is_valid()).to_numpy()
    rows = rows[matched_indices]
    columns = columns.drop_null().to_numpy()
    order = np.lexsort(
        (columns, rows)
    )  # Keeps floating-point sums deterministic however the texts are batched.
    return TermMatrix(rows[order], columns[order], (len(texts), len(terms)))


def _term_indices_by_text(terms: np.ndarray, texts: pa.Array) -> pa.ListArray:
    matrix = _build_term_matrix(terms, texts)
    return _group_by_text(matrix.rows, matrix.columns, len(texts))


def _group_by_text(rows: np.ndarray, values: np.ndarray, n_texts: int) -> pa.ListArray:
    return to_list_array(values, sizes_to_offsets(np.bincount(rows, minlength=n_texts)))


def _predict_chain_probabilities(chain: ClassifierChain) -> Column:
    names = [f"{category}_probability" for category in chain.categories]

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        matrix = _build_term_matrix(chain.terms, texts)
        inputs = np.ones((len(texts), 1))
        for classifier in chain.links:
            inputs = np.column_stack(
                [inputs, _predict_proba(classifier, matrix, inputs)]
            )
        return pa.StructArray.from_arrays(list(inputs.T[1:]), names)

    return map_text_slices(
        predict_batch,
        "text",
        f"struct<{', '.join(f'`{name}`: double' for name in names)}>",
    )
