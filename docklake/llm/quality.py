"""Quality filtering with weak supervision.

Each rule labels a text as good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979) estimates each
rule's accuracy on good and bad texts from the votes alone, and texts are filtered by their posterior probability of
being good. A text that fails one rule can therefore still pass if more reliable rules label it good.

Rows are processed with built-in Spark functions only. Each text is read once and never shuffled. Fitting needs only the
number of texts per vote pattern, and there are at most 3^n patterns for n rules.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docklake.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

GOOD, ABSTAIN, BAD = 1, 0, -1

_ALPHANUMERIC = r"\p{L}\p{M}\p{N}"
_PUNCTUATION_PATTERN = rf"[^{_ALPHANUMERIC}\s]"
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)]*\s*$"""


class QualityRule(NamedTuple):
    """SQL predicates on `compute_text_statistics` columns. ``bad`` takes precedence; abstains if neither matches."""

    name: str
    good: str
    bad: str


DEFAULT_QUALITY_RULES = (
    QualityRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters", "n_letters >= 0.92 * word_chars", "n_letters < 0.8 * word_chars"
    ),
    QualityRule(
        "capitals", "n_capitals <= 0.1 * n_letters", "n_capitals > 0.5 * n_letters"
    ),
    QualityRule(
        "digits", "n_digits <= 0.05 * word_chars", "n_digits > 0.25 * word_chars"
    ),
    QualityRule(
        "odd_words", "n_odd_words <= 0.05 * n_words", "n_odd_words > 0.15 * n_words"
    ),
    QualityRule(
        "short_words", "n_short_words >= 0.2 * n_words", "n_short_words < 0.1 * n_words"
    ),
    QualityRule(
        "word_length",
        "word_chars BETWEEN 4.5 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    QualityRule(
        "finished_lines",
        "n_finished_lines >= 0.95 * n_lines",
        "n_finished_lines < 0.5 * n_lines",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
)

# Priors: most texts are good, and a rule rarely rejects a good text but may often miss a bad one. The prior weight
# is 1% of the corpus size plus a fixed pseudo-count, so that a corpus with no low-quality texts is not artificially
# split into two classes.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.5
_PRIOR_SHARE, _PRIOR_TEXTS = 0.01, 10
_MAX_STEPS, _TOLERANCE = 1_000, 1e-9


class LabelModel(NamedTuple):
    """The fraction of good texts and each rule's accuracy on good (``on_good``) and bad (``on_bad``) texts."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and the log-odds weights of each rule's good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.on_good / (1 - self.on_bad)).clip(min=0),
            np.log((1 - self.on_good) / self.on_bad).clip(max=0),
        )

    def posterior(self, votes: Column) -> Column:
        logit, good_weights, bad_weights = self.log_odds()
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            logit += (
                when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-logit))


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, `compute_text_statistics`, ``base_failed``, ``kept``, ``quality_probability`` and ``votes``.

    A text fails the base checks if it has fewer than `MIN_WORDS` words, or if more than `MAX_REPEAT_PERCENT` percent of
    them are in repeated trigrams. It is kept if it passes these checks and its probability is at least ``threshold``.

    Null text is treated as empty: all counts are 0, the base checks fail and every rule abstains. Duplicate rows are
    preserved and count towards the model fit, ``doc_id`` may be null, and other columns are ignored.
    """
    return _apply_quality_rules(
        compute_text_statistics(documents, col("doc_id")), rules, threshold
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as ``kept``, with exactly the input columns."""
    stats_df = compute_text_statistics(documents, struct("*").alias("document"))
    return (
        _apply_quality_rules(stats_df, rules, threshold)
        .filter("kept")
        .select("document.*")
    )


def compute_text_statistics(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col`` and the following counts for each ``text``. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any word trigram that occurs more than once in the text.
    - ``n_letters``, ``n_capitals`` and ``n_digits``.
    - ``n_short_words``: words of up to three letters, a language-agnostic proxy for stop words.
    - ``n_odd_words``: words that end in two punctuation marks or consist of a single one.
    - ``n_lines`` and ``n_finished_lines``: non-blank lines, and those that end in terminal punctuation.
    """
    text = coalesce("text", lit(""))
    words = col("words")

    def count_matches(source: Column | str, pattern: str) -> Column:
        return regexp_count(source, lit(pattern))

    # Project arrays in separate steps because they are reused. Spark would otherwise recompute them for every element.
    tokenized_df = documents.select(
        passthrough_col,
        text.alias("text"),
        array_remove(split(text, r"\s"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_replace(text, r"[a-z\s\p{Ll}]+", "").alias("others"),
    )
    word_chars = length(concat_ws("", words))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches("others", "[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size("repeat_places"),
        "n_letters": word_chars
        - count_matches("others", _PUNCTUATION_PATTERN)
        - count_matches("others", r"\p{N}"),
        "n_capitals": count_matches("others", r"\p{Lu}"),
        "n_digits": count_matches("others", r"\p{N}"),
        "n_short_words": count_matches(
            concat(lit(" "), "text"), r"\s\p{L}{1,3}+(?!\S)"
        ),
        "n_odd_words": count_matches(
            concat(lit(" "), "text", lit(" ")),
            rf"\s(?<=[^{_ALPHANUMERIC}]{_PUNCTUATION_PATTERN}\s)",
        ),
        "n_lines": size("lines"),
        "n_finished_lines": size(
            F.filter(
                "lines", lambda line: right(line, lit(4)).rlike(_SENTENCE_END_PATTERN)
            )
        ),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeated_word_positions(tokenized_df).select(
        tokenized_df.columns[0], *count_cols
    )


def _with_repeated_word_positions(tokenized_df: DataFrame) -> DataFrame:
    """Add ``repeat_places``, the positions of the ``words`` that belong to a repeated trigram.

    Sorting integer keys that pack each trigram's hash and position is cheap and leaves few candidates. Only those are
    compared by their words, so the result is exact and takes O(n log n) time for a text of n words.
    """
    words = col("words")

    def build_trigram_key(word: Column, position: Column) -> Column:
        return (
            shiftleft(xxhash64(word, words[position + 1], words[position + 2]), 32)
            + position
        )

    def lookup_trigram(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, position + 1, 3)).alias("words"),
            position.alias("place"),
        )

    keys = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram_key
    )
    candidates = transform(
        _find_adjacent_duplicates(col("keys"), lambda key: shiftright(key, 32)),
        lookup_trigram,
    )
    duplicates = _find_adjacent_duplicates(
        col("candidates"), lambda candidate: candidate.words
    )
    positions = flatten(
        transform(
            duplicates.place,
            lambda position: array(position, position + 1, position + 2),
        )
    )
    return (
        tokenized_df.withColumn("keys", sort_array(keys))
        .withColumn("candidates", sort_array(candidates))
        .withColumn("repeat_places", array_distinct(positions))
    )


def _find_adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        return key_fn(item).isin(
            key_fn(get(sorted_array, index - 1)), key_fn(get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, has_adjacent_duplicate)


def _apply_quality_rules(
    stats_df: DataFrame, rules: Sequence[QualityRule], threshold: float
) -> DataFrame:
    def evaluate_rule(rule: QualityRule) -> Column:
        vote = (
            when(col("n_words") == 0, ABSTAIN)
            .when(expr(rule.bad), BAD)
            .when(expr(rule.good), GOOD)
        )
        return vote.otherwise(ABSTAIN)

    if not rules:
        raise ValueError("At least one rule is needed")
    votes_df = materialize(stats_df, "statistics").withColumn(
        "votes", array(*map(evaluate_rule, rules))
    )
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern["votes"] for pattern in patterns]).reshape(-1, len(rules))
    model = fit_label_model(votes, np.array([pattern["count"] for pattern in patterns]))

    n_words = col("n_words")
    probability = model.posterior(col("votes"))
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return votes_df.select(
        *stats_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= threshold)).alias("kept"),
        probability.alias("quality_probability"),
        struct(
            *(col("votes")[i].alias(rule.name) for i, rule in enumerate(rules))
        ).alias("votes"),
    )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate rule accuracies with EM from ``votes`` (one pattern per row) and ``counts`` (texts per pattern)."""
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)
    has_vote = good_votes + bad_votes
    prior_weight = _PRIOR_TEXTS + _PRIOR_SHARE * counts.sum()
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        *(np.full(votes.shape[1], p) for p in (_PRIOR_ON_GOOD, _PRIOR_ON_BAD)),
    )
    for _ in range(_MAX_STEPS):
        prior_logit, good_weights, bad_weights = model.log_odds()
        expected_good = counts / (
            1
            + np.exp(-prior_logit - good_votes @ good_weights - bad_votes @ bad_weights)
        )
        expected_bad = counts - expected_good
        previous_params = np.hstack(model)
        model = LabelModel(
            (expected_good.sum() + prior_weight * _PRIOR_GOOD_SHARE)
            / (counts.sum() + prior_weight),
            (expected_good @ good_votes + prior_weight * _PRIOR_ON_GOOD)
            / (expected_good @ has_vote + prior_weight),
            (expected_bad @ bad_votes + prior_weight * _PRIOR_ON_BAD)
            / (expected_bad @ has_vote + prior_weight),
        )
        if np.abs(np.hstack(model) - previous_params).max() < _TOLERANCE:
            break
    return model
