"""URL filtering: rules classify the URLs they match, and two character-level language models classify the rest.

One model is trained on the URLs that the rules allow and one on those that they block. Both are variable-order Markov
models with Witten-Bell smoothing. A URL's score is its per-character log-likelihood ratio, which is calibrated to a
probability on held-out URLs. Rows are processed only with built-in Spark functions.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    exp,
    explode,
    left,
    lit,
    log,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    unhex,
    when,
)

from docklake.operators.skew import lookup_join, materialize_lookup
from docklake.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"

_VERDICTS = (ALLOW, BLOCK)
_FOLDS = 5

# URLs are lowercased for the models, so uppercase letters can serve as the start, end, digit and rare-symbol tokens.
_START, _END, _DIGIT, _RARE = "S", "E", "D", "R"
_PUNCTUATION = "./?#&=_%:@~+-"
_ALPHABET_SIZE = len(string.ascii_lowercase + _PUNCTUATION + _END + _DIGIT + _RARE)

_MIN_VARIANCE = 1e-6


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if it is missing."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the rule listed first."""
    if invalid_verdicts := {rule.verdict for rule in rules} - set(_VERDICTS):
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}")
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    min_context_count: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability`` for each ``url``.

    The longest matching rule sets the verdict. If none matches, a URL is blocked when its probability exceeds
    ``threshold``. Each character is predicted from up to ``order`` preceding characters, ignoring contexts that occur
    fewer than ``min_context_count`` times in a model's training data.

    A null URL is treated as an empty string. Training needs both allowed and blocked URLs; otherwise the probability
    is 0. All rows are preserved and counted, including duplicates, and existing columns with these names are replaced.
    """
    host, path = parse_host_and_path(col("url"))
    parsed_pages = pages.select(
        struct("*").alias("page"),
        host.alias("host"),
        path.alias("path"),
        _normalize_url(col("url"), order).alias("spelling"),
    ).withColumns(
        {
            "rule": match_longest_rule(col("host"), col("path"), rules),
            "key": unhex(md5("spelling")),
        }
    )

    verdict_counts = [
        count_if(col("rule.verdict") == verdict).alias(verdict) for verdict in _VERDICTS
    ]
    held_out = (crc32("key") % _FOLDS == 0).alias("held_out")
    distinct_urls = materialize(
        parsed_pages.groupBy("key", "spelling")
        .agg(*verdict_counts)
        .select("*", held_out),
        "spellings",
    )
    ngram_array = regexp_extract_all("spelling", lit(f"(?=(.{{{order + 1}}}))"), 1)
    ngrams = distinct_urls.select(
        "key", "held_out", *_VERDICTS, explode(ngram_array).alias("gram")
    )

    log_ratios = materialize_lookup(_ngram_log_ratios(ngrams, order, min_context_count))
    scores = lookup_join(ngrams, log_ratios, ["gram"]).groupBy(
        "key", "held_out", *_VERDICTS
    )
    scores, moments = materialize_with_metric(
        scores.agg(avg("log_ratio").alias("log_ratio")), "scores", _score_moments()
    )
    probability = _calibrate_score(col("log_ratio"), moments)

    predicted_verdict = when(probability > threshold, BLOCK).otherwise(ALLOW)
    new_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", predicted_verdict),
        "log_ratio": col("log_ratio"),
        "block_probability": probability,
    }
    return lookup_join(
        parsed_pages, materialize_lookup(scores.select("key", "log_ratio")), ["key"]
    ).select(
        *(
            col("page")[name].alias(name)
            for name in pages.columns
            if name.lower() not in new_cols
        ),
        *(column.alias(name) for name, column in new_cols.items()),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column, order: int) -> Column:
    """Strip the scheme, map the URL to the models' reduced alphabet, and pad it with start and end tokens."""
    without_scheme = _ascii_lower(
        regexp_replace(coalesce(url, lit("")), "^[A-Za-z]+://", "")
    )
    normalized = regexp_replace(without_scheme, f"[^a-z0-9{_PUNCTUATION}]", _RARE)
    return concat(
        lit(_START * order), regexp_replace(normalized, "[0-9]", _DIGIT), lit(_END)
    )


def _ngram_log_ratios(
    ngrams: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of the last character of each distinct n-gram."""
    training_counts = [
        F.sum(when(col("held_out"), 0).otherwise(col(verdict))).alias(verdict)
        for verdict in _VERDICTS
    ]
    suffix = right("gram", col("length") + 1)
    suffixes = (
        materialize(ngrams.groupBy("gram").agg(*training_counts), "grams")
        .withColumn("length", explode(sequence(lit(0), lit(order))))
        .withColumns({"suffix": suffix, "context": left(suffix, "length")})
    )
    suffix_counts = materialize_lookup(
        suffixes.groupBy("context", "suffix").agg(
            *(F.sum(name).alias(name) for name in _VERDICTS)
        )
    )
    context_stats = suffix_counts.rows.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in _VERDICTS),
        *(
            count_if(col(verdict) > 0).alias(f"{verdict}_followers")
            for verdict in _VERDICTS
        ),
    )
    ngram_stats = lookup_join(
        suffixes.drop(*_VERDICTS), suffix_counts, ["context", "suffix"]
    )
    ngram_stats = lookup_join(
        ngram_stats, materialize_lookup(context_stats), ["context"]
    )
    levels = sort_array(
        collect_list(struct("length", *_VERDICTS, *context_stats.columns[1:]))
    )

    def smoothed_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            n_continuations = level[f"{verdict}_followers"]
            interpolated = (level[verdict] + n_continuations * lower_order_prob) / (
                total + n_continuations
            )
            return when(total >= max(min_context_count, 1), interpolated).otherwise(
                lower_order_prob
            )

        return aggregate("levels", lit(1 / _ALPHABET_SIZE), interpolate)

    log_ratio = log(smoothed_probability(BLOCK) / smoothed_probability(ALLOW))
    return (
        ngram_stats.groupBy("gram")
        .agg(levels.alias("levels"))
        .select("gram", log_ratio.alias("log_ratio"))
    )


def _score_moments() -> Column:
    """Aggregate the count, sum and sum of squares of each verdict's scores, first for held-out URLs, then for all."""

    def verdict_moments(verdict: str, condition: Column) -> Column:
        terms = (
            when(condition, col(verdict) * F.pow("log_ratio", power))
            for power in range(3)
        )
        return array(*(coalesce(F.sum(term), lit(0.0)) for term in terms))

    return array(
        *(
            array(verdict_moments(ALLOW, cond), verdict_moments(BLOCK, cond))
            for cond in (col("held_out"), lit(True))
        )
    )


def _calibrate_score(score: Column, moments: list) -> Column:
    """Convert a score to a block probability, assuming each verdict's scores are Gaussian with a shared variance.

    Calibrates on the held-out URLs, falling back to all rule-matched URLs if the held-out set lacks either verdict.
    """
    for (n_allowed, allowed_sum, allowed_sum_sq), (
        n_blocked,
        blocked_sum,
        blocked_sum_sq,
    ) in moments:
        if n_allowed and n_blocked:
            allowed_mean = allowed_sum / n_allowed
            blocked_mean = blocked_sum / n_blocked
            scatter = (
                allowed_sum_sq
                - allowed_mean * allowed_sum
                + blocked_sum_sq
                - blocked_mean * blocked_sum
            )
            slope = max(blocked_mean - allowed_mean, 0) / max(
                scatter / (n_allowed + n_blocked), _MIN_VARIANCE
            )
            return 1 / (
                1
                + exp(
                    math.log(n_allowed / n_blocked)
                    - slope * (score - (allowed_mean + blocked_mean) / 2)
                )
            )
    return lit(0.0)
