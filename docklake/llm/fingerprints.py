"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is treated as a set of lowercase words weighted by term frequency. A sample selects a word and a quantized
weight level using gamma variates that depend only on the word. Two texts produce the same sample with probability
equal to their generalised Jaccard similarity: the sum of per-word minimum counts divided by the sum of maximum counts.

Each word's hash indexes its three variates in a large precomputed table. Tasks then need only basic arithmetic, which
is fast and bit-for-bit reproducible across machines. No shuffle is required.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring

from docklake.llm.texts import (
    to_binary_array,
    extract_terms,
    mix_hash64,
    map_text_slices,
)

NUM_SAMPLES = 64

_SAMPLE_BYTES = 4
_TABLE_BITS = 14
_WORD_BATCH_SIZE = 1024


def fingerprint_documents(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    num_samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Add ``output_col``, a binary fingerprint of the full text in ``text_col`` with ``num_samples`` four-byte samples.

    Fingerprints are comparable only if computed with the same ``num_samples`` and ``seed``. Null texts and texts with
    no words get an all-zero fingerprint. All rows are preserved, and an existing ``output_col`` is replaced.
    """
    variates = documents.sparkSession.sparkContext.broadcast(
        _draw_variates(num_samples, seed)
    )
    return documents.withColumn(
        output_col,
        map_text_slices(partial(_compute_fingerprints, variates), text_col, "binary"),
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = sequence(lit(1), length(left), lit(_SAMPLE_BYTES))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, _SAMPLE_BYTES)
        == substring(right, pos, _SAMPLE_BYTES),
    )
    return size(matches) / size(starts)


def _draw_variates(num_samples: int, seed: int) -> np.ndarray:
    """Build lookup tables for the step r, the log of the scale c and a uniform offset, where r, c ~ Gamma(2, 1)."""
    shape = (5, 2**_TABLE_BITS, num_samples)
    hashes = mix_hash64(
        mix_hash64(np.array([seed], np.uint64))
        + np.arange(np.prod(shape), dtype=np.uint64)
    )
    uniform = (((hashes >> 40) + 0.5) / 2**24).reshape(shape)
    step = -np.log(uniform[0] * uniform[1])
    scale = -np.log(uniform[2] * uniform[3])
    return np.array([step, np.log(scale), uniform[4]], np.float32)


def _compute_fingerprints(variates: Broadcast, texts: pa.Array) -> pa.Array:
    terms = extract_terms(texts, lambda character: not character.isspace())
    hashes_by_text = np.split(
        terms.hash_spans(terms.starts, terms.ends), terms.offsets[1:-1]
    )
    word_hashes, levels = zip(
        *(
            _sample_weighted_minhash(
                variates.value, *np.unique(hashes, return_counts=True)
            )
            for hashes in hashes_by_text
        )
    )
    signatures = mix_hash64(
        np.array(word_hashes) + np.array(levels).astype(np.uint64)
    ).astype(">u4")
    signatures[np.diff(terms.offsets) == 0] = 0
    return to_binary_array(
        signatures.view(np.uint8).ravel(),
        np.arange(len(texts) + 1) * signatures[0].nbytes,
    )


def _sample_weighted_minhash(
    variates: np.ndarray, word_hashes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and quantized weight level of the minimum-cost word for each sample."""
    sample_ids = np.arange(variates.shape[2])
    min_cost = np.full(len(sample_ids), np.inf)
    best_hashes = np.zeros(len(sample_ids), np.uint64)
    best_levels = np.zeros(len(sample_ids))
    for start in range(0, len(word_hashes), _WORD_BATCH_SIZE):
        batch = word_hashes[start : start + _WORD_BATCH_SIZE]
        step, cost, offset = (
            table.take(
                (batch.view(np.int64) >> i * _TABLE_BITS) & (2**_TABLE_BITS - 1), axis=0
            )
            for i, table in enumerate(variates)
        )
        log_weights = np.log(weights[start : start + _WORD_BATCH_SIZE]).astype(
            np.float32
        )
        level = np.floor(log_weights[:, None] / step + offset)
        cost -= step * (level - offset + 1)
        best_idx = cost.argmin(axis=0)
        improved = np.flatnonzero(cost[best_idx, sample_ids] < min_cost)
        best_idx = best_idx[improved]
        min_cost[improved], best_hashes[improved], best_levels[improved] = (
            cost[best_idx, improved],
            batch[best_idx],
            level[best_idx, improved],
        )
    return best_hashes, best_levels
