"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram is encoded by binding its letter vectors, each rotated by its
position, and a profile bundles (sums) trigram vectors. A language's prototype is the profile of all its training text.
Each text is assigned the language whose prototype has the highest cosine similarity to its profile.

Trigrams are weighted by the rounded square root of their count. This stops repeated words and heavily duplicated texts
from dominating a profile, and keeps all sums integer-valued so that results do not depend on partitioning.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from docklake.llm.texts import (
    CodePointBuffer,
    to_list_array,
    lower_case,
    mix_hash64,
    map_text_slices,
    offsets_to_segment_ids,
    iter_slices,
    with_struct_fields,
)

UNDETERMINED = "und"
DIMENSIONS = 2048

_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 256


class LanguageModel(NamedTuple):
    """Alphabetically sorted languages and a matrix with one unit-norm prototype row per language."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_model(
    documents: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train one prototype per ``lang`` from all of its ``text``. Other columns are ignored.

    Rows with a null language or no letters are skipped, and duplicate rows are counted each time. The model size is
    the number of languages times ``dimensions``, regardless of corpus size.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")
    profile_sums = (
        documents.select("lang", "text")
        .dropna()
        .mapInArrow(_count_by_language, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_bundle_by_language, dimensions),
            "lang string, profile array<double>",
        )
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    prototypes = _normalize_rows(
        profile_sums["value"].to_numpy().reshape(-1, dimensions)
    )
    return LanguageModel(profile_sums["lang"].unique().to_pylist(), prototypes)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (cosine similarity clipped at 0), based only on the full ``text``.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. All rows are preserved, and existing columns with either name are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return with_struct_fields(
        documents,
        map_text_slices(
            partial(_predict_nearest_language, broadcast_model),
            "text",
            "lang_pred string, score double",
        ),
    )


def _count_trigrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and their counts per group of texts. One trigram is centred on each letter."""
    characters = CodePointBuffer(texts)
    letters = characters.map(
        lambda character: lower_case(character) if character.isalpha() else 0, np.int64
    )
    starts = np.flatnonzero(letters[1:-1] != 0)
    packed_trigrams = (
        (letters[:-2] << 2 * _LETTER_BITS)
        | (letters[1:-1] << _LETTER_BITS)
        | letters[2:]
    )
    codes, trigrams = pd.factorize(packed_trigrams[starts], size_hint=4096)
    flat_indices = (
        group_ids[offsets_to_segment_ids(np.searchsorted(starts, characters.offsets))]
        * len(trigrams)
        + codes
    )
    shape = (group_ids.max() + 1, len(trigrams))
    return trigrams, np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(
        shape
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a bit-packed vector. A set bit represents -1, so binding (multiplication) becomes XOR."""
    block_indices = np.arange(dimensions // 64, dtype=np.uint64)
    trigram_vectors = np.zeros((len(trigrams), len(block_indices)), np.uint64)
    for position in range(3):
        codes, letters = pd.factorize(
            (trigrams >> position * _LETTER_BITS) % 2**_LETTER_BITS
        )
        letter_vectors = mix_hash64(
            (letters.astype(np.uint64)[:, None] << 32) | block_indices
        )
        trigram_vectors ^= np.roll(letter_vectors, position, axis=1)[codes]
    return trigram_vectors


def _build_profiles(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int, dtype: type
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each row of ``counts``."""
    weights = np.rint(np.sqrt(counts.astype(dtype)))
    vectors = _encode_trigrams(trigrams, dimensions).view(np.uint8)
    negative_sums = np.zeros((len(counts), dimensions), dtype)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        nonzero_rows = np.flatnonzero(weights[:, batch].any(axis=1))
        negative_sums[nonzero_rows] += weights[nonzero_rows, batch] @ np.unpackbits(
            vectors[batch], axis=1
        ).astype(dtype)
    return weights.sum(axis=1, dtype=np.float64)[:, None] - 2 * negative_sums


def _normalize_rows(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            languages = batch["lang"][row_slice].dictionary_encode()
            trigrams, counts = _count_trigrams(
                batch["text"][row_slice], languages.indices.to_numpy().astype(np.int64)
            )
            lang_indices, trigram_indices = np.nonzero(counts)
            arrays = [
                languages.dictionary.take(lang_indices),
                trigrams[trigram_indices],
                counts[lang_indices, trigram_indices],
            ]
            yield pa.record_batch(arrays, names=["lang", "trigram", "count"])


def _bundle_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, group in batch.to_pandas().groupby("lang"):
            profile = _build_profiles(
                group["trigram"].to_numpy(),
                group["count"].to_numpy()[None],
                dimensions,
                np.float64,
            )
            yield pa.record_batch(
                {
                    "lang": [language],
                    "profile": to_list_array(profile[0], [0, dimensions]),
                }
            )


def _predict_nearest_language(model: Broadcast, texts: pa.Array) -> pa.StructArray:
    languages, prototypes = model.value
    trigrams, counts = _count_trigrams(texts, np.arange(len(texts)))
    profiles = _normalize_rows(
        _build_profiles(trigrams, counts, prototypes.shape[1], np.float32)
    )
    # Append a sentinel score for UNDETERMINED, which is the maximum only if there are no trigrams or no languages.
    undetermined_scores = np.where(counts.any(axis=1), -2.0, 2.0)
    similarities = np.column_stack(
        [np.einsum("td,ld->tl", profiles, prototypes), undetermined_scores]
    )
    best_idx = similarities.argmax(axis=1)
    scores = np.where(best_idx < len(languages), similarities.max(axis=1).clip(0, 1), 0)
    return pa.StructArray.from_arrays(
        [pa.array([*languages, UNDETERMINED]).take(best_idx), scores],
        ["lang_pred", "score"],
    )
