"""Exact token counts using a two-tier map-side lookup. Pre-tokens are never shuffled.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Misses are encoded through the
second tier, the Python worker's cache. The tiers affect only performance, never the resulting counts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from docklake.llm.texts import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    map_text_slices,
    make_span_hasher,
)
from docklake.llm.tokenizer import CACHED_WORDS, SLICE_BYTES, BroadcastTokenizer

MAX_TABLE_WORDS = 2**17
SAMPLE_DOCUMENTS = 5_000

_SLOTS_PER_WORD = 4


def count_tokens(
    documents_df: DataFrame,
    tokenizer_file: str,
    table_words: int = MAX_TABLE_WORDS,
    sample_size: int = SAMPLE_DOCUMENTS,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of the full ``text``, without adding special tokens.

    The broadcast table holds at most ``table_words`` short pre-tokens (7 MB by default) and is built from a random
    sample of about ``sample_size`` rows. Each worker caches up to ``cached_words`` more.

    Null or empty text has 0 tokens. All rows are preserved, and any existing ``n_tokens`` column is replaced.
    """
    spark = documents_df.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    sample_df = documents_df.select("text").sample(
        min(1.0, sample_size / max(documents_df.count(), 1)), seed=0
    )
    frequent_words_df = sample_df.repartition(1).mapInArrow(
        partial(_find_frequent_words, tokenizer, table_words), "word binary, length int"
    )
    table = spark.sparkContext.broadcast(_build_hash_table(frequent_words_df.toArrow()))
    count_batch = partial(_count_batch_tokens, tokenizer, table, cached_words)
    return documents_df.withColumn(
        "n_tokens", map_text_slices(count_batch, "text", "long", SLICE_BYTES)
    )


def _find_frequent_words(
    tokenizer: BroadcastTokenizer, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the most frequent short words and their token counts, in descending order of frequency."""
    word_counts = pa.table(
        {"word": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        word_counts = tokenizer.count_short_words(batch["text"], word_counts).sort_by(
            [("count", "descending")]
        )[: 2 * limit]
    frequent_words = word_counts["word"][:limit].combine_chunks()
    yield pa.record_batch(
        {
            "word": frequent_words,
            "length": tokenizer.worker_cache(0).ids(frequent_words).value_lengths(),
        }
    )


def _hash_to_slots(words: pa.BinaryArray, n_slots: int) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    return (
        make_span_hasher(data)(offsets[:-1], offsets[1:]) % np.uint64(n_slots)
    ).astype(np.int64)


def _build_hash_table(frequent_words: pa.Table) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the word and token count for each slot. On a hash collision, only the most frequent word is stored."""
    words = frequent_words["word"].combine_chunks()
    n_slots = _SLOTS_PER_WORD * len(frequent_words) + 1
    occupied_slots, first_indices = np.unique(
        _hash_to_slots(words, n_slots), return_index=True
    )
    word_indices = np.full(n_slots, -1)
    word_indices[occupied_slots] = first_indices
    word_indices = pa.array(word_indices, mask=word_indices < 0)
    return words.take(word_indices).fill_null(b""), frequent_words["length"].take(
        word_indices
    ).fill_null(0).to_numpy().astype(np.uint8)


def _count_batch_tokens(
    tokenizer: BroadcastTokenizer, table: Broadcast, cached_words: int, texts: pa.Array
) -> pa.Array:
    (slot_words, slot_token_counts), words = table.value, tokenizer.split(texts)
    slots = _hash_to_slots(words.distinct, len(slot_words))
    token_counts = slot_token_counts[slots].astype(np.int32)
    misses = pc.indices_nonzero(
        pc.not_equal(slot_words.take(slots), words.distinct)
    ).to_numpy()
    token_counts[misses] = (
        tokenizer.worker_cache(cached_words)
        .ids(words.distinct.take(misses))
        .value_lengths()
    )
    return pa.array(np.diff(sizes_to_offsets(token_counts[words.codes])[words.offsets]))
