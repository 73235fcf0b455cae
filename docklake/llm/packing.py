"""Best-fit packing of tokenized documents into training sequences, splitting only documents that exceed the capacity.

Chunks of equal length are interchangeable, so the packing plan is built from a length histogram whose size is bounded
by the sequence capacity. Spark ranks the chunks within each length and joins them to the plan's slots. This packs the
whole corpus as a single bin packing problem and avoids the waste of packing each shard separately.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from docklake.llm.bin_patterns import BinPattern, plan_bins
from docklake.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_slices,
)
from docklake.llm.tokenizer import SLICE_BYTES, BroadcastTokenizer, concatenate_ids
from docklake.scratch import materialize

SEQUENCE_CAPACITY = 1024

_NUM_SHARDS = 2**16
"""Approximate number of shards used to rank chunks, plus one per length. Bounds the size of the broadcast tables."""

_MIN_SHARD_ROWS = 256
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of up to ``capacity`` tokens without a shuffle.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first chunk may be shorter than ``capacity``.

    Null or empty text yields only ``end_id``. ``doc_id`` may be null, duplicate rows are preserved, and other columns
    are ignored.
    """
    texts_df = documents.select("doc_id", "text")
    chunk_batches = partial(
        _tokenize_and_chunk,
        BroadcastTokenizer(documents.sparkSession, tokenizer_file),
        end_id,
        capacity,
    )
    return texts_df.mapInArrow(
        chunk_batches,
        f"doc_id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Pack chunks by ``length``, adding a zero-based ``sequence_id`` and a contiguous ``offset`` within the sequence.

    Lengths must be between 1 and ``capacity``. Every row gets a unique position, including duplicates. Rows of equal
    length are assigned by a hash of their columns. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    chunks = chunks.drop("sequence_id", "offset")
    hashable_cols = [
        f"`{name}`" for name, data_type in chunks.dtypes if "map<" not in data_type
    ]
    keyed_df = chunks.select(
        struct("*").alias("row"),
        col("length").cast("long").alias("length"),
        xxhash64(*hashable_cols).alias("content"),
        monotonically_increasing_id().alias("number"),
    )
    # Materialize so that the generated row ids are stable across task retries.
    materialized_df = materialize(keyed_df, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    ranked_df = _rank_within_length(
        materialized_df, max(_MIN_SHARD_ROWS, sum(counts.values()) // _NUM_SHARDS)
    )
    slots_df = broadcast(
        chunks.sparkSession.createDataFrame(
            _build_slot_table(plan_bins(counts, capacity))
        )
    )
    rank_in_slot = col("rank") - col("first_rank")
    return (
        ranked_df.join(slots_df, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            "row.*",
            (
                col("first_sequence")
                + call_function("div", rank_in_slot, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset") + rank_in_slot % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per ``sequence_id``, with concatenated ``ids``, ``doc_ids`` and ``offsets``.

    Trainers need the offsets to mask cross-document attention. The chunks per sequence are bounded by its token count.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_chunk(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cache = tokenizer.worker_cache()
    for batch in batches:
        for row_slice in iter_slices(batch["text"], SLICE_BYTES):
            words = tokenizer.split(batch["text"][row_slice])
            encoded = concatenate_ids(
                cache.ids(words.distinct), words.codes, words.offsets
            )
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<u4")
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            chunk_offsets = sizes_to_offsets(-(-token_counts // capacity))
            row_indices = offsets_to_segment_ids(chunk_offsets)
            chunk_indices = np.arange(len(row_indices)) - chunk_offsets[row_indices]
            ends = (
                (token_counts[row_indices] - 1) % capacity
                + 1
                + chunk_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.view(np.uint8), sizes_to_offsets(lengths) * ids.itemsize
                    ),
                }
            )


def _rank_within_length(chunks: DataFrame, rows_per_shard: int) -> DataFrame:
    """Add a zero-based ``rank`` within each length, sharding frequent lengths across tasks to avoid skew."""
    num_buckets = ceil(count("*") / rows_per_shard)
    shard_counts_df = chunks.groupBy("length").agg(num_buckets.alias("shards"))
    # Duplicate rows share a hash, so salt them by row id. They are identical, so their order does not affect the output.
    hot_keys_df = (
        chunks.groupBy("content").agg(num_buckets.alias("salts")).filter("salts > 1")
    )
    salt = struct("content", pmod(xxhash64("number"), "salts").alias("hand"))
    sharded_df = chunks.join(broadcast(shard_counts_df), "length").join(
        broadcast(hot_keys_df), "content", "left"
    )
    sharded_df = sharded_df.withColumn(
        "shard", struct(pmod("content", "shards"), when(col("salts") > 1, salt))
    )

    keys = ["length", "shard"]
    length_window = Window.partitionBy("length").orderBy("shard")
    offsets_df = (
        sharded_df.groupBy(*keys)
        .count()
        .select(
            *keys, (F.sum("count").over(length_window) - col("count")).alias("base")
        )
    )
    rank_in_shard = row_number().over(
        Window.partitionBy(*keys).orderBy("content", "number")
    )
    return sharded_df.join(broadcast(offsets_df), keys).withColumn(
        "rank", col("base") + rank_in_shard - 1
    )


def _build_slot_table(patterns: Sequence[BinPattern]) -> pa.Table:
    """Build one row per run in each bin pattern, with its chunk rank range and starting sequence id and offset."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for runs, num_bins in patterns:
        offset = 0
        for length, per_bin in runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_bin * num_bins,
                    per_bin,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_bin * num_bins
            offset += per_bin * length
        next_sequence_id += num_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
