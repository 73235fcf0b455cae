"""BPE encoding using a distinct-word lookup table, and decoding using a vocabulary join.

Each distinct word in the corpus is encoded once, and its token ids are joined back to every occurrence. The table
grows with the corpus and word frequencies are heavily skewed, so the join is split in two. A bounded set of frequent
words is broadcast. The remaining words, which have no hot keys, are shuffled by word and then regrouped by document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer, decoders

from docklake.llm.texts import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
    map_text_slices,
    offsets_to_segment_ids,
    iter_slices,
)
from docklake.llm.tokenizer import (
    SLICE_BYTES,
    BroadcastTokenizer,
    DictionaryEncodedWords,
    concatenate_ids,
)
from docklake.scratch import materialize

MAX_BROADCAST_WORDS = 2**19

_RARE_WORD_RANK = 0
"""Sentinel rank for words that are not in the broadcast table. Frequent word ranks start at 1."""

_RANK_BYTES = 3
_MAX_COUNTER_WORDS = 2**20
_SORTED_RUN_WORDS = 2**15

_IDS_PER_ROW = 8
"""Number of token ids joined per row when decoding, since an extra row costs far more than an extra lookup."""

# Bytes that a byte-level vocabulary maps to the code point with the same value.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full ``text``, without adding special tokens.

    At most ``broadcast_words`` short words are broadcast (about 25 MB by default); this only affects performance.
    Null or empty text yields no tokens. ``doc_id`` may be null or non-unique, duplicate rows are preserved, and other
    columns are ignored.
    """
    if broadcast_words >= 256**_RANK_BYTES:
        raise ValueError(f"broadcast_words must be below {256**_RANK_BYTES}")
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_file)
    # (doc_id, key) identifies a document. Skip the text hash when doc_id is unique, as it only adds shuffle volume.
    has_unique_ids = documents.agg(count_distinct("doc_id") == count("*")).first()[0]
    key = lit(0).cast("long") if has_unique_ids else xxhash64("text")
    keyed_df = documents.select(key.alias("key"), "doc_id", "text")
    frequent_words, frequent_ids = _broadcast_frequent_words(
        keyed_df, tokenizer, broadcast_words
    )

    position_schema = f"key long, doc_id {keyed_df.schema['doc_id'].dataType.simpleString()}, position int"
    rare_ids_df = (
        keyed_df.mapInArrow(
            partial(_extract_rare_words, tokenizer, frequent_words),
            f"{position_schema}, word binary",
        )
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            partial(_encode_sorted_words, tokenizer), f"{position_schema}, ids binary"
        )
        .groupBy(struct("key", "doc_id").alias("document"))
        .agg(sort_array(collect_set(struct("position", "ids"))).ids.alias("rare_ids"))
    )
    ranks = map_text_slices(
        partial(_pack_word_ranks, tokenizer, frequent_words),
        "text",
        "binary",
        SLICE_BYTES,
    )
    ranks_df = keyed_df.select(
        struct("key", "doc_id").alias("document"), ranks.alias("ranks")
    )
    assemble_ids = partial(
        _assemble_token_ids, frequent_ids, tokenizer.smallest_id_type
    )

    @arrow_udf("array<int>")
    def assemble_ids_udf(ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                assemble_ids(ranks[row_slice], rare_ids[row_slice])
                for row_slice in iter_slices(ranks)
            ]
        )

    joined_df = ranks_df.join(rare_ids_df, "document", "left")
    return joined_df.select(
        "document.doc_id", assemble_ids_udf("ranks", "rare_ids").alias("ids")
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Each token id is looked up in the broadcast vocabulary. A broadcast join preserves partitioning and row order, so
    the token pieces can be concatenated without a shuffle.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. All rows and other columns
    are preserved, except that an existing ``text`` column is replaced.
    """
    spark = encoded_df.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    is_byte_level = isinstance(tokenizer.decoder, decoders.ByteLevel)
    if tokenizer.decoder is not None and not is_byte_level:
        raise ValueError(
            f"{tokenizer_file} has a decoder that does more than put pieces together"
        )
    vocabulary = tokenizer.get_vocab()
    pieces = (
        _decode_byte_tokens(list(vocabulary))
        if is_byte_level
        else [f" {token}".encode() for token in vocabulary]
    )
    vocab_df = spark.createDataFrame(
        pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})
    )
    vocab_df = materialize(vocab_df.coalesce(1), "vocabulary")

    passthrough_cols = [
        name for name in encoded_df.columns if name.lower() not in ("ids", "text")
    ]
    row = struct(
        lit(True),
        *(
            encoded_df[f"`{name}`"].alias(f"field{i}")
            for i, name in enumerate(passthrough_cols)
        ),
    )
    starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(_IDS_PER_ROW))
    id_chunks = transform(starts, lambda start: F.slice("ids", start, _IDS_PER_ROW))
    joined_df = encoded_df.select(
        row.alias("row"), posexplode(id_chunks).alias("position", "run")
    )
    slots = range(_IDS_PER_ROW)
    for slot in slots:
        lookup_df = broadcast(vocab_df.toDF(f"id{slot}", f"piece{slot}"))
        joined_df = joined_df.join(
            lookup_df, get("run", slot) == col(f"id{slot}"), "left"
        )
    joined_df = joined_df.select(
        when(col("position") == 0, col("row")).alias("row"),
        concat(*(coalesce(f"piece{slot}", lit(b"")) for slot in slots)).alias("piece"),
    )
    schema = joined_df.select("row", col("piece").cast("string").alias("text")).schema
    return joined_df.mapInArrow(
        partial(_concatenate_pieces, 0 if is_byte_level else 1), schema
    ).select(
        *(col(f"row.field{i}").alias(name) for i, name in enumerate(passthrough_cols)),
        "text",
    )


def _broadcast_frequent_words(
    keyed_df: DataFrame, tokenizer: BroadcastTokenizer, limit: int
) -> tuple[Broadcast, Broadcast]:
    """Broadcast up to ``limit`` words and their token ids, in descending order of frequency."""
    counts_df = keyed_df.select("text").mapInArrow(
        partial(_find_repeated_words, tokenizer), "word binary, count long"
    )
    counts_df = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )

    # Find the count cutoff with a histogram. Sorting would send every task's top words to a single partition.
    bucket = floor(4 * log2("count")).alias("level")
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    cutoff_idx = np.searchsorted(
        np.cumsum([num_words for _, num_words in histogram]), limit, "right"
    )
    frequent_df = (
        counts_df.filter(bucket > histogram[cutoff_idx]["level"])
        if cutoff_idx < len(histogram)
        else counts_df
    )

    @arrow_udf("array<int>")
    def encode_words_udf(words: pa.Array) -> pa.Array:
        return tokenizer.worker_cache(0).ids(words)

    table = (
        frequent_df.withColumn("ids", encode_words_udf("word"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return tuple(
        keyed_df.sparkSession.sparkContext.broadcast(table[name].combine_chunks())
        for name in ("word", "ids")
    )


def _find_repeated_words(
    tokenizer: BroadcastTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield broadcast candidates: short words that a task sees more than once before flushing its counter."""
    word_counts = None
    is_repeated = pc.field("count") > 1
    for batch in batches:
        if word_counts is not None and len(word_counts) > _MAX_COUNTER_WORDS:
            yield from word_counts.filter(is_repeated).to_batches()
            word_counts = None
        word_counts = tokenizer.count_short_words(batch["text"], word_counts)
    if word_counts is not None:
        yield from word_counts.filter(is_repeated).to_batches()


def _lookup_word_ranks(
    words: DictionaryEncodedWords, frequent: pa.BinaryArray
) -> np.ndarray:
    """Return the frequency rank of the word at each position."""
    match_indices = pc.index_in(frequent, words.distinct)
    ranks = np.full(len(words.distinct), _RARE_WORD_RANK, "<u4")
    ranks[match_indices.drop_null().to_numpy()] = (
        pc.indices_nonzero(match_indices.is_valid()).to_numpy() + 1
    )
    return ranks[words.codes]


def _extract_rare_words(
    tokenizer: BroadcastTokenizer,
    frequent: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], SLICE_BYTES):
            words = tokenizer.split(batch["text"][row_slice])
            rare_indices = np.flatnonzero(
                _lookup_word_ranks(words, frequent.value) == _RARE_WORD_RANK
            )
            row_indices = offsets_to_segment_ids(
                np.searchsorted(rare_indices, words.offsets)
            )
            occurrences = batch[row_slice].drop_columns("text").take(row_indices)
            occurrences = occurrences.append_column(
                "position",
                pa.array(rare_indices - words.offsets[row_indices], pa.int32()),
            )
            yield occurrences.append_column(
                "word", words.distinct.take(words.codes[rare_indices])
            )


def _encode_sorted_words(
    tokenizer: BroadcastTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each run of identical words once. The cache avoids re-encoding a run that spans batches."""
    cache = tokenizer.worker_cache(_SORTED_RUN_WORDS)
    for batch in batches:
        words = batch["word"].dictionary_encode()
        ids = cache.ids(words.dictionary)
        downcast_ids = ids.values.to_numpy().astype(tokenizer.smallest_id_type)
        packed_ids = to_binary_array(
            downcast_ids.view(np.uint8), ids.offsets.to_numpy() * downcast_ids.itemsize
        )
        yield batch.drop_columns("word").append_column(
            "ids", packed_ids.take(words.indices)
        )


def _pack_word_ranks(
    tokenizer: BroadcastTokenizer, frequent: Broadcast, texts: pa.Array
) -> pa.Array:
    """Compress each text's word ranks in byte-plane order, so they can be shuffled instead of the text."""
    words = tokenizer.split(texts)
    compressor = zstandard.ZstdCompressor(level=1)
    planes = (
        _lookup_word_ranks(words, frequent.value)
        .view(np.uint8)
        .reshape(-1, 4)[:, :_RANK_BYTES]
    )
    return pa.array(
        [
            compressor.compress(doc_planes.tobytes("F"))
            for doc_planes in np.split(planes, words.offsets[1:-1])
        ]
    )


def _assemble_token_ids(
    frequent_ids: Broadcast,
    id_type: np.dtype,
    packed_ranks: pa.Array,
    rare_ids: pa.Array,
) -> pa.ListArray:
    """Merge frequent and rare words' token ids in word order. Each text's ``rare_ids`` must be sorted by position."""
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, packed_ranks.to_pylist()
    )
    planes = [
        np.frombuffer(buffer, np.uint8).reshape(_RANK_BYTES, -1)
        for buffer in decompressed
    ]
    ranks = sum(
        plane.astype(np.int32) << 8 * byte_idx
        for byte_idx, plane in enumerate(np.hstack(planes))
    )
    is_rare = ranks == _RARE_WORD_RANK
    data, offsets = get_bytes_and_offsets(rare_ids.flatten())
    rare_id_lists = to_list_array(
        data.view(id_type).astype(np.int32), offsets // id_type.itemsize
    )
    ids = pa.concat_arrays(
        [
            frequent_ids.value.take(ranks[~is_rare] - 1).cast(rare_id_lists.type),
            rare_id_lists,
        ]
    )
    codes = np.empty(len(ranks), np.int64)
    codes[np.argsort(is_rare, kind="stable")] = np.arange(len(ranks))
    return concatenate_ids(
        ids, codes, sizes_to_offsets([doc_planes.shape[1] for doc_planes in planes])
    )


def _decode_byte_tokens(tokens: list[str]) -> list[bytes]:
    """Convert byte-level tokens to raw bytes. Unprintable bytes map to consecutive code points starting at U+0100."""
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }
    return [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]


def _concatenate_pieces(
    separator_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate token pieces into texts. A non-null ``row`` starts a new text, which may span multiple batches."""

    def build_batch(rows: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        strings = [text[separator_bytes:].decode(errors="replace") for text in texts]
        return pa.record_batch({"row": rows, "text": pa.array(strings, pa.string())})

    pending_row, pending_text = None, []
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["piece"])
        starts = pc.indices_nonzero(batch["row"].is_valid()).to_numpy()
        continuation, *texts = to_binary_array(
            data, np.concatenate([[0], offsets[starts], offsets[-1:]])
        ).to_pylist()
        pending_text.append(continuation)
        if texts:
            rows = batch["row"].take(starts)
            if pending_row is not None:
                rows, texts = pa.concat_arrays([pending_row, rows]), [
                    b"".join(pending_text),
                    *texts,
                ]
            yield build_batch(rows[:-1], texts[:-1])
            pending_row, pending_text = rows[-1:], texts[-1:]
    if pending_row is not None:
        yield build_batch(pending_row, [b"".join(pending_text)])
