"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within a given radius if and only if their Hamming balls of half that radius intersect. Each
distinct fingerprint therefore emits all variants within half the radius, and fingerprints that share a variant become
candidate pairs, which are verified and linked.

At radius 4, each ball has 2,081 variants. The shuffle key is a variant's bit prefix: all variants of a fingerprint with
the same prefix are shuffled as one row and expanded by the receiving task. A bucket that is too large for one task,
whether from corpus size or from skew caused by many near-duplicates, is split using a longer prefix. Exact duplicates
share a fingerprint, so they are processed only once.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from docklake.llm.texts import map_text_slices
from docklake.operators.components import connected_components, contract_edges
from docklake.operators.skew import lookup_join, materialize_lookup, spread
from docklake.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MAX_BUCKET_VARIANTS = 2**21

_FINGERPRINT_BITS = 64
_SEED = 42
_PREFIX_LENGTHS = range(10, _FINGERPRINT_BITS + 1, 6)
"""Length of the bucket key in bits, initially and after each split."""

_SHINGLE_BATCH_SIZE = 2**15


def simhash(text_col: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each time. A text with fewer
    than ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return map_text_slices(compute_fingerprints, text_col, "long")


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text`` and the ``component_id`` of its group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    ``doc_id`` in the connected component, or null if all its ids are null. Blank texts are linked like any other.
    Duplicate rows are preserved, and other columns are ignored.
    """
    hashed_df = materialize(
        documents_df.select(
            "doc_id", simhash("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    labeled_df = _with_group_representative(hashed_df, col("doc_id"), max_distance)
    return labeled_df.select(
        "doc_id", "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group (see `find_near_duplicate_groups`), preserving the input columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the text, then by a
    unique row id so that identical rows are also deduplicated.
    """
    sort_keys = [
        isnull("doc_id"),
        col("doc_id"),
        xxhash64("text"),
        monotonically_increasing_id(),
    ]
    hashed_df = documents_df.select(
        struct("*").alias("document"),
        struct(
            *(key.alias(f"key{index}") for index, key in enumerate(sort_keys))
        ).alias("precedence"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    # Materialize so the generated row ids stay stable across task retries.
    labeled_df = _with_group_representative(
        materialize(hashed_df, "simhash"), col("precedence"), max_distance
    )
    return labeled_df.filter(col("precedence") == col("leader")).select("document.*")


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as the set of all pairs within ``max_distance``. No task expands more
    than ``max_variants`` variants at once, unless more fingerprints than that share a single variant.
    """
    radius = (max_distance + 1) // 2
    df = spread(fingerprints_df.select("fingerprint"), ["fingerprint"])
    df = df.withColumns({"prefix": lit(0).cast("long"), "flips": lit(radius)})
    finalized_dfs = []
    prev_depth = 0
    for depth in _PREFIX_LENGTHS:
        df = _extend_prefixes(df, prev_depth, depth, radius)
        prev_depth = depth
        variant_count = lit(
            [
                len(_generate_bit_masks(_FINGERPRINT_BITS - depth, flips))
                for flips in range(radius + 1)
            ]
        )[col("flips")]
        sizes_df = df.groupBy("prefix").agg(F.sum(variant_count).alias("variants"))
        oversized_buckets = (
            materialize_lookup(sizes_df.filter(col("variants") > max_variants))
            if depth < _FINGERPRINT_BITS
            else None
        )
        if oversized_buckets is None or not oversized_buckets.size_bytes:
            break
        df = lookup_join(df, oversized_buckets, ["prefix"], "left")
        finalized_dfs.append(df.filter("variants IS NULL").drop("variants"))
        df = materialize(df.filter("variants IS NOT NULL").drop("variants"), "crowded")
    buckets_df = spread(
        reduce(DataFrame.union, finalized_dfs, df).drop("flips"), ["depth", "prefix"]
    )

    def build_edges(key: tuple, bucket: pa.Table) -> pa.Table:
        return _link_bucket(
            key[0].as_py(),
            key[1].as_py(),
            bucket["fingerprint"].to_numpy(),
            max_distance,
        )

    return buckets_df.groupBy("depth", "prefix").applyInArrow(
        build_edges, "fingerprint long, partner long"
    )


def _with_group_representative(
    hashed_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``sort_key`` in the connected component of each ``fingerprint``."""
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    distinct_df = materialize(distinct_df, "fingerprints")
    roots_df = connected_components(
        link_fingerprints(distinct_df, max_distance).distinct()
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components_df = materialize(components_df, "fingerprints")

    # Most documents are in singleton groups. Excluding them keeps the lookup tables small.
    groups_df = (
        components_df.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("rows").alias("size"))
        .filter("size > 1")
    )
    representatives_df = lookup_join(
        components_df, materialize_lookup(groups_df.drop("size")), ["root"]
    ).select("fingerprint", "leader")
    labeled_df = lookup_join(
        hashed_df, materialize_lookup(representatives_df), ["fingerprint"], "left"
    )
    return labeled_df.withColumn("leader", coalesce("leader", sort_key))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _generate_bit_masks(n_bits: int, max_flips: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with at most ``max_flips`` bits set."""
    masks = np.zeros(1, np.uint64)
    for _ in range(max_flips):
        expanded = np.sort(
            np.append(
                masks,
                masks[:, None] | (np.uint64(1) << np.arange(n_bits, dtype=np.uint64)),
            )
        )
        masks = expanded[np.append(True, expanded[1:] != expanded[:-1])]
    return masks


def _extend_prefixes(
    df: DataFrame, prev_depth: int, depth: int, radius: int
) -> DataFrame:
    """Extend each ``prefix`` from ``prev_depth`` to ``depth`` bits, with one row per extension its ``flips`` allow."""
    n_bits = depth - prev_depth
    masks_by_flips = array(
        *(
            lit(_generate_bit_masks(n_bits, flips).astype(np.int64))
            for flips in range(radius + 1)
        )
    )
    original_bits = shiftrightunsigned(
        "fingerprint", _FINGERPRINT_BITS - depth
    ).bitwiseAND(2**n_bits - 1)
    return df.withColumn("mask", explode(masks_by_flips[col("flips")])).select(
        "fingerprint",
        shiftleft("prefix", n_bits)
        .bitwiseOR(original_bits.bitwiseXOR(col("mask")))
        .alias("prefix"),
        (col("flips") - bit_count("mask")).alias("flips"),
        lit(depth).alias("depth"),
    )


def _link_bucket(
    depth: int, prefix: int, fingerprints: np.ndarray, max_distance: int
) -> pa.Table:
    """Enumerate the variants that start with ``prefix`` and link fingerprints that share a variant."""
    members = fingerprints.view(np.uint64)
    radius = (max_distance + 1) // 2
    suffix_bits = _FINGERPRINT_BITS - depth
    base_variants = (members & np.uint64(2**suffix_bits - 1)) | np.uint64(
        (prefix << suffix_bits) % 2**_FINGERPRINT_BITS
    )
    remaining_flips = radius - np.bitwise_count(members ^ base_variants)
    hamming_balls = [
        (
            np.flatnonzero(remaining_flips == flips),
            _generate_bit_masks(suffix_bits, flips),
        )
        for flips in range(radius + 1)
    ]
    variants = np.concatenate(
        [
            (base_variants[indices, None] ^ masks).ravel()
            for indices, masks in hamming_balls
        ]
    )
    member_indices = np.concatenate(
        [np.repeat(indices, len(masks)) for indices, masks in hamming_balls]
    )

    sorted_variants = np.sort(variants)
    collisions = pc.indices_nonzero(
        pc.is_in(
            variants,
            pa.array(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]),
        )
    ).to_numpy()
    variants = variants[collisions]
    member_indices = member_indices[collisions]

    # Pair each fingerprint only with the one nearest to the shared variant. This preserves connectivity: any two
    # fingerprints within max_distance share a midpoint variant, whose nearest fingerprint is close enough to both.
    order = np.lexsort(
        (
            members[member_indices],
            np.bitwise_count(variants ^ members[member_indices]),
            variants,
        )
    )
    variants = variants[order]
    member_indices = member_indices[order]
    nearest_indices = member_indices[np.searchsorted(variants, variants)]
    src, dst = np.divmod(
        pc.unique(member_indices * len(members) + nearest_indices).to_numpy(),
        len(members),
    )
    is_match = np.bitwise_count(members[src] ^ members[dst]) <= max_distance
    edges = pa.record_batch(
        {
            "fingerprint": fingerprints[src[is_match]],
            "partner": fingerprints[dst[is_match]],
        }
    )
    return pa.table(contract_edges(edges))
