"""Skew-resistant joins for cases where every fact row must be kept, so pre-aggregation cannot remove hot keys."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from docklake.scratch import materialize, materialize_with_metric

BROADCAST_BYTES = 64 * 2**20
"""Maximum size of a lookup table that is broadcast."""

SALT = "_salt"
ROWS_PER_SALT = 50_000
MAX_SALTS = 16_384
MAX_HOT_KEYS = 10_000
"""Maximum length of the broadcast list of salted keys. Any key left out accounts for under 0.01% of the work."""

MAX_SIEVE_WORDS = 2**21
"""Maximum Bloom filter size for `bloom_filter_join`, in 64-bit words. Hitting the cap only adds false positives."""

_BUCKETS = 4 * MAX_SALTS
_KEYS_PER_WORD = 4


class LookupTable(NamedTuple):
    """A materialized table with few rows per key. ``size_bytes`` is its uncompressed size as JSON text."""

    rows: DataFrame
    size_bytes: int


def materialize_lookup(df: DataFrame) -> LookupTable:
    """Materialize a lookup table and measure its size during the write."""
    row_bytes = octet_length(
        to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    )
    materialized_df, size_bytes = materialize_with_metric(
        df, "lookup", F.sum(row_bytes)
    )
    return LookupTable(materialized_df, size_bytes or 0)


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled in the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def lookup_join(
    facts: DataFrame,
    lookup: LookupTable,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run a skew-resistant inner or left join on ``keys`` and an optional extra ``condition``.

    A lookup table of up to `BROADCAST_BYTES` is broadcast to avoid shuffling the facts. If it is larger,
    or broadcast joins are disabled, the facts are counted first and the hot keys are salted.
    """
    output_columns = [
        *facts.columns,
        *(name for name in lookup.rows.columns if name not in keys),
    ]
    if (
        is_broadcast_enabled(facts.sparkSession)
        and lookup.size_bytes <= BROADCAST_BYTES
    ):
        lookup_df = broadcast(lookup.rows)
    else:
        facts, lookup_df = salt_hot_buckets(facts, lookup.rows, keys)
        keys = [*keys, SALT]
    lookup_df = lookup_df.withColumnsRenamed({key: f"_lookup_{key}" for key in keys})
    key_conditions = [col(key) == col(f"_lookup_{key}") for key in keys]
    return facts.join(
        lookup_df,
        key_conditions if condition is None else [*key_conditions, condition],
        how,
    ).select(*output_columns)


def bloom_filter_join(
    facts: DataFrame, lookup: LookupTable, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `lookup_join` optimized for mostly unmatched facts. Join keys must have the same types on both sides.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only the facts
    that pass the filter are shuffled and joined. The rest cannot have a match, so they skip the shuffle.
    """
    if lookup.size_bytes <= BROADCAST_BYTES or not is_broadcast_enabled(
        facts.sparkSession
    ):
        return lookup_join(facts, lookup, keys, how)
    key_hash = xxhash64(*keys)
    num_words = min(lookup.rows.count() // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    # The low 18 bits of the hash select three bit positions within a word; the remaining bits select the word.
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bloom_filter = materialize(
        lookup.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(key_mask).alias("_bits")
        ),
        "sieve",
    )
    facts_with_bits = facts.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    joined_df = lookup_join(
        facts_with_bits.filter(might_match).select(*facts.columns), lookup, keys, how
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        facts_with_bits.filter(~might_match).select(*facts.columns),
        allowMissingColumns=True,
    )


def salt_hot_buckets(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Count facts per hash bucket, which is cheap at any key cardinality, and salt the oversized buckets.

    Each salt is sized for at least four times the average bucket's fact count, so replication grows the lookup
    table by at most about 25%.
    """
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS)).alias("_bucket")
    bucket_counts, total_rows = materialize_with_metric(
        facts.groupBy(bucket).count(), "buckets", F.sum("count")
    )
    salt_counts = bucket_counts.withColumn(
        "salts", col("count") / max(ROWS_PER_SALT, (total_rows or 0) / MAX_SALTS)
    )
    return salt_hot_keys(
        facts.select("*", bucket), lookup.select("*", bucket), ["_bucket"], salt_counts
    )


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides, distributing a hot key's facts across salts and replicating its lookup rows to each.

    ``salt_counts`` has one row per key, with the desired number of ``salts``. It affects only performance.
    """
    key = struct(*keys)
    hot_keys = broadcast(
        salt_counts.filter(col("salts") > 1)
        .orderBy(desc("salts"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            key.alias("_hot_key"),
            least(ceil("salts"), lit(MAX_SALTS)).cast("int").alias("_salts"),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # Hashing the partition ID spreads exact duplicates. Unlike a random number, it is stable across task retries.
    fact_salt = pmod(F.hash(spark_partition_id(), *_hashable_columns(facts)), num_salts)
    lookup_salt = explode(sequence(lit(0), num_salts - 1))
    return (
        facts.join(hot_keys, key == col("_hot_key"), "left").select(
            *facts.columns, fact_salt.alias(SALT)
        ),
        lookup.join(hot_keys, key == col("_hot_key"), "left").select(
            *lookup.columns, lookup_salt.alias(SALT)
        ),
    )


def _hashable_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if "map<" not in data_type]


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` before a compute-heavy step with a small input.

    The partition count is explicit because adaptive query execution would otherwise coalesce the small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
