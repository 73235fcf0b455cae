"""Temporal joins: as-of joins for the latest row at or before a timestamp, and band joins for all rows near it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    last,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.clock import DAY, period_index, add_seconds
from docklake.operators import skew
from docklake.operators.rows import max_row_per_key, union_all
from docklake.operators.sequences import SequenceSpec, runs, with_row_number
from docklake.operators.skew import LookupTable, lookup_join, materialize_lookup


def count_rows_per_day(df: DataFrame, key: str) -> DataFrame:
    """Count ``rows`` per ``key`` and ``day`` (days since the epoch) to estimate the workload of an as-of join."""
    return df.groupBy(key, period_index(EXTRACTED_AT_COL, DAY).alias("day")).agg(
        count("*").alias("rows")
    )


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    columns: Sequence[str],
    max_age: int,
    daily_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``match`` to every fact: the timestamp and ``columns`` of its key's latest history row at or before it.

    Ties are broken by the greatest ``columns``; ``match`` is null unless there is such a row at most ``max_age``
    seconds old. Both sides are unioned and sorted per key and day, so the cost is linear even if a key is hot on both,
    and days with very many facts are salted.

    Pass ``daily_counts`` to avoid an extra scan of facts that are expensive to compute. It is their
    `count_rows_per_day` result, or an estimate, and affects only performance.
    """
    daily_counts = (
        count_rows_per_day(facts, key) if daily_counts is None else daily_counts
    )
    # The day's history is replicated to every salt, so a salt only pays off with at least as many facts as history rows.
    salt_counts = (
        union_all(
            [
                daily_counts,
                count_rows_per_day(history, key).withColumnRenamed("rows", "updates"),
            ]
        )
        .groupBy(key, col("day").alias("_day"))
        .agg(
            (F.sum("rows") / greatest(F.sum("updates"), lit(skew.ROWS_PER_SALT))).alias(
                "salts"
            )
        )
    )
    valid_days = sequence(
        period_index(EXTRACTED_AT_COL, DAY),
        period_index(add_seconds(EXTRACTED_AT_COL, max_age), DAY),
    )
    updates = max_row_per_key(
        history.filter(col(key).isNotNull()), [EXTRACTED_AT_COL, key], columns
    ).select(
        key,
        EXTRACTED_AT_COL,
        explode(valid_days).alias("_day"),
        struct(EXTRACTED_AT_COL, *columns).alias("_update"),
    )
    salted_dfs = skew.salt_hot_keys(
        facts.withColumn("_day", period_index(EXTRACTED_AT_COL, DAY)),
        updates,
        [key, "_day"],
        salt_counts,
    )

    running_window = (
        Window.partitionBy(key, "_day", skew.SALT)
        .orderBy(EXTRACTED_AT_COL, "_is_fact")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_recent = col("_latest")[EXTRACTED_AT_COL] >= add_seconds(
        EXTRACTED_AT_COL, -max_age
    )
    return (
        union_all(salted_dfs)
        .withColumn("_is_fact", isnull("_update"))
        .withColumn("_latest", last("_update", ignorenulls=True).over(running_window))
        .filter("_is_fact")
        .select(*facts.columns, when(is_recent, col("_latest")).alias("match"))
    )


def validity_periods(
    snapshots: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Collapse snapshots into SCD Type 2 periods in which a key's ``columns`` are unchanged, using null-safe equality.

    Rows with the same key and timestamp are deduplicated by keeping the greatest by ``columns``. ``valid_to`` is
    exclusive, and null for the last period; the ``snapshots`` column counts the distinct timestamps in the period.
    """

    def get_tracked_values(row: Column) -> Column:
        return struct(*(row[name] for name in columns))

    deduplicated_df = max_row_per_key(snapshots, [key, EXTRACTED_AT_COL], columns)
    return runs(
        deduplicated_df,
        SequenceSpec([key], [EXTRACTED_AT_COL]),
        columns,
        lambda a, b: get_tracked_values(a) == get_tracked_values(b),
    ).select(
        key,
        *(col("first")[name].alias(name) for name in columns),
        col("first")[EXTRACTED_AT_COL].alias("valid_from"),
        col("next")[EXTRACTED_AT_COL].alias("valid_to"),
        col("length").alias("snapshots"),
    )


def snapshot_join(
    facts: DataFrame,
    snapshots: DataFrame,
    key: str,
    columns: Sequence[str],
    page_size: int = 32,
) -> DataFrame:
    """Add to every fact the ``columns`` of its key's latest snapshot at or before it, of any age, or nulls if none.

    Snapshots rarely change, so their `validity_periods` are often small enough to broadcast and avoid a fact shuffle.
    No fact is compared with more than ``page_size`` periods at a time: the periods of a frequently changing key are
    grouped into a multi-level page index, which is traversed from the top down.
    """
    periods = materialize_lookup(
        validity_periods(snapshots, key, columns).drop("snapshots")
    )
    max_periods = periods.rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if max_periods <= page_size:
        return _join_validity_periods(facts, periods, [key])

    row_index = col("_place") - 1
    numbered_periods = with_row_number(
        periods.rows, SequenceSpec([key], ["valid_from"]), "_place"
    )
    periods = materialize_lookup(
        numbered_periods.withColumn("_page", floor(row_index / page_size))
    )
    # Page 0 of each level is omitted and used as the default, so keys with few periods need no index entries.
    paged_facts = facts.withColumn("_page", lit(0).cast("bigint"))
    for span in reversed(
        [
            page_size**level
            for level in range(1, max_periods.bit_length())
            if page_size**level < max_periods
        ]
    ):
        pages = (
            periods.rows.filter(row_index >= span)
            .groupBy(
                key,
                floor(row_index / (span * page_size)).alias("_page"),
                floor(row_index / span).alias("_below"),
            )
            .agg(
                F.min("valid_from").alias("valid_from"),
                max_by("valid_to", "_place").alias("valid_to"),
            )
        )
        paged_facts = _join_validity_periods(
            paged_facts, materialize_lookup(pages), [key, "_page"]
        )
        paged_facts = paged_facts.select(
            *facts.columns, coalesce("_below", lit(0)).alias("_page")
        )
    return _join_validity_periods(paged_facts, periods, [key, "_page"]).drop(
        "_page", "_place"
    )


def _join_validity_periods(
    facts: DataFrame, periods: LookupTable, keys: Sequence[str]
) -> DataFrame:
    is_valid = (col(EXTRACTED_AT_COL) >= col("valid_from")) & (
        isnull("valid_to") | (col(EXTRACTED_AT_COL) < col("valid_to"))
    )
    return lookup_join(facts, periods, keys, "left", is_valid).drop(
        "valid_from", "valid_to"
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join rows with the same key and timestamps at most ``tolerance_seconds`` apart. Pass the smaller side as ``right``.

    The join is on key and time bucket, with each right row replicated to two buckets. Buckets with very many left rows
    are salted.
    """
    earliest = add_seconds(right_time_col, -tolerance_seconds)
    latest = add_seconds(right_time_col, tolerance_seconds)
    bucket_width = 2 * tolerance_seconds
    join_keys = [key, "_band"]
    bucketed_right = right.withColumn(
        "_band",
        explode(
            array(
                period_index(earliest, bucket_width), period_index(latest, bucket_width)
            )
        ),
    )
    salted_dfs = skew.salt_hot_buckets(
        left.withColumn("_band", period_index(left_time_col, bucket_width)),
        bucketed_right,
        join_keys,
    )
    left, bucketed_right = (df.drop("_bucket") for df in salted_dfs)
    pairs = left.join(bucketed_right, [*join_keys, skew.SALT]).filter(
        col(left_time_col).between(earliest, latest)
    )
    return pairs.drop("_band", skew.SALT)
