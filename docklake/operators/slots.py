"""Resampling to one value per key and ten-minute slot, with access to neighbouring slots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.clock import SLOT, period_index
from docklake.operators.shuffles import Shuffler

SLOTS_PER_CHUNK = 12
"""Number of slots packed into one row for shuffles, sorts and joins, since keys are much wider than values."""


def aggregate_slot_chunks(
    df: DataFrame, key: str, value: Column, shuffler: Shuffler | None = None
) -> DataFrame:
    """Return one row per key and chunk index (``stretch``), with each slot's maximum value, or null, in ``values``.

    Large inputs are repartitioned before grouping; otherwise a task would hold every chunk of the files it reads.
    """
    shuffler = shuffler or Shuffler.fitted(df, key)
    slot_max_sql = ", ".join(
        f"max(if(place = {offset}, value, null))" for offset in range(SLOTS_PER_CHUNK)
    )
    slotted_df = shuffler.shorten(
        df.select(
            key,
            value.alias("value"),
            period_index(EXTRACTED_AT_COL, SLOT).alias("slot"),
        ).selectExpr(
            key,
            "value",
            f"floor(slot / {SLOTS_PER_CHUNK}) AS stretch",
            f"pmod(slot, {SLOTS_PER_CHUNK}) AS place",
        )
    )
    return shuffler.restore(
        shuffler.by_hash(slotted_df, [key, "stretch"])
        .groupBy(key, "stretch")
        .agg(expr(f"array({slot_max_sql})").alias("values"))
    )


def resample_to_slots(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Return one row per key and slot that has a non-null value.

    * ``slot`` is the slot index since the epoch, ``slot_start`` its start time and ``stretch`` its chunk index.
    * ``value`` is the slot's maximum, and ``value_before`` is that of the immediately preceding slot, if any.
    * ``empty_slots`` counts the empty slots before the key's next value, and is null for its last value.

    The neighbour columns need a window per key, which holds one row per chunk even for a hot key. Spark prunes the
    window if neither column is used. Tasks are sized by the row count after exploding the chunks, since that is what
    the caller sorts or groups downstream.
    """
    shuffler = Shuffler.fitted(df, key)
    window_sql = f"OVER (PARTITION BY {key} ORDER BY stretch)"
    first_non_null_sql = " ".join(
        f"WHEN values[{offset}] IS NOT NULL THEN {offset}"
        for offset in range(SLOTS_PER_CHUNK)
    )
    next_non_null_sql = " ".join(
        f"WHEN get(values, place + {n + 1}) IS NOT NULL THEN {n}"
        for n in range(SLOTS_PER_CHUNK - 1)
    )
    return (
        shuffler.by_hash(aggregate_slot_chunks(df, key, value, shuffler), [key])
        .selectExpr(
            "*",
            f"if(lag(stretch) {window_sql} = stretch - 1, lag(values[{SLOTS_PER_CHUNK - 1}]) {window_sql}, null) AS carried",
            f"lead(stretch * {SLOTS_PER_CHUNK} + CASE {first_non_null_sql} END) {window_sql} AS slot_after",
        )
        .selectExpr("*", "posexplode(values) AS (place, value)")
        .filter("value IS NOT NULL")
        .selectExpr("*", f"stretch * {SLOTS_PER_CHUNK} + place AS slot")
        .selectExpr(
            *(
                key,
                "stretch",
                "slot",
                f"timestamp_seconds(slot * {SLOT}) AS slot_start",
                "value",
            ),
            "if(place = 0, carried, get(values, place - 1)) AS value_before",
            f"CASE {next_non_null_sql} ELSE slot_after - slot - 1 END AS empty_slots",
        )
    )
