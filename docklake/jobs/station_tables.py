"""Build the station dimension tables from snapshots: the current state and the history (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from docklake.analytics import stations as snapshots
from docklake.analytics.stations import TIE_BREAK_COLUMNS, TRACKED_COLUMNS
from docklake.feeds import EXTRACTED_AT_COL, STATIONS
from docklake.operators.decode import decode_to_rows
from docklake.operators.rows import latest_row_per_key
from docklake.operators.skew import lookup_join, materialize_lookup
from docklake.scratch import materialize
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    AppendTable,
    Namespace,
    ReplaceTable,
)

CURRENT_TABLE = "station_current"
VERSIONS_TABLE = "station_versions"
PERIODS_TABLE = "station_periods"

_SNAPSHOT_COLUMNS = ["station_id", EXTRACTED_AT_COL, *TRACKED_COLUMNS]


def _get_current_rows(stations: DataFrame) -> DataFrame:
    return latest_row_per_key(stations, "station_id", TIE_BREAK_COLUMNS).select(
        "station_id",
        *TRACKED_COLUMNS,
        col(EXTRACTED_AT_COL).alias("last_seen"),
        lit("kept").alias("outcome"),
    )


def _publish(rows: DataFrame, table_name: str, catalog: str, schema: str) -> DataFrame:
    table = ReplaceTable(
        Namespace(rows.sparkSession, catalog, schema), table_name, rows.schema
    )
    table.replace(rows)
    return table.read()


def build_current(
    stations: DataFrame, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Write and return the table of each station's latest row, which `upsert_current` keeps up to date."""
    return _publish(_get_current_rows(stations), CURRENT_TABLE, catalog, schema)


def upsert_current(
    polls: DataFrame, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Upsert valid station responses into the current-state table (one row per station), and return it.

    A stored row is replaced in full, and only by a strictly newer one. Rows are never deleted, so the upsert is
    idempotent. ``outcome`` is 'inserted' for a new station, 'changed' or 'confirmed' if a later snapshot had different
    or identical values, or 'kept' if the row has not been updated since the table was built.
    """
    incoming = _get_current_rows(decode_to_rows(polls, STATIONS))
    table = ReplaceTable(
        Namespace(polls.sparkSession, catalog, schema), CURRENT_TABLE, incoming.schema
    )
    table.replace(_merge_current(table.read(), incoming))
    return table.read()


def _merge_current(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    def pack_as_struct(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            "station_id", struct(*TRACKED_COLUMNS, "last_seen", "outcome").alias(name)
        )

    old, new = col("old"), col("new")
    is_unchanged = struct(*(old[name] for name in TRACKED_COLUMNS)) == struct(
        *(new[name] for name in TRACKED_COLUMNS)
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(is_unchanged, "confirmed")
        .otherwise("changed")
    )
    latest = when(
        old.isNull() | (new.last_seen > old.last_seen),
        new.withField("outcome", outcome),
    ).otherwise(old)
    joined = pack_as_struct(stored, "old").join(
        pack_as_struct(incoming, "new"), "station_id", "full"
    )
    return joined.select("station_id", latest.alias("row")).select(
        "station_id", "row.*"
    )


def build_versions(
    stations: DataFrame, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Write and return the table of every station's numbered versions, with their periods and snapshot counts."""
    return _publish(
        snapshots.build_station_versions(stations), VERSIONS_TABLE, catalog, schema
    )


def _build_period_rows(stations: DataFrame) -> DataFrame:
    is_current = col("valid_to").isNull().alias("is_current")
    return snapshots.build_validity_periods(stations).select(
        "station_id", "valid_from", "valid_to", is_current, *TRACKED_COLUMNS
    )


def build_periods(
    stations: DataFrame, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Write and return the table of validity periods that `merge_periods` keeps up to date."""
    return _publish(_build_period_rows(stations), PERIODS_TABLE, catalog, schema)


def merge_periods(
    polls: DataFrame,
    history: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Merge new, late-arriving or duplicate station responses into the periods built from ``history``.

    The merge is idempotent and matches a full rebuild, but each station's snapshots are reprocessed only from its
    earliest incoming snapshot onward. Earlier snapshots are represented by the start of each stored period.
    """
    namespace = Namespace(polls.sparkSession, catalog, schema)
    incoming = materialize(
        decode_to_rows(polls, STATIONS).select(*_SNAPSHOT_COLUMNS), "snapshots"
    )
    # Store the snapshots: a later merge may need to reprocess them before they are loaded into the history.
    merged_table = AppendTable(
        namespace, f"{PERIODS_TABLE}_merged_snapshots", incoming.schema
    )
    merged_table.append_missing(incoming, _SNAPSHOT_COLUMNS)

    stored = namespace.read(PERIODS_TABLE)
    earliest = timestamp_micros(
        lit(incoming.agg(F.min(unix_micros(EXTRACTED_AT_COL))).first()[0]).cast(
            "bigint"
        )
    )
    raw = (
        history.select(*_SNAPSHOT_COLUMNS)
        .union(merged_table.read())
        .filter(col(EXTRACTED_AT_COL) >= earliest)
    )
    period_starts = stored.withColumnRenamed("valid_from", EXTRACTED_AT_COL).select(
        *_SNAPSHOT_COLUMNS
    )
    station_cutoffs = incoming.groupBy("station_id").agg(
        F.min(EXTRACTED_AT_COL).alias("reopened_at")
    )
    affected_snapshots = lookup_join(
        raw, materialize_lookup(station_cutoffs), ["station_id"]
    ).filter(col(EXTRACTED_AT_COL) >= col("reopened_at"))
    return _publish(
        _build_period_rows(
            period_starts.union(affected_snapshots.select(*_SNAPSHOT_COLUMNS))
        ),
        PERIODS_TABLE,
        catalog,
        schema,
    )
