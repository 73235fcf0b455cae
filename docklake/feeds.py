"""Declarations of the four feeds. One decoder and one loader serve them all."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EXTRACTED_AT_COL = "_extracted_at"
"""The column of every raw table that says when the row's poll ended."""

Path = tuple[str | int, ...]
"""Steps into a JSON document: object keys and array positions."""

_STRING = StringType()
_BOOLEAN = BooleanType()
_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()


@dataclass(frozen=True)
class Field:
    """A table column and its place in a record: at ``nested_at``, or else under the key of its own name."""

    name: str
    data_type: DataType
    nested_at: Path = ()
    required: bool = False

    @property
    def path(self) -> Path:
        return self.nested_at or (self.name,)


@dataclass(frozen=True)
class Feed:
    """A polled JSON feed and the raw table it fills.

    Attributes:
        name: The label of the feed in reports and in the response archive.
        table: The append-only table of its rows.
        polls_table: The table in which its responses land.
        source: The response column that says who was asked.
        fields: The stored fields, in column order.
        records_at: Where the array of records is. Empty if the whole document is one record.
        key: The field that no record may lack.
        optional_objects: Paths that may be absent, but must hold an object when present.
        stores_source: Whether rows begin with the source column, for documents that don't name their subject.
        added: Fields that were given columns later, after the stamp. A value that misfits is null and rejects nothing.
    """

    name: str
    table: str
    polls_table: str
    source: Field
    fields: tuple[Field, ...]
    records_at: Path = ()
    key: str | None = None
    optional_objects: tuple[Path, ...] = ()
    stores_source: bool = False
    added: tuple[Field, ...] = ()

    @property
    def subject(self) -> str:
        """The column that says what a row of the raw table is about."""
        return self.key or self.source.name

    @property
    def record_schema(self) -> StructType:
        return _build_struct_type(self.fields)

    @property
    def table_schema(self) -> StructType:
        source = (self.source,) if self.stores_source else ()
        return _build_struct_type(
            (*source, *self.fields, Field(EXTRACTED_AT_COL, TimestampType()))
        )

    @property
    def poll_schema(self) -> StructType:
        """One response: ``error`` names a transport failure, ``fetched_at`` is when the poll ended."""
        outcome = (
            Field("http_status", _INT),
            Field("error", _STRING),
            Field("body", _STRING),
        )
        return _build_struct_type(
            (
                Field("poll_id", _BIGINT),
                self.source,
                *outcome,
                Field("fetched_at", TimestampType()),
            )
        )

    @property
    def document_schema(self) -> StructType:
        """The stored fields, nested as the feed sends them."""
        if self.records_at:
            return _build_nested_type(
                [(self.records_at, ArrayType(self.record_schema))]
            )
        return _build_nested_type(
            [(field.path, field.data_type) for field in self.fields]
        )

    def document_schema_of(self, field: Field) -> StructType:
        """One field alone, nested as the feed sends it."""
        record = _build_nested_type([(field.path, field.data_type)])
        return (
            _build_nested_type([(self.records_at, ArrayType(record))])
            if self.records_at
            else record
        )


def _build_struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.data_type) for field in fields])


def _build_nested_type(leaves: list[tuple[Path, DataType]]) -> DataType:
    """The type of a value that holds each leaf type at its path."""
    first_path, first_type = leaves[0]
    if not first_path:
        return first_type
    if isinstance(first_path[0], int):
        return ArrayType(
            _build_nested_type([(path[1:], leaf) for path, leaf in leaves])
        )
    children: dict[str, list] = {}
    for path, leaf in leaves:
        children.setdefault(path[0], []).append((path[1:], leaf))
    return StructType(
        [StructField(key, _build_nested_type(below)) for key, below in children.items()]
    )


# The three bike feeds use the field names of the open GBFS format and its common vendor extensions.
STATUS = Feed(
    name="status",
    table="station_status",
    polls_table="status_polls",
    source=Field("system_id", _BIGINT),
    records_at=("data", "stations"),
    key="station_id",
    fields=(
        Field("station_id", _STRING),
        Field("num_bikes_available", _INT),
        Field("num_ebikes_available", _INT),
        Field("num_bikes_disabled", _INT),
        Field("num_docks_available", _INT),
        Field("num_docks_disabled", _INT),
        Field("is_installed", _INT),
        Field("is_renting", _INT),
        Field("is_returning", _INT),
        Field("last_reported", _BIGINT),
        Field("eightd_has_available_keys", _BOOLEAN),
        Field("legacy_id", _STRING),
    ),
)

STATIONS = Feed(
    name="stations",
    table="station_information",
    polls_table="station_polls",
    source=Field("system_id", _BIGINT),
    records_at=("data", "stations"),
    key="station_id",
    fields=(
        Field("station_id", _STRING),
        Field("name", _STRING),
        Field("short_name", _STRING),
        Field("lat", _DOUBLE),
        Field("lon", _DOUBLE),
        Field("capacity", _INT),
        Field("region_id", _STRING),
        Field("station_type", _STRING),
        Field("has_kiosk", _BOOLEAN),
        Field("electric_bike_surcharge_waiver", _BOOLEAN),
        Field("eightd_has_key_dispenser", _BOOLEAN),
        Field("external_id", _STRING),
        Field("rental_methods", ArrayType(_STRING)),
        Field("rental_uris", MapType(_STRING, _STRING)),
        Field("eightd_station_services", ArrayType(_STRING)),
    ),
)

REGIONS = Feed(
    name="regions",
    table="system_regions",
    polls_table="region_polls",
    source=Field("system_id", _BIGINT),
    records_at=("data", "regions"),
    key="region_id",
    fields=(Field("region_id", _STRING), Field("name", _STRING)),
)

# Where a current-conditions document keeps each value. Units are metric; only the first condition is stored.
WEATHER = Feed(
    name="weather",
    table="weather_readings",
    polls_table="weather_polls",
    source=Field("region_id", _STRING),
    stores_source=True,
    optional_objects=(("rain",),),
    fields=(
        Field("temp", _DOUBLE, ("main", "temp"), required=True),
        Field("feels_like", _DOUBLE, ("main", "feels_like"), required=True),
        Field("humidity", _INT, ("main", "humidity"), required=True),
        Field("pressure", _INT, ("main", "pressure"), required=True),
        Field("wind_speed", _DOUBLE, ("wind", "speed"), required=True),
        Field("wind_deg", _INT, ("wind", "deg")),
        Field("rain_1h", _DOUBLE, ("rain", "1h")),
        Field("visibility", _INT),
        Field("clouds_pct", _INT, ("clouds", "all"), required=True),
        Field("weather_main", _STRING, ("weather", 0, "main"), required=True),
        Field(
            "weather_description", _STRING, ("weather", 0, "description"), required=True
        ),
        Field("dt", _BIGINT, required=True),
    ),
)

BIKE_FEEDS = (STATUS, STATIONS, REGIONS)
ALL_FEEDS = (*BIKE_FEEDS, WEATHER)
TEN_MINUTE_FEEDS = (STATUS, WEATHER)
DAILY_FEEDS = (STATIONS, REGIONS)
