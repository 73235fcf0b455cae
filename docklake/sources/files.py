"""Read a folder of small, manually created JSON or CSV files with varying schemas.

Spark's file readers apply one CSV header to all files, cannot distinguish empty CSV fields from missing ones, and accept
JSON with trailing text. Files are therefore read whole, many per task, and parsed with ``from_csv`` and ``from_json``.
"""

import logging
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_position,
    array_remove,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    from_csv,
    from_json,
    get,
    inline,
    is_variant_null,
    isnull,
    lit,
    map_values,
    posexplode,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
)

from docklake.folders import Folder
from docklake.functions import json

log = logging.getLogger(__name__)

FILE = "_file"
"""The column that holds each row's source file path."""

# A CSV record runs up to a line break that is not inside a quoted field. Possessive quantifiers keep matching linear.
_CSV_RECORD_PATTERN = r'(?:(?<![^,\n])"(?:[^"]++|"")*+"?+|[^"\r\n]++|"|\r(?!\n))++'
_CSV_OPTIONS = {"escape": '"', "unescapedQuoteHandling": "STOP_AT_DELIMITER"}
_END_OF_RECORD = secrets.token_hex(16)

_JSON_TYPES = (BooleanType(), LongType(), DoubleType())


@dataclass(frozen=True)
class FileScan:
    """The result of scanning a folder of files.

    Attributes:
        rows: The records from all readable files.
        fields: The ``name`` and ``type`` of every field found in those files.
        unreadable: The files that could not be read, each with a ``reason``.
    """

    rows: DataFrame
    fields: DataFrame
    unreadable: DataFrame


def read_files(
    spark: SparkSession, pattern: str, declared: Mapping[str, DataType] | None = None
) -> FileScan:
    """Read the files matching a glob such as ``inbox/*.csv``. The case-insensitive extension determines the format.

    The schema is inferred from the files: CSV values remain strings, and JSON fields get the narrowest of boolean,
    bigint, double and string that fits all their values. The rows have a column for each field, or only the
    ``declared`` fields if given. Values that are missing or don't fit the declared type become null.
    """
    stem, _, extension = pattern.rpartition(".")
    readers = {"json": _read_json, "csv": _read_csv}
    if not stem or extension.lower() not in readers:
        raise ValueError(f"Only .json and .csv files can be read, not {pattern!r}")
    folder, _, name = stem.rpartition("/")
    file_glob = (
        name
        + "."
        + "".join(f"[{letter.lower()}{letter.upper()}]" for letter in extension)
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", file_glob)
        .load(folder or ".")
    )
    text = try_validate_utf8(col("content").cast("string"))

    scan = readers[extension.lower()](
        files.select(col("path").alias(FILE), text.alias("text")), declared
    )
    unreadable_df = scan.unreadable.union(
        _find_skipped_files(files, Folder(spark, folder or "."), file_glob)
    )
    count, example = unreadable_df.agg(
        F.count("*"), F.min(concat_ws(": ", FILE, "reason"))
    ).first()
    if count:
        log.warning("%d files could not be read, such as %s", count, example)
    return replace(scan, unreadable=unreadable_df)


def _find_skipped_files(files: DataFrame, folder: Folder, file_glob: str) -> DataFrame:
    """Find matching files that Spark silently skips because they are empty or considered hidden."""
    hidden_paths = [
        (folder / name).path
        for name in folder.glob("[._]*")
        if fnmatchcase(name, file_glob)
    ]
    reasons = dict.fromkeys(map(unquote, files.inputFiles()), "empty") | dict.fromkeys(
        hidden_paths, "hidden_name"
    )
    candidates = pa.table(
        {
            FILE: pa.array(reasons.keys(), pa.string()),
            "reason": pa.array(reasons.values(), pa.string()),
        }
    )
    same_filename = substring_index(FILE, "/", -1) == substring_index("path", "/", -1)
    return folder.spark.createDataFrame(candidates).join(
        files.select("path"), same_filename, "left_anti"
    )


def _find_unreadable_files(files: DataFrame, reason: Column) -> DataFrame:
    reason = when(col("text").isNull(), "not_utf8").otherwise(reason)
    return files.select(FILE, explode(array_compact(array(reason))).alias("reason"))


def _collect_field_types(fields_df: DataFrame) -> dict[str, DataType]:
    types_by_name = {
        data_type.simpleString(): data_type
        for data_type in (*_JSON_TYPES, StringType())
    }
    return {
        name: types_by_name[type_name]
        for name, type_name in sorted(fields_df.collect())
    }


def _alias_unique_columns(values: Mapping[str, Column]) -> list[Column]:
    """Alias the columns, appending underscores to resolve name collisions. Spark column names are case-insensitive."""
    used_names, columns = {FILE}, []
    for name, value in values.items():
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(value.alias(name))
    return columns


def _read_csv(files: DataFrame, declared: Mapping[str, DataType] | None) -> FileScan:
    csv_df = files.select(
        FILE, regexp_extract_all("text", lit(_CSV_RECORD_PATTERN), 0).alias("records")
    )
    widths_df = csv_df.select(posexplode("records")).withColumn(
        "width", regexp_count("col", lit(",")) + 1
    )
    max_header_width, max_width = (
        n or 0
        for n in widths_df.agg(
            expr("max(if(pos = 0, width, 0))"), F.max("width")
        ).first()
    )

    def parse_record(record: Column, width: int) -> Column:
        """Parse the first ``width`` fields. An end marker tells empty fields from missing ones, as Spark nulls both."""
        schema = ", ".join(f"c{index} string" for index in range(width + 1))
        options = _CSV_OPTIONS | {"maxColumns": str(max_width + 2)}
        parsed = from_csv(concat(record, lit(f",{_END_OF_RECORD}")), schema, options)
        values = map_values(
            from_json(
                to_json(parsed, {"ignoreNullFields": "false"}), "map<string, string>"
            )
        )
        return json.evaluate_once(
            array_append(values, _END_OF_RECORD), _strip_end_marker
        )

    csv_df = csv_df.withColumn(
        "header", parse_record(get("records", 0), max_header_width)
    )
    fields_df = csv_df.select(
        explode("header").alias("name"), lit("string").alias("type")
    ).distinct()
    field_types = declared or _collect_field_types(fields_df)

    def find_last_position(name: Column) -> Column:
        from_end = array_position(reverse("header"), name)
        return when(from_end > 0, size("header") - from_end).cast("int")

    csv_df = csv_df.withColumn(
        "positions",
        transform(lit(list(field_types)).cast("array<string>"), find_last_position),
    )
    required_width = (csv_df.agg(F.max(array_max("positions"))).first()[0] or 0) + 1
    records_df = csv_df.select(FILE, "positions", posexplode("records")).filter(
        col("pos") > 0
    )
    values = {
        name: get("values", col("positions")[index]).try_cast(data_type)
        for index, (name, data_type) in enumerate(field_types.items())
    }
    rows_df = records_df.withColumn(
        "values", parse_record(col("col"), required_width)
    ).select(FILE, *_alias_unique_columns(values))
    return FileScan(rows_df, fields_df, _find_unreadable_files(files, lit(None)))


def _strip_end_marker(values: Column) -> Column:
    """Truncate ``values`` at the end marker. If an unclosed quote put the marker inside the last field, strip it."""
    marker_suffix = lit(f",{_END_OF_RECORD}")
    end = array_position(
        transform(values, lambda value: value.endswith(_END_OF_RECORD)), True
    )
    present_values = array_remove(F.slice(values, 1, end.cast("int")), _END_OF_RECORD)
    return transform(
        present_values, lambda value: coalesce(F.replace(value, marker_suffix), lit(""))
    )


def _read_json(files: DataFrame, declared: Mapping[str, DataType] | None) -> FileScan:
    json.allow_duplicate_json_keys(files.sparkSession)
    parsed_df = files.withColumn(
        "document", json.parse_variant(col("text"))
    ).withColumn(
        "objects", json.variant_at(col("document"), (), "array<map<string, variant>>")
    )
    reason = when(col("document").isNull(), "malformed_json").when(
        col("objects").isNull() | exists("objects", isnull), "not_an_array_of_objects"
    )
    string_schema = ArrayType(MapType(StringType(), StringType()))
    variant_string_pairs = arrays_zip(
        "objects",
        json.parse_struct_lenient(col("text"), col("document"), string_schema),
    )
    records_df = parsed_df.select(
        FILE,
        inline(when(reason.isNull(), variant_string_pairs)).alias("typed", "texts"),
    )

    has_values = bool_or(~is_variant_null("value"))
    candidate_types = [
        when(
            has_values
            & bool_and(json.matches_type(col("value"), lit(data_type.typeName()))),
            data_type.simpleString(),
        )
        for data_type in _JSON_TYPES
    ]
    entries_df = records_df.select(explode("typed").alias("name", "value"))
    fields_df = entries_df.groupBy("name").agg(
        coalesce(*candidate_types, lit("string")).alias("type")
    )

    def extract_field(name: str, data_type: DataType) -> Column:
        if data_type == StringType():
            return col("texts")[name]
        variant = col("typed")[name]
        return when(
            json.matches_type(variant, lit(data_type.typeName())),
            variant.try_cast(data_type),
        )

    rows_df = records_df.withColumn("texts", json.deduplicate_map_keys(col("texts")))
    values = {
        name: extract_field(name, data_type)
        for name, data_type in (declared or _collect_field_types(fields_df)).items()
    }
    return FileScan(
        rows_df.select(FILE, *_alias_unique_columns(values)),
        fields_df,
        _find_unreadable_files(parsed_df, reason),
    )
