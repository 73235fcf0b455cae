"""Strict JSON parsing on top of Spark's lenient parsers.

Spark stops reading after the first value, so it accepts documents with trailing content. To detect this, we wrap the
input in an array and append a sentinel, which is the second element only if the input was exactly one value. The
sentinel contains a random per-process token, so a sender cannot forge it.

Variants are used only for type validation. All stored strings come from ``from_json``, which serializes non-string
values as compact JSON, preserving key order. It also reformats numbers with a fraction or exponent as Java doubles,
so any such number to be stored as a string is quoted and prefixed with the sentinel token before parsing.
"""

import re
import secrets
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    concat,
    element_at,
    exists,
    expr,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from docklake.feeds import Path

_ITEMS = "docklake_items"
_END = "docklake_end_of_text"
_DAMAGED = "docklake_damaged"
_SENTINEL_TOKEN = secrets.token_hex(16)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _DAMAGED,
}
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Possessive quantifiers and anchoring to the previous match ensure linear time and that no match starts in a string.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)
_ESCAPED_KEY_CHAR_PATTERN = r"\\u00(?:3\d|[4-7])"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make `parse_variant` keep the last value of a duplicate key; by default Spark rejects such objects.

    Spark exposes this only as a session config. If the caller has disabled it, raise instead of overriding it.
    """
    conf_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None)
    if conf_value is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    elif conf_value.lower() != "true":
        raise RuntimeError(
            f"JSON cannot be judged in a session that has turned {_ALLOW_DUPLICATE_KEYS_CONF} off"
        )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating the value once however often it is referenced."""
    return transform(array(value), func)[0]


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(
        lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_END}":"{_SENTINEL_TOKEN}"}}]}}')
    )


def parse_struct(text: Column, schema: StructType) -> Column:
    """Parse text into a struct. Return null unless it is exactly one JSON object whose values match the schema."""
    item_schema = StructType([*schema.fields, StructField(_END, StringType())])
    wrapper_schema = (
        StructType().add(_ITEMS, ArrayType(item_schema)).add(_DAMAGED, StringType())
    )

    def unwrap(parsed: Column) -> Column:
        document = get(parsed[_ITEMS], 0)
        sentinel = get(parsed[_ITEMS], 1)[_END]
        return when(
            parsed[_DAMAGED].isNull() & (sentinel == _SENTINEL_TOKEN),
            document.dropFields(_END),
        )

    return evaluate_once(
        from_json(_wrap_with_sentinel(text), wrapper_schema, _STRICT_JSON_OPTIONS),
        unwrap,
    )


def parse_variant(text: Column) -> Column:
    """Parse text into a variant. Return null unless it is exactly one JSON value. See `allow_duplicate_json_keys`."""

    def unwrap(parsed: Column) -> Column:
        return when(
            variant_at(parsed, (_ITEMS, 1, _END), "string") == _SENTINEL_TOKEN,
            variant_at(parsed, (_ITEMS, 0)),
        )

    return evaluate_once(try_parse_json(_wrap_with_sentinel(text)), unwrap)


def parse_struct_lenient(text: Column, variant: Column, data_type: DataType) -> Column:
    """Parse well-formed JSON, tolerating type mismatches and preserving number formatting. Slower than `parse_struct`.

    ``variant`` is the same text parsed as a variant. Each nesting level is parsed into strings, which cannot fail.
    The caller is responsible for validating numbers and booleans with `matches_type`.
    """
    return _parse_nested(
        regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL_TOKEN}$2"'),
        variant,
        data_type,
    )


def _parse_nested(text: Column, variant: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):

        def parse_fields(raw_fields: Column) -> Column:
            parsed = (
                _parse_nested(
                    raw_fields[f.name], variant_at(variant, (f.name,)), f.dataType
                )
                for f in data_type
            )
            return struct(
                *(field.alias(name) for field, name in zip(parsed, data_type.names))
            )

        string_schema = StructType(
            [StructField(name, StringType()) for name in data_type.names]
        )
        return when(
            json_type(variant) == "object",
            evaluate_once(from_json(text, string_schema), parse_fields),
        )
    if isinstance(data_type, ArrayType):
        texts = from_json(text, "array<string>")
        variants = variant_at(variant, (), "array<variant>")
        return zip_with(
            texts,
            variants,
            lambda item_text, item_variant: _parse_nested(
                item_text, item_variant, data_type.elementType
            ),
        )
    if isinstance(data_type, MapType):
        return transform_values(
            from_json(text, data_type), lambda _, value: _restore_marked_numbers(value)
        )
    return _restore_marked_numbers(text).try_cast(data_type)


def _restore_marked_numbers(text: Column) -> Column:
    """Restore sentinel-prefixed strings to number literals, whether top-level or nested in an array or object."""
    return replace(
        regexp_replace(text, f'"{_SENTINEL_TOKEN}([^"]*)"', "$1"), lit(_SENTINEL_TOKEN)
    )


def may_have_reformatted_numbers(
    text: Column, parsed: Column, schema: StructType, string_keys: Iterable[str]
) -> Column:
    """Return true if `parse_struct` may have reformatted a number under any of ``string_keys``, else false or null.

    A cheap check on the parsed strings rules out most documents. The rest match only if one of the keys is followed
    by a float or a collection with non-string values, or if Unicode escapes could be hiding a key.
    """
    key_pattern = "|".join(map(re.escape, string_keys))
    collection_pattern = rf'[\[{{](?:{_STRING_PATTERN}|[^"\d\[\]{{}}])*+[\d\[{{]'
    raw_text_matches = text.rlike(
        rf'"(?:{key_pattern})"\s*+:\s*+(?:-?\d++[.eE]|{collection_pattern})|{_ESCAPED_KEY_CHAR_PATTERN}'
    )
    return _may_contain_double(parsed, schema) & raw_text_matches


def _may_contain_double(parsed: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _may_contain_double(parsed[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            parsed, lambda item: _may_contain_double(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return _may_contain_double(map_values(parsed), ArrayType(data_type.valueType))
    return (
        parsed.contains(".") | parsed.contains("Infinity")
        if data_type == StringType()
        else lit(False)
    )


def format_path(path: Path) -> str:
    """A path as people write it, such as ``weather[0].main``."""
    return "".join(
        f"[{part}]" if isinstance(part, int) else f".{part}" for part in path
    ).removeprefix(".")


def variant_at(document: Column, path: Path, target_type: str = "variant") -> Column:
    """Extract the value at a path. A variant result is SQL null only if absent, distinguishing it from JSON null."""
    return try_variant_get(
        document, f"$.{format_path(path)}" if path else "$", target_type
    )


def struct_at(document: Column, path: Path) -> Column:
    """Extract the value at a path in a parsed struct, or null if a parent is null or an index is out of bounds."""
    for part in path:
        document = get(document, part) if isinstance(part, int) else document[part]
    return document


def json_type(variant: Column) -> Column:
    """Return the JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'; SQL null if absent."""
    types_by_prefix = expr(
        "map('BIG', 'number', 'STR', 'string', 'BOO', 'boolean', 'DEC', 'number', 'DOU', 'number',"
        " 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"
    )
    return try_element_at(types_by_prefix, substring(schema_of_variant(variant), 1, 3))


def matches_type(variant: Column, type_name: Column) -> Column:
    """Check whether a variant can be stored without coercion in a column with the given ``typeName()``.

    Null matches every type. String columns accept any value as text, double columns accept any number, and integer
    columns accept only in-range integers, not ``7.0``, ``"7"`` or ``true``.
    """
    actual_type = json_type(variant)
    is_integer = schema_of_variant(variant) == "BIGINT"
    return (
        when(
            variant.isNull() | is_variant_null(variant) | (type_name == "string"), True
        )
        .when(type_name == "integer", is_integer & variant.try_cast("int").isNotNull())
        .when(type_name == "long", is_integer)
        .when(type_name == "double", actual_type == "number")
        .when(type_name == "map", actual_type == "object")
        .otherwise(actual_type == type_name)
    )


def deduplicate_map_keys(map_col: Column) -> Column:
    """Keep only the last entry for each key of a parsed map, since ``from_json`` retains duplicates."""
    keys = array_distinct(map_keys(map_col))
    entries = map_entries(map_col)
    last_entries = transform(
        keys, lambda key: element_at(F.filter(entries, lambda e: e["key"] == key), -1)
    )
    return when(
        array_size(keys) < array_size(entries), map_from_entries(last_entries)
    ).otherwise(map_col)
