"""Catalog and schema namespaces that isolate each environment's tables."""

import re
from copy import copy
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from docklake.folders import Folder
from docklake.scratch import scratch_path

DEFAULT_CATALOG = "spark_catalog"
DEFAULT_SCHEMA = "dev"


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return f"`{name}`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a string for DDL clauses that do not support parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Layout(NamedTuple):
    """Storage options for new append-only tables. Existing tables are unaffected.

    Attributes:
        file_format: A format such as parquet, orc or delta (if installed). Defaults to ``spark.sql.sources.default``.
        by_date: Whether to partition raw tables by UTC date, which adds a ``snapshot_date`` column.
    """

    file_format: str | None = None
    by_date: bool = False


class Namespace:
    """A catalog schema, created if it does not exist. Invalid names and formats are rejected before any write."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: str = DEFAULT_CATALOG,
        schema: str = DEFAULT_SCHEMA,
        location: str | None = None,
        layout: Layout = Layout(),
    ) -> None:
        self.spark, self.layout = spark, layout
        self.own_staging: dict[tuple[str, str], tuple[int, Folder]] = {}
        self.name = f"{_quote_identifier(catalog)}.{_quote_identifier(schema)}"
        if layout.file_format is not None:
            _validate_format(spark, layout.file_format)
        location_clause = f"LOCATION {sql_string_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name} {location_clause}")
        self.location = unquote(
            spark.catalog.getDatabase(self.name).locationUri
        ).rstrip("/")

    def qualify(self, table: str) -> str:
        return f"{self.name}.{_quote_identifier(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualify(table))

    def with_layout(self, file_format: str, by_date: bool) -> "Namespace":
        namespace = copy(self)
        namespace.layout = Layout(file_format, by_date)
        return namespace

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table so that writes from other sessions and streams are visible."""
        qualified_name = self.qualify(table)
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)


def _validate_format(spark: SparkSession, file_format: str) -> None:
    """Check format availability with an empty read. Ignore other errors, as a valid format may reject the read."""
    _quote_identifier(file_format)
    try:
        spark.read.format(file_format).schema("id int").load().inputFiles()
    except (PySparkException, Py4JJavaError) as exc:
        if re.search("Failed to find (the )?data source", str(exc)):
            raise ValueError(
                f"The format {file_format!r} is not available in this session"
            ) from None


def scratch_schema(spark: SparkSession) -> str:
    """Create an empty schema in the shared scratch folder to isolate a run from all environments."""
    schema = f"scratch_{uuid4().hex}"
    Namespace(spark, schema=schema, location=scratch_path(spark, "schema"))
    return schema
