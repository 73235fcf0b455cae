"""Raw table sink for a feed."""

from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true
from pyspark.sql.types import DateType, StructField, StructType

from docklake.feeds import EXTRACTED_AT_COL, Feed, Field
from docklake.folders import Folder
from docklake.functions.clock import on_utc_dates, utc_date
from docklake.sinks.namespace import Namespace, sql_string_literal
from docklake.sinks.tables import AppendTable, describe_table

SNAPSHOT_DATE = "snapshot_date"

_SOURCE_COMMENT_PREFIX = "Filled from the JSON field "


def with_origin(field: Field) -> StructField:
    """Build the column for an added field. Its comment records the source JSON path for readers and later loads."""
    return StructField(
        field.name,
        field.data_type,
        metadata={"comment": _SOURCE_COMMENT_PREFIX + ".".join(field.path)},
    )


class RawTable(AppendTable):
    """A managed, append-only table that rejects rows with a null ID or extraction timestamp.

    A missing table is created with the namespace's `Layout`. An existing table is used as is.

    Attributes:
        feed: The feed definition, including any fields added to this table.
    """

    def __init__(self, namespace: Namespace, feed: Feed) -> None:
        _finish_table_swap(namespace, feed.table)
        partition_fields = (
            [StructField(SNAPSHOT_DATE, DateType())] if namespace.layout.by_date else []
        )
        schema = StructType(
            [*feed.table_schema, *map(with_origin, feed.added), *partition_fields]
        )
        super().__init__(
            namespace,
            feed.table,
            schema,
            [field.name for field in partition_fields],
            managed=True,
        )
        stored_schema = self.spark.table(self.name).schema
        self.partition_by = (
            [SNAPSHOT_DATE] if SNAPSHOT_DATE in stored_schema.names else []
        )
        source_paths = (
            (col, col.metadata.get("comment", "").partition(_SOURCE_COMMENT_PREFIX)[2])
            for col in stored_schema
        )
        added = (
            Field(col.name, col.dataType, tuple(path.split(".")))
            for col, path in source_paths
            if path
        )
        self.feed = replace(feed, added=tuple(added))

    def rows(self, dates: list[date] | None = None) -> DataFrame:
        """Read the feed's columns, optionally filtered to the given UTC ``dates``."""
        df = self.read()
        if dates is not None:
            df = df.filter(
                F.col(SNAPSHOT_DATE).isin(dates)
                if self.partition_by
                else on_utc_dates(EXTRACTED_AT_COL, dates)
            )
        return df.drop(SNAPSHOT_DATE)

    def sibling(self, suffix: str, added: tuple[Field, ...] = ()) -> "RawTable":
        """Open or create a table with the same format, partitioning and columns, plus the ``added`` fields."""
        namespace = self._namespace.with_layout(
            self.storage().file_format, bool(self.partition_by)
        )
        return RawTable(
            namespace,
            replace(
                self.feed,
                table=f"{self._table}_{suffix}",
                added=self.feed.added + added,
            ),
        )

    def take_the_name(self, table: str) -> None:
        """Rename this table to ``table``, keeping any existing one as ``<table>_replaced_<id>`` until manually dropped.

        The first rename is the commit point. If interrupted after that, the swap completes when the table is next opened.
        """
        _rename(self._namespace, self._table, f"{table}_successor")
        _finish_table_swap(self._namespace, table)

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.partition_by and dict(df.dtypes).get(EXTRACTED_AT_COL) == "timestamp":
            df = df.withColumn(SNAPSHOT_DATE, utc_date(EXTRACTED_AT_COL))
        has_required_fields = (
            F.col(self.feed.subject).isNotNull() & F.col(EXTRACTED_AT_COL).isNotNull()
        )
        error_message = f"{self.name} takes no row without {self.feed.subject} or {EXTRACTED_AT_COL}"
        return (
            super()
            ._conform(df)
            .filter(assert_true(has_required_fields, error_message).isNull())
        )


def _finish_table_swap(namespace: Namespace, table: str) -> None:
    if namespace.has(f"{table}_successor"):
        if namespace.has(table):
            _rename(namespace, table, f"{table}_replaced_{uuid4().hex[:8]}")
        _rename(namespace, f"{table}_successor", table)


def _rename(namespace: Namespace, old_name: str, new_name: str) -> None:
    spark = namespace.spark
    qualified_name = namespace.qualify(new_name)
    root = Folder(namespace.spark, namespace.location)
    spark.sql(
        f"ALTER TABLE {namespace.qualify(old_name)} RENAME TO {qualified_name.partition('.')[2]}"
    )
    storage = describe_table(spark, qualified_name)
    if not storage.is_managed and storage.folder == root / old_name:
        # A table recovered from its files is external, so its data must be moved explicitly to free the old path.
        storage.folder.move_to(root / new_name)
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {sql_string_literal((root / new_name).path)}"
        )
    if storage.lists_folders and SNAPSHOT_DATE in spark.table(qualified_name).columns:
        # Spark's built-in catalog still points to the old partition locations after a rename.
        spark.sql(f"MSCK REPAIR TABLE {qualified_name} SYNC PARTITIONS")
