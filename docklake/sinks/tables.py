"""Table sinks: append-only tables and tables that are overwritten by swapping their location.

Both are ordinary catalog tables that any Spark reader can query. Neither supports concurrent writers.
"""

import time
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, struct
from pyspark.sql.types import StructField, StructType

from docklake.folders import Folder
from docklake.operators.shuffles import Shuffler
from docklake.session import temporary_default
from docklake.sinks.namespace import Namespace, sql_string_literal
from docklake.sinks.staging import Batch, list_completed_folders, stage_batch

READER_GRACE_SECONDS = 3600
"""How long a run retains superseded data so that in-flight reads can finish."""

MAX_OPEN_FILES = 32
"""Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its remaining rows."""

Partitions = Mapping[str, list]
"""A partition filter that maps each partition column to its allowed values."""


class SchemaMismatch(ValueError):
    """The input's columns or types differ from the target table's. Spark would otherwise cast them silently."""


def _column_types(schema: StructType) -> list[tuple[str, str]]:
    return sorted((field.name, field.dataType.simpleString()) for field in schema)


def validate_schema(df: DataFrame, expected: StructType, table: str) -> None:
    if _column_types(df.schema) != _column_types(expected):
        raise SchemaMismatch(
            f"{table} holds {expected.simpleString()}, not {df.schema.simpleString()}"
        )


class TableMetadata(NamedTuple):
    """A table's storage metadata from the catalog."""

    file_format: str
    folder: Folder
    is_managed: bool

    @property
    def lists_folders(self) -> bool:
        """Whether data files are discovered by directory listing. Delta uses its transaction log instead."""
        return self.file_format != "delta"


def describe_table(spark: SparkSession, table: str) -> TableMetadata:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    details = {row.col_name: row.data_type for row in rows}
    return TableMetadata(
        details["Provider"].lower(),
        Folder(spark, details["Location"]),
        details["Type"] == "MANAGED",
    )


def _partition_clause(folder: str) -> str:
    """Build the SQL PARTITION clause for a path such as ``feed=status/fetch_date=2025-01-31``."""
    pairs = (part.split("=", 1) for part in folder.split("/"))
    return (
        "PARTITION ("
        + ", ".join(
            f"`{column}` = {sql_string_literal(unquote(value))}"
            for column, value in pairs
        )
        + ")"
    )


def _default_table_location(namespace: Namespace, table: str) -> Folder:
    return Folder(namespace.spark, namespace.location) / table


def _list_partition_folders(root: Folder, depth: int) -> dict[str, Folder]:
    """Return the partition folders ``depth`` levels below ``root``, keyed by relative path."""
    return (
        {name: root / name for name in root.glob("/".join(["*=*"] * depth))}
        if depth
        else {}
    )


class _Table:
    def __init__(
        self,
        namespace: Namespace,
        table: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        self.spark = namespace.spark
        self.name = namespace.qualify(table)
        self.partition_by = list(partition_by)
        self._namespace = namespace
        self._table = table
        self._schema = schema
        self._home = _default_table_location(namespace, table)

    def _create_if_missing(self, file_format: str, location: Folder) -> bool:
        if self.spark.catalog.tableExists(self.name):
            return False
        location.make()
        self._create(file_format, f"LOCATION {sql_string_literal(location.path)}")
        return True

    def _create(self, file_format: str, location_clause: str = "") -> None:
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._schema.toNullable().toDDL()}) "
            f"USING {file_format} {partitioning} {location_clause}"
        )

    def add_columns(self, columns: Iterable[StructField]) -> None:
        """Add any ``columns`` missing from the table schema. Existing rows get null for them."""
        if missing := [
            column
            for column in columns
            if column.name not in self.spark.table(self.name).columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(missing).toNullable().toDDL()})"
            )

    def read(self) -> DataFrame:
        return self._namespace.read(self._table)

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct values of each partition column in ``df``, typically a few feeds or dates."""
        if not self.partition_by:
            return {}
        return (
            df.agg(*(collect_set(column).alias(column) for column in self.partition_by))
            .first()
            .asDict()
        )

    def read_partitions(self, partitions: Partitions) -> DataFrame:
        df = self.read()
        for column, values in partitions.items():
            df = df.filter(col(column).isin(values))
        return df

    def _conform(self, df: DataFrame) -> DataFrame:
        table_schema = self.spark.table(self.name).schema
        validate_schema(df, table_schema, self.name)
        return df.select(*table_schema.names)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance shuffled rows by partition to avoid small files, while splitting large partitions across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _without_sorting(self, df: DataFrame) -> AbstractContextManager:
        """Use concurrent writers to skip the default per-task partition sort, which spills many times the output size."""
        if not self.partition_by:
            return nullcontext()
        return temporary_default(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(MAX_OPEN_FILES),
        )

    def _compactly(self, df: DataFrame) -> AbstractContextManager:
        """Use zstd, since the default codec barely compresses IDs once they overflow Parquet's dictionary."""
        if not self.partition_by:
            return nullcontext()
        return temporary_default(
            df.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
        )

    def _add_partitions(self, folders: Mapping[str, Folder]) -> None:
        clauses = [
            f"{_partition_clause(name)} LOCATION {sql_string_literal(folder.path)}"
            for name, folder in folders.items()
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )


class AppendTable(_Table):
    """An append-only table, created on first use in the file format of the namespace's layout.

    The catalog chooses the location of a ``managed`` table and deletes its files when it is dropped. Creating such a
    table and appending without a batch use only the SQL and DataFrame APIs, so both work in a remote session.
    """

    def __init__(
        self,
        namespace: Namespace,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        managed: bool = False,
    ) -> None:
        super().__init__(namespace, table, schema, partition_by)
        self._staging = Folder(self.spark, namespace.location) / "_staging" / table
        file_format = namespace.layout.file_format or self.spark.conf.get(
            "spark.sql.sources.default"
        )
        if managed:
            self._create_managed_if_missing(file_format)
        elif self._create_if_missing(file_format, self._home):
            self._add_partitions(
                _list_partition_folders(self._home, len(self.partition_by))
            )

    def _create_managed_if_missing(self, file_format: str) -> None:
        try:
            if not self.spark.catalog.tableExists(self.name):
                self._create(file_format)
        except PySparkException as exc:
            if exc.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            # With a session-scoped catalog, files written by earlier sessions must be registered again.
            data_files = self._home.glob("part-*") or self._home.glob("*=*/part-*")
            if not data_files:
                self._create_if_missing(file_format, self._home)
                return
            self.spark.catalog.createTable(
                self.name, self._home.path, data_files[0].rpartition(".")[2]
            )
            self._add_partitions(
                _list_partition_folders(self._home, data_files[0].count("/"))
            )

    def storage(self) -> TableMetadata:
        return describe_table(self.spark, self.name)

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append ``df`` as is and return the row count observed during the write.

        With a ``batch``, the call is idempotent: a retry only completes an interrupted write and adds no duplicates.
        """
        observation = Observation()
        writer = self._conform(df).observe(observation, count("*").alias("rows")).write
        if batch is None:
            with self._compactly(df), self._without_sorting(df):
                writer.insertInto(self.name)
            return observation.get["rows"]

        file_format, location, _ = metadata = self.storage()
        if not metadata.lists_folders:
            # Delta skips batches already in its transaction log. A skipped write has no metrics, so count separately.
            self._conform(df).write.options(
                txnAppId=batch.writer, txnVersion=batch.number
            ).insertInto(self.name)
            return df.count()
        row_count = 0

        def write(folder: Folder) -> None:
            nonlocal row_count
            with self._compactly(df), self._without_sorting(df):
                writer.save(
                    folder.path, format=file_format, partitionBy=self.partition_by
                )
            row_count = observation.get["rows"]
            self._forget_earlier_staging(
                batch, folder if is_retry else self._staging / batch.name
            )

        is_retry = bool(self._staging.glob(batch.name))
        staged = stage_batch(self._staging, batch, write)
        staged.move_files(
            staged.glob("*/" * len(self.partition_by) + "part-*"), location
        )
        self._add_partitions(
            {
                name: location / name
                for name in _list_partition_folders(staged, len(self.partition_by))
            }
        )
        self.spark.catalog.refreshTable(self.name)
        return row_count

    def _forget_earlier_staging(self, batch: Batch, folder: Folder) -> None:
        """Delete this run's previous staging folder. A stream never replays a batch once the next has started."""
        prev_number, prev_folder = self._namespace.own_staging.get(
            (self.name, batch.writer), (batch.number, None)
        )
        self._namespace.own_staging[self.name, batch.writer] = (batch.number, folder)
        if prev_number < batch.number:
            prev_folder.remove()

    def will_write(self, batch: Batch | None) -> bool:
        """Return whether `append` is guaranteed to evaluate its input. It skips batches that were already written."""
        return batch is None or (
            self.storage().lists_folders
            and not list_completed_folders(self._staging, batch.name)
        )

    def hand_over(self, partitions: Sequence[str], target_table: "AppendTable") -> None:
        """Move the files of the given partitions to a table with the same format and schema."""
        source = self.storage()
        target = target_table.storage()
        validate_schema(self.read(), target_table.read().schema, target_table.name)
        if source.file_format != target.file_format or not source.lists_folders:
            raise ValueError(
                f"Files cannot be moved from {source.file_format} to {target.file_format} tables"
            )
        target_table._add_partitions(
            {name: target.folder / name for name in partitions}
        )
        try:
            for name in partitions:
                source.folder.move_files(
                    source.folder.glob(f"{name}/[^._]*"), target.folder
                )
        finally:
            for table in (self, target_table):
                self.spark.catalog.refreshTable(table.name)

    def append_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Partitions | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda existing_df: existing_df,
        shuffler: Shuffler = Shuffler(),
    ) -> int:
        """Append one row per key that is not yet in the table, using null-safe equality. Safe to retry.

        The key must determine the partition, since only the input's ``partitions`` are scanned. Pass them if known
        to avoid an extra pass over ``df``. ``prefilter`` may drop existing rows that cannot match.
        """
        # A struct key is null-safe, and lets the deduplication and the anti join share one shuffle.
        key = struct(*keys).alias("_key")
        existing_df = shuffler.shorten(
            prefilter(self.read_partitions(partitions or self.partitions_of(df)))
        ).select(key)
        keyed_df = shuffler.shorten(df).select(key, *df.drop(*keys).columns)
        deduped_df = shuffler.by_hash(keyed_df, ["_key"]).dropDuplicates(["_key"])
        new_df = (
            deduped_df.join(existing_df, "_key", "left_anti")
            .select("_key.*", "*")
            .drop("_key")
        )
        return self.append(shuffler.restore(self._gathered(new_df)))


class ReplaceTable(_Table):
    """A Parquet table that is overwritten in full or, if it has a ``date_column``, by date partition.

    Each version is written to a new folder, and the catalog location is updated only once the write completes. Readers
    never see partial writes, and the input may be derived from the table itself. Versions that this instance wrote and
    later superseded are deleted after `READER_GRACE_SECONDS`; for those from other runs, see `superseded_folders`.
    """

    def __init__(
        self,
        namespace: Namespace,
        table: str,
        schema: StructType,
        date_column: str | None = None,
    ) -> None:
        super().__init__(namespace, table, schema, [date_column] if date_column else [])
        self.date_column = date_column
        self._own_content: dict[str, Folder] = {}
        self._own_superseded: deque[tuple[float, Folder]] = deque()
        if self._create_if_missing("parquet", self._home / "empty"):
            # With a session-scoped catalog, data written by earlier sessions must be registered again.
            self._point_at(
                {
                    name: folder
                    for version in list_completed_folders(self._home)
                    for name, folder in self._parts(version)
                }
            )

    def dates(self) -> list[date]:
        """Return the dates that have a registered partition."""
        return [
            date.fromisoformat(folder.partition("=")[2])
            for folder in self._registered_folders()
        ]

    def replace(
        self,
        df: DataFrame,
        dates: Iterable[date] | None = None,
        batch: Batch | None = None,
        sort_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the table or some of its date partitions.

        Args:
            df: The replacement rows.
            dates: Overwrite only these dates and those present in ``df``. Defaults to a full overwrite.
            batch: Makes the call idempotent: a retry completes an interrupted swap without recomputing ``df``.
            sort_by: Columns to sort by within each file.
            verify: Validates the data read back from the new files. If it raises, the table is left unchanged.
            gathered: Whether each task already holds only a few dates, so the write can skip the shuffle and sort.
        """
        output_df = self._conform(df) if gathered else self._gathered(self._conform(df))
        if sort_by:
            output_df = output_df.sortWithinPartitions(*self.partition_by, *sort_by)
        written_folders: list[Folder] = []

        def write(folder: Folder) -> None:
            with self._compactly(df), (
                self._without_sorting(df) if gathered and not sort_by else nullcontext()
            ):
                output_df.write.parquet(folder.path, partitionBy=self.partition_by)
            if verify:
                verify(self.spark.read.schema(output_df.schema).parquet(folder.path))
            if self.date_column:
                target_partitions = {
                    f"{self.date_column}={day}"
                    for day in (self.dates() if dates is None else dates)
                }
                for empty_partition in target_partitions.difference(
                    _list_partition_folders(folder, 1)
                ):
                    (folder / empty_partition).make()
            written_folders.append(folder)

        locations = dict(self._parts(stage_batch(self._home, batch, write)))
        self._point_at(locations)
        if written_folders:
            self._retire_own_content(locations)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Partitions | None = None,
        shuffler: Shuffler = Shuffler(),
    ) -> None:
        """Insert rows, replacing existing rows with the same keys. Only the affected date partitions are rewritten."""
        existing_df = self.read_partitions(partitions or self.partitions_of(df))
        df = shuffler.shorten(df)
        existing_df = shuffler.shorten(existing_df)
        merged_df = df.unionByName(
            existing_df.join(df.select(*keys), list(keys), "left_anti")
        )
        self.replace(
            shuffler.restore(self._gathered(merged_df)), dates=(), gathered=True
        )

    def _registered_folders(self) -> list[str]:
        return [
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def _parts(self, version: Folder) -> Iterable[tuple[str, Folder]]:
        """Return a version's (partition name, folder) pairs. An unpartitioned table has one, with an empty name."""
        return (
            _list_partition_folders(version, 1).items()
            if self.date_column
            else [("", version)]
        )

    def _point_at(self, locations: Mapping[str, Folder]) -> None:
        if not locations:
            return
        registered = set(self._registered_folders()) if self.date_column else {""}
        for name in sorted(registered.intersection(locations)):
            partition_spec = _partition_clause(name) if name else ""
            self.spark.sql(
                f"ALTER TABLE {self.name} {partition_spec} SET LOCATION {sql_string_literal(locations[name].path)}"
            )
        self._add_partitions(
            {
                name: folder
                for name, folder in locations.items()
                if name not in registered
            }
        )
        self.spark.catalog.refreshTable(self.name)

    def _retire_own_content(self, locations: Mapping[str, Folder]) -> None:
        now = time.monotonic()
        self._own_superseded.extend(
            (now, self._own_content[name])
            for name in locations
            if name in self._own_content
        )
        self._own_content.update(locations)
        while (
            self._own_superseded
            and now - self._own_superseded[0][0] >= READER_GRACE_SECONDS
        ):
            self._own_superseded.popleft()[1].remove()


def superseded_folders(namespace: Namespace, table: str) -> list[str]:
    """List the folders of a `ReplaceTable` that hold superseded data. The storage owner may delete them."""
    versions = list_completed_folders(_default_table_location(namespace, table))
    locations = [
        item
        for version in versions
        for item in _list_partition_folders(version, 1).items()
    ]
    locations = locations or [("", version) for version in versions]
    latest = set(dict(locations).values())
    # If a run stopped between the write and the swap, the catalog still points to an older version.
    files = (
        namespace.read(table).inputFiles()
        if namespace.spark.catalog.tableExists(namespace.qualify(table))
        else []
    )
    in_use = {tuple(file.split("/")[-3:-1]) for file in files}
    return [
        folder.path
        for _, folder in locations
        if folder not in latest and tuple(folder.path.split("/")[-2:]) not in in_use
    ]
