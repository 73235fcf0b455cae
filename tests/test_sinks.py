"""Test that tables stay consistent after invalid input or an interrupted write."""

from datetime import date
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import DateType, IntegerType, StructType

from docklake.folders import Folder
from docklake.scratch import discarding_intermediates, materialize
from docklake.session import DEFAULTS, apply_defaults
from docklake.sinks import (
    AppendTable,
    Batch,
    Namespace,
    ReplaceTable,
    SchemaMismatch,
    scratch_schema,
    superseded_folders,
    tables,
)
from docklake.sources.dataset import Dataset
from tests.support import SimulatedCrash, assert_same_rows, create_df, inject_crash_once

SCHEMA = StructType().add("id", IntegerType()).add("day", DateType())
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 11, day) for day in (3, 4, 5))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


def find_data_dirs(namespace: Namespace) -> set[Path]:
    return {
        file.parent for file in Path(urlsplit(namespace.location).path).rglob("part-*")
    }


@pytest.mark.parametrize(
    "name", ["", "my-branch", "a.b", "dev`; DROP SCHEMA prod", "dev\n"]
)
def test_invalid_schema_names_are_rejected(spark, name):
    with pytest.raises(ValueError, match="not a valid name"):
        Namespace(spark, schema=name)


def test_same_named_tables_are_isolated_by_schema(spark, namespace, rows):
    other_namespace = Namespace(spark, schema=scratch_schema(spark))
    AppendTable(namespace, "t", SCHEMA).append(rows((1, MONDAY)))
    AppendTable(other_namespace, "t", SCHEMA).append(rows((2, MONDAY)))
    assert_same_rows(namespace.read("t"), [(1, MONDAY)])


def test_append_returns_written_row_count_and_matches_columns_by_name(namespace, rows):
    table = AppendTable(namespace, "t", SCHEMA)
    assert table.append(rows((1, MONDAY), (1, MONDAY))) == 2
    assert table.append(rows((1, MONDAY)).select("day", "id")) == 1
    assert table.append(rows()) == 0
    assert_same_rows(table.read(), [(1, MONDAY)] * 3)


@pytest.mark.parametrize(
    "columns",
    [["id"], ["id", "day", "1 AS more"], ["id + 0.5 AS id", "day"], ["id AS n", "day"]],
)
def test_append_rejects_schema_mismatch(namespace, rows, columns):
    table = AppendTable(namespace, "t", SCHEMA)
    with pytest.raises(SchemaMismatch):
        table.append(rows((1, MONDAY)).selectExpr(*columns))
    assert table.read().isEmpty()


@pytest.mark.parametrize("partition_by", [[], ["day"]])
@pytest.mark.parametrize("step", ["touch", "move_files"])
def test_batch_retried_after_crash_is_written_exactly_once(
    namespace, rows, monkeypatch, partition_by, step
):
    table = AppendTable(namespace, "t", SCHEMA, partition_by)
    batch_df = rows((1, MONDAY), (2, TUESDAY))
    inject_crash_once(monkeypatch, Folder, step)
    with pytest.raises(SimulatedCrash):
        table.append(batch_df, Batch("job", 0))
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(batch_df, Batch("job", 0))
    assert_same_rows(table.read(), batch_df)


def test_append_missing_deduplicates_on_null_safe_keys(namespace, rows):
    table = AppendTable(namespace, "t", SCHEMA, ["day"])
    assert (
        table.append_missing(
            rows((1, MONDAY), (1, MONDAY), (None, MONDAY)), ["id", "day"]
        )
        == 2
    )
    assert (
        table.append_missing(
            rows((1, MONDAY), (1, TUESDAY), (None, MONDAY)), ["id", "day"]
        )
        == 1
    )
    assert_same_rows(table.read(), [(1, MONDAY), (1, TUESDAY), (None, MONDAY)])


def test_replacing_table_from_itself_is_idempotent_per_batch(namespace, rows):
    table = ReplaceTable(namespace, "t", SCHEMA)
    table.replace(rows((1, MONDAY)))
    for _ in range(2):
        table.replace(
            table.read().withColumn("id", col("id") + 1), batch=Batch("job", 0)
        )
    assert_same_rows(table.read(), [(2, MONDAY)])


def test_partition_overwrite_preserves_other_dates_and_can_clear_a_partition(
    namespace, rows
):
    table = ReplaceTable(namespace, "t", SCHEMA, "day")
    table.replace(rows((1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)))
    table.replace(rows((4, WEDNESDAY)), dates=[TUESDAY])
    assert_same_rows(table.read(), [(1, MONDAY), (4, WEDNESDAY)])
    table.replace(rows((5, TUESDAY)))
    assert_same_rows(table.read(), [(5, TUESDAY)])


def test_replace_preserves_existing_data_when_write_or_verification_fails(
    namespace, rows
):
    def fail_verification(_written_df) -> None:
        raise SimulatedCrash

    table = ReplaceTable(namespace, "t", SCHEMA, "day")
    table.replace(rows((1, MONDAY)))
    with pytest.raises(SparkRuntimeException):
        table.replace(table.read().filter(assert_true(col("id") < 0).isNull()))
    with pytest.raises(SimulatedCrash):
        table.replace(rows((2, MONDAY)), verify=fail_verification)
    assert_same_rows(table.read(), [(1, MONDAY)])


def test_new_catalog_recovers_data_from_previous_sessions(spark, namespace, rows):
    def open_tables() -> tuple:
        partitioned_table = ReplaceTable(namespace, "dated", SCHEMA, "day")
        unpartitioned_table = ReplaceTable(namespace, "whole", SCHEMA)
        return (
            AppendTable(namespace, "grown", SCHEMA, ["day"]),
            partitioned_table,
            unpartitioned_table,
        )

    append_table, partitioned_table, unpartitioned_table = open_tables()
    expected_df = rows((1, MONDAY), (3, TUESDAY))
    append_table.append(expected_df)
    for table in (partitioned_table, unpartitioned_table):
        table.replace(rows((1, MONDAY), (2, TUESDAY)))
        table.upsert(rows((3, TUESDAY)), ["day"])
    for table in (append_table, partitioned_table, unpartitioned_table):
        spark.sql(f"DROP TABLE {table.name}")
    for table in open_tables():
        assert_same_rows(table.read(), expected_df)


@pytest.mark.parametrize("date_column", [None, "day"])
def test_run_deletes_only_its_own_superseded_versions(
    namespace, rows, monkeypatch, date_column
):
    ReplaceTable(namespace, "t", SCHEMA, date_column).replace(rows((1, MONDAY)))
    (previous_run_dir,) = find_data_dirs(namespace)

    table = ReplaceTable(namespace, "t", SCHEMA, date_column)
    for row_id in (2, 3):
        table.replace(rows((row_id, MONDAY)))
    assert len(find_data_dirs(namespace)) == 3

    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    for _ in range(2):
        table.replace(rows((4, MONDAY)), batch=Batch("job", 0))
    assert_same_rows(table.read(), [(4, MONDAY)])
    assert len(find_data_dirs(namespace)) == 2
    assert [
        Path(urlsplit(path).path) for path in superseded_folders(namespace, "t")
    ] == [previous_run_dir]


@pytest.mark.parametrize("date_column", [None, "day"])
def test_superseded_folders_excludes_data_still_referenced_by_catalog(
    namespace, rows, monkeypatch, date_column
):
    table = ReplaceTable(namespace, "t", SCHEMA, date_column)
    table.replace(rows((1, MONDAY)))
    inject_crash_once(monkeypatch, ReplaceTable, "_point_at")
    with pytest.raises(SimulatedCrash):
        table.replace(rows((2, MONDAY)))
    assert_same_rows(table.read(), [(1, MONDAY)])
    assert superseded_folders(namespace, "t") == []


@pytest.mark.parametrize("name", ["a b", "it's", "café", "a%20b"])
def test_tables_support_special_characters_in_paths(spark, rows, tmp_path, name):
    namespace = Namespace(
        spark, schema=f"odd_{uuid4().hex}", location=str(tmp_path / name)
    )
    append_table = AppendTable(namespace, "grown", SCHEMA, ["day"])
    replace_table = ReplaceTable(namespace, "swapped", SCHEMA, "day")
    append_table.append(rows((1, MONDAY)), Batch("job", 0))
    append_table.append(rows((2, TUESDAY)))
    for _ in range(2):
        replace_table.replace(append_table.read())
    assert_same_rows(replace_table.read(), [(1, MONDAY), (2, TUESDAY)])
    assert list(tmp_path.iterdir()) == [tmp_path / name]


def test_apply_defaults_sets_only_missing_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "7m")
    apply_defaults(session)
    assert {key: session.conf.get(key) for key in DEFAULTS} == DEFAULTS | {
        "spark.sql.files.openCostInBytes": "7m"
    }


def test_opening_tables_does_not_change_session_config(spark, awkward):
    session = spark.newSession()
    original_conf = session.conf.getAll
    AppendTable(
        Namespace(session, schema=scratch_schema(session)),
        "t",
        Dataset(session, awkward).regions.schema,
    )
    assert session.conf.getAll == original_conf


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlsplit(file).path.startswith(urlsplit(checkpoint_dir).path) for file in files
    )


def test_discarding_intermediates_deletes_only_results_created_in_scope(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with discarding_intermediates():
        files = materialize(existing_df, "numbers").inputFiles()
    assert files and not any(Path(urlsplit(file).path).exists() for file in files)
    assert existing_df.count() == 3
