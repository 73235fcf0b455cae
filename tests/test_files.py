"""Tests for reading directories of JSON and CSV files. All data is synthetic, and some is deliberately malformed."""

import csv
import io
import json
from random import Random

import pytest
from pyspark.sql.functions import substring_index
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from docklake.sources.files import FILE, FileScan, read_files
from tests.support import assert_same_rows


def create_file_scan(
    spark,
    data_dir,
    files: dict[str, str | bytes],
    pattern: str,
    **declared_types: DataType,
) -> FileScan:
    for name, content in files.items():
        (data_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return read_files(spark, f"{data_dir}/{pattern}", declared_types)


@pytest.mark.parametrize("pattern", ["*.txt", "*.json.gz", "csv"])
def test_rejects_unsupported_file_extensions(spark, tmp_path, pattern):
    with pytest.raises(ValueError, match="Only .json and .csv"):
        read_files(spark, f"{tmp_path}/{pattern}")


def test_reads_each_csv_file_with_its_own_header(spark, tmp_path):
    files = {
        "one.csv": 'id,name\r\n007, Pier \r\n\r\n2,\r\n3\r\n4,"a ""b"",\nc",surplus\r\n#5,null\\',
        "two.CSV": "note,id,id\nx,old,new\n",
        "header.csv": "id\n",
        "empty.csv": "",
        "other.txt": "id\n9\n",
    }
    df = create_file_scan(spark, tmp_path, files, "*.csv").rows.drop(FILE)
    assert df.dtypes == [("id", "string"), ("name", "string"), ("note", "string")]
    first_file_rows = [
        ("007", " Pier "),
        ("2", ""),
        ("3", None),
        ("4", 'a "b",\nc'),
        ("#5", "null\\"),
    ]
    assert_same_rows(
        df, [*((*row, None) for row in first_file_rows), ("new", None, "x")]
    )


def test_csv_written_by_python_round_trips(spark, tmp_path):
    rng, buffer = Random(1), io.StringIO()
    fragments = ["", "a", " ", ",", '"', "\n", "\r\n", "\\", "é", "\U0001f6b2"]
    records = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3))
        for _ in range(300)
    ]
    records.append(("long", '"' * 20_000, "x," * 50_000))
    csv.writer(buffer).writerows([("a", "b", "c"), *records])
    assert_same_rows(
        create_file_scan(
            spark, tmp_path, {"all.csv": buffer.getvalue()}, "all.csv"
        ).rows.drop(FILE),
        records,
    )


def test_infers_json_schema_across_files(spark, tmp_path):
    files = {
        "one.json": '[{"n": 1, "x": 1, "ok": true, "mixed": 1},\n {"n": null, "N": "other"}]',
        "two.JSON": '[{"x": 0.5, "mixed": {"k": [1]}}]',
        "none.json": "[]",
    }
    df = create_file_scan(spark, tmp_path, files, "*.json").rows.drop(FILE)
    assert df.dtypes == [
        ("N", "string"),
        ("mixed", "string"),
        ("n_", "bigint"),
        ("ok", "boolean"),
        ("x", "double"),
    ]
    expected = [
        (None, "1", 1, True, 1.0),
        ("other", None, None, None, None),
        (None, '{"k":[1]}', None, None, 0.5),
    ]
    assert_same_rows(df, expected)


@pytest.mark.parametrize("suffix", ["json", "csv"])
def test_reads_very_wide_file_alongside_narrow_files(spark, tmp_path, suffix):
    wide_record = {f"field{n}": "x" for n in range(4999)} | {"id": "wide"}
    files = {
        "wide.json": json.dumps([wide_record]),
        "wide.csv": f"{','.join(wide_record)}\n{','.join(wide_record.values())}",
    }
    files |= {
        "plain.json": '[{"id": "plain"}]',
        "plain.csv": "id\nplain" + "," * 30_000,
    }
    scan = create_file_scan(spark, tmp_path, files, f"*.{suffix}", id=StringType())
    assert_same_rows(scan.rows.drop(FILE), [("plain",), ("wide",)])
    assert_same_rows(scan.fields, [(name, "string") for name in wide_record])


def test_preserves_csv_text_with_unescaped_and_unclosed_quotes(spark, tmp_path):
    df = create_file_scan(
        spark, tmp_path, {"a.csv": 'a,b,c\n26" wheel,x,\n1,"cut\noff'}, "*.csv"
    ).rows
    assert_same_rows(df.drop(FILE), [('26" wheel', "x", ""), ("1", "cut\noff", None)])


def test_json_values_not_matching_declared_type_are_null(spark, tmp_path):
    files = {
        "a.json": '[{"n": 7}, {"n": 7.0}, {"n": "7"}, {"n": true}, {"n": 9223372036854775808}, {"n": "", "n": 8}]'
    }
    df = create_file_scan(
        spark, tmp_path, files, "*.json", n=LongType(), absent=DoubleType()
    ).rows
    assert_same_rows(df.drop(FILE), [(7, None), (8, None), *[(None, None)] * 4])


def test_reports_and_skips_unreadable_json_files(spark, tmp_path, caplog):
    invalid_files = {
        "cut.json": ('[{"id": 1}, {"id"', "malformed_json"),
        "after.json": ('[{"id": 1}] x', "malformed_json"),
        "object.json": ('{"id": 1}', "not_an_array_of_objects"),
        "mixed.json": ('[{"id": 1}, 2]', "not_an_array_of_objects"),
        "binary.json": (b"\xff\xfe", "not_utf8"),
        "no bytes.json": ("", "empty"),
        "_list.json": ('[{"id": 1}]', "hidden_name"),
    }
    files = {
        "so und%20é+.json": '[{"id": 5}]',
        **{name: content for name, (content, _) in invalid_files.items()},
    }
    scan = create_file_scan(spark, tmp_path, files, "*.json")
    assert_same_rows(scan.rows.drop(FILE), [(5,)])
    unreadable_df = scan.unreadable.withColumn(FILE, substring_index(FILE, "/", -1))
    assert_same_rows(
        unreadable_df, [(name, reason) for name, (_, reason) in invalid_files.items()]
    )
    assert "7 files could not be read" in caplog.text


@pytest.mark.parametrize("pattern", ["*.json", "*.csv"])
def test_no_matching_files_returns_empty_df_with_declared_columns(
    spark, tmp_path, pattern
):
    df = create_file_scan(
        spark, tmp_path, {"other.txt": "x"}, pattern, id=StringType()
    ).rows
    assert df.columns == [FILE, "id"] and df.isEmpty()
