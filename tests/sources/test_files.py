"""Tests for reading and writing files."""

from datetime import date, datetime, timezone
from decimal import Decimal
from math import inf, nan

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tallyhouse.errors import CheckFailedError, MissingInputError, OutputExistsError
from tallyhouse.session import temporary_settings
from tallyhouse.sources.files import CsvLayout, read_csv, read_documents, store
from tallyhouse.sources.tables import load_table, register_views, save_table
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.odd_rows import WEB_LOGS


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_values_round_trip_in_every_format(table, tmp_path, file_format):
    strings = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\\",
        '\\"',
        "#",
        "\\N",
        "봄",
    ]
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123_456)
    fixed_values = (
        date(2026, 1, 2),
        Decimal("1.50"),
        timestamp,
        timestamp.replace(tzinfo=timezone.utc),
    )
    rows = [
        (text, (0.1, nan, -inf, None)[i % 4], *fixed_values)
        for i, text in enumerate(strings)
    ]
    rows.append((None,) * 6)
    schema = "a string, b double, c date, d decimal(5,2), e timestamp_ntz, f timestamp"
    assert_same_rows(
        store(table(schema, rows), str(tmp_path / "out"), file_format), rows
    )


def test_existing_path_is_not_overwritten_by_default(spark, tmp_path):
    with pytest.raises(OutputExistsError):
        store(spark.range(1), str(tmp_path))


def test_reads_csv_with_bom_crlf_and_malformed_rows(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(
        'Name,Count\r\n"a ""b""",1\r\n봄,x\r\ncut\r\n,4,extra\r\n'.encode("utf-8-sig")
    )
    expected = [('a "b"', 1), ("봄", None), ("cut", None), (None, 4)]
    for layout in (CsvLayout(), CsvLayout(multiline=True)):
        assert_same_rows(
            read_csv(spark, str(path), "name string, count int", layout), expected
        )


def test_columns_are_strings_or_inferred_without_schema(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("a,b\n1,2.5\n")
    assert read_csv(spark, str(path)).dtypes == [("a", "string"), ("b", "string")]
    assert read_csv(spark, str(path), infer_types=True).dtypes == [
        ("a", "int"),
        ("b", "double"),
    ]


def test_empty_and_duplicate_headers_get_unique_names(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(",a,A\n0,1,2\n")
    df = read_csv(spark, str(path), infer_types=True)
    assert (df.columns, collect_rows(df)) == (["_1", "a", "A_3"], [(0, 1, 2)])


def test_columns_resolve_by_name_unless_header_check_is_disabled(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("B,extra,timestamp,first\n1,2,3,4\n")
    schema = "a int, b int, ts int"
    with pytest.raises(CheckFailedError, match=r"lacks the columns \['a'\]"):
        read_csv(spark, str(path), schema)
    by_name_df = read_csv(spark, str(path), schema, CsvLayout(headings={"First": "a"}))
    assert_same_rows(by_name_df, [(4, 1, 3)])
    assert_same_rows(
        read_csv(spark, str(path), schema, CsvLayout(check_header=False)), [(1, 2, 3)]
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_preserves_quoted_newlines_and_keeps_other_files_splittable(spark, tmp_path):
    table_dir = tmp_path / "a folder" / "majors.csv"
    table_dir.mkdir(parents=True)
    header = "major_id,code,name\n"
    single_line_rows = [(n, 'a,"b"', "c") for n in range(5000)]
    (table_dir / "plain.csv").write_text(
        header + "".join(f'{n},"a,""b""",c\n' for n, *_ in single_line_rows)
    )
    (table_dir / "broken 100%.csv").write_text(
        header + '-1,5" pipe,"Nor\nva""le\n"\n-2,x,y\n'
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = load_table(spark, str(table_dir.parent), "majors")
        assert_same_rows(
            df, [*single_line_rows, (-1, '5" pipe', 'Nor\nva"le\n'), (-2, "x", "y")]
        )
        assert len(set(collect_rows(df.select(F.spark_partition_id())))) > 5


def test_read_documents_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "one.json").write_text('{\n  "a": 1\n}\n')
    (document,) = read_documents(spark, f"{tmp_path}/*.json").collect()
    assert document.file_id.endswith("/one.json")
    assert document.body == '{\n  "a": 1\n}\n'


@pytest.mark.parametrize(
    "read",
    [read_csv, read_documents, lambda spark, path: load_table(spark, path, "web_logs")],
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_csv_table_is_queryable_as_view(spark, odd_dir, tmp_path):
    save_table(load_table(spark, odd_dir, "web_logs"), str(tmp_path), "web_logs", "csv")
    assert register_views(spark, str(tmp_path)) == ["web_logs"]
    assert_same_rows(spark.sql("SELECT * FROM web_logs"), WEB_LOGS)
