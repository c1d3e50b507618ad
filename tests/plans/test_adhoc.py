"""Tests for profiling and querying files that have no declared table schema."""

import pytest

from tallyhouse.errors import CheckFailedError, MissingInputError
from tallyhouse.plans.adhoc.exploring import profile_files, query_files
from tallyhouse.sources.files import store
from tests.support.comparison import assert_same_rows, collect_rows


def test_profile_infers_first_type_matching_all_column_values(spark, tmp_path):
    lines = [
        ",id,big,price,Price,day,nothing",
        '0, +7 ,9223372036854775807,1e1,NaN,2026-01-01,""',
        '1,-1,9223372036854775808,2,"12,500","two\nlines",',
        "2,,1,,4.0,,",
    ]
    (tmp_path / "export").write_text("\n".join(lines))
    profile_df = profile_files(spark, str(tmp_path / "export"))
    assert [row[:6] for row in collect_rows(profile_df)] == [
        ("_1", 1, "integer", 3, 0, 3),
        ("id", 2, "integer", 3, 1, 2),
        ("big", 3, "float", 3, 0, 3),
        ("price", 4, "float", 3, 1, 2),
        ("Price_5", 5, "text", 3, 0, 1),
        ("day", 6, "text", 3, 1, 0),
        ("nothing", 7, "empty", 3, 3, 0),
    ]
    assert_same_rows(
        [row[6:] for row in collect_rows(profile_df.where("column_no IN (2, 5, 6)"))],
        [
            (3.0, 32**0.5, -1.0, 1.0, 3.0, 5.0, 7.0),
            (4.0, None, *[4.0] * 5),
            (None,) * 7,
        ],
    )


def test_profile_accepts_header_only_csv_and_rejects_missing_header(spark, tmp_path):
    (tmp_path / "header.csv").write_text('a,"b\nc"\n')
    profile = collect_rows(profile_files(spark, str(tmp_path / "header.csv")))
    assert [row[:6] for row in profile] == [
        ("a", 1, "empty", 0, 0, 0),
        ("b\nc", 2, "empty", 0, 0, 0),
    ]
    (tmp_path / "blank.csv").write_text("\n")
    with pytest.raises(CheckFailedError, match="no CSV header"):
        profile_files(spark, str(tmp_path / "blank.csv"))


@pytest.mark.parametrize("spelling", ["'{path}'", "{kind}.`{path}`"])
def test_query_joins_csv_and_parquet_files(spark, table, tmp_path, spelling):
    cities_path = str(tmp_path / "some cities")
    sales_path = str(tmp_path / "sales")
    store(
        table("id int, city string", [(1, "Nor\nvale"), (2, "Estmere")]),
        cities_path,
        "csv",
    )
    store(table("id long, amount double", [(1, 2.0), (1, 3.0), (3, 4.0)]), sales_path)
    statement = f"""
        SELECT city, max(c.id) + 1, sum(amount) FROM {spelling.format(kind="parquet", path=sales_path)} s
        LEFT JOIN {spelling.format(kind="CSV", path=cities_path)} c ON s.id = c.id GROUP BY city"""
    assert_same_rows(
        query_files(spark, statement), [("Nor\nvale", 2, 5.0), (None, None, 4.0)]
    )


def test_query_ignores_path_like_string_literals_and_comments(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a\nx\n")
    statement = f"""
        SELECT "FROM 'a' {{}}", trim(BOTH lower('X') FROM 'x/x'), extract(YEAR FROM '2026-01-01')
        FROM (SELECT * FROM '{tmp_path}/*.csv') -- JOIN 'nowhere'
        WHERE a IS DISTINCT FROM 'csv.`nowhere`' /* FROM 'nowhere' */"""
    assert_same_rows(query_files(spark, statement), [("FROM 'a' {}", "/", 2026)])


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        profile_files(spark, f"{tmp_path}/nowhere")
    with pytest.raises(MissingInputError, match="nowhere"):
        query_files(spark, f"SELECT * FROM parquet.`{tmp_path}/nowhere`")
