"""Tests for the CSV log report and import, and the error bounds of the approximate queries."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import CheckFailedError, MissingInputError
from tallyhouse.operators.counting import find_heavy_hitters
from tallyhouse.plans.weblogs import analysis, queries, sql
from tallyhouse.plans.weblogs.importing import LogColumns, import_logs
from tallyhouse.session import temporary_settings
from tallyhouse.sources.files import CsvLayout, store
from tallyhouse.sources.tables import load_table
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.folders import read_table


def _assert_heavy_hitters(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.004 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_traffic_report_from_csv_matches_sql(spark, odd_dir, tmp_path):
    path = str(tmp_path / "logs")
    store(load_table(spark, odd_dir, "web_logs"), path, "csv")
    logs_df = analysis.read_access_logs(spark, path, CsvLayout(multiline=True))
    assert_matches_sql(analysis.traffic_report(logs_df), odd_dir, sql.LOG_REPORT)


def test_import_resolves_columns_from_each_file_header(spark, tmp_path):
    input_dir = tmp_path / "some logs"
    input_dir.mkdir()
    # These logs are synthetic, including the truncated line and special characters.
    contents = {
        "long [1].csv": "\ufeffip,timestamp,path,status\n" + "a,t,/,200\n" * 5000,
        "turned.csv": 'status,path,ts,ip,user_agent\n 5 ,"/a\rb\r\n""c\\",,"",봄\ncut\n',
        "extra.csv": "\nIP,ip,ts,path,status\r\nedge,b,t,/,200\r\nIP,ip,ts,path,404\r\n",
        "bare.csv": "ip,timestamp,path,status\n",
        "empty.csv": "",
    }
    for name, content in contents.items():
        (input_dir / name).write_bytes(content.encode())
    column_spec = LogColumns(("ip", "ts", "path", "status", "user_agent"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        imported_df = import_logs(
            spark, str(input_dir), str(tmp_path / "out"), column_spec
        )
    assert len(imported_df.inputFiles()) > 5
    assert_same_rows(
        imported_df,
        [
            *[("a", "t", "/", "200", None)] * 5000,
            ("", "", '/a\rb\r\n"c\\', " 5 ", "봄"),
            ("", "", "", "cut", ""),
            ("b", "t", "/", "200", None),
            ("ip", "ts", "path", "404", None),
        ],
    )


def test_import_fails_on_missing_input_or_missing_column(spark, tmp_path):
    with pytest.raises(MissingInputError):
        import_logs(spark, f"{tmp_path}/*.csv", str(tmp_path / "out"))
    (tmp_path / "good.csv").write_text("ip,ts,path,status\n")
    (tmp_path / "bad.csv").write_text("ip,ts,path,Status\n")
    with pytest.raises(
        CheckFailedError, match=r"bad.csv lacks the columns \['status'\]"
    ):
        import_logs(spark, f"{tmp_path}/*.csv", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_heavy_hitter_ips_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(row["ip"] or "" for row in read_table(data_dir, "web_logs"))
    _assert_heavy_hitters(
        dict(queries.log_heavy_ips_approx(spark, data_dir).collect()), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.expr(
        """CASE WHEN id % 1000 < 5 THEN 'just in' WHEN id % 10000 >= 9961 THEN 'just out'
                WHEN id > 390000 THEN 'late' ELSE string(id) END"""
    )
    df = spark.range(400_000)
    estimates = dict(find_heavy_hitters(df, key, 0.005, 0.001).collect())
    assert estimates.keys() == {"just in", "late"}
    _assert_heavy_hitters(
        estimates, Counter(df.select(key).toArrow().column(0).to_pylist())
    )


def test_approx_distinct_ips_are_within_error_bounds(spark, data_dir):
    ips_by_group = defaultdict(list, {("total", ""): []})
    for row in read_table(data_dir, "web_logs"):
        ips_by_group["total", ""].append(row["ip"])
        ips_by_group["day", (row["ts"] or "")[:10]].append(row["ip"])

    actual_rows = queries.log_distinct_ips_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual_rows) == sorted(ips_by_group)
    for kind, day, request_count, estimate in actual_rows:
        assert request_count == len(ips_by_group[kind, day])
        distinct_count = len(set(ips_by_group[kind, day]) - {None, ""})
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
