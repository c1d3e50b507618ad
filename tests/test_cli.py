"""End-to-end CLI tests, from input files to printed output."""

import json
import shlex

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.reports import ReportStore
from tests.support.comparison import assert_same_rows


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("generated"))
    assert main(["generate", data_dir, "--rows", "400"]) == 0
    return data_dir


@pytest.mark.parametrize(
    "command, printed",
    [
        ("traffic-report {data}/web_logs.csv", "errors"),
        ("import-logs {data}/web_logs.csv {out} --columns ip ts path status", "status"),
        (
            "event-summary {data}/shop_events.csv --save {out} --save-format json",
            "purchase",
        ),
        ("clean-sales {data}/sales_raw.csv {out} --approximate --show 400", "Unknown"),
        ("sales-report {data}/sales_raw.csv {out} --top 3", "total_revenue"),
        ("query {data} churn_contract_crosstab", "biennial"),
        ("query {data} users_validation_errors", "profile.score"),
        ("sql {data} 'SELECT * FROM web_logs'", "user_agent"),
        ("sql 'SELECT * FROM csv.`{data}/web_logs.csv`'", "user_agent"),
        ("load-academic {data} {out} --namespace generated", "bad_references"),
        ("stream {data} {out} log-error-rate", ""),
    ],
)
def test_jobs_run_on_generated_files(generated, tmp_path, capsys, command, printed):
    args = shlex.split(command.format(data=generated, out=tmp_path / "out"))
    assert main(args) == 0
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize(
    "content, command, printed",
    [
        ('[{"region": "", "amount": 1}]', "validate --feed monthly_sales", "blank"),
        ("who,what,when\n1,Harbor,3/7/24\n", "viewing-review --by-position", "Harbor"),
        ("Title,Date\nHarbor,3/7/24\n", "review-export --top 1", "Harbor"),
        (
            "product_id\n1\n",
            "load-products --url data:,[{product_id}]",
            "invalid_records",
        ),
    ],
)
def test_jobs_run_on_single_file(spark, tmp_path, capsys, content, command, printed):
    (tmp_path / "input").write_text(content)
    assert main([*command.split(), f"{tmp_path}/input", f"{tmp_path}/out"]) == 0
    assert printed in capsys.readouterr().out


def test_viewing_review_writes_top_n_titles_and_yearly_counts(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Title,Date\nHarbor,3/7/24\nHarbor,3/7/23\nMeadow,3/8/24\n"
    )
    assert (
        main(["viewing-review", f"{tmp_path}/in.csv", f"{tmp_path}/out", "--top", "1"])
        == 0
    )
    reports = ReportStore(spark, f"{tmp_path}/out")
    assert_same_rows(
        reports.history("top_titles").select("viewer_id", "show_key"), [(1, "Harbor")]
    )
    yearly_df = reports.history("yearly_counts").select("view_year", "views")
    assert_same_rows(yearly_df, [(2023, 1), (2024, 2)])


def test_profile_and_sql_handle_csv_with_unknown_schema(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(
        'city,max. temp\n"Nor\nvale",1.5\nEstmere,\nSudholm,2.25\n'
    )
    assert main(["profile", f"{tmp_path}/in.csv", "--save", f"{tmp_path}/out"]) == 0
    profile_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(
        profile_df.select(
            "column_name", "inferred_type", "row_count", "missing", "max_value"
        ),
        [("city", "text", 3, 0, None), ("max. temp", "float", 3, 1, 2.25)],
    )
    query = "SELECT sum(`max. temp`) FROM weather"
    assert main(["sql", query, "--table", f"weather={tmp_path}/in.csv"]) == 0
    assert "3.75" in capsys.readouterr().out


def test_collect_products_rerun_retries_only_failed_ids(spark, tmp_path, capsys):
    (tmp_path / "ids.csv").write_text("product_id\n1\n2\n")
    (tmp_path / "1.json").write_text(json.dumps({"name": "first"}))
    url = tmp_path.as_uri() + "/{product_id}.json"
    args = ["collect-products", f"{tmp_path}/ids.csv", f"{tmp_path}/out", "--url", url]
    main(args)
    assert "first" in capsys.readouterr().out

    (tmp_path / "2.json").write_text(json.dumps({"name": "second"}))
    main(args)
    stdout = capsys.readouterr().out
    assert "second" in stdout and "first" not in stdout


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["event-summary", f"{tmp_path}/absent.csv"]) == 1
    assert capsys.readouterr().err == f"error: Input not found: {tmp_path}/absent.csv\n"
