"""Test feed validation against a record-by-record reference implementation in plain Python."""

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

from tallyhouse.plans.feeds import queries
from tallyhouse.plans.feeds.definitions import USERS
from tallyhouse.plans.feeds.intake import count_records_per_file, run_ingestion
from tallyhouse.plans.feeds.trend import compute_monthly_trend
from tallyhouse.sources.files import read_documents
from tallyhouse.streaming.queries import users_validate_stream
from tests.support import plain_json
from tests.support.comparison import assert_same_rows
from tests.support.folders import read_table
from tests.support.odd_rows import user

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    Decimal: "float",
    str: "string",
    list: "array",
    dict: "object",
}


def _read_records(data_dir, feed="users"):
    return plain_json.records(read_table(data_dir, "json_files"), feed)


def _validate_users(data_dir):
    return [
        (file_id, i, plain_json.validate_user(record))
        for file_id, i, record in _read_records(data_dir)
    ]


def test_records_are_extracted_in_order(spark, sample_dir):
    rows = queries.users_records(spark, sample_dir).collect()
    actual = {(file_id, i): plain_json.parse(text) for file_id, i, text in rows}
    assert actual == {
        (file_id, i): record for file_id, i, record in _read_records(sample_dir)
    }


def test_valid_users_match_reference(spark, data_dir):
    expected = [
        (file_id, i, *result.values)
        for file_id, i, result in _validate_users(data_dir)
        if not result.errors
    ]
    assert_same_rows(queries.users_validate(spark, data_dir), expected)


def test_user_validation_errors_match_reference(spark, data_dir):
    expected = [
        (file_id, i, *error)
        for file_id, i, result in _validate_users(data_dir)
        for error in result.errors
    ]
    assert_same_rows(queries.users_validation_errors(spark, data_dir), expected)


def test_json_profile_counts_value_types_per_field(spark, data_dir):
    objects = [
        record for *_, record in _read_records(data_dir) if isinstance(record, dict)
    ]
    type_counts = Counter(
        (key, JSON_TYPE_NAMES[type(record[key])])
        for record in objects
        for key in record
    )
    expected = [
        (key, json_type, count) for (key, json_type), count in type_counts.items()
    ]
    assert_same_rows(queries.users_json_profile(spark, data_dir), expected)


def test_monthly_sales_validation_matches_reference(spark, data_dir):
    expected = []
    for file_id, i, record in _read_records(data_dir, "monthly_sales"):
        sale = plain_json.validate_sale(record)
        values = [None] * 4
        if not sale.errors:
            category, month = (
                plain_json.text(record.get(key)) for key in ("category", "month")
            )
            values = [sale.values[0], category, sale.values[1], month]
        expected.append(
            (file_id, i, not sale.errors, ";".join(map(":".join, sale.errors)), *values)
        )
    assert_same_rows(queries.monthly_sales_validate(spark, data_dir), expected)


def test_monthly_trend_matches_reference(spark, data_dir):
    amounts = defaultdict(list)
    for *_, record in _read_records(data_dir, "monthly_sales"):
        if not (sale := plain_json.validate_sale(record)).errors:
            month = plain_json.text(record.get("month")) or ""
            is_valid_month = re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month)
            amounts[sale.values[0], month if is_valid_month else None].append(
                sale.values[1]
            )
    expected = []
    for (region, month), month_amounts in amounts.items():
        growth = running_total = None
        if month:
            prev_year, prev_month_index = divmod(
                12 * int(month[:4]) + int(month[5:]) - 2, 12
            )
            prev_amounts = amounts.get(
                (region, f"{prev_year:04d}-{prev_month_index + 1:02d}")
            )
            growth = prev_amounts and sum(month_amounts) / sum(prev_amounts)
            months_to_date = [m for r, m in amounts if r == region and m and m <= month]
            running_total = sum(sum(amounts[region, m]) for m in months_to_date)
        expected.append(
            (
                region,
                month,
                len(month_amounts),
                sum(month_amounts),
                growth,
                running_total,
            )
        )
    assert_same_rows(queries.monthly_sales_trend(spark, data_dir), expected)


def test_growth_spans_year_boundary_but_not_missing_months(table):
    months = [
        "2025-12",
        "2026-01",
        "2026-01",
        "2026-03",
        "2026-13",
        "2026-1",
        "2026-04\n",
        None,
    ]
    sales_df = table("sales_month string", zip(months)).selectExpr(
        "*", "'a' region", "2d amount"
    )
    assert_same_rows(
        compute_monthly_trend(sales_df).drop("region"),
        [
            ("2025-12", 1, 2.0, None, 2.0),
            ("2026-01", 2, 4.0, 2.0, 6.0),
            ("2026-03", 1, 2.0, None, 8.0),
            (None, 4, 8.0, None, None),
        ],
    )


def test_streaming_validation_reports_record_counts_per_file(spark, data_dir):
    records_by_file = plain_json.parse_records_by_file(
        read_table(data_dir, "json_files"), "users"
    )
    counts = Counter(
        (file_id, not result.errors) for file_id, _, result in _validate_users(data_dir)
    )
    expected = [
        (
            file_id,
            records is not None,
            len(records or []),
            counts[file_id, True],
            counts[file_id, False],
        )
        for file_id, records in records_by_file.items()
    ]
    assert_same_rows(users_validate_stream(spark, data_dir), expected)


def test_ingests_response_directory_end_to_end(spark, tmp_path):
    users = [user(id=user_id) for user_id in range(40)]
    users[6] = user(age=-5)
    users[12] = user(email="no address")
    users[20] = user(without="email")
    users[28] = user(profile={"country": "XA", "tier": "plus", "score": 150})
    (tmp_path / "good.json").write_text(json.dumps({"results": users}, indent=2))
    # Simulate a response that was truncated in transit.
    (tmp_path / "torn.json").write_text('{"results": [')

    outputs = run_ingestion(
        read_documents(spark, f"{tmp_path}/*.json"), USERS, f"{tmp_path}/out"
    )

    assert_same_rows(
        count_records_per_file(outputs).drop("file_id"),
        [(True, 40, 36, 4), (False, 0, 0, 0)],
    )
    assert {
        r.record_index: (json.loads(r.input), r.errors)
        for r in outputs.rejects.collect()
    } == {
        6: (users[6], [("age", "range")]),
        12: (users[12], [("email", "format")]),
        20: (users[20], [("email", "missing")]),
        28: (users[28], [("profile.score", "range")]),
    }
    assert outputs.files.where("NOT readable").first().body == '{"results": ['
