"""Tests for valid JSON that Spark's built-in parser would reject or round. All data is synthetic."""

import json
import random

import pytest

from tallyhouse.functions.json_text import JsonSpan
from tallyhouse.plans.feeds import intake, queries
from tallyhouse.plans.feeds.definitions import USERS
from tallyhouse.plans.products.queries import product_etl
from tallyhouse.streaming.queries import users_validate_stream
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.folders import write_tables
from tests.support.odd_rows import user

DOCUMENTS_SCHEMA = "file_id long, body string"


def _make_user_json(extra_fields: str) -> str:
    """Serialize a valid user and append extra fields, which override any with the same key."""
    return f"{json.dumps(user())[:-1]}, {extra_fields}}}"


def _make_response_json(*records: str) -> str:
    return f'{{"results": [{" ,".join(records)}]}}'


def _validate_and_split(table, bodies):
    return intake.split_validation_results(
        intake.validate_documents(table(DOCUMENTS_SCHEMA, enumerate(bodies)), USERS),
        USERS,
    )


def test_json_span_accepts_same_inputs_as_strict_parser():
    tokens = [
        *'[[]]{}{},,:: 0-.e1"',
        '"a"',
        '"a":',
        "true",
        "null",
        r'"\u00e9\n"',
        r'"\x"',
        '"\t"',
    ]
    rng, valid_count = random.Random(1), 0
    for _ in range(60_000):
        text = "".join(rng.choices(tokens, k=rng.randint(0, 7)))
        try:
            expected = json.loads(text)
        except ValueError:
            assert JsonSpan.parse(text) is None, text
        else:
            assert json.loads(JsonSpan.parse(text).text) == expected
            valid_count += 1
    assert valid_count > 1000


def test_oversized_and_deeply_nested_records_are_not_dropped(spark, tmp_path):
    extra_fields = [
        f'"extra": "{"x" * 20_000_001}"',
        f'"extra": {"[" * 5000}{"]" * 5000}',
        f'"extra": {"1" * 1001}',
        f'"{"k" * 50_001}": null',
    ]
    bodies = [
        _make_response_json(_make_user_json(field), _make_user_json('"id": 2'))
        for field in extra_fields
    ]
    malformed_bodies = [bodies[1].replace("[]", "[,]"), bodies[2] + "]"]
    product_template = (
        '{"id": 9007199254740993e0, "name": "Lamp", "category": "a", "price": 1, %s}'
    )
    responses = [{"status": 200, "latency_ms": 1}]
    data_dir = write_tables(
        tmp_path,
        json_files=[
            (n, "users", body) for n, body in enumerate(bodies + malformed_bodies)
        ],
        product_source=[
            (n, responses, product_template % field)
            for n, field in enumerate(extra_fields)
        ],
    )
    assert queries.users_validate(spark, data_dir).count() == 8
    assert_same_rows(
        queries.users_json_profile(spark, data_dir).where("field = 'extra'"),
        [("extra", json_type, 1) for json_type in ("string", "array", "integer")],
    )
    assert_same_rows(
        users_validate_stream(spark, data_dir),
        [
            *((n, True, 2, 2, 0) for n in range(4)),
            (4, False, 0, 0, 0),
            (5, False, 0, 0, 0),
        ],
    )
    assert_same_rows(
        product_etl(spark, data_dir).select("id"), [(9007199254740993,)] * 4
    )


def test_numbers_preserve_full_precision(table):
    fields = [
        '"id": 9007199254740993e0',
        '"id": 9.223372036854775807e18',
        '"id": 2.82879384806159e17',
        '"id": 12e1',
        '"id": 9223372036854775808',
        '"age": 1.00000000000000000001e0',
        '"age": 1e-400',
        '"is_active": 1.00000000000000000001e0',
    ]
    result = _validate_and_split(
        table, [_make_response_json(_make_user_json(field)) for field in fields]
    )
    expected_ids = [9007199254740993, 2**63 - 1, 282879384806159000, 120]
    assert_same_rows(result.valid.select("file_id", "id"), enumerate(expected_ids))


def test_rejected_records_preserve_raw_json(table):
    ordinary = [
        '{"z":31.0 ,\n "a": [{"b": "]},\\""}], "z": 1.50}',
        '"\\u00e9"',
        "-0.0",
        "null",
        "[]",
    ]
    unusual = [f'{{"z":31.0,"age":1e400,"id":{"1234567" * 6}}}', *ordinary]
    bodies = [
        f' {{"results": [1], "a": {_make_response_json("2")}, {_make_response_json(*ordinary)[1:-1]}, "b": "results"}}',
        _make_response_json(*unusual),
        _make_response_json(*ordinary).replace("results", r"\u0072esults"),
    ]
    expected = [
        (file_id, *indexed_record)
        for file_id, records in enumerate([ordinary, unusual, ordinary])
        for indexed_record in enumerate(records)
    ]
    assert_same_rows(
        _validate_and_split(table, bodies).rejects.drop("errors"), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.users_validate,
        queries.users_rejects,
        queries.users_json_profile,
        queries.monthly_sales_validate,
        product_etl,
    ],
)
def test_fallback_parser_matches_native_parser(spark, odd_dir, monkeypatch, query):
    expected = collect_rows(query(spark, odd_dir))
    monkeypatch.setattr("tallyhouse.operators.json_records._ORDINARY_BYTES", 0)
    assert_same_rows(query(spark, odd_dir), expected)
