"""Tests for custom fields and validation rules. The feed tests cover the built-in types."""

from pyspark.sql import functions as F

from tallyhouse.operators import validation
from tallyhouse.operators.validation import INTEGER, OBJECT, TEXT, Field, Rule


def test_custom_rules_check_normalized_value_and_report_first_failure(table):
    rules = [
        Rule("length", lambda v: F.length(v) == 2),
        Rule("reserved", lambda v: ~v.like("X%")),
    ]
    fields = [
        Field("place", OBJECT),
        Field("place.address", OBJECT),
        Field("place.address.code", TEXT, rules, normalize=F.upper, column="country"),
        Field("floor", INTEGER, required=False),
    ]
    bodies = [
        '{"place": {"address": {"code": "de"}}, "floor": "2"}',
        '{"place": {"address": {"code": "xa"}}, "floor": "attic"}',
        '{"place": {"address": {"code": "xyz"}}}',
        '{"place": {}}',
        "{}",
    ]
    validated_df = validation.validate_bodies(table("body string", zip(bodies)), fields)
    assert validated_df.select("country", "floor", "errors").collect() == [
        ("DE", 2, []),
        ("XA", None, [("place.address.code", "reserved")]),
        ("XYZ", None, [("place.address.code", "length")]),
        (None, None, [("place.address", "missing")]),
        (None, None, [("place", "missing")]),
    ]
