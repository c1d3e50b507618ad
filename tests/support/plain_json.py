"""Pure-Python reference implementation of the validation rules, for checking Spark results."""

import json
import math
import re
from datetime import date
from decimal import Decimal

UNPARSEABLE = object()

_BOOLEAN_VALUES = {
    **dict.fromkeys(("true", "t", "yes", "y", "on", "1"), True),
    **dict.fromkeys(("false", "f", "no", "n", "off", "0"), False),
}


def parse(body):
    """Parse strict JSON, reading floats as Decimal. Return UNPARSEABLE for invalid input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return UNPARSEABLE


def parse_records_by_file(json_files, feed):
    """Map each file ID in a feed to its list of records, or to None if the file is malformed."""
    records_by_file = {}
    for row in json_files:
        if row["feed"] == feed:
            document = parse(row["body"])
            if feed == "users":
                document = (
                    document.get("results") if isinstance(document, dict) else None
                )
            records_by_file[row["file_id"]] = (
                document if isinstance(document, list) else None
            )
    return records_by_file


def records(json_files, feed):
    """Return a (file_id, index, record) tuple for every record in a feed."""
    return [
        (file_id, index, record)
        for file_id, file_records in parse_records_by_file(json_files, feed).items()
        for index, record in enumerate(file_records or [])
    ]


def text(value):
    return value if isinstance(value, str) else None


def _to_decimal(value):
    if isinstance(value, str) and re.fullmatch(
        r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", value
    ):
        return Decimal(value) if value.isascii() else None
    return Decimal(value) if isinstance(value, (int, Decimal)) else None


def number(value):
    parsed = _to_decimal(value)
    return (
        float(parsed) if parsed is not None and math.isfinite(float(parsed)) else None
    )


def integer(value):
    parsed = _to_decimal(value)
    is_int64 = (
        parsed is not None and -(2**63) <= parsed < 2**63 and parsed == int(parsed)
    )
    return int(parsed) if is_int64 else None


def boolean(value):
    if isinstance(value, str):
        return _BOOLEAN_VALUES.get(value.lower())
    return {0: False, 1: True}.get(_to_decimal(value))


def iso_date(value):
    try:
        parsed = date.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat() == value else None


class RecordValidator:
    """Collects the typed values and validation errors for one record."""

    def __init__(self, record):
        self.values = []
        self.errors = [] if isinstance(record, dict) else [("record", "type")]

    def take(self, parent, path, convert, error_code=None, predicate=None):
        if not isinstance(parent, dict):
            return None
        key = path.rpartition(".")[2]
        value = convert(parent[key]) if key in parent else None
        if value is None:
            self.errors.append((path, "type" if key in parent else "missing"))
        elif predicate and not predicate(value):
            self.errors.append((path, error_code))
        self.values.append(value)
        return value


def validate_user(record):
    validator = RecordValidator(record)
    if validator.errors:
        return validator
    validator.take(record, "id", integer)
    validator.take(record, "username", text)
    validator.take(
        record,
        "email",
        text,
        "format",
        lambda v: "@" in v and "." in v.rpartition("@")[2],
    )
    validator.take(record, "age", integer, "range", lambda v: v >= 0)
    validator.take(record, "is_active", boolean)
    validator.take(record, "signup_date", iso_date)
    profile = validator.take(
        record, "profile", lambda v: v if isinstance(v, dict) else None
    )
    validator.values.pop()
    validator.take(profile, "profile.country", text)
    validator.take(profile, "profile.tier", text)
    validator.take(profile, "profile.score", number, "range", lambda v: 0 <= v <= 100)
    tags = validator.take(
        {"tags": [], **record}, "tags", lambda v: v if isinstance(v, list) else None
    )
    validator.errors += [
        (f"tags.{i}", "type") for i, tag in enumerate(tags or []) if text(tag) is None
    ]
    return validator


def validate_sale(record):
    validator = RecordValidator(record)
    validator.take(record, "region", text, "blank", bool)
    validator.take(record, "amount", number, "range", lambda v: v > 0)
    return validator


def validate_product(record):
    validator = RecordValidator(record)
    validator.take(record, "id", integer)
    validator.take(record, "name", text)
    validator.take(
        record, "category", lambda v: text(v) and v.strip().lower(), "blank", bool
    )
    validator.take(record, "price", number, "range", lambda v: v > 0)
    return validator
