"""Declarative validation of JSON records.

A record's fields are declared once, with their types and rules. They compile to column
expressions, so validation is a shuffle-free map over the records from :mod:`json_records`.

Each invalid field is reported with the first error code that applies: 'missing' for an absent key,
'type' for null or a value that cannot be parsed as the field's type, then the codes of its rules.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.numbers import parse_integer, parse_number
from tallyhouse.functions.text import quote_text
from tallyhouse.operators.json_records import with_parsed_record
from tallyhouse.operators.rows import with_columns_no_pushdown

ColumnFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class JsonType:
    """A conversion from a JSON value to a typed value, which yields null for invalid input.

    Attributes:
        extract: Extracts the value from a variant.
        extract_member: Extracts the value from a record that has ``members`` instead.
        convert: An optional conversion, applied separately so that the variant is read only once.
        has_items: Whether the value is a list whose null elements are each reported by index. A
            missing list is treated as empty, whereas a null list is an error.
    """

    extract: ColumnFunction
    extract_member: ColumnFunction
    convert: ColumnFunction | None = None
    has_items: bool = False


def _extract_text_list(value: Column) -> Column:
    return F.transform(json_values.array_elements(value), json_values.string_text)


def _extract_member_string(member: Column) -> Column:
    return F.when(member["kind"] == "string", member["text"])


def _extract_member_number(member: Column) -> Column:
    boolean_digit = F.when(member["text"] == "true", "1").otherwise("0")
    return F.when(member["kind"] == "boolean", boolean_digit).otherwise(member["text"])


def _extract_member_boolean(member: Column) -> Column:
    integer_text = parse_integer(member["text"]).cast("string")
    return F.when(member["kind"].isin("integer", "float"), integer_text).otherwise(
        member["text"]
    )


TEXT = JsonType(json_values.string_text, _extract_member_string)
NUMBER = JsonType(json_values.number_text, _extract_member_number, parse_number)
INTEGER = JsonType(json_values.number_text, _extract_member_number, parse_integer)
BOOLEAN = JsonType(
    json_values.boolean_text, _extract_member_boolean, json_values.parse_boolean
)
DATE = JsonType(json_values.string_text, _extract_member_string, parse_iso_date)
OBJECT = JsonType(
    lambda value: F.when(json_values.is_object(value), True),
    lambda member: F.when(member["kind"] == "object", True),
)
TEXT_LIST = JsonType(_extract_text_list, lambda member: member["items"], has_items=True)


@dataclass(frozen=True)
class Rule:
    """A predicate on a typed value, and the error code to report when it is false."""

    code: str
    holds: ColumnFunction


def in_range(low: float, high: float = math.inf) -> Rule:
    """Require a number between ``low`` and ``high``, inclusive."""
    return Rule("range", lambda value: value.between(low, high))


def above(low: float) -> Rule:
    """Require a number strictly greater than ``low``."""
    return Rule("range", lambda value: value > low)


NOT_BLANK = Rule("blank", lambda text: text != "")
EMAIL = Rule("format", lambda text: text.rlike(r"@[^@.]*+\.[^@]*+\z"))


@dataclass(frozen=True)
class Field:
    """The schema and validation rules for one field of a record.

    Attributes:
        path: The field's key, or a dotted path under an ``OBJECT`` field that is also declared.
        type: The expected type. An ``OBJECT`` produces no column; if it is invalid, errors in its
            nested fields are not reported.
        rules: Validation rules, evaluated in order.
        normalize: A transformation applied to the typed value before the rules are evaluated.
        required: If false, a missing or wrongly typed value becomes null without an error.
        column: The output column name, by default the last segment of the path.
    """

    path: str
    type: JsonType
    rules: Sequence[Rule] = ()
    normalize: ColumnFunction | None = None
    required: bool = True
    column: str | None = None

    @property
    def name(self) -> str:
        """The output column name."""
        return self.column or self.path.rpartition(".")[2]


def get_value_columns(fields: Sequence[Field]) -> list[str]:
    """Return the names of the typed columns that :func:`validate` adds for these fields."""
    return [field.name for field in fields if field.type is not OBJECT]


def validate_bodies(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate each ``body`` as one record; see :func:`validate`. The input is scanned twice."""
    return validate(
        with_parsed_record(documents, [field.path for field in fields]), fields
    ).drop("record")


def validate(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate the ``record`` column of a batch or streaming DataFrame. Extra keys are ignored.

    Adds a typed column per field and ``errors``, an array of ``field`` and ``code`` structs that
    is empty for a valid record. A non-object record gets the single error ('record', 'type').
    """
    temp_cols = {field.path: f"_value{i}" for i, field in enumerate(fields)}
    raw_cols = {}
    for path, temp_col in temp_cols.items():
        raw_cols[f"{temp_col}_json"] = F.try_variant_get(
            "record.parsed", f"$.{path}", "variant"
        )
        raw_cols[f"{temp_col}_member"] = F.col("record.members")[path]
    typed_df = records.withColumns(raw_cols).withColumns(
        {
            temp_cols[field.path]: _extract_value(field.type, temp_cols[field.path])
            for field in fields
        }
    )
    for transforms in (
        {f.path: f.type.convert for f in fields},
        {f.path: f.normalize for f in fields},
    ):
        typed_df = typed_df.withColumns(
            {
                temp_cols[path]: func(F.col(temp_cols[path]))
                for path, func in transforms.items()
                if func
            }
        )

    errors = F.when(
        json_values.is_object(F.col("record.parsed")) | F.isnotnull("record.members"),
        F.concat(*(_build_field_errors(field, temp_cols) for field in fields)),
    ).otherwise(_build_error_array("record", "'type'"))
    output_cols = {
        f.name: F.col(temp_cols[f.path]) for f in fields if f.type is not OBJECT
    }
    validated_df = with_columns_no_pushdown(
        typed_df.withColumns(output_cols), {"errors": errors}
    )
    return validated_df.drop(*raw_cols, *temp_cols.values())


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of :func:`validate`."""
    return validated_df.where("size(errors) = 0")


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows from the output of :func:`validate`."""
    return validated_df.where("size(errors) > 0")


def _extract_value(json_type: JsonType, temp_col: str) -> Column:
    variant_value = json_type.extract(F.col(f"{temp_col}_json"))
    value = F.when(F.isnotnull(f"{temp_col}_json"), variant_value)
    if json_type.has_items:
        value = value.when(F.isnull(f"{temp_col}_member"), F.array())
    return value.otherwise(json_type.extract_member(F.col(f"{temp_col}_member")))


def _build_field_errors(field: Field, temp_cols: dict[str, str]) -> Column:
    """Build a field's error array: empty, its first error, or one error per invalid list item."""
    temp_col = temp_cols[field.path]
    no_errors = F.expr("array()")
    is_missing = f"{temp_col}_json IS NULL AND {temp_col}_member IS NULL"
    missing_or_type_error = _build_error_array(
        field.path, f"if({is_missing}, 'missing', 'type')"
    )
    parent_col = temp_cols.get(field.path.rpartition(".")[0])
    errors = F.when(
        F.expr(f"{parent_col} IS NULL" if parent_col else "false"), no_errors
    ).when(
        F.expr(f"{temp_col} IS NULL"),
        missing_or_type_error if field.required else no_errors,
    )
    if field.type.has_items:
        item_error_sql = (
            f"struct({quote_text(field.path)} || '.' || i AS field, 'type' AS code)"
        )
        item_errors_sql = f"transform({temp_col}, (item, i) -> if(item IS NULL, {item_error_sql}, NULL))"
        errors = errors.when(
            F.expr(f"exists({temp_col}, item -> item IS NULL)"),
            F.expr(f"array_compact({item_errors_sql})"),
        )
    for rule in field.rules:
        errors = errors.when(
            ~rule.holds(F.col(temp_col)),
            _build_error_array(field.path, quote_text(rule.code)),
        )
    return errors.otherwise(no_errors)


def _build_error_array(path: str, code_sql: str) -> Column:
    return F.expr(f"array(struct({quote_text(path)} AS field, {code_sql} AS code))")
