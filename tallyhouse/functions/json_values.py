"""JSON helpers built on Spark's variant type, which distinguishes missing keys from nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boolean strings accepted in feeds, in lowercase.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, integer, float, string, array or object."""
    type_by_prefix = F.expr(
        "map('VOI', 'null', 'BOO', 'boolean', 'BIG', 'integer', 'DEC', 'float', 'DOU', 'float',"
        " 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
    )
    return F.try_element_at(
        type_by_prefix, F.substring(F.schema_of_variant(value), 1, 3)
    )


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object, without inspecting its fields."""
    return value.try_cast("struct<`_`: variant>").isNotNull()


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def string_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_text(value: Column) -> Column:
    """Cast a variant to a string for numeric parsing. Booleans map to 1 and 0."""
    as_digit = value.try_cast("int").cast("string")
    boolean_case = F.when(F.schema_of_variant(value) == "BOOLEAN", as_digit)
    return boolean_case.otherwise(value.try_cast("string"))


def boolean_text(value: Column) -> Column:
    """Cast a variant to a string for :func:`parse_boolean`, normalizing numeric forms of 1 and 0."""
    number = value.try_cast("double")
    as_digit = F.when(number == 1, "1").when(number == 0, "0")
    double_case = F.when(F.schema_of_variant(value) == "DOUBLE", as_digit)
    return double_case.otherwise(value.try_cast("string"))


def parse_boolean(text: Column) -> Column:
    """Parse a boolean string case-insensitively, returning null if it is not recognized."""
    lowercased = F.lower(text)
    return F.when(lowercased.isin(*TRUE_STRINGS), True).when(
        lowercased.isin(*FALSE_STRINGS), False
    )
