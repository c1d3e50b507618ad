"""Record schemas and validation rules for each feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from tallyhouse.operators.validation import (
    BOOLEAN,
    DATE,
    EMAIL,
    INTEGER,
    NOT_BLANK,
    NUMBER,
    OBJECT,
    TEXT,
    TEXT_LIST,
    Field,
    above,
    in_range,
)


@dataclass(frozen=True)
class Feed:
    """A JSON feed definition: the JSON path to its records array and the record schema."""

    name: str
    records_path: str
    fields: Sequence[Field]


USERS = Feed(
    "users",
    "$.results",
    (
        Field("id", INTEGER),
        Field("username", TEXT),
        Field("email", TEXT, [EMAIL]),
        Field("age", INTEGER, [in_range(0)]),
        Field("is_active", BOOLEAN),
        Field("signup_date", DATE),
        Field("profile", OBJECT),
        Field("profile.country", TEXT),
        Field("profile.tier", TEXT),
        Field("profile.score", NUMBER, [in_range(0, 100)]),
        Field("tags", TEXT_LIST),
    ),
)

MONTHLY_SALES = Feed(
    "monthly_sales",
    "$",
    (
        Field("region", TEXT, [NOT_BLANK]),
        Field("category", TEXT, required=False),
        Field("amount", NUMBER, [above(0)]),
        Field("month", TEXT, required=False, column="sales_month"),
    ),
)
