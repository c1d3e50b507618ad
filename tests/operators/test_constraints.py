"""Tests for cascading deletes and column defaults in cases the academic tables do not cover."""

from pyspark.sql import functions as F

from tallyhouse.operators.changes import update_where, with_defaults
from tallyhouse.operators.constraints import (
    ForeignKey,
    TableConstraints,
    delete_cascading,
    enforce_constraints,
)
from tests.support.comparison import assert_same_rows


def test_delete_cascades_through_multiple_levels(table):
    schema = [
        TableConstraints("schools", "id"),
        TableConstraints(
            "classes",
            "id",
            foreign_keys=[ForeignKey("up", "schools", "id", cascade=True)],
        ),
        TableConstraints(
            "pupils",
            "id",
            foreign_keys=[ForeignKey("up", "classes", "id", cascade=True)],
        ),
        TableConstraints(
            "notes", "id", foreign_keys=[ForeignKey("up", "pupils", "id")]
        ),
    ]
    df = table("id int, up int", [(1, 1), (2, 2), (3, None), (4, 9)])
    tables = {constraints.name: df for constraints in schema}
    remaining = delete_cascading(tables, schema, {"schools": F.col("up") == 1})
    assert list(remaining) == ["schools", "classes", "pupils"]
    for remaining_df in remaining.values():
        assert_same_rows(remaining_df, [(2, 2), (3, None), (4, 9)])


def test_table_without_constraints_accepts_all_rows(table):
    result_df = enforce_constraints(
        table("id int", [(1,), (None,)]), TableConstraints("free", "id"), {}
    )
    assert_same_rows(result_df, [(1, None, None), (None, None, None)])


def test_defaults_fill_missing_columns_but_not_nulls(table):
    filled_df = with_defaults(table("a int", [(None,)]), {"a": F.lit(1), "b": F.lit(2)})
    assert_same_rows(filled_df, [(None, 2)])


def test_update_expressions_read_original_values(table):
    df = table("a int, b int", [(1, 2), (5, 6), (None, 7)])
    swapped_df = update_where(df, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")})
    assert_same_rows(swapped_df, [(2, 1), (5, 6), (None, 7)])
