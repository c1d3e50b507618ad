"""Relational integrity constraints for DataFrames.

A table's constraints are declared once. They can then be audited, which lists every violation,
or enforced, which tags each invalid row with a rejection reason.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_group_aggregates, lookup
from tallyhouse.workspace import materialize

BAD_VALUES = "bad_values"
BAD_REFERENCES = "bad_references"
DUPLICATES = "duplicates"
REJECTION_REASONS = (BAD_VALUES, BAD_REFERENCES, DUPLICATES)

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the unique ``parent_key`` of ``parent``.

    Attributes:
        cascade: If true, deleting a parent row deletes the rows that reference it.
        enforced: If false, the key is audited but not checked on load.
    """

    column: str
    parent: str
    parent_key: str
    cascade: bool = False
    enforced: bool = True


@dataclass(frozen=True)
class TableConstraints:
    """The constraints of one table.

    Attributes:
        name: The table name.
        row_id: The column that identifies a row in violation reports.
        required: Columns that must not be null.
        max_lengths: Maps a column to its maximum length in characters.
        checks: Maps a column to a SQL condition that must not be false. As in SQL, null passes.
        unique: Unique keys, each a tuple of columns. Keys containing a null are never duplicates.
        foreign_keys: References to other tables or to this one.
        keep_lowest: Among duplicates, one row with the lowest value in this column is kept, nulls
            last. If unset, the lowest ``row_id`` is kept, which must then be unique and non-null.
    """

    name: str
    row_id: str
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: Sequence[tuple[str, ...]] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    keep_lowest: str | None = None


def build_column_ddl(schema: str, constraints: TableConstraints) -> str:
    """Build a DDL schema with varchar length limits, the only constraint Spark enforces itself."""
    varchar_types = {
        name: f"varchar({limit})" for name, limit in constraints.max_lengths.items()
    }
    return ", ".join(
        f"{column.name} {varchar_types.get(column.name, column.dataType.simpleString())}"
        for column in StructType.fromDDL(schema)
    )


def find_value_violations(
    tables: Tables, schema: Sequence[TableConstraints]
) -> DataFrame:
    """List every 'not_null', 'length' and 'check' violation per row, in one scan per table."""
    return _union_all(
        tables[constraints.name].select(
            F.lit(constraints.name).alias("table_name"),
            F.col(constraints.row_id).alias("row_id"),
            F.inline(_violated_value_constraints(constraints)),
        )
        for constraints in schema
    )


def find_unique_violations(
    tables: Tables, schema: Sequence[TableConstraints]
) -> DataFrame:
    """List the duplicate values of each unique key, with their row count as ``copies``."""
    return _union_all(
        tables[constraints.name]
        .dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.expr("count(*) AS copies"))
        .where("copies > 1")
        .select(
            F.lit(constraints.name).alias("table_name"),
            F.lit(",".join(key)).alias("key_name"),
            F.concat_ws(",", *key).alias("key_value"),
            "copies",
        )
        for constraints in schema
        for key in constraints.unique
    )


def find_foreign_key_violations(
    tables: Tables, schema: Sequence[TableConstraints]
) -> DataFrame:
    """List orphaned rows for each foreign key, with the unmatched value as ``missing_id``."""

    def find_orphans(constraints: TableConstraints, key: ForeignKey) -> DataFrame:
        non_null_df = tables[constraints.name].dropna(subset=[key.column])
        references_df = non_null_df.select(
            F.lit(constraints.name), constraints.row_id, F.lit(key.column), key.column
        ).toDF("table_name", "row_id", "column_name", "missing_id")
        return lookup(
            references_df,
            _select_parent_keys(tables, key).toDF("missing_id"),
            "missing_id",
            "left_anti",
        )

    return _union_all(
        find_orphans(constraints, key)
        for constraints in schema
        for key in constraints.foreign_keys
    )


def enforce_constraints(
    df: DataFrame, constraints: TableConstraints, parents: Tables
) -> DataFrame:
    """Add a rejection ``reason`` and ``detail`` to each row. Both are null for valid rows.

    The reason is the first check that the row fails: value constraints, then foreign keys against
    ``parents``, then uniqueness among the rows that passed both. The detail names the columns.
    """
    violations = F.transform(
        _violated_value_constraints(constraints),
        lambda violation: F.concat_ws(
            ":", violation["column_name"], violation["violation"]
        ),
    )
    checked_df = _mark_rejected(
        df.selectExpr("*", "string(NULL) AS reason", "string(NULL) AS detail"),
        BAD_VALUES,
        F.nullif(F.array_join(violations, ";"), F.lit("")),
    )
    for key in constraints.foreign_keys:
        if key.enforced:
            parent_keys = _select_parent_keys(parents, key).withColumn(
                "_known", F.lit(True)
            )
            orphan_detail = F.when(
                F.isnotnull(key.column) & F.isnull("_known"), key.column
            )
            checked_df = _mark_rejected(
                lookup(checked_df, parent_keys, key.column),
                BAD_REFERENCES,
                orphan_detail,
            ).drop("_known")
    return _mark_duplicates(checked_df, constraints).select(
        *df.columns, "reason", "detail"
    )


def delete_cascading(
    tables: Tables, schema: Sequence[TableConstraints], conditions: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Delete the rows that match their table's condition and cascade the delete to child tables.

    ``schema`` must list parents before children. Returns the remaining rows of every affected
    table. A row is not deleted because its condition is null or because its parent is missing.
    """
    cascade_parents = {
        key.parent
        for constraints in schema
        for key in constraints.foreign_keys
        if key.cascade
    }
    remaining_tables, deleted_tables = {}, {}
    for constraints in schema:
        cascade_keys = [
            key
            for key in constraints.foreign_keys
            if key.cascade and key.parent in deleted_tables
        ]
        if constraints.name not in conditions and not cascade_keys:
            continue
        should_delete = conditions.get(constraints.name, F.lit(False)).eqNullSafe(True)
        df = tables[constraints.name]
        remaining_df = df.where(~should_delete)
        deleted_df = df.where(should_delete)
        for key in cascade_keys:
            deleted_parent_keys = _select_parent_keys(deleted_tables, key)
            if constraints.name in cascade_parents:
                deleted_df = deleted_df.union(
                    lookup(remaining_df, deleted_parent_keys, key.column, "left_semi")
                )
            remaining_df = lookup(
                remaining_df, deleted_parent_keys, key.column, "left_anti"
            )
        remaining_tables[constraints.name], deleted_tables[constraints.name] = (
            remaining_df,
            deleted_df,
        )
    return remaining_tables


def _mark_duplicates(checked_df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Reject all but the first of the valid rows that share a unique key.

    The first row per key is found with an aggregation rather than a window, so this scales to
    heavily skewed keys.
    """
    rank = F.col(constraints.row_id)
    if constraints.keep_lowest:
        tiebreaker = F.monotonically_increasing_id().alias("serial")
        rank = F.struct(
            F.isnull(constraints.keep_lowest).alias("missing"),
            constraints.keep_lowest,
            tiebreaker,
        )
    # Materialize to avoid recomputing the earlier checks for each key, and to pin the
    # nondeterministic ids that break ties between equal rows.
    marked_df = ranked_df = materialize(checked_df.withColumn("_rank", rank))
    for key in constraints.unique:
        duplicate_keys = (
            ranked_df.where("reason IS NULL")
            .dropna(subset=list(key))
            .groupBy(*key)
            .agg(F.expr("if(count(*) > 1, min(_rank), NULL) AS _first"))
            .where("_first IS NOT NULL")
        )
        duplicate_detail = F.when(F.expr("_rank > _first"), ",".join(key))
        marked_df = _mark_rejected(
            join_group_aggregates(marked_df, duplicate_keys, key),
            DUPLICATES,
            duplicate_detail,
        ).drop("_first")
    return marked_df


def _mark_rejected(df: DataFrame, reason: str, detail: Column) -> DataFrame:
    """Set ``reason`` and ``detail`` where ``detail`` is not null, keeping any earlier rejection."""
    return df.withColumns(
        {
            "reason": F.coalesce("reason", F.when(detail.isNotNull(), reason)),
            "detail": F.coalesce("detail", detail),
        }
    )


def _violated_value_constraints(constraints: TableConstraints) -> Column:
    checks = [
        *((column, "not_null", f"{column} IS NULL") for column in constraints.required),
        *(
            (column, "length", f"length({column}) > {n}")
            for column, n in constraints.max_lengths.items()
        ),
        *(
            (column, "check", f"NOT ({sql})")
            for column, sql in constraints.checks.items()
        ),
    ]
    violations_sql = ", ".join(
        f"if({failure_condition}, struct('{column}', '{violation}'), NULL)"
        for column, violation, failure_condition in checks
    )
    violation_schema = "struct<column_name: string, violation: string>"
    return F.expr(
        f"array_compact(cast(array({violations_sql}) AS array<{violation_schema}>))"
    )


def _select_parent_keys(tables: Tables, key: ForeignKey) -> DataFrame:
    return tables[key.parent].select(key.parent_key).toDF(key.column)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
