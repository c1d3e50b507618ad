"""Load raw academic records into tables with constraints enforced."""

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import fill_nulls
from tallyhouse.operators.constraints import (
    REJECTION_REASONS,
    TableConstraints,
    Tables,
    build_column_ddl,
    enforce_constraints,
)
from tallyhouse.operators.pivots import pivot_sum
from tallyhouse.plans.academic.schema import RULES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.files import write_partitioned
from tallyhouse.sources.inline import create_inline_table
from tallyhouse.sources.tables import SCHEMAS

REJECTS_TABLE = "rejected_rows"
_REJECTS_COLUMNS = "table_name string, reason string, detail string, record string"


def load_all(
    raw_tables: Tables, namespace: Namespace, run_time: datetime | None = None
) -> DataFrame:
    """Recreate the five tables from the valid rows, and return reconciled row counts.

    Foreign keys are checked against the loaded parent tables, so rejecting a student also rejects
    their enrollments. A missing creation time or enrollment date defaults to the run's time or
    date. Rejected rows are stored as JSON in ``rejected_rows``, with the rejection reason.
    """
    now = (run_time or datetime.now(timezone.utc)).astimezone(timezone.utc)
    defaults = {"created_at": F.lit(now), "enrolled_at": F.lit(now.date())}
    loaded_tables, rejected_dfs = {}, []

    def validate_and_load(rules: TableConstraints) -> None:
        """Write valid and rejected rows in one pass, and create a table on the valid partition."""
        schema = StructType.fromDDL(SCHEMAS[rules.name])
        validated_df = enforce_constraints(
            raw_tables[rules.name].to(schema), rules, loaded_tables
        )
        is_valid = F.isnull("reason")
        fill_values = {
            name: F.when(is_valid, value) for name, value in defaults.items()
        }
        table_dir = namespace.new_folder(rules.name)
        written_df = write_partitioned(
            fill_nulls(validated_df, fill_values).withColumn("passed", is_valid),
            table_dir,
            "passed",
        )
        column_ddl = build_column_ddl(SCHEMAS[rules.name], rules)
        namespace.recreate_table(rules.name, column_ddl, f"{table_dir}/passed=true")
        loaded_tables[rules.name] = namespace.table(rules.name)
        rejected_dfs.append(
            _format_rejects(written_df.where("NOT passed").drop("passed"), rules.name)
        )

    while ready_rules := [
        rules for rules in RULES if _is_ready_to_load(rules, loaded_tables)
    ]:
        run_concurrently(
            namespace.spark,
            [partial(validate_and_load, rules) for rules in ready_rules],
        )
    namespace.replace_table(
        REJECTS_TABLE, _REJECTS_COLUMNS, reduce(DataFrame.union, rejected_dfs)
    )
    return _reconcile_row_counts(raw_tables, namespace)


def _is_ready_to_load(rules: TableConstraints, loaded_tables: Tables) -> bool:
    parents = {key.parent for key in rules.foreign_keys if key.enforced}
    return rules.name not in loaded_tables and parents <= loaded_tables.keys()


def _format_rejects(rejected_df: DataFrame, table_name: str) -> DataFrame:
    return rejected_df.selectExpr(
        f"'{table_name}' AS table_name",
        "reason",
        "detail",
        "to_json(struct(* EXCEPT (reason, detail)), map('timeZone', 'UTC')) AS record",
    )


def _reconcile_row_counts(raw_tables: Tables, namespace: Namespace) -> DataFrame:
    """Count source, loaded and rejected rows from their own tables, and assert they reconcile."""
    source_dfs = [
        raw_tables[rules.name].selectExpr(f"'{rules.name}'", "'rows_read'")
        for rules in RULES
    ]
    loaded_dfs = [
        namespace.table(name).select(F.lit(name), F.lit("rows_loaded"))
        for name in namespace.table_names()
        if name != REJECTS_TABLE
    ]
    # Placeholder rows match no pivot value, but ensure empty tables still appear in the result.
    placeholder_rows = [(rules.name, None) for rules in RULES]
    placeholder_df = create_inline_table(
        namespace.spark, "table_name string, reason string", placeholder_rows
    )
    rejected_df = namespace.table(REJECTS_TABLE).select("table_name", "reason")
    combined_df = reduce(
        DataFrame.union, [placeholder_df, rejected_df, *loaded_dfs, *source_dfs]
    )
    pivot_cols = {
        name: name for name in ("rows_read", "rows_loaded", *REJECTION_REASONS)
    }
    counts = pivot_sum(combined_df, ["table_name"], "reason", pivot_cols, F.lit(1))
    counts_match = f"rows_read = rows_loaded + {' + '.join(REJECTION_REASONS)}"
    return counts.where(
        f"assert_true({counts_match}, 'Rows were lost from ' || table_name) IS NULL"
    )
