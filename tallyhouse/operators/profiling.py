"""Data profiling and summary statistics for use before cleaning or modelling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.numbers import finite_or_null, parse_number
from tallyhouse.functions.text import quote_name
from tallyhouse.operators.cleaning import IQR_FACTOR
from tallyhouse.operators.joins import join_group_aggregates
from tallyhouse.operators.quantiles import QUARTILES, Frequencies
from tallyhouse.sources.inline import create_inline_table

DISTRIBUTION_COLUMNS = (
    "mean_value",
    "std_dev",
    "min_value",
    "q1",
    "q2",
    "q3",
    "max_value",
)

# Values within this distance of a box plot fence count as inside, to allow for rounding error.
FENCE_TOLERANCE = 1e-9

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def shape(rows: DataFrame) -> DataFrame:
    """Return ``position``, ``column_name``, ``data_type`` and ``row_count`` for each column."""
    names, types = zip(*rows.dtypes)
    columns = F.arrays_zip(
        F.lit(list(names)).alias("name"), F.lit(list(types)).alias("type")
    )
    exploded = rows.selectExpr("count(*) AS row_count").select(
        "*", F.posexplode(columns)
    )
    return exploded.selectExpr(
        "pos + 1 AS position",
        "col.name AS column_name",
        "col.type AS data_type",
        "row_count",
    )


def profile_typed(rows: DataFrame) -> DataFrame:
    """Profile a typed table, setting each column's ``column_kind`` to 'number' or 'text'.

    Nulls count as missing, as do NaN and infinite values in numeric columns.
    """
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]

    def build_cell(name: str, value: Column) -> Column:
        if name not in numeric_cols:
            return _build_cell_struct(value.isNull())
        number = finite_or_null(value.cast("double"))
        return _build_cell_struct(number.isNull(), number)

    column_kind = F.when(F.col("column_name").isin(numeric_cols), "number").otherwise(
        "text"
    )
    return _profile_cells(rows, build_cell).select(
        "column_name",
        column_kind.alias("column_kind"),
        "row_count",
        "missing",
        *DISTRIBUTION_COLUMNS,
    )


def profile_text(rows: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Profile a table of raw strings, counting null and empty values as missing.

    Non-missing values in ``numeric_cols`` are counted as ``numbers`` if they parse and as
    ``unreadable`` otherwise.
    """

    def build_cell(name: str, text: Column) -> Column:
        return _build_cell_struct(
            _is_null_or_empty(text),
            parse_number(text) if name in numeric_cols else None,
        )

    is_numeric = F.col("column_name").isin(list(numeric_cols))
    return _profile_cells(rows, build_cell).select(
        "column_name",
        "row_count",
        "missing",
        F.when(is_numeric, F.col("numbers")).alias("numbers"),
        F.when(is_numeric, F.expr("row_count - missing - numbers")).alias("unreadable"),
        *DISTRIBUTION_COLUMNS,
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each column and infer its type from its values cast to strings.

    ``inferred_type`` is the first type matching all non-null, non-empty values: 'empty' if there
    are none, 'integer' for plain digits that fit a bigint, 'float' for any finite decimal numbers,
    and otherwise 'text'. Distribution statistics cover the values counted in ``numbers`` regardless
    of the inferred type, so they are still reported when a few values are non-numeric.
    """

    def build_cell(_: str, value: Column) -> Column:
        text = value.cast("string")
        is_integer = text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
        return _build_cell_struct(
            _is_null_or_empty(text), parse_number(text), is_integer
        )

    position = F.array_position(F.lit(rows.columns), F.col("column_name")).cast("int")
    inferred_type = """CASE row_count - missing
        WHEN 0 THEN 'empty' WHEN integers THEN 'integer' WHEN numbers THEN 'float' ELSE 'text'
    END"""
    return _profile_cells(rows, build_cell).select(
        "column_name",
        position.alias("column_no"),
        F.expr(inferred_type).alias("inferred_type"),
        "row_count",
        "missing",
        "numbers",
        *DISTRIBUTION_COLUMNS,
    )


def compute_box_plot_statistics(
    rows: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Compute box plot statistics over each group's finite values.

    Returns ``size``, the quartiles, the minimum and maximum values within the Tukey fences
    (``whisker_low``, ``whisker_high``) and the number of ``outliers`` outside them.
    """
    frequencies = Frequencies.of(
        rows.where(finite_or_null(F.col(value)).isNotNull()), by, value
    )
    fence_offset = f"({IQR_FACTOR}d * (q3 - q1) + {FENCE_TOLERANCE}d)"
    return (
        join_group_aggregates(frequencies.table, frequencies.quantiles(QUARTILES), by)
        .withColumn(
            "inside",
            F.expr(f"value BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"),
        )
        .groupBy(*by, *QUARTILES)
        .agg(
            F.expr("sum(frequency) AS size"),
            F.expr("min(value) FILTER (WHERE inside) AS whisker_low"),
            F.expr("max(value) FILTER (WHERE inside) AS whisker_high"),
            F.expr("sum(if(inside, 0, frequency)) AS outliers"),
        )
        .select(*by, "size", *QUARTILES, "whisker_low", "whisker_high", "outliers")
    )


def _is_null_or_empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def _build_cell_struct(
    is_missing: Column, number: Column | None = None, is_integer: Column | bool = False
) -> Column:
    return F.struct(
        is_missing.alias("missing"),
        F.lit(is_integer).alias("is_integer"),
        F.lit(number).cast("double").alias("value"),
    )


def _profile_cells(
    rows: DataFrame, build_cell: Callable[[str, Column], Column]
) -> DataFrame:
    """Profile all columns in one scan by unpivoting the table and counting value frequencies."""
    cell_structs = rows.select(
        *(build_cell(name, rows[quote_name(name)]).alias(name) for name in rows.columns)
    )
    cells = cell_structs.unpivot([], None, "column_name", "cell").select(
        "column_name", "cell.*"
    )
    group_cols = ["column_name", "missing", "is_integer"]
    frequencies = Frequencies.of(cells, group_cols).regrouped(["column_name"])

    all_columns = create_inline_table(
        rows.sparkSession, "column_name string", zip(rows.columns)
    )
    counts = (
        frequencies.table.select(*group_cols, "frequency")
        .union(all_columns.selectExpr("column_name", "false", "false", "0L"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(frequency) AS row_count"),
            F.expr("sum(if(missing, frequency, 0)) AS missing"),
            F.expr("sum(if(is_integer, frequency, 0)) AS integers"),
        )
    )
    distributions = frequencies.describe(QUARTILES).selectExpr(
        "column_name",
        "size AS numbers",
        "mean AS mean_value",
        "if(size > 1, sqrt(squares / (size - 1)), NULL) AS std_dev",
        "lowest AS min_value",
        "highest AS max_value",
        *QUARTILES,
    )
    return counts.join(distributions, "column_name", "left").fillna({"numbers": 0})
