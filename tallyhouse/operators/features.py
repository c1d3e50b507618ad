"""Feature preparation as a Spark ML stage, so that it is fitted and saved with the model.

Spark's built-in stages would each rescan the data, impute with an approximate median, scale by the
sample standard deviation and treat null the same as an unseen category level.
"""

import json
import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.quantiles import Frequencies
from tallyhouse.operators.ranges import SortKey, nulls_last
from tallyhouse.session import run_concurrently
from tallyhouse.workspace import materialize

# Up to this many levels are inlined in the query plan. Larger sets are joined from a lookup table.
_MAX_INLINE_LEVELS = 256

# A column's median, mean and standard deviation, or None if it had no finite values.
ScalingStats = dict[str, float] | None


class FeaturePreparation(Estimator):
    """Fits imputation values, scaling statistics and category levels on training data."""

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str]):
        super().__init__()
        self.numeric = list(numeric)
        self.categorical = list(categorical)

    def _fit(self, dataset: DataFrame) -> "PreparedFeatures":
        (scaling_stats, row_count), levels = run_concurrently(
            dataset.sparkSession,
            [
                partial(_fit_scaling_stats, dataset, self.numeric),
                (
                    partial(_fit_category_levels, dataset, self.categorical)
                    if self.categorical
                    else list
                ),
            ],
        )
        model = PreparedFeatures()
        is_inline = isinstance(levels, list)
        model.level_table = None if is_inline else levels
        fitted_params = {
            "rows": row_count,
            "scales": scaling_stats,
            "categorical": self.categorical,
            "levels": levels if is_inline else None,
            "level_count": len(levels) if is_inline else levels.count(),
        }
        model.set(model.learned, json.dumps(fitted_params))
        return model


class PreparedFeatures(Model, MLReadable, MLWritable):
    """Transforms raw rows into model features without dropping any rows.

    Adds ``z_NAME`` for each numeric column: the value, imputed with the training median if null or
    non-finite, then standardized by the training mean and population standard deviation.
    ``indicators`` one-hot encodes every training level of each categorical column, regardless of
    cardinality. ``features`` assembles all of these into a sparse vector, with 0 for a numeric
    column that had no training values.
    """

    learned = Param(
        Params._dummy(), "learned", "scales and levels as JSON", TypeConverters.toString
    )
    level_table: DataFrame | None = None

    def training_rows(self) -> int:
        """Return the number of rows the model was fitted on."""
        return json.loads(self.getOrDefault(self.learned))["rows"]

    def write(self) -> DefaultParamsWriter:
        """Return a writer that also saves the lookup table of category levels."""
        return _Writer(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that also loads the lookup table of category levels."""
        return _Reader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted_params = json.loads(self.getOrDefault(self.learned))
        z_scores = {
            f"z_{name}": _standardize(name, stats)
            for name, stats in fitted_params["scales"].items()
        }
        prepared_df, index_columns = dataset.withColumns(z_scores), []
        for name in fitted_params["categorical"]:
            index_columns.append(index_column := f"_place_{name}")
            if self.level_table is None:
                inline_levels = F.from_json(
                    F.lit(json.dumps(fitted_params["levels"])), "array<string>"
                )
                prepared_df = prepared_df.withColumn(
                    index_column, F.array_position(inline_levels, _level(name))
                )
            else:
                keyed_df, origin_df = (
                    df.withColumn("_level", _level(name))
                    for df in (prepared_df, dataset)
                )
                lookup_df = self.level_table.toDF("_level", index_column)
                prepared_df = lookup(
                    keyed_df, lookup_df, "_level", origin=origin_df
                ).drop("_level")
        active_indices = F.filter(
            F.array(*index_columns).cast("array<int>"), lambda index: index > 0
        )
        feature_columns = {
            "indicators": _one_hot_encode(fitted_params["level_count"]),
            "features": _build_sparse_vector(
                list(z_scores), fitted_params["level_count"]
            ),
        }
        return (
            prepared_df.withColumn("_places", active_indices)
            .withColumns(feature_columns)
            .drop("_places", *index_columns)
        )


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.level_table is not None:
            self.instance.level_table.write.parquet(f"{path}/levels")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> PreparedFeatures:
        model = super().load(path)
        if json.loads(model.getOrDefault(model.learned))["levels"] is None:
            model.level_table = self.sparkSession.read.parquet(f"{path}/levels")
        return model


def _fit_scaling_stats(
    rows: DataFrame, columns: list[str]
) -> tuple[dict[str, ScalingStats], int]:
    """Return each column's scaling statistics and the row count."""
    if not columns:
        return {}, rows.count()
    numeric_df = rows.select(*(_to_finite_double(name).alias(name) for name in columns))
    counts = Frequencies.of(numeric_df.unpivot([], None, "name", "value"), ["name"])
    scaling_stats: dict[str, ScalingStats] = dict.fromkeys(columns)
    for summary in counts.describe({"median": 0.5}).collect():
        # Derive the post-imputation mean and variance by pooling the observed values with one
        # copy of the median per null.
        total = summary.size + summary.nulls
        null_fraction = summary.nulls / total
        median_offset = summary.median - summary.mean
        variance = (
            summary.squares / total
            + median_offset * median_offset * null_fraction * (1 - null_fraction)
        )
        scaling_stats[summary.name] = {
            "median": summary.median,
            "mean": summary.mean + median_offset * null_fraction,
            "deviation": math.sqrt(variance),
        }
    return scaling_stats, counts.counted // len(columns)


def _fit_category_levels(rows: DataFrame, columns: list[str]) -> list[str] | DataFrame:
    """Return all category levels, sorted by column and then by ascending value, nulls last.

    The result is a list for up to ``_MAX_INLINE_LEVELS`` levels, and otherwise a DataFrame with
    each level's 1-based index.
    """
    column_index = F.array_position(F.array(*map(F.grouping, columns)), 0).cast("int")
    levels_df = rows.groupingSets([[name] for name in columns], *columns).agg(
        column_index.alias("_column")
    )
    levels_df = levels_df.withColumn(
        "_level", F.element_at(F.array(*map(_level, columns)), levels_df["_column"])
    )
    sort_keys = [SortKey("_column"), *map(nulls_last, columns)]
    first_levels = (
        levels_df.orderBy(*(key.order() for key in sort_keys))
        .limit(_MAX_INLINE_LEVELS + 1)
        .collect()
    )
    if len(first_levels) <= _MAX_INLINE_LEVELS:
        return [row["_level"] for row in first_levels]
    return materialize(
        with_row_number(materialize(levels_df), sort_keys, "_place").select(
            "_level", "_place"
        )
    )


def _level(name: str) -> Column:
    """Encode a column's value as a string key, distinct from null and from other columns' keys."""
    return F.concat_ws("=", F.lit(json.dumps(name)), F.col(name).cast("string"))


def _to_finite_double(name: str) -> Column:
    return finite_or_null(F.col(name).cast("double"))


def _standardize(name: str, stats: ScalingStats) -> Column:
    if stats is None:
        return F.lit(None).cast("double")
    imputed = F.coalesce(_to_finite_double(name), F.lit(stats["median"]))
    return (imputed - stats["mean"]) / (stats["deviation"] or 1.0)


def _one_hot_encode(level_count: int) -> Column:
    indicator_sql = "(zero, index) -> int(array_contains(_places, index + 1))"
    return F.expr(f"transform(array_repeat(0, {level_count:d}), {indicator_sql})")


def _build_sparse_vector(z_score_columns: list[str], level_count: int) -> Column:
    """Build the sparse vector from its ``VectorUDT`` struct via JSON, to avoid a Python UDF."""
    numeric_values = F.array(*map(F.zeroifnull, z_score_columns)).cast("array<double>")
    indices_sql = (
        f"concat(array({', '.join(map(str, range(len(z_score_columns))))}),"
        f" transform(_places, place -> place + {len(z_score_columns) - 1}))"
    )
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(len(z_score_columns) + level_count).alias("size"),
        F.expr(indices_sql).alias("indices"),
        F.concat(numeric_values, F.expr("array_repeat(1d, size(_places))")).alias(
            "values"
        ),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
