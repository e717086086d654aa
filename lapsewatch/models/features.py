"""Pipeline stages that transform master-table rows into model input.

All fitted state is stored in Spark ML params, so it is saved with the model, refitted for each fold and unaffected
by the data being scored.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import finite
from lapsewatch.functions.profiles import (
    DEFAULT_AGE,
    MAX_AGE,
    MIN_AGE,
    age_group,
    category_level,
    impute_age,
)
from lapsewatch.functions.ratios import RATIO_FEATURES, build_ratio_features
from lapsewatch.operators.medians import median_in_range

CATEGORICAL = ("city", "gender", "registered_via", "age_group", "payment_method_id")

# Spark's trees do not support missing values. This sentinel is below every valid value, so one split isolates it.
MISSING_NUMBER = -1.0

# Trees keep one histogram bin per level at each node, so higher-cardinality columns are rejected as identifiers.
MAX_LEVELS = 10_000

ROW_COUNT_COLUMN = "_copies"


def count_profiles(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows by ``keys``, age and categorical columns. These counts are sufficient to fit the feature stages."""
    profile_cols = [
        name
        for name, data_type in df.dtypes
        if name in ("bd", *CATEGORICAL) or data_type == "string"
    ]
    return df.groupBy(*keys, *profile_cols).agg(F.count("*").alias(ROW_COUNT_COLUMN))


def select_features(columns: Sequence[str], excluded: Collection[str]) -> list[str]:
    """Return the columns that are neither excluded nor derived from an excluded column."""
    source_cols = {
        "age_group": ["bd"],
        **{name: inputs for name, (_, *inputs) in RATIO_FEATURES.items()},
    }
    return [
        name
        for name in columns
        if set(excluded).isdisjoint([name, *source_cols.get(name, [])])
    ]


def collect_category_levels(features: DataFrame) -> dict[str, list[str]]:
    """Collect each string column's distinct levels in code point order. Raise if a column exceeds ``MAX_LEVELS``."""
    levels = {name: [] for name, data_type in features.dtypes if data_type == "string"}
    if not levels:
        return levels
    # Collecting one row more than the combined limit is enough to show that some column exceeds MAX_LEVELS.
    values = features.select(
        *(category_level(name).alias(name) for name in levels)
    ).unpivot([], None, "name", "level")
    for name, level in (
        values.distinct().orderBy("level").take(len(levels) * MAX_LEVELS + 1)
    ):
        levels[name].append(level)
    if high_cardinality_cols := [
        name for name in levels if len(levels[name]) > MAX_LEVELS
    ]:
        raise ValueError(
            f"The features {high_cardinality_cols} have more than {MAX_LEVELS} levels. Group them or leave them unused."
        )
    return levels


class FeatureDeriver(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Computes the exact median of valid ages, from raw rows or the output of :func:`count_profiles`."""

    def _fit(self, dataset: DataFrame) -> "FeatureDeriverModel":
        weight_col = ROW_COUNT_COLUMN if ROW_COUNT_COLUMN in dataset.columns else None
        median = (
            median_in_range(dataset, "bd", MIN_AGE, MAX_AGE, weight_col)
            if "bd" in dataset.columns
            else None
        )
        return FeatureDeriverModel(DEFAULT_AGE if median is None else median)


class FeatureDeriverModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes age, cleans categories and adds the derived features whose input columns are present."""

    medianAge = Param(
        Params._dummy(),
        "medianAge",
        "replaces unbelievable ages",
        TypeConverters.toFloat,
    )

    def __init__(self, median_age: float = DEFAULT_AGE):
        super().__init__()
        self._set(medianAge=median_age)

    @property
    def median_age(self) -> float:
        """The value imputed for missing or out-of-range ages."""
        return self.getOrDefault(self.medianAge)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {
            name: category_level(name)
            for name in CATEGORICAL
            if name in dataset.columns
        }
        if "bd" in dataset.columns:
            age = impute_age(F.col("bd"), self.median_age)
            columns.update(bd=age, age_group=age_group(age))
        return dataset.withColumns(columns | build_ratio_features(dataset.columns))


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Selects all columns except ``excluded`` as features and collects the levels of the string columns."""

    excluded = Param(
        Params._dummy(),
        "excluded",
        "columns that are not features",
        TypeConverters.toListString,
    )

    def __init__(self, excluded: tuple[str, ...] = ()):
        super().__init__()
        self._set(excluded=excluded)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        feature_names = select_features(
            dataset.columns, self.getOrDefault(self.excluded)
        )
        return FeatureEncoderModel(
            feature_names, collect_category_levels(dataset.select(feature_names))
        )


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles the ``features`` vector, marking categorical features as nominal in its metadata."""

    featureNames = Param(
        Params._dummy(),
        "featureNames",
        "features in vector order",
        TypeConverters.toListString,
    )
    categoryLevels = Param(
        Params._dummy(),
        "categoryLevels",
        "each categorical feature's levels in code order",
    )

    def __init__(
        self,
        feature_names: list[str] | None = None,
        levels: dict[str, list[str]] | None = None,
    ):
        super().__init__()
        self._set(featureNames=feature_names or [], categoryLevels=levels or {})

    @property
    def feature_names(self) -> list[str]:
        """The feature names in vector order."""
        return self.getOrDefault(self.featureNames)

    @property
    def levels(self) -> dict[str, list[str]]:
        """Each categorical feature's levels in index order. Unseen levels are encoded as one past the last index."""
        return self.getOrDefault(self.categoryLevels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dtypes = dict(dataset.dtypes)
        values, attributes = [], defaultdict(list)
        for index, name in enumerate(self.feature_names):
            if name in self.levels:
                levels = self.levels[name]
                position = F.array_position(
                    F.lit(levels).cast("array<string>"), category_level(name)
                )
                values.append(F.pmod(position - 1, F.lit(len(levels) + 1)))
                # The index for unseen levels needs no bin: each split routes it to the branch with more levels.
                attributes["nominal"].append(
                    {"idx": index, "name": name, "num_vals": len(levels)}
                )
            else:
                values.append(
                    F.coalesce(
                        finite(name) if dtypes[name] == "double" else name,
                        F.lit(MISSING_NUMBER),
                    )
                )
                attributes["numeric"].append({"idx": index, "name": name})
        vector = array_to_vector(F.array(*values).cast("array<double>"))
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(values)}}
        return dataset.select("*", vector.alias("features", metadata=metadata))
