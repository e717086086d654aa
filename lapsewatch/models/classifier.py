"""Churn classifier that fits, saves and applies the feature stages and gradient-boosted trees as a single model."""

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import evaluate_once
from lapsewatch.functions.profiles import category_level
from lapsewatch.functions.risk import predicted_class
from lapsewatch.models.features import (
    FeatureDeriver,
    FeatureDeriverModel,
    FeatureEncoder,
    FeatureEncoderModel,
    select_features,
    collect_category_levels,
)
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.storage import checkpoint, exists, read_text, write_text
from lapsewatch.sources.tables import (
    require_columns,
    create_small_dataframe,
    table_path,
    write_table,
)


class BoostedTrees(GBTClassifier):
    """A ``GBTClassifier`` that raises ``maxBins`` as needed to cover the highest-cardinality categorical feature."""

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        nominal_attrs = (
            dataset.schema[self.getFeaturesCol()]
            .metadata["ml_attr"]["attrs"]
            .get("nominal", [])
        )
        max_bins = max(
            [self.getMaxBins(), *(attr["num_vals"] for attr in nominal_attrs)]
        )
        return GBTClassifier._fit(self.copy({self.maxBins: max_bins}), dataset)


def get_excluded_columns(settings: ModelSettings) -> tuple[str, ...]:
    """Return the columns excluded from the feature set."""
    return ("msno", "fold", settings.label, *settings.unused_columns)


def build_churn_pipeline(settings: ModelSettings) -> Pipeline:
    """Build an unfitted Spark ML pipeline for master-table rows labelled 0 or 1."""
    classifier = BoostedTrees(
        labelCol=settings.label,
        maxIter=settings.n_estimators,
        stepSize=settings.learning_rate,
        maxDepth=settings.tree_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=settings.min_split_gain,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        seed=settings.random_state,
    )
    return Pipeline(
        stages=[
            FeatureDeriver(),
            FeatureEncoder(get_excluded_columns(settings)),
            classifier,
        ]
    )


@dataclass(frozen=True)
class ChurnModel:
    """The three fitted pipeline stages and the input schema they were trained on."""

    deriver: FeatureDeriverModel
    encoder: FeatureEncoderModel
    trees: GBTClassificationModel
    inputs: dict[str, str]

    @classmethod
    def fit(
        cls, df: DataFrame, settings: ModelSettings, profiles: DataFrame | None = None
    ) -> "ChurnModel":
        """Fit the median age, category levels and trees using only ``df``.

        If precomputed ``profiles`` of its input columns are given, only tree training needs to scan ``df``.
        """
        inputs = df.drop(*get_excluded_columns(settings))
        profiles = inputs if profiles is None else profiles
        deriver = FeatureDeriver().fit(profiles)
        derived = deriver.transform(df)
        feature_names = select_features(derived.columns, get_excluded_columns(settings))
        encoder = FeatureEncoderModel(
            feature_names,
            collect_category_levels(
                deriver.transform(profiles).drop(*get_excluded_columns(settings))
            ),
        )
        # Checkpoint because boosting scans its input repeatedly and serialises the lineage with thousands of tasks.
        vectors = checkpoint(
            encoder.transform(derived).select("features", settings.label)
        )
        return cls(
            deriver,
            encoder,
            build_churn_pipeline(settings).getStages()[-1].fit(vectors),
            dict(inputs.dtypes),
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved model exists at ``path``."""
        return exists(spark, f"{path}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a saved model."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(
                f"There is no finished model in {path}. Run the train step first."
            )
        state = json.loads(read_text(spark, f"{path}/model.json"))
        return cls(
            FeatureDeriverModel(state["median_age"]),
            FeatureEncoderModel(state["features"], state["levels"]),
            GBTClassificationModel.load(f"{path}/trees"),
            state["inputs"],
        )

    def save(self, path: str, df: DataFrame) -> None:
        """Save the trees, the first row of ``df`` as an input example, then the remaining state in ``model.json``."""
        self.trees.write().overwrite().save(f"{path}/trees")
        input_example = (
            df.orderBy(F.asc_nulls_last("msno"), *self.inputs)
            .limit(1)
            .select(*self.inputs)
        )
        write_table(input_example, table_path(path, "input_example"))
        state = {
            "inputs": self.inputs,
            "median_age": self.deriver.median_age,
            "features": self.encoder.feature_names,
            "levels": self.encoder.levels,
        }
        write_text(df.sparkSession, f"{path}/model.json", json.dumps(state, indent=2))

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the training schema, then add the derived features and the feature vector."""
        require_columns(df, self.inputs, "The rows do not fit the model")
        return self.encoder.transform(self.deriver.transform(df))

    def score(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` unchanged, with the churn probability ``score`` and the ``prediction``."""
        scored = self.trees.transform(
            self.vectorize(df.withColumn("_kept", F.struct(*passthrough_cols)))
        )
        scores = scored.select(
            "_kept.*",
            evaluate_once(vector_to_array(F.col("probability"))[1]).alias("score"),
        )
        return scores.withColumn("prediction", predicted_class(F.col("score")))

    def unseen_levels(self) -> Column:
        """Count the categorical features in each derived row whose level was not seen in training."""
        unseen_flags = (
            ~category_level(name).isin(levels)
            for name, levels in self.encoder.levels.items()
        )
        return sum((flag.cast("int") for flag in unseen_flags), F.lit(0))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance (its share of total split gain) and rank."""
        importances = zip(
            self.encoder.feature_names, self.trees.featureImportances.toArray().tolist()
        )
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
        rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def loss_by_tree(self, df: DataFrame) -> list[float]:
        """Return the mean log loss on labelled data after each boosting iteration."""
        # Spark reports the deviance, which is twice the log loss.
        return [
            deviance / 2
            for deviance in self.trees.evaluateEachIteration(self.vectorize(df))
        ]


def read_tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved model's tree nodes. Internal nodes have ``leftChild >= 0`` and split on ``feature``."""
    nodes = spark.read.parquet(f"{model_path}/trees/data")
    return nodes.selectExpr(
        "treeID AS tree", "nodeData.*", "nodeData.split.featureIndex AS feature"
    )
