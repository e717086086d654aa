"""A small logistic regression model, used as an interpretable baseline for the boosted trees."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.scaling import Scaling
from lapsewatch.operators.master import LABEL
from lapsewatch.sources.tables import create_small_dataframe

# L2 regularisation strength: loss = mean log loss + RIDGE_PENALTY * sum of squared weights.
RIDGE_PENALTY = 0.005

INTERCEPT = "(intercept)"


def select_baseline_inputs(features: DataFrame) -> DataFrame:
    """Select the id, the label and the eight baseline inputs from a DataFrame with derived features."""
    return features.select(
        "msno",
        LABEL,
        "bd",
        "days_since_last_transaction",
        "avg_plan_days",
        "cancel_rate",
        "promo_ratio",
        "completion_rate",
        F.greatest("secs_trend_ratio", F.lit(0.0)).alias("secs_trend_ratio"),
        F.log1p("active_days_second_half").alias("log_recent_days"),
    )


@dataclass(frozen=True)
class LogisticBaseline:
    """Logistic regression on standardised inputs. The intercept is infinite for single-class training data."""

    scaling: Scaling
    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, df: DataFrame) -> "LogisticBaseline":
        """Fit to convergence on the output of :func:`select_baseline_inputs`. Labels must be 0 or 1."""
        input_cols = df.drop("msno", LABEL).columns
        scaling = Scaling.fit(df, [*input_cols, LABEL])
        if not scaling.deviations[LABEL]:
            return cls(
                scaling,
                dict.fromkeys(input_cols, 0.0),
                float("inf" if scaling.means[LABEL] else "-inf"),
            )
        # Spark's L2 penalty is regParam / 2 times the sum of squared weights.
        estimator = LogisticRegression(
            labelCol=LABEL, regParam=2 * RIDGE_PENALTY, standardization=False
        )
        model = estimator.fit(
            df.select(LABEL, scaling.vector(input_cols).alias("features"))
        )
        initial_fit = cls(
            scaling,
            dict(zip(input_cols, model.coefficients.toArray().tolist())),
            model.intercept,
        )
        return initial_fit._newton_step(df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the churn probability as ``score``."""
        terms = (
            weight * self.scaling.standardised(name)
            for name, weight in self.weights.items()
        )
        return df.withColumn(
            "score", 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the weights and scaling statistics, with one row per input and one for the intercept."""
        means = self.scaling.means
        stddevs = self.scaling.deviations
        rows = [
            (name, weight, means[name], stddevs[name])
            for name, weight in self.weights.items()
        ]
        rows.append((INTERCEPT, self.intercept, None, None))
        return create_small_dataframe(
            spark, rows, "input string, weight double, mean double, deviation double"
        )

    def _newton_step(self, df: DataFrame) -> "LogisticBaseline":
        """Apply an exact Newton step in one pass, doubling the five- or six-digit precision of Spark's optimiser."""
        terms = F.array(*map(self.scaling.standardised, self.weights), F.lit(1.0))
        coefs = np.array([*self.weights.values(), self.intercept])
        score, term = F.col("score"), F.col("term")
        hessian_row = (
            F.avg(score * (1 - score) * term * F.get("terms", index))
            for index in range(len(coefs))
        )
        derivatives = (
            self.score(df)
            .select(LABEL, "score", terms.alias("terms"))
            .select("*", F.posexplode("terms").alias("number", "term"))
            .groupBy("number")
            .agg(F.avg((score - F.col(LABEL)) * term), F.array(*hessian_row))
        )
        _, gradient, hessian = map(np.array, zip(*sorted(derivatives.collect())))
        ridge = np.diag([2 * RIDGE_PENALTY] * len(self.weights) + [0])
        *weights, intercept = (
            coefs - np.linalg.solve(hessian + ridge, gradient + ridge @ coefs)
        ).tolist()
        return LogisticBaseline(
            self.scaling, dict(zip(self.weights, weights)), intercept
        )
