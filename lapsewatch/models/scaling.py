"""Feature standardisation for scale-sensitive models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and sample standard deviation. Constant columns have a standard deviation of exactly 0."""

    rows: int
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, input_cols: Sequence[str]) -> "Scaling":
        """Compute the row count, means and standard deviations in a single pass."""
        stat_exprs = [
            F.array(
                F.avg(name),
                F.when(F.min(name) < F.max(name), F.stddev_samp(name)).otherwise(0.0),
            )
            for name in input_cols
        ]
        row_count, *stats = df.agg(F.count("*"), *stat_exprs).first()
        means, stddevs = zip(*stats)
        return cls(
            row_count, dict(zip(input_cols, means)), dict(zip(input_cols, stddevs))
        )

    def standardised(self, name: str) -> Column:
        """Return a column's z-score, or 0 if the column is constant."""
        stddev = self.deviations[name]
        return (F.col(name) - self.means[name]) / stddev if stddev else F.lit(0.0)

    def vector(self, input_cols: Sequence[str]) -> Column:
        """Assemble the standardised columns into a Spark ML vector."""
        return array_to_vector(F.array(*map(self.standardised, input_cols)))
