"""Map churn probabilities to predicted classes and risk bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_RISK = 0.5
MEDIUM_RISK = 0.2


def predicted_class(score: Column, threshold: float = HIGH_RISK) -> Column:
    """Return 1 if the score exceeds the threshold, else 0."""
    return (score > threshold).cast("long")


def risk_band(score: Column) -> Column:
    """Classify a score as "high", "medium" or "low" risk. Boundary values fall in the lower band."""
    return (
        F.when(score > HIGH_RISK, "high")
        .when(score > MEDIUM_RISK, "medium")
        .otherwise("low")
    )
