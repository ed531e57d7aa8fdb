"""Per-group label statistics for computing the squared error of any constant prediction."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, var_pop

from spendcast.schemas import LABEL


@dataclass(frozen=True)
class Moments:
    """Label count (``rows``), mean and sum of squared deviations from the mean (``spread``)."""

    rows: int = 0
    mean: float = 0.0
    spread: float = 0.0

    def squared_error(self, prediction: float) -> float:
        """Return the sum of squared errors of a constant prediction over these labels."""
        return self.spread + self.rows * (self.mean - prediction) ** 2

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.rows and other.rows):
            return self if self.rows else other
        total_rows = self.rows + other.rows
        mean = self.mean + (other.mean - self.mean) * other.rows / total_rows
        return Moments(
            total_rows, mean, self.squared_error(mean) + other.squared_error(mean)
        )


def compute_label_moments(customers: DataFrame, *keys: str) -> dict[tuple, Moments]:
    """Collect each group's label moments to the driver. Use only with low-cardinality keys."""
    group_stats = customers.groupBy(*keys).agg(
        count("*"), avg(LABEL), var_pop(LABEL) * count("*")
    )
    return {
        row[: len(keys)]: Moments(*row[len(keys) :])
        for row in sorted(group_stats.collect())
    }
