"""Regression metrics as aggregates, so that one pass can evaluate any number of models or runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, sqrt, try_divide, var_pop, when

from spendcast.schemas import LABEL

METRICS = ("rmse", "mae", "r2")


def residual(label_col: str = LABEL, prediction_col: str = "prediction") -> Column:
    """Return actual minus predicted, which is positive when the model underpredicts."""
    return col(label_col) - col(prediction_col)


def mae(label_col: str = LABEL, prediction_col: str = "prediction") -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(residual(label_col, prediction_col)))


def rmse(label_col: str = LABEL, prediction_col: str = "prediction") -> Column:
    """Return the root mean squared error, floored at the MAE to guard against rounding error."""
    return greatest(
        sqrt(_mean_squared_error(label_col, prediction_col)),
        mae(label_col, prediction_col),
    )


def r2(label_col: str = LABEL, prediction_col: str = "prediction") -> Column:
    """Share of the label's variance that the predictions explain; null for a constant label."""
    unexplained_ratio = try_divide(
        _mean_squared_error(label_col, prediction_col), var_pop(label_col)
    )
    # Merging partial aggregates can give a constant column nonzero variance; min and max are exact.
    return when(F.max(label_col) > F.min(label_col), 1 - unexplained_ratio)


def _mean_squared_error(label_col: str, prediction_col: str) -> Column:
    error = residual(label_col, prediction_col)
    return avg(error * error)
