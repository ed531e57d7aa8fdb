"""Factories for the five candidate regressors used to predict customer spending."""

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)

from spendcast.ml.preprocessing import SCALED_VECTOR_COL
from spendcast.ml.samples import SEED
from spendcast.schemas import LABEL

# Model type names used in run logs, reports and saved models.
LINEAR_REGRESSION = "Linear_Regression"
DECISION_TREE = "Decision_Tree"
RANDOM_FOREST = "Random_Forest"
GRADIENT_BOOSTED_TREES = "GBT_Regressor"
GAUSSIAN_GLM = "GLR_Regressor"
MODEL_TYPES = (
    LINEAR_REGRESSION,
    DECISION_TREE,
    RANDOM_FOREST,
    GRADIENT_BOOSTED_TREES,
    GAUSSIAN_GLM,
)

MAX_DEPTH = 5

_COLUMN_PARAMS = {"featuresCol": SCALED_VECTOR_COL, "labelCol": LABEL}
_TREE_PARAMS = {**_COLUMN_PARAMS, "maxBins": 32, "seed": SEED}


def linear_regression() -> LinearRegression:
    """Create an unregularised least squares regressor with an intercept, solved in one pass."""
    return LinearRegression(**_COLUMN_PARAMS, solver="normal")


def decision_tree(max_depth: int = MAX_DEPTH) -> DecisionTreeRegressor:
    """Create a decision tree regressor that splits on variance reduction."""
    return DecisionTreeRegressor(**_TREE_PARAMS, maxDepth=max_depth)


def random_forest(trees: int = 10) -> RandomForestRegressor:
    """Create a random forest regressor with bootstrap sampling and random feature subsets."""
    return RandomForestRegressor(**_TREE_PARAMS, maxDepth=MAX_DEPTH, numTrees=trees)


def gradient_boosting(trees: int = 5) -> GBTRegressor:
    """Create a gradient-boosted trees regressor with squared loss."""
    return GBTRegressor(**_TREE_PARAMS, maxDepth=MAX_DEPTH, maxIter=trees, stepSize=0.1)


def generalized_linear() -> GeneralizedLinearRegression:
    """Create a Gaussian GLM with the identity link, i.e. least squares with standard errors."""
    return GeneralizedLinearRegression(
        **_COLUMN_PARAMS, family="gaussian", link="identity"
    )


def regressors(*model_types: str) -> dict[str, Estimator]:
    """Create new estimators for the given model types, defaulting to all five."""
    factories = {
        LINEAR_REGRESSION: linear_regression,
        DECISION_TREE: decision_tree,
        RANDOM_FOREST: random_forest,
        GRADIENT_BOOSTED_TREES: gradient_boosting,
        GAUSSIAN_GLM: generalized_linear,
    }
    return {name: factories[name]() for name in model_types or MODEL_TYPES}
