"""DuckDB SQL that defines the expected results of the training data preparation queries."""

from itertools import combinations

from spendcast.plans.shared_sql import IS_TEST
from spendcast.schemas import FEATURE_COLUMNS, LABEL

NUMERIC_COLUMNS = (*FEATURE_COLUMNS, LABEL)
HAS_FEATURES = " AND ".join(
    f"isfinite(CAST({name} AS DOUBLE))" for name in FEATURE_COLUMNS
)
VALID_CUSTOMERS = (
    f"SELECT * FROM training_customers WHERE {HAS_FEATURES} AND isfinite({LABEL})"
)

COLUMN_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count({name}) - count(x) AS nonfinite_count, count(x) AS usable_count,
        count(*) FILTER (x = 0) AS zero_count, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value, stddev_samp(x) AS stddev_value
    FROM (
        SELECT {name}, CASE WHEN isfinite(CAST({name} AS DOUBLE)) THEN CAST({name} AS DOUBLE) END x
        FROM training_customers
    )
    """ for name in NUMERIC_COLUMNS)

CORRELATIONS = f"WITH usable AS ({VALID_CUSTOMERS}) " + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM usable
    """ for a, b in combinations(NUMERIC_COLUMNS, 2))

FEATURE_VECTORS = f"""
SELECT user_id, CAST([{", ".join(FEATURE_COLUMNS)}] AS DOUBLE[]) AS raw_features, {LABEL}
FROM training_customers WHERE {HAS_FEATURES}
"""

TEST_FLAGS = f"SELECT user_id, {IS_TEST} AS is_test FROM training_customers"

SCALED_COLUMNS = ", ".join(f"""
    coalesce(({name} - avg({name}) FILTER (NOT is_test) OVER ())
        / nullif(stddev_samp({name}) FILTER (NOT is_test) OVER (), 0), 0) AS {name}
    """ for name in FEATURE_COLUMNS)
STANDARDIZED_FEATURES = f"""
SELECT user_id, is_test, {SCALED_COLUMNS}
FROM (SELECT *, {IS_TEST} AS is_test FROM ({VALID_CUSTOMERS}))
"""
