"""DuckDB SQL that defines the expected results of the evaluation queries."""

VALID_SCORES = """
SELECT *, target_revenue - prediction AS residual
FROM holdout_scores WHERE isfinite(target_revenue) AND isfinite(prediction)
"""

RUN_METRICS = f"""
SELECT run_id, count(*) AS scored_rows, sqrt(avg(residual * residual)) AS rmse,
    avg(abs(residual)) AS mae,
    CASE WHEN min(target_revenue) < max(target_revenue)
        THEN 1 - avg(residual * residual) / var_pop(target_revenue) END AS r2
FROM ({VALID_SCORES}) GROUP BY run_id
"""

FOREST_RESIDUALS = f"""
SELECT run_id, user_id, make_timestamp(epoch_us(started_at)) AS started_at, target_revenue,
    prediction, residual
FROM ({VALID_SCORES}) JOIN model_runs USING (run_id) WHERE model_type = 'Random_Forest'
"""

PREDICTION_GRID = f"""
WITH lined AS (
    SELECT *, min(target_revenue) OVER run AS line_low, max(target_revenue) OVER run AS line_high
    FROM ({VALID_SCORES}) WINDOW run AS (PARTITION BY run_id)
), placed AS (
    SELECT *, floor(20 * (target_revenue - line_low) / nullif(line_high - line_low, 0)) AS x,
        floor(20 * (prediction - line_low) / nullif(line_high - line_low, 0)) AS y
    FROM lined
)
SELECT run_id, CAST(least(greatest(x, 0), 19) AS INTEGER) AS actual_bin,
    CAST(least(greatest(y, 0), 19) AS INTEGER) AS predicted_bin, count(*) AS point_count,
    line_low, line_high
FROM placed GROUP BY ALL
"""

RESIDUAL_HISTOGRAM = f"""
WITH scores AS ({VALID_SCORES}), ranges AS (
    SELECT run_id, min(residual) AS low, max(residual) AS high FROM scores GROUP BY run_id
), counts AS (
    SELECT run_id, count(*) AS n,
        least(coalesce(floor(20 * (residual - low) / nullif(high - low, 0)), 0), 19) AS bin_no
    FROM scores JOIN ranges USING (run_id) GROUP BY ALL
), bins AS (
    SELECT *, CAST(unnest(range(CASE WHEN high > low THEN 20 ELSE 1 END)) AS INTEGER) AS bin_no
    FROM ranges
)
SELECT run_id, bins.bin_no, low + bins.bin_no * (high - low) / 20 AS bin_low,
    low + (bins.bin_no + 1) * (high - low) / 20 AS bin_high, coalesce(n, 0) AS residual_count
FROM bins LEFT JOIN counts USING (run_id, bin_no)
"""

RESIDUAL_DENSITY = f"""
WITH scores AS ({VALID_SCORES}), shapes AS (
    SELECT run_id, min(residual) AS low, max(residual) AS high,
        stddev_samp(residual) * pow(count(*), -0.2) AS bandwidth,
        CAST(unnest(range(100)) AS INTEGER) AS point_no
    FROM scores GROUP BY run_id HAVING low < high
), points AS (
    SELECT *, if(point_no = 99, high, low + point_no * (high - low) / 99) AS residual_at FROM shapes
), curves AS (
    SELECT run_id, point_no, residual_at, bandwidth,
        avg(exp(-0.5 * pow((residual_at - residual) / bandwidth, 2)))
            / (bandwidth * sqrt(2 * pi())) AS density
    FROM points JOIN scores USING (run_id) GROUP BY run_id, point_no, residual_at, bandwidth
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curves
"""

PREDICTION_DECILES = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS n,
        row_number() OVER (PARTITION BY run_id ORDER BY prediction DESC, user_id) AS k
    FROM ({VALID_SCORES})
)
SELECT run_id, CAST(10 * (k - 1) // n + 1 AS INTEGER) AS decile, count(*) AS customer_count,
    avg(prediction) AS mean_prediction, avg(target_revenue) AS mean_actual
FROM ranked GROUP BY ALL
"""

MODEL_COMPARISON = f"""
SELECT model_type, rmse, mae, r2, rmse * 35.5 AS real_rmse, mae * 35.5 AS real_mae
FROM ({RUN_METRICS}) JOIN model_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY started_at DESC, run_id DESC) = 1
"""

COMPARISON_CHART = f"""
SELECT model_type, unnest(['RMSE', 'MAE', 'R2']) AS metric, unnest([rmse, mae, r2]) AS metric_value
FROM ({MODEL_COMPARISON})
"""

REPORTED_MODELS = f"SELECT model_type FROM ({MODEL_COMPARISON})"

RUN_LOG = f"""
SELECT run_id, unnest(['rmse', 'mae', 'r2']) AS metric, model_type,
    make_timestamp(epoch_us(started_at)) AS started_at, unnest([rmse, mae, r2]) AS metric_value
FROM ({RUN_METRICS}) JOIN model_runs USING (run_id)
"""
