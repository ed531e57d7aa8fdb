"""Customer spending forecasts from raw e-commerce events, built on Apache Spark."""
