"""Train, apply, explain and validate the spending regression models with Spark ML."""
