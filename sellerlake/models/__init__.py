"""Forecasting, scoring and clustering models trained on the landing zone. Each takes ``(spark, landing_dir)``."""
