"""Business reports over the landing zone. Each is a function taking ``(spark, landing_dir)``."""
