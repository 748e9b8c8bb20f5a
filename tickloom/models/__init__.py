"""Statistical models that are fitted to ticks and scored on Spark."""
