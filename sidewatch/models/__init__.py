"""Statistical models. Spark does all work that scales with data volume; NumPy only processes fixed-size aggregates."""
