"""Ready-made jobs over the project's tables. Each takes ``(spark, folder)`` and returns a DataFrame."""
