"""Product popularity metrics from e-commerce clickstream data, computed with Spark."""
