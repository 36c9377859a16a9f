"""Data quality checks. Spark tables do not enforce constraints, so each check returns its violations as rows."""
