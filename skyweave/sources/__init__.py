"""Sources and sinks: Parquet data directories, CSV files and catalog tables."""
