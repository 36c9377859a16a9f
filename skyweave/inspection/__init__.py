"""Simple drill-down queries for inspecting the rows behind a report and the raw values they came from.

Each query takes a SparkSession and a data directory.
"""
