"""Sales reports.

Each report has two functions: a transformation that takes raw or typed DataFrames, and an entry
point that takes a SparkSession and a raw data directory and selects the published report's inputs.
"""
