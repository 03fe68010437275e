"""Cleaning jobs and reports, each a function of a SparkSession and a folder of tables."""
