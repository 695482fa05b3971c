"""Batch jobs. Each takes a SparkSession and the input table folder, and returns a DataFrame.

Jobs that write data also take an output folder, which defaults to a new scratch folder in the
cluster's shared storage.
"""
