"""End-to-end jobs, one module per subject.

Each job is a function from DataFrames to a DataFrame, plus a ``run_*`` function that reads the
job's input tables from a folder of Parquet tables and returns the lazy result. Where SQL can
state a job's answer independently, the module carries it as a DuckDB query constant that
tests compare against.
"""
