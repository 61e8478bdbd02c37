"""starlens: Spark-native analytics over an ad-conversion star schema, retail orders and text.

Every job is a plain function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scans and
picks join strategies. File-to-file jobs, text layouts and streaming jobs sit in
their own modules.
"""

__version__ = "0.1.0"
