"""Reports and jobs: each builds one result DataFrame from the raw tables.

Functions named ``*_from_tables`` take a session and a folder of raw Parquet
tables and return the report; the others take DataFrames and parameters and
can be composed freely, in batch or (where noted) in streaming.
"""
