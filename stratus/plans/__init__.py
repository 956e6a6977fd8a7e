"""Runnable jobs.  Each takes a session and a folder of tables and returns a DataFrame.

Reference SQL beside a job states, in DuckDB's dialect over the same tables,
what the job returns; the test suite compares the two.
"""
