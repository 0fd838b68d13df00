"""Predefined queries: each takes `(spark, data_dir)` and returns a DataFrame.

Queries read the input tables in `data_dir` and never modify them. Those that run a job create a
scratch warehouse in the session's shared folder, and return the job's output from it.

Each module has a matching `<module>_sql.py` with reference implementations in DuckDB SQL, written
for clarity rather than speed. The tests compare query results against these references.
"""
