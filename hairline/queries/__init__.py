"""Predefined queries over a folder of the service's tables. Each is a function of (spark, folder).

The source tables are never modified. A query that runs a job does so in a new workspace under the shared
checkpoint folder, and returns the job's output.

Where a result can be expressed in SQL, the constant after the function is a straightforward reference
implementation in DuckDB's dialect. The tests check that the two produce the same result.
"""
