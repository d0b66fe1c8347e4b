"""Named queries over a directory of the project's tables. Each takes ``(spark, data_dir)``.

Queries apply the library's operators and jobs to the stored tables and return a DataFrame. Any output
is written to a scratch directory and read back, so the source tables are never modified.
"""
