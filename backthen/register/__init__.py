"""The jobs of a student register, built from the library.

Every job takes a session and the folder of the register's Parquet tables, and returns a DataFrame.
A job that stores tables keeps them in its `store`, and resumes from what it finds there. Without
one it uses a new place in the shared folder, which lasts until `clear_scratch`. Where plain SQL can
state a job's result, a `..._SQL` constant beside it does so for DuckDB, and the tests compare the
two.
"""
