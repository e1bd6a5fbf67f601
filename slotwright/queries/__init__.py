"""Predefined queries over a directory of Parquet tables; each is a function taking ``(spark, data_dir)``.

Queries are grouped by topic. Where a result can be specified exactly, a ``.sql`` file next to the code
provides a reference implementation in plain SQL, and the tests compare the two results.
"""
