"""Batch jobs. Each takes a session and a data directory, runs operators and returns a DataFrame.

Jobs that modify tables also take ``shop_dir``, the shop directory to commit to. If it is omitted,
they create a new shop in the session's shared directory, which makes the call a dry run. The
``sql`` directory holds equivalent DuckDB queries, and the tests compare the results of the two.
"""
