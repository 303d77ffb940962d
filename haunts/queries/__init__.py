"""Predefined queries: each takes a session and a directory of Parquet source tables, and returns a DataFrame.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as the reference in tests.
"""
