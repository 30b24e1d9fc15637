"""Ready-made queries, each a function of a session and a folder of input tables.

A query that runs a job does so on a new store in the shared scratch folder, so its inputs never
change. The ``*_sql`` modules state the same results in DuckDB SQL, as an independent check.
"""
