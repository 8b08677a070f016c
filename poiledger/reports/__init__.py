"""Reports on the map archive.

Each report takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the tables declared in
:mod:`poiledger.sources.tables`. The corresponding ``*_sql`` module provides a brute-force reference
implementation in plain DuckDB SQL, and the tests compare the two results.
"""
