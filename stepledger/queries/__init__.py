"""Expose every job and analysis as a function of ``(spark, data_dir)`` that returns its result.

``data_dir`` is a dataset directory; see ``stepledger.sources.dataset``. All writes go to scratch
space, so these functions preview a job's effect on a snapshot without modifying it.

A query module's companion ``*_sql`` module provides reference implementations in DuckDB SQL, and
the tests compare their results.
"""
