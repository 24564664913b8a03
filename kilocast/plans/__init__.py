"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the Parquet tables described in the README. Plans that write results take an
``output`` directory, which defaults to scratch space. Plans that need a model fit their own with
``DEFAULT_SETTINGS`` unless ``settings`` is given. Each ``*_sql`` module holds the DuckDB reference
queries that the tests compare the corresponding plans against.
"""
