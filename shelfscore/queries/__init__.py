"""Named reports over a data directory, each a function of ``(spark, data_dir)``.

A data directory holds the tables of :mod:`shelfscore.sources.tables` as ``<name>.parquet``. Reports
that run a job write its output to a new scratch directory. Reports that can be expressed in plain SQL
have a matching ``*_SQL`` constant (DuckDB dialect), and the tests compare the two.
"""
