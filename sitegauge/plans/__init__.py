"""Ready-made queries. Each takes `(spark, data_dir)`, the folder that holds the input tables.

Queries that store something also take `out_dir`. Without it they write to a new folder in the
session's shared checkpoint folder. Beside each query whose result can be stated exactly lies a
DuckDB statement of the same name, against which the tests check it.
"""
