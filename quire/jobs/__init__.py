"""Named jobs. Each takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns its result as a DataFrame.

Where a job's result can be stated in SQL, the module keeps that statement beside it as
a ``*_SQL`` constant (DuckDB dialect, tables as views under their own names); the tests
compare the two.
"""
