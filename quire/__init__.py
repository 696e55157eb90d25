"""quire: a Spark job library that turns stored product-catalogue web pages into an
analytics-ready warehouse.

Layers:

* ``quire.functions``  - column expressions (money parsing, text stripping, codes) and the
  small per-page HTML reader used inside the extraction passes.
* ``quire.sources``    - table schemas, Parquet readers, the warehouse table store and JDBC.
* ``quire.operators``  - DataFrame -> DataFrame building blocks (cleaning, keys, constraints,
  warehouse loading, profiling, page extraction).
* ``quire.plans``      - the composite pipelines (extract, clean, stage, star schema, ETL runs).
* ``quire.streaming``  - the continuous page-extraction job.
* ``quire.jobs``       - one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
