"""End-to-end jobs over a folder of input tables, each a function of
``(spark, data_dir)`` returning a DataFrame, with DuckDB statements of their
results (the ``*_SQL`` constants) where SQL can state them."""
