"""Built-in queries over a table directory. Each takes `(spark, sf_dir)` and returns a DataFrame.

`inputs` defines the tables. Queries that write use a new directory under `spark.checkpoint.dir`.
The `*_sql` modules provide DuckDB reference implementations that the tests compare against.
"""
