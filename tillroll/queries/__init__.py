"""Entry points for all jobs and reports. Each takes a SparkSession and a data folder and returns a DataFrame.

The input tables are described in `tillroll.queries.data`. Jobs write their tables to a new warehouse under
`spark.checkpoint.dir`, never to the data folder. Each module has a companion `_sql` module with equivalent
DuckDB queries, which the tests use as a reference.
"""
