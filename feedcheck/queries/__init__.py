"""Predefined queries with the signature `query(spark, data_dir) -> DataFrame`.

`data_dir` contains the tables as `<name>.parquet`; queries that read only stored tables also accept a
store. The input is never modified: queries that run a job do a dry run on a scratch copy of the store.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, where the query can be expressed in SQL.
Those statements are the queries' specification, and the tests compare the two.
"""
