"""Table access helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from feedcheck.plans.maintenance import shallow_clone_tables
from feedcheck.sources.folder import Folder, open_tables
from feedcheck.sources.scratch import create_scratch_dir
from feedcheck.sources.store import Store
from feedcheck.tables import INPUT_TABLES, Table


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read `tables` from `data_dir` in the given order. Input tables are plain files, even inside a store."""
    input_reader = Folder(spark, data_dir)
    table_reader = open_tables(spark, data_dir)
    return [
        (input_reader if table in INPUT_TABLES else table_reader).read(table)
        for table in tables
    ]


def scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store in the shared scratch directory with shallow clones of `tables` from `data_dir`."""
    store = Store(spark, create_scratch_dir(spark, "store"))
    shallow_clone_tables(store, open_tables(spark, data_dir), tables)
    return store
